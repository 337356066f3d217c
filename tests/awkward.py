"""Generate small landing tables with many ties, nulls, boundary timestamps and invalid values.

All data is synthetic, including the malformed records and the email addresses.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

MISSING_FIELD = object()

INVALID_RECORDS = [
    None,
    "{}",
    "[]",
    "0",
    '"ping"',
    "null",
    "",
    '{"order_id": "cut',
    '{"name": "x"} y',
]
INVALID_NUMBERS = [
    None,
    MISSING_FIELD,
    "",
    "N/A",
    " 5",
    "1,299.00",
    True,
    {"value": 1},
    1e30,
]
INVALID_TIMESTAMPS = [
    None,
    MISSING_FIELD,
    "",
    "2026",
    "2026-02-30",
    "04/30/2026",
    "1777507200",
    "2026-06-01Z",
]
STATUSES = ["placed"] * 4 + ["shipped"] * 2 + ["delivered"] * 4 + ["cancelled"]
INVALID_STATUSES = ["Delivered", " placed ", "", None, MISSING_FIELD]
NAMES = [
    "Ana Berg",
    "ana  berg",
    "Ana Bergh",
    "Ana Borg",
    "Ána Berg",
    "Na Berg",
    "An😀 Berg",
    "Bo",
]

# Loads are spaced whole days apart to produce gaps of exactly 48 and 168 hours. They also cover
# month ends, replay run dates and a daylight saving time gap.
LOAD_DAY_OFFSETS = (0, 2, 4, 5, 7, 7.5, 9, 14, 21, 22, 24, 29)
LOAD_TIMES = [
    datetime(2026, 2, 27),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30, 0, 250000),
    datetime(2026, 3, 31, 23, 59, 59, 999999),
    *(datetime(2026, 5, 25) + timedelta(days=days) for days in LOAD_DAY_OFFSETS),
]


def generate_edge_case_landing(seed: int, n_rows: int = 400) -> dict[str, list[tuple]]:
    """Generate landing rows for each feed, in the format ``write_extract`` expects."""
    rng = random.Random(seed)
    record_factories = {
        "customers": _random_customer,
        "orders": _random_order,
        "inventory": _random_product,
    }
    return {
        name: _generate_feed_rows(rng, make_record, n_rows)
        for name, make_record in record_factories.items()
    }


def _generate_feed_rows(
    chance: random.Random,
    make_record: Callable[[random.Random, datetime], dict],
    n_rows: int,
) -> list[tuple]:
    landing_rows = []
    for _ in range(n_rows):
        load_ts = chance.choice(LOAD_TIMES)
        fields = make_record(chance, load_ts)
        record = {
            key: value for key, value in fields.items() if value is not MISSING_FIELD
        }
        payload = json.dumps(record, ensure_ascii=chance.random() < 0.5)
        file_name = f"{load_ts:%j%H}-{chance.randrange(2)}.json"
        row = (file_name, _maybe_edge_case(chance, payload, INVALID_RECORDS), load_ts)
        landing_rows += [row] * chance.choice([1, 1, 1, 2])
    redelivered_payloads = [
        payload for name, payload, _ in landing_rows if name == landing_rows[0][0]
    ]
    return landing_rows + [
        ("again.json", payload, LOAD_TIMES[-2])
        for payload in reversed(redelivered_payloads)
    ]


def _maybe_edge_case(
    chance: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return chance.choice(edge_cases) if chance.random() < probability else default


def _random_key(chance: random.Random, prefix: str, cardinality: int) -> object:
    valid_key = (
        f"{prefix}{0 if chance.random() < 0.3 else chance.randrange(cardinality)}"
    )
    return _maybe_edge_case(
        chance,
        valid_key,
        [None, MISSING_FIELD, "", f" {prefix}1", f"{prefix.upper()}1", 7, "7"],
    )


def _random_timestamp(chance: random.Random, load_ts: datetime) -> object:
    event_ts = load_ts - timedelta(
        hours=chance.choice([-6, 0, 0, 6, 12, 24, 36, 48, 48, 60, 72, 480])
    )
    formatted_ts = event_ts.isoformat(chance.choice("T ")) + chance.choice(
        ["", "", "Z", "+02:00", "-05:30"]
    )
    return _maybe_edge_case(
        chance,
        formatted_ts,
        [*INVALID_TIMESTAMPS, str(event_ts.date()), "1970-01-01T00:00:00Z"],
    )


def _random_amount(chance: random.Random) -> object:
    return _maybe_edge_case(
        chance,
        chance.choice([10, 10.0, "10", -10, 0, 12.345, "1e2", 33.33]),
        INVALID_NUMBERS,
    )


def _random_order(chance: random.Random, load_ts: datetime) -> dict:
    return {
        "order_id": _random_key(chance, "o", 90),
        "customer_id": _random_key(chance, "c", 40),
        "amount": _random_amount(chance),
        "status": _maybe_edge_case(chance, chance.choice(STATUSES), INVALID_STATUSES),
        "order_time": _random_timestamp(chance, load_ts),
        "payment_method": chance.choice(
            ["card", "card", "wallet", None, MISSING_FIELD]
        ),
        "Amount": _maybe_edge_case(chance, MISSING_FIELD, [1, [1], "1"]),
    }


def _random_customer(chance: random.Random, load_ts: datetime) -> dict:
    edge_case_emails = [None, "", "none@mail.invalid", " U1@mail.example "]
    return {
        "customer_id": _random_key(chance, "c", 120),
        "name": _maybe_edge_case(
            chance, chance.choice(NAMES), [None, MISSING_FIELD, ""]
        ),
        "email": _maybe_edge_case(
            chance, f"u{chance.randrange(900)}@mail.example", edge_case_emails, 0.6
        ),
        "created_at": _random_timestamp(chance, load_ts),
    }


def _random_product(chance: random.Random, load_ts: datetime) -> dict:
    return {
        "product_id": _random_key(chance, "p", 30),
        "product_name": chance.choice(["bolt", "nut", None]),
        "stock": _maybe_edge_case(
            chance, chance.choice([0, 0, -2, 3, "3", 12.5, 40]), INVALID_NUMBERS
        ),
        "unit_cost": _random_amount(chance),
        "updated_at": _random_timestamp(chance, load_ts),
    }
