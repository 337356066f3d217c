"""Tests comparing reports with hand-calculated values on a small synthetic retail dataset."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    parse_ts,
    make_customer,
    make_load,
    make_order,
    make_product,
    rows,
    run_queries_concurrently,
    write_extract,
)
from tillhouse.cli import QUERIES

CUSTOMERS = [
    *make_load("04-01", make_customer("ana", "Ana", "old@mail.example")),
    *make_load(
        "05-02",
        make_customer("ana", "Ana", "new@mail.example"),
        make_customer("bo", "Bo", None),
    ),
]
ORDERS = [
    *make_load("04-10", make_order("a1", "ana", 10, "placed", "04-09 09:00")),
    *make_load("04-12", make_order("a1", "ana", 10, "delivered", "04-09 09:00")),
    *make_load("04-12", make_order("b1", "bo", 30, "placed", "04-11 12:00")),
    *make_load("05-01", make_order("b1", "ana", 30, "placed", "04-11 12:00")),
    *make_load("05-01", make_order("c1", "cy", 5, "delivered", "04-09 15:00")),
    *make_load("05-02", *[make_order("a2", "ana", 40, "delivered", "05-01 08:00")] * 2),
    *make_load("05-02", make_order("b1", "bo", 30, "placed", "04-11 12:00"), {}),
]
INVENTORY = [
    *make_load("04-01", make_product("p", 10, 2, "04-01")),
    *make_load("04-03", make_product("p", 0, 2, "04-03")),
    *make_load("04-04", make_product("p", 0, 4, "04-04")),
    *make_load("04-05", make_product("p", 10, 4, "04-05")),
    *make_load("04-07", make_product("p", 30, 7, "04-02")),
    *make_load("04-09", make_product("p", 0, 7, "04-05")),
]


def day(text: str) -> date:
    return parse_ts(text).date()


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


EXPECTED = {
    "fact_orders": (
        "order_id hash_customer_id linked_at email",
        ("a1", md5("ana"), parse_ts("04-10"), "old@mail.example"),
        ("a2", md5("ana"), parse_ts("05-02"), "new@mail.example"),
        # Reverting to the original customer inserts no link row, so the May 1 link is still the latest.
        ("b1", md5("ana"), parse_ts("05-01"), "old@mail.example"),
        ("c1", md5("cy"), parse_ts("05-01"), None),
    ),
    "pit_order": (
        "order_id snapshot_at version_loaded_at order_status",
        ("a1", parse_ts("05-01"), parse_ts("04-12"), "delivered"),
        ("a1", parse_ts("06-01"), parse_ts("04-12"), "delivered"),
        ("a2", parse_ts("06-01"), parse_ts("05-02"), "delivered"),
        ("b1", parse_ts("05-01"), parse_ts("04-12"), "placed"),
        ("b1", parse_ts("06-01"), parse_ts("04-12"), "placed"),
        ("c1", parse_ts("06-01"), parse_ts("05-01"), "delivered"),
    ),
    "link_effectivity": (
        "order_id effective_from effective_to customer_id",
        ("a1", parse_ts("04-10"), None, "ana"),
        ("a2", parse_ts("05-02"), None, "ana"),
        ("b1", parse_ts("04-12"), parse_ts("05-01"), "bo"),
        ("b1", parse_ts("05-01"), parse_ts("05-02"), "ana"),
        ("b1", parse_ts("05-02"), None, "bo"),
        ("c1", parse_ts("05-01"), None, "cy"),
    ),
    "cohort_retention": (
        "cohort_month months_since cohort_size active_customers revenue retention_rate",
        (day("04-01"), 0, 3, 3, 45, 1),
        (day("04-01"), 1, 3, 1, 40, Decimal("0.3333")),
    ),
    "customer_rfm": (
        "customer_id recency_days frequency monetary recency_score frequency_score monetary_score",
        ("ana", 61, 2, 50, 4, 4, 4),
        ("bo", 81, 1, 30, 2, 1, 2),
        ("cy", 83, 1, 5, 1, 1, 1),
    ),
    "kpis_without_resends": (
        "report_date total_orders daily_revenue repeat_revenue_share avg_days_to_repurchase",
        (day("04-09"), 2, 15, 0, None),
        (day("04-11"), 1, 30, 0, None),
        (day("05-01"), 1, 40, 1, 22),
    ),
    "revenue_restatements": (
        "report_date load_date revision rows_added revenue_added known_orders known_revenue",
        (day("04-09"), day("04-10"), 1, 1, 10, 1, 10),
        (day("04-09"), day("04-12"), 2, 1, 10, 1, 20),
        (day("04-09"), day("05-01"), 3, 1, 5, 2, 25),
        (day("04-11"), day("04-12"), 1, 1, 30, 1, 30),
        (day("04-11"), day("05-01"), 2, 1, 30, 1, 60),
        (day("04-11"), day("05-02"), 3, 1, 30, 1, 90),
        (day("05-01"), day("05-02"), 1, 2, 80, 1, 80),
    ),
    "lookback_drift_audit": (
        "report_date full_rows full_revenue exact_rows exact_revenue whole_day_rows",
        # From May 1, the cutoff is noon on April 9, so only that day's afternoon orders are included.
        (day("04-09"), 3, 25, 1, 5, 3),
        (day("04-11"), 3, 90, 3, 90, 3),
        (day("05-01"), 2, 80, 2, 80, 2),
    ),
    "load_reconciliation": (
        "dataset loaded_at keyless_rows superseded_rows new_keys changed_keys unchanged_keys",
        ("customers", parse_ts("04-01"), 0, 0, 1, 0, 0),
        ("customers", parse_ts("05-02"), 0, 0, 1, 1, 0),
        ("inventory", parse_ts("04-01"), 0, 0, 1, 0, 0),
        *(
            ("inventory", parse_ts(f"04-0{day_of_month}"), 0, 0, 0, 1, 0)
            for day_of_month in (3, 4, 5, 7, 9)
        ),
        ("orders", parse_ts("04-10"), 0, 0, 1, 0, 0),
        ("orders", parse_ts("04-12"), 0, 0, 1, 1, 0),
        ("orders", parse_ts("05-01"), 0, 0, 1, 0, 1),
        ("orders", parse_ts("05-02"), 1, 1, 1, 0, 1),
    ),
    "inventory_average_cost": (
        "product_id stock_quantity receipts average_cost",
        ("p", 0, 2, (10 * 4 + 20 * 7) / 30),
    ),
    "inventory_turnover_ratio": (
        "product_id units_in units_out avg_stock turnover_ratio",
        ("p", 30, 40, (10 * 2 + 10 * 2 + 30 * 2) / 8, 3.2),
    ),
    "stockout_episodes": (
        "episode_number started_at ended_at restocked_to versions",
        (1, parse_ts("04-03"), parse_ts("04-05"), 10, 2),
        (2, parse_ts("04-09"), None, None, 1),
    ),
    "inventory_bitemporal_history": (
        "effective_from known_from known_to effective_to stock_quantity",
        (parse_ts("04-01"), parse_ts("04-01"), parse_ts("04-03"), None, 10),
        (
            parse_ts("04-01"),
            parse_ts("04-03"),
            parse_ts("04-07"),
            parse_ts("04-03"),
            10,
        ),
        (parse_ts("04-01"), parse_ts("04-07"), None, parse_ts("04-02"), 10),
        (parse_ts("04-02"), parse_ts("04-07"), None, parse_ts("04-03"), 30),
        (parse_ts("04-03"), parse_ts("04-03"), parse_ts("04-04"), None, 0),
        (parse_ts("04-03"), parse_ts("04-04"), None, parse_ts("04-04"), 0),
        (parse_ts("04-04"), parse_ts("04-04"), parse_ts("04-05"), None, 0),
        (parse_ts("04-04"), parse_ts("04-05"), None, parse_ts("04-05"), 0),
        (parse_ts("04-05"), parse_ts("04-05"), parse_ts("04-09"), None, 10),
        (parse_ts("04-05"), parse_ts("04-09"), None, None, 0),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    source = write_extract(
        data_dir, customers=CUSTOMERS, orders=ORDERS, inventory=INVENTORY
    )
    return run_queries_concurrently(
        {name: QUERIES[name] for name in EXPECTED}, spark, source
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    columns, *expected = EXPECTED[name]
    assert rows(results[name].result(), *columns.split()) == expected


def test_feed_freshness_marks_days_without_loads_as_silent(spark, tmp_path):
    source = write_extract(
        tmp_path, inventory=make_load("05-01", {}), orders=make_load("05-03", {})
    )
    freshness_rows = rows(QUERIES["feed_freshness"](spark, source, as_of=day("05-04")))
    assert [
        (feed, load_date.day)
        for feed, load_date, *_, status in freshness_rows
        if status != "silent"
    ] == [
        ("inventory", 1),
        ("orders", 3),
    ]
    assert len(freshness_rows) == 3 * 4
