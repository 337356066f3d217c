"""Tests for landing table ingestion and export. The malformed files are synthetic."""

import json
import os
from datetime import date

import pytest

from tests.helpers import parse_ts, landed, make_load, make_order, rows, write_files
from tillhouse.models.feeds import ORDERS
from tillhouse.models.staging import staged_loads
from tillhouse.plans.export import export_feeds, summarize_export

DAY_DIR = "orders/2026/04/30"
FILES = {
    f"{DAY_DIR}/array.json": '[{"order_id": 1}, {"order_id": 1}, null]',
    f"{DAY_DIR}/lines 50%+é.json": '{"order_id": "a"}\r\n \r\n{"order_id": \r\n{"order_id":\r"b"}',
    f"{DAY_DIR}/cut.json": '[{"order_id": 3}, {',
    f"{DAY_DIR}/indented.json": '[\n  {"order_id": 4, "x":\n 1}\n]\n',
    f"{DAY_DIR}/none.json": "[]",
    f"{DAY_DIR}/blank.json": " \n",
    f"{DAY_DIR}/empty.json": "",
    f"{DAY_DIR}/upper.JSON": "[{}]",
    f"{DAY_DIR}/unfinished.json.tmp": "[{}]",
    "orders_test/2026/04/30/other.json": "[{}]",
    "inventory/2026/05/02/one.json": '{"product_id": "p"}\n',
}
EXPECTED_RECORDS = [
    ("inventory/2026/05/02/one.json", "p", '{"product_id":"p"}'),
    (f"{DAY_DIR}/array.json", None, "null"),
    (f"{DAY_DIR}/array.json", "1", '{"order_id":1}'),
    (f"{DAY_DIR}/array.json", "1", '{"order_id":1}'),
    (f"{DAY_DIR}/lines 50%+é.json", "a", '{"order_id":"a"}'),
    (f"{DAY_DIR}/lines 50%+é.json", "b", '{"order_id":"b"}'),
]
EXPECTED_REJECTS = [
    (f"{DAY_DIR}/cut.json", '[{"order_id": 3}, {', 0),
    (f"{DAY_DIR}/indented.json", '  {"order_id": 4, "x":', 0),
    (f"{DAY_DIR}/indented.json", " 1}", 0),
    (f"{DAY_DIR}/indented.json", "[", 0),
    (f"{DAY_DIR}/indented.json", "]", 0),
    (f"{DAY_DIR}/lines 50%+é.json", '{"order_id": ', 2),
]


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "in box [1]", FILES)


def test_export_respects_records_per_file_for_duplicate_records(spark, tmp_path):
    first_load = make_load(
        "05-01", *[make_order("o", "c", 1, "placed", "04-30 10:00")] * 205, None
    )
    second_load = make_load("05-01 06:00", make_order("p", "c", 1, "placed", None))
    for landing in (first_load, first_load + second_load):
        loads = staged_loads(landed(spark, landing), ORDERS)
        export_feeds(
            spark, lambda feed: loads, str(tmp_path), [ORDERS], records_per_file=10
        )

    partition_dir = tmp_path / "orders/2026/05/01"
    record_counts = [
        len(json.loads((partition_dir / name).read_text()))
        for name in os.listdir(partition_dir)
    ]
    assert (sum(record_counts), max(record_counts)) == (207, 10)
    assert rows(summarize_export(spark, str(tmp_path))) == [
        (
            "orders",
            date(2026, 5, 1),
            207,
            2,
            parse_ts("04-30 10:00"),
            len(record_counts),
            10,
        )
    ]
