"""Tests for persisted staging tables, data quality checks and audits of landed JSON documents."""

from datetime import date
from pathlib import Path

from tests.helpers import parse_ts, landed, make_load, make_order, rows
from tillhouse.audits import documents
from tillhouse.models.feeds import ORDERS, union_feed_reports

MAY_LOAD = make_load(
    "05-02", *[make_order("a", "c", 1, "placed", "05-01")] * 2, {"order_id": "no time"}
)
JUNE_LOAD = make_load(
    "06-02",
    make_order("b", "c", 2, "placed", "06-01"),
    make_order("c", "c", 3, "lost", "05-03"),
)
BACKDATED_LOAD = make_load(
    "05-02", make_order("d", "c", 4, "placed", "04-30"), file="found later.json"
)


def test_incremental_read_scans_only_new_files(spark, warehouse):
    table = warehouse.table("orders_raw")
    table.append(landed(spark, MAY_LOAD))
    progress = warehouse.landed_loads(ORDERS).since(None).progress
    assert warehouse.landed_loads(ORDERS).since(progress) is None

    table.append(landed(spark, JUNE_LOAD))
    increment = warehouse.landed_loads(ORDERS).since(progress)
    assert all("commit=00000002" in path for path in increment.rows.inputFiles())
    assert (increment.progress["rows"], increment.overlaps) == (5, False)

    table.compact()
    assert rows(warehouse.landed_loads(ORDERS).since(progress).rows, "order_id") == [
        ("b",),
        ("c",),
    ]


def test_incremental_read_detects_recreated_table(spark, warehouse, tmp_path):
    table = warehouse.table("orders_raw")
    table.append(landed(spark, MAY_LOAD))
    progress = warehouse.landed_loads(ORDERS).since(None).progress
    Path(table.path).rename(tmp_path / "former")
    table.append(landed(spark, MAY_LOAD + JUNE_LOAD))
    assert rows(warehouse.landed_loads(ORDERS).since(progress).rows, "order_id") == [
        ("b",),
        ("c",),
    ]


def test_duplicate_deliveries_require_same_documents_and_counts(spark):
    deliveries = [
        *make_load("05-01", "a", "a", "b", None, file="original"),
        *make_load("05-02", None, "b", "a", "a", file="reordered"),
        *make_load("05-03", "a", "a", "b", None, file="original"),
        *make_load("05-03", "a", "b", "b", None, file="other counts"),
        *make_load("05-03", "a", "a", "b", "", file="empty is not null"),
    ]
    fingerprints = union_feed_reports(
        lambda _: documents.fingerprint_deliveries(landed(spark, deliveries)), [ORDERS]
    )
    assert rows(documents.find_duplicate_deliveries(fingerprints)) == [
        ("orders", "original", parse_ts("05-03"), 4, "original", parse_ts("05-01")),
        ("orders", "reordered", parse_ts("05-02"), 4, "original", parse_ts("05-01")),
    ]


def test_duplicate_json_key_counts_once_with_last_value(spark):
    # The malformed document is synthetic.
    landing = make_load(
        "05-01", '{"amount": "5", "tags": [], "amount": 5}', '{"amount": 1e2}', "[1]"
    )
    profile = documents.profile_json_keys(landed(spark, landing), ORDERS)
    assert rows(profile, "json_key", "json_type", "row_count", "is_staged") == [
        ("amount", "number", 2, True),
        ("tags", "array", 1, False),
    ]


def test_json_profile_infers_types_of_edge_case_values(spark):
    # The malformed document is synthetic.
    document = (
        '{"a": "{", "b": {"x": 1, "x": 2}, "c": null, "d": false, "e": -1e400, "": ""}'
    )
    profile = documents.profile_json_keys(
        landed(spark, make_load("05-01", document)), ORDERS
    )
    assert dict(rows(profile, "json_key", "json_type")) == {
        "": "string",
        "a": "string",
        "b": "object",
        "c": "null",
        "d": "boolean",
        "e": "number",
    }
