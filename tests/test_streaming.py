"""Tests for the streaming jobs, including restarts between and during micro-batches."""

import os
from datetime import timedelta, timezone

import pytest

from tests.awkward import generate_edge_case_landing
from tests.helpers import (
    assert_tables_equal,
    parse_ts,
    make_customer,
    landed,
    make_load,
    make_order,
    rows,
    write_files,
)
from tillhouse.models import marts
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS
from tillhouse.models.staging import HASHES
from tillhouse.models.vault import RAW_VAULT
from tillhouse.queries.relations import open_source
from tillhouse.streaming import files, history, orders, revenue
from tillhouse.streaming.runner import is_batch_committed

ON_TIME_PREDICATE = "order_timestamp >= loaded_at - INTERVAL 48 HOURS"


def append_to_landing(warehouse, feed, landing):
    warehouse.table(feed.landing_table).append(
        landed(warehouse.spark, landing).coalesce(1)
    )


@pytest.fixture
def run_with_a_stop(warehouse, stopped_before):
    """Return a function that streams an edge-case feed in two batches, failing and retrying the second."""

    def run(start_stream, feed, failing_table):
        landing = generate_edge_case_landing(seed=1)[feed.name]
        append_to_landing(
            warehouse, feed, [row for row in landing if row[2] <= parse_ts("06-01")]
        )
        start_stream(warehouse).awaitTermination()
        append_to_landing(
            warehouse, feed, [row for row in landing if row[2] > parse_ts("06-01")]
        )
        with stopped_before(failing_table):
            start_stream(warehouse).awaitTermination()
        start_stream(warehouse).awaitTermination()

    return run


def test_ingests_each_file_once_with_mtime_as_load_timestamp(
    warehouse, tmp_path, stopped_before
):
    def write_and_ingest(name, text, modified_at):
        write_files(tmp_path / "in", {name: text})
        mtime = parse_ts(modified_at).replace(tzinfo=timezone.utc).timestamp()
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        files.start_ingest(warehouse, str(tmp_path / "in")).awaitTermination()

    with stopped_before("orders_raw"):
        # The truncated line is synthetic.
        write_and_ingest("orders/2026/05/01/a.json", "[1, 2]\n[3", "05-01 08:00")
    write_and_ingest("orders/2026/01/01/_much-older.json", "{}", "01-01")
    write_and_ingest("orders/2026/05/01/a.json", "[4]", "06-01")
    write_and_ingest("orders/2026/05/01/.b.json", "[5]", "06-02")

    assert rows(warehouse.landed(ORDERS), "load_ts", "raw_data") == [
        (parse_ts("01-01"), "{}"),
        (parse_ts("05-01 08:00"), "1"),
        (parse_ts("05-01 08:00"), "2"),
        (parse_ts("06-02"), "5"),
    ]
    assert rows(warehouse.read("rejected_lines"), "line_text") == [("[3",)]


def test_streaming_vault_matches_batch(spark, warehouse, awkward, run_with_a_stop):
    run_with_a_stop(history.start_order_vault, ORDERS, "link_order_customer")
    for model in RAW_VAULT[ORDERS]:
        assert_tables_equal(
            warehouse.read(model.name), open_source(spark, awkward).vault(model)
        )


def test_streaming_dimension_matches_full_rebuild(
    spark, warehouse, awkward, run_with_a_stop
):
    run_with_a_stop(history.start_customer_dimension, CUSTOMERS, "live_dim_customer")
    history.merge_customers(warehouse, warehouse.landed(CUSTOMERS), batch_id=1)
    expected = open_source(spark, awkward).customer_dimension()
    assert_tables_equal(warehouse.read("live_dim_customer"), expected)


def test_streaming_inventory_snapshot_and_mart_match_batch(
    spark, warehouse, awkward, run_with_a_stop
):
    run_with_a_stop(
        history.start_inventory_history, INVENTORY, "mart_inventory_turnover"
    )
    source = open_source(spark, awkward)
    assert_tables_equal(
        warehouse.read("inventory_snapshot"), source.inventory_history()
    )
    expected = marts.inventory_by_last_change(source.open_inventory())
    assert_tables_equal(warehouse.read("mart_inventory_turnover"), expected)


@pytest.mark.parametrize("table", ["live_daily_revenue", "counted_orders"])
def test_live_revenue_aggregates_across_batches(
    spark, warehouse, awkward, run_with_a_stop, table
):
    run_with_a_stop(revenue.start_daily_revenue, ORDERS, table)
    staged = open_source(spark, awkward).staged(ORDERS).drop(*HASHES[ORDERS])
    assert_tables_equal(
        warehouse.read("live_daily_revenue"),
        marts.daily_revenue(staged.where(ON_TIME_PREDICATE)),
    )
    assert_tables_equal(
        warehouse.read("late_orders"),
        staged.where(f"({ON_TIME_PREDICATE}) IS NOT TRUE"),
    )
    assert min(rows(warehouse.read("counted_orders"), "report_date")) == (
        parse_ts("06-21").date(),
    )


def test_closed_days_are_emitted_once_with_final_totals(
    spark, warehouse, awkward, run_with_a_stop
):
    future_order = {"order_id": "future", "order_time": "2030-01-01"}
    append_to_landing(warehouse, ORDERS, make_load("01-01", future_order))
    run_with_a_stop(revenue.start_closed_days, ORDERS, "closed_days")

    staged = open_source(spark, awkward).staged(ORDERS)
    daily_totals = rows(marts.daily_revenue(staged.where(ON_TIME_PREDICATE)))
    first_open_day = (max(rows(staged, "loaded_at"))[0] - timedelta(hours=48)).date()
    assert rows(warehouse.read("closed_days")) == [
        row for row in daily_totals if row[0] < first_open_day
    ]
    late_orders = staged.drop(*HASHES[ORDERS]).where(
        f"({ON_TIME_PREDICATE}) IS NOT TRUE"
    )
    assert_tables_equal(warehouse.read("uncounted_orders"), late_orders)


def make_default_order(order_id, customer_id="c", status="placed"):
    return make_order(order_id, customer_id, 5, status, "05-01")


def run_batches(warehouse, start_stream, *batches):
    for batch in batches:
        append_to_landing(warehouse, ORDERS, batch)
        start_stream(warehouse).awaitTermination()


def test_future_dated_order_is_counted_on_its_order_date(warehouse):
    run_batches(
        warehouse,
        revenue.start_closed_days,
        make_load("05-01", make_order("ahead", "c", 100, "placed", "05-03 12:00")),
        make_load("05-03", make_order("usual", "c", 1, "placed", "05-03"))
        + make_load("05-06", make_default_order("late")),
        make_load("05-04", make_order("out of turn", "c", 7, "placed", "05-03")),
    )
    closed_days = rows(
        warehouse.read("closed_days"), "report_date", "total_orders", "daily_revenue"
    )
    assert closed_days == [(parse_ts("05-03").date(), 2, 101)]
    assert rows(warehouse.read("uncounted_orders"), "order_id") == [
        ("late",),
        ("out of turn",),
    ]


def test_stream_backfills_keys_from_backdated_load(warehouse):
    shipped_load = make_load("05-05", make_default_order("a", status="shipped"))
    run_batches(
        warehouse,
        history.start_order_vault,
        shipped_load,
        make_load("05-01", make_default_order("a")),
    )
    assert rows(warehouse.read("hub_order"), "loaded_at") == [(parse_ts("05-01"),)]
    assert rows(warehouse.read("sat_order_details"), "order_status") == [
        ("placed",),
        ("shipped",),
    ]


def test_running_stream_vacuums_old_table_versions(warehouse, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.runner.KEPT_VERSIONS", 1)
    query = orders.start_stall_alerts(warehouse, every="0 seconds")
    for day in ("05-01", "05-02", "05-03"):
        append_to_landing(warehouse, ORDERS, make_load(day, make_default_order(day)))
        query.processAllAvailable()
    query.stop()
    table = warehouse.open_rows_table("stalled_orders")
    assert (table.open_rows().count(), table.unused_folders()) == (3, [])


def test_duplicates_are_dropped_until_state_expires(warehouse):
    run_batches(
        warehouse,
        orders.start_deduplication,
        make_load(
            "05-01",
            make_default_order("a"),
            make_default_order("a"),
            make_default_order("b"),
            make_default_order(None),
        )
        + make_load(
            "05-03", make_default_order("a"), make_default_order("b", status="shipped")
        ),
        [],
        make_load("05-05", make_default_order("a"))
        + make_load("05-07 00:01", make_default_order("a")),
    )
    table = warehouse.open_rows_table("deduplicated_orders")
    assert rows(table.closed_rows(), "order_id", "loaded_at") == [
        ("a", parse_ts("05-01")),
        ("a", parse_ts("05-07 00:01")),
        ("b", parse_ts("05-01")),
        ("b", parse_ts("05-03")),
    ]
    assert rows(table.open_rows(), "order_id") == [("a",)]


def test_stall_timeouts_survive_restarts_and_fire_once(warehouse):
    run_batches(
        warehouse,
        orders.start_stall_alerts,
        make_load(
            "05-01",
            make_default_order("twice"),
            make_default_order("just in time"),
            make_default_order("done", status="delivered"),
        ),
        make_load("05-08", make_default_order("just in time", status=None))
        + make_load("05-09", make_default_order("twice")),
        make_load("05-10", make_default_order("pending"))
        + make_load("05-17", make_default_order(None)),
    )
    table = warehouse.open_rows_table("stalled_orders")
    alerts = rows(table.closed_rows(), "order_id", "stalled_at")
    assert alerts == [("twice", parse_ts("05-08")), ("twice", parse_ts("05-16"))]
    assert rows(table.open_rows(), "order_id") == [("pending",)]


def test_orders_are_buffered_while_customer_feed_lags(warehouse, stopped_before):
    append_to_landing(
        warehouse, CUSTOMERS, make_load("05-01", make_customer("first", "", None))
    )
    initial_orders = [
        make_default_order(name, name)
        for name in ("first", "in time", "too late", "never")
    ]
    later_load = make_load(
        "05-20",
        make_default_order("too late", "too late"),
        make_default_order("waiting", "never"),
    )
    run_batches(
        warehouse,
        orders.start_customer_matching,
        make_load("05-01", *initial_orders) + later_load,
    )

    customer_load = make_load("05-03", make_customer("in time", "", None))
    append_to_landing(
        warehouse,
        CUSTOMERS,
        customer_load + make_load("05-03 00:01", make_customer("too late", "", None)),
    )
    with stopped_before("order_customer_matches"):
        orders.start_customer_matching(warehouse).awaitTermination()
    run_batches(
        warehouse, orders.start_customer_matching, make_load("05-21", *initial_orders)
    )

    table = warehouse.open_rows_table("order_customer_matches")
    assert rows(table.closed_rows(), "order_id", "outcome", "matched_at") == [
        ("first", "known", parse_ts("05-01")),
        ("in time", "arrived", parse_ts("05-03")),
        ("never", "unmatched", None),
        ("too late", "unmatched", None),
    ]
    assert rows(table.open_rows(), "order_id", "outcome") == [("waiting", "unmatched")]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    table = warehouse.table("closed_days")
    table.append(spark.range(1), batch_id=4)
    assert is_batch_committed(table, 4) and not is_batch_committed(table, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_batch_committed(table, 0)
