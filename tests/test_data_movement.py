"""Tests for shuffle volume and stored output when building, repairing and comparing tables."""

import pytest

from tests.awkward import generate_edge_case_landing
from tests.helpers import (
    assert_tables_equal,
    landed,
    make_load,
    generate_orders,
    make_order,
    rows,
    collect_shuffle_metrics,
)
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models.feeds import ORDERS
from tillhouse.models.marts import ORDER_MARTS, REPEAT_SHARE
from tillhouse.models.staging import stage, staged_loads
from tillhouse.models.vault import HUB_ORDER, LINK_ORDER_CUSTOMER, SAT_ORDER
from tillhouse.operators.increments import Increment
from tillhouse.plans.retraction import count_row_changes
from tillhouse.plans.vault import load_vault_table
from tillhouse.session import materialize


def test_vault_repair_does_not_shuffle_existing_rows(spark, warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_df, late_df = (
        stage(generate_orders(spark, n, day), ORDERS) for n, day in ((900, 5), (300, 1))
    )
    table = warehouse.table(HUB_ORDER.name)
    source_df = initial_df.union(late_df)
    table.append(HUB_ORDER.new_rows(initial_df))
    increment = Increment(source_df, {}, overlaps=True, added=late_df)
    repaired_df = increment.repair_derived(
        table, HUB_ORDER.hash_key, HUB_ORDER.new_rows
    )

    assert_tables_equal(repaired_df, HUB_ORDER.new_rows(source_df))
    assert (
        sum(
            count
            for columns, count in collect_shuffle_metrics(repaired_df)
            if "order_id" in columns
        )
        == 600
    )


def test_only_changed_loads_are_compared_row_by_row(spark):
    before_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id DIV 200 AS loaded_at", "id"
    )
    after_df = before_df.where("id != 5").union(before_df.where("id = 6"))
    empty_df = before_df.limit(0)
    changes_df = count_row_changes(
        {"some": before_df, "none": empty_df}, {"some": after_df, "none": empty_df}
    )

    assert rows(changes_df) == [("none", 0, 0, 0, 0), ("some", 20_000, 20_000, 1, 1)]
    assert sum(count for _, count in collect_shuffle_metrics(changes_df)) < 500


@pytest.mark.parametrize("mart", ORDER_MARTS, ids=lambda mart: mart.name)
def test_mart_full_refresh_matches_aggregation_without_cutoff(spark, mart):
    ties_and_nulls = make_load(
        "05-09",
        make_order("b", "tied", 1, "placed", "05-01"),
        make_order("a", "tied", 2, "placed", "05-01"),
        make_order(None, "tied", 4, "placed", "05-01"),
        make_order("c", "tied", 8, "placed", None),
        make_order("d", "undated", 16, "placed", None),
        make_order("e", "<null>", 32, "placed", "05-02"),
        make_order("f", None, 64, "placed", "05-01"),
    )
    raw_df = landed(
        spark, generate_edge_case_landing(seed=3)["orders"] + ties_and_nulls
    )
    orders_df = materialize(stage(raw_df, ORDERS), "orders")
    assert_tables_equal(mart.in_full(orders_df), mart.aggregate(orders_df, None))
    assert mart.in_full(orders_df).dtypes == mart.aggregate(orders_df, None).dtypes


def test_repeat_share_shuffles_per_customer_not_per_customer_day(spark):
    repeat_share_df = REPEAT_SHARE.in_full(
        stage(generate_orders(spark, 5000, 1), ORDERS)
    )
    assert sum(count for _, count in collect_shuffle_metrics(repeat_share_df)) < 10 * 50


def test_satellite_shuffles_once_and_deduplicates_hot_keys_map_side(
    spark, warehouse, settings, shuffled_by_writes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hot_key_df = spark.range(60_000, numPartitions=2).selectExpr(
        "'resent.json'",
        "to_json(named_struct('order_id', 1, 'amount', id % 7))",
        "TIMESTAMP_NTZ '2026-05-02'",
    )
    loads = staged_loads(generate_orders(spark, 1000, 1).union(hot_key_df), ORDERS)
    load_vault_table(warehouse, SAT_ORDER, loads)

    assert_tables_equal(warehouse.read(SAT_ORDER.name), SAT_ORDER.new_rows(loads.rows))
    assert sum(count for _, count in shuffled_by_writes) < 1010
    assert (
        sum(
            count
            for columns, count in shuffled_by_writes
            if SAT_ORDER.hashdiff in columns
        )
        < 10
    )


@pytest.mark.parametrize(
    "model", [HUB_ORDER, LINK_ORDER_CUSTOMER], ids=lambda model: model.name
)
def test_hubs_and_links_shuffle_once_without_map_side_sort(
    spark, settings, capsys, model
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = generate_orders(spark, 1000, 2)
    model.new_rows(model.gathered(stage(raw_df, ORDERS))).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan

    duplicates_df = generate_orders(spark, 1, 1).crossJoin(
        spark.range(60_000, numPartitions=2)
    )
    staged_df = stage(raw_df.union(duplicates_df.drop("id")), ORDERS)
    first_seen_df = model.new_rows(model.gathered(staged_df))
    assert_tables_equal(first_seen_df, model.new_rows(staged_df))
    assert sum(count for _, count in collect_shuffle_metrics(first_seen_df)) < 1010
