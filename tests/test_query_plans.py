"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from tillhouse.cli import QUERIES
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models.feeds import ORDERS
from tillhouse.models.marts import ORDER_MARTS
from tillhouse.models.vault import RAW_VAULT
from tillhouse.queries.relations import open_source


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_pre_shuffle_plan(plan):
    return plan.rsplit("Exchange", 1)[1]


def test_staging_parses_json_once_and_pushes_down_load_filter(spark, awkward, plan_of):
    staged = (
        open_source(spark, awkward)
        .loads(ORDERS)
        .before(timestamp_ntz_literal("2026-06-01"))
        .rows
    )
    plan = plan_of(
        staged.where("order_amount > 0 AND order_date IS NOT NULL"), "formatted"
    )
    assert plan.count("from_json") == 1
    assert re.search(r"PushedFilters: .*LessThan\(load_ts", plan)


@pytest.mark.parametrize("model", RAW_VAULT[ORDERS], ids=lambda model: model.name)
def test_vault_loads_apply_window_group_limit_before_shuffle(
    spark, awkward, plan_of, model
):
    plan = plan_of(open_source(spark, awkward).vault(model))
    assert "WindowGroupLimit" in get_pre_shuffle_plan(plan)


@pytest.mark.parametrize("mart", ORDER_MARTS, ids=lambda mart: mart.name)
def test_marts_scan_once_and_partially_aggregate_before_shuffle(
    spark, awkward, plan_of, mart
):
    plan = plan_of(mart.aggregate(open_source(spark, awkward).staged(ORDERS), None))
    assert plan.count("FileScan") == 1
    assert "partial_" in get_pre_shuffle_plan(plan)


@pytest.mark.parametrize(
    "name",
    [
        "check_orphan_links",
        "customer_order_summary",
        "forecast_daily_revenue",
        "inventory_abc",
        "inventory_average_cost",
        "inventory_turnover_ratio",
        "lookback_drift_audit",
        "open_order_backlog",
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
