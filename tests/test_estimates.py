"""Tests comparing sketch estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.helpers import (
    get_data_dir,
    landed,
    make_load,
    make_order,
    rows,
    run_sql,
    write_extract,
)
from tillhouse.analytics.sketches import estimate_active_buyers
from tillhouse.models.feeds import ORDERS
from tillhouse.models.staging import staged_loads
from tillhouse.plans.orders import update_buyer_sketches
from tillhouse.queries import audits, customers, orders
from tillhouse.queries.definitions import sql_definition


@pytest.fixture(params=["awkward", "sf0.1"])
def source(request, awkward):
    return awkward if request.param == "awkward" else get_data_dir(request.param)


def get_exact_rows(source, relation, *columns):
    return rows(run_sql(sql_definition(relation), source), *columns)


def assert_ranks_within_tolerance(values, estimates, quantiles, tolerance):
    values = sorted(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + tolerance) * len(values)
        assert bisect_right(values, estimate) >= (quantile - tolerance) * len(values)


def test_active_buyer_estimates_are_within_five_percent(spark, source):
    buyers_by_day = defaultdict(list)
    for day, customer_id in get_exact_rows(
        source, "stg_orders", "order_date", "customer_id"
    ):
        if day and customer_id is not None:
            buyers_by_day[day].append(customer_id)

    estimate_rows = rows(customers.approx_active_customers(spark, source))
    assert [row[:2] for row in estimate_rows] == [
        (day, len(ids)) for day, ids in buyers_by_day.items()
    ]
    for day, _, *estimates in estimate_rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            window_buyers = [
                ids
                for order_date, ids in buyers_by_day.items()
                if 0 <= (day - order_date).days < window_days
            ]
            exact_count = len(set().union(*window_buyers))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_late_arriving_rows_merge_into_existing_sketches(spark, warehouse):
    initial_load = make_load(
        "05-02",
        make_order("1", "a", 1, None, "05-01"),
        make_order("2", "", 1, None, "05-02"),
    )
    late_load = make_load(
        "05-30",
        make_order("3", "a", 1, None, "05-01"),
        make_order("4", "b", 1, None, "05-01"),
    )
    for landing_rows in (
        initial_load,
        initial_load + late_load,
        initial_load + late_load,
    ):
        update_buyer_sketches(
            warehouse, staged_loads(landed(spark, landing_rows), ORDERS)
        )
    estimate_rows = rows(estimate_active_buyers(warehouse.read("daily_buyer_sketches")))
    assert [row[1:] for row in estimate_rows] == [(3, 2, 2, 2), (1, 1, 3, 3)]


def test_amount_quantiles_are_within_rank_tolerance(spark, source):
    amounts = defaultdict(list)
    columns = "order_date", "payment_method", "order_amount"
    for day, method, amount in get_exact_rows(source, "current_orders", *columns):
        if day and amount is not None:
            amounts[day.replace(day=1), method].append(amount)

    for month, method, count, *estimates in rows(
        orders.approx_amount_quantiles(spark, source)
    ):
        values = amounts.pop((month, method))
        assert count == len(values)
        assert_ranks_within_tolerance(values, estimates, (0.5, 0.9, 0.99), 0.005)
    assert not amounts


def test_empty_feeds_have_no_hot_keys(spark, tmp_path):
    assert rows(audits.approx_hot_keys(spark, write_extract(tmp_path))) == []
