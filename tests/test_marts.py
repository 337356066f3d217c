"""Tests for the data marts, using nine order records whose metrics can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_tables_equal,
    landed,
    make_load,
    make_order,
    make_product,
    rows,
)
from tillhouse.models import marts
from tillhouse.models.feeds import ORDERS
from tillhouse.models.staging import stage, staged_loads
from tillhouse.operators.increments import Lookback
from tillhouse.plans.marts import refresh_mart
from tillhouse.plans.orders import refresh_touched_days, upsert_current_orders

# The latest order, o5, puts the next cutoff at noon on May 2.
FIRST_LOAD = make_load(
    "05-05",
    make_order("o1", "c1", 100, "delivered", "05-01 09:00"),
    make_order("o2", "c2", 50, "placed", "05-02 08:00"),
    make_order("o3", "c1", 30, "delivered", "05-02 23:59"),
    make_order("o4", "c1", 20, "cancelled", "05-03 00:01"),
    make_order("o5", "c3", 200, "shipped", "05-04 12:00"),
)
# A resent order, a repeat purchase, an order exactly at the cutoff and a late arrival dated before it.
SECOND_LOAD = make_load(
    "05-06",
    make_order("o5", "c3", 200, "delivered", "05-04 12:00"),
    make_order("o6", "c2", 70, "delivered", "05-05 10:00"),
    make_order("o7", "c4", 10, "placed", "05-02 12:00"),
    make_order("o8", "c4", 5, "placed", "05-01 18:00"),
)
EXACT_LOOKBACK = Lookback(whole_days=False)


def collect_by_day(mart_df, *columns):
    return {
        report_date and report_date.day: tuple(values)
        for report_date, *values in rows(mart_df, "report_date", *columns)
    }


def collect_daily_revenue(mart_df):
    return collect_by_day(mart_df, "total_orders", "daily_revenue", "delivered_revenue")


def refresh_and_read(warehouse, mart, landing, lookback, run_id=None):
    refresh_mart(
        warehouse,
        mart,
        stage(landed(warehouse.spark, landing), ORDERS),
        lookback,
        run_id,
    )
    return warehouse.read(mart.name)


@pytest.mark.parametrize(
    ("lookback", "may_1", "may_2"),
    [
        (EXACT_LOOKBACK, (1, 100, 100), (2, 40, 30)),
        (Lookback(), (1, 100, 100), (3, 90, 30)),
        (Lookback(hours=72), (2, 105, 100), (3, 90, 30)),
        (None, (2, 105, 100), (3, 90, 30)),
    ],
)
def test_refresh_reprocesses_orders_within_lookback_window(
    warehouse, lookback, may_1, may_2
):
    refresh_and_read(warehouse, marts.DAILY_REVENUE, FIRST_LOAD, lookback)
    mart_df = refresh_and_read(
        warehouse, marts.DAILY_REVENUE, FIRST_LOAD + SECOND_LOAD, lookback
    )
    assert collect_daily_revenue(mart_df) == {
        1: may_1,
        2: may_2,
        3: (1, 20, 0),
        4: (1, 400, 200),
        5: (1, 70, 70),
    }


def test_kpi_marts_match_expected_values(spark):
    orders = stage(landed(spark, FIRST_LOAD + SECOND_LOAD), ORDERS)
    kpis = marts.join_marts_by_date(
        mart.aggregate(orders, None) for mart in marts.ORDER_MARTS[1:]
    )
    assert [tuple(map(str, metrics)) for _, *metrics in rows(kpis)] == [
        ("0.9524", "0.0000", "None"),
        ("0.3333", "0.4444", "1.00"),
        ("0.0000", "1.0000", "1.00"),
        ("0.5000", "0.5000", "0.00"),
        ("1.0000", "1.0000", "3.00"),
    ]


def test_repurchase_cycle_uses_previous_order_before_cutoff(warehouse):
    late_repeat = make_load(
        "05-05 12:00", make_order("o9", "c3", 1, "placed", "05-05 09:00")
    )
    refresh_and_read(
        warehouse, marts.REPURCHASE_CYCLE, FIRST_LOAD + late_repeat, EXACT_LOOKBACK
    )
    mart_df = refresh_and_read(
        warehouse,
        marts.REPURCHASE_CYCLE,
        FIRST_LOAD + late_repeat + SECOND_LOAD,
        EXACT_LOOKBACK,
    )
    assert collect_by_day(mart_df, "avg_days_to_repurchase")[5] == (Decimal("2.00"),)


def test_refresh_populates_initially_empty_mart(warehouse):
    assert (
        rows(
            refresh_and_read(
                warehouse, marts.REPURCHASE_CYCLE, FIRST_LOAD[:2], EXACT_LOOKBACK
            )
        )
        == []
    )
    mart_df = refresh_and_read(
        warehouse, marts.REPURCHASE_CYCLE, FIRST_LOAD, EXACT_LOOKBACK
    )
    assert collect_by_day(mart_df, "avg_days_to_repurchase") == {2: (1,), 3: (1,)}


def test_retrying_interrupted_refresh_is_idempotent(warehouse, stopped_before):
    initial_revenue = collect_daily_revenue(
        refresh_and_read(
            warehouse, marts.DAILY_REVENUE, FIRST_LOAD, EXACT_LOOKBACK, "monday"
        )
    )
    with stopped_before("mart_daily_revenue"):
        refresh_and_read(
            warehouse,
            marts.DAILY_REVENUE,
            FIRST_LOAD + SECOND_LOAD,
            EXACT_LOOKBACK,
            "tuesday",
        )
    assert (
        collect_daily_revenue(warehouse.read("mart_daily_revenue")) == initial_revenue
    )

    for _ in range(2):
        mart_df = refresh_and_read(
            warehouse,
            marts.DAILY_REVENUE,
            FIRST_LOAD + SECOND_LOAD,
            EXACT_LOOKBACK,
            "tuesday",
        )
    assert collect_daily_revenue(mart_df)[2] == (2, 40, 30)
    assert warehouse.table("mart_daily_revenue").version == 2


def test_order_date_change_removes_order_from_previous_date(
    spark, warehouse, stopped_before
):
    old_orders = make_load(
        "05-04",
        make_order("a", "c", 1, "placed", "01-15"),
        make_order("b", "c", 2, "placed", "02-20"),
    )
    date_updates = [
        make_load("05-06", make_order("b", "c", 2, "placed", None)),
        make_load("05-07", make_order("b", "c", 3, "delivered", "05-03")),
    ]

    def upsert_and_refresh(landing):
        upsert_current_orders(warehouse, staged_loads(landed(spark, landing), ORDERS))
        refresh_touched_days(warehouse)

    upsert_and_refresh(old_orders + FIRST_LOAD)
    with stopped_before("revenue_by_order_date"):
        upsert_and_refresh(old_orders + FIRST_LOAD + date_updates[0])
    upsert_and_refresh(old_orders + FIRST_LOAD + date_updates[0] + date_updates[1])

    orders = warehouse.read("current_orders")
    mart_df = warehouse.read("revenue_by_order_date")
    assert_tables_equal(mart_df, marts.revenue_by_order_date(orders))
    assert rows(orders.where("order_id = 'b'"), "order_date") == [(date(2026, 5, 3),)]
    january_files = [path for path in orders.inputFiles() if "2026-01-01" in path]
    assert january_files and all("commit=00000001" in path for path in january_files)
