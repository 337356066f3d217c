"""Tests for warehouse operations: late and retracted rows, failed steps, corruption and maintenance."""

import json

import pytest
from tests.helpers import (
    parse_ts,
    landed,
    make_load,
    make_order,
    make_product,
    rows,
)
from tillhouse.cli import main
from tillhouse.functions.times import format_timestamp
from tillhouse.models.feeds import ORDERS
from tillhouse.models.marts import ORDER_MARTS, REPURCHASE_CYCLE
from tillhouse.models.staging import stage, staged_loads
from tillhouse.operators.increments import MissingRowsError
from tillhouse.plans.maintenance import unused_folders


def append_to_landing(warehouse, **rows_by_feed):
    for feed, landing in rows_by_feed.items():
        warehouse.table(f"{feed}_raw").append(
            landed(warehouse.spark, landing).coalesce(2)
        )


def test_missing_source_rows_raise_error(spark):
    landing = make_load("05-01", {}, {})
    progress = staged_loads(landed(spark, landing), ORDERS).since(None).progress
    with pytest.raises(MissingRowsError):
        staged_loads(landed(spark, landing[:1]), ORDERS).since(progress)


FIRST_ORDERS = make_load(
    "06-26",
    *(
        make_order(day, "regular", 10, "delivered", day)
        for day in ("06-10", "06-20", "06-25")
    ),
    make_order("undated", None, 3, "placed", None),
    {
        "order_id": "ahead",
        "customer_id": "hasty",
        "amount": 1,
        "order_time": "2027-06-22",
    },
)
LATER_ORDERS = make_load(
    "07-03",
    make_order("late", "regular", 7, "placed", "03-01"),
    make_order("new", None, 2, None, "07-02"),
)


def test_late_order_affects_only_its_date_and_customers_next_order_date(spark):
    orders, changed = (
        stage(landed(spark, landing), ORDERS)
        for landing in (FIRST_ORDERS, LATER_ORDERS)
    )
    affected = REPURCHASE_CYCLE.affected_dates(orders.union(changed), changed)
    days = [day and f"{day:%m-%d}" for (day,) in rows(affected)]
    assert days == [None, "03-01", "06-10", "07-02"]
