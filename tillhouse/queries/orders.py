"""Order queries: latest state, purchase sequence, status history and order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import orders
from tillhouse.analytics.revenue import compute_revenue_cube
from tillhouse.analytics.sketches import estimate_amount_percentiles
from tillhouse.models.feeds import ORDERS
from tillhouse.models.orders import SEQUENCE_COLUMNS, customer_sequence
from tillhouse.models.vault import SAT_ORDER
from tillhouse.plans.orders import upsert_current_orders
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import open_source, replay_loads


def current_orders(spark: SparkSession, source: str) -> DataFrame:
    """Upsert orders incrementally and return each order's latest state."""
    warehouse = Warehouse.scratch(spark)
    for loads in replay_loads(open_source(spark, source).loads(ORDERS)):
        upsert_current_orders(warehouse, loads)
    return warehouse.read("current_orders").drop("order_month")


def order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Return each order row's per-customer sequence number and days since the previous row."""
    loads = open_source(spark, source).reusable_loads(ORDERS, SEQUENCE_COLUMNS)
    return customer_sequence(loads.rows)


def order_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Return when each order was first recorded as placed, shipped, delivered and cancelled."""
    return orders.build_order_lifecycles(open_source(spark, source).versions(SAT_ORDER))


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize status transitions and the time orders spent in the preceding status."""
    return orders.summarize_status_transitions(
        open_source(spark, source).versions(SAT_ORDER)
    )


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and revenue of orders still open at the end of each day."""
    relations = open_source(spark, source)
    return orders.compute_daily_backlog(
        relations.versions(SAT_ORDER), relations.calendar(ORDERS)
    )


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return orders, buyers and revenue by month, status and payment method, with all subtotals."""
    return compute_revenue_cube(open_source(spark, source).order_states())


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate percentiles of order value by month and payment method."""
    return estimate_amount_percentiles(open_source(spark, source).order_states())
