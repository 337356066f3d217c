"""Maintain the latest state of each order, and daily aggregates that include all late rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.analytics.sketches import daily_buyer_sketches
from tillhouse.functions.times import truncate_to_month
from tillhouse.models.marts import revenue_by_order_date
from tillhouse.models.orders import get_latest_states
from tillhouse.operators.daily import null_safe_isin, get_month_starts
from tillhouse.operators.increments import Loads
from tillhouse.operators.keys import upsert
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize


def upsert_current_orders(warehouse: Warehouse, loads: Loads) -> None:
    """Upsert new loads into ``current_orders``, rewriting only the affected month partitions.

    The same write records the old and new dates of the upserted orders in ``touched_dates``.
    """
    table = warehouse.table("current_orders")
    increment = loads.pending_for(table)
    if not increment:
        return
    states = get_latest_states(increment.rows).withColumn(
        "order_month", truncate_to_month("order_date")
    )
    existing_df = table.read_if_exists()
    if existing_df is None or increment.overlaps:
        table.replace(states, progress=increment.progress, touched_dates=None)
        return
    updates = materialize(states, "order-updates")
    replaced_df = existing_df.join(updates, "order_id", "left_semi")
    affected_dates_df = replaced_df.unionByName(updates).select(
        F.col("order_date").cast("string")
    )
    # Safe to collect: at most one row per calendar day.
    dates = [day for (day,) in affected_dates_df.distinct().collect()]
    months = get_month_starts(dates)
    merged_df = upsert(
        existing_df.where(null_safe_isin("order_month", months)), updates, "order_id"
    )
    table.replace_partitions(
        merged_df, months, progress=increment.progress, touched_dates=dates
    )


def refresh_touched_days(warehouse: Warehouse) -> None:
    """Update ``revenue_by_order_date`` to match a full build from ``current_orders``.

    Only dates affected since the last refresh are re-aggregated, regardless of age. An affected
    date with no remaining orders is deleted.
    """
    orders = warehouse.table("current_orders")
    mart = warehouse.table("revenue_by_order_date")
    processed_version = mart.properties.get("orders_version")
    version = orders.version
    if processed_version == version:
        return
    dates_per_version = [
        orders.properties_at(v).get("touched_dates") if orders.has_version(v) else None
        for v in range((processed_version or 0) + 1, version + 1)
    ]
    if processed_version is None or None in dates_per_version:
        mart.replace(
            revenue_by_order_date(orders.read(version)), orders_version=version
        )
        return
    dates = set().union(*dates_per_version)
    is_affected = null_safe_isin(
        "order_month", get_month_starts(dates)
    ) & null_safe_isin("order_date", dates)
    refreshed_df = revenue_by_order_date(orders.read(version).where(is_affected))
    unchanged_df = mart.read().where(~null_safe_isin("report_date", dates))
    mart.replace(unchanged_df.unionByName(refreshed_df), orders_version=version)


def update_buyer_sketches(warehouse: Warehouse, loads: Loads) -> None:
    """Merge new loads, including arbitrarily late rows, into ``daily_buyer_sketches``."""
    table = warehouse.table("daily_buyer_sketches")
    increment = loads.pending_for(table)
    if increment:
        existing_df = None if increment.overlaps else table.read_if_exists()
        table.replace(
            daily_buyer_sketches(increment.rows, existing_df),
            progress=increment.progress,
        )
