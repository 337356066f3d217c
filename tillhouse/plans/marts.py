"""Refresh stored marts with late-arriving data, either exactly or within a lookback window."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models.marts import Mart
from tillhouse.operators.daily import null_safe_isin
from tillhouse.operators.increments import Loads, Lookback
from tillhouse.operators.keys import upsert_in_one_pass
from tillhouse.plans.warehouse import Warehouse


def update_order_mart(
    warehouse: Warehouse, mart: Mart, orders: Loads, rebuild: bool = False
) -> None:
    """Update an order mart to match a full build, recomputing only the dates new rows can affect.

    Handles arbitrarily late or future-dated rows. Dates with no remaining rows are deleted.
    """
    table = warehouse.table(mart.name)
    rebuild = rebuild or not table.properties.get("progress")
    increment = orders.pending_for(table, rebuild)
    if not increment:
        return
    changed_df = increment.changed()
    if changed_df is None:
        daily_df = mart.in_full(orders.rows)
    else:
        affected_dates_df = mart.affected_dates(orders.rows, changed_df).selectExpr(
            "string(order_date)"
        )
        # Safe to collect: at most one row per calendar day.
        dates = [day for (day,) in affected_dates_df.collect()]
        unchanged_df = table.read().where(~null_safe_isin("report_date", dates))
        daily_df = unchanged_df.unionByName(mart.on_dates(orders.rows, dates))
    table.replace(daily_df, progress=increment.progress)


def refresh_mart(
    warehouse: Warehouse,
    mart: Mart,
    source_df: DataFrame,
    lookback: Lookback | None = None,
    run_id: str | None = None,
) -> None:
    """Refresh a mart from ``source_df``, or rebuild it if no lookback is given.

    A mart with no high-water mark aggregates all of ``source_df``, so an empty mart gets populated.

    A refresh advances the high-water mark, so it is not idempotent. Pass the same ``run_id`` when
    retrying an interrupted run to skip any mart that the run has already refreshed.
    """
    table = warehouse.table(mart.name)
    if run_id is not None and table.properties.get("run_id") == run_id:
        return
    existing_df = table.read_if_exists() if lookback else None
    cutoff = lookback.cutoff(existing_df, mart.mark) if lookback else None
    daily_df = upsert_in_one_pass(
        existing_df, mart.aggregate(source_df, cutoff), "report_date"
    )
    table.replace(daily_df, run_id=run_id, progress=None)
