"""Aggregate the order stream into a live daily revenue mart and finalized daily totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.amounts import total, sum_where
from tillhouse.functions.times import hours
from tillhouse.models.feeds import ORDERS
from tillhouse.models.orders import is_delivered
from tillhouse.models.staging import HASHES, stage
from tillhouse.operators.increments import LOOKBACK_HOURS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import cached, run_concurrently
from tillhouse.streaming.runner import (
    is_batch_committed,
    landing_stream,
    latest_load_time,
    start_job,
)

DAILY_ORDER_KEY = ["report_date", "order_id"]


def start_daily_revenue(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``live_daily_revenue`` and route late or undated rows to ``late_orders``.

    Lateness is measured against each row's own load time rather than an event-time watermark,
    which a single future-dated row would advance past all valid rows.
    """
    order_stream = landing_stream(warehouse, ORDERS)
    return start_job(warehouse, "daily_revenue", order_stream, add_revenue, every)


def add_revenue(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the revenue mart.

    ``counted_orders`` holds the distinct-count state: the order IDs for days that are still open.
    It is written last, so a replay after a failure still reads the pre-batch state.
    """
    state_table = warehouse.table("counted_orders")
    if is_batch_committed(state_table, batch_id):
        return
    mart = warehouse.table("live_daily_revenue")
    late_table = warehouse.table("late_orders")
    counted_df = state_table.read_if_exists()
    with cached(stage(landed, ORDERS).drop(*HASHES[ORDERS])) as orders_df:
        valid_df = orders_df.where(_is_on_time()).withColumnRenamed(
            "order_date", "report_date"
        )
        daily_df = _merge_orders_into_mart(mart.read_if_exists(), valid_df, counted_df)
        writes = {
            mart: lambda: mart.replace(daily_df, batch_id=batch_id),
            late_table: lambda: late_table.append(
                orders_df.where(~_is_on_time()), batch_id=batch_id
            ),
        }
        pending_tables = [
            table for table in writes if not is_batch_committed(table, batch_id)
        ]
        run_concurrently(
            warehouse.spark, {table.path: writes[table] for table in pending_tables}
        )

        ids_df = valid_df.select(*DAILY_ORDER_KEY).dropna()
        ids_df = ids_df if counted_df is None else ids_df.unionByName(counted_df)
        first_open_day = F.to_date(latest_load_time(landed) - hours(LOOKBACK_HOURS))
        is_open = first_open_day.isNull() | (F.col("report_date") >= first_open_day)
        state_table.replace(ids_df.where(is_open).distinct(), batch_id=batch_id)


def start_closed_days(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Append each day's revenue to ``closed_days`` exactly once, when no on-time row can change it.

    Days are finalized by load time. A future-dated row does not advance the cutoff and stays in
    state until its day closes. Late rows, undated rows and rows for an already closed day are
    routed to ``uncounted_orders``.
    """
    return start_job(
        warehouse, "day_closing", landing_stream(warehouse, ORDERS), close_days, every
    )


def close_days(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into ``open_days`` and finalize the days before the cutoff.

    ``open_days`` has one row per day and order. It is written last, so a replay after a failure
    still reads the pre-batch state.
    """
    state_table = warehouse.table("open_days")
    if is_batch_committed(state_table, batch_id):
        return
    closed_table = warehouse.table("closed_days")
    uncounted_table = warehouse.table("uncounted_orders")
    prev_cutoff = F.lit(state_table.properties.get("open_from")).cast("date")
    batch_cutoff = F.to_date(F.max("load_ts") - hours(LOOKBACK_HOURS))
    (cutoff,) = landed.agg(F.greatest(prev_cutoff, batch_cutoff).cast("string")).first()
    is_final = F.col("report_date") < F.lit(cutoff).cast("date")
    is_valid = _is_on_time() & ~(F.col("order_date") < prev_cutoff).eqNullSafe(True)

    with cached(stage(landed, ORDERS).drop(*HASHES[ORDERS])) as orders_df:
        valid_df = orders_df.where(is_valid).withColumnRenamed(
            "order_date", "report_date"
        )
        agg_df = valid_df.groupBy(*DAILY_ORDER_KEY).agg(*_order_aggregates())
        if state_table.version:
            agg_df = (
                agg_df.unionByName(state_table.read())
                .groupBy(*DAILY_ORDER_KEY)
                .agg(*_rollup_aggregates())
            )
        by_day = agg_df.where(is_final).groupBy("report_date")
        outputs = {
            closed_table: by_day.agg(
                F.count("order_id").alias("total_orders"), *_rollup_aggregates()
            ),
            uncounted_table: orders_df.where(~is_valid),
        }
        writes = {
            table.path: partial(table.append, output_df, batch_id=batch_id)
            for table, output_df in outputs.items()
            if not is_batch_committed(table, batch_id)
        }
        run_concurrently(warehouse.spark, writes)
        state_table.replace(
            agg_df.where(~is_final), batch_id=batch_id, open_from=cutoff
        )


def _is_on_time() -> Column:
    event_time = F.col("order_timestamp")
    return event_time.isNotNull() & (
        event_time >= F.col("loaded_at") - hours(LOOKBACK_HOURS)
    )


def _order_aggregates() -> list[Column]:
    return [
        total("order_amount").alias("daily_revenue"),
        sum_where(is_delivered(), "order_amount").alias("delivered_revenue"),
        F.max("order_timestamp").alias("last_order_processed_at"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        total("daily_revenue").alias("daily_revenue"),
        total("delivered_revenue").alias("delivered_revenue"),
        F.max("last_order_processed_at").alias("last_order_processed_at"),
    ]


def _merge_orders_into_mart(
    mart_df: DataFrame | None, orders_df: DataFrame, counted_df: DataFrame | None
) -> DataFrame:
    agg_df = orders_df.groupBy(*DAILY_ORDER_KEY).agg(*_order_aggregates())
    is_new = F.col("order_id").isNotNull()
    if counted_df is not None:
        agg_df = agg_df.join(
            counted_df.withColumn("is_counted", F.lit(True)), DAILY_ORDER_KEY, "left"
        )
        is_new &= F.col("is_counted").isNull()
    agg_df = agg_df.withColumn("total_orders", is_new.cast("bigint"))
    if mart_df is not None:
        agg_df = mart_df.unionByName(agg_df.select(*mart_df.columns))
    return agg_df.groupBy("report_date").agg(
        F.sum("total_orders").alias("total_orders"), *_rollup_aggregates()
    )
