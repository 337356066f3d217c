"""Audits of late-arriving data and its impact on marts refreshed with a lookback window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sketches import approx_percentile_columns
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.times import hours, truncate_to_month, seconds_between
from tillhouse.models.feeds import Feed
from tillhouse.operators.daily import daily_window
from tillhouse.operators.increments import LOOKBACK_HOURS
from tillhouse.session import materialize


def compute_lateness_distribution(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count rows by the number of days between event and load, with the cumulative share."""
    delay = F.datediff(F.to_date("loaded_at"), F.to_date(feed.event_time()))
    counts = staged.groupBy(delay.alias("days_late")).agg(
        F.count("*").alias("row_count")
    )
    has_event_date = F.col("days_late").isNotNull()
    window = Window.partitionBy(has_event_date)
    share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return counts.withColumn("cumulative_share", F.when(has_event_date, share))


def compute_delay_percentiles(staged: DataFrame, feed: Feed) -> DataFrame:
    """Estimate p50, p95 and p99 arrival delays per load month, for sizing the lookback window."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    delay_seconds = F.ceil(seconds_between(feed.event_time(), F.col("loaded_at"))).cast(
        "bigint"
    )
    return (
        staged.dropna(subset=feed.event_column)
        .withColumn("delay", F.greatest(delay_seconds, F.lit(0)))
        .groupBy(truncate_to_month("loaded_at").alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("delay") > 48 * 3600).alias("rows_over_48h"),
            *approx_percentile_columns("delay", percentiles),
        )
    )


def compute_restatements(orders: DataFrame) -> DataFrame:
    """Track how each order date's order count and revenue change across load dates."""
    dated_orders = orders.dropna(subset="order_date").select(
        F.col("order_date").alias("report_date"),
        F.to_date("loaded_at").alias("load_date"),
        "loaded_at",
        "order_id",
        "order_amount",
    )
    # Grouping sets compute each load date's additions and each order's first load date in one pass.
    grouping_sets = [["report_date", "load_date"], ["report_date", "order_id"]]
    grouped = dated_orders.groupingSets(
        grouping_sets, "report_date", "load_date", "order_id"
    ).agg(
        F.to_date(F.min("loaded_at")).alias("first_date"),
        F.count("*").alias("rows"),
        F.sum("order_amount").alias("amount"),
    )
    is_load_total = F.col("load_date").isNotNull()
    increments = (
        grouped.groupBy("report_date", "first_date")
        .agg(
            F.sum(F.when(is_load_total, F.col("rows"))).alias("rows_added"),
            sum_or_zero(F.when(is_load_total, F.col("amount"))).alias("revenue_added"),
            F.count("order_id").alias("orders_added"),
        )
        .withColumnRenamed("first_date", "load_date")
    )
    cumulative_window = daily_window("load_date", "report_date")
    return increments.select(
        "report_date",
        "load_date",
        F.row_number().over(cumulative_window).alias("revision"),
        "rows_added",
        "revenue_added",
        F.sum("orders_added").over(cumulative_window).alias("known_orders"),
        F.sum("revenue_added").over(cumulative_window).alias("known_revenue"),
    )


def count_missed_rows(
    orders: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Count rows per load date that an end-of-day refresh misses as older than its cutoff."""
    rows = _with_load_date(orders)
    is_missed = F.col("order_timestamp") < F.col("cutoff")
    return (
        rows.join(
            F.broadcast(_compute_daily_cutoffs(rows, lookback_hours)), "load_date"
        )
        .groupBy("load_date", "cutoff")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(is_missed).alias("rows_missed"),
            sum_or_zero(F.when(is_missed, F.col("order_amount"))).alias(
                "amount_missed"
            ),
            F.count_if(F.col("order_timestamp").isNull()).alias("rows_undated"),
        )
    )


def compute_lookback_drift(
    orders: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Compare a full rebuild of the revenue mart with one incremental refresh per load date.

    Refreshes are not replayed. Cutoffs never decrease, so a row is aggregated by every run from its
    load date through the last run whose cutoff still includes it. Each date retains the result of
    the last run that aggregated any of its rows.
    """
    rows = _with_load_date(orders)
    covering_runs = F.filter(
        "runs_within", lambda run: run["cutoff"] <= F.col("order_timestamp")
    )
    last_runs = {
        "exact": F.greatest("run_before", F.array_max(covering_runs)["run"]),
        "whole_day": F.greatest("run_before", F.array_max("runs_within")["run"]),
    }
    subtotals = (
        rows.join(
            F.broadcast(_match_runs_to_order_dates(rows, lookback_hours)), "order_date"
        )
        .groupBy(
            "order_date",
            "load_date",
            *(run.alias(mode) for mode, run in last_runs.items()),
        )
        .agg(F.count("*").alias("rows"), F.sum("order_amount").alias("amount"))
    )

    def is_in_mart(mode: str) -> Column:
        aggregated_until = F.when(F.col(mode) >= F.col("load_date"), F.col(mode))
        return aggregated_until == F.max(aggregated_until).over(
            Window.partitionBy("order_date")
        )

    in_mart = {"full": F.lit(True), **{mode: is_in_mart(mode) for mode in last_runs}}
    aggs = []
    for mode in in_mart:
        aggs += [
            F.sum(F.when(F.col(mode), F.col("rows")).otherwise(0)).alias(
                f"{mode}_rows"
            ),
            sum_or_zero(F.when(F.col(mode), F.col("amount"))).alias(f"{mode}_revenue"),
        ]
    return (
        subtotals.withColumns(in_mart)
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(*aggs)
    )


def _with_load_date(orders: DataFrame) -> DataFrame:
    """Add ``load_date`` and materialize the lookback audit columns, since they are read twice."""
    load_date = F.to_date("loaded_at").alias("load_date")
    return materialize(
        orders.select(load_date, "order_date", "order_timestamp", "order_amount"),
        "order-times",
    )


def _compute_daily_cutoffs(orders: DataFrame, lookback_hours: int) -> DataFrame:
    """Compute each load date's refresh cutoff. With one row per day, it is safe to broadcast."""
    daily_max = orders.groupBy("load_date").agg(
        F.max("order_timestamp").alias("latest")
    )
    prior_days_window = daily_window("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.max("latest").over(prior_days_window) - hours(lookback_hours)
    return daily_max.select("load_date", cutoff.alias("cutoff"))


def _match_runs_to_order_dates(orders: DataFrame, lookback_hours: int) -> DataFrame:
    """For each order date, find the last run with an earlier cutoff and all runs with one that day.

    Runs are identified by load date. The result grows only with the number of calendar days, so it
    is safe to broadcast.
    """
    runs = _compute_daily_cutoffs(orders, lookback_hours).select(
        F.to_date("cutoff").alias("order_date"),
        F.struct(F.col("load_date").alias("run"), "cutoff").alias("run"),
    )
    runs_by_date = (
        runs.unionByName(
            orders.select("order_date").distinct(), allowMissingColumns=True
        )
        .groupBy("order_date")
        .agg(
            F.collect_list("run").alias("runs_within"),
            F.max("run.run").alias("last_run"),
        )
    )
    # Runs without a cutoff have a null date. Nulls sort first, so they precede every order date.
    prior_days_window = daily_window("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_run = F.max("last_run").over(prior_days_window).alias("run_before")
    return runs_by_date.select("order_date", "runs_within", previous_run)
