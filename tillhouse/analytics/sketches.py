"""Approximate active buyer counts and order value percentiles using mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_month

# 2^15 HyperLogLog registers: at most 32 KB a day, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
TRAILING_DAYS = (1, 7, 30)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_percentile_columns(
    column: str, percentiles: Mapping[str, float]
) -> list[Column]:
    """Return named percentile columns from one shared sketch. Each estimate is an input value."""
    estimates = F.percentile_approx(
        column, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def daily_buyer_sketches(
    orders: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build a row count and buyer HLL sketch per order date, merged with ``existing`` if given."""
    # Hash the ID first because the sketch ignores empty strings, which are valid IDs.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K)
    daily_sketches = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(F.count("*").alias("order_rows"), buyer_sketch.alias("buyers"))
    )
    if existing is None:
        return daily_sketches
    return (
        existing.unionByName(daily_sketches)
        .groupBy("report_date")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over the trailing periods ending on each day with orders."""

    def estimate_trailing_buyers(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("buyers")))
        return F.hll_sketch_estimate(merged).alias(f"customers_{days}d")

    day_offsets = F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1))
    return (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("report_date", "age").alias("report_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("order_rows"))).alias("order_rows"),
            *map(estimate_trailing_buyers, TRAILING_DAYS),
        )
        .dropna(subset="order_rows")
    )


def estimate_amount_percentiles(states: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values by month and payment method."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        states.dropna(subset=["order_date", "order_amount"])
        .groupBy(truncate_to_month("order_date").alias("order_month"), "payment_method")
        .agg(
            F.count("*").alias("orders"),
            *approx_percentile_columns("order_amount", percentiles),
        )
    )
