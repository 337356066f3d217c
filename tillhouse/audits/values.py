"""Data quality rule violations and hot key detection for staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.feeds import ORDERS, Feed
from tillhouse.models.rules import get_rules
from tillhouse.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    failing_columns,
    find_duplicate_values,
    find_unaccepted_values,
)

# A frequent-items sketch of this size has an error below 0.05% of the row count.
MAX_TRACKED_KEYS = 6000

# Midpoint of the required bounds: keys with at least 0.2% of rows must be reported, and keys
# below 0.1% must not be.
HOT_KEY_MIN_SHARE = 0.0015

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def find_null_violations(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one row for each staged row and column that violates a not-null rule."""
    failures = F.array(*failing_columns(get_rules(feed.staging_table, NOT_NULL)))
    return staged.select(
        F.lit(feed.staging_table).alias("relation"),
        F.explode(failures).alias("column_name"),
        F.col(feed.business_key).alias("business_key"),
        "loaded_at",
    ).dropna(subset="column_name")


def find_duplicate_keys(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate business keys in staging, with their row and load counts."""
    load_count = F.count_distinct("loaded_at").alias("loads")
    return find_duplicate_values(staged, feed.business_key, load_count).select(
        F.lit(feed.staging_table).alias("relation"),
        F.lit(feed.business_key).alias("column_name"),
        F.col(feed.business_key).alias("key_value"),
        "occurrences",
        "loads",
    )


def find_unknown_statuses(orders: DataFrame) -> DataFrame:
    """Return order statuses outside the accepted values, with counts and first/last load times."""
    (rule,) = get_rules(ORDERS.staging_table, ACCEPTED_VALUES)
    return find_unaccepted_values(
        orders,
        rule,
        F.count_distinct("order_id").alias("orders"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_hot_keys(keys: DataFrame) -> DataFrame:
    """Find each high-frequency ``key_value`` per ``dataset`` in one pass with bounded memory."""
    sketches = (
        keys.dropna(subset="key_value")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("dataset", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS})").alias(
                "sketch"
            ),
            F.count("*").alias("keyed_rows"),
        )
    )
    merged = sketches.groupBy("dataset").agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})").alias("sketch"),
        F.sum("keyed_rows").alias("keyed_rows"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_KEYS})")
    return merged.select(
        "dataset",
        F.inline(candidates).alias("key_value", "estimated_rows"),
        "keyed_rows",
    ).where(F.col("estimated_rows") >= HOT_KEY_MIN_SHARE * F.col("keyed_rows"))
