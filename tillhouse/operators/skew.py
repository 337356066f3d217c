"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and it
never splits a window. These joins salt the hot keys explicitly and leave all other keys unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000
MIN_ROWS_PER_SALT = 1000
SALTS_PER_PARTITION = 8


def salt_hot_keys(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, so that they can be joined on (key, _salt) without skew.

    A hot key's facts are salted by the hash of ``spread_by``, which is deterministic across task
    retries, and its lookup rows are replicated for every salt.
    """
    num_partitions = int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.least(
        F.ceil(F.col("count") / MIN_ROWS_PER_SALT),
        F.lit(num_partitions * SALTS_PER_PARTITION),
    )
    hot_keys_df = F.broadcast(
        facts_df.groupBy(key)
        .count()
        .where(F.col("count") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(F.col(key).alias("_hot_key"), salts_per_key.alias("_salts"))
    )
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = facts_df.join(hot_keys_df, is_hot, "left").select(
        *facts_df.columns, F.pmod(F.xxhash64(spread_by), salt_count).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, is_hot, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt"),
    )
    return salted_df, replicated_df


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join many facts to a few lookup rows per key. ``spread_by`` should vary within a key."""
    salted_df, replicated_df = salt_hot_keys(facts_df, lookup_df, key, spread_by)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Join each fact to the ``values`` of its key's latest version with ``valid_from <= time``.

    Unmatched facts get nulls. Facts and versions are unioned and sorted by time, so the cost grows
    with the sum of their row counts rather than the product, as it would in a range join.
    """
    lookup_df = versions_df.dropna(subset=key).select(
        key, F.col("valid_from").alias(time), F.struct(*values).alias("_version")
    )
    salted_df, replicated_df = salt_hot_keys(facts_df, lookup_df, key, spread_by)
    union_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)
    is_fact = F.col("_version").isNull()
    running_window = (
        Window.partitionBy(key, "_salt")
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_df.withColumn(
            "_valid", F.last("_version", ignorenulls=True).over(running_window)
        )
        .where(is_fact)
        .select(*facts_df.columns, "_valid.*")
    )
