"""Keyed operations: deduplication, new-key filtering, upserts and change detection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import MAX_HOT_KEYS

# Caps the size of the broadcast Bloom filter. The false positive rate is 1% for a batch of
# 20 million keys, and higher for larger batches.
BLOOM_WORDS = 2**22
BLOOM_BITS_PER_KEY = 4

# Approximate row count at which a key is hot. Sampling affects only row routing, not results.
HOT_KEY_ROWS = 20_000
HOT_KEY_SAMPLE = 0.001


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this as a group limit that also runs before the shuffle, so each task sends at most
    one row per key, however many rows a hot key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order`` columns, ranking nulls lowest."""
    return first_per_key(df, key, [F.desc(name) for name in order])


def repartition_by_key(
    df: DataFrame, key: Column, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by a non-null key, so that later windows over the key need no further shuffle.

    Rows are shuffled in load order, in which file names compress very well.
    Rows with hot keys first go through ``deduplicate``, which drops the redundant ones.
    """
    if not _is_broadcastable(df):
        sample_df = df.select(key.alias("key")).sample(HOT_KEY_SAMPLE, seed=0)
        hot_df = (
            sample_df.groupBy("key")
            .count()
            .where(F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        )
        if hot_keys := [
            row.key for row in hot_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        ]:
            is_hot = key.isin(hot_keys)
            df = df.where(~is_hot).unionByName(deduplicate(df.where(is_hot)))
    return df.repartition(key)


def bloom_semi_join(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``batch_df``, plus false positives, without shuffling ``df``.

    Use this to prefilter a large table before joining it to a small batch. Null keys match.
    """
    return _bloom_join(df, batch_df, key, "left_semi")


def bloom_anti_join(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the exact complement of ``bloom_semi_join``. No key is split between the two."""
    return _bloom_join(df, batch_df, key, "left_anti")


def bloom_prefilter(
    stored: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_semi_join``, unless ``stored`` is too small to justify rescanning the batch."""
    return (
        stored if _is_broadcastable(stored) else bloom_semi_join(stored, batch_df, key)
    )


def exclude_keys(df: DataFrame, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``batch_df``, shuffling only the Bloom filter matches."""
    keys_df = batch_df.select(*key).distinct()
    if _is_broadcastable(df):
        return df.join(keys_df, list(key), "left_anti").select(*df.columns)
    false_positives_df = bloom_semi_join(df, batch_df, key).join(
        keys_df, list(key), "left_anti"
    )
    return bloom_anti_join(df, batch_df, key).unionByName(false_positives_df)


def filter_new_keys(
    df: DataFrame,
    stored: DataFrame | None,
    key: Sequence[str],
    deduplicate_keys: bool = False,
) -> DataFrame:
    """Return rows whose key is not yet stored. Set ``deduplicate_keys`` if stored keys can repeat."""
    if stored is None:
        return df
    keys_df = bloom_prefilter(stored.select(*key), df, key)
    return df.join(
        keys_df.distinct() if deduplicate_keys else keys_df, list(key), "left_anti"
    )


def upsert(stored: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Fully replace stored rows whose key is in ``updates`` and insert new keys, with no deletes.

    Null keys match each other.
    """
    if stored is None:
        return updates
    keys_df = updates.select(F.col(key).alias("_key"))
    unmatched_df = stored.join(
        keys_df, F.col(key).eqNullSafe(F.col("_key")), "left_anti"
    )
    return unmatched_df.unionByName(updates)


def upsert_in_one_pass(
    stored: DataFrame | None, updates: DataFrame, key: str
) -> DataFrame:
    """Upsert with a single evaluation of ``updates``, at the cost of shuffling the stored rows.

    Suited to a small table, such as a daily mart, whose updates are expensive to compute.
    """
    if stored is None:
        return updates
    union_df = updates.withColumn("_age", F.lit(0)).unionByName(
        stored.withColumn("_age", F.lit(1))
    )
    return first_per_key(union_df, [key], ["_age"]).drop("_age")


def classify_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Label each key 'new', 'absent', 'changed' or 'unchanged', with its old and new values.

    Each side must have one row per non-null key. Comparisons are null-safe.
    """
    joined_df = old_df.select(key, F.struct(*compare_cols).alias("old")).join(
        new_df.select(key, F.struct(*compare_cols).alias("new")), key, "full_outer"
    )
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "absent")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compare_cols
        for side in ("old", "new")
    ]
    return joined_df.select(key, change_type.alias("change_type"), *value_cols)


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the planner's file-based size estimate is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _bloom_join(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join to a blocked Bloom filter of the batch's keys, held as a table of nonzero 64-bit words."""
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {BLOOM_WORDS})"
    bit_offsets = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)"
        for n in range(BLOOM_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)
    bloom_df = batch_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"_word = {word_index} AND ({mask}) & ~_bits = 0"),
        how,
    )
