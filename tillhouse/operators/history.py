"""SCD Type 2 operators that turn timestamped records into versions with validity intervals.

These operators expect one row per key and timestamp, which ``latest_per_key`` produces before the
shuffle. Each key's window is then bounded by the number of loads, regardless of its raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def history_window(key: str, time_col: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``time_col``."""
    return Window.partitionBy(key).orderBy(time_col)


def is_change(key: str, time_col: str, tracked: Sequence[str]) -> Column:
    """Check whether a row is its key's first or changes a ``tracked`` column (null-safe)."""
    tracked_values = F.struct(*tracked)
    return ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(history_window(key, time_col))
    )


def filter_changed_rows(
    df: DataFrame, key: str, time_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicates per key: A, A yields one row and A, B, A yields three."""
    return (
        df.withColumn("_opens", is_change(key, time_col, tracked))
        .where("_opens")
        .drop("_opens")
    )


def next_version_start(key: str, time_col: str) -> Column:
    """Return the start time of the key's next version, or null for its latest version."""
    return F.lead(time_col).over(history_window(key, time_col))


def merge_versions(
    updates: DataFrame,
    open_versions: DataFrame | None,
    key: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Merge ``updates``, each effective at its ``valid_from``, into a history's open versions.

    Returns the open versions, closed where the tracked columns have changed, and any subsequent
    versions. Keys without updates stay open. Updates that are not newer than the key's open
    version are ignored, so the merge is idempotent.
    """
    if open_versions is not None:
        combined = updates.withColumn("_stored", F.lit(False)).unionByName(
            open_versions.select(*updates.columns, F.lit(True).alias("_stored"))
        )
        open_valid_from = F.max(F.when(F.col("_stored"), F.col("valid_from")))
        unbounded_window = history_window(key, "valid_from").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        updates = (
            combined.withColumn("_since", open_valid_from.over(unbounded_window))
            .where("_stored OR _since IS NULL OR valid_from > _since")
            .drop("_stored", "_since")
        )
    versions = filter_changed_rows(updates, key, "valid_from", tracked)
    return versions.withColumn("valid_to", next_version_start(key, "valid_from"))
