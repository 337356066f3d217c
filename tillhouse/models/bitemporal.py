"""Bitemporal stock history, tracking both valid time and transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.keys import latest_per_key, union_all
from tillhouse.operators.neighbours import find_neighbours_as_of_arrival
from tillhouse.session import materialize


def bitemporal_history(reports: DataFrame) -> DataFrame:
    """Build one row per product, valid-time interval and transaction-time interval.

    A stock count is valid until the next count known at the time. A late-arriving count splits the
    interval it falls in, a correction supersedes its values, and an unchanged resend adds no rows.
    Both end timestamps are exclusive, and null while open. Reports with a null ``product_id`` or
    ``updated_at`` are dropped.

    The full timeline is never rebuilt per load, as a new count can only shorten its predecessor.
    """
    period_key = ["product_id", "effective_from"]
    valid_reports = reports.dropna(subset=["product_id", "updated_at"]).selectExpr(
        "product_id",
        "updated_at AS effective_from",
        "loaded_at AS known_from",
        "struct(stock AS stock_quantity, unit_cost) AS counted",
    )
    stock_counts = materialize(
        latest_per_key(valid_reports, [*period_key, "known_from"], ["counted"]),
        "counts",
    )

    by_effective_time = stock_counts.groupBy(
        "product_id", F.unix_micros("effective_from")
    )
    neighbours = find_neighbours_as_of_arrival(
        by_effective_time.agg(F.min("known_from")).toDF("key", "time", "known")
    )
    period_ends = neighbours.selectExpr(
        "key AS product_id",
        "known AS known_from",
        "stack(2, before, time, time, after) AS (effective_from, ends_at)",
    ).withColumns(
        {name: F.timestamp_micros(name) for name in ("effective_from", "ends_at")}
    )
    version_window = Window.partitionBy(*period_key).orderBy("known_from")
    state = F.struct("effective_to", "counted")
    return (
        union_all([stock_counts, period_ends.dropna()], fill_missing=True)
        .groupBy(*period_key, "known_from")
        .agg(F.max("counted").alias("counted"), F.min("ends_at").alias("ends_at"))
        .withColumn("effective_to", F.min("ends_at").over(version_window))
        .withColumn("counted", F.last("counted", ignorenulls=True).over(version_window))
        .withColumn("is_change", ~state.eqNullSafe(F.lag(state).over(version_window)))
        .where("is_change")
        .withColumn("known_to", F.lead("known_from").over(version_window))
        .select(*period_key, "effective_to", "known_from", "known_to", "counted.*")
    )
