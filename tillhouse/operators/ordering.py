"""Running totals and lagged values over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize


def with_running_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lagged values per key, without forcing each key into a single task.

    ``totals`` maps a new column to the non-null expression that it sums through the current row; a
    sum of ones is the row number. ``previous`` maps a new column to the column that it lags. With
    an empty ``key`` all rows form one sequence.

    Rows are range-partitioned evenly, regardless of key boundaries. Each partition is computed
    independently, then its first key is adjusted by the carry-over from earlier partitions.
    """
    previous = previous or {}
    local_window = Window.partitionBy("_slice", *key).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    local_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*key, *order, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .select(
            *df.columns,
            *(
                F.sum(expr).over(running_window).alias(name)
                for name, expr in totals.items()
            ),
            *(
                F.lag(column).over(local_window).alias(name)
                for name, column in previous.items()
            ),
            "_slice",
            F.lag("_slice").over(local_window).isNull().alias("_starts"),
            F.lead("_slice").over(local_window).isNull().alias("_ends"),
        ),
        "slices",
    )

    key_window = Window.partitionBy(*key).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_values = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            F.lag(column).over(key_window).alias(name)
            for name, column in previous.items()
        ),
    )
    join_key = F.struct("_slice", *key)
    # Only one key can span each boundary, so this has fewer rows than there are shuffle partitions.
    carry_df = (
        local_df.where("_ends")
        .select(
            join_key.alias("_part"),
            carry_values.alias("_carry"),
            F.row_number().over(key_window).alias("_nth"),
        )
        .where("_nth > 1")
    )

    carry = F.col("_carry")
    return local_df.join(
        F.broadcast(carry_df), join_key == F.col("_part"), "left"
    ).select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(carry[name], F.lit(0))).alias(name)
            for name in totals
        ),
        *(
            F.when(F.col("_starts"), carry[name]).otherwise(F.col(name)).alias(name)
            for name in previous
        ),
    )
