"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import chunk_by_cost, get_lengths
from tillhouse.session import materialize

# Approximate amount of column data a task processes at a time, regardless of Spark's batch size.
CHUNK_SIZE = 1 << 20
# Spark's batches are 64 MB by default, and the JVM and each Python worker hold several of them.
ARROW_BATCH_BYTES = 1 << 21
# A batch includes the row that exceeds its limit. This headroom fits most batches in one chunk.
FULL_BATCH_CHUNK_SIZE = ARROW_BATCH_BYTES * 3 // 2
# A table with a few numeric columns stays below about 30 MB at this row count.
MAX_BROADCAST_ROWS = 400_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``ARROW_BATCH_BYTES``, unless a limit is already set."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_max_value(
    df: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Deduplicate (id, value) rows, keeping the maximum value for each non-null id.

    Duplicate ids are found first. If they are few enough to broadcast, only their values are shuffled.
    """
    counts = df.groupBy(id_column).count()
    duplicate_ids = materialize(counts.where("count > 1").select(id_column), "repeated")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = (
        df.join(duplicate_ids, id_column)
        .groupBy(id_column)
        .agg(F.max(value_column).alias(value_column))
    )
    return df.join(duplicate_ids, id_column, "left_anti").unionByName(deduplicated)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to bounded chunks of ``source``.

    Only ``source`` is sent to the Python workers. Existing columns with the same names are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    @F.arrow_udf(output_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_cost(get_lengths(batch), chunk_size):
                results = zip(compute(batch[chunk]), fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    new_names = {name.lower() for name in output_type.names}
    passthrough_columns = [
        name.replace("`", "``") for name in df.columns if name.lower() not in new_names
    ]
    # The generator blocks predicate pushdown, so filtering the result cannot re-evaluate the UDF.
    return df.select(
        *(f"`{name}`" for name in passthrough_columns),
        F.inline(F.array(compute_udf(source))),
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    # array_contains returns null if the array contains a null and the value is not found.
    has_nan = F.array_contains(vector.cast("array<double>"), math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(~has_nan & (is_bounded | (F.size(vector) == 0)), F.lit(False))
