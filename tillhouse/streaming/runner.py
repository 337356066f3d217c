"""Shared helpers for streaming jobs: the landing source, checkpointing and exactly-once writes.

Jobs expect complete loads in load order, which is how the landing job commits them. Time-based
logic uses the load time in the data, so results do not depend on batch boundaries or restarts.

Most jobs store their state in a table and update it with joins and window functions. Unlike a
per-key Python callback, this runs in the JVM. It also commits state and output in a single write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.feeds import Feed
from tillhouse.plans.warehouse import LANDING_SCHEMA, Warehouse
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import COMMIT_PREFIX, Table

# The file source ignores files this much older than the newest file. The default is one week.
MAX_FILE_AGE = "36500d"

# A running job expires the old table versions it wrote. Retain this many for in-flight readers.
KEPT_VERSIONS = 12


def landing_stream(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Stream the rows appended to a landing table. Each commit becomes visible atomically."""
    table = warehouse.table(feed.landing_table)
    path = table.path
    if stale_folders := [f for f in table.unused_folders() if f"/{COMMIT_PREFIX}" in f]:
        raise RuntimeError(
            f"A stream would read superseded rows too. Remove {stale_folders} first."
        )
    FileSystem(warehouse.spark, path).make_folder(path)
    reader = warehouse.spark.readStream.schema(LANDING_SCHEMA)
    return reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE).parquet(
        path
    )


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Warehouse, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the job's warehouse checkpoint.

    If ``every`` is a trigger interval such as ``'5 minutes'``, the job keeps running. Otherwise it
    processes all available data and stops.
    """
    # Use a separate Warehouse instance so this job never expires another job's in-progress writes.
    warehouse = Warehouse(warehouse.spark, warehouse.root)
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(warehouse, batch_df, batch_id)
        if (batch_id + 1) % KEPT_VERSIONS == 0:
            warehouse.expire(KEPT_VERSIONS)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(**trigger)
        .start()
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table and must be skipped on replay."""
    last_batch_id = table.properties.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {last_batch_id} but the stream is at {batch_id}. "
            "Its checkpoint has been lost or replaced."
        )
    return last_batch_id == batch_id


def latest_load_time(batch_df: DataFrame) -> Column:
    """Return the batch's maximum load time as a literal column, null if the batch is empty."""
    (max_load_ts,) = batch_df.agg(F.max("load_ts").cast("string")).first()
    return F.lit(max_load_ts).cast("timestamp_ntz")
