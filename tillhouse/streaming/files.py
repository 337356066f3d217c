"""Monitor the date directories and ingest batch files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.feeds import FEED_BY_NAME
from tillhouse.plans.landing import land_listed
from tillhouse.plans.warehouse import FILE_WATCH, Warehouse
from tillhouse.sources.batch_files import BatchStore
from tillhouse.streaming.runner import start_job


def start_ingest(
    warehouse: Warehouse, root: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the files under ``root``, using each file's modification time as the load time.

    Ingested files are tracked in ``file_log``, which is shared with the batch job. As a result,
    neither job reloads the other's files, replays are idempotent, and no single node has to hold
    all file names in memory.
    """
    store = BatchStore(warehouse.spark, root)

    def ingest_batch(warehouse: Warehouse, files_df: DataFrame, batch_id: int) -> None:
        land_listed(warehouse, store, files_df, load_ts=F.col("modified_at"))

    file_stream = store.stream_files(list(FEED_BY_NAME))
    return start_job(warehouse, FILE_WATCH, file_stream, ingest_batch, every)
