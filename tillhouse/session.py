"""Spark session setup, the shared working directory and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import FileSystem

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # INT96, the default, has no statistics, so lookback filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Daily runs write mostly small files. By default, each would count as 4 MB of input.
    "spark.sql.files.openCostInBytes": "256k",
    # Cap file listing for file streams, which by default uses up to 10,000 single-file tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A build generates several hundred classes, which every subsequent run reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark resends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class StepsFailed(RuntimeError):
    """One or more steps of a job failed. ``errors`` maps each step's name to its exception."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared working directory as Parquet and read them back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size
    statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    root = _shared_root(spark)
    temp_dir = FileSystem(spark, root).make_temporary_folder(root, prefix)
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed.

    The cache is populated eagerly so that concurrent writes do not each compute the rows.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle.

    A failing step does not stop the others; ``StepsFailed`` is raised once all have finished.
    """
    results, errors = try_run_concurrently(spark, steps)
    if errors:
        raise StepsFailed(errors) from next(iter(errors.values()))
    return results


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> tuple[dict[str, Result], dict[str, BaseException]]:
    """Like ``run_concurrently``, but return ``(results, errors)`` instead of raising."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    return {
        name: future.result() for name, future in futures.items() if name not in errors
    }, errors
