from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_landing
from tests.helpers import collect_shuffle_metrics, write_extract
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.filesystem import FileSystem


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone so that tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tillhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write an extract of edge-case rows and return its directory."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_landing(seed=1)
    )


@pytest.fixture
def settings(spark):
    """Override Spark SQL configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stopped_before(monkeypatch):
    """Inject a failure between writing and committing a table, and expect the job to raise."""

    @contextmanager
    def fail_before_commit(table: str) -> Iterator[None]:
        original_rename = FileSystem.rename

        def fail_or_rename(fs: FileSystem, source: str, target: str) -> None:
            if f"/{table}/" in target:
                raise OSError("stopped by the test")
            original_rename(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "rename", fail_or_rename)
            yield

    return fail_before_commit


@pytest.fixture
def shuffled_by_writes(monkeypatch) -> list[tuple[list[str], int]]:
    """Record ``collect_shuffle_metrics`` output for every DataFrame written as Parquet."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_metrics.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_metrics
