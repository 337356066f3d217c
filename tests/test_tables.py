"""Tests for table storage: atomic writes, versioning and partitions."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import rows
from tillhouse.session import StepsFailed, materialize, run_concurrently, work_folder
from tillhouse.sources.tables import (
    ConcurrentWriteError,
    MissingTable,
    OpenRowsTable,
    Table,
)


def ids(df):
    return [value for (value,) in rows(df, "id")]


def test_appends_accumulate_and_replace_can_read_same_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), source="first")
    table.append(spark.range(2, 3), mark=7)
    table.replace(table.read().where("id > 0"))

    assert ids(table.read()) == [1, 2]
    assert ids(table.read(version=2)) == [0, 1, 2]
    assert table.properties == {"source": "first", "mark": 7}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "commit=00000001",
        "commit=00000002",
    ]


def test_reading_missing_table_raises_unless_schema_is_declared(spark, tmp_path):
    with pytest.raises(MissingTable):
        Table(spark, str(tmp_path)).read()
    assert ids(Table(spark, str(tmp_path), schema="id bigint").read()) == []


def test_interrupted_write_leaves_rows_and_properties_unchanged(
    spark, tmp_path, stopped_before
):
    table = Table(spark, str(tmp_path / "numbers"))
    table.append(spark.range(2), mark=1)
    with stopped_before("numbers"):
        table.replace(spark.range(5), mark=2)
    assert (ids(table.read()), table.properties) == ([0, 1], {"mark": 1})

    table.append(spark.range(2, 3))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 1, 2]
    assert len(table.unused_folders()) == 1


def test_detects_concurrent_write(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet

    def write_with_conflict(*args, **kwargs):
        monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
        table.append(spark.range(1))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_conflict)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5))
    assert ids(table.read()) == [0]


def test_partitions_can_be_replaced_and_emptied(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="part")
    numbers = spark.range(9).withColumn("part", F.nullif(F.col("id") % 3, F.lit(0)))
    table.append(numbers.where("id < 6"))
    table.replace_partitions(numbers.where("id = 7"), ["1", None])
    assert rows(table.read()) == [(2, 2), (5, 2), (7, 1)]

    table.replace_partitions(numbers.limit(0), ["1", "2"])
    assert (rows(table.read()), table.read().dtypes) == ([], numbers.dtypes)


def test_advance_replaces_open_rows_and_preserves_closed_rows(spark, tmp_path):
    table = OpenRowsTable(spark, str(tmp_path))
    assert table.open_rows() is None
    table.advance(spark.range(4), is_open=F.col("id") >= 2)
    table.advance(spark.range(3, 5), is_open=F.col("id") >= 4)
    assert (ids(table.closed_rows()), ids(table.open_rows())) == ([0, 1, 3], [4])
    assert table.read().columns == ["id"]


def test_compaction_preserves_rows_and_properties_and_skips_compacted_files(
    spark, tmp_path
):
    table = OpenRowsTable(spark, str(tmp_path))
    for step in range(4):
        table.advance(
            spark.range(step, step + 2), is_open=F.col("id") > step, batch_id=step
        )
        table.compact()

    assert (ids(table.closed_rows()), ids(table.open_rows())) == ([0, 1, 2, 3], [4])
    assert table.properties["batch_id"] == 3
    commit_dirs = {Path(path).parents[1].name for path in table.read().inputFiles()}
    assert commit_dirs == {"commit=00000003", "commit=00000006"}


def test_expire_only_removes_commits_from_current_run(spark, tmp_path, stopped_before):
    Table(spark, str(tmp_path / "numbers")).replace(spark.range(1))
    table = Table(spark, str(tmp_path / "numbers"))
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    with stopped_before("numbers"):
        table.replace(spark.range(5))

    table.expire(keep_versions=2)
    assert ids(table.read(version=3)) == [0, 1, 2]
    table.expire()
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "commit=00000001"
    ]
    assert ids(table.read()) == [0, 1, 2, 3]


def test_detects_missing_data_file(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(4, numPartitions=2))
    assert table.is_intact()
    next(tmp_path.glob("*/part-*")).unlink()
    assert not table.is_intact()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert ids(materialized) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "anything")


def test_failed_step_is_reported_without_stopping_other_steps(spark):
    finished = []
    with pytest.raises(StepsFailed) as exc_info:
        run_concurrently(
            spark, {"broken": lambda: 1 / 0, "sound": lambda: finished.append(True)}
        )
    assert (list(exc_info.value.errors), finished) == (["broken"], [True])


def test_compaction_skips_large_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(
        spark.range(1_200_000, numPartitions=2).select(F.xxhash64("id").alias("id"))
    )
    large_files = set(table.read().inputFiles())
    for _ in range(2):
        table.append(spark.range(4, numPartitions=2))
    for _ in range(2):
        table.compact()

    files = set(table.read().inputFiles())
    assert large_files < files
    assert (len(files), table.version, table.read().count()) == (3, 4, 1_200_008)


def test_hex_ids_compress_to_under_20_bytes_each(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(
        spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    column_metadata = (
        pq.read_metadata(next(tmp_path.glob("*/part-*"))).row_group(0).column(0)
    )
    assert column_metadata.total_compressed_size < 50_000 * 20
