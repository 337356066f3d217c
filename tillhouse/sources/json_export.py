"""Sink that writes JSON batch files in the format read by the landing job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.increments import Loads
from tillhouse.session import materialize
from tillhouse.sources.batch_files import SUFFIX, dated_folder
from tillhouse.sources.filesystem import FileSystem

RECORDS_PER_FILE = 10_000

# Each load is hashed into buckets (the ``share`` column) that fill about this fraction of a file.
# A bucket that exceeds the per-file record limit is split into two files.
TARGET_FILL_RATIO = 0.95


def build_batch_files(
    loads: Loads, dataset: str, record: Column, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Serialize ``record`` structs into JSON arrays and return (file_path, file_text) rows.

    Each file contains records from a single load and is placed in that load date's directory. Its
    name and content depend only on that load's rows, so re-exporting a load, alone or with others,
    produces the same files.
    """
    bucket_count = F.ceil(F.count("*") / (records_per_file * TARGET_FILL_RATIO)).alias(
        "shares"
    )
    # Materialize so Spark knows the table's actual size and can broadcast it if small enough.
    large_loads = materialize(
        loads.load_times.groupBy("loaded_at").agg(bucket_count).where("shares > 1"),
        "large-loads",
    )

    # Duplicate records would all hash to one bucket. To avoid skew, shuffle them as
    # (record, count) chunks of at most ``records_per_file`` records.
    record_count = F.col("count")
    chunks = (
        loads.rows.groupBy("loaded_at", F.to_json(record).alias("json"))
        .count()
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), record_count - 1, F.lit(records_per_file))),
        )
        .withColumn(
            "count", F.least(record_count - F.col("skipped"), F.lit(records_per_file))
        )
        .join(large_loads, "loaded_at", "left")
        .withColumn(
            "share",
            F.pmod(F.xxhash64("json", "skipped"), F.coalesce("shares", F.lit(1))),
        )
        .repartition("loaded_at", "share")
    )
    bucket_window = Window.partitionBy("loaded_at", "share").orderBy("json", "skipped")
    files = (
        chunks.withColumn("end", F.sum(record_count).over(bucket_window))
        .withColumn(
            "position",
            F.explode(F.sequence(F.col("end") - record_count, F.col("end") - 1)),
        )
        .groupBy(
            "loaded_at",
            "share",
            F.floor(F.col("position") / records_per_file).alias("part"),
        )
        .agg(F.array_join(F.sort_array(F.collect_list("json")), ",").alias("records"))
    )
    hash_inputs = (
        F.col(name).cast("string") for name in ("loaded_at", "share", "part", "records")
    )
    file_name = F.concat(
        F.lit("batch_"), F.md5(F.concat_ws("|", *hash_inputs)), F.lit(SUFFIX)
    )
    directory = dated_folder(F.lit(dataset), F.to_date("loaded_at"))
    return files.select(
        F.concat_ws("/", directory, file_name).alias("file_path"),
        F.concat(F.lit("["), "records", F.lit("]")).alias("file_text"),
    )


def write_files(files: DataFrame, root: str) -> int:
    """Write (file_path, file_text) rows under ``root`` and return the number of new files.

    Spark's writers do not support custom file names, so tasks write the files directly. Each file
    is written to a temporary path and renamed once complete, and existing files are skipped, which
    makes task retries idempotent.
    """
    fs, base_path = FileSystem(files.sparkSession, root).for_tasks(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files_written = 0
        for batch in batches:
            for file_path, file_text in zip(batch["file_path"], batch["file_text"]):
                target_path = f"{base_path}/{file_path}"
                if fs.get_file_info(target_path).type != FileType.NotFound:
                    continue
                directory = target_path.rpartition("/")[0]
                temp_path = f"{directory}/.{uuid.uuid4().hex}.tmp"
                fs.create_dir(directory)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(file_text.as_buffer())
                fs.move(temp_path, target_path)
                files_written += 1
        yield pa.record_batch({"written": [files_written]})

    counts = files.select("file_path", "file_text").mapInArrow(
        write_partition, "written bigint"
    )
    return counts.agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]
