"""Export staged records as JSON batch files, for another warehouse or a replay."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.feeds import FEEDS, Feed, union_feed_reports
from tillhouse.operators.increments import Loads
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.batch_files import BatchStore, folder_date
from tillhouse.sources.json_export import (
    RECORDS_PER_FILE,
    build_batch_files,
    write_files,
)


def export_feeds(
    spark: SparkSession,
    read_staged: Callable[[Feed], Loads],
    root: str,
    feeds: Sequence[Feed] = FEEDS,
    records_per_file: int = RECORDS_PER_FILE,
) -> dict[str, int]:
    """Write all staged rows under ``root`` and return the number of new files per feed.

    Records use their source field names, so values round-trip through landing and staging.
    Previously exported loads produce no new files.
    """

    def export_feed(feed: Feed) -> int:
        record = F.struct(
            *(field.source_value().alias(field.key) for field in feed.fields)
        )
        return write_files(
            build_batch_files(read_staged(feed), feed.name, record, records_per_file),
            root,
        )

    return run_concurrently(
        spark, {feed.name: partial(export_feed, feed) for feed in feeds}
    )


def summarize_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the exported files and summarize them by dataset and folder date."""
    store = BatchStore(spark, root)
    files_df = materialize(
        store.list_files([feed.name for feed in FEEDS]), "exported-files"
    )

    def summarize_feed(feed: Feed) -> DataFrame:
        event_field = feed.event_field
        schema = f"array<struct<{feed.business_key} string, {event_field.key} string>>"
        records_df = store.read(files_df.where(F.col("dataset") == feed.name)).select(
            folder_date(F.col("file_name")).alias("batch_date"),
            F.from_json("text", schema, {"mode": "FAILFAST"}).alias("records"),
        )
        return (
            records_df.select(
                "batch_date", F.posexplode_outer("records").alias("position", "record")
            )
            .select("batch_date", "position", "record.*")
            .withColumn(event_field.column, event_field.cast(F.col(event_field.key)))
            .groupBy("batch_date")
            .agg(
                F.count("position").alias("records"),
                F.count_distinct(feed.business_key).alias("distinct_keys"),
                F.max(feed.event_time()).alias("latest_event_time"),
                F.count_if(F.col("position") == 0).alias("files"),
                (F.max("position") + 1).cast("bigint").alias("largest_file_records"),
            )
        )

    return union_feed_reports(summarize_feed)
