"""Profiling and duplicate detection for a feed's raw JSON documents before staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.json_values import (
    json_type,
    extract_object_keys,
    parse_object_members,
)
from tillhouse.models.feeds import Feed, Field
from tillhouse.models.staging import extract_json_fields
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize


def count_cast_outcomes(landed: DataFrame, feed: Feed) -> DataFrame:
    """Count missing keys, JSON nulls, failed casts and successful casts for each field."""

    def count_outcomes(field: Field) -> Column:
        raw_value = F.col(field.key)
        null_count = F.count_if(
            raw_value.isNull() & F.array_contains("_keys", field.key)
        )
        non_null_count = F.count(raw_value)
        valid_count = F.count(field.cast(raw_value))
        return F.struct(
            F.lit(field.key).alias("json_key"),
            (F.count("*") - non_null_count - null_count).alias("missing_rows"),
            null_count.alias("null_rows"),
            (non_null_count - valid_count).alias("failed_rows"),
            valid_count.alias("good_rows"),
        )

    # Keys are only needed to distinguish JSON null from a missing key, so skip the second parse
    # for documents that do not contain "null".
    document = F.col("raw_data")
    keys = F.when(document.contains("null"), extract_object_keys(document)).alias(
        "_keys"
    )
    counts = extract_json_fields(landed, feed, keys).agg(
        F.array(*map(count_outcomes, feed.fields)).alias("all")
    )
    return counts.select(F.inline("all"))


def profile_json_keys(landed: DataFrame, feed: Feed) -> DataFrame:
    """Profile top-level keys by JSON type: row count, load time range and whether they are staged.

    If a document has duplicate keys, the last value is used, as in staging.
    """
    keys = F.map_keys("members")
    keys_if_duplicated = F.when(
        F.array_size(F.array_distinct(keys)) < F.array_size(keys), keys
    )
    later_keys = F.slice("repeating", F.col("position") + 2, F.array_size("repeating"))
    return (
        landed.select(
            "load_ts", parse_object_members(F.col("raw_data")).alias("members")
        )
        .withColumn("repeating", keys_if_duplicated)
        .select(
            "*", F.posexplode_outer("members").alias("position", "json_key", "value")
        )
        .dropna(subset="json_key")
        .where(
            F.col("repeating").isNull()
            | ~F.array_contains(later_keys, F.col("json_key"))
        )
        .groupBy("json_key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("load_ts").alias("first_loaded_at"),
            F.max("load_ts").alias("last_loaded_at"),
        )
        .withColumn("is_staged", F.col("json_key").isin(feed.keys))
    )


def fingerprint_deliveries(landed: DataFrame) -> DataFrame:
    """Compute a record count and content fingerprint for each delivery (one file in one load).

    The fingerprint is a pair of sums of 64-bit hashes. It is order-independent but sensitive to
    duplicates, and is partially aggregated before the shuffle, so no task holds a whole file.
    """

    def sum_hashes(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "raw_data").cast(DecimalType(28, 0)))

    return landed.groupBy("file_name", "load_ts").agg(
        F.count("*").alias("records"),
        F.array(sum_hashes(1), sum_hashes(2)).alias("fingerprint"),
    )


def find_duplicate_deliveries(fingerprints: DataFrame) -> DataFrame:
    """Find deliveries whose content duplicates an earlier delivery of the same dataset.

    ``fingerprints`` is the output of ``fingerprint_deliveries`` with a ``dataset`` column added.
    """
    content_key = F.struct("dataset", "records", "fingerprint")
    deliveries = materialize(
        fingerprints.withColumn("content", content_key), "deliveries"
    )
    delivery_key = F.struct("load_ts", "file_name")
    originals = (
        deliveries.groupBy("content")
        .agg(F.min(delivery_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(
            deliveries, originals, "content", spread_by="file_name", how="inner"
        )
        .where(delivery_key != F.col("original"))
        .select(
            "dataset",
            "file_name",
            "load_ts",
            "records",
            F.col("original.file_name").alias("original_file_name"),
            F.col("original.load_ts").alias("original_load_ts"),
        )
    )
