"""Staging layer: one typed, hashed row per raw document, with no filtering or deduplication."""

from __future__ import annotations

from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_key, surrogate_key, surrogate_key_sql
from tillhouse.functions.json_values import extract_object_fields
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS, Feed
from tillhouse.operators.increments import Loads

# Each feed's hash columns and their input columns. Hashes are computed after casting, so the
# amounts 100 and 100.0 produce the same hash.
HASHES = {
    CUSTOMERS: {
        "hash_customer_id": ("customer_id",),
        "customer_hashdiff": ("customer_name", "email"),
    },
    ORDERS: {
        "hash_order_id": ("order_id",),
        "hash_customer_id": ("customer_id",),
        "hash_order_customer_id": ("order_id", "customer_id"),
        "order_hashdiff": ("order_status", "order_amount", "payment_method"),
    },
    INVENTORY: {"hash_product_id": ("product_id",)},
}


def extract_json_fields(
    landing_df: DataFrame, feed: Feed, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols`` and extract one string column per JSON key of the feed.

    The fields are expanded with a generator to block predicate pushdown. With a plain projection,
    every filter on a field would parse the document again.
    """
    fields = extract_object_fields(F.col("raw_data"), feed.keys)
    return landing_df.select(*passthrough_cols, F.inline_outer(F.array(fields)))


def stage(landing_df: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Transform batch or streaming landing rows into hashes, typed fields and load metadata.

    Any ``passthrough_cols`` from the landing table are appended at the end.
    """
    casts, staged_cols = _expressions(feed, landing_df.sparkSession.sparkContext)
    extracted_df = extract_json_fields(
        landing_df, feed, "file_name", "load_ts", *passthrough_cols
    )
    return extracted_df.select(
        *casts, "file_name", "load_ts", *passthrough_cols
    ).select(*staged_cols, *passthrough_cols)


def load_times(landing_df: DataFrame) -> DataFrame:
    """Return ``source_file_name`` and ``loaded_at`` for every row without parsing the JSON."""
    return landing_df.selectExpr(
        "file_name AS source_file_name", "load_ts AS loaded_at"
    )


def staged_loads(landing_df: DataFrame, feed: Feed) -> Loads:
    """Return a feed's staged rows and load times for incremental processing."""
    return Loads(stage(landing_df, feed), load_times(landing_df))


def hash_definitions(feed: Feed) -> dict[str, str]:
    """Map each of a feed's hash columns to the SQL that computes it from the typed fields."""
    template = "{}" if feed is INVENTORY else "unhex({})"
    return {
        name: template.format(surrogate_key_sql(*input_cols))
        for name, input_cols in HASHES[feed].items()
    }


def select_view_columns(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the columns exposed by the staging view. Only vault feeds include the file name."""
    return staged_df.drop("source_file_name" if feed is INVENTORY else "order_month")


def publish_view(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Register staged rows as the temporary view ``stg_<feed>``."""
    view = select_view_columns(staged_df, feed)
    view.createOrReplaceTempView(feed.staging_table)
    return view


@cache
def _expressions(
    feed: Feed, context: SparkContext
) -> tuple[list[Column], list[Column]]:
    """Build a feed's cast and staging expressions. This is slow, so it is cached per context."""
    casts = [field.cast(F.col(field.key)).alias(field.column) for field in feed.fields]
    # Products have no hub, so their hash remains a hex string.
    hash_fn = surrogate_key if feed is INVENTORY else hash_key
    staged_cols = [
        hash_fn(*input_cols).alias(name) for name, input_cols in HASHES[feed].items()
    ]
    for field in feed.fields:
        staged_cols.append(F.col(field.column))
        if field.column == "order_timestamp":
            staged_cols.append(F.to_date(field.column).alias("order_date"))
    staged_cols += [
        F.col("file_name").alias("source_file_name"),
        F.col("load_ts").alias("loaded_at"),
    ]
    return casts, staged_cols
