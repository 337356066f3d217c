"""Staging queries: typed views, persisted orders, data quality validation and JSON export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.hashing import hex_encode_binary_columns
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS, Feed
from tillhouse.models.staging import publish_view
from tillhouse.plans.export import export_feeds, summarize_export
from tillhouse.plans.staging import gate_orders, store_staged
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import RUN_DATES, open_source, replay_loads
from tillhouse.session import work_folder


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return typed, hashed customer records and publish them as the ``stg_customers`` view."""
    return _publish_staging_view(spark, source, CUSTOMERS)


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return typed, hashed order records and publish them as the ``stg_orders`` view."""
    return _publish_staging_view(spark, source, ORDERS)


def stg_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return typed, hashed inventory records and publish them as the ``stg_inventory`` view."""
    return _publish_staging_view(spark, source, INVENTORY)


def store_staged_orders(
    spark: SparkSession, source: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Append staged orders to monthly partitions incrementally and summarize each month."""
    warehouse = Warehouse.scratch(spark)
    for loads in replay_loads(open_source(spark, source).loads(ORDERS), run_dates):
        store_staged(warehouse, ORDERS, loads)
    return (
        warehouse.read(ORDERS.staging_table)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("loaded_at").alias("loads"),
            sum_or_zero("order_amount").alias("total_amount"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def quarantine_invalid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Validate order rows and summarize them by load date, failed columns and destination."""
    warehouse = Warehouse.scratch(spark)
    gate_orders(warehouse, open_source(spark, source).landed(ORDERS))
    published = warehouse.read("published_orders").withColumns(
        {"failed_columns": F.lit(""), "destination": F.lit("published")}
    )
    quarantined = warehouse.read("quarantined_orders").drop("raw_data")
    return (
        published.unionByName(
            quarantined.withColumn("destination", F.lit("quarantined"))
        )
        .groupBy(
            F.to_date("loaded_at").alias("load_date"), "failed_columns", "destination"
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("order_amount").alias("total_amount"),
        )
    )


def write_json_batches(spark: SparkSession, source: str) -> DataFrame:
    """Export all three feeds as JSON batch files and return a summary of their contents."""
    export_dir = work_folder(spark, "export")
    export_feeds(spark, open_source(spark, source).loads, export_dir)
    return summarize_export(spark, export_dir)


def _publish_staging_view(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    return hex_encode_binary_columns(
        publish_view(open_source(spark, source).staged(feed), feed)
    )
