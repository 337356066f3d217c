"""SCD Type 2 history of each product's stock and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import surrogate_key, version_key
from tillhouse.operators.history import merge_versions
from tillhouse.operators.keys import (
    classify_changes,
    repartition_by_key,
    latest_per_key,
)

# A change in these staging columns creates a version. A name or timestamp change alone does not.
TRACKED = ("stock", "unit_cost")

# Sort columns for deduplicating a product's reports within a load; the highest row is kept.
PRECEDENCE = ("updated_at", "stock", "unit_cost", "product_name")


def stock_value() -> Column:
    """Return a version's stock quantity multiplied by its unit cost, without rounding."""
    return F.col("stock_quantity") * F.col("unit_cost")


def snapshot_each_load(
    reports: DataFrame, open_versions: DataFrame | None = None
) -> DataFrame:
    """Return the open versions and their successors, applying one snapshot per load."""
    return _merge_snapshot(_one_per_load(reports), F.col("loaded_at"), open_versions)


def snapshot_stored_loads(
    reports: DataFrame, open_versions: DataFrame | None = None
) -> DataFrame:
    """Run ``snapshot_each_load``, trading one of two shuffles for a scan on the initial build."""
    if open_versions is None:
        reports = repartition_by_key(
            _keyed(reports), F.col("product_id"), _one_per_load
        )
    return snapshot_each_load(reports, open_versions)


def snapshot_once(
    reports: DataFrame, as_of: Column, open_versions: DataFrame | None = None
) -> DataFrame:
    """Return the open versions and their successors after one snapshot of the latest reports."""
    latest_reports = latest_per_key(
        _keyed(reports), ["product_id"], ["loaded_at", *PRECEDENCE]
    )
    return _merge_snapshot(latest_reports, as_of, open_versions)


def stock_changes(reports: DataFrame, cutoff: Column) -> DataFrame:
    """Compare each product's latest report loaded before ``cutoff`` with its latest since."""
    flagged = _keyed(reports).withColumn("is_new", F.col("loaded_at") >= cutoff)
    latest = latest_per_key(
        flagged, ["product_id", "is_new"], ["loaded_at", "updated_at", *TRACKED]
    )
    return classify_changes(
        latest.where("NOT is_new"), latest.where("is_new"), "product_id", TRACKED
    )


def _keyed(reports: DataFrame) -> DataFrame:
    return reports.dropna(subset="product_id")


def _one_per_load(reports: DataFrame) -> DataFrame:
    return latest_per_key(_keyed(reports), ["product_id", "loaded_at"], PRECEDENCE)


def _merge_snapshot(
    latest_reports: DataFrame, valid_from: Column, open_versions: DataFrame | None
) -> DataFrame:
    updates = latest_reports.select(
        "product_id",
        "product_name",
        F.col("stock").alias("stock_quantity"),
        "unit_cost",
        F.col("updated_at").alias("product_updated_at"),
        "loaded_at",
        valid_from.alias("valid_from"),
    )
    versions = merge_versions(
        updates, open_versions, "product_id", tracked=["stock_quantity", "unit_cost"]
    )
    return versions.select(
        version_key("product_id").alias("scd_id"),
        surrogate_key("product_id").alias("hash_product_id"),
        "*",
    )
