"""Queries for the full build, data quality checks, and feed and vault health reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import documents, landing, lateness, values, vault
from tillhouse.functions.hashing import hex_encode_binary_columns
from tillhouse.models.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDERS,
    union_feed_reports,
)
from tillhouse.models.rules import RULES
from tillhouse.models.vault import HUB_CUSTOMER, LINK_ORDER_CUSTOMER
from tillhouse.operators.daily import load_calendar
from tillhouse.operators.keys import union_all
from tillhouse.operators.quality import check_rules
from tillhouse.plans.build import build
from tillhouse.plans.inspection import describe_warehouse, read_relation
from tillhouse.plans.landing import import_landing
from tillhouse.plans.retraction import retract, count_row_changes
from tillhouse.plans.warehouse import RELATIONS, Warehouse
from tillhouse.queries.relations import open_source


def build_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Build and test all fifteen relations from scratch, and return their row and failure counts."""
    return build(Warehouse.scratch(spark), open_source(spark, source).landed).summary()


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the result of every declared column test."""
    results = check_rules(open_source(spark, source).tested_relations(), RULES)
    return Warehouse.scratch(spark).publish("quality_results", results)


def warehouse_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Build a warehouse and profile each column's type, nulls, distinct values and tests."""
    warehouse = Warehouse.scratch(spark)
    build(warehouse, open_source(spark, source).landed)
    return describe_warehouse(warehouse)


def retract_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows removed and added per relation when all duplicate deliveries are retracted."""
    warehouse = Warehouse.scratch(spark)
    import_landing(warehouse, open_source(spark, source).landed)
    build(warehouse)
    before = {name: read_relation(warehouse, name) for name in RELATIONS}
    retract(warehouse, duplicate_deliveries(spark, source))
    return count_row_changes(
        before, {name: read_relation(warehouse, name) for name in RELATIONS}
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find staged values that violate a not-null rule, including failed casts."""
    relations = open_source(spark, source)
    return union_all(
        values.find_null_violations(relations.staged(feed), feed) for feed in FEEDS
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate business keys in staging."""
    relations = open_source(spark, source)
    return union_all(
        values.find_duplicate_keys(relations.staged(feed), feed) for feed in FEEDS
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find order statuses that are not in the accepted list."""
    return values.find_unknown_statuses(open_source(spark, source).staged(ORDERS))


def check_orphan_links(spark: SparkSession, source: str) -> DataFrame:
    """Find links whose customer is missing from the hub or was loaded late."""
    relations = open_source(spark, source)
    links = relations.vault(LINK_ORDER_CUSTOMER)
    hub = relations.vault(HUB_CUSTOMER)
    return hex_encode_binary_columns(vault.find_orphan_links(links, hub))


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows written to history per feed and load, and report why the rest were skipped."""
    relations = open_source(spark, source)
    return union_feed_reports(
        lambda feed: vault.reconcile_loads(relations.staged(feed), feed)
    )


def profile_cast_failures(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing, null, unparsable and valid values of each source field."""
    relations = open_source(spark, source)
    return union_feed_reports(
        lambda feed: documents.count_cast_outcomes(relations.landed(feed), feed)
    )


def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the keys and JSON types in the landed documents, flagging those staging ignores."""
    relations = open_source(spark, source)
    return union_feed_reports(
        lambda feed: documents.profile_json_keys(relations.landed(feed), feed)
    )


def duplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Find files whose entire content was already loaded, under any file name."""
    relations = open_source(spark, source)
    fingerprints = union_feed_reports(
        lambda feed: documents.fingerprint_deliveries(relations.landed(feed))
    )
    return documents.find_duplicate_deliveries(fingerprints)


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the hot customer or product keys in each feed."""
    relations = open_source(spark, source)
    keys = {CUSTOMERS: "customer_id", ORDERS: "customer_id", INVENTORY: "product_id"}
    return values.find_hot_keys(
        union_feed_reports(
            lambda feed: relations.staged(feed).select(keys[feed]).toDF("key_value")
        )
    )


def feed_freshness(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report each feed's daily load volume, flagging days with no data or anomalous volume.

    All feeds share one calendar, which ends at the latest load of any feed or extends to ``as_of``.
    """
    relations = open_source(spark, source)
    load_times = {
        feed: relations.loads(feed).load_times.select("loaded_at") for feed in FEEDS
    }
    calendar = load_calendar(union_all(load_times.values()), including=as_of)
    return union_feed_reports(
        lambda feed: landing.daily_intake(load_times[feed], calendar)
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each feed's distribution of days between event time and load time."""
    relations = open_source(spark, source)
    return union_feed_reports(
        lambda feed: lateness.compute_lateness_distribution(
            relations.staged(feed), feed
        )
    )


def approx_lookback_sizing(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the lookback window needed to capture 50%, 95% and 99% of rows."""
    relations = open_source(spark, source)
    return union_feed_reports(
        lambda feed: lateness.compute_delay_percentiles(relations.staged(feed), feed),
        [ORDERS, INVENTORY],
    )


def lookback_missed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Report the order rows and revenue missed by a daily lookback refresh."""
    return lateness.count_missed_rows(open_source(spark, source).staged(ORDERS))


def lookback_drift_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare the revenue mart after a complete history of daily refreshes with a full build."""
    return lateness.compute_lookback_drift(open_source(spark, source).staged(ORDERS))


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Show how each day's reported orders and revenue changed as late rows arrived."""
    return lateness.compute_restatements(open_source(spark, source).staged(ORDERS))
