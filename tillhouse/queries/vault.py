"""Raw vault tables and downstream models. Hashes are stored as 16 bytes and returned as hex."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.hashing import hex_encode_binary_columns
from tillhouse.functions.times import format_timestamp
from tillhouse.models import vault
from tillhouse.models.feeds import CUSTOMERS, ORDERS
from tillhouse.operators.vault import VaultTable
from tillhouse.plans import vault as jobs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import (
    FEED_BY_MODEL,
    RUN_DATES,
    open_source,
    replay_loads,
)
from tillhouse.session import run_concurrently


def hub_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer in the customer feed, with its first load time and source."""
    return _load_incrementally(spark, source, vault.HUB_CUSTOMER)


def hub_order(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per order, with its first load time and source."""
    return _load_incrementally(spark, source, vault.HUB_ORDER)


def link_order_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per distinct order-customer pair."""
    return _load_incrementally(spark, source, vault.LINK_ORDER_CUSTOMER)


def sat_customer_details(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of each customer's name and email."""
    return _load_incrementally(spark, source, vault.SAT_CUSTOMER)


def sat_order_details(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of each order's status, amount and payment method."""
    return _load_incrementally(spark, source, vault.SAT_ORDER)


def hub_customer_multi_source(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer in the customer or order feed, with its first source feed."""
    relations = open_source(spark, source)
    warehouse = Warehouse.scratch(spark)
    runs = zip(
        replay_loads(relations.loads(CUSTOMERS)), replay_loads(relations.loads(ORDERS))
    )
    for customers, orders in runs:
        jobs.load_multi_source_hub(warehouse, customers, orders)
    return hex_encode_binary_columns(
        warehouse.read(vault.HUB_CUSTOMER_MULTI_SOURCE.name)
    )


def load_raw_vault(
    spark: SparkSession, source: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Load all five vault tables incrementally, repeat the last run and return the load log."""
    relations = open_source(spark, source)
    warehouse = Warehouse.scratch(spark)
    customers, orders = relations.reusable_feeds(CUSTOMERS, ORDERS)
    for run in [
        *zip(replay_loads(customers, run_dates), replay_loads(orders, run_dates)),
        (customers, orders),
    ]:
        jobs.load_raw_vault(warehouse, *run)
    return warehouse.read("vault_load_log")


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the SCD Type 2 customer dimension from the stored hub and satellite.

    ``valid_to`` is returned as a string because year 9999 is outside the pandas timestamp range.
    """
    customers = open_source(spark, source).loads(CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        {
            model.name: partial(jobs.load_vault_table, warehouse, model, customers)
            for model in vault.RAW_VAULT[CUSTOMERS]
        },
    )
    dimension = jobs.rebuild_customer_dimension(warehouse)
    return dimension.withColumn("valid_to", format_timestamp(dimension["valid_to"]))


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per order, joined to the customer version valid when the link was loaded."""
    relations = open_source(spark, source)
    facts = vault.build_order_facts(
        *relations.order_vault(), relations.customer_dimension()
    )
    return hex_encode_binary_columns(
        Warehouse.scratch(spark).publish("fact_orders", facts)
    )


def pit_order(spark: SparkSession, source: str) -> DataFrame:
    """Build the point-in-time (PIT) table of each order's valid version at each month end."""
    relations = open_source(spark, source)
    versions = relations.versions(vault.SAT_ORDER)
    pit_df = vault.build_order_pit(versions, relations.last_load(ORDERS))
    table = Warehouse.scratch(spark).open_rows_table("pit_order")
    table.advance(pit_df, is_open=pit_df["snapshot_at"] > relations.last_load(ORDERS))
    return table.read()


def link_effectivity(spark: SparkSession, source: str) -> DataFrame:
    """Return the load-time intervals during which each order-customer link was effective."""
    intervals = vault.build_link_effectivity(open_source(spark, source).staged(ORDERS))
    return Warehouse.scratch(spark).publish("link_effectivity", intervals)


def _load_incrementally(
    spark: SparkSession, source: str, model: VaultTable
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for loads in replay_loads(open_source(spark, source).loads(FEED_BY_MODEL[model])):
        jobs.load_vault_table(warehouse, model, loads)
    return hex_encode_binary_columns(warehouse.read(model.name))
