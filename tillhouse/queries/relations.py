"""Query helpers for accessing warehouse relations and replaying incremental runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models.customers import customer_dimension
from tillhouse.models.feeds import CUSTOMERS, FEEDS, INVENTORY, ORDERS, Feed
from tillhouse.models.inventory import snapshot_each_load
from tillhouse.models.marts import DAILY_REVENUE, INVENTORY_MART
from tillhouse.models.orders import get_latest_states
from tillhouse.models.staging import staged_loads
from tillhouse.models.vault import (
    LINK_ORDER_CUSTOMER,
    RAW_VAULT,
    SAT_CUSTOMER,
    SAT_ORDER,
)
from tillhouse.operators.daily import load_calendar
from tillhouse.operators.increments import Loads
from tillhouse.operators.vault import Satellite, VaultTable
from tillhouse.plans.vault import read_satellite_versions
from tillhouse.plans.warehouse import Landing, Warehouse, open_landing_extract
from tillhouse.session import materialize, run_concurrently

# A replay runs a job with each date as an exclusive cutoff, then once more on all rows.
RUN_DATES = (date(2026, 6, 1), date(2026, 6, 16))

FEED_BY_MODEL = {model: feed for feed, models in RAW_VAULT.items() for model in models}


class Relations:
    """Warehouse relations derived on demand from landing rows."""

    def __init__(self, spark: SparkSession, landing: Landing):
        self.spark = spark
        self.landed = landing

    def loads(self, feed: Feed) -> Loads:
        return staged_loads(self.landed(feed), feed)

    def reusable_loads(self, feed: Feed, columns: Sequence[str] = ("*",)) -> Loads:
        """Materialize ``loads`` as typed Parquet for reuse, so documents are parsed only once."""
        return Loads(
            materialize(self.staged(feed).select(*columns), feed.staging_table)
        )

    def reusable_feeds(self, *feeds: Feed) -> list[Loads]:
        steps = {feed.name: partial(self.reusable_loads, feed) for feed in feeds}
        return list(run_concurrently(self.spark, steps).values())

    def staged(self, feed: Feed) -> DataFrame:
        return self.loads(feed).rows

    def vault(self, model: VaultTable) -> DataFrame:
        return model.new_rows(self.staged(FEED_BY_MODEL[model]))

    def versions(self, satellite: Satellite) -> DataFrame:
        """Return a satellite's rows with their business key."""
        return satellite.versions(self.staged(FEED_BY_MODEL[satellite]))

    def order_vault(self) -> tuple[DataFrame, DataFrame]:
        """Return order versions and order-customer links, parsing the orders only once."""
        orders = self.reusable_loads(ORDERS).rows
        return SAT_ORDER.versions(orders), LINK_ORDER_CUSTOMER.new_rows(orders)

    def customer_dimension(self) -> DataFrame:
        return customer_dimension(self.versions(SAT_CUSTOMER))

    def inventory_history(self) -> DataFrame:
        return snapshot_each_load(self.staged(INVENTORY))

    def open_inventory(self) -> DataFrame:
        return self.inventory_history().where("valid_to IS NULL")

    def order_states(self) -> DataFrame:
        return get_latest_states(self.staged(ORDERS))

    def calendar(self, feed: Feed) -> DataFrame:
        return load_calendar(self.loads(feed).load_times)

    def last_load(self, feed: Feed) -> Column:
        return self.loads(feed).latest_time()

    def tested_relations(self) -> Callable[[str], DataFrame]:
        """Return a function that looks up relations with data quality rules by name."""
        customers, orders, inventory = (
            loads.rows for loads in self.reusable_feeds(*FEEDS)
        )
        current_inventory = snapshot_each_load(inventory).where("valid_to IS NULL")
        relations_by_name = {
            CUSTOMERS.staging_table: customers,
            ORDERS.staging_table: orders,
            INVENTORY.staging_table: inventory,
            SAT_CUSTOMER.name: SAT_CUSTOMER.new_rows(customers),
            SAT_ORDER.name: SAT_ORDER.new_rows(orders),
            "dim_customer": customer_dimension(SAT_CUSTOMER.versions(customers)),
            DAILY_REVENUE.name: DAILY_REVENUE.aggregate(orders, None),
            INVENTORY_MART.name: INVENTORY_MART.aggregate(current_inventory, None),
        }
        return relations_by_name.__getitem__


class StoredRelations(Relations):
    """Warehouse relations read from the tables of a built warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.landed)
        self.warehouse = warehouse

    def loads(self, feed: Feed) -> Loads:
        return self.warehouse.staged_loads(feed)

    def reusable_loads(self, feed: Feed, columns: Sequence[str] = ("*",)) -> Loads:
        return self.loads(feed)

    def vault(self, model: VaultTable) -> DataFrame:
        return self.warehouse.read(model.name)

    def versions(self, satellite: Satellite) -> DataFrame:
        return read_satellite_versions(self.warehouse, satellite)

    def order_vault(self) -> tuple[DataFrame, DataFrame]:
        return self.versions(SAT_ORDER), self.vault(LINK_ORDER_CUSTOMER)

    def customer_dimension(self) -> DataFrame:
        return self.warehouse.read("dim_customer")

    def inventory_history(self) -> DataFrame:
        return self.warehouse.read("inventory_snapshot")

    def open_inventory(self) -> DataFrame:
        return self.warehouse.open_inventory()

    def tested_relations(self) -> Callable[[str], DataFrame]:
        return self.warehouse.read


def open_source(spark: SparkSession, source: str) -> Relations:
    """Return stored relations if the warehouse is built; otherwise derive them from landing rows."""
    warehouse = Warehouse(spark, source)
    if warehouse.table("dim_customer").version:
        return StoredRelations(warehouse)
    if any(warehouse.table(feed.landing_table).version for feed in FEEDS):
        return Relations(spark, warehouse.landed)
    return Relations(spark, open_landing_extract(spark, source))


def replay_loads(loads: Loads, run_dates: Sequence[date] = RUN_DATES) -> list[Loads]:
    """Return each run's input: the rows loaded before each of ``run_dates``, then all rows."""
    return [
        *(loads.before(timestamp_ntz_literal(run_date)) for run_date in run_dates),
        loads,
    ]
