"""Optional tables outside the default build. Each job refreshes one in an existing warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F

from tillhouse.analytics.identity import cluster_by_email
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models import vault
from tillhouse.models.bitemporal import bitemporal_history
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS
from tillhouse.plans import orders
from tillhouse.plans.staging import gate_orders
from tillhouse.plans.vault import load_multi_source_hub, read_satellite_versions
from tillhouse.plans.warehouse import Warehouse


def _build_published_orders(warehouse: Warehouse) -> None:
    gate_orders(warehouse, warehouse.landed(ORDERS))


def _build_multi_source_hub(warehouse: Warehouse) -> None:
    load_multi_source_hub(warehouse, *map(warehouse.staged_loads, (CUSTOMERS, ORDERS)))


def _build_current_orders(warehouse: Warehouse) -> None:
    orders.upsert_current_orders(warehouse, warehouse.staged_loads(ORDERS))


def _build_revenue_by_order_date(warehouse: Warehouse) -> None:
    _build_current_orders(warehouse)
    orders.refresh_touched_days(warehouse)


def _build_buyer_sketches(warehouse: Warehouse) -> None:
    orders.update_buyer_sketches(warehouse, warehouse.staged_loads(ORDERS))


def _build_order_facts(warehouse: Warehouse) -> None:
    versions = read_satellite_versions(warehouse, vault.SAT_ORDER)
    links, dimension = map(warehouse.read, ("link_order_customer", "dim_customer"))
    warehouse.publish(
        "fact_orders", vault.build_order_facts(versions, links, dimension)
    )


def _build_order_pit(warehouse: Warehouse) -> None:
    """Update ``pit_order``. In-order loads cannot change closed snapshots, so write only later ones."""
    table = warehouse.open_rows_table("pit_order")
    satellite = warehouse.table(vault.SAT_ORDER.name)
    version = satellite.version
    properties = table.properties
    if properties.get("satellite_version") == version:
        return
    last_load = satellite.properties["progress"]["loaded_through"]
    versions = read_satellite_versions(warehouse, vault.SAT_ORDER)
    pit_df = vault.build_order_pit(versions, F.lit(last_load).cast("timestamp_ntz"))
    is_open = F.col("snapshot_at") > F.lit(last_load).cast("timestamp_ntz")
    progress = {"satellite_version": version, "closed_through": last_load}
    if properties.get("closed_through") and satellite.read_appended(
        properties["satellite_version"], version
    ):
        new_snapshots_df = pit_df.where(
            F.col("snapshot_at") > timestamp_ntz_literal(properties["closed_through"])
        )
        table.advance(new_snapshots_df, is_open, **progress)
    else:
        table.replace(pit_df.withColumn("is_open", is_open), **progress)


def _build_bitemporal_inventory(warehouse: Warehouse) -> None:
    history = bitemporal_history(warehouse.read(INVENTORY.staging_table))
    warehouse.publish("inventory_bitemporal_history", history)


def _build_link_effectivity(warehouse: Warehouse) -> None:
    intervals = vault.build_link_effectivity(warehouse.read(ORDERS.staging_table))
    warehouse.publish("link_effectivity", intervals)


def _build_customer_clusters(warehouse: Warehouse) -> None:
    warehouse.publish(
        "customer_clusters", cluster_by_email(warehouse.read(CUSTOMERS.staging_table))
    )


OPTIONAL_TABLES: dict[str, Callable[[Warehouse], None]] = {
    "published_orders": _build_published_orders,
    "hub_customer_multi_source": _build_multi_source_hub,
    "current_orders": _build_current_orders,
    "revenue_by_order_date": _build_revenue_by_order_date,
    "daily_buyer_sketches": _build_buyer_sketches,
    "fact_orders": _build_order_facts,
    "pit_order": _build_order_pit,
    "inventory_bitemporal_history": _build_bitemporal_inventory,
    "link_effectivity": _build_link_effectivity,
    "customer_clusters": _build_customer_clusters,
}
