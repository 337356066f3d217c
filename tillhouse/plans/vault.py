"""Load and repair the raw vault, and rebuild the customer dimension from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.customers import customer_dimension
from tillhouse.models.feeds import CUSTOMERS, ORDERS
from tillhouse.models.vault import (
    HUB_CUSTOMER_MULTI_SOURCE,
    RAW_VAULT,
    SAT_CUSTOMER,
    union_customer_ids,
)
from tillhouse.operators.increments import Increment, Loads, recompute_changed_keys
from tillhouse.operators.keys import union_all
from tillhouse.operators.vault import LOADED_AT, Satellite, VaultTable
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently


def load_vault_table(
    warehouse: Warehouse, model: VaultTable, loads: Loads, rebuild: bool = False
) -> Increment | None:
    """Append new rows from ``loads`` to a vault table and return the processed increment.

    Previously processed loads are not read again. Keys with out-of-order or retracted rows are
    repaired in the same write that records the progress.
    """

    def build_new_rows(
        staged_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        return model.new_rows(model.gathered(staged_df), existing_df)

    table = warehouse.table(model.name)
    increment = loads.pending_for(table, rebuild)
    if increment and increment.overlaps:
        df = increment.repair_derived(table, model.hash_key, build_new_rows)
        table.replace(df, progress=increment.progress)
    elif increment:
        df = build_new_rows(increment.rows, table.read_if_exists())
        table.append(df, progress=increment.progress)
    return increment


def load_multi_source_hub(
    warehouse: Warehouse, customers: Loads, orders: Loads
) -> None:
    """Load the customer IDs from both feeds into the multi-source hub."""
    load_times = union_all(
        feed.load_times.select(LOADED_AT) for feed in (customers, orders)
    )
    retraction_count = customers.retractions + orders.retractions
    combined_loads = Loads(
        union_customer_ids(customers.rows, orders.rows), load_times, retraction_count
    )
    load_vault_table(warehouse, HUB_CUSTOMER_MULTI_SOURCE, combined_loads)


def load_raw_vault(warehouse: Warehouse, customers: Loads, orders: Loads) -> None:
    """Load both hubs, the link and both satellites, and log the run in ``vault_load_log``.

    Each table tracks its own progress, so a rerun completes a run interrupted between tables.
    """
    loads = {CUSTOMERS: customers, ORDERS: orders}
    steps = {
        model.name: partial(load_vault_table, warehouse, model, loads[feed])
        for feed, models in RAW_VAULT.items()
        for model in models
    }
    run_concurrently(warehouse.spark, steps)
    log_vault_run(warehouse)


def backfill_satellite(
    warehouse: Warehouse,
    satellite: Satellite,
    staged_df: DataFrame,
    backfill_df: DataFrame,
) -> DataFrame:
    """Backfill a satellite's history with ``backfill_df``, the omitted rows of ``staged_df``.

    Returns every version from before or after the backfill, with the ``action`` taken on it:
    'inserted', 'removed' or 'kept'.
    """
    table = warehouse.table(satellite.name)
    before_df = table.read()
    table.replace(
        recompute_changed_keys(
            before_df, staged_df, backfill_df, satellite.hash_key, satellite.new_rows
        )
    )

    join_keys = [satellite.hash_key, LOADED_AT, satellite.hashdiff]
    joined_df = before_df.select(*join_keys, F.lit(True).alias("was")).join(
        table.read().select(*join_keys, F.lit(True).alias("is")),
        join_keys,
        "full_outer",
    )
    action = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("is").isNull(), "removed")
        .otherwise("kept")
    )
    return joined_df.select(*join_keys, action.alias("action"))


def read_satellite_versions(warehouse: Warehouse, satellite: Satellite) -> DataFrame:
    """Read a satellite and join it to its hub."""
    return satellite.with_hub(
        warehouse.read(satellite.name), warehouse.read(satellite.hub.name)
    )


def rebuild_customer_dimension(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``dim_customer`` from the current hub and satellite."""
    dimension = customer_dimension(read_satellite_versions(warehouse, SAT_CUSTOMER))
    return warehouse.publish("dim_customer", dimension)


def log_vault_run(warehouse: Warehouse) -> None:
    """Log each vault table's row count, attributing any rows not yet logged to this run."""
    log = warehouse.table("vault_load_log")
    names = [model.name for models in RAW_VAULT.values() for model in models]
    counts = union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("relation"), F.count("*").alias("rows_stored")
        )
        for name in names
    ).withColumn("rows_appended", F.col("rows_stored"))
    if log.version:
        logged_df = log.read().select(
            "relation", (-F.col("rows_appended")).alias("rows_appended")
        )
        counts = counts.unionByName(logged_df, allowMissingColumns=True)
    run_number = log.properties.get("runs", 0) + 1
    entries = counts.groupBy(F.lit(run_number).alias("run_number"), "relation").agg(
        F.sum("rows_appended").alias("rows_appended"),
        F.max("rows_stored").alias("rows_stored"),
    )
    log.append(entries, runs=run_number)
