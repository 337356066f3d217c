"""Inventory queries: history, daily position, turnover and valuation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import inventory
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models.bitemporal import bitemporal_history
from tillhouse.models.feeds import INVENTORY
from tillhouse.models.inventory import stock_changes
from tillhouse.plans.inventory import snapshot_inventory
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import RUN_DATES, open_source, replay_loads


def inventory_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Build SCD Type 2 stock and cost history up to the first run date, then merge later loads."""
    warehouse = Warehouse.scratch(spark)
    for loads in replay_loads(
        open_source(spark, source).loads(INVENTORY), RUN_DATES[:1]
    ):
        snapshot_inventory(warehouse, loads)
    return warehouse.read("inventory_snapshot")


def inventory_bitemporal_history(spark: SparkSession, source: str) -> DataFrame:
    """Build stock history by count time (valid time) and load time (system time)."""
    history = bitemporal_history(open_source(spark, source).staged(INVENTORY))
    return Warehouse.scratch(spark).publish("inventory_bitemporal_history", history)


def detect_inventory_changes(
    spark: SparkSession, source: str, as_of: date = RUN_DATES[-1]
) -> DataFrame:
    """Classify products as new, changed, unchanged or absent in loads on or after ``as_of``."""
    return stock_changes(
        open_source(spark, source).staged(INVENTORY), timestamp_ntz_literal(as_of)
    )


def inventory_daily_position(spark: SparkSession, source: str) -> DataFrame:
    """Compute total stock and its value at the end of each day."""
    relations = open_source(spark, source)
    return inventory.compute_daily_positions(
        relations.inventory_history(), relations.calendar(INVENTORY)
    )


def inventory_turnover_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's turnover ratio: outbound units divided by average stock on hand."""
    relations = open_source(spark, source)
    return inventory.compute_turnover_ratios(
        relations.inventory_history(), relations.last_load(INVENTORY)
    )


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find each product's stockout periods and the reason each one ended."""
    return inventory.find_stockout_periods(
        open_source(spark, source).inventory_history()
    )


def inventory_abc(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products by stock value and assign ABC classes."""
    return inventory.assign_abc_classes(open_source(spark, source).open_inventory())


def inventory_average_cost(spark: SparkSession, source: str) -> DataFrame:
    """Value each product's stock at moving average cost."""
    return inventory.compute_moving_average_costs(
        open_source(spark, source).inventory_history()
    )
