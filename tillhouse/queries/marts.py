"""Daily marts, built with a full refresh or refreshed incrementally with late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.revenue import add_trailing_revenue
from tillhouse.models import marts
from tillhouse.models.feeds import INVENTORY, ORDERS
from tillhouse.models.orders import get_latest_states
from tillhouse.operators.increments import Loads, Lookback
from tillhouse.plans import orders as order_jobs
from tillhouse.plans.inventory import snapshot_inventory
from tillhouse.plans.marts import refresh_mart
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import open_source, replay_loads
from tillhouse.session import materialize, run_concurrently

HOURLY_LOOKBACK = Lookback(whole_days=False)


def mart_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return the order count, booked revenue and delivered revenue per day."""
    return _build_full_mart(spark, source, marts.DAILY_REVENUE)


def kpi_revenue_realization(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each day's booked revenue that was delivered."""
    return _build_full_mart(spark, source, marts.REVENUE_REALIZATION)


def kpi_repeat_purchase_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each day's revenue that comes from repeat purchases."""
    return _build_full_mart(spark, source, marts.REPEAT_SHARE)


def kpi_repurchase_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean number of days since each customer's previous order, per day."""
    return _build_full_mart(spark, source, marts.REPURCHASE_CYCLE)


def mart_inventory_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Return the product count, units in stock and stock value by last change date."""
    return _refresh_inventory_mart(
        spark, [open_source(spark, source).loads(INVENTORY)], None
    )


def refresh_daily_revenue(
    spark: SparkSession, source: str, lookback: Lookback | None = HOURLY_LOOKBACK
) -> DataFrame:
    """Build ``mart_daily_revenue`` incrementally. ``lookback=None`` forces a full refresh."""
    return _refresh_marts(spark, source, [marts.DAILY_REVENUE], lookback)[0]


def refresh_revenue_realization(
    spark: SparkSession, source: str, lookback: Lookback | None = HOURLY_LOOKBACK
) -> DataFrame:
    """Build ``kpi_revenue_realization`` incrementally."""
    return _refresh_marts(spark, source, [marts.REVENUE_REALIZATION], lookback)[0]


def refresh_repeat_purchase_share(
    spark: SparkSession, source: str, lookback: Lookback | None = HOURLY_LOOKBACK
) -> DataFrame:
    """Build ``kpi_repeat_purchase_share`` incrementally."""
    return _refresh_marts(spark, source, [marts.REPEAT_SHARE], lookback)[0]


def refresh_repurchase_cycle(
    spark: SparkSession, source: str, lookback: Lookback | None = HOURLY_LOOKBACK
) -> DataFrame:
    """Build ``kpi_repurchase_cycle`` incrementally."""
    return _refresh_marts(spark, source, [marts.REPURCHASE_CYCLE], lookback)[0]


def refresh_inventory_turnover(
    spark: SparkSession, source: str, lookback: Lookback | None = HOURLY_LOOKBACK
) -> DataFrame:
    """Build ``mart_inventory_turnover`` incrementally. Stale dates remain in the result."""
    return _refresh_inventory_mart(
        spark, replay_loads(open_source(spark, source).loads(INVENTORY)), lookback
    )


def refresh_marts_whole_days(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the four order marts with a midnight-aligned lookback and join them by date."""
    mart_dfs = _refresh_marts(
        spark, source, marts.ORDER_MARTS, Lookback(whole_days=True)
    )
    return marts.join_marts_by_date(mart_dfs)


def refresh_touched_days(spark: SparkSession, source: str) -> DataFrame:
    """Build daily revenue from deduplicated orders, refreshing the dates affected by new loads."""
    warehouse = Warehouse.scratch(spark)
    for loads in replay_loads(open_source(spark, source).loads(ORDERS)):
        order_jobs.upsert_current_orders(warehouse, loads)
        order_jobs.refresh_touched_days(warehouse)
    return warehouse.read("revenue_by_order_date")


def kpis_without_resends(spark: SparkSession, source: str) -> DataFrame:
    """Build the four order marts from latest order states, so resends are not repeat purchases."""
    columns = sorted(marts.get_required_columns(marts.ORDER_MARTS))
    orders = open_source(spark, source).staged(ORDERS)
    latest_states = materialize(get_latest_states(orders, columns), "states")
    return marts.join_marts_by_date(
        mart.aggregate(latest_states, None) for mart in marts.ORDER_MARTS
    )


def rolling_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return daily revenue with trailing, month-to-date and prior-week metrics."""
    return add_trailing_revenue(
        marts.daily_revenue(open_source(spark, source).staged(ORDERS))
    )


def _build_full_mart(spark: SparkSession, source: str, mart: marts.Mart) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh_mart(warehouse, mart, open_source(spark, source).staged(ORDERS))
    return warehouse.read(mart.name)


def _refresh_marts(
    spark: SparkSession,
    source: str,
    chosen: Sequence[marts.Mart],
    lookback: Lookback | None,
) -> list[DataFrame]:
    warehouse = Warehouse.scratch(spark)
    columns = sorted(marts.get_required_columns(chosen) | {"loaded_at"})
    runs = replay_loads(open_source(spark, source).reusable_loads(ORDERS, columns))

    def replay_refreshes(mart: marts.Mart) -> DataFrame:
        for run_index, loads in enumerate(runs):
            refresh_mart(
                warehouse, mart, loads.rows, lookback, run_id=f"run {run_index}"
            )
        return warehouse.read(mart.name)

    return list(
        run_concurrently(
            spark, {m.name: partial(replay_refreshes, m) for m in chosen}
        ).values()
    )


def _refresh_inventory_mart(
    spark: SparkSession, runs: Sequence[Loads], lookback: Lookback | None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    mart = marts.INVENTORY_MART
    for run_index, loads in enumerate(runs):
        snapshot_inventory(warehouse, loads)
        refresh_mart(
            warehouse,
            mart,
            warehouse.open_inventory(),
            lookback,
            run_id=f"run {run_index}",
        )
    return warehouse.read(mart.name)
