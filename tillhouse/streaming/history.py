"""Streaming updates to the Data Vault, the customer dimension and the inventory history.

The loaders are idempotent, so replayed batches need no batch ID tracking here.
If a batch contains a load at or before the table's high watermark, its keys are recomputed from
the landing table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.customers import advance_dimension
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS, Feed
from tillhouse.models.inventory import snapshot_each_load
from tillhouse.models.marts import INVENTORY_MART
from tillhouse.models.staging import stage
from tillhouse.models.vault import RAW_VAULT
from tillhouse.operators.increments import recompute_changed_keys
from tillhouse.operators.vault import VaultTable
from tillhouse.plans.marts import refresh_mart
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import landing_stream, start_job


def start_order_vault(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Append landed orders to their hub, link and satellite."""
    order_stream = landing_stream(warehouse, ORDERS)
    return start_job(warehouse, "order_vault", order_stream, load_order_vault, every)


def load_order_vault(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    with cached(stage(landed, ORDERS)) as orders_df:
        batch = _MicroBatch(warehouse, ORDERS, orders_df)

        def load(model: VaultTable) -> None:
            table = warehouse.table(model.name)
            if batch.is_in_turn(table):
                table.append(
                    model.new_rows(orders_df, table.read_if_exists()),
                    **batch.mark(table),
                )
            else:
                batch.repair(table, model.hash_key, model.new_rows)

        run_concurrently(
            warehouse.spark, {m.name: partial(load, m) for m in RAW_VAULT[ORDERS]}
        )


def start_customer_dimension(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally merge landed customer records into ``live_dim_customer``."""
    customer_stream = landing_stream(warehouse, CUSTOMERS)
    return start_job(
        warehouse, "customer_dimension", customer_stream, merge_customers, every
    )


def merge_customers(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    with cached(stage(landed, CUSTOMERS)) as staged_df:
        _MicroBatch(warehouse, CUSTOMERS, staged_df).merge(
            "live_dim_customer", advance_dimension
        )


def start_inventory_history(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge landed inventory records into the snapshot and refresh the inventory mart."""
    inventory_stream = landing_stream(warehouse, INVENTORY)
    return start_job(
        warehouse, "inventory_history", inventory_stream, merge_inventory, every
    )


def merge_inventory(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    with cached(stage(landed, INVENTORY)) as staged_df:
        _MicroBatch(warehouse, INVENTORY, staged_df).merge(
            "inventory_snapshot", snapshot_each_load
        )
    refresh_mart(warehouse, INVENTORY_MART, warehouse.open_inventory())


class _MicroBatch:
    """The staged rows of a micro-batch and their minimum and maximum load times."""

    def __init__(self, warehouse: Warehouse, feed: Feed, rows: DataFrame):
        self.warehouse = warehouse
        self.feed = feed
        self.rows = rows
        bounds_df = rows.selectExpr("string(min(loaded_at))", "string(max(loaded_at))")
        self.first, self.last = bounds_df.first()

    def is_in_turn(self, table: Table) -> bool:
        return self.first is None or self.first > _get_high_watermark(table)

    def mark(self, table: Table) -> dict[str, str]:
        return {"streamed_through": max(self.last or "", _get_high_watermark(table))}

    def merge(self, name: str, merge_fn: Callable[..., DataFrame]) -> None:
        table = self.warehouse.versions_table(name)
        if self.is_in_turn(table):
            table.merge(self.rows, partial(merge_fn, self.rows), **self.mark(table))
        else:
            self.repair(table, table.key, lambda rows: merge_fn(rows, None))

    def repair(
        self, table: Table, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        source_df = self.warehouse.all_loads(self.feed).rows
        recomputed_df = recompute_changed_keys(
            table.read(), source_df, self.rows, key, transform
        )
        table.replace(recomputed_df, **self.mark(table))


def _get_high_watermark(table: Table) -> str:
    """Return the latest load time written by a stream or a batch build, or an empty string."""
    properties = table.properties
    build_watermark = properties.get("progress", {}).get("loaded_through")
    return max(properties.get("streamed_through", ""), build_watermark or "")
