"""Warehouse storage layout. Tables are stored at ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.feeds import FEEDS, Feed
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import staged_loads
from tillhouse.models.vault import RAW_VAULT
from tillhouse.operators.increments import Loads, TableLoads
from tillhouse.session import run_concurrently, work_folder
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import MissingTable, OpenRowsTable, Table, VersionsTable

Landing = Callable[[Feed], DataFrame]

LANDING_SCHEMA = "file_name string, raw_data string, load_ts timestamp_ntz"
LANDING_TABLES = tuple(feed.landing_table for feed in FEEDS)

# The streaming job that writes the landing tables. All others read them.
FILE_WATCH = "file_watch"

TABLES_BY_LAYER = {
    "landing": (*LANDING_TABLES, "rejected_lines", "file_log", "retracted_deliveries"),
    "staging": (
        *(feed.staging_table for feed in FEEDS),
        "published_orders",
        "quarantined_orders",
        "deduplicated_orders",
        "late_orders",
    ),
    "raw_vault": (
        "hub_customer",
        "hub_customer_multi_source",
        "hub_order",
        "link_order_customer",
        "sat_customer_details",
        "sat_order_details",
    ),
    "snapshots": ("inventory_snapshot", "inventory_bitemporal_history"),
    "business_vault": (
        "dim_customer",
        *(mart.name for mart in MARTS),
        "current_orders",
        "revenue_by_order_date",
        "fact_orders",
        "pit_order",
        "link_effectivity",
        "customer_clusters",
        "daily_buyer_sketches",
    ),
    "live": (
        "live_dim_customer",
        "live_daily_revenue",
        "counted_orders",
        "open_days",
        "closed_days",
        "uncounted_orders",
        "seen_customers",
        "order_customer_matches",
        "stalled_orders",
    ),
    "models": ("segment_centres",),
    "audit": ("quality_results", "vault_load_log", "build_log", "catalog"),
}
LAYER_BY_TABLE = {
    name: layer for layer, names in TABLES_BY_LAYER.items() for name in names
}

# The relations produced by every build, by layer and in dependency order.
LAYERS = {
    "staging": tuple(feed.staging_table for feed in FEEDS),
    "raw_vault": tuple(model.name for models in RAW_VAULT.values() for model in models),
    "snapshots": ("inventory_snapshot",),
    "business_vault": ("dim_customer", *(mart.name for mart in MARTS)),
}
RELATIONS = tuple(name for names in LAYERS.values() for name in names)

# Parsing a document costs far more than reading it. Small row groups split a file across tasks.
LANDING_LAYOUT = {
    "schema": LANDING_SCHEMA,
    "write_options": {"parquet.block.size": str(4 * 2**20)},
}
FILE_COLUMNS = (
    "dataset string, file_name string, modified_at timestamp_ntz, framing string, "
    "load_ts timestamp_ntz"
)

# Schemas, partitioning and write options for the tables that need them.
LAYOUTS: dict[str, dict[str, Any]] = {
    **{feed.landing_table: LANDING_LAYOUT for feed in FEEDS},
    "rejected_lines": {"schema": f"{FILE_COLUMNS}, line_text string"},
    "file_log": {
        "schema": f"{FILE_COLUMNS}, status string, records bigint, rejected_lines bigint"
    },
    "retracted_deliveries": {
        "schema": "dataset string, file_name string, load_ts timestamp_ntz"
    },
    "stg_orders": {"partition_by": "order_month"},
    "current_orders": {"partition_by": "order_month"},
    "quality_results": {
        "schema": "relation string, column_name string, check_name string, failures bigint, "
        "status string"
    },
    "build_log": {
        "schema": "run_number int, relation string, step string, status string, row_count bigint, "
        "failures bigint, message string"
    },
}
TABLES_WITH_OPEN_ROWS = (
    "pit_order",
    "deduplicated_orders",
    "order_customer_matches",
    "stalled_orders",
)
TYPE_2_TABLES = {
    "inventory_snapshot": {"key": "product_id", "is_open": "valid_to IS NULL"},
    "live_dim_customer": {"key": "customer_id", "is_open": "is_current"},
}


class Warehouse:
    """Provides access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {name: set() for name in LAYER_BY_TABLE}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared work folder."""
        return cls(spark, work_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        if name in TABLES_WITH_OPEN_ROWS:
            return self.open_rows_table(name)
        if name in TYPE_2_TABLES:
            return self.versions_table(name)
        return Table(**self._place(name), **LAYOUTS.get(name, {}))

    def open_rows_table(self, name: str) -> OpenRowsTable:
        return OpenRowsTable(**self._place(name))

    def versions_table(self, name: str) -> VersionsTable:
        return VersionsTable(**self._place(name), **TYPE_2_TABLES[name])

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def register_views(self) -> list[str]:
        """Register each existing table as a temporary view of the same name for ``spark.sql``."""
        existing_tables = [name for name in LAYER_BY_TABLE if self.table(name).version]
        for name in existing_tables:
            self.read(name).createOrReplaceTempView(name)
        return existing_tables

    def compact(self) -> None:
        """Compact the small files that frequent runs leave in each table.

        Landing tables read by streams are skipped, as the streams would reprocess rewritten files.
        """
        stream_sources = LANDING_TABLES if self.streams_on_landing() else ()
        tables = {
            name: self.table(name)
            for name in LAYER_BY_TABLE
            if name not in stream_sources
        }
        run_concurrently(
            self.spark, {name: t.compact for name, t in tables.items() if t.version}
        )

    def expire(self, keep_versions: int = 1) -> None:
        """Delete data written by this run that the latest table versions no longer reference."""
        for name, written in self._written.items():
            if written:
                self.table(name).expire(keep_versions)

    def checkpoint_folder(self, job: str = "") -> str:
        return f"{self.root}/checkpoints/{job}"

    def streams_on_landing(self) -> list[str]:
        """List the streaming jobs whose checkpoints reference landing table files."""
        jobs = FileSystem(self.spark, self.root).names_in(self.checkpoint_folder())
        return [job for job in jobs if job != FILE_WATCH]

    def model_folder(self, name: str, as_of: date) -> str:
        """Return the path of the model fitted on the rows before ``as_of``."""
        return f"{self.root}/models/{name}/{as_of}"

    def landed(self, feed: Feed) -> DataFrame:
        """Read a feed's landing table. This method is the warehouse's ``Landing`` callable."""
        return self.read(feed.landing_table)

    def landed_loads(self, feed: Feed) -> Loads:
        """Return the loads in a feed's landing table, applying the staging transform on read."""
        return TableLoads(
            self.table(feed.landing_table), lambda df: staged_loads(df, feed)
        )

    def staged_loads(self, feed: Feed) -> Loads:
        """Return the loads in a feed's staging table."""
        return TableLoads(
            self.table(feed.staging_table), lambda df: Loads(df.drop("order_month"))
        )

    def stored_loads(self, feed: Feed) -> Loads:
        """Return ``staged_loads`` with the partition column retained for partition pruning."""
        return TableLoads(self.table(feed.staging_table))

    def all_loads(self, feed: Feed) -> Loads:
        """Return all landed rows in staged form, without reparsing rows already in staging."""
        landing = self.table(feed.landing_table)
        staging = self.table(feed.staging_table)
        if not landing.version:
            return self.stored_loads(feed)
        landed = self.landed_loads(feed)
        if not staging.is_intact():
            return landed
        if not (pending := landed.pending_for(staging)):
            return self.stored_loads(feed)
        if pending.overlaps:
            return landed
        combined_df = self.staged_loads(feed).rows.unionByName(pending.rows)
        return Loads(combined_df, landed.load_times, landed.retractions)

    def open_inventory(self) -> DataFrame:
        """Read each product's open version without scanning the folders of closed versions."""
        versions = self.open_rows_table("inventory_snapshot").open_rows()
        if versions is None:
            raise MissingTable(
                f"{self._path('inventory_snapshot')} has not been built yet."
            )
        return versions

    def _place(self, name: str) -> dict[str, Any]:
        return {
            "spark": self.spark,
            "path": self._path(name),
            "written": self._written[name],
        }

    def _path(self, name: str) -> str:
        return f"{self.root}/{LAYER_BY_TABLE[name]}/{name}"


def open_landing_extract(spark: SparkSession, folder: str) -> Landing:
    """Return a reader for external landing tables stored as ``<folder>/<feed>_raw.parquet``."""

    def read(feed: Feed) -> DataFrame:
        return spark.read.schema(LANDING_SCHEMA).parquet(
            f"{folder}/{feed.landing_table}.parquet"
        )

    return read
