"""Compact small files and report table versions that are no longer in use."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.plans.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.session import create_literal_df


def compact_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compact every table and return its before, after and unused data file counts.

    Rows are unchanged. No other job may run concurrently. Superseded copies are removed only if
    this run wrote them. Those from other runs are left in place; ``unused_folders`` lists them.
    """
    tables = {name: warehouse.table(name) for name in LAYER_BY_TABLE}
    files_before = {
        name: table.count_files()[0] for name, table in tables.items() if table.version
    }
    warehouse.compact()
    warehouse.expire()
    counts = (
        (name, before, *tables[name].count_files())
        for name, before in files_before.items()
    )
    return create_literal_df(
        warehouse.spark,
        [
            (name, before, on_disk, on_disk - in_use)
            for name, before, on_disk, in_use in counts
        ],
        "relation string, files_before bigint, files_after bigint, unused_files bigint",
    )


def unused_folders(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """List folders safe to delete while no job is running, keeping each table's latest versions."""
    tables = map(warehouse.table, LAYER_BY_TABLE)
    return [
        folder for table in tables for folder in table.unused_folders(keep_versions)
    ]
