"""Data Vault audits: provenance, referential integrity and load reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import inventory
from tillhouse.models.feeds import CUSTOMERS, INVENTORY, ORDERS, Feed
from tillhouse.models.vault import SAT_CUSTOMER, SAT_ORDER
from tillhouse.operators.history import is_change, history_window
from tillhouse.operators.keys import union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.vault import Satellite, VaultTable

# Per feed: precedence columns for deduplicating within a load, and columns for change detection.
HISTORY_RULES = {
    CUSTOMERS: (["source_file_name", SAT_CUSTOMER.hashdiff], [SAT_CUSTOMER.hashdiff]),
    ORDERS: (["source_file_name", SAT_ORDER.hashdiff], [SAT_ORDER.hashdiff]),
    INVENTORY: (inventory.PRECEDENCE, inventory.TRACKED),
}


def build_provenance(
    read_table: Callable[[str], DataFrame], models: Iterable[VaultTable]
) -> DataFrame:
    """Union the hash key, load time and source file of every row in the given vault tables.

    Satellite rows also include their hashdiff.
    """

    def select_provenance(model: VaultTable) -> DataFrame:
        return read_table(model.name).select(
            F.lit(model.name).alias("relation"),
            F.col(model.hash_key).alias("hash_key"),
            "loaded_at",
            "source_file_name",
            *([model.hashdiff] if isinstance(model, Satellite) else []),
        )

    return union_all(map(select_provenance, models), fill_missing=True)


def find_orphan_links(links: DataFrame, customer_hub: DataFrame) -> DataFrame:
    """Find links whose customer is not in the hub ('missing') or loaded after the link ('late')."""
    hub_rows = customer_hub.select(
        "hash_customer_id", F.col("loaded_at").alias("hub_loaded_at")
    )
    link_rows = links.drop("source_file_name").withColumnRenamed(
        "loaded_at", "link_loaded_at"
    )
    problem = F.when(F.col("hub_loaded_at").isNull(), "missing").when(
        F.col("hub_loaded_at") > F.col("link_loaded_at"), "late"
    )
    return (
        lookup_join(link_rows, hub_rows, "hash_customer_id", spread_by="hash_order_id")
        .select(
            "hash_order_customer_id",
            "hash_order_id",
            "hash_customer_id",
            problem.alias("problem"),
            "link_loaded_at",
            "hub_loaded_at",
        )
        .dropna(subset="problem")
    )


def reconcile_loads(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count each load's rows by outcome, showing how many created a version and why others did not.

    Each row either has a null key, is superseded by another row with the same key in that load, or
    is retained after deduplication and classified as new, changed or unchanged.
    """
    key, (precedence, tracked_columns) = feed.business_key, HISTORY_RULES[feed]
    deduplicated = (
        staged.groupBy(key, "loaded_at")
        .agg(F.count("*").alias("rows"), F.max(F.struct(*precedence)).alias("counted"))
        .select(key, "loaded_at", "rows", "counted.*")
    )
    outcome = (
        F.when(F.col(key).isNull(), "keyless")
        .when(F.lag("loaded_at").over(history_window(key, "loaded_at")).isNull(), "new")
        .when(is_change(key, "loaded_at", tracked_columns), "changed")
        .otherwise("unchanged")
    )
    has_null_key = F.col("outcome") == "keyless"
    row_count = F.col("rows")
    return (
        deduplicated.withColumn("outcome", outcome)
        .groupBy("loaded_at")
        .agg(
            F.sum(row_count).alias("landed_rows"),
            F.sum(F.when(has_null_key, row_count).otherwise(0)).alias("keyless_rows"),
            F.sum(F.when(has_null_key, 0).otherwise(row_count - 1)).alias(
                "superseded_rows"
            ),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_keys")
                for name in ("new", "changed", "unchanged")
            ),
        )
    )
