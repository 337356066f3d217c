"""Raw vault table definitions and the relations derived directly from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillhouse.functions.hashing import hash_key
from tillhouse.functions.times import truncate_to_month, calendar_months_between
from tillhouse.models.feeds import CUSTOMERS, ORDERS
from tillhouse.models.staging import HASHES
from tillhouse.operators.history import filter_changed_rows, next_version_start
from tillhouse.operators.keys import latest_per_key, union_all
from tillhouse.operators.skew import as_of_join
from tillhouse.operators.vault import Hub, Link, Satellite

HUB_CUSTOMER = Hub(
    "hub_customer", "hash_customer_id", "customer_id", hashed=("customer_id",)
)
HUB_ORDER = Hub("hub_order", "hash_order_id", "order_id", hashed=("order_id",))
LINK_ORDER_CUSTOMER = Link(
    "link_order_customer", "hash_order_customer_id", hubs=(HUB_ORDER, HUB_CUSTOMER)
)
SAT_CUSTOMER = Satellite(
    "sat_customer_details",
    HUB_CUSTOMER,
    "customer_hashdiff",
    payload=("customer_name", "email", "customer_created_at"),
    hashed=HASHES[CUSTOMERS]["customer_hashdiff"],
)
SAT_ORDER = Satellite(
    "sat_order_details",
    HUB_ORDER,
    "order_hashdiff",
    payload=("order_date", "order_amount", "order_status", "payment_method"),
    hashed=HASHES[ORDERS]["order_hashdiff"],
)

RAW_VAULT = {
    CUSTOMERS: (HUB_CUSTOMER, SAT_CUSTOMER),
    ORDERS: (HUB_ORDER, LINK_ORDER_CUSTOMER, SAT_ORDER),
}

# Loaded from ``union_customer_ids``, so customers that appear only in orders still get a hub key.
HUB_CUSTOMER_MULTI_SOURCE = Hub(
    "hub_customer_multi_source",
    "hash_customer_id",
    "customer_id",
    record_source=("first_feed", "source_file_name"),
)


def union_customer_ids(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the customer IDs from both staged feeds, tagging each with its source feed."""
    columns = ["hash_customer_id", "customer_id", "loaded_at", "source_file_name"]
    return union_all(
        staged_df.select(*columns, F.lit(feed.name).alias("first_feed"))
        for feed, staged_df in ((CUSTOMERS, customers), (ORDERS, orders))
    )


def join_latest_orders_to_links(
    order_versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Left join each order's latest version to ``links``, which must have one row per order."""
    latest = latest_per_key(order_versions, ["hash_order_id"], ["loaded_at"])
    return latest.select("hash_order_id", "order_id", *SAT_ORDER.payload).join(
        links, "hash_order_id", "left"
    )


def get_latest_links(links: DataFrame) -> DataFrame:
    """Return each order's latest customer link and its load time."""
    latest = latest_per_key(links, ["hash_order_id"], ["loaded_at", "hash_customer_id"])
    return latest.select(
        "hash_order_id", "hash_customer_id", F.col("loaded_at").alias("linked_at")
    )


def build_order_facts(
    order_versions: DataFrame, links: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build one row per order, joined to the customer version valid at its link's load time."""
    order_customers = as_of_join(
        get_latest_links(links),
        dim_customer.withColumn("hash_customer_id", hash_key("customer_id")),
        key="hash_customer_id",
        time="linked_at",
        values=["customer_sk", "email"],
        spread_by="hash_order_id",
    )
    return join_latest_orders_to_links(order_versions, order_customers).drop(
        "hash_order_id"
    )


def build_order_pit(order_versions: DataFrame, last_load: Column) -> DataFrame:
    """Build a point-in-time table of month-end order versions through the month of ``last_load``.

    Each version is exploded into the month ends within its validity interval, which avoids a
    calendar join.
    """
    first_month = truncate_to_month("loaded_at")
    next_version_month = truncate_to_month(
        next_version_start("hash_order_id", "loaded_at")
    )
    end_month = F.coalesce(
        next_version_month, F.add_months(truncate_to_month(last_load), 1)
    )
    return (
        order_versions.withColumn(
            "closes", calendar_months_between(first_month, end_month)
        )
        .where("closes > 0")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "closes")))
        .select(
            "order_id",
            F.add_months(first_month, "nth")
            .cast(TimestampNTZType())
            .alias("snapshot_at"),
            F.col("loaded_at").alias("version_loaded_at"),
            "order_status",
            "order_amount",
        )
    )


def build_link_effectivity(orders: DataFrame) -> DataFrame:
    """Build the effectivity intervals of each order-customer relationship, based on load time.

    The link stores each pair once, so it cannot show an order reverting to an earlier customer.
    """
    orders_with_ids = orders.dropna(subset=["order_id", "customer_id"])
    latest_per_load = latest_per_key(
        orders_with_ids, ["order_id", "loaded_at"], ["source_file_name", "customer_id"]
    )
    effective_to = next_version_start("order_id", "loaded_at")
    return filter_changed_rows(
        latest_per_load, "order_id", "loaded_at", ["customer_id"]
    ).select(
        "order_id",
        "customer_id",
        F.col("loaded_at").alias("effective_from"),
        effective_to.alias("effective_to"),
        effective_to.isNull().alias("is_current"),
    )
