"""Feed definitions for customers, orders and inventory: JSON keys and their type casts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import (
    as_text,
    try_amount,
    try_instant,
    try_integer,
    try_wall_clock,
)
from tillhouse.functions.times import format_iso_timestamp, to_utc_ntz
from tillhouse.operators.keys import union_all

# Valid order statuses, and the subset in which an order is still open.
PLACED = "placed"
SHIPPED = "shipped"
DELIVERED = "delivered"
CANCELLED = "cancelled"
ORDER_STATUSES = (PLACED, SHIPPED, DELIVERED, CANCELLED)
OPEN_STATUSES = (PLACED, SHIPPED)

# Supported payment methods. Staging does not reject other values.
PAYMENT_METHODS = ("card", "wallet", "transfer", "cash_on_delivery", "gift_card")


@dataclass(frozen=True)
class Field:
    """A mapping from a top-level JSON key to a staging column, with the cast to apply."""

    key: str
    column: str
    cast: Callable[[Column], Column] = as_text

    def source_value(self) -> Column:
        """Return the staging column in a source format that round-trips through ``cast``."""
        value = F.col(self.column)
        if self.cast is try_instant:
            return F.concat(format_iso_timestamp(to_utc_ntz(value)), F.lit("Z"))
        return format_iso_timestamp(value) if self.cast is try_wall_clock else value


@dataclass(frozen=True)
class Feed:
    """A source dataset ingested from JSON batch files."""

    name: str
    business_key: str
    event_column: str
    fields: tuple[Field, ...]

    @property
    def landing_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    @property
    def event_field(self) -> Field:
        return next(field for field in self.fields if field.column == self.event_column)

    def event_time(self) -> Column:
        """Return the staged event time as a timestamp comparable with ``loaded_at``."""
        event_ts = F.col(self.event_column)
        return (
            to_utc_ntz(event_ts) if self.event_field.cast is try_instant else event_ts
        )


CUSTOMERS = Feed(
    name="customers",
    business_key="customer_id",
    event_column="customer_created_at",
    fields=(
        Field("customer_id", "customer_id"),
        Field("name", "customer_name"),
        Field("email", "email"),
        Field("created_at", "customer_created_at", try_wall_clock),
    ),
)

ORDERS = Feed(
    name="orders",
    business_key="order_id",
    event_column="order_timestamp",
    fields=(
        Field("order_id", "order_id"),
        Field("customer_id", "customer_id"),
        Field("order_time", "order_timestamp", try_wall_clock),
        Field("amount", "order_amount", try_amount),
        Field("status", "order_status"),
        Field("payment_method", "payment_method"),
    ),
)

INVENTORY = Feed(
    name="inventory",
    business_key="product_id",
    event_column="updated_at",
    fields=(
        Field("product_id", "product_id"),
        Field("product_name", "product_name"),
        Field("stock", "stock", try_integer),
        Field("unit_cost", "unit_cost", try_amount),
        Field("updated_at", "updated_at", try_instant),
    ),
)

FEEDS = (CUSTOMERS, ORDERS, INVENTORY)
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}


def union_feed_reports(
    build_report: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the per-feed reports, with the feed name in a leading ``dataset`` column."""
    return union_all(
        build_report(feed).select(F.lit(feed.name).alias("dataset"), "*")
        for feed in feeds
    )
