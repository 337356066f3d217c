"""Views of the order feed: latest state per order and order sequence per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.feeds import DELIVERED
from tillhouse.operators.keys import latest_per_key
from tillhouse.operators.ordering import with_running_values

STATE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_timestamp",
    "order_date",
    "order_amount",
    "order_status",
    "payment_method",
    "loaded_at",
)

# The latest load determines an order's state, even if its status regresses. Other columns break ties.
STATE_PRECEDENCE = (
    "loaded_at",
    "source_file_name",
    "order_hashdiff",
    "order_timestamp",
    "customer_id",
)

SEQUENCE_COLUMNS = ("customer_id", "order_timestamp", "order_id", "loaded_at")


def is_delivered() -> Column:
    return F.col("order_status") == DELIVERED


def get_latest_states(
    orders: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return the latest record for each order. Nulls are not filled from older records."""
    orders_with_id = orders.dropna(subset="order_id")
    return latest_per_key(orders_with_id, ["order_id"], STATE_PRECEDENCE).select(
        *columns
    )


def customer_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's staged rows and compute the days since the previous row.

    Avoids a plain window because a hot key, such as the guest checkout, is too large for one task.
    """
    key, *sort_cols = SEQUENCE_COLUMNS
    numbered = with_running_values(
        orders.select(key, *sort_cols),
        key=[key],
        order=[F.asc_nulls_last(name) for name in sort_cols],
        totals={"customer_order_seq": F.lit(1)},
        previous={"previous_order_timestamp": "order_timestamp"},
    )
    gap_days = F.datediff(
        F.to_date("order_timestamp"), F.to_date("previous_order_timestamp")
    )
    return numbered.select(
        "customer_id",
        "customer_order_seq",
        "order_id",
        "order_timestamp",
        "loaded_at",
        "previous_order_timestamp",
        gap_days.alias("days_since_previous"),
    )
