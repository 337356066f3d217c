"""Order lifecycles, status transitions and backlog.

``versions`` is the order satellite with ``order_id``. It has at most one row per order and load, so
per-order window partitions stay small even if an order is a hot key in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE
from tillhouse.functions.times import hours_between
from tillhouse.models.feeds import OPEN_STATUSES, ORDER_STATUSES
from tillhouse.operators.daily import end_of_day_totals
from tillhouse.operators.history import (
    filter_changed_rows,
    next_version_start,
    history_window,
)


def build_order_lifecycles(versions: DataFrame) -> DataFrame:
    """Return one row per order with the load time at which each status was first recorded.

    Statuses can be skipped or arrive out of order, so ``hours_to_deliver`` can be null or negative.
    """
    milestones = [
        F.min(F.when(F.col("order_status") == status, F.col("loaded_at"))).alias(
            f"{status}_at"
        )
        for status in ORDER_STATUSES
    ]
    return (
        versions.groupBy("hash_order_id")
        .agg(
            F.first("order_id").alias("order_id"),
            *milestones,
            F.count("*").alias("versions"),
            F.max_by("order_status", "loaded_at").alias("current_status"),
        )
        .withColumn(
            "hours_to_deliver", hours_between(F.col("placed_at"), F.col("delivered_at"))
        )
        .drop("hash_order_id")
    )


def summarize_status_transitions(versions: DataFrame) -> DataFrame:
    """Count transitions between order statuses and summarize the time spent in the prior status."""
    with_status = versions.dropna(subset="order_status")
    changes = filter_changed_rows(
        with_status, "hash_order_id", "loaded_at", ["order_status"]
    )
    transitions = changes.select(
        "hash_order_id",
        F.col("order_status").alias("from_status"),
        F.lead("order_status")
        .over(history_window("hash_order_id", "loaded_at"))
        .alias("to_status"),
        hours_between(
            F.col("loaded_at"), next_version_start("hash_order_id", "loaded_at")
        ).alias("hours"),
    )
    return (
        transitions.dropna(subset="to_status")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("hash_order_id").alias("orders"),
            F.avg("hours").alias("avg_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_daily_backlog(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the end-of-day count and total amount of open (placed or shipped) orders."""
    status = F.col("order_status")
    intervals = versions.withColumns(
        {
            "valid_from": F.col("loaded_at"),
            "valid_to": next_version_start("hash_order_id", "loaded_at"),
        }
    )
    measures = {
        f"{name}_orders": (status == name).cast("int") for name in OPEN_STATUSES
    }
    measures["open_amount"] = F.col("order_amount")
    totals = end_of_day_totals(
        intervals.where(status.isin(*OPEN_STATUSES)), measures, calendar
    )
    return totals.withColumn("open_amount", F.col("open_amount").cast(TOTAL_TYPE))
