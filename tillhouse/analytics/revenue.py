"""Revenue cube and trailing-period revenue metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, rounded_ratio, sum_or_zero
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.daily import daily_window


def compute_revenue_cube(states: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue over a cube of month, status and payment method.

    ``total_level`` is the grouping ID, a bitmask of the rolled-up dimensions (month = 4,
    status = 2, payment method = 1). It distinguishes subtotals from groups of actual nulls.
    """
    dimensions = ["order_month", "order_status", "payment_method"]
    return (
        states.withColumn("order_month", truncate_to_month("order_date"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_or_zero("order_amount").alias("revenue"),
        )
        .select("total_level", *dimensions, "orders", "customers", "revenue")
    )


def add_trailing_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Add trailing, month-to-date and same-day-last-week metrics to the daily revenue mart.

    Windows span calendar days rather than rows, so days without orders do not shift their bounds.
    """

    def rolling_sum(column: str, start: int, end: int = 0) -> Column:
        return F.sum(column).over(daily_window("report_date").rangeBetween(start, end))

    amount_columns = ["daily_revenue", "delivered_revenue"]
    daily = daily_revenue.dropna(subset="report_date").withColumns(
        {name: F.coalesce(name, F.lit(0)).cast(TOTAL_TYPE) for name in amount_columns}
    )
    month_to_date_window = daily_window("report_date", truncate_to_month("report_date"))
    revenue_7d = rolling_sum("daily_revenue", -6)
    return daily.withColumns(
        {"week": revenue_7d, "delivered": rolling_sum("delivered_revenue", -6)}
    ).select(
        "report_date",
        "daily_revenue",
        F.col("week").alias("revenue_7d"),
        rolling_sum("daily_revenue", -27).alias("revenue_28d"),
        F.sum("daily_revenue")
        .over(month_to_date_window)
        .alias("revenue_month_to_date"),
        rolling_sum("daily_revenue", -7, -7).alias("revenue_week_before"),
        rounded_ratio(F.col("delivered"), F.col("week")).alias("realization_rate_7d"),
    )
