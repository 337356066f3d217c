"""Daily marts and KPIs, each with one row per ``report_date``.

The order marts read from staging, where resent orders are not deduplicated: an order is counted
once, but its amount is summed for every row. Use ``revenue_by_order_date`` to sum each order once.
Rows with a null event time are grouped under a null date.

Every mart accepts an optional cutoff, ``since``, and aggregates only events at or after it. It also
returns each day's latest event time, the high-water mark from which the next cutoff is derived.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.amounts import rounded_ratio, total, sum_or_zero, sum_where
from tillhouse.functions.times import to_utc_ntz
from tillhouse.models.inventory import stock_value
from tillhouse.models.orders import is_delivered
from tillhouse.operators.daily import null_safe_isin, get_month_starts
from tillhouse.operators.keys import bloom_semi_join, union_all


def daily_revenue(orders: DataFrame, since: Column | None = None) -> DataFrame:
    """Aggregate distinct orders, booked revenue and delivered revenue by day."""
    return (
        _filter_since(orders, "order_timestamp", since)
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            total("order_amount").alias("daily_revenue"),
            sum_where(is_delivered(), "order_amount").alias("delivered_revenue"),
            F.max("order_timestamp").alias("last_order_processed_at"),
        )
    )


def revenue_realization(orders: DataFrame, since: Column | None = None) -> DataFrame:
    """Compute the daily ratio of delivered revenue to booked revenue."""
    rate = rounded_ratio(
        sum_where(is_delivered(), "order_amount"), total("order_amount")
    )
    return (
        _filter_since(orders, "order_timestamp", since)
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(
            rate.alias("revenue_realization_rate"),
            F.max("order_timestamp").alias("last_processed_at"),
        )
    )


def repeat_purchase_share(orders: DataFrame, since: Column | None = None) -> DataFrame:
    """Compute the daily share of revenue from rows after each customer's first-ever row."""
    customer_days = _aggregate_customer_days(
        orders,
        since,
        F.sum("order_amount").alias("revenue"),
        _earliest_row()["order_amount"].alias("opening_amount"),
    )
    first_purchase_revenue = sum_or_zero(
        F.when(F.col("previous_day").isNull(), F.col("opening_amount"))
    )
    share = rounded_ratio(total("revenue") - first_purchase_revenue, total("revenue"))
    return customer_days.groupBy("report_date").agg(
        share.alias("repeat_revenue_share"), F.max("latest").alias("last_processed_at")
    )


def stored_repeat_purchase_share(orders: DataFrame) -> DataFrame:
    """Compute ``repeat_purchase_share`` for orders that are cheap to rescan.

    Each customer's earliest timestamp is computed first, so the tie-breaker columns are shuffled
    only for rows at that timestamp.
    """
    orders = _with_hashed_ids(orders, "customer_id")
    time_col = "order_timestamp"
    first_order_times = orders.groupBy("customer_id").agg(
        F.min(time_col).alias(time_col)
    )
    first_purchases = (
        bloom_semi_join(orders, first_order_times, ["customer_id", time_col])
        .groupBy("customer_id")
        .agg(_earliest_row().alias("row"))
        .select(F.to_date(f"row.{time_col}").alias("report_date"), "row.order_amount")
    )
    revenue = orders.selectExpr(
        "order_date AS report_date", "order_amount AS revenue", time_col
    )
    share = rounded_ratio(
        total("revenue") - sum_or_zero("order_amount"), total("revenue")
    )
    return (
        union_all([revenue, first_purchases], fill_missing=True)
        .groupBy("report_date")
        .agg(
            share.alias("repeat_revenue_share"),
            F.max(time_col).alias("last_processed_at"),
        )
    )


def repurchase_cycle(orders: DataFrame, since: Column | None = None) -> DataFrame:
    """Compute the daily mean number of calendar days since each customer's previous order row.

    First purchases have no previous row, so days with only first purchases are omitted.
    """
    customer_days = _aggregate_customer_days(
        orders, since, F.count("order_timestamp").alias("dated_rows")
    )
    # Only a customer's first row of the day can have a nonzero gap; the rest are same-day repeats.
    is_returning = F.col("previous_day").isNotNull()
    repeat_count = F.when(is_returning, F.col("dated_rows")).otherwise(
        F.col("dated_rows") - 1
    )
    gap_days = F.coalesce(F.datediff("report_date", "previous_day"), F.lit(0))
    mean_gap_days = rounded_ratio(
        F.sum(gap_days), F.sum(repeat_count), DecimalType(12, 2)
    )
    return (
        customer_days.where(is_returning | (repeat_count > 0))
        .groupBy("report_date")
        .agg(
            mean_gap_days.alias("avg_days_to_repurchase"),
            F.max("latest").alias("last_processed_at"),
        )
    )


def inventory_by_last_change(
    open_versions: DataFrame, since: Column | None = None
) -> DataFrame:
    """Aggregate product count, units and stock value by the UTC date of each product's last change."""
    change_date = F.to_date(to_utc_ntz(F.col("product_updated_at")))
    return (
        _filter_since(open_versions, "product_updated_at", since)
        .groupBy(change_date.alias("report_date"))
        .agg(
            F.count("product_id").alias("total_unique_products"),
            F.try_sum("stock_quantity").alias("total_items_in_stock"),
            total(stock_value()).alias("total_inventory_value"),
            F.max("product_updated_at").alias("last_inventory_update"),
        )
    )


def revenue_by_order_date(latest_states: DataFrame) -> DataFrame:
    """Aggregate orders and revenue from each order's latest state to avoid double counting."""
    return latest_states.groupBy(F.col("order_date").alias("report_date")).agg(
        F.count("*").alias("total_orders"),
        sum_or_zero("order_amount").alias("daily_revenue"),
        sum_or_zero(F.when(is_delivered(), F.col("order_amount"))).alias(
            "delivered_revenue"
        ),
    )


def join_marts_by_date(marts: Iterable[DataFrame]) -> DataFrame:
    """Combine the marts' metrics into one row per date, with nulls where a mart lacks the date."""
    combined = union_all(marts, fill_missing=True).drop(*(mart.mark for mart in MARTS))
    metric_cols = [name for name in combined.columns if name != "report_date"]
    return combined.groupBy("report_date").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def _earliest_row() -> Column:
    """Return a group's earliest row as a struct, sorting null timestamps last."""
    return F.min(
        F.struct(
            F.col("order_timestamp").isNull(),
            "order_timestamp",
            F.col("order_id").isNull(),
            "order_id",
            "loaded_at",
            "order_hashdiff",
            "order_amount",
        )
    )


def _with_hashed_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Replace IDs used only for equality checks with their 16-byte MD5, preserving nulls."""
    return df.withColumn(id_col, F.unhex(F.md5(id_col)))


def _filter_since(df: DataFrame, time_col: str, since: Column | None) -> DataFrame:
    if since is None:
        return df
    if "order_month" in df.columns:
        # Stored orders are partitioned by month; this filter prunes the older partitions.
        df = df.where(F.col("order_month") >= F.trunc(F.to_date(since), "month"))
    return df.where(F.col(time_col) >= since)


def _aggregate_customer_days(
    orders: DataFrame, since: Column | None, *measures: Column
) -> DataFrame:
    """Aggregate by customer and order date, adding the prior order date as ``previous_day``.

    Rows are aggregated by day before the shuffle, so even the busiest customer's window has at most
    one row per day. Each customer's history before ``since`` is aggregated into one row, which
    supplies ``previous_day`` and is then dropped. Null customer IDs are treated as one customer.
    """
    latest_ts = F.max("order_timestamp").alias("latest")
    customer_days = (
        _filter_since(orders, "order_timestamp", since)
        .groupBy("customer_id", F.col("order_date").alias("report_date"))
        .agg(latest_ts, *measures)
    )
    if since is not None:
        prior_history = (
            orders.where(F.col("order_timestamp") < since)
            .groupBy("customer_id")
            .agg(latest_ts)
        )
        customer_days = customer_days.unionByName(
            prior_history, allowMissingColumns=True
        )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("latest")
    )
    customer_days = customer_days.withColumn(
        "previous_day", F.to_date(F.lag("latest").over(customer_window))
    )
    return _filter_since(customer_days, "latest", since)


@dataclass(frozen=True)
class Mart:
    """A mart's table name, aggregation, watermark column (``mark``) and input columns (``reads``).

    ``follows_customers`` is set when a day's metrics depend on each customer's order history.
    ``from_stored`` returns the same rows as ``aggregate`` with less shuffle, but may rescan its input.
    """

    name: str
    aggregate: Callable[[DataFrame, Column | None], DataFrame]
    mark: str
    reads: tuple[str, ...]
    follows_customers: bool = False
    from_stored: Callable[[DataFrame], DataFrame] | None = None

    def in_full(self, stored_df: DataFrame) -> DataFrame:
        """Build the full mart from input that is cheap to scan."""
        return (
            self.from_stored(stored_df)
            if self.from_stored
            else self.aggregate(stored_df, None)
        )

    def affected_dates(self, orders: DataFrame, changed_orders: DataFrame) -> DataFrame:
        """Return each ``order_date`` that inserted or deleted ``changed_orders`` can affect."""
        if not self.follows_customers:
            return changed_orders.select("order_date").distinct()
        group_cols = ["customer_id", "order_date"]
        customer_history = bloom_semi_join(orders, changed_orders, _CUSTOMER_KEY)
        flagged = union_all(
            df.select(*group_cols, F.lit(df is changed_orders).alias("changed"))
            for df in (customer_history, changed_orders)
        )
        customer_window = Window.partitionBy("customer_id").orderBy(
            F.asc_nulls_last("order_date")
        )
        return (
            _with_hashed_ids(flagged, "customer_id")
            .groupBy(*group_cols)
            .agg(F.max("changed").alias("changed"))
            .withColumn("follows_a_change", F.lag("changed").over(customer_window))
            .where("changed OR follows_a_change")
            .select("order_date")
            .distinct()
        )

    def on_dates(self, orders: DataFrame, dates: Collection[str | None]) -> DataFrame:
        """Recompute ``dates`` from only the relevant orders, matching the result of a full build."""
        relevant_orders = orders.where(null_safe_isin("order_date", dates))
        if "order_month" in orders.columns:
            relevant_orders = relevant_orders.where(
                null_safe_isin("order_month", get_month_starts(dates))
            )
        if self.follows_customers:
            relevant_orders = bloom_semi_join(orders, relevant_orders, _CUSTOMER_KEY)
        return self.in_full(relevant_orders).where(null_safe_isin("report_date", dates))


_CUSTOMER_KEY = ["customer_id"]
_ORDER_TIME_COLUMNS = ("order_timestamp", "order_date")

DAILY_REVENUE = Mart(
    "mart_daily_revenue",
    daily_revenue,
    mark="last_order_processed_at",
    reads=(*_ORDER_TIME_COLUMNS, "order_id", "order_amount", "order_status"),
    from_stored=lambda orders: daily_revenue(_with_hashed_ids(orders, "order_id")),
)
REVENUE_REALIZATION = Mart(
    "kpi_revenue_realization",
    revenue_realization,
    mark="last_processed_at",
    reads=(*_ORDER_TIME_COLUMNS, "order_amount", "order_status"),
)
REPEAT_SHARE = Mart(
    "kpi_repeat_purchase_share",
    repeat_purchase_share,
    mark="last_processed_at",
    reads=(
        *_ORDER_TIME_COLUMNS,
        "customer_id",
        "order_id",
        "order_amount",
        "order_hashdiff",
        "loaded_at",
    ),
    follows_customers=True,
    from_stored=stored_repeat_purchase_share,
)
REPURCHASE_CYCLE = Mart(
    "kpi_repurchase_cycle",
    repurchase_cycle,
    mark="last_processed_at",
    reads=(*_ORDER_TIME_COLUMNS, "customer_id"),
    follows_customers=True,
    from_stored=lambda orders: repurchase_cycle(
        _with_hashed_ids(orders, "customer_id")
    ),
)
INVENTORY_MART = Mart(
    "mart_inventory_turnover",
    inventory_by_last_change,
    mark="last_inventory_update",
    reads=("product_id", "product_updated_at", "stock_quantity", "unit_cost"),
)

ORDER_MARTS = (DAILY_REVENUE, REVENUE_REALIZATION, REPEAT_SHARE, REPURCHASE_CYCLE)
MARTS = (*ORDER_MARTS, INVENTORY_MART)


def get_required_columns(marts: Iterable[Mart]) -> set[str]:
    return {column for mart in marts for column in mart.reads}
