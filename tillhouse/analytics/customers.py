"""Customer purchase analytics. ``states`` has one row per order, in its latest state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, rounded_ratio, total, sum_or_zero
from tillhouse.functions.times import truncate_to_month, calendar_months_between
from tillhouse.models.orders import is_delivered
from tillhouse.models.vault import get_latest_links, join_latest_orders_to_links
from tillhouse.operators.ordering import with_running_values
from tillhouse.session import materialize

MAX_RFM_SCORE = 5


def summarize_customer_orders(
    customer_versions: DataFrame, links: DataFrame, order_versions: DataFrame
) -> DataFrame:
    """Return each known customer's current details and totals for their currently linked orders.

    Orders are aggregated per customer before the join to avoid skew from high-volume customers.
    """
    customers = customer_versions.groupBy("hash_customer_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.max_by("customer_name", "loaded_at").alias("customer_name"),
        F.max_by("email", "loaded_at").alias("email"),
        F.count("*").alias("versions"),
    )
    totals = (
        join_latest_orders_to_links(order_versions, get_latest_links(links))
        .groupBy("hash_customer_id")
        .agg(
            F.count("*").alias("orders"),
            total("order_amount").alias("booked_amount"),
            total(F.when(is_delivered(), F.col("order_amount"))).alias(
                "delivered_amount"
            ),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        customers.join(totals, "hash_customer_id", "left")
        .drop("hash_customer_id")
        .fillna(0)
    )


def compute_monthly_cohorts(states: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        states.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("order_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), sum_or_zero("amount").alias("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        rounded_ratio(F.col("active_customers"), F.col("cohort_size")).alias(
            "retention_rate"
        ),
    )


def buyer_measures(states: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer.

    Only orders with a positive amount dated before ``as_of`` are included.
    """
    return (
        states.dropna(subset="customer_id")
        .where((F.col("order_date") < as_of) & (F.col("order_amount") > 0))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("order_amount").alias("monetary"),
        )
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score each metric from ``buyer_measures`` from 1 to 5 by percentile rank.

    The rank is the share of buyers with a strictly worse value. Only distinct values are ranked to
    find each score's lower threshold, so buyers can then be scored without a sort or a join.
    """
    buyers = materialize(rfm_metrics, "buyers")
    higher_is_better = {
        "recency_score": (-F.col("recency_days")).cast(TOTAL_TYPE),
        "frequency_score": F.col("frequency").cast(TOTAL_TYPE),
        "monetary_score": F.col("monetary"),
    }
    counts = (
        buyers.select(*(value.alias(name) for name, value in higher_is_better.items()))
        .unpivot([], list(higher_is_better), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_values(
        counts, ["measure"], [F.asc("value")], {"upto": F.col("count")}
    )
    quantile_index = F.expr(
        f"{MAX_RFM_SCORE} * (upto - count) DIV {max(buyers.count(), 1)}"
    )
    thresholds = (
        ranked.groupBy("measure", quantile_index + 1).agg(F.min("value")).collect()
    )

    scores = dict.fromkeys(higher_is_better, F.lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(higher_is_better[name] >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def rank_monthly_top_customers(
    states: DataFrame, customer_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` customers by delivered revenue, with their revenue share."""
    spend = materialize(
        states.where(is_delivered())
        .dropna(subset=["customer_id", "order_date", "order_amount"])
        .groupBy(truncate_to_month("order_date").alias("order_month"), "customer_id")
        .agg(F.count("*").alias("orders"), total("order_amount").alias("revenue")),
        "monthly-spend",
    )
    # The top-N limit is applied in each task before the shuffle, so no task sorts a whole month.
    revenue_window = Window.partitionBy("order_month").orderBy(
        F.desc("revenue"), "customer_id"
    )
    ranked = spend.withColumn("position", F.row_number().over(revenue_window))
    monthly_totals = spend.groupBy("order_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    names = customer_dim.where("is_current").select("customer_id", "customer_name")
    return (
        ranked.where(F.col("position") <= top_n)
        .join(monthly_totals, "order_month")
        .join(names, "customer_id", "left")
        .select(
            "order_month",
            "position",
            "customer_id",
            "customer_name",
            "orders",
            "revenue",
            rounded_ratio(F.col("revenue"), F.col("month_revenue")).alias(
                "revenue_share"
            ),
        )
    )
