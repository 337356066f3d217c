"""Repurchase propensity prediction for existing buyers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.learning import classifier
from tillhouse.session import materialize

HORIZON_DAYS = 28


def predict(orders: DataFrame, as_of: date, model_path: str) -> DataFrame:
    """Predict each buyer's probability of ordering in the ``HORIZON_DAYS`` starting on ``as_of``.

    Only rows loaded before ``as_of`` are used. The model is trained on buyer profiles from one
    horizon earlier, whose labels are known by ``as_of``.
    """
    training_cutoff = as_of - timedelta(days=HORIZON_DAYS)
    known_orders = orders.where(F.col("loaded_at") < timestamp_ntz_literal(as_of))
    profiles = materialize(
        _build_buyer_profiles(known_orders, [training_cutoff, as_of]), "buyer-profiles"
    )
    training_df = profiles.where(F.col("as_of") == training_cutoff)
    classifier.fit_unless_saved(
        training_df, _build_features(), "repurchased", model_path
    )
    scored_df = classifier.score(
        profiles.where(F.col("as_of") == as_of), _build_features(), model_path
    )
    return scored_df.select("customer_id", "known_orders", "probability")


def with_outcomes(predictions: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Join the observed ``repurchased`` outcome to each prediction."""
    later_orders = orders.where(F.col("loaded_at") >= timestamp_ntz_literal(as_of))
    buyers = (
        later_orders.where(_in_horizon(F.lit(as_of))).select("customer_id").distinct()
    )
    return (
        predictions.join(
            buyers.withColumn("repurchased", F.lit(True)), "customer_id", "left"
        )
        .fillna({"repurchased": False})
        .select("customer_id", "known_orders", "repurchased", "probability")
    )


def _in_horizon(as_of: Column) -> Column:
    return F.datediff("order_date", as_of).between(0, HORIZON_DAYS - 1)


def _build_buyer_profiles(orders: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Build point-in-time features and the repurchase label for each buyer and as-of date."""
    is_known = F.to_date("loaded_at") < F.col("as_of")
    age = F.datediff("as_of", "order_date")
    order_stats = (
        orders.dropna(subset="customer_id")
        .withColumn("as_of", F.explode(F.array(*map(F.lit, as_of_dates))))
        .groupBy("as_of", "customer_id", "order_id")
        .agg(
            F.bool_or(is_known).alias("is_known"),
            F.min(F.when(is_known & (age >= 0), age)).alias("age"),
            F.count_if(~is_known & _in_horizon(F.col("as_of"))).alias("later_rows"),
        )
    )
    return (
        order_stats.groupBy("as_of", "customer_id")
        .agg(
            F.bool_or("is_known").alias("is_known"),
            F.count(F.when(F.col("is_known"), F.col("order_id"))).alias("known_orders"),
            F.count_if(F.col("age") <= HORIZON_DAYS).alias("orders_last_month"),
            F.count_if(F.col("age") <= 3 * HORIZON_DAYS).alias("orders_last_quarter"),
            F.min("age").alias("days_since_last"),
            F.max("age").alias("days_since_first"),
            (F.sum("later_rows") > 0).alias("repurchased"),
        )
        .where("is_known")
    )


def _build_features() -> list[Column]:
    return [
        F.log1p("known_orders"),
        F.log1p("orders_last_month"),
        F.log1p("orders_last_quarter"),
        F.log1p(F.least("days_since_last", F.lit(365))),
        F.log1p(F.least("days_since_first", F.lit(365))),
    ]
