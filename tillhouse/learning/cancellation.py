"""Cancellation prediction for newly placed orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.learning import classifier
from tillhouse.models.feeds import CANCELLED, PAYMENT_METHODS, PLACED
from tillhouse.session import materialize

# Nearly all cancellations occur within this window. Training on newer orders would understate risk.
LABEL_MATURITY_DAYS = 7


def predict(
    order_versions: DataFrame,
    as_of: date,
    model_path: str,
    maturity_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Score orders first loaded as placed on or after ``as_of``, using only their first version.

    The model is trained on order satellite rows loaded before ``as_of``, for orders more than
    ``maturity_days`` old by then. The ``cancelled`` output column is the observed outcome and does
    not affect the score.
    """
    first_version = F.min_by(
        F.struct("order_status", "order_amount", "payment_method"), "loaded_at"
    )
    cancelled_at = F.min(F.when(F.col("order_status") == CANCELLED, F.col("loaded_at")))
    placed_orders = materialize(
        order_versions.groupBy("hash_order_id")
        .agg(
            F.first("order_id").alias("order_id"),
            first_version.alias("first"),
            F.min("loaded_at").alias("placed_at"),
            cancelled_at.alias("cancelled_at"),
        )
        .select("order_id", "first.*", "placed_at", "cancelled_at")
        .where(F.col("order_status") == PLACED),
        "placed-orders",
    )

    mature_orders = placed_orders.where(
        F.col("placed_at")
        < timestamp_ntz_literal(as_of - timedelta(days=maturity_days))
    )
    label = (F.col("cancelled_at") < timestamp_ntz_literal(as_of)).eqNullSafe(True)
    training_df = mature_orders.withColumn("cancelled", label)
    classifier.fit_unless_saved(training_df, _build_features(), "cancelled", model_path)

    new_orders = placed_orders.where(
        F.col("placed_at") >= timestamp_ntz_literal(as_of)
    ).select(
        "order_id",
        "order_amount",
        "payment_method",
        F.col("cancelled_at").isNotNull().alias("cancelled"),
    )
    return classifier.score(new_orders, _build_features(), model_path)


def _build_features() -> list[Column]:
    has_amount = (F.col("order_amount") > 0).eqNullSafe(True)
    return [
        has_amount,
        F.when(has_amount, F.log1p("order_amount")),
        *(F.col("payment_method") == method for method in PAYMENT_METHODS),
    ]
