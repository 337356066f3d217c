"""Predict stockouts for products that are currently in stock."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.learning import classifier
from tillhouse.operators.history import history_window
from tillhouse.session import materialize

HORIZON_DAYS = 28

# Training examples are product snapshots taken this many days before the prediction date.
TRAINING_OFFSET_DAYS = (28, 42, 56, 70, 84)


def predict(
    history: DataFrame,
    as_of: date,
    model_path: str,
    training_offsets: Sequence[int] = TRAINING_OFFSET_DAYS,
) -> DataFrame:
    """Predict each in-stock product's stockout probability within ``HORIZON_DAYS`` from ``as_of``.

    Only versions from before ``as_of`` are read.
    """
    prior_history = history.where(F.col("valid_from") < timestamp_ntz_literal(as_of))
    dates = [as_of - timedelta(days=offset) for offset in (0, *training_offsets)]
    profiles = materialize(
        _build_product_profiles(prior_history, dates), "product-profiles"
    )
    examples = profiles.where(F.col("as_of") < as_of)
    classifier.fit_unless_saved(examples, _build_features(), "ran_out", model_path)
    scored = classifier.score(
        profiles.where(F.col("as_of") == as_of), _build_features(), model_path
    )
    return scored.select("product_id", "stock_quantity", "probability")


def with_outcomes(predictions: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Add the observed outcome, ``ran_out``, to each prediction."""
    stockouts = (
        history.where(_is_stockout_in_horizon(F.lit(as_of)))
        .select("product_id")
        .distinct()
    )
    return (
        predictions.join(
            stockouts.withColumn("ran_out", F.lit(True)), "product_id", "left"
        )
        .fillna({"ran_out": False})
        .select("product_id", "stock_quantity", "ran_out", "probability")
    )


def _is_stockout_in_horizon(as_of: Column) -> Column:
    in_horizon = F.datediff(F.to_date("valid_from"), as_of).between(0, HORIZON_DAYS - 1)
    return in_horizon & (F.col("stock_quantity") <= 0)


def _build_product_profiles(history: DataFrame, dates: list[date]) -> DataFrame:
    """Compute point-in-time aggregates and stockout labels for products in stock on each date."""
    stock = F.col("stock_quantity").cast("double")
    decrease = F.lag(stock).over(history_window("product_id", "valid_from")) - stock
    age_days = F.datediff("as_of", F.to_date("valid_from"))

    def mask_future(value: Column) -> Column:
        return F.when(age_days > 0, value)

    return (
        history.withColumn("fall", F.when(decrease > 0, decrease))
        .withColumn("as_of", F.explode(F.array(*map(F.lit, dates))))
        .groupBy("product_id", "as_of")
        .agg(
            F.max_by("stock_quantity", mask_future(F.col("valid_from"))).alias(
                "stock_quantity"
            ),
            F.avg(mask_future(F.log1p("fall"))).alias("log_typical_fall"),
            F.count(mask_future(F.col("fall"))).alias("falls"),
            F.avg(mask_future((stock <= 0).cast("int"))).alias("share_out_of_stock"),
            F.min(mask_future(age_days)).alias("days_since_last"),
            F.max(mask_future(age_days)).alias("days_since_first"),
            (F.count_if(_is_stockout_in_horizon(F.col("as_of"))) > 0).alias("ran_out"),
        )
        .where("stock_quantity > 0")
    )


def _build_features() -> list[Column]:
    decreases_per_horizon = (
        (F.col("falls") + 1) * HORIZON_DAYS / (F.col("days_since_first") + 14)
    )
    demand = decreases_per_horizon * F.expm1("log_typical_fall")
    return [
        F.log("stock_quantity"),
        F.col("log_typical_fall"),
        F.log(decreases_per_horizon),
        demand / (demand + F.col("stock_quantity")),
        F.col("share_out_of_stock"),
        F.log1p("days_since_last"),
        F.col("falls") == 0,
    ]
