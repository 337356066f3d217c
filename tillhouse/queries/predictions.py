"""Backtests that compare predictions from rows loaded before ``as_of`` with actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import cancellation, forecasts, repurchase, stockout
from tillhouse.models.feeds import ORDERS
from tillhouse.models.vault import SAT_ORDER
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import open_source
from tillhouse.session import materialize

PREDICTION_DATE = date(2026, 6, 1)


def predict_repurchase(
    spark: SparkSession, source: str, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 28 days."""
    orders = open_source(spark, source).staged(ORDERS)
    model_path = Warehouse.scratch(spark).model_folder("repurchase", as_of)
    return repurchase.with_outcomes(
        repurchase.predict(orders, as_of, model_path), orders, as_of
    )


def predict_cancellation(
    spark: SparkSession, source: str, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Predict the cancellation probability of each newly placed order."""
    versions = open_source(spark, source).versions(SAT_ORDER)
    model_path = Warehouse.scratch(spark).model_folder("cancellation", as_of)
    return cancellation.predict(versions, as_of, model_path)


def predict_stockout(
    spark: SparkSession, source: str, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Predict each in-stock product's probability of a stockout within 28 days."""
    history = open_source(spark, source).inventory_history()
    model_path = Warehouse.scratch(spark).model_folder("stockout", as_of)
    return stockout.with_outcomes(
        stockout.predict(history, as_of, model_path), history, as_of
    )


def forecast_daily_revenue(
    spark: SparkSession, source: str, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Forecast daily revenue for the next 14 days."""
    orders = open_source(spark, source).staged(ORDERS)
    arrivals = materialize(forecasts.aggregate_revenue_arrivals(orders), "arrivals")
    return forecasts.with_actual_revenue(
        forecasts.forecast_revenue(arrivals, as_of), arrivals
    )


def nowcast_late_orders(
    spark: SparkSession, source: str, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Estimate final daily order counts for the last seven days, including late-arriving rows."""
    orders = open_source(spark, source).staged(ORDERS)
    arrivals = materialize(forecasts.count_order_arrivals(orders), "arrivals")
    return forecasts.with_actual_orders(
        forecasts.nowcast_orders(arrivals, as_of), arrivals
    )
