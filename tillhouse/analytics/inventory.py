"""Stock levels, turnover and valuation.

``history`` is the SCD Type 2 inventory snapshot. It has at most one row per product and load, so
per-product window partitions stay small even if a product is a hot key in the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.amounts import TOTAL_TYPE
from tillhouse.functions.times import seconds_between
from tillhouse.models.inventory import stock_value
from tillhouse.operators.daily import end_of_day_totals
from tillhouse.operators.history import is_change, history_window
from tillhouse.operators.ordering import with_running_values

# A product qualifies for a class if higher-ranked products hold under this percentage of the value.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_daily_positions(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute end-of-day product counts, stockouts, units and inventory value.

    Products without an update carry their last known state forward.
    """
    stock = F.col("stock_quantity")
    measures = {
        "products": F.lit(1),
        "out_of_stock": (stock <= 0).cast("int"),
        "units": stock.cast(DecimalType(19, 0)),
        "inventory_value": stock_value(),
    }
    return end_of_day_totals(history, measures, calendar).withColumns(
        {
            "units": F.col("units").try_cast("bigint"),
            "inventory_value": F.col("inventory_value").cast(TOTAL_TYPE),
        }
    )


def compute_turnover_ratios(history: DataFrame, period_end: Column) -> DataFrame:
    """Divide each product's outbound units by its time-weighted average stock to ``period_end``."""
    stock = F.col("stock_quantity")
    interval_end = F.coalesce(F.lead("valid_from").over(_product_window()), period_end)
    movements = history.where(stock >= 0).select(
        "product_id",
        stock,
        (stock - F.lag(stock).over(_product_window())).alias("change"),
        seconds_between(F.col("valid_from"), interval_end)
        .cast("double")
        .alias("seconds"),
    )
    totals = movements.groupBy("product_id").agg(
        F.try_sum(F.greatest("change", F.lit(0))).alias("units_in"),
        F.try_sum(F.greatest(-F.col("change"), F.lit(0))).alias("units_out"),
        F.try_divide(F.sum(stock * F.col("seconds")), F.sum("seconds")).alias(
            "avg_stock"
        ),
    )
    return totals.withColumn("turnover_ratio", F.try_divide("units_out", "avg_stock"))


def find_stockout_periods(history: DataFrame) -> DataFrame:
    """Return each product's contiguous stockout periods and the restock, if any, ending each."""
    is_period_start = F.col("is_out") & is_change(
        "product_id", "valid_from", ["is_out"]
    )
    next_version = F.lead(F.struct("valid_from", "stock_quantity")).over(
        _product_window()
    )
    restock = F.max_by("following", "valid_from")
    return (
        history.dropna(subset="stock_quantity")
        .withColumn("is_out", F.col("stock_quantity") <= 0)
        .withColumns({"starts": is_period_start.cast("int"), "following": next_version})
        .where("is_out")
        .withColumn(
            "episode_number", F.sum("starts").over(_product_window()).cast("int")
        )
        .groupBy("product_id", "episode_number")
        .agg(
            F.min("valid_from").alias("started_at"),
            restock["valid_from"].alias("ended_at"),
            restock["stock_quantity"].alias("restocked_to"),
            F.count("*").alias("versions"),
        )
    )


def assign_abc_classes(open_versions: DataFrame) -> DataFrame:
    """Rank products by stock value and assign ABC classes by cumulative share of the total."""
    stock_values = open_versions.where("stock_quantity > 0 AND unit_cost > 0").select(
        "product_id", stock_value().cast(TOTAL_TYPE).alias("stock_value")
    )
    ranked = with_running_values(
        stock_values,
        key=[],
        order=[F.desc("stock_value"), F.asc("product_id")],
        totals={"position": F.lit(1), "cumulative_value": F.col("stock_value")},
    )
    narrow_decimal = DecimalType(33, 2)
    total_value = F.col("total_value").cast(narrow_decimal)
    preceding_value = (F.col("cumulative_value") - F.col("stock_value")).cast(
        narrow_decimal
    )
    abc_class = (
        F.when(preceding_value * 100 < total_value * CLASS_A_PERCENT, "A")
        .when(preceding_value * 100 < total_value * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    with_total = ranked.withColumn(
        "total_value", ranked.agg(F.sum("stock_value")).scalar()
    )
    return with_total.select(*ranked.columns, abc_class.alias("abc_class"))


def compute_moving_average_costs(history: DataFrame) -> DataFrame:
    """Value each product's stock at its moving average cost.

    A receipt that raises stock from s to t weights the previous average by s/t (the carryover) and
    its own cost by 1 - s/t. Expanding the recurrence, each cost's final weight is its initial
    weight times the carryovers of all later receipts. That is a running product, so no loop over
    a product's versions is needed.
    """
    stock = F.col("stock_quantity")
    cost = F.col("unit_cost").cast("double")
    prev_stock = F.col("stock_before")
    carryover = (
        F.when(prev_stock.isNull(), 0.0)
        .when(stock > prev_stock, prev_stock / stock)
        .otherwise(1.0)
    )
    later_rows = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted = (
        history.where("stock_quantity >= 0 AND unit_cost >= 0")
        .withColumn("stock_before", F.lag(stock).over(_product_window()))
        .withColumn(
            "weight",
            (1 - carryover)
            * F.coalesce(F.product(carryover).over(later_rows), F.lit(1.0)),
        )
    )
    # Clamp the average to the range of input costs to guard against floating-point error.
    average_cost = F.greatest(
        F.min(cost), F.least(F.max(cost), F.sum(F.col("weight") * cost))
    )
    product_costs = weighted.groupBy("product_id").agg(
        F.max_by(stock, "valid_from").alias("stock_quantity"),
        F.max_by("unit_cost", "valid_from").alias("unit_cost"),
        F.count_if(stock > prev_stock).alias("receipts"),
        average_cost.alias("average_cost"),
    )
    return product_costs.withColumn("stock_value", stock * F.col("average_cost"))


def _product_window() -> WindowSpec:
    return history_window("product_id", "valid_from")
