"""Nowcasts for recent days with late-arriving data, and forecasts for future days.

Both use the chain-ladder method from insurance reserving. Historical data gives the fraction of a
daily total typically loaded after each day of lag; recent totals are divided by that fraction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.keys import union_all

# Age after which a day's data is considered complete.
COMPLETE_AFTER_DAYS = 21

# Days below this completeness ratio are too uncertain to use as forecast inputs.
MIN_COMPLETENESS_RATIO = 0.5


def count_order_arrivals(orders: DataFrame) -> DataFrame:
    """Count ``orders`` by order date and first load date."""
    first_loads = orders.groupBy("order_date", "order_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    return _group_by_order_and_load_date(first_loads).agg(
        F.count("order_id").alias("orders")
    )


def aggregate_revenue_arrivals(orders: DataFrame) -> DataFrame:
    """Count staged ``rows`` and sum their ``revenue`` by order date and load date."""
    return _group_by_order_and_load_date(orders).agg(
        F.count("*").alias("rows"), F.sum("order_amount").alias("revenue")
    )


def nowcast_orders(
    arrivals: DataFrame, as_of: date, lookback_days: int = 7
) -> DataFrame:
    """Return known and estimated final order counts for the ``lookback_days`` before ``as_of``.

    ``arrivals`` is the output of ``count_order_arrivals``.
    """
    daily_totals = _estimate_final_daily_totals(
        arrivals, "orders", "orders", as_of, range(1, lookback_days + 1)
    )
    return daily_totals.where(F.col("age").between(1, lookback_days)).select(
        "report_date",
        F.col("known").alias("known_orders"),
        F.col("completed").alias("estimated_orders"),
    )


def with_actual_orders(nowcast: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Join each day's final order count to its estimate."""
    actuals = arrivals.groupBy("report_date").agg(F.sum("orders").alias("final_orders"))
    return (
        nowcast.join(actuals, "report_date", "left")
        .fillna({"final_orders": 0})
        .select("report_date", "known_orders", "final_orders", "estimated_orders")
    )


def forecast_revenue(
    arrivals: DataFrame, as_of: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily revenue for ``horizon_days`` starting on ``as_of``.

    ``arrivals`` is the output of ``aggregate_revenue_arrivals``.

    The forecast is a day-of-week baseline multiplied by a linear trend. Both use medians over the
    full history to be robust to promotions and outages. Each day is weighted by its week's row
    count, so outlier dates have little influence.
    """
    daily_totals = _estimate_final_daily_totals(
        arrivals, "revenue", "rows", as_of, range(1 - horizon_days, 1)
    )
    age = F.col("age")
    global_window = Window.partitionBy()
    first_revenue_age = F.max(F.when(F.col("known") != 0, age)).over(global_window)
    is_usable = age.between(1, first_revenue_age) & (
        F.col("share") >= MIN_COMPLETENESS_RATIO
    )
    deseasonalized_df = (
        daily_totals.withColumn("revenue", F.when(is_usable, F.col("completed")))
        .withColumn(
            "usual",
            _weighted_median("revenue").over(Window.partitionBy(F.pmod(age, F.lit(7)))),
        )
        .withColumn("level", F.try_divide("revenue", "usual"))
        .withColumn("level_age", F.when(F.col("level").isNotNull(), age))
        .withColumn(
            "is_recent", age <= _weighted_median("level_age").over(global_window)
        )
    )

    def get_period_median(column: str, is_recent: bool) -> Column:
        return _weighted_median(
            F.when(F.col("is_recent") == is_recent, F.col(column))
        ).over(global_window)

    level = get_period_median("level", True)
    level_age = get_period_median("level_age", True)
    slope = (level - get_period_median("level", False)) / (
        get_period_median("level_age", False) - level_age
    )
    forecast = F.col("usual") * (
        level + F.coalesce(slope, F.lit(0)) * (level_age - age)
    )
    return (
        deseasonalized_df.withColumn(
            "forecast_revenue", F.greatest(forecast, F.lit(0.0))
        )
        .where(age <= 0)
        .select("report_date", "forecast_revenue")
    )


def with_actual_revenue(forecast: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Join each day's actual row count and revenue to its forecast."""
    actuals = arrivals.groupBy("report_date").agg(
        F.sum("rows").alias("actual_rows"),
        sum_or_zero("revenue").alias("actual_revenue"),
    )
    return (
        forecast.join(actuals, "report_date", "left")
        .fillna(0)
        .select("report_date", "actual_rows", "actual_revenue", "forecast_revenue")
    )


def _group_by_order_and_load_date(df: DataFrame) -> GroupedData:
    load_date = F.to_date("loaded_at").alias("load_date")
    return df.groupBy(F.col("order_date").alias("report_date"), load_date)


def _weighted_median(column: Column | str) -> Column:
    return F.percentile(column, 0.5, F.col("weight"))


def _estimate_final_daily_totals(
    arrivals: DataFrame,
    value_column: str,
    count_column: str,
    as_of: date,
    required_ages: range,
) -> DataFrame:
    """Return observed (``known``) and estimated (``completed``) daily sums of ``value_column``.

    There is one row per ``age`` in days, covering ``required_ages`` and every day of each week with
    arrivals. ``weight`` is the weekly sum of ``count_column``. Only data loaded before ``as_of``
    is used.

    ``share`` is the historical completeness ratio at the same age. It excludes days before the
    first load, whose rows were migrated and do not reflect the normal arrival lag.
    """
    age = F.datediff(F.lit(as_of), "report_date")
    age_on_arrival = F.greatest(F.datediff("load_date", "report_date") + 1, F.lit(1))
    loaded_df = arrivals.where(F.col("load_date") < as_of)
    is_post_migration = (
        F.col("report_date") >= loaded_df.agg(F.min("load_date")).scalar()
    )
    history_df = loaded_df.where(age >= 1)

    week_start = age - F.pmod(age - 1, F.lit(7))
    required_ages_df = arrivals.sparkSession.range(
        required_ages.start, required_ages.stop, numPartitions=1
    )
    union_inputs = (
        history_df.select(
            age.alias("age"),
            F.col(value_column).alias("known"),
            F.col(count_column).alias("count"),
        ),
        history_df.where(is_post_migration & (age > COMPLETE_AFTER_DAYS)).select(
            age_on_arrival.alias("age"), F.col(value_column).alias("arrived")
        ),
        history_df.select(
            F.explode(F.sequence(week_start, week_start + 6)).alias("age")
        ),
        required_ages_df.selectExpr("int(id) AS age"),
    )
    week_window = Window.partitionBy(F.floor((F.col("age") - 1) / 7))
    totals_by_age = (
        union_all(union_inputs, fill_missing=True)
        .groupBy("age")
        .agg(*(F.sum(name).alias(name) for name in ("known", "count", "arrived")))
        .fillna(0, ["known", "count"])
        .withColumn("weight", F.sum("count").over(week_window))
    )
    arrived_sum = F.sum(F.col("arrived").cast("double"))
    completeness = F.try_divide(
        arrived_sum.over(Window.orderBy("age")), arrived_sum.over(Window.partitionBy())
    )
    is_in_range = (completeness > 0) & (completeness < 1)
    return totals_by_age.withColumn(
        "share", F.when(is_in_range, completeness).otherwise(1.0)
    ).withColumns(
        {
            "report_date": F.date_sub(F.lit(as_of), "age"),
            "completed": F.col("known") / F.col("share"),
        }
    )
