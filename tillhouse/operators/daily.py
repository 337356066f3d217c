"""Operators for time series with one row per calendar day.

A daily series grows with the date range rather than data volume (ten years is 3,653 rows), so an
unpartitioned window over it is safe.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(F.transform(epoch_days, lambda day: F.date_from_unix_date(day)))


def null_safe_isin(column: str, dates: Collection[str | None]) -> Column:
    """Check whether ``column`` is in ``dates``. None matches null; the result is never null."""
    value = F.col(column)
    is_match = value.isNotNull() & value.isin([day for day in dates if day])
    return is_match | value.isNull() if None in dates else is_match


def get_month_starts(dates: Collection[str | None]) -> set[str | None]:
    return {day and f"{day[:-2]}01" for day in dates}


def daily_window(date_col: str, *partition_cols: Column | str) -> WindowSpec:
    """Return a window ordered by date, with ``rangeBetween`` offsets in calendar days."""
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date(F.col(date_col)))


def load_calendar(load_times: DataFrame, including: date | None = None) -> DataFrame:
    """Build a ``report_date`` spine spanning all ``loaded_at`` dates and ``including``, if given."""
    first_load_date, last_load_date = (
        F.to_date(agg_fn("loaded_at")) for agg_fn in (F.min, F.max)
    )
    extra_date = F.lit(including).cast("date")
    bounds = load_times.agg(
        F.least(first_load_date, extra_date).alias("first"),
        F.greatest(last_load_date, extra_date).alias("last"),
    )
    return bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("report_date")
    )


def end_of_day_totals(
    versions: DataFrame, measures: Mapping[str, Column], calendar: DataFrame
) -> DataFrame:
    """Sum each measure over the versions that are valid at the end of every ``report_date``.

    Each version emits a positive delta on its ``valid_from`` date and a negative delta on its
    ``valid_to`` date, so it produces two rows regardless of duration. Nulls count as 0. The calendar
    must cover all these dates.
    """

    def build_delta(time_col: str, sign: int) -> Column:
        signed_measures = (
            (measure * sign).alias(name) for name, measure in measures.items()
        )
        return F.struct(F.to_date(time_col).alias("report_date"), *signed_measures)

    deltas = versions.select(
        F.inline(F.array(build_delta("valid_from", 1), build_delta("valid_to", -1)))
    )
    daily_deltas = (
        deltas.dropna(subset="report_date")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
    cumulative_window = daily_window("report_date")
    return daily_deltas.select(
        "report_date",
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
