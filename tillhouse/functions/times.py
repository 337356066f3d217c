"""Date and ``timestamp_ntz`` arithmetic.

Built-ins such as ``date_format`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts values in a daylight-saving gap. These helpers avoid the conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType, TimestampType


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal, using midnight for dates and UTC for aware datetimes."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(str(value)).cast(TimestampNTZType())


def hours(num_hours: int) -> Column:
    """Create an interval of ``num_hours`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(num_hours))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal("1970-01-01")
    )


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timezone-aware ``timestamp``."""
    return F.concat(timestamp.cast(StringType()), F.lit("Z")).cast(TimestampType())


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    text = timestamp.cast(StringType())
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    return F.replace(format_timestamp(timestamp), F.lit(" "), F.lit("T"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, negative if ``end`` precedes ``start``."""
    return (end - start).cast(DecimalType(18, 6))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
