"""Safe casts from strings to typed values. Invalid input returns null instead of raising.

Spark's casts are more lenient than the feed formats allow: they trim whitespace and accept ``2026``
as a date. The patterns below validate the input, and the casts only convert it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, TimestampNTZType, TimestampType

NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# At plus or minus this order of magnitude, every staging type overflows or rounds to zero.
OUT_OF_RANGE_EXPONENT = 25

# ISO 8601: a date alone, or a date and time with optional fractional seconds and offset.
UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))"
    + UTC_OFFSET_PATTERN
    + r"?\z"
)


def as_text(text: Column) -> Column:
    """Return the string unchanged, without trimming, case folding or normalization."""
    return text


def try_amount(text: Column) -> Column:
    """Cast to decimal(10,2), rounding half away from zero."""
    return _sanitize_numeric_string(text).try_cast(DecimalType(10, 2))


def try_integer(text: Column) -> Column:
    """Cast to bigint, rounding half away from zero (``12.5`` becomes 13)."""
    return (
        _sanitize_numeric_string(text).try_cast(DecimalType(19, 0)).try_cast(LongType())
    )


def try_wall_clock(text: Column) -> Column:
    """Parse as ``timestamp_ntz``, dropping any UTC offset without shifting the time."""
    without_offset = F.nullif(
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    )
    return without_offset.try_cast(TimestampNTZType())


def try_instant(text: Column) -> Column:
    """Parse as a timezone-aware ``timestamp``, assuming UTC if there is no offset."""
    with_offset = (
        F.when(~text.contains(":"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(UTC_OFFSET_PATTERN + r"\z"), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN), with_offset.try_cast(TimestampType())
    )


def _sanitize_numeric_string(text: Column) -> Column:
    """Return ``text`` if it is numeric, otherwise null.

    Extreme exponents are mapped to 0 or null up front because casting 1e-99999999 stalls a task.
    """
    integer_digits = F.length(F.regexp_extract(text, r"\A[+-]?0*+(\d*)", 1))
    leading_zeros = F.length(F.regexp_extract(text, r"\A[+-]?0*+\.(0*)", 1))
    exponent = F.regexp_extract(text, "[eE](.+)", 1).try_cast("double")
    magnitude = exponent + integer_digits - leading_zeros
    return (
        F.when(~text.rlike(NUMBER_PATTERN), None)
        .when(~text.contains("e") & ~text.contains("E"), text)
        .when(
            text.rlike(r"\A[+-]?[0.]++[eE]") | (magnitude < -OUT_OF_RANGE_EXPONENT), "0"
        )
        .when(magnitude < OUT_OF_RANGE_EXPONENT, text)
    )
