"""Hash keys and hashdiffs for the Data Vault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tillhouse.functions.times import format_timestamp

# Used to concatenate values before hashing. Changing either invalidates the stored keys.
SEPARATOR = "|"
NULL_TOKEN = "<null>"


def surrogate_key(
    *values: Column | str, separator: str = SEPARATOR, null_token: str = NULL_TOKEN
) -> Column:
    """Return the MD5 of typed values as lowercase hex. Never null, even if all inputs are null."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    placeholder = F.lit(null_token)
    return F.md5(
        F.concat_ws(
            separator, *(F.coalesce(c.cast(StringType()), placeholder) for c in columns)
        )
    )


def hash_key(*values: Column | str) -> Column:
    """Return ``surrogate_key`` as 16 bytes, the storage format for hash keys and hashdiffs."""
    return F.unhex(surrogate_key(*values))


def surrogate_key_sql(*columns: str) -> str:
    """Return ``surrogate_key`` as a SQL expression that can be stored with a table."""
    values_sql = ", ".join(
        f"coalesce(string(`{name}`), '{NULL_TOKEN}')" for name in columns
    )
    return f"md5(concat_ws('{SEPARATOR}', {values_sql}))"


def version_key(business_key: str, valid_from: str = "valid_from") -> Column:
    """Return the surrogate key for one version of an SCD Type 2 record."""
    return surrogate_key(business_key, format_timestamp(F.col(valid_from)))


def hex_encode_binary_columns(df: DataFrame) -> DataFrame:
    """Encode every binary column as lowercase hex."""
    binary_columns = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    return df.withColumns({name: F.lower(F.hex(name)) for name in binary_columns})
