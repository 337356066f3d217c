"""SCD Type 2 customer dimension (Kimball and Ross, 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_key, version_key
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.models.feeds import CUSTOMERS
from tillhouse.models.staging import HASHES
from tillhouse.models.vault import SAT_CUSTOMER
from tillhouse.operators.history import merge_versions, next_version_start
from tillhouse.operators.keys import latest_per_key

# Sentinel ``valid_to`` for current rows, so that range predicates need no null handling.
END_OF_TIME = "9999-12-31 23:59:59"


def customer_dimension(versions: DataFrame) -> DataFrame:
    """Build one row per satellite version, valid from load time to the customer's next version."""
    valid_to = next_version_start("hash_customer_id", "loaded_at")
    return _build_dimension_rows(
        versions.withColumns({"valid_from": F.col("loaded_at"), "valid_to": valid_to})
    )


def advance_dimension(customers: DataFrame, current: DataFrame | None) -> DataFrame:
    """Merge staged customer records into ``current``, returning its rows and any new versions."""
    valid_customers = customers.dropna(subset="customer_id")
    hashdiff = SAT_CUSTOMER.hashdiff
    updates = latest_per_key(
        valid_customers, ["customer_id", "loaded_at"], SAT_CUSTOMER.precedence
    ).select(
        "customer_id",
        hashdiff,
        *SAT_CUSTOMER.payload,
        F.col("loaded_at").alias("valid_from"),
    )
    if current is not None:
        current = current.withColumn(hashdiff, hash_key(*HASHES[CUSTOMERS][hashdiff]))
    return _build_dimension_rows(
        merge_versions(updates, current, "customer_id", tracked=[hashdiff])
    )


def _build_dimension_rows(intervals: DataFrame) -> DataFrame:
    return intervals.select(
        version_key("customer_id").alias("customer_sk"),
        "customer_id",
        *SAT_CUSTOMER.payload,
        "valid_from",
        F.coalesce("valid_to", timestamp_ntz_literal(END_OF_TIME)).alias("valid_to"),
        intervals["valid_to"].isNull().alias("is_current"),
    )
