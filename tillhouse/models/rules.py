"""Data quality rules that run after every build. Failures are reported; no rows are dropped."""

from __future__ import annotations

from tillhouse.models.feeds import ORDER_STATUSES
from tillhouse.operators.quality import (
    Rule,
    accepted_values,
    not_null,
    unique,
    unique_key,
)

RULES = (
    *not_null(
        "stg_customers",
        "hash_customer_id",
        "customer_id",
        "customer_name",
        "email",
        "customer_created_at",
        "source_file_name",
        "loaded_at",
    ),
    *unique_key("stg_customers", "hash_customer_id", "customer_id"),
    *not_null(
        "stg_orders",
        "hash_order_id",
        "order_id",
        "customer_id",
        "order_timestamp",
        "order_date",
        "order_amount",
        "order_status",
        "source_file_name",
        "loaded_at",
    ),
    *unique_key("stg_orders", "hash_order_id", "order_id"),
    *accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    *not_null(
        "stg_inventory",
        "hash_product_id",
        "product_id",
        "product_name",
        "stock",
        "updated_at",
        "loaded_at",
    ),
    *unique_key("stg_inventory", "hash_product_id", "product_id"),
    *not_null(
        "sat_customer_details", "hash_customer_id", "customer_hashdiff", "loaded_at"
    ),
    *not_null(
        "sat_order_details",
        "hash_order_id",
        "order_hashdiff",
        "loaded_at",
        "order_amount",
    ),
    *not_null("dim_customer", "customer_id", "is_current"),
    *accepted_values("dim_customer", "is_current", (True, False)),
    *not_null("mart_daily_revenue", "report_date", "total_orders", "daily_revenue"),
    *unique("mart_daily_revenue", "report_date"),
    *not_null("mart_inventory_turnover", "report_date", "total_items_in_stock"),
    *unique("mart_inventory_turnover", "report_date"),
)


def get_rules(relation: str, check: str | None = None) -> list[Rule]:
    """Return the rules for a relation, optionally filtered by check type."""
    return [
        rule
        for rule in RULES
        if rule.relation == relation and check in (None, rule.check)
    ]
