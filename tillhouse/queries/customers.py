"""Customer queries: value, retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, identity
from tillhouse.analytics.sketches import estimate_active_buyers
from tillhouse.learning.segments import assign_segments, fit_segments
from tillhouse.models.feeds import CUSTOMERS, ORDERS
from tillhouse.models.vault import SAT_CUSTOMER
from tillhouse.plans.orders import update_buyer_sketches
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.relations import open_source
from tillhouse.session import materialize

SCORING_DATE = date(2026, 7, 1)


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each known customer's orders and amounts from the vault."""
    relations = open_source(spark, source)
    order_versions, links = relations.order_vault()
    return customers.summarize_customer_orders(
        relations.versions(SAT_CUSTOMER), links, order_versions
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the buyers in each first-purchase cohort who buy again in each later month."""
    return customers.compute_monthly_cohorts(open_source(spark, source).order_states())


def customer_rfm(
    spark: SparkSession, source: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    states = open_source(spark, source).order_states()
    return customers.compute_rfm_scores(customers.buyer_measures(states, as_of))


def customer_segments(
    spark: SparkSession, source: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Assign each buyer to one of four segments fitted on RFM metrics."""
    states = open_source(spark, source).order_states()
    buyers = materialize(customers.buyer_measures(states, as_of), "buyers")
    centroids = Warehouse.scratch(spark).publish(
        "segment_centres", fit_segments(buyers)
    )
    return assign_segments(buyers, centroids)


def top_customers_monthly(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return each month's top customers by delivered revenue."""
    relations = open_source(spark, source)
    states = relations.order_states()
    dimension = relations.customer_dimension()
    return customers.rank_monthly_top_customers(states, dimension, top)


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers from one stored sketch per day."""
    warehouse = Warehouse.scratch(spark)
    update_buyer_sketches(warehouse, open_source(spark, source).loads(ORDERS))
    return estimate_active_buyers(warehouse.read("daily_buyer_sketches"))


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts connected by any current or historical email address."""
    clusters = identity.cluster_by_email(open_source(spark, source).staged(CUSTOMERS))
    return Warehouse.scratch(spark).publish("customer_clusters", clusters)


def similar_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate names as merge candidates."""
    return identity.find_similar_names(open_source(spark, source).customer_dimension())


def confusable_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate and near-duplicate customer names with their account counts."""
    return identity.summarize_similar_names(
        open_source(spark, source).customer_dimension()
    )
