"""Identity resolution: find customer accounts that probably belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.near_match import (
    find_similar_id_pairs,
    find_similar_text_pairs,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize

# Addresses in this reserved domain are placeholders that unrelated people share.
PLACEHOLDER_DOMAIN = ".invalid"

# Shorter names produce too many false matches at edit distance 1.
MIN_NAME_LENGTH = 5


def cluster_by_email(customers: DataFrame) -> DataFrame:
    """Cluster staged customers linked, directly or transitively, by any current or past email.

    The cluster ID is its minimum ``customer_id``. Each customer is linked only to the minimum ID
    sharing the address, so an address with n customers produces O(n) edges rather than O(n^2).
    """
    email = _ascii_lower(F.trim("email"))
    valid_email = F.when(
        email.contains("@") & ~email.endswith(PLACEHOLDER_DOMAIN), email
    )
    emails = materialize(
        customers.select("customer_id", valid_email.alias("email")).distinct(), "emails"
    )

    with_email = emails.dropna().withColumnRenamed("customer_id", "a")
    groups = with_email.groupBy("email").agg(
        F.min("a").alias("b"), F.count("*").alias("users")
    )
    edges = lookup_join(
        with_email, groups.where("users > 1"), "email", spread_by="a", how="inner"
    )

    members = connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "customer_id"
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(members, clusters, "component", spread_by="customer_id")
    customer_ids = emails.select("customer_id").dropna().distinct()
    return customer_ids.join(clustered, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_names(customer_dim: DataFrame) -> DataFrame:
    """Find customer pairs whose current names are within edit distance 1, ignoring spaces and case.

    A name shared by n customers produces n(n-1)/2 pairs. Use ``summarize_similar_names`` to
    estimate the output size.
    """
    pairs = find_similar_id_pairs(_normalize_names(customer_dim))
    return pairs.toDF("customer_id_a", "customer_id_b", "distance")


def summarize_similar_names(customer_dim: DataFrame) -> DataFrame:
    """Summarize ``find_similar_names`` as one row per name pair, with customer counts for each."""
    counts = materialize(
        _normalize_names(customer_dim).groupBy("text").count(), "names"
    )
    return find_similar_text_pairs(counts).toDF(
        "name_a", "name_b", "customers_a", "customers_b"
    )


def _normalize_names(customer_dim: DataFrame) -> DataFrame:
    name = _ascii_lower(F.replace("customer_name", F.lit(" ")))
    current_names = (
        customer_dim.where("is_current").select("customer_id", name).toDF("id", "text")
    )
    return current_names.where(F.length("text") >= MIN_NAME_LENGTH)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
