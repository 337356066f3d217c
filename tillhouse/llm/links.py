"""Tiled pairwise comparison within groups of any size, and connected components of the links.

Linked pairs are never materialized. A task compares one bounded tile and emits each linked node's
link count and the representative (``leader``) of its connected component within that tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small
from tillhouse.operators.components import connected_components
from tillhouse.session import materialize

SUMMARY_SCHEMA = "node long, leader long, n_links long"
SUMMARY_BATCH_ROWS = 50_000


def build_tiles(
    df: DataFrame, key: str, salt_column: str, segment_rows: int
) -> DataFrame:
    """Group a materialized DataFrame so each same-key pair of rows is compared in exactly one tile.

    Returns the key, ``members`` and ``crossed``. A key with more than ``segment_rows`` rows is split
    into segments of about that size by hashing ``salt_column``. Each segment is a tile, and each
    pair of segments is a cross tile, where only members that differ in ``side`` should be compared.
    """
    segment_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / segment_rows).alias("segments")
    )
    skewed_keys = broadcast_if_small(
        materialize(segment_counts.where("segments > 1"), "crowded")
    )
    n_segments = F.coalesce("segments", F.lit(1))
    salted = df.join(skewed_keys, key, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(salt_column), n_segments).alias("own"),
        F.explode(F.sequence(F.lit(0), n_segments - 1)).alias("other"),
    )
    member = F.struct(
        *df.drop(key).columns, (F.col("own") > F.col("other")).alias("side")
    )
    return (
        salted.withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .groupBy(key, "low", "high")
        .agg(F.collect_list(member).alias("members"))
        .where(F.size("members") > 1)
        .select(key, "members", (F.col("low") != F.col("high")).alias("crossed"))
    )


def summarize_links(
    ids: np.ndarray, copy_counts: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Compute the ``SUMMARY_SCHEMA`` columns from a symmetric adjacency matrix.

    Each link is weighted by its target's copy count. A component's leader is its minimum id.
    """
    link_counts = adjacency @ copy_counts
    leaders = ids.copy()
    unvisited = link_counts > 0
    while unvisited.any():
        visited = frontier = np.arange(len(ids)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        leaders[visited] = ids[visited].min()
        unvisited &= ~visited
    return np.stack([ids, leaders, link_counts])[:, link_counts > 0]


def batch_summaries(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Concatenate small ``summarize_links`` results into larger record batches."""
    column_names = ["node", "leader", "n_links"]
    buffer = []
    n_rows = 0
    for summary in summaries:
        buffer.append(summary)
        n_rows += 1 + summary.shape[1]
        if n_rows >= SUMMARY_BATCH_ROWS:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), column_names)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``n_links`` and ``component_id`` (minimum node id).

    A node with several leaders connects them. The iterative connected components algorithm runs
    only on this much smaller graph of leaders.
    """
    summaries = materialize(summaries, "links")
    nodes = materialize(
        summaries.groupBy("node").agg(
            F.min("leader").alias("first_leader"), F.sum("n_links").alias("n_links")
        ),
        "nodes",
    )
    leader_edges = (
        summaries.join(nodes, "node").select("first_leader", "leader").toDF("a", "b")
    )
    components = connected_components(leader_edges.where("a != b").distinct())
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least")), "least"
    )
    leaders = components.join(min_ids, "component").select(
        F.col("node").alias("first_leader"), "least"
    )
    return nodes.join(leaders, "first_leader", "left").select(
        "node", "n_links", F.coalesce("least", "first_leader").alias("component_id")
    )
