"""Exact Jaccard similarity self-join on word shingles, using set relations to prune work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017). Posting lists are split into blocks by set size and sorted by position, so a probe
skips the rest of a block at the first entry that fails the position filter. A set's matches are
computed incrementally from those of a highly similar set, using the few shingles that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_list_array,
    chunk_by_cost,
    get_lengths,
    lengths_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from tillhouse.llm.families import (
    SET_CLUSTER_TYPE,
    SetCluster,
    ShingleSets,
    cluster_by_anchor,
)
from tillhouse.llm.frames import CHUNK_SIZE, broadcast_if_small, with_computed_columns
from tillhouse.llm.links import (
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize_links,
    batch_summaries,
    build_tiles,
)
from tillhouse.llm.shingles import (
    SHINGLE_BITS,
    fingerprints,
    profile_documents,
    shingle_sets,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize

# A set takes one extra tile slot per this many shingles.
SHINGLES_PER_TILE_SLOT = 2000


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 512,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    component), ``n_links`` (directly linked document count) and ``n_rows`` (input row count).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``words`` words is one shingle. A null or blank text has no shingles and no links. Texts are
    not truncated. Rows with a null id are dropped; an id with several rows is represented by its
    largest shingle set. Other columns are ignored, and empty input returns no rows. The threshold
    is inclusive. Shingles are compared by 58-bit hashes.

    ``tile_size`` limits how many sets a task compares at once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    ).dropna(subset="doc_id")

    profiles = materialize(profile_documents(texts, words), "profiles")
    size = F.col("n_shingles")
    distinct_sets = materialize(
        profiles.where((size > 0) & _meets_threshold(size - F.col("own"), size, ratio))
        .groupBy("fingerprint", size.alias("size"))
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    clusters = _cluster_sets(
        _find_shared_shingles(texts, distinct_sets, words, ratio), ratio, tile_size
    )
    summaries = _find_candidates(clusters, tile_size).mapInArrow(
        lambda batches: batch_summaries(_verify_candidates(batches, ratio)),
        SUMMARY_SCHEMA,
    )

    set_components = distinct_sets.join(merge_summaries(summaries), "node", "left")
    n_duplicate_links = F.coalesce(F.col("copies") - 1, F.lit(0))
    return lookup_join(
        profiles, set_components, "fingerprint", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "node", "doc_id").alias("component_id"),
        (n_duplicate_links + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each component from ``find_jaccard_components``.

    All columns are preserved. Null and blank texts match nothing and are kept. Rows with a null id
    are dropped. If a retained id has several rows, the one with the longest text is kept, with ties
    broken by row hash. Empty input returns no rows.
    """
    components = find_jaccard_components(docs, threshold, words, id_column, text_column)
    canonical_ids = materialize(
        components.where("doc_id = component_id").select("doc_id", "n_rows"), "kept"
    )

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs[id_column] == ids["doc_id"], "left_semi"
        )

    row = F.struct("*")
    sort_key = F.struct(F.length(text_column), F.md5(F.to_json(row)))
    duplicates_by_id = filter_by_ids(canonical_ids.where("n_rows > 1")).groupBy(
        F.col(id_column).alias("id")
    )
    return filter_by_ids(canonical_ids.where("n_rows = 1")).union(
        duplicates_by_id.agg(F.max_by(row, sort_key).alias("row")).select("row.*")
    )


def _meets_threshold(overlap: Column, size: Column, ratio: Fraction) -> Column:
    return overlap.cast("long") * ratio.denominator >= size * ratio.numerator


def _find_shared_shingles(
    texts: DataFrame, distinct_sets: DataFrame, words: int, ratio: Fraction
) -> DataFrame:
    """Return the sets that could meet the threshold, with the ``shingles`` they share with others.

    Each shingle's log frequency is stored in its high bits, so rarer shingles sort first.
    """

    def compute_shingle_sets(chunk: pa.Array) -> tuple:
        shingles, sizes = shingle_sets(chunk, words)
        return to_list_array(shingles, sizes), fingerprints(shingles, sizes)

    distinct_sets = broadcast_if_small(distinct_sets)
    representatives = texts.withColumnRenamed("doc_id", "node").join(
        distinct_sets, "node"
    )
    sets = with_computed_columns(
        representatives,
        F.col("text"),
        compute_shingle_sets,
        "shingles array<long>, found binary",
    )
    sets = materialize(
        sets.where("found = fingerprint").select("node", "shingles"), "sets"
    )

    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().where("count > 1"), "frequencies"
    )
    log_frequency = F.least(
        F.floor(F.log2("count")), F.lit(2 ** (63 - SHINGLE_BITS) - 1)
    )
    ranked_shingle = F.shiftleft(log_frequency, SHINGLE_BITS) + F.col("shingle")
    return (
        postings.join(frequencies, "shingle")
        .groupBy("node")
        .agg(
            F.sort_array(F.array_distinct(F.collect_list(ranked_shingle))).alias(
                "shingles"
            )
        )
        .join(distinct_sets.drop("fingerprint"), "node")
        .where(_meets_threshold(F.size("shingles"), F.col("size"), ratio))
    )


def _cluster_sets(sets: DataFrame, ratio: Fraction, tile_size: int) -> DataFrame:
    """Cluster similar sets and build each cluster's inverted index ``entries``.

    Each set is bucketed by the minimum hash of the shingles near its median frequency, which is
    robust to rare edits and common passages. The index still finds matches across clusters.
    """

    def get_log_frequency(shingle: Column) -> Column:
        return F.shiftright(shingle, SHINGLE_BITS)

    median = get_log_frequency(F.get("shingles", (F.size("shingles") / 2).cast("int")))
    near_median = F.filter(
        "shingles", lambda shingle: F.abs(get_log_frequency(shingle) - median) <= 1
    )
    bucket_key = F.array_min(
        F.transform(near_median, lambda shingle: shingle % (1 << SHINGLE_BITS))
    )
    sets = materialize(sets.withColumn("home", bucket_key), "shared-sets")

    n_slots = F.sum(1 + F.col("size") / SHINGLES_PER_TILE_SLOT)
    skewed_keys = (
        sets.groupBy("home")
        .agg(F.ceil(n_slots / tile_size).alias("parts"))
        .where("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    schema = StructType.fromDDL(
        f"family_id long, n_members long, family {SET_CLUSTER_TYPE}, "
        "entries struct<shingle: array<long>, size: array<long>, reach: array<long>>"
    )
    return materialize(
        sets.join(
            broadcast_if_small(materialize(skewed_keys, "crowded")), "home", "left"
        )
        .groupBy("home", salt.alias("part"))
        .agg(
            F.collect_list(F.struct("node", "copies", "size", "shingles")).alias(
                "sets"
            ),
            F.sum("size").alias("weight"),
        )
        .mapInArrow(
            partial(
                _build_cluster_batches, ratio=ratio, schema=to_arrow_schema(schema)
            ),
            schema,
        ),
        "families",
    )


def _build_cluster_batches(
    batches: Iterator[pa.RecordBatch], ratio: Fraction, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_cluster_rows(group: pa.StructArray) -> Iterator[dict]:
        *numeric_columns, shingles = group.flatten()
        numeric_columns = (column.to_numpy() for column in numeric_columns)
        sets = ShingleSets(
            *numeric_columns, get_lengths(shingles), shingles.flatten().to_numpy()
        )
        for anchor, members in cluster_by_anchor(sets):
            yield {
                "family_id": members.ids.min(),
                "n_members": len(members.ids),
                "family": SetCluster.around(anchor, members).as_row(),
                "entries": members.index_entries(ratio),
            }

    for batch in batches:
        for chunk in chunk_by_cost(batch["weight"].to_numpy(), CHUNK_SIZE):
            rows = [
                row
                for group in batch["sets"][chunk]
                for row in build_cluster_rows(group.values)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _find_candidates(clusters: DataFrame, tile_size: int) -> DataFrame:
    """Return candidate cluster pairs (``family``, ``other``); a null ``other`` is a self-pair."""
    entries = clusters.select("family_id", "entries.*").select(
        "family_id", F.inline(F.arrays_zip("shingle", "size", "reach"))
    )
    pairs = (
        build_tiles(entries, "shingle", "family_id", tile_size)
        .mapInArrow(_probe_posting_lists, "family_id long, other_id long")
        .distinct()
    )
    lookup = clusters.select("family_id", "family")
    inter_cluster = pairs.join(lookup, "family_id").join(
        lookup.toDF("other_id", "other"), "other_id"
    )
    intra_cluster = clusters.where("n_members > 1").select("family")
    return inter_cluster.select("family", "other").unionByName(
        intra_cluster, allowMissingColumns=True
    )


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct cluster pairs that pass the position filter in a posting list."""
    for batch in batches:
        lengths = get_lengths(batch["members"])
        for chunk in chunk_by_cost(lengths**2, CHUNK_SIZE):
            entries = batch["members"][chunk].flatten().flatten()
            cluster_ids, sizes, max_match_sizes, sides = (
                column.to_numpy(zero_copy_only=False) for column in entries
            )
            list_ids = lengths_to_row_indices(lengths[chunk])
            left, right = skip_join(list_ids, sizes, max_match_sizes)
            is_cross_tile = batch["crossed"][chunk].to_numpy(zero_copy_only=False)
            is_candidate = is_cross_tile[list_ids[left]] == (
                sides[left] != sides[right]
            )
            left = cluster_ids[left[is_candidate]]
            right = cluster_ids[right[is_candidate]]
            pairs = {
                "family_id": np.minimum(left, right),
                "other_id": np.maximum(left, right),
            }
            distinct_pairs = (
                pa.table(pairs).group_by(list(pairs), use_threads=False).aggregate([])
            )
            yield from distinct_pairs.to_batches()


def skip_join(
    list_ids: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find entry pairs in each posting list where neither size exceeds the other's max match size.

    Each list is split into blocks by set size. Within a block, position increases, so the max match
    size decreases. An entry probes the blocks up to its own, skipping those above its max match
    size. In each remaining block, binary search finds the first entry that cannot match it, and
    the block is skipped from there on.
    """
    order = np.lexsort((-max_match_sizes, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    max_match_sizes = max_match_sizes[order]
    is_block_start = mark_run_starts(list_ids, sizes)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    stride = max(sizes.max(), max_match_sizes.max()) + 1

    block_keys = (list_ids * stride + sizes)[block_starts]
    first_block = np.searchsorted(block_keys, list_ids * stride)
    n_blocks = (
        np.searchsorted(
            block_keys, list_ids * stride + np.minimum(sizes, max_match_sizes), "right"
        )
        - first_block
    )
    probe = lengths_to_row_indices(n_blocks)
    block = concat_ranges(first_block, n_blocks)

    stop = np.searchsorted(
        block_ids * stride - max_match_sizes, block * stride - sizes[probe], "right"
    )
    n_matches = np.minimum(stop, probe) - block_starts[block]
    return (
        order[np.repeat(probe, n_matches)],
        order[concat_ranges(block_starts[block], n_matches)],
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[np.ndarray]:
    def compute_adjacency(left: SetCluster, right: SetCluster) -> np.ndarray:
        overlaps = left.overlaps(right)
        unions = left.sizes[:, None] + right.sizes - overlaps
        return overlaps * ratio.denominator >= unions * ratio.numerator

    for batch in batches:
        for row, other_row in zip(batch["family"], batch["other"]):
            cluster = SetCluster.from_row(row.as_py())
            n_members = len(cluster.ids)
            if not other_row.is_valid:
                adjacency = compute_adjacency(cluster, cluster) & ~np.eye(
                    n_members, dtype=bool
                )
                yield summarize_links(cluster.ids, cluster.copies, adjacency)
                continue
            other = SetCluster.from_row(other_row.as_py())
            ids = np.append(cluster.ids, other.ids)
            copy_counts = np.append(cluster.copies, other.copies)
            adjacency = np.zeros((len(ids), len(ids)), bool)
            adjacency[:n_members, n_members:] = compute_adjacency(cluster, other)
            yield summarize_links(ids, copy_counts, adjacency | adjacency.T)
