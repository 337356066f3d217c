"""Find near-duplicate vectors by joining on spherical-cap filters and verifying exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    to_matrix,
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tillhouse.llm.cap_filters import (
    CapFilters,
    SignSketch,
    calibrate_filters,
    l2_normalize_rows,
)
from tillhouse.llm.frames import (
    deduplicate_by_max_value,
    is_finite_vector,
    with_computed_columns,
)
from tillhouse.llm.links import (
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize_links,
    batch_summaries,
    build_tiles,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize

# Shorter vectors are padded to this width so every subspace has enough dimensions for codewords.
MIN_WIDTH = 16
VECTORS_PER_DECODE = 512


def find_cosine_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
    tile_size: int = 512,
) -> DataFrame:
    """Find connected components, linking vectors with float64 cosine similarity >= ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of direct neighbors),
    ``component_id`` (the component's minimum id) and ``kept`` (whether that equals ``vec_id``).

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability of
    about ``recall``, more similar pairs with higher probability, and identical vectors always.
    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Short vectors are zero-padded. Rows with a null id are dropped; duplicate ids resolve to their
    maximum valid vector. Other columns are ignored, and empty input returns no rows.

    ``tile_size`` limits how many vectors a task compares at once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = F.col("vector")
    is_valid = is_finite_vector(vector) & (
        (F.array_min(vector) < 0) | (F.array_max(vector) > 0)
    )
    rows = (
        vectors.select(F.col(id_column).cast("long"), vector_column)
        .toDF("vec_id", "vector")
        .dropna(subset="vec_id")
        .withColumn("vector", F.when(is_valid, vector))
    )
    n_vectors, width = rows.agg(F.count(vector), F.max(F.size(vector))).first()
    width = max(width or 0, MIN_WIDTH)
    filters = calibrate_filters(width, n_vectors, threshold, recall, seed)
    sketch = SignSketch(width, threshold, seed)

    fingerprint = F.struct(
        *(F.xxhash64(F.lit(lane), vector).alias(lane) for lane in "ab")
    )
    rows = deduplicate_by_max_value(rows, "vec_id", "vector").withColumn(
        "fingerprint", fingerprint
    )
    grouped = rows.dropna(subset="vector").groupBy("fingerprint", "vector")
    decoded = with_computed_columns(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        vector,
        partial(
            _compute_filters_and_sketches, width=width, filters=filters, sketch=sketch
        ),
        "filters array<long>, signs_high long, signs_low long",
    )
    decoded = materialize(decoded, "decoded")

    candidates = _find_candidates(decoded, sketch, tile_size)
    summaries = build_tiles(candidates, "filter", "node", tile_size).mapInArrow(
        lambda batches: batch_summaries(_verify_candidates(batches, width, threshold)),
        SUMMARY_SCHEMA,
    )
    lookup = decoded.select("fingerprint", "node", "copies")
    lookup = lookup.join(merge_summaries(summaries), "node", "left")
    members = materialize(rows.drop("vector"), "members")
    component = F.coalesce("component_id", "node", "vec_id")
    duplicate_links = F.coalesce(F.col("copies") - 1, F.lit(0))
    return lookup_join(members, lookup, "fingerprint", spread_by="vec_id").select(
        "vec_id",
        (duplicate_links + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _compute_filters_and_sketches(
    vectors: pa.Array, width: int, filters: CapFilters, sketch: SignSketch
) -> tuple:
    unit_vectors = l2_normalize_rows(_rescale_vectors(vectors, width))
    filter_lists = []
    for start in range(0, len(unit_vectors), VECTORS_PER_DECODE):
        rows, filter_ids, _ = filters.decode(
            unit_vectors[start : start + VECTORS_PER_DECODE]
        )
        filter_lists.append(to_list_array(filter_ids, np.bincount(rows)))
    return pa.concat_arrays(filter_lists), *sketch.of(unit_vectors).T


def _find_candidates(
    decoded: DataFrame, sketch: SignSketch, tile_size: int
) -> DataFrame:
    """Return one row per vector and filter that it shares with a vector with a similar sketch.

    Sketches are small, so comparing them first avoids shuffling most of the full vectors.
    """

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["members"].flatten().flatten()
            node, high, low, side = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            sizes = get_lengths(batch["members"])
            bounds = lengths_to_offsets(sizes)
            is_candidate = np.zeros(len(node), bool)
            for tile, is_cross in zip(
                map(slice, bounds, bounds[1:]), batch["crossed"].to_pylist()
            ):
                is_close = sketch.are_close(high[tile], low[tile]) & _comparison_mask(
                    side[tile], is_cross
                )
                is_candidate[tile] = is_close.any(axis=1)
            filter_ids = np.repeat(batch["filter"].to_numpy(), sizes)
            yield pa.record_batch(
                {"filter": filter_ids[is_candidate], "node": node[is_candidate]}
            )

    matches = decoded.select(
        F.explode("filters").alias("filter"), "node", "signs_high", "signs_low"
    )
    candidates = materialize(
        build_tiles(matches, "filter", "node", tile_size)
        .mapInArrow(prefilter, "filter long, node long")
        .groupBy("node")
        .agg(F.collect_set("filter").alias("crowded_filters"))
        .join(decoded.select("node", "copies", "vector", "filters"), "node"),
        "suspects",
    )
    return candidates.withColumn("filter", F.explode("crowded_filters")).drop(
        "crowded_filters"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[np.ndarray]:
    """Verify and summarize each tile's links. A pair counts only under its lowest shared filter."""
    for batch in batches:
        for filter_id, tile, is_cross in zip(
            batch["filter"], batch["members"], batch["crossed"]
        ):
            node, copies, vectors, filters, side = tile.values.flatten()
            matrix = _rescale_vectors(vectors, width)
            squared_norms = np.square(matrix).sum(axis=1)
            cosines = (
                matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
            )
            pair_mask = _comparison_mask(
                side.to_numpy(zero_copy_only=False), is_cross.as_py()
            )
            linked = np.triu((cosines >= threshold) & pair_mask)
            if linked.any():
                linked &= ~_shared_filter_mask(filters, below=filter_id.as_py())
                yield summarize_links(
                    node.to_numpy(), copies.to_numpy(), linked | linked.T
                )


def _shared_filter_mask(filters: pa.Array, below: int) -> np.ndarray:
    filter_ids = filters.flatten().to_numpy()
    rows = lengths_to_row_indices(get_lengths(filters))
    lower_ids, columns = np.unique(filter_ids[filter_ids < below], return_inverse=True)
    membership = np.zeros((len(filters), len(lower_ids)), np.float32)
    membership[rows[filter_ids < below], columns] = 1
    return membership @ membership.T > 0


def _comparison_mask(side: np.ndarray, is_cross: bool) -> np.ndarray:
    return side[:, None] != side if is_cross else ~np.eye(len(side), dtype=bool)


def _rescale_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Scale by powers of two so squaring cannot overflow or underflow. Cosines are unchanged."""
    matrix = to_matrix(vectors, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
