"""Exact top-k inner product search using branch and bound over a columnar layout.

Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically Decomposed
Data" (2002). Scores accumulate one block of dimensions at a time. The product of the residual norms
bounds the remaining contribution, so candidates that cannot reach the top k are pruned early.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_matrix, concat_ranges
from tillhouse.llm.frames import is_finite_vector

DIMENSION_BLOCKS = 8
QUERIES_PER_SCAN = 128
CANDIDATES_PER_STRIPE = 2048
# Below this fraction of unpruned pairs, sparse scoring is cheaper than a dense matrix product.
COMPACT_BELOW = 0.05
# Approximate number of vector components per side that one task holds in memory.
COMPONENTS_PER_SIDE = 1 << 21

_LONG = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query as (query_id, rank, vec_id, score), ranked from 1.

    Each component x is quantized to floor(scale * x), so scores are exact and reproducible across
    machines. Values are clamped to the range of a long. Ties go to the smaller id. With
    ``exclude_self``, a query never matches the candidate with the same id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors
    are zero-padded. Duplicate ids are deduplicated by keeping the maximum vector. Other columns are
    ignored, and the result is empty if either input is empty.

    Both inputs are partitioned into blocks of about ``block_rows`` rows, and each query/candidate
    block pair is searched within a single task.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_dfs = [
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in valid_dfs
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    block_rows = block_rows or max(COMPONENTS_PER_SIDE // dim, 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(math.ceil(n_queries / block_rows), 1)
    candidate_blocks = max(
        math.ceil(n_candidates / block_rows), math.ceil(parallelism / query_blocks)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows, candidate_rows = (
            tile.filter(pc.equal(tile["is_query"], is_query))
            for is_query in (True, False)
        )
        ids = [side["id"].to_numpy() for side in (query_rows, candidate_rows)]
        quantized = [
            np.floor(scale * to_matrix(side["vector"], dim))
            for side in (query_rows, candidate_rows)
        ]
        quantized = [matrix.clip(_LONG.min, _LONG.max) for matrix in quantized]
        matches = search_block(*ids, *quantized, k, exclude_self)
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    query_df = _replicate_to_block_pairs(
        valid_dfs[0], query_blocks, candidate_blocks
    ).toDF("id", "vector", "row", "column")
    candidate_df = _replicate_to_block_pairs(
        valid_dfs[1], candidate_blocks, query_blocks
    ).toDF("id", "vector", "column", "row")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_df.withColumn("is_query", F.lit(True))
        .unionByName(candidate_df.withColumn("is_query", F.lit(False)))
        .groupBy("row", "column")
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    return vectors.where(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))


def _replicate_to_block_pairs(
    df: DataFrame, n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each distinct id to a block and replicate it for every block of the other input."""
    return (
        df.groupBy("id")
        .agg(F.max("vector"))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))))
    )


class ColumnarVectors:
    """Vectors in columnar layout, with one array per block of dimensions.

    ``remaining[i]`` holds each vector's L2 norm over the dimensions after block i.
    """

    def __init__(
        self, vectors: np.ndarray, blocks: list[np.ndarray], use_float64: bool
    ):
        exact = vectors if use_float64 else np.frompyfunc(int, 1, 1)(vectors)
        self.blocks = [
            np.ascontiguousarray(exact[:, dimensions].T) for dimensions in blocks
        ]
        squared_norms = [
            np.square(vectors[:, dimensions]).sum(axis=1) for dimensions in blocks
        ]
        norms = np.sqrt(
            np.cumsum([np.zeros(len(vectors)), *squared_norms[::-1]], axis=0)
        )[::-1]
        self.longest = norms[0].max()
        self.remaining = norms[1:]


def search_block(
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    """Return this block's top ``k`` per query as three rows: query ids, candidate ids and scores.

    Candidates are scanned in stripes that double in size up to a cap. The current k-th best score
    is the pruning threshold for the next stripe.
    """
    results = [np.empty((3, 0), np.int64)]
    if not len(query_ids) or not len(candidate_ids):
        return results[0]
    dims_by_energy = np.argsort(
        -np.square(queries).sum(axis=0) * np.square(candidates).sum(axis=0)
    )
    blocks = np.array_split(dims_by_energy, min(DIMENSION_BLOCKS, len(dims_by_energy)))
    # float64 represents integers exactly up to 2**53. Fall back to Python integers beyond that.
    use_float64 = np.abs(queries).sum(axis=1).max() * np.abs(candidates).max() < 2**53
    stripes, start = [], 0
    while start < len(candidate_ids):
        stop = start + min(max(start, 4 * k), CANDIDATES_PER_STRIPE)
        stripes.append(
            (
                candidate_ids[start:stop],
                ColumnarVectors(candidates[start:stop], blocks, use_float64),
            )
        )
        start = stop

    for start in range(0, len(query_ids), QUERIES_PER_SCAN):
        batch_ids = query_ids[start : start + QUERIES_PER_SCAN]
        query_batch = ColumnarVectors(
            queries[start : start + QUERIES_PER_SCAN], blocks, use_float64
        )
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(batch_ids), -np.inf)
        for stripe_ids, stripe in stripes:
            query_idx, candidate_idx, scores = prune_candidates(
                query_batch, stripe, thresholds
            )
            scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
            matches = np.stack([query_idx, stripe_ids[candidate_idx], scores])
            if exclude_self:
                matches = matches[:, batch_ids[query_idx] != matches[1]]
            top_k = np.hstack([top_k, matches])
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = concat_ranges(1, np.bincount(top_k[0]))
            is_kth = (ranks == k) & (top_k[2] > _LONG.min)
            thresholds[top_k[0, is_kth]] = top_k[2, is_kth]
            top_k = top_k[:, ranks <= k]
        results.append(np.vstack([batch_ids[top_k[0]], top_k[1:]]))
    return np.hstack(results)


def prune_candidates(
    queries: ColumnarVectors, stripe: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and exact scores of pairs meeting their threshold."""
    # Allow for floating-point error in the bounds so that ties are never pruned.
    thresholds = thresholds - 1e-9 * queries.longest * stripe.longest
    block_iter = zip(queries.blocks, stripe.blocks, queries.remaining, stripe.remaining)

    scores = 0
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores = scores + query_block.T @ candidate_block
        active = (
            scores + np.outer(query_residual, candidate_residual) >= thresholds[:, None]
        )
        if np.count_nonzero(active) < COMPACT_BELOW * active.size:
            break
    (query_idx, candidate_idx), scores = np.nonzero(active), scores[active]

    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores = scores + (
            query_block[:, query_idx] * candidate_block[:, candidate_idx]
        ).sum(axis=0)
        active = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores
