"""Tests comparing branch-and-bound top-k search with a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import rows
from tillhouse.llm.top_k import (
    ColumnarVectors,
    search_block,
    prune_candidates,
    top_k_search,
)
from tillhouse.session import create_literal_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(quantized: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    int_vectors = quantized.astype(np.int64).astype(object)
    neighbors = []
    for query_id in query_ids:
        scores = int_vectors @ int_vectors[query_id]
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("block_rows", [None, 15])
def test_matches_brute_force_with_many_ties(spark, block_rows):
    vectors = np.random.default_rng(0).standard_normal((300, 12))
    vectors[::3] = vectors[0]
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = top_k_search(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, block_rows=block_rows
    )
    assert rows(actual) == brute_force_top_k(
        np.floor(1024 * vectors), range(0, 300, 10), 10
    )


@pytest.mark.parametrize(
    ("width", "magnitude"), [(1, 3), (5, 2), (64, 1000), (16, 2**28)]
)
def test_pruning_preserves_exact_top_k(width, magnitude):
    quantized = (
        np.random.default_rng(width)
        .integers(-magnitude, magnitude, (3000, width))
        .astype(float)
    )
    ids = np.arange(len(quantized))
    actual = search_block(
        ids[::150], ids[::-1], quantized[::150], quantized[::-1], 5, exclude_self=True
    )
    expected = brute_force_top_k(quantized, range(0, 3000, 150), 5)
    assert actual.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_pruned_candidates_skip_remaining_blocks():
    vectors = np.vstack([[100, 100, 1, 1], np.tile([-100, 100, 1, 1], (99, 1))]).astype(
        float
    )
    blocks = np.array_split(np.arange(4), 4)
    query = ColumnarVectors(vectors[:1], blocks, True)
    candidates = ColumnarVectors(vectors, blocks, True)
    candidates.blocks[1:] = [block[:, :1] for block in candidates.blocks[1:]]
    assert np.concatenate(
        prune_candidates(query, candidates, np.array([10_000]))
    ).tolist() == [0, 0, 20_002]


def test_handles_edge_case_rows(spark):
    input_rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [2.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0]),
        (4, [1e300, 0.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_literal_df(spark, input_rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS id"
    )
    assert rows(top_k_search(vectors_df.where("vec_id IN (0, 5, 7)"), vectors_df)) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 2 * 1024**2),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k_search(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()
