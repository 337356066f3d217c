"""Test embedding deduplication with spherical-cap filters against a brute-force reference."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.samples import reference_connected_components
from tillhouse.llm.cap_filters import calibrate_filters, l2_normalize_rows
from tillhouse.llm.embedding_dedup import find_cosine_components
from tillhouse.session import create_literal_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate random unit vectors with cosine similarity exactly ``cosine`` to the inputs."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize_rows(rng.standard_normal((1000, 64)))
    vectors = [
        base,
        random_vectors_at_cosine(base[:500], 0.9001, rng),
        7 * random_vectors_at_cosine(base[500:], 0.8999, rng),
    ]
    vectors_df = create_literal_df(
        spark, enumerate(np.vstack(vectors).tolist()), VECTORS_SCHEMA
    )
    matched_rows = rows(find_cosine_components(vectors_df).where("n_links > 0"))
    assert len(matched_rows) >= 0.96 * 1000
    for vec_id, n_links, component_id, is_kept in matched_rows:
        assert (n_links, component_id, is_kept) == (1, vec_id % 1000, vec_id < 1000)
        assert component_id < 500


@pytest.mark.parametrize("tile_size", [512, 16])
def test_large_clusters_and_chains_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(2)
    base = l2_normalize_rows(rng.standard_normal((100, 32)))
    cluster = random_vectors_at_cosine(np.tile(base[0], (100, 1)), 0.995, rng)
    angles = np.arange(12) * 0.23
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    vectors = rng.permutation(
        np.vstack([base, cluster, np.tile(cluster[0], (100, 1)), chain])
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert rows(find_cosine_components(vectors_df, tile_size=tile_size)) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    records = [
        (1, [1e300, 0.0]),
        (1, None),
        (2, [1e-300]),
        (2, [1e-300]),
        (3, [-1.0]),
        (None, [1.0]),
    ]
    vectors_df = create_literal_df(
        spark, [*records, *enumerate(2 * invalid_vectors, start=4)], VECTORS_SCHEMA
    )
    assert rows(
        find_cosine_components(vectors_df.selectExpr("*", "1 AS kept", "2 AS vector"))
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 16)),
    ]
    assert find_cosine_components(vectors_df.limit(0)).isEmpty()


@pytest.mark.parametrize("n_vectors", [10_000, 3_000_000])
def test_decode_returns_exactly_the_matching_filters(n_vectors):
    filters = calibrate_filters(48, n_vectors, threshold=0.9, recall=0.9, seed=0)
    unit_vectors = l2_normalize_rows(np.random.default_rng(3).standard_normal((10, 48)))
    row_indices, filter_ids, _ = filters.decode(unit_vectors)
    for row, vector in enumerate(unit_vectors):
        dot_products = reduce(
            np.add.outer, [vector @ codebook for codebook in filters.codebooks]
        ).ravel()
        expected = np.flatnonzero(dot_products >= dot_products.max() - filters.margin)
        assert sorted(filter_ids[row_indices == row]) == expected.tolist()


def test_filters_calibrated_for_ten_billion_vectors_maintain_recall():
    filters = calibrate_filters(64, 10**10, threshold=0.9, recall=0.95, seed=0)
    rng = np.random.default_rng(4)
    base = l2_normalize_rows(np.abs(rng.standard_normal((300, 64))))
    assignments = [
        set(zip(*filters.decode(vectors)[:2]))
        for vectors in (base, random_vectors_at_cosine(base, 0.9, rng))
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 0.9 * 300
