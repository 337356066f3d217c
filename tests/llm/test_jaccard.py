"""Test the Jaccard similarity join against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm.samples import reference_connected_components, generate_words
from tillhouse.llm.families import SetCluster, ShingleSets, cluster_by_anchor
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    skip_join,
)
from tillhouse.llm.shingles import shingle_sets
from tillhouse.session import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"


def reference_shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    texts: dict[int, str | None], threshold: Fraction, width: int
) -> list[tuple]:
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left & right and len(left & right) >= threshold * len(left | right)
    ]
    components = reference_connected_components(shingles, edges)
    degrees = Counter(sum(edges, ()))
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_corpus(seed: int) -> dict[int, str | None]:
    """Generate near-threshold and exact duplicates, a transitive chain and shared boilerplate."""
    rng = random.Random(seed)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            inserted = rng.choices("xy", k=rng.randint(0, 2))
            words[position : position + rng.randint(0, 2)] = inserted
        return words

    word_lists = [generate_words(rng, rng.randint(1, 80)) for _ in range(30)]
    for cluster_size in (2, 3, 10, 70):
        original = generate_words(rng, rng.randint(40, 120))
        word_lists += [
            apply_random_edits(original, rng.randint(0, 4)) for _ in range(cluster_size)
        ]
    chain_words = generate_words(rng, 400)
    word_lists += [chain_words[start : start + 60] for start in range(0, 200, 7)]
    word_lists += [generate_words(rng, 30)] * 40
    boilerplate = generate_words(rng, 60)
    word_lists += [
        generate_words(rng, rng.randint(0, 40)) + boilerplate for _ in range(50)
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        "",
        " \t\n",
        "One TWO",
        "one\ttwo ",
        "Éa b",
        "éa b",
        "a b",
        "z " * 50,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("seed", "threshold", "width", "tile_size"),
    [(1, "3/4", 5, 512), (2, "3/4", 5, 6), (3, "1/2", 2, 9)],
)
def test_matches_brute_force(spark, seed, threshold, width, tile_size):
    texts = make_near_duplicate_corpus(seed)
    threshold = Fraction(threshold)
    docs = create_literal_df(spark, texts.items(), DOCS_SCHEMA).repartition(5)
    components_df = find_jaccard_components(
        docs, float(threshold), width, tile_size=tile_size
    )
    assert rows(components_df.drop("n_rows")) == brute_force_components(
        texts, threshold, width
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(random.Random(0), 300_000)
    docs = [
        (1, "a b c d e f g h", "clash"),
        (2, "a b c d e f g", "clash"),
        (2, "a b c d e f g", "clash"),
        (3, "p q r s t u v w x", None),
        (4, "p q r s t u v", None),
        (5, "p q r s t u v w x", None),
        (5, "short", None),
        (None, "a b c d e f g h", None),
        (6, " ".join(words), None),
        (7, " ".join(words[:200_000] + words[::-1][:100_000]), None),
        (8, " ".join(words[50_000:]), None),
    ]
    components_df = find_jaccard_components(
        create_literal_df(spark, docs, f"{DOCS_SCHEMA}, component_id string")
    )
    assert rows(components_df, "doc_id", "component_id", "n_links", "n_rows") == [
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (3, 3, 1, 1),
        (4, 4, 0, 1),
        (5, 3, 1, 2),
        (6, 6, 1, 1),
        (7, 7, 0, 1),
        (8, 6, 1, 1),
    ]


def test_keeps_one_document_per_component_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.frames.MAX_BROADCAST_ROWS", -1)
    docs = [
        (2, "a b", 1),
        (2, "a b", 1),
        (3, "A B", 2),
        (4, None, 3),
        (5, None, 4),
        (None, "c", 5),
    ]
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, docs, f"{DOCS_SCHEMA}, n_rows int")
    )
    assert rows(deduplicated_df) == [(2, "a b", 1), (4, None, 3), (5, None, 4)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_literal_df(spark, [], DOCS_SCHEMA)).isEmpty()


@given(
    st.lists(st.none() | st.text("aAb\0é \n", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlaps(texts, width):
    shingles, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [set(hashes) for hashes in np.split(shingles, np.cumsum(sizes)[:-1])]
    reference_sets = [reference_shingles(text, width) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(0, 12)), min_size=1
    )
)
def test_skip_join_returns_all_matching_pairs(entries):
    pairs = zip(*skip_join(*np.array(entries).T))
    assert sorted(map(sorted, pairs)) == [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(entries), 2)
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]


@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=8))
def test_cluster_overlaps_match_set_intersections(members):
    sizes = np.array([len(member) for member in members])
    ids = np.arange(len(members))
    sets = ShingleSets(
        ids, sizes, sizes, sizes, np.concatenate([sorted(member) for member in members])
    )
    clusters = [SetCluster.around(*group) for group in cluster_by_anchor(sets)]
    assert sorted(np.concatenate([cluster.ids for cluster in clusters])) == list(ids)
    for left in clusters:
        for right in clusters:
            expected = [
                [len(members[a] & members[b]) for b in right.ids] for a in left.ids
            ]
            assert left.overlaps(right).tolist() == expected
