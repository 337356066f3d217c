"""Tests for fair-queue data mixing, using synthetic sources."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.helpers import rows
from tillhouse.llm.mixing import compute_document_sizes, plan_mix
from tillhouse.llm.queries import plan_standard_mix
from tillhouse.session import create_literal_df

DOCS_SCHEMA = "doc_id long, source string, text string"
MAX_DOC_WORDS = 10
WORDS_BY_SOURCE = {"B": 1000, "a": 3000, "é": 5000, None: 1000}
# The 15,000-word budget is weighted 5:2:1:5. Three sources are exhausted in turn, and "é" fills the rest.
TARGETS_BY_SOURCE = {"B": 2000, "a": 6000, "é": 5000, None: 2000}


@pytest.fixture(scope="module")
def docs(spark):
    rng, input_rows = random.Random(0), []
    for source, remaining_words in WORDS_BY_SOURCE.items():
        while remaining_words:
            size = min(rng.randint(1, MAX_DOC_WORDS), remaining_words)
            input_rows.append((len(input_rows), source, "w " * size))
            remaining_words -= size
    return create_literal_df(spark, input_rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_standard_mix(docs)


def test_source_totals_are_within_one_document_of_target(mix):
    report = mix.by_document().toArrow()
    assert dict(rows(report, "source", "source_size")) == WORDS_BY_SOURCE
    assert dict(rows(report, "source", "target")) == pytest.approx(TARGETS_BY_SOURCE)
    selected_words = Counter()
    for source, size, word_count in rows(report, "source", "size", "taken"):
        assert word_count in (0, size, 2 * size)
        selected_words[source] += word_count
    assert 15_000 - MAX_DOC_WORDS < selected_words.total() <= 15_000
    assert all(
        abs(selected_words[source] - target) <= MAX_DOC_WORDS
        for source, target in TARGETS_BY_SOURCE.items()
    )


def test_every_schedule_prefix_is_balanced(mix):
    scheduled_words = dict.fromkeys(TARGETS_BY_SOURCE, 0)
    for expected_position, (position, source, size) in enumerate(
        rows(mix.schedule, "position", "source", "size"), start=1
    ):
        assert position == expected_position
        scheduled_words[source] += size
        progress = Fraction(scheduled_words[source], TARGETS_BY_SOURCE[source])
        assert all(
            0
            <= progress * TARGETS_BY_SOURCE[name] - scheduled_words[name]
            <= MAX_DOC_WORDS
            for name in scheduled_words
        )


def test_interleave_follows_schedule_order(docs, mix):
    scheduled_ids = [doc_id for _, doc_id in rows(mix.schedule, "position", "doc_id")]
    assert [row.doc_id for row in mix.interleave(docs).collect()] == scheduled_ids


def test_schedule_is_independent_of_partitioning(docs, mix, settings):
    expected = rows(mix.schedule)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert rows(plan_standard_mix(docs.repartition(3)).schedule) == expected


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, "a", "w " * 200_000, "clash"),
        (2, "a", None, "clash"),
        (3, "a", " \n", "clash"),
        (4, None, "x y", None),
        (4, None, "x y", None),
        (4, "a", "x y z", None),
        (None, "a", "x", None),
        (5, "unweighted", "x", None),
    ]
    docs = create_literal_df(spark, input_rows, f"{DOCS_SCHEMA}, copies string")
    weights = create_literal_df(
        spark, [("a", 1), (None, 3), ("other", 9)], "source string, weight int"
    )
    mix = plan_mix(compute_document_sizes(docs), weights, budget_share=5, max_epochs=2)
    assert Counter(rows(mix.take(docs))) == Counter(
        2 * [input_rows[0], *input_rows[3:7]]
    )
    assert rows(mix.interleave(docs)) == rows(mix.take(docs))
    assert rows(mix.by_document(), "doc_id", "taken") == [
        (None, 2),
        (1, 400_000),
        (2, 0),
        (3, 0),
        (4, 4),
        (4, 4),
        (4, 6),
        (5, 0),
    ]


@pytest.mark.parametrize("made", [[], [(1, "a", None)]])
def test_empty_or_null_input_produces_empty_mix(spark, made):
    docs = create_literal_df(spark, made, DOCS_SCHEMA)
    mix = plan_standard_mix(docs)
    assert mix.take(docs).isEmpty()
    assert mix.interleave(docs).isEmpty()
    assert rows(mix.by_document(), "size", "target", "taken") == [(0, 0.0, 0)] * len(
        made
    )
