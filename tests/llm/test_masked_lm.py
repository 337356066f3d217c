"""Tests for the masked language model, using a synthetic language that requires bidirectional context."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_data_dir
from tillhouse.llm.frames import read_table
from tillhouse.llm.lexicon import build_lexicon
from tillhouse.llm.masked_lm import (
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from tillhouse.llm.window_network import NetworkShape, WindowNetwork
from tillhouse.session import create_literal_df


def generate_paired_sentence(rng: random.Random) -> str:
    """Generate word pairs such as "a3 b3", where each word is predictable only from the other."""
    return " ".join(f"a{number} b{number}" for number in rng.choices(range(20), k=50))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = create_literal_df(
        spark, [(generate_paired_sentence(rng),) for _ in range(600)], "text string"
    )
    return train_masked_model(
        docs.repartition(3), training=TrainingConfig(mask_rate=1, batch_size=128)
    )


def test_uses_bidirectional_context_on_held_out_text(model):
    rng = random.Random(1)
    words = generate_paired_sentence(rng).split()
    token_counts, log_likelihoods = model.score(
        pa.array([" ".join(words), " ".join(rng.sample(words, 100))])
    )
    ordered_perplexity, shuffled_perplexity = np.exp(-log_likelihoods / token_counts)
    # With one-sided context, every other word would have 20 candidates, giving a perplexity of sqrt(20).
    assert ordered_perplexity < 1.5 < math.sqrt(20) < 40 < shuffled_perplexity


def test_score_is_sum_of_masked_token_log_probabilities(model):
    texts = pa.array(["a1 b1, unseen a2", "b7"])
    network = WindowNetwork(model.shape, model.weights)
    padding = [model.shape.slots - 1] * 2
    for text, log_likelihood in zip(texts, model.score(texts)[1]):
        entries, _ = model.lexicon.read(pa.array([text.as_py()]))
        slots = [*padding, *model.lexicon.slots[entries], *padding]
        expected = 0.0
        for position, entry in enumerate(entries):
            window = slots[position : position + 5]
            target = np.array([window.pop(2)])
            expected += network.log_probabilities(np.array([window]), target)[0]
            expected += model.lexicon.log_shares[entry]
        assert log_likelihood == pytest.approx(expected, rel=1e-5)


def test_network_is_normalized_and_gradient_matches_finite_differences():
    shape = NetworkShape(window=1, embedding=2, hidden=3, groups=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=sum(map(math.prod, shape.layers)))
    network = WindowNetwork(shape, weights)
    log_probs = network.log_probabilities(np.tile([4, 7], (9, 1)), np.arange(9))
    assert np.exp(log_probs).sum() == pytest.approx(1)

    contexts = rng.integers(9, size=(20, 2))
    targets = rng.integers(9, size=20)

    def loss(perturbed_weights: np.ndarray) -> float:
        return (
            -WindowNetwork(shape, perturbed_weights)
            .log_probabilities(contexts, targets)
            .sum()
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert network.gradient(contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_truncated_lexicon_counts_all_tokens(spark):
    texts = [("common " * 50,), (" ".join(f"rare{number}" for number in range(3000)),)]
    lexicon, _ = build_lexicon(
        create_literal_df(spark, texts, "text string"), slots=2048, max_keys=10
    )
    assert len(lexicon.keys) == 1
    assert lexicon.slot_counts.sum() == 50 + 3000 + 1024


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_truncated_lexicon_scores_match_full_lexicon(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tillhouse.llm.masked_lm.MAX_BROADCAST_ROWS", broadcast_rows)
    frequent = " ".join(f"often{number}" for number in range(70))
    rare = [
        " ".join(f"rare{number % 150}" for number in range(end)) for end in (40, 200)
    ]
    texts = [*[frequent] * 9, *rare, None, ""]
    docs = create_literal_df(
        spark, [(text, 1, 2) for text in texts], "text string, row int, gain int"
    )
    shape = NetworkShape(groups=33)

    def build_model(max_keys: int) -> MaskedModel:
        lexicon, rare_counts = build_lexicon(
            docs.select("text").dropna(), shape.slots, max_keys
        )
        weights = WindowNetwork.from_counts(shape, lexicon.slot_counts, seed=0).weights
        return MaskedModel(lexicon, shape, weights, rare_counts)

    truncated_model = build_model(70)
    full_model = build_model(1000)
    assert (
        len(truncated_model.lexicon.keys) == 70
        and truncated_model.rare_counts.count() == 50
    )
    scored = score_documents(docs, truncated_model).toArrow()
    assert scored.num_rows == len(texts) and scored.column_names[:3] == docs.columns
    _, expected = full_model.score(scored["text"].combine_chunks())
    assert scored["pseudo_log_likelihood"].to_numpy() == pytest.approx(
        expected, rel=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "a1 b1", "a1 b1", "a1 b1 " * 200_000]
    docs = create_literal_df(
        spark, [(text, "clash") for text in texts], "text string, n_tokens string"
    )
    null_row, empty_row, short_row, duplicate_row, long_row = (
        score_documents(docs, model).drop("text").collect()
    )
    assert null_row == empty_row == (0, 0.0, None)
    assert short_row == pytest.approx(duplicate_row, rel=1e-4)
    assert long_row.n_tokens == 400_000 and long_row.pseudo_perplexity < 1.5


def test_handles_empty_corpus(spark):
    docs = create_literal_df(spark, [], "text string")
    untrained_model = train_masked_model(docs)
    assert score_documents(docs, untrained_model).isEmpty()
    assert np.isfinite(untrained_model.score(pa.array(["anything"]))[1]).all()


def test_trained_model_outperforms_unigram_baseline_on_held_out_data(spark):
    docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    trained_model = train_masked_model(docs.where("doc_id % 5 != 0"))
    baseline = WindowNetwork.from_counts(
        trained_model.shape, trained_model.lexicon.slot_counts, seed=0
    )
    held_out = docs.where("doc_id % 5 = 0").toArrow()["text"].combine_chunks()
    token_counts, trained_scores = trained_model.score(held_out)
    _, baseline_scores = replace(trained_model, weights=baseline.weights).score(
        held_out
    )
    assert (trained_scores - baseline_scores).sum() / token_counts.sum() > 0.2
