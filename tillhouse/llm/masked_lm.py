"""Document scoring by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

Each token is masked in turn and predicted from its left and right context. The sum of the
log-probabilities measures how closely a document resembles the training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    chunk_by_cost,
    from_binary_array,
    get_lengths,
    lengths_to_row_indices,
)
from tillhouse.llm.frames import CHUNK_SIZE, MAX_BROADCAST_ROWS, with_computed_columns
from tillhouse.llm.lexicon import Lexicon, build_lexicon
from tillhouse.llm.tokens import pad_sequences
from tillhouse.llm.window_network import NetworkShape, WindowNetwork
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize

SCORING_BATCH_SIZE = 4096
# Replica weights are averaged in this many shards, so the driver only collects the mean.
WEIGHT_SHARDS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the masked language model.

    Each epoch reads every document once and predicts a ``mask_rate`` fraction of its tokens.
    Replica weights are averaged ``merges`` times per epoch, with the number of documents doubling
    each round. At most ``lexicon_size`` token counts are shipped to the tasks; the remaining
    counts are looked up with a join.
    """

    epochs: int = 1
    merges: int = 3
    mask_rate: float = 0.15
    batch_size: int = 1024
    learning_rate: float = 0.1
    lexicon_size: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A network and its lexicon. ``rare_counts`` holds the counts of out-of-lexicon tokens."""

    lexicon: Lexicon
    shape: NetworkShape
    weights: np.ndarray
    rare_counts: DataFrame | None = None

    def contexts(
        self, slots: np.ndarray, token_counts: np.ndarray, target_indices: np.ndarray
    ) -> np.ndarray:
        """Return the slots in each target token's context window, padded at text boundaries."""
        window = self.shape.window
        padded, positions = pad_sequences(
            slots, token_counts, window, filler=self.shape.slots - 1
        )
        offsets = [*range(-window, 0), *range(1, window + 1)]
        return np.stack(
            [padded[positions[target_indices] + offset] for offset in offsets], axis=1
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and pseudo-log-likelihood, ignoring ``rare_counts``."""
        network = WindowNetwork(self.shape, self.weights)
        entries, token_counts = self.lexicon.read(texts)
        slots = self.lexicon.slots[entries]
        log_probs = self.lexicon.log_shares[entries].astype(float)
        contexts = self.contexts(slots, token_counts, np.arange(len(slots)))
        for start in range(0, len(slots), SCORING_BATCH_SIZE):
            rows = slice(start, start + SCORING_BATCH_SIZE)
            log_probs[rows] += network.log_probabilities(contexts[rows], slots[rows])
        return token_counts, np.bincount(
            lengths_to_row_indices(token_counts), log_probs, len(token_counts)
        )


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> MaskedModel:
    """Build the lexicon and train the network, both on all of ``docs``.

    Each task trains a replica on its partition, and the replicas are averaged, weighted by their
    number of training examples. A retried task restarts from the same weights. Results are
    reproducible up to rounding for the same partitioning. Null texts are skipped and duplicates
    are kept. If there is no text, the model is returned untrained.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text")).dropna()
    lexicon, rare_counts = build_lexicon(texts, shape.slots, training.lexicon_size)
    initial_network = WindowNetwork.from_counts(
        shape, lexicon.slot_counts, training.seed
    )
    model = MaskedModel(lexicon, shape, initial_network.weights)
    for step in range(training.epochs * training.merges):
        epoch, merge_round = divmod(step, training.merges)
        bucket = (
            F.pmod(F.xxhash64(F.lit(epoch), "text"), F.lit(2**training.merges - 1)) + 1
        )
        train_partition = partial(
            _train_replica, model=model, training=training, step=step
        )
        shards = (
            texts.where(F.shiftright(bucket, merge_round) == 1)
            .mapInArrow(train_partition, "shard long, seen long, weights binary")
            .groupBy("shard")
            .applyInArrow(_average_weights, "shard long, weights binary")
            .toArrow()
        )
        if shards.num_rows:
            weights = from_binary_array(shards.sort_by("shard")["weights"], np.float32)
            model = replace(model, weights=weights)
    return model if rare_counts.isEmpty() else replace(model, rare_counts=rare_counts)


def score_documents(
    docs: DataFrame, model: MaskedModel, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` in nats, and per-token ``pseudo_perplexity``.

    The full text is tokenized into words and runs of punctuation. Null or blank texts get no
    tokens, a log-likelihood of 0 and a null perplexity. Rows are scored independently, including
    duplicates. Existing output columns are overwritten and other columns pass through. Empty input
    gives empty output. Every token uses its count in the full training corpus, however rare it is;
    unseen tokens get a count of 1.
    """
    text = F.col(text_column).cast("string")
    executor_model = replace(model, rare_counts=None)
    scored = with_computed_columns(
        docs, text, executor_model.score, "n_tokens long, pseudo_log_likelihood double"
    )
    if model.rare_counts is not None:
        scored = _apply_corrections(
            scored, text, _compute_rare_token_corrections(docs, text, model)
        )
    mean_log_likelihood = F.try_divide("pseudo_log_likelihood", "n_tokens")
    return scored.withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))


def _compute_rare_token_corrections(
    docs: DataFrame, text: Column, model: MaskedModel
) -> DataFrame:
    """Compute the ``gain`` in nats from using true rare-token counts, keyed by text ``digest``."""
    texts = docs.select(text.alias("text"), _digest(text))
    schema = "unlisted array<struct<key: long, uses: long>>"
    rare_tokens = with_computed_columns(
        texts, F.col("text"), model.lexicon.unlisted_keys, schema
    )
    # Sum as decimals so the result does not depend on row order.
    correction = F.sum((F.col("uses") * F.log("n")).cast("decimal(24, 9)")).cast(
        "double"
    )
    return materialize(
        rare_tokens.select("digest", F.inline("unlisted"))
        .distinct()
        .join(model.rare_counts, "key")
        .groupBy("digest")
        .agg(correction.alias("gain")),
        "gains",
    )


def _apply_corrections(
    scored: DataFrame, text: Column, corrections: DataFrame
) -> DataFrame:
    """Add corrections to the log-likelihoods, using a salted join if too large to broadcast."""
    rows = scored.select(F.struct("*").alias("row"), _digest(text))
    if corrections.count() <= MAX_BROADCAST_ROWS:
        joined = rows.join(F.broadcast(corrections), "digest", "left")
    else:
        rows = rows.withColumn("lot", F.xxhash64(F.to_json("row")))
        joined = lookup_join(rows, corrections, "digest", spread_by="lot")
    corrected_score = F.col("row.pseudo_log_likelihood") + F.coalesce(
        "gain", F.lit(0.0)
    )
    row = F.col("row").withField("pseudo_log_likelihood", corrected_score)
    return joined.select(row.alias("row")).select("row.*")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text)).alias("digest")


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    model: MaskedModel,
    training: TrainingConfig,
    step: int,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition with AdaGrad, and emit the weights in shards."""
    network = WindowNetwork(model.shape, model.weights.copy())
    rng = np.random.default_rng([training.seed, step])
    squared_grad_sum = np.ones_like(network.weights)
    n_examples = 0
    for batch in batches:
        for chunk in chunk_by_cost(get_lengths(batch["text"]), CHUNK_SIZE):
            entries, token_counts = model.lexicon.read(batch["text"][chunk])
            slots = model.lexicon.slots[entries]
            masked_indices = np.flatnonzero(rng.random(len(slots)) < training.mask_rate)
            rng.shuffle(masked_indices)
            contexts = model.contexts(slots, token_counts, masked_indices)
            targets = slots[masked_indices]
            for start in range(0, len(masked_indices), training.batch_size):
                rows = slice(start, start + training.batch_size)
                grad = network.gradient(contexts[rows], targets[rows])
                squared_grad_sum += grad * grad
                grad /= np.sqrt(squared_grad_sum)
                network.weights -= training.learning_rate * grad
            n_examples += len(masked_indices)
    if n_examples:
        shards = [
            shard.tobytes() for shard in np.array_split(network.weights, WEIGHT_SHARDS)
        ]
        yield pa.record_batch(
            {
                "shard": range(WEIGHT_SHARDS),
                "seen": [n_examples] * WEIGHT_SHARDS,
                "weights": shards,
            }
        )


def _average_weights(copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, total_examples = 0, 0
    for batch in copies:
        n_examples = batch["seen"].to_numpy()
        weighted_sum = weighted_sum + n_examples @ from_binary_array(
            batch["weights"], np.float32
        ).reshape(len(n_examples), -1)
        total_examples += n_examples.sum()
    mean = (weighted_sum / total_examples).astype(np.float32)
    yield pa.record_batch({"shard": batch["shard"][:1], "weights": [mean.tobytes()]})
