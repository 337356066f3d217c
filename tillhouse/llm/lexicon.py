"""Map corpus tokens to a network's fixed number of output slots.

The most frequent tokens get dedicated slots. The rest are hashed into shared slots by prefix and
suffix, and split a slot's probability in proportion to their counts. This gives every token a
probability, including unseen tokens.

Only the counts of a bounded number of frequent tokens are sent to tasks. All other counts stay in
a DataFrame that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    chunk_by_cost,
    get_lengths,
    lengths_to_row_indices,
    mark_run_starts,
    mix64,
)
from tillhouse.llm.frames import CHUNK_SIZE, limit_arrow_batch_size
from tillhouse.llm.tokens import Tokens
from tillhouse.session import materialize

SHARED_HASH_SLOTS = 1024
BANDS_PER_DOUBLING = 4


def hash_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, with the shared slot in the low bits, and the token count per text."""
    tokens = Tokens(texts, split_symbols=True)
    shared_slots = (
        mix64(tokens.heads(1) << 16 | tokens.tails(2)) & SHARED_HASH_SLOTS - 1
    )
    return (tokens.hashes() * SHARED_HASH_SLOTS + shared_slots).view(
        np.int64
    ), tokens.counts


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary ``keys`` with their ``slots`` and within-slot log-probabilities (``log_shares``).

    Both ``slots`` and ``log_shares`` end with an out-of-vocabulary (OOV) entry of count one for each
    shared slot. The last slot has no token; it represents padding at either end of a text.
    """

    keys: np.ndarray
    slots: np.ndarray
    log_shares: np.ndarray
    slot_counts: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token indices into ``slots`` and ``log_shares``, and the token count per text."""
        keys, counts = hash_token_keys(texts)
        indices = self._index.get_indexer(keys)
        return (
            np.where(
                indices < 0, len(self.keys) + (keys & SHARED_HASH_SLOTS - 1), indices
            ),
            counts,
        )

    def unlisted_keys(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``key`` and occurrence count (``uses``) of each text's distinct OOV tokens."""
        keys, counts = hash_token_keys(texts)
        is_oov = self._index.get_indexer(keys) < 0
        keys = keys[is_oov]
        row_indices = lengths_to_row_indices(counts)[is_oov]
        keys = keys[np.lexsort((keys, row_indices))]
        run_starts = np.flatnonzero(mark_run_starts(row_indices, keys))
        frequencies = np.diff(run_starts, append=len(keys))
        entries = pa.StructArray.from_arrays(
            [keys[run_starts], frequencies], ["key", "uses"]
        )
        return [
            to_list_array(
                entries, np.bincount(row_indices[run_starts], minlength=len(texts))
            )
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def build_lexicon(
    texts: DataFrame, slots: int, max_keys: int
) -> tuple[Lexicon, DataFrame]:
    """Count the tokens in the ``text`` column and keep up to ``max_keys`` of the most frequent.

    The lexicon gives each OOV token a count of one, and adds one unseen token to each shared slot.
    Also returns a DataFrame with the ``key`` and true count ``n`` of OOV tokens seen more than once.
    """
    if slots <= SHARED_HASH_SLOTS:
        raise ValueError(f"The network needs more than {SHARED_HASH_SLOTS} outputs.")
    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(_count_tokens, "key long, n long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "token-counts"
    )

    band = F.floor(F.log2("n") * BANDS_PER_DOUBLING)
    min_band, capacity = 0, max_keys
    for band_id, keys in sorted(counts.groupBy(band).count().collect(), reverse=True):
        if (capacity := capacity - keys) < 0:
            min_band = band_id + 1
            break
    vocab = counts.where(band >= min_band).toArrow()
    vocab = vocab.sort_by([("n", "descending"), ("key", "ascending")])
    keys = vocab["key"].to_numpy()
    vocab_counts = vocab["n"].to_numpy()

    oov_tokens = counts.where(band < min_band)
    oov_counts = np.ones(SHARED_HASH_SLOTS)
    for slot, n_tokens in (
        oov_tokens.groupBy(F.pmod("key", F.lit(SHARED_HASH_SLOTS))).sum("n").collect()
    ):
        oov_counts[slot] += n_tokens

    dedicated_slots = SHARED_HASH_SLOTS + np.arange(len(keys))
    slot_ids = np.append(
        np.where(
            dedicated_slots < slots - 1, dedicated_slots, keys % SHARED_HASH_SLOTS
        ),
        range(SHARED_HASH_SLOTS),
    )
    slot_counts = np.bincount(slot_ids, np.append(vocab_counts, oov_counts), slots)
    shares = np.append(vocab_counts, np.ones(SHARED_HASH_SLOTS)) / slot_counts[slot_ids]
    log_shares = np.log(shares).astype(np.float32)
    return Lexicon(
        keys, slot_ids.astype(np.int32), log_shares, slot_counts
    ), oov_tokens.where("n > 1")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        chunks = chunk_by_cost(get_lengths(texts), CHUNK_SIZE)
        chunk_counts = (
            np.unique(hash_token_keys(texts[chunk])[0], return_counts=True)
            for chunk in chunks
        )
        table = pa.concat_tables(
            pa.table(list(counts), ["key", "n"]) for counts in chunk_counts
        )
        totals = table.group_by("key", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns(["key", "n"]).to_batches()
