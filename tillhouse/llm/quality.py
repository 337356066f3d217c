"""Text quality scoring with ordinal (cumulative-link) regression on word and shape features."""

from __future__ import annotations

import string
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_row_indices, mark_run_starts
from tillhouse.llm.frames import with_computed_columns
from tillhouse.llm.ordinal import OrdinalModel, SparseRows, sample_by_grade
from tillhouse.llm.tokens import Tokens, ngram_hashes

PHRASE_WORDS = 3


def _char_class(byte: int) -> str:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep others."""
    for charset in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        if chr(byte) in charset or byte > 127:
            return charset[0]
    return chr(byte)


_CHAR_CLASSES = np.array([ord(_char_class(byte)) for byte in range(256)], np.uint64)


def quality_features(texts: pa.Array) -> SparseRows:
    """Extract features for words, word shapes, consecutive duplicate words and repeated n-grams.

    Values are square roots of relative frequencies, which normalizes for text length.
    """
    tokens = Tokens(texts)
    row_indices = lengths_to_row_indices(tokens.counts)
    word_hashes = tokens.hashes()
    offsets = (0, tokens.lengths // 2, tokens.lengths - 1)
    first, middle, last = (
        _CHAR_CLASSES[tokens.written[tokens.starts + offset]] for offset in offsets
    )

    ngrams, counts = ngram_hashes(word_hashes, tokens.counts, PHRASE_WORDS)
    ngrams = np.sort(
        lengths_to_row_indices(counts) << 40 | (ngrams >> 24).view(np.int64)
    )
    repeat_rows = (
        row_indices[~mark_run_starts(row_indices, word_hashes)],
        ngrams[~mark_run_starts(ngrams)] >> 40,
    )

    feature_groups = [
        (row_indices, word_hashes),
        (row_indices, first << 16 | middle << 8 | last),
    ]
    feature_groups += [(rows, np.zeros(len(rows), np.uint64)) for rows in repeat_rows]
    feature_counts = SparseRows.counting(len(texts), feature_groups)
    return replace(
        feature_counts,
        values=np.sqrt(feature_counts.values / tokens.counts[feature_counts.owners]),
    )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    rows_per_grade: int = 3000,
    max_features: int = 20_000,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Fit a quality model on (doc_id, grade) ratings, where a higher grade is better.

    At most ``rows_per_grade`` rows are sampled per grade. If there is only one grade, the model
    always predicts it; with no ratings, it always predicts 0.
    """
    sample = sample_by_grade(
        docs, ratings, quality_features, rows_per_grade, max_features
    )
    return sample.fit(penalty)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    good_from: float = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade`` and ``good_probability``, which is P(grade >= ``good_from``).

    Every row is scored on its full text, without deduplication. Null or blank text gets the lowest
    grade. Existing columns with the output names are overwritten; all others pass through
    unchanged, including nulls. Empty input produces empty output.
    """
    predict = partial(model.predict, at_least=good_from)
    schema = "expected_grade double, good_probability double"
    return with_computed_columns(
        docs, F.col(text_column).cast("string"), predict, schema
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, limit: float = 0.5
) -> DataFrame:
    """Keep rows whose ``good_probability`` is at least ``limit``, with all columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("good_probability") >= limit).select("row.*")
