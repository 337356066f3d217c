"""Toxicity severity scoring with ordinal (cumulative-link) regression on words and word stems."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_row_indices
from tillhouse.llm.frames import with_computed_columns
from tillhouse.llm.ordinal import OrdinalModel, SparseRows, sample_by_grade
from tillhouse.llm.tokens import Tokens

# Prefix lengths used as stems, so that weights generalize to word forms unseen in training.
STEM_BYTES = (4, 5, 6, 7, 8)


def toxicity_features(texts: pa.Array) -> SparseRows:
    """Extract word and stem features. Values are binary, so clean text cannot dilute toxicity."""
    tokens = Tokens(texts, split_symbols=True)
    row_indices = lengths_to_row_indices(tokens.counts)
    feature_groups = [(row_indices, tokens.hashes())]
    for width in STEM_BYTES:
        eligible = np.flatnonzero(tokens.lengths >= width)
        feature_groups.append((row_indices[eligible], tokens.heads(width)[eligible]))
    feature_counts = SparseRows.counting(len(texts), feature_groups)
    return replace(feature_counts, values=np.ones_like(feature_counts.values))


def fit_toxicity(
    docs: DataFrame,
    ratings: DataFrame,
    rows_per_grade: int = 4000,
    max_features: int = 20_000,
    penalty: float = 1.0,
) -> OrdinalModel:
    """Fit a severity model on (doc_id, grade) ratings, where grade 0 is clean.

    At most ``rows_per_grade`` rows are sampled per grade. If the ratings are binary, the toxic
    texts are split into mild and severe halves by an initial model's scores, and the model is
    refit. With no ratings, the model classifies every text as clean.
    """
    sample = sample_by_grade(
        docs, ratings, toxicity_features, rows_per_grade, max_features
    )
    model = sample.fit(penalty)
    return (
        sample.with_top_grade_split(model).fit(penalty)
        if len(model.grades) == 2
        else model
    )


def score_toxicity(
    docs: DataFrame,
    model: OrdinalModel,
    toxic_from: float = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_severity`` and ``toxic_probability``, which is P(grade >= ``toxic_from``).

    Every row is scored on its full text, without deduplication. Null or blank text gets the lowest
    grade. Existing columns with the output names are overwritten; all others pass through
    unchanged, including nulls. Empty input produces empty output.
    """
    predict = partial(model.predict, at_least=toxic_from)
    schema = "expected_severity double, toxic_probability double"
    return with_computed_columns(
        docs, F.col(text_column).cast("string"), predict, schema
    )


def drop_toxic(docs: DataFrame, model: OrdinalModel, limit: float = 0.5) -> DataFrame:
    """Keep rows whose ``toxic_probability`` is below ``limit``, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("toxic_probability") < limit).select("row.*")
