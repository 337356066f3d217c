"""Ordinal regression on hashed text features, with a cumulative logit link (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to grades:
P(grade >= k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    get_lengths,
    lengths_to_row_indices,
    mark_run_starts,
    mix64,
    sigmoid,
)
from tillhouse.llm.frames import broadcast_if_small, with_computed_columns
from tillhouse.llm.tokens import STRIDE
from tillhouse.session import materialize

MAX_GRADES = 100
# A feature must occur in at least MIN_SUPPORT rated texts, and differ between the lower and
# higher grades by at least MIN_SIGNIFICANCE standard errors.
MIN_SUPPORT = 3
MIN_SIGNIFICANCE = 4.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as row ``lengths``, plus the entries' ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Count features in 2**31 hashed columns. Groups hold a row index and key per occurrence."""
        coordinates = [
            row_indices << 31
            | (mix64(keys + group_index * STRIDE % 2**64) >> 33).view(np.int64)
            for group_index, (row_indices, keys) in enumerate(feature_groups)
        ]
        coordinates = np.sort(np.concatenate(coordinates))
        run_starts = np.flatnonzero(mark_run_starts(coordinates))
        counts = np.diff(run_starts, append=len(coordinates))
        coordinates = coordinates[run_starts]
        columns = (coordinates & 0x7FFFFFFF).astype(np.int32)
        return cls(
            np.bincount(coordinates >> 31, minlength=n_rows),
            columns,
            counts.astype(np.float32),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return lengths_to_row_indices(self.lengths)

    def restricted_to(self, columns: np.ndarray) -> SparseRows:
        """Select the given columns, reindexed by their position in ``columns``."""
        new_indices = (
            pc.index_in(self.columns, pa.array(columns)).fill_null(-1).to_numpy()
        )
        selected = np.flatnonzero(new_indices >= 0)
        lengths = np.diff(np.searchsorted(selected, np.cumsum(self.lengths)), prepend=0)
        return SparseRows(
            lengths, new_indices[selected].astype(np.int64), self.values[selected]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, self.values * weights[self.columns], len(self.lengths)
        )

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.owners], width)


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ``weights`` for selected hashed ``columns``, and ``thresholds`` between ``grades``."""

    featurize: Featurizer
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(
        self, texts: pa.Array, at_least: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and P(grade >= ``at_least``).

        A text with no features gets the lowest grade with probability 1.
        """
        features = self.featurize(texts)
        scores = features.restricted_to(self.columns).times(self.weights)
        exceedance_probs = (
            sigmoid(scores[:, None] - self.thresholds) * (features.lengths > 0)[:, None]
        )
        grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
        return grade_probs @ self.grades, (
            grade_probs @ (self.grades >= at_least)
        ).clip(0, 1)


@dataclass(frozen=True)
class RatedSample:
    """A training sample of ``features`` and ``grades``, with sample weights in ``stands_for``."""

    featurize: Featurizer
    columns: np.ndarray
    features: SparseRows
    grades: np.ndarray
    stands_for: np.ndarray

    def fit(self, l2_penalty: float) -> OrdinalModel:
        """Fit the model by maximum likelihood with L2 regularization.

        Features that differ more between grades are regularized less (Wang and Manning, 2012),
        which prevents many weak features from accumulating in a long text.
        """
        grades, labels = np.unique(self.grades, return_inverse=True)
        n_features = len(self.columns)
        if len(grades) < 2:
            constant_grade = grades if len(grades) else np.zeros(1)
            return OrdinalModel(
                self.featurize,
                self.columns,
                np.zeros(n_features),
                np.zeros(0),
                constant_grade,
            )
        scale = self._contrast(labels)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            raw_weights = params[:n_features]
            scores = self.features.times(params[:n_features] * scale)
            loss, score_grad, threshold_param_grad = _log_loss(
                scores, params[n_features:], labels, self.stands_for
            )
            weight_grad = (
                self.features.column_sums(score_grad, n_features) * scale
                + l2_penalty * raw_weights
            )
            return loss + l2_penalty * raw_weights @ raw_weights / 2, np.append(
                weight_grad, threshold_param_grad
            )

        best_params = _minimize(objective, np.zeros(n_features + len(grades) - 1))
        weights = best_params[:n_features] * scale
        thresholds = _thresholds(best_params[n_features:])
        return OrdinalModel(self.featurize, self.columns, weights, thresholds, grades)

    def with_top_grade_split(self, model: OrdinalModel) -> RatedSample:
        """Split the top grade at its median score, incrementing the grade of the upper half."""
        scores = self.features.times(model.weights)
        is_top_grade = self.grades == self.grades.max()
        return replace(
            self,
            grades=self.grades
            + (is_top_grade & (scores > np.median(scores[is_top_grade]))),
        )

    def _contrast(self, labels: np.ndarray) -> np.ndarray:
        """Return each feature's largest absolute log ratio of means above and below a threshold."""

        def smoothed_mean(mask: np.ndarray) -> np.ndarray:
            sums = self.features.column_sums(mask, len(self.columns))
            return sums / np.count_nonzero(mask) + 2 / len(mask)

        ratios = [
            smoothed_mean(labels > cutoff) / smoothed_mean(labels <= cutoff)
            for cutoff in range(labels.max())
        ]
        return np.abs(np.log(ratios)).max(axis=0)


def sample_by_grade(
    docs: DataFrame,
    ratings: DataFrame,
    featurize: Featurizer,
    rows_per_grade: int,
    max_features: int,
) -> RatedSample:
    """Draw a stratified sample of ``docs``, with at most ``rows_per_grade`` rows per grade.

    ``ratings`` has doc_id and grade. Rows are sampled by a hash of the id, so the result is
    deterministic. Feature extraction and selection run on the executors, and only the
    ``max_features`` most significant features are collected. Null ids, grades and texts are
    skipped. Duplicate ids keep the highest grade and the lexicographically greatest text.
    """
    ratings = ratings.select("doc_id", F.col("grade").cast("double")).dropna()
    ratings = materialize(
        ratings.groupBy("doc_id").agg(F.max("grade").alias("grade")), "ratings"
    )
    grade_totals = dict(
        ratings.groupBy("grade").count().limit(MAX_GRADES + 1).collect()
    )
    if len(grade_totals) > MAX_GRADES:
        raise ValueError(f"Ratings may have at most {MAX_GRADES} different grades.")
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    strata = (
        ratings.where(F.col("grade") == grade)
        .orderBy(*hash_order)
        .limit(rows_per_grade)
        for grade in grade_totals
    )
    sampled = materialize(
        reduce(lambda a, b: a.union(b), strata, ratings.limit(0)), "sample"
    )
    texts = (
        docs.select("doc_id", F.col("text").cast("string"))
        .dropna()
        .join(broadcast_if_small(sampled), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    featurized = _with_sparse_features(texts, "text", featurize)
    featurized = materialize(featurized.drop("text"), "features")

    sample_counts = dict(featurized.groupBy("grade").count().collect())
    columns = _select_features(featurized, sample_counts, max_features)

    def filter_features(entries: pa.Array) -> SparseRows:
        return _sparse_rows(entries).restricted_to(columns)

    table = (
        _with_sparse_features(featurized, "cells", filter_features)
        .toArrow()
        .sort_by("doc_id")
    )
    grades = table["grade"].to_numpy()
    sample_weights = np.array(
        [max(grade_totals[grade] / rows_per_grade, 1) for grade in grades]
    )
    features = _sparse_rows(table["cells"].combine_chunks())
    return RatedSample(featurize, columns, features, grades, sample_weights)


def _with_sparse_features(
    df: DataFrame, input_column: str, featurize: Featurizer
) -> DataFrame:
    def featurize_chunk(chunk: pa.Array) -> list[pa.Array]:
        features = featurize(chunk)
        fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
        return [
            to_list_array(
                pa.StructArray.from_arrays(fields, ["feature", "value"]),
                features.lengths,
            )
        ]

    schema = "cells array<struct<feature: int, value: float>>"
    return with_computed_columns(df, F.col(input_column), featurize_chunk, schema)


def _sparse_rows(entries: pa.Array) -> SparseRows:
    return SparseRows(
        get_lengths(entries),
        *(field.to_numpy() for field in entries.flatten().flatten()),
    )


def _select_features(
    featurized: DataFrame, grade_counts: dict[float, int], limit: int
) -> np.ndarray:
    """Return the sorted ids of the features most correlated with exceeding any grade cutoff."""
    n_rows = sum(grade_counts.values())
    cutoffs = sorted(grade_counts)[:-1]
    if not cutoffs:
        return np.zeros(0, np.int32)
    # Integer sums do not depend on row order, which keeps feature selection deterministic.
    value = (F.col("value") * 1000).cast("long")
    sum_of_squares = F.sum(value * value) - F.pow(F.sum(value), 2) / n_rows
    z_scores = []
    for cutoff in cutoffs:
        positive_rate = (
            sum(count for grade, count in grade_counts.items() if grade > cutoff)
            / n_rows
        )
        deviation = F.sum(
            F.when(F.col("grade") > cutoff, value).otherwise(0)
        ) - positive_rate * F.sum(value)
        z_scores.append(
            F.abs(deviation)
            / F.sqrt(
                F.greatest(sum_of_squares, F.lit(1))
                * positive_rate
                * (1 - positive_rate)
            )
        )
    top_features = (
        featurized.select("grade", F.inline("cells"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("support"),
            F.array_max(F.array(*z_scores)).alias("significance"),
        )
        .where(
            (F.col("support") >= MIN_SUPPORT)
            & (F.col("significance") >= MIN_SIGNIFICANCE)
        )
        .orderBy(F.desc("significance"), "feature")
        .limit(limit)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build increasing thresholds from an unconstrained first value and softplus increments."""
    return np.cumsum(
        np.append(threshold_params[0], np.logaddexp(0, threshold_params[1:]))
    )


def _log_loss(
    scores: np.ndarray,
    threshold_params: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and gradients for ``scores`` and ``threshold_params``."""
    bounds = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    lower_logit = bounds[labels] - scores
    upper_logit = scores - bounds[labels + 1]
    gap_factor = np.maximum(-np.expm1(lower_logit + upper_logit), 1e-100)
    loss = sample_weights @ (
        np.logaddexp(0, lower_logit) + np.logaddexp(0, upper_logit) - np.log(gap_factor)
    )
    lower_grad, upper_grad = (
        sample_weights * (sigmoid(logit) + 1 / gap_factor - 1)
        for logit in (lower_logit, upper_logit)
    )
    threshold_grad = (
        np.bincount(labels, lower_grad)[1:] - np.bincount(labels, upper_grad)[:-1]
    )
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, sigmoid(threshold_params[1:])
    )
    return loss, upper_grad - lower_grad, threshold_param_grad


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, grad = objective(params)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.linalg.norm(grad)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction /= 2
        if direction @ (trial[1] - grad) > 0:
            history.append((direction, trial[1] - grad))
        params, improvement, (loss, grad) = params + direction, loss - trial[0], trial
        if improvement <= 1e-6 * loss:
            break
    return params
