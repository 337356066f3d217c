"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches nearby unit vectors. Each direction combines one codeword per
subspace, so a few small codebooks define a very large number of filters, and a vector's matching
filters can be enumerated without scanning the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import concat_ranges

MAX_CODEWORDS = 1024
VECTORS_PER_FILTER = 32
# Candidate filter counts per vector, tried in order until the target recall is reached.
LIST_SIZES = (16, 24, 32, 48, 64, 128, 256, 512, 1024)
CALIBRATION_PAIRS = 1000
SKETCH_BITS = 128


@dataclass(frozen=True)
class CapFilters:
    """Filters that match a vector if its inner product with their direction reaches a cutoff.

    The cutoff is ``margin`` below the vector's maximum inner product. A global cutoff would leave
    some vectors with very few filters and need lists four times as long for the same recall. Each
    codebook is a matrix with one column per codeword, in its own randomly rotated subspace.
    """

    codebooks: tuple[np.ndarray, ...]
    margin: float

    def decode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, filter id and required margin of every match, ordered by row.

        Candidates are extended one subspace at a time, pruning codewords that cannot reach the
        cutoff even with the best scores in the remaining subspaces.
        """
        part_scores = [unit_vectors @ codebook for codebook in self.codebooks]
        max_scores = np.array([scores.max(axis=1) for scores in part_scores])
        cutoffs = max_scores.sum(axis=0) - self.margin
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        products = np.zeros(len(unit_vectors))
        for part, scores in enumerate(part_scores):
            size = scores.shape[1]
            codewords = np.argsort(-scores, axis=1)
            sorted_scores = np.take_along_axis(scores, codewords, axis=1)
            # Scores are in [-1, 1], so offsetting rows by 4 lets one searchsorted cover them all.
            keys = (4.0 * np.arange(len(unit_vectors))[:, None] - sorted_scores).ravel()
            required = (cutoffs - max_scores[part + 1 :].sum(axis=0))[rows] - products
            counts = (
                np.searchsorted(keys, 4.0 * rows - required.clip(-2, 2), "right")
                - rows * size
            )
            selected = concat_ranges(rows * size, counts)
            rows = np.repeat(rows, counts)
            filters = np.repeat(filters, counts) * size + codewords.ravel()[selected]
            products = np.repeat(products, counts) + sorted_scores.ravel()[selected]
        return rows, filters, max_scores.sum(axis=0)[rows] - products


def calibrate_filters(
    width: int, n_vectors: int, threshold: float, recall: float, seed: int
) -> CapFilters:
    """Build filters that reach ``recall`` with few random collisions among ``n_vectors``.

    The code is randomly rotated, so a pair's collision probability depends only on its angle.
    Recall is measured on random pairs with cosine similarity exactly ``threshold``; it is higher
    for more similar pairs.
    """
    rng = np.random.default_rng(seed)
    left = l2_normalize_rows(rng.standard_normal((CALIBRATION_PAIRS, width)))
    noise = rng.standard_normal(left.shape)
    noise = l2_normalize_rows(noise - left * (left * noise).sum(axis=1, keepdims=True))
    right = threshold * left + math.sqrt(1 - threshold**2) * noise
    for list_size in LIST_SIZES:
        n_filters = list_size * max(n_vectors / VECTORS_PER_FILTER, 4)
        filters = _calibrate_margin(
            _sample_codebooks(width, n_filters, rng), left, list_size
        )
        matches = [set(zip(*filters.decode(side)[:2])) for side in (left, right)]
        if (
            len({row for row, _ in matches[0] & matches[1]})
            >= recall * CALIBRATION_PAIRS
        ):
            return filters
    raise ValueError(
        f"No filters reach a recall of {recall} at a cosine of {threshold}."
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_codebooks(
    width: int, n_filters: float, rng: np.random.Generator
) -> CapFilters:
    n_parts = max(2, math.ceil(math.log(n_filters, MAX_CODEWORDS)))
    size = math.ceil(n_filters ** (1 / n_parts))
    rotation, _ = np.linalg.qr(rng.standard_normal((width, width)))
    codebooks = (
        basis
        @ l2_normalize_rows(rng.standard_normal((size, basis.shape[1]))).T
        / math.sqrt(n_parts)
        for basis in np.array_split(rotation, n_parts, axis=1)
    )
    return CapFilters(tuple(codebooks), margin=0.0)


def _calibrate_margin(
    filters: CapFilters, unit_vectors: np.ndarray, list_size: int
) -> CapFilters:
    """Tune the margin so that ``unit_vectors`` match ``list_size`` filters on average."""
    target_matches = list_size * len(unit_vectors)
    step = 0.2 / math.sqrt(unit_vectors.shape[1])
    margins = ()
    while len(margins) <= target_matches:
        filters = replace(filters, margin=filters.margin + step)
        margins = filters.decode(unit_vectors)[2]
    return replace(filters, margin=float(np.sort(margins)[target_matches]))


class SignSketch:
    """Random-hyperplane sketch (SimHash). Similar vectors have a small Hamming distance."""

    def __init__(self, width: int, threshold: float, seed: int):
        self.planes = np.random.default_rng([seed, 1]).standard_normal(
            (width, SKETCH_BITS)
        )
        flip_prob = math.acos(threshold) / math.pi
        stddev = math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        self.max_distance = math.ceil(SKETCH_BITS * flip_prob + 3.5 * stddev)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch, packed into two int64 values."""
        return np.packbits(vectors @ self.planes > 0, axis=1).view(np.int64)

    def are_close(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of sketches whose vectors may meet the similarity threshold."""
        high = high.view(np.uint64)
        low = low.view(np.uint64)
        distances = np.bitwise_count(high[:, None] ^ high) + np.bitwise_count(
            low[:, None] ^ low
        )
        return distances <= self.max_distance
