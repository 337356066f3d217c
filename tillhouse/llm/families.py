"""Clusters of highly similar sets, delta-encoded against an anchor set."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# Minimum Jaccard similarity to the anchor for a delta to be smaller than the set itself.
MIN_ANCHOR_SIMILARITY = 0.5
# Limits the size of the dense matrices used to multiply two clusters' deltas.
SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sets of ``sizes`` shingles each. Only the ``shared`` shingles are stored, rarest first."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shared: np.ndarray
    shingles: np.ndarray

    def where(self, mask: np.ndarray) -> ShingleSets:
        set_columns = (self.ids, self.copies, self.sizes, self.shared)
        shingles = self.shingles[np.repeat(mask, self.shared)]
        return ShingleSets(*(column[mask] for column in set_columns), shingles)

    def index_entries(self, threshold: Fraction) -> dict[str, np.ndarray]:
        """Build one prefix-filter index entry per ``shingle`` in the prefix of any of these sets.

        Two sets can only overlap from their first common shingle onward, so a shingle's position
        determines its ``reach``: the maximum size of a set that can still meet the threshold.
        Each entry holds the minimum ``size`` and maximum reach of its sets.
        """
        numerator, denominator = threshold.as_integer_ratio()
        rows = lengths_to_row_indices(self.shared)
        sizes = self.sizes[rows]
        remaining = self.shared[rows] - concat_ranges(0, self.shared)
        in_prefix = remaining * denominator >= numerator * sizes
        shingles, inverse = np.unique(self.shingles[in_prefix], return_inverse=True)
        min_size = np.full(len(shingles), sizes.max())
        reach = np.zeros(len(shingles), np.int64)
        np.minimum.at(min_size, inverse, sizes[in_prefix])
        np.maximum.at(
            reach,
            inverse,
            (remaining * (numerator + denominator) // numerator - sizes)[in_prefix],
        )
        return {"shingle": shingles, "size": min_size, "reach": reach}


@dataclass(frozen=True)
class SetCluster:
    """An anchor set and each member's delta from it.

    Member ``changed[i]`` adds shingle ``changes[i]`` if ``signs[i]`` is 1 and removes it if -1.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    changed: np.ndarray
    changes: np.ndarray
    signs: np.ndarray

    @classmethod
    def around(cls, anchor: np.ndarray, sets: ShingleSets) -> SetCluster:
        rows = lengths_to_row_indices(sets.shared)
        positions, in_anchor = _search_sorted(sets.shingles, anchor)
        is_missing = np.ones((len(sets.ids), len(anchor)), bool)
        is_missing[rows[in_anchor], positions[in_anchor]] = False
        missing_rows, missing_positions = np.nonzero(is_missing)
        return cls(
            sets.ids,
            sets.copies,
            sets.sizes,
            anchor,
            changed=np.concatenate([rows[~in_anchor], missing_rows]),
            changes=np.concatenate(
                [sets.shingles[~in_anchor], anchor[missing_positions]]
            ),
            signs=np.repeat(
                [1, -1], [np.count_nonzero(~in_anchor), len(missing_positions)]
            ),
        )

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> SetCluster:
        return cls(
            **{name: np.frombuffer(blob, np.int64) for name, blob in row.items()}
        )

    def as_row(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def overlaps(self, other: SetCluster) -> np.ndarray:
        """Return the exact intersection size of each member with each member of ``other``.

        Only the anchors are intersected directly. That count is then adjusted for each member's
        delta against the other cluster's anchor, and for shingles in both members' deltas.
        """
        anchor_overlap = np.count_nonzero(_search_sorted(self.anchor, other.anchor)[1])
        overlaps = (
            anchor_overlap
            + self._gains(other.anchor)[:, None]
            + other._gains(self.anchor)
        )
        common_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common_changes), SHINGLES_PER_MATMUL):
            shingles = common_changes[start : start + SHINGLES_PER_MATMUL]
            overlaps += (self._signs_at(shingles) @ other._signs_at(shingles).T).astype(
                np.int64
            )
        return overlaps

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        matched_signs = self.signs * _search_sorted(self.changes, shingles)[1]
        return np.bincount(self.changed, matched_signs, len(self.ids)).astype(np.int64)

    def _signs_at(self, shingles: np.ndarray) -> np.ndarray:
        positions, found = _search_sorted(self.changes, shingles)
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[self.changed[found], positions[found]] = self.signs[found]
        return matrix


SET_CLUSTER_TYPE = (
    f"struct<{', '.join(f'{field.name}: binary' for field in fields(SetCluster))}>"
)


def cluster_by_anchor(sets: ShingleSets) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    """Greedily cluster similar sets, using the most representative remaining set as each anchor."""
    _, inverse, frequencies = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    scores = np.bincount(
        lengths_to_row_indices(sets.shared), frequencies[inverse] - len(sets.ids) / 2
    )
    while len(sets.ids):
        anchor_index = scores.argmax()
        offsets = lengths_to_offsets(sets.shared)
        anchor = sets.shingles[offsets[anchor_index] : offsets[anchor_index + 1]]
        overlaps = np.bincount(
            lengths_to_row_indices(sets.shared),
            _search_sorted(sets.shingles, anchor)[1],
        )
        is_similar = overlaps >= MIN_ANCHOR_SIMILARITY * (
            sets.shared + len(anchor) - overlaps
        )
        yield anchor, sets.where(is_similar)
        sets = sets.where(~is_similar)
        scores = scores[~is_similar]


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's clipped insertion index in ``sorted_values`` and whether it was found."""
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == values
