"""Online Viterbi segmentation of character streams using a sliding window.

Each boundary in the window stores a backpointer: the last piece on the best path to it. Future
pieces can only start within the maximum piece length of the window's end, so only paths to those
boundaries survive. Once all survivor paths converge at a boundary, the pieces before it are final
and are evicted from the window. Convergence is checked periodically, at intervals based on the
maximum piece length. If the paths have not converged, the window grows, keeping the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.lattice import DISALLOWED_SCORE, Lattice
from tillhouse.llm.tokens import STRIDE

LANES = 1 << 14
# Longer streams would be stragglers, running long after the other lanes have finished.
MAX_LANE_LENGTH = 64
MEMO_BITS = 20


class StreamingViterbi:
    """Decodes short streams in vectorized batches, one per lane, and long streams individually."""

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self._moves = _Memo(lattice.move, np.int32)
        self._steps = _Memo(lattice.step, np.float32)

    def segment(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the piece ending at each character of the streams, or 0 where none ends."""
        pieces = np.zeros(len(code_points), np.int32)
        starts = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        n_long = np.count_nonzero(lengths > MAX_LANE_LENGTH)
        for stream in longest_first[:n_long]:
            characters = map(int, code_points[starts[stream] : starts[stream + 1]])
            path = np.fromiter(self.stream(characters), np.int32)
            pieces[starts[stream] + np.cumsum(self.lattice.length[path]) - 1] = path
        for batch_start in range(n_long, len(lengths), LANES):
            streams = longest_first[batch_start : batch_start + LANES]
            for positions, committed in self._lanes(
                code_points, starts[streams], lengths[streams]
            ):
                pieces[positions] = committed
        return pieces

    def stream(self, code_points: Iterable[int]) -> Iterator[int]:
        """Decode a single stream of any length, yielding pieces as they are finalized."""
        lattice = self.lattice
        next_node = self._moves.one
        transition_score = self._steps.one
        node = 0
        backpointers = [0]
        scores = [0.0]
        window_limit = lattice.max_length

        def get_predecessor(boundary: int) -> int:
            return boundary - lattice.length.item(backpointers[boundary])

        def backtrack(boundary: int) -> list[int]:
            path = []
            while boundary:
                path.append(backpointers[boundary])
                boundary = get_predecessor(boundary)
            return path[::-1]

        for code_point in code_points:
            node = next_node(node, code_point)
            best_score = DISALLOWED_SCORE
            piece = lattice.longest.item(node)
            while piece:
                offset = -lattice.length.item(piece)
                if (
                    score := scores[offset]
                    + transition_score(backpointers[offset], piece)
                ) > best_score:
                    best_score, best_piece = score, piece
                piece = lattice.shorter.item(piece)
            backpointers.append(best_piece)
            scores.append(best_score)
            if len(backpointers) > window_limit:
                survivors = set(
                    range(len(backpointers) - 1 - lattice.open[node], len(backpointers))
                )
                while (merge_point := min(survivors)) < max(survivors):
                    survivors = {
                        get_predecessor(pos) if pos > merge_point else pos
                        for pos in survivors
                    }
                yield from backtrack(merge_point)
                del backpointers[:merge_point], scores[:merge_point]
                window_limit = len(backpointers) + max(
                    lattice.max_length, len(backpointers)
                )
        yield from backtrack(len(backpointers) - 1)

    def _lanes(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (end positions, pieces) for a batch of streams sorted by descending length."""
        lattice = self.lattice
        stride = self.lattice.max_length
        nodes = np.zeros(len(starts), np.int64)
        committed = np.zeros(len(starts), np.int64)
        # Window row r corresponds to boundary ``base + r`` in every lane.
        base, backpointers, scores = (
            0,
            np.zeros((1, len(starts)), np.int32),
            np.zeros((1, len(starts))),
        )
        for n_read in range(stride, lengths[0] + stride, stride):
            backpointers, scores = (
                np.pad(rows, [(0, stride), (0, 0)]) for rows in (backpointers, scores)
            )
            for end in range(n_read - stride + 1, n_read + 1):
                lanes = np.flatnonzero(lengths >= end)
                nodes = self._moves.many(
                    nodes[lanes], code_points[starts[lanes] + end - 1]
                )
                self._extend(
                    backpointers, scores, end - base, lanes, lattice.longest[nodes]
                )

            active = np.flatnonzero(lengths > n_read)
            merge_points = lengths[: backpointers.shape[1]] - base
            merge_points[active] = self._meeting_rows(
                backpointers, n_read - base, lattice.open[nodes[active]]
            )
            lanes, rows = np.arange(len(merge_points)), merge_points
            while (pending := rows + base > committed[lanes]).any():
                lanes, rows = lanes[pending], rows[pending]
                pieces = backpointers[rows, lanes]
                yield starts[lanes] + base + rows - 1, pieces
                rows = rows - lattice.length[pieces]

            committed = base + merge_points[active]
            shift = merge_points[active].min(initial=n_read - base)
            base, backpointers, scores = (
                base + shift,
                backpointers[shift:, active],
                scores[shift:, active],
            )

    def _extend(
        self,
        backpointers: np.ndarray,
        scores: np.ndarray,
        row: int,
        lanes: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Fill one window row, trying each lane's ``pieces`` and then successively shorter ones."""
        scores[row] = DISALLOWED_SCORE
        while len(lanes):
            predecessors = row - self.lattice.length[pieces]
            score = scores[predecessors, lanes] + self._steps.many(
                backpointers[predecessors, lanes], pieces
            )
            improved = np.flatnonzero(score > scores[row][lanes])
            scores[row][lanes[improved]], backpointers[row][lanes[improved]] = (
                score[improved],
                pieces[improved],
            )
            pieces = self.lattice.shorter[pieces]
            if self.lattice.by_merges:
                pieces[improved] = 0
            remaining = np.flatnonzero(pieces)
            lanes = lanes[remaining]
            pieces = pieces[remaining]

    def _meeting_rows(
        self, backpointers: np.ndarray, row: int, open_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the latest row shared by all survivor paths, for each active (leading) lane."""
        lanes = np.arange(len(open_lengths))
        survivors = row - np.minimum(
            np.arange(self.lattice.max_length)[:, None], open_lengths
        )
        while (is_ahead := survivors > survivors.min(axis=0)).any():
            survivors -= is_ahead * self.lattice.length[backpointers[survivors, lanes]]
        return survivors[0]


class _Memo:
    """Caches a function of two integers, with scalar (``one``) and vectorized (``many``) lookup."""

    def __init__(self, function: Callable[[int, int], float], dtype: type):
        self.one = lru_cache(maxsize=1 << 16)(function)
        self._function = function
        self._keys = np.full(1 << MEMO_BITS, -1)
        self._values = np.zeros(1 << MEMO_BITS, dtype)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys.view(np.uint64) * STRIDE >> 64 - MEMO_BITS).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            arg_lists = (part.tolist() for part in np.divmod(new_keys, 1 << 32))
            values[misses] = np.fromiter(map(self._function, *arg_lists), values.dtype)[
                inverse
            ]
            self._keys[slots[misses]] = keys[misses]
            self._values[slots[misses]] = values[misses]
        return values
