"""Tokenization lattice: the vocabulary pieces ending at each character, and transition scores.

For a unigram vocabulary, the transition score is the piece's log-probability. Byte-pair encoding
(BPE) scores are merge ranks and are not additive. However, a sequence is a valid BPE output if and
only if every adjacent pair is, so a transition scores zero for a valid pair and is otherwise
disallowed.
"""

from __future__ import annotations

import math
from collections.abc import Container, Mapping

import numpy as np

DISALLOWED_SCORE = -math.inf
# Unigram penalty for an out-of-vocabulary character, relative to the rarest piece's score.
UNKNOWN_PENALTY = 10.0
# Represents any out-of-vocabulary character. A lone surrogate never occurs in valid text.
UNKNOWN_CHAR_SENTINEL = "\ud800"


class Lattice:
    """An automaton whose ``nodes`` are the prefixes of all pieces. Node 0 is the empty prefix.

    Per-node arrays hold its ``length``, its ``longest`` suffix that is a piece, its longest proper
    suffix that is a piece or 0 (``shorter``), and the length of its longest suffix that can extend
    to a longer piece (``open``). Any single character counts as a piece, so every text has a path.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.scores, self.by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        pieces = {*scores, *"".join(scores), UNKNOWN_CHAR_SENTINEL}
        prefixes = {piece[:end] for piece in scores for end in range(len(piece))}
        self.nodes = sorted(pieces | prefixes)
        self._numbers = {node: node_id for node_id, node in enumerate(self.nodes)}
        self.length = np.array([len(node) for node in self.nodes])
        self.longest = np.array([self._end_in(pieces, node) for node in self.nodes])
        self.shorter = np.array([self._end_in(pieces, node[1:]) for node in self.nodes])
        self.open = self.length[[self._end_in(prefixes, node) for node in self.nodes]]
        self.max_length = int(self.length.max())

    def move(self, node: int, code_point: int) -> int:
        """Return the node for the longest matching suffix after consuming ``code_point``."""
        next_node = self._end_in(self._numbers, self.nodes[node] + chr(code_point))
        return next_node or self._numbers[UNKNOWN_CHAR_SENTINEL]

    def step(self, previous: int, piece: int) -> float:
        """Score the transition from ``previous`` (node 0 at the start of a text) to ``piece``."""
        previous_text = self.nodes[previous]
        text = self.nodes[piece]
        if not self.by_merges:
            return self.scores.get(text, self._unknown_score)
        left = iter(self._history(previous_text or UNKNOWN_CHAR_SENTINEL))
        right = iter(self._history(text))
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(left), next(
            right
        )
        while True:
            boundary_rank = self.scores.get(
                left_symbol + right_symbol, DISALLOWED_SCORE
            )
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return DISALLOWED_SCORE
            if left_rank == right_rank == DISALLOWED_SCORE:
                return 0.0 if right_symbol == text else DISALLOWED_SCORE
            if left_rank >= right_rank:
                left_rank, _, left_symbol = next(left)
            else:
                right_rank, right_symbol, _ = next(right)

    def _end_in(self, nodes: Container[str], text: str) -> int:
        """Return the node id of the longest suffix of ``text`` that is in ``nodes``."""
        while text and text not in nodes:
            text = text[1:]
        return self._numbers[text]

    def _history(self, text: str) -> list[tuple[float, str, str]]:
        """Return the BPE merge history of ``text`` in isolation.

        Each entry holds a merge's rank and the first and last symbols before that merge. The
        highest-scoring adjacent pair is merged first, with ties going to the leftmost pair.
        """
        if text not in self._histories:
            symbols, history = list(text), []
            while not history or history[-1][0] > DISALLOWED_SCORE:
                ranks = [
                    self.scores.get(a + b, DISALLOWED_SCORE)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_rank = max(ranks, default=DISALLOWED_SCORE)
                history.append((best_rank, symbols[0], symbols[-1]))
                if best_rank > DISALLOWED_SCORE:
                    merge_index = ranks.index(best_rank)
                    symbols[merge_index] += symbols.pop(merge_index + 1)
            self._histories[text] = history
        return self._histories[text]
