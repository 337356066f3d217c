"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. A class-based softmax (Goodman, 2001) predicts a group
and then a member of it, so each prediction needs two small softmaxes instead of a full-vocabulary one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions, with ``window`` context tokens per side and ``groups ** 2`` outputs."""

    window: int = 2
    embedding: int = 16
    hidden: int = 32
    groups: int = 64

    @property
    def slots(self) -> int:
        return self.groups**2

    @property
    def layers(self) -> list[tuple[int, ...]]:
        return [
            (self.slots, self.embedding),
            (2 * self.window * self.embedding, self.hidden),
            (self.hidden, self.groups),
            (self.groups, self.hidden, self.groups),
        ]


class WindowNetwork:
    """Masked-token model whose layers are views into a single flat ``weights`` array."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        parts = np.split(
            weights, np.cumsum([math.prod(layer) for layer in shape.layers])[:-1]
        )
        layers = (part.reshape(layer) for part, layer in zip(parts, shape.layers))
        self.embeddings, self.mixer, self.to_group, self.to_member = layers

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network to predict the smoothed unigram distribution of ``counts``."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers)), np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mixer[:] = rng.normal(
            0, len(network.mixer) ** -0.5, network.mixer.shape
        )
        smoothed = counts.reshape(shape.groups, shape.groups) + 0.5
        network.to_group[-1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.to_member[:, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of P(target | context) for each row."""
        order, groups, members = self._by_group(targets)
        _, hidden = self._encode(contexts.take(order, axis=0))
        rows, log_probs = np.arange(len(targets)), 0
        for logits, labels in zip(self._logits(hidden, groups), (groups, members)):
            log_probs = log_probs + logits[rows, labels] - np.log(_exponentiate(logits))
        result = np.empty(len(targets))
        result[order] = log_probs
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, laid out like ``weights``."""
        order, groups, members = self._by_group(targets)
        contexts = contexts.take(order, axis=0)
        inputs, hidden = self._encode(contexts)
        grad_group, grad_member = logit_grads = self._logits(hidden, groups)
        for logit_grad, labels in zip(logit_grads, (groups, members)):
            logit_grad /= _exponentiate(logit_grad)[:, None]
            logit_grad[np.arange(len(targets)), labels] -= 1

        grads = WindowNetwork(self.shape, np.zeros_like(self.weights))
        grads.to_group[:] = hidden.T @ grad_group
        grad_hidden = grad_group @ self.to_group.T
        for group, rows in _iter_group_slices(groups):
            np.dot(hidden[rows].T, grad_member[rows], out=grads.to_member[group])
            grad_hidden[rows] += grad_member[rows] @ self.to_member[group].T
        grad_hidden *= 1 - hidden * hidden
        grads.mixer[:] = inputs.T @ grad_hidden
        flat_indices = contexts[:, :, None] * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            grads.embeddings.ravel(),
            flat_indices.ravel(),
            (grad_hidden @ self.mixer.T).ravel(),
        )
        return grads.weights

    def _by_group(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.shape.slots)), kind="stable"
        )
        return order, *np.divmod(targets[order], self.shape.groups)

    def _encode(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and hidden activations. The last hidden unit is a constant bias unit."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self.mixer)
        hidden[:, -1] = 1
        return inputs, hidden

    def _logits(
        self, hidden: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        group_logits = hidden @ self.to_group
        member_logits = np.empty_like(group_logits)
        for group, rows in _iter_group_slices(groups):
            np.dot(hidden[rows], self.to_member[group], out=member_logits[rows])
        return group_logits, member_logits


def _iter_group_slices(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    offsets = lengths_to_offsets(np.bincount(groups)).tolist()
    for group, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        if start < stop:
            yield group, slice(start, stop)


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping to avoid overflow, and return the row sums."""
    np.exp(np.minimum(logits, 80, out=logits), out=logits)
    return logits @ np.ones(logits.shape[1], logits.dtype)
