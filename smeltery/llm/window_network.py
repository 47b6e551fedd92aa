"""A small neural network that predicts the class of a masked token from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output is a two-level hierarchical
softmax (Goodman, 2001) that predicts a group of classes and then a class within it. All weights are stored in one flat
array, so that tasks can train local copies for parameter averaging.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise, starmap
from math import prod
from typing import NamedTuple

import numpy as np

# A position with this target is context only, and is not predicted.
NO_TARGET = -1


class _ForwardPass(NamedTuple):
    """Activations for the targets at flat indices ``places``. The last two arrays have shape (level, output, target)."""

    places: np.ndarray
    groups: list[slice]
    context: np.ndarray
    hidden: np.ndarray
    chances: np.ndarray
    is_right: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture, with ``group_size`` groups of ``group_size`` classes each.

    Methods take batches of token sequences: ``targets`` has one row per sequence, and ``symbols`` has the same rows
    with ``radius`` extra context positions at each end.
    """

    n_symbols: int
    group_size: int
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def n_classes(self) -> int:
        return self.group_size**2

    @property
    def _shifts(self) -> list[int]:
        return [shift for shift in range(2 * self.radius + 1) if shift != self.radius]

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        """Parameter shapes of the embeddings, hidden layer and output layers (one over groups, plus one per group)."""
        hidden = self.hidden_size
        context = 2 * self.radius * self.embedding_size
        outputs = 1 + self.group_size, self.group_size
        return [
            (self.n_symbols, self.embedding_size),
            (context, hidden),
            (hidden,),
            (*outputs, hidden),
            (*outputs, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self._shapes[:-1]])
        )
        return [
            part.reshape(shape) for part, shape in zip(parts, self._shapes, strict=True)
        ]

    def initial_weights(self, class_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random weights, with the output biases set to the log of the smoothed class priors."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(prod, self._shapes)))
            .astype(np.float32)
        )
        priors = (class_counts + 1).reshape(self.group_size, -1) / (
            class_counts + 1
        ).sum()
        self._layers(weights)[-1][:, :, 0] = np.log(
            np.vstack([priors.sum(axis=1), priors])
        )
        return weights

    def _forward(
        self, layers: list[np.ndarray], symbols: np.ndarray, targets: np.ndarray
    ) -> _ForwardPass:
        """Run a forward pass, batching targets by group so that only two output layers are evaluated per target."""
        embeddings, w_hidden, b_hidden, w_output, b_output = layers
        indices = np.argsort(targets, axis=None, kind="stable")[
            np.count_nonzero(targets == NO_TARGET) :
        ]
        labels = np.stack(np.divmod(targets.take(indices), self.group_size))
        groups = list(
            starmap(
                slice,
                pairwise(
                    np.searchsorted(labels[0], np.arange(self.group_size + 1)).tolist()
                ),
            )
        )

        window_starts = indices + indices // targets.shape[1] * 2 * self.radius
        context = embeddings.take(
            symbols.take(window_starts[:, None] + self._shifts), axis=0
        ).reshape(-1, len(w_hidden))
        hidden = context @ w_hidden
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)

        probs = np.empty((2, self.group_size, len(indices)), hidden.dtype)
        probs[0] = w_output[0] @ hidden.T + b_output[0]
        for layer, group in enumerate(groups, 1):
            probs[1, :, group] = w_output[layer] @ hidden[group].T + b_output[layer]
        np.exp(probs - probs.max(axis=1, keepdims=True), out=probs)
        probs /= probs.sum(axis=1, keepdims=True)
        return _ForwardPass(
            indices,
            groups,
            context,
            hidden,
            probs,
            np.arange(self.group_size)[:, None] == labels[:, None],
        )

    def log_probabilities(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context, and zero where there is no target."""
        forward = self._forward(self._layers(weights), symbols, targets)
        log_probs = np.zeros(targets.size)
        target_probs = (forward.chances * forward.is_right).sum(axis=1).prod(axis=0)
        log_probs[forward.places] = np.log(
            np.maximum(target_probs, np.finfo(np.float32).tiny)
        )
        return log_probs.reshape(targets.shape)

    def gradient(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative ``log_probabilities``."""
        layers = self._layers(weights)
        gradient = np.empty_like(weights)
        (_, w_hidden, _, w_output, _), forward = layers, self._forward(
            layers, symbols, targets
        )
        grad_embeddings, grad_w_hidden, grad_b_hidden, grad_w_output, grad_b_output = (
            self._layers(gradient)
        )

        grad_logits = forward.chances - forward.is_right
        grad_hidden = np.zeros_like(forward.hidden)
        for layer, group in enumerate([slice(None), *forward.groups]):
            delta = grad_logits[min(layer, 1), :, group]
            grad_w_output[layer], grad_b_output[layer, :, 0] = delta @ forward.hidden[
                group
            ], delta.sum(axis=1)
            grad_hidden[group] += delta.T @ w_output[layer]
        grad_hidden *= forward.hidden > 0
        grad_w_hidden[:], grad_b_hidden[:] = (
            forward.context.T @ grad_hidden,
            grad_hidden.sum(axis=0),
        )

        grad_hidden_unsorted = np.zeros((targets.size, self.hidden_size), weights.dtype)
        grad_hidden_unsorted[forward.places] = grad_hidden
        grad_context = (w_hidden @ grad_hidden_unsorted.T).reshape(
            -1, self.embedding_size, *targets.shape
        )
        grad_inputs = np.zeros((self.embedding_size, *symbols.shape), weights.dtype)
        for shift, grad_slice in zip(self._shifts, grad_context, strict=True):
            grad_inputs[:, :, shift : shift + targets.shape[1]] += grad_slice
        grad_embeddings.T[:] = [
            np.bincount(symbols.ravel(), row.ravel(), self.n_symbols)
            for row in grad_inputs
        ]
        return gradient

    def train(
        self, weights: np.ndarray, batches: Iterable[tuple], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one RMSProp step per (symbols, targets) batch. Return the updated weights and the number of targets."""
        weights, mean_square, n_targets = weights.copy(), np.zeros_like(weights), 0
        for step, (symbols, targets) in enumerate(batches, 1):
            gradient = self.gradient(weights, symbols, targets)
            mean_square += max(1 / step, 0.01) * (
                gradient * gradient + 1e-4 - mean_square
            )
            weights -= learning_rate * gradient / np.sqrt(mean_square)
            n_targets += np.count_nonzero(targets != NO_TARGET)
        return weights, n_targets
