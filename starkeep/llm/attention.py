"""A single causal self-attention block in NumPy, with backpropagation.

With only one head, the query and key projections are fused into one matrix and the value and output
projections into another. The second feed-forward matrix is likewise fused into the classifier.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Logits are clipped to this bound, so softmax is stable without subtracting the row maximum.
LOGIT_BOUND = np.float32(30)


class Weights(NamedTuple):
    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    direct_out: np.ndarray
    hidden_out: np.ndarray


class Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    normaliser: np.ndarray
    gathered: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def sliding_windows(
    rows: Ragged, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions covered by sliding windows over non-empty rows, and a loss mask.

    Windows start ``stride`` apart and score only positions the previous window did not cover, so
    each position is scored exactly once. Positions past the end of a row are masked out.
    """
    counts = 1 + np.maximum(-((size - rows.lengths) // stride), 0)
    window_ids = concat_ranges(np.zeros_like(counts), counts)
    row_ids = np.repeat(np.arange(len(rows)), counts)
    positions = (rows.offsets[row_ids] + stride * window_ids)[:, None] + np.arange(size)
    loss_mask = positions < rows.offsets[row_ids + 1, None]
    loss_mask[window_ids > 0, : size - stride] = False
    return np.minimum(positions, len(rows.values) - 1), loss_mask


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-LOGIT_BOUND, LOGIT_BOUND, out=logits), out=logits)


def _row_sums(rows: np.ndarray, *repeats: int) -> np.ndarray:
    """Return row sums, optionally repeated; for short rows this is faster than broadcasting."""
    return rows @ np.ones((rows.shape[1], *repeats), rows.dtype)


@dataclass(frozen=True)
class AttentionNetwork:
    """Predicts one of ``classes`` at each of ``window`` positions, using causal attention.

    ``width`` must be even.
    """

    symbols: int = 2048
    classes: int = 16
    window: int = 32
    width: int = 16
    hidden: int = 16

    @cached_property
    def _shapes(self) -> Weights:
        w, h, c = self.width, self.hidden, self.classes
        return Weights(
            (self.symbols, w), (self.window, w), (w, w), (w, w), (w, h), (w, c), (h, c)
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(np.prod(self._shapes, axis=1))

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.window, dtype=np.float32)

    @cached_property
    def _embedding_pairs(self) -> np.ndarray:
        return np.arange(self.symbols * self.width // 2).reshape(self.symbols, -1)

    def _sum_by_symbol(self, inputs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum rows by symbol, viewing float pairs as complex numbers to halve the scatter-adds."""
        pairs = rows.view(np.result_type(rows, np.complex64)).ravel()
        sums = np.zeros(self._embedding_pairs.size, pairs.dtype)
        np.add.at(sums, self._embedding_pairs.take(inputs, axis=0).ravel(), pairs)
        return sums.view(rows.dtype)

    def weights(self, flat_params: np.ndarray) -> Weights:
        """Return the weight matrices as views of a flat parameter vector."""
        segments = Ragged(flat_params, self._offsets)
        return Weights(
            *(segments[i].reshape(shape) for i, shape in enumerate(self._shapes))
        )

    def initial(self, seed: int) -> np.ndarray:
        return (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._offsets[-1])
            .astype(np.float32)
        )

    def _stacked(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.window, self.width)

    def _forward(
        self, weights: Weights, inputs: np.ndarray, prefix_len: int = 0
    ) -> Activations:
        """Run the forward pass. The first ``prefix_len`` positions per window are context only."""
        stacked = weights.embedding.take(inputs, axis=0)
        stacked += weights.position
        embedded = stacked[:, prefix_len:].reshape(-1, self.width)
        queries = (embedded @ weights.query).reshape(len(inputs), -1, self.width)
        keys = stacked.mT.copy()
        attention = _clipped_exp(queries @ keys)
        attention *= self._causal_mask[prefix_len:]
        normaliser = 1 / _row_sums(attention.reshape(-1, self.window), self.width)
        attn_output = (attention @ stacked).reshape(embedded.shape)
        attn_output *= normaliser
        residual = attn_output @ weights.value
        residual += embedded
        hidden = residual @ weights.expand
        hidden.clip(0, np.inf, out=hidden)
        logits = hidden @ weights.hidden_out
        logits += residual @ weights.direct_out
        return Activations(
            embedded,
            queries,
            keys,
            attention,
            normaliser,
            attn_output,
            residual,
            hidden,
            _clipped_exp(logits),
        )

    def log_probabilities(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ):
        """Return the natural log-probabilities of the targets at the end of each window."""
        exp_logits = self._forward(weights, inputs, self.window - targets.shape[1]).odds
        target_exp_logits = exp_logits.take(
            np.arange(0, exp_logits.size, self.classes) + targets.ravel()
        )
        return np.log(target_exp_logits / _row_sums(exp_logits)).reshape(targets.shape)

    def gradient(self, weights: Weights, inputs, targets, loss_mask) -> np.ndarray:
        """Return the flattened gradient of the cross-entropy loss summed over ``loss_mask``."""
        activations = self._forward(weights, inputs)
        stacked = self._stacked(activations.embedded)
        d_logits = activations.odds
        d_logits *= (loss_mask.ravel() / _row_sums(d_logits))[:, None]
        target_indices = np.arange(0, d_logits.size, self.classes) + targets.ravel()
        d_logits.ravel()[target_indices] -= loss_mask.ravel()

        d_hidden = d_logits @ weights.hidden_out.T.copy()
        d_hidden *= activations.hidden > 0
        d_residual = d_logits @ weights.direct_out.T.copy()
        d_residual += d_hidden @ weights.expand.T.copy()
        d_sums = d_residual @ weights.value.T.copy()
        d_sums *= activations.normaliser

        d_scores = self._stacked(d_sums) @ activations.keys
        d_scores -= _row_sums(d_sums * activations.gathered, self.window).reshape(
            d_scores.shape
        )
        d_scores *= activations.attention
        d_queries = (d_scores @ stacked).reshape(d_residual.shape)
        d_embedded = self._stacked(d_queries @ weights.query.T.copy() + d_residual)
        d_embedded += activations.attention.mT @ self._stacked(d_sums)
        d_embedded += d_scores.mT @ activations.queries

        grads = Weights(
            embedding=self._sum_by_symbol(inputs, d_embedded),
            position=d_embedded.sum(axis=0),
            query=activations.embedded.T @ d_queries,
            value=activations.gathered.T @ d_residual,
            expand=activations.mixed.T @ d_hidden,
            direct_out=activations.mixed.T @ d_logits,
            hidden_out=activations.hidden.T @ d_logits,
        )
        return np.concatenate(grads, axis=None, dtype=d_residual.dtype)


class Adam:
    """In-place Adam optimizer. A small weight decay keeps logits away from the clipping bound."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update, overwriting ``gradient``. Moments are stored as sums, not means."""
        self.steps += 1
        # The epsilon keeps the moments of unused embeddings from decaying into slow subnormals.
        gradient += 1e-15
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        update = np.sqrt(self._square, out=gradient)
        update += 0.1
        np.divide(self._mean, update, out=update)
        update *= self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.parameters *= 1 - 0.01 * self.rate
        self.parameters -= update
