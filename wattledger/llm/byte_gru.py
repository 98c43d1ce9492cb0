"""A bidirectional GRU (gated recurrent unit) network that labels every byte in a window of text.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (EMNLP 2014). Inputs are
time-major, with one row per time step and one column per window, so each step is a few vectorized operations that
cover both directions at once.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257


class ByteGru(NamedTuple):
    """Model weights. Gates are ordered reset, update, candidate; directions are ordered forward, backward."""

    embedding: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "ByteGru":
        """Initialize random weights, biasing the update gates so the network retains state from the start."""
        embedding = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
        embedding[1] += np.linspace(-0.5, 1.5, units)
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        params = (
            embedding,
            recurrent,
            rng.normal(0, 0.1, (2, num_labels, units)),
            np.zeros((num_labels, 1)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (step, label, window) for symbols of shape (step, window)."""
        return self._read_out(self._sweep(_embedding_indices(symbols)))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        indices = _embedding_indices(symbols)
        activations = []
        states = self._sweep(indices, activations)
        valid_mask = symbols != PADDING
        d_logits = self._read_out(states) - (
            labels[:, None] == np.arange(len(self.bias))[:, None]
        )
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_scores = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_scores.swapaxes(2, 3) @ self.output

        d_gates = np.empty((3, *d_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next_state = 0
        for step in reversed(range(len(activations))):
            (reset, update, candidate), candidate_proj = activations[step]
            d_state = d_states[step] + d_next_state
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[step] - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * candidate_proj * 2 * reset * (1 - reset)
            d_gates[:, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
            d_next_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        units = states.shape[-1]
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        sums = [
            np.bincount(flat_indices, d_gate.ravel(), 2 * _VOCAB_SIZE * units)
            for d_gate in d_gates
        ]
        d_embedding = np.reshape(sums, self.embedding.shape).astype(states.dtype)
        return ByteGru(
            d_embedding,
            d_recurrent,
            (d_scores @ states[1:]).sum(0),
            d_logits.sum((0, 2))[:, None],
        )

    def _sweep(
        self, indices: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return all hidden states, including the initial one.

        If ``activations`` is given, the intermediate values needed for backpropagation are appended to it.
        """
        states = np.zeros(
            (len(indices) + 1, *indices.shape[1:], self.recurrent.shape[-1]),
            self.recurrent.dtype,
        )
        for step_indices, prev_state, next_state in zip(indices, states, states[1:]):
            gates = self.embedding.take(step_indices, axis=1)
            hidden_proj = prev_state @ self.recurrent
            # (tanh(x) + 1) / 2 equals sigmoid(2x) and cannot overflow.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            reset, update, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if activations is not None:
                activations.append((gates, hidden_proj[2]))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        scores = self.output @ states[1:].swapaxes(2, 3)
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float = 0.03,
) -> None:
    """Train in place on (symbols, labels) batches using Adam with linear learning rate decay and gradient clipping."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        gradients = network.gradients(symbols, labels)
        clip_scale = 1 / max(
            1.0, sum(float(np.vdot(grad, grad)) for grad in gradients) ** 0.5
        )
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _embedding_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the embedding lookup indices for both directions, with shape (step, direction, window)."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
