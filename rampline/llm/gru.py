"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Following LanideNN (Kocmi and Bojar, 2017), a text is split into segments, each is processed in both
directions, and the two hidden states at a position give its class probabilities. The gates use hard
sigmoids to avoid exponentials. Arrays are laid out as [time,] [gate,] direction, segment,
unit, so that one numpy call advances both directions of many segments by one byte.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SEGMENT_BYTES = 128
HIDDEN_UNITS = 8
PAD = 256

# A-Z share the weights of a-z, so uppercase text needs no separate training examples.
_BYTE_TO_SYMBOL = np.array([*bytes(range(256)).lower(), PAD])
_SEGMENT_BATCH_SIZE = 512


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place over the first axis."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def _to_bidirectional_indices(segments: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, segment)."""
    forward_indices = _BYTE_TO_SYMBOL[segments.T]
    return np.stack([forward_indices, forward_indices[::-1] + PAD + 1], axis=1)


def _split_into_segments(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty texts into padded rows of bytes; also return each text's first row index."""
    n_rows = np.array([-(-len(text) // SEGMENT_BYTES) for text in texts])
    row_offsets = np.cumsum(n_rows) - n_rows
    flat = np.full(n_rows.sum() * SEGMENT_BYTES, PAD, np.uint16)
    for text, start in zip(texts, row_offsets * SEGMENT_BYTES):
        flat[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return flat.reshape(-1, SEGMENT_BYTES), row_offsets


@dataclass(frozen=True)
class ByteGru:
    """Weights of a byte-level bidirectional GRU. The gate order is update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, units: int, rng: np.random.Generator) -> "ByteGru":
        inputs = rng.normal(0, 0.05, (3, 2, PAD + 1, units))
        inputs[0] += np.linspace(0.15, 0.6, units)
        inputs[1] += 0.6
        # Pin the update gate to 0 for padding so that it never changes the hidden state.
        inputs[0, :, PAD] = -1e4
        weights = (
            inputs.reshape(3, -1, units),
            rng.normal(0, 0.2 / np.sqrt(units), (3, 2, units, units)),
            rng.normal(0, 1 / np.sqrt(units), (2, n_classes, units)),
            np.zeros((n_classes, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def _run(self, symbols: np.ndarray, gate_cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, recording gates in ``gate_cache`` if given."""
        shape = (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[-1])
        states = np.zeros(shape, self.inputs.dtype)
        for symbol, state, next_state in zip(symbols, states, states[1:]):
            gates = self.inputs.take(symbol, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            gates[:2].clip(0, 1, out=gates[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if gate_cache is not None:
                gate_cache.append((gates, hidden_proj[2]))
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        """Convert hidden states to probabilities with shape (class, position, segment)."""
        logits = self.outputs @ states[1:].swapaxes(2, 3)
        return _softmax((logits[:, 0] + logits[::-1, 1] + self.bias).swapaxes(0, 1))

    def label_positions(self, segments: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, segment), with 0 at padded positions."""
        return self._label(self._run(_to_bidirectional_indices(segments))) * (
            segments.T != PAD
        )

    def label_texts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the class probabilities of each non-empty text, averaged over all positions."""
        segments, row_offsets = _split_into_segments(texts)
        segment_sums = [
            self.label_positions(segments[start : start + _SEGMENT_BATCH_SIZE])
            .sum(axis=1)
            .T
            for start in range(0, len(segments), _SEGMENT_BATCH_SIZE)
        ]
        totals = np.add.reduceat(
            np.concatenate(segment_sums), row_offsets, dtype=np.float64
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(
        self, segments: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
        symbols = _to_bidirectional_indices(segments)
        gate_cache = []
        valid_mask = segments.T != PAD
        states = self._run(symbols, gate_cache)
        d_logits = self._label(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        d_logits = d_logits.swapaxes(0, 1)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_logits.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
        d_hidden_proj = np.empty_like(d_gates)
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(symbols))):
            gates, candidate_proj = gate_cache[t]
            update, reset, candidate = gates
            d_state += d_states[t]
            d_gate = d_gates[t]
            d_gate[0] = d_state * (candidate - states[t])
            d_gate[2] = d_state * update * (1 - candidate * candidate)
            d_gate[1] = d_gate[2] * candidate_proj
            d_gate[:2] *= (gates[:2] > 0) & (gates[:2] < 1)
            d_hidden_proj[t] = d_gate
            d_hidden_proj[t, 2] *= reset
            d_state = d_state * (1 - update) + (d_hidden_proj[t] @ recurrent_t).sum(
                axis=0
            )

        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            d_inputs[gate, :, unit] = np.bincount(
                symbols.ravel(), d_gates[:, gate, ..., unit].ravel(), d_inputs.shape[1]
            )
        return (
            d_inputs,
            (states[:-1, None].swapaxes(3, 4) @ d_hidden_proj).sum(axis=0),
            (d_logits @ states[1:]).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )


def train(
    examples: Sequence[Sequence[bytes]],
    units: int = HIDDEN_UNITS,
    steps: int = 200,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ByteGru:
    """Fit a network with Adam on random segments of ``examples``, the non-empty texts per class."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(len(examples), units, rng)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]

    def sample_segment(texts: Sequence[bytes]) -> bytes:
        text = texts[rng.integers(len(texts))]
        start = rng.integers(max(len(text) - SEGMENT_BYTES, 0) + 1)
        return text[start : start + SEGMENT_BYTES]

    for step in range(1, steps + 1):
        labels = (step * batch_size + np.arange(batch_size)) % len(examples)
        segments, _ = _split_into_segments(
            [sample_segment(examples[label]) for label in labels]
        )
        gradients = network.gradients(segments, labels)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        step_size = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        for weights, gradient, (m, v) in zip(network.weights, gradients, moments):
            gradient /= max(grad_norm, 1)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weights -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
            )
    return network
