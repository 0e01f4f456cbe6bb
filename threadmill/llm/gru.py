"""A bidirectional GRU for byte-level classification (Cho et al., 2014).

Arrays have shape (position, feature, window), so each time step is a few operations on contiguous memory across
about a thousand windows. The gates use hard sigmoids, which cost a sixth as much as logistic sigmoids.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Right-pads short windows. Its input weights are zero, so it leaves a zero hidden state unchanged.
PADDING_ID = 256

WINDOW_BYTES = 256
_WINDOW_BATCH_SIZE = 1024


class ByteTagger(NamedTuple):
    """GRU weights. The first axis is the direction; gate rows are ordered update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteTagger:
        inputs = rng.normal(0, 0.1, (2, 3 * hidden_size, PADDING_ID + 1))
        inputs[:, :hidden_size] += 0.3
        inputs[:, hidden_size : 2 * hidden_size] += 0.5
        inputs[:, :, PADDING_ID] = 0
        recurrent = rng.normal(0, 0.1, (2, 3 * hidden_size, hidden_size))
        outputs = rng.normal(0, 0.3, (2, num_labels, hidden_size))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
            )
        )

    def sweep(
        self, direction: int, byte_ids: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state at each position, running forward (0) or backward (1).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        hidden_size = self.recurrent.shape[2]
        states = np.empty(
            (len(byte_ids), hidden_size, byte_ids.shape[1]), self.inputs.dtype
        )
        state = np.zeros_like(states[0])
        for position in range(len(byte_ids))[:: -1 if direction else 1]:
            input_proj = self.inputs[direction].take(
                byte_ids[position], axis=1, mode="clip"
            )
            hidden_proj = self.recurrent[direction] @ state
            gates = input_proj[: 2 * hidden_size]
            candidate = input_proj[2 * hidden_size :]
            gates += hidden_proj[: 2 * hidden_size]
            gates.clip(0, 1, out=gates)
            candidate += gates[hidden_size:] * hidden_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append(
                    (position, state, gates, candidate, hidden_proj[2 * hidden_size :])
                )
            state = np.add(
                state, gates[:hidden_size] * (candidate - state), out=states[position]
            )
        return states

    def label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Return label probabilities from the forward and backward hidden states of one or all positions."""
        logits = self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias
        exp_logits = np.exp(logits - logits.max(axis=-2, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-2, keepdims=True)

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's label probabilities averaged over its bytes, or zeros for an empty text.

        The hidden state is reset for each window, so one very long text parallelizes as well as many short ones.
        """
        windows = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        totals = np.zeros((len(texts), len(self.bias)))
        for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = windows[offset : offset + _WINDOW_BATCH_SIZE]
            byte_ids = encode_windows(
                [texts[row][start : start + WINDOW_BYTES] for row, start in batch]
            )
            steps = zip(
                self.sweep(0, byte_ids),
                self.sweep(1, byte_ids),
                (byte_ids != PADDING_ID).astype(np.float32),
            )
            sums = sum(
                self.label(forward, backward) * mask
                for forward, backward, mask in steps
            )
            np.add.at(totals, [row for row, _ in batch], sums.T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)

    def gradient(self, byte_ids: np.ndarray, labels: np.ndarray) -> ByteTagger:
        """Compute the gradient of the mean per-byte cross-entropy loss using backpropagation through time."""
        hidden_size = self.recurrent.shape[2]
        mask = byte_ids != PADDING_ID
        caches = [], []
        states = [
            self.sweep(direction, byte_ids, caches[direction]) for direction in (0, 1)
        ]
        d_logits = self.label(*states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask[:, None] / mask.sum()

        grads = ByteTagger(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction in (0, 1):
            grads.outputs[direction] = (
                d_logits @ states[direction].transpose(0, 2, 1)
            ).sum(axis=0)
            d_state_output = self.outputs[direction].T @ d_logits
            d_state_next = 0
            d_input_proj = np.empty((3 * hidden_size, *byte_ids.shape), d_logits.dtype)
            for position, prev_state, gates, candidate, hidden_proj in reversed(
                caches[direction]
            ):
                d_state = d_state_output[position] + d_state_next
                d_candidate = (
                    d_state * gates[:hidden_size] * (1 - candidate * candidate)
                )
                d_gates = np.concatenate(
                    [d_state * (candidate - prev_state), d_candidate * hidden_proj]
                )
                d_gates *= (gates > 0) & (gates < 1)
                d_input_proj[:, position] = np.concatenate([d_gates, d_candidate])
                d_hidden_proj = np.concatenate(
                    [d_gates, d_candidate * gates[hidden_size:]]
                )
                grads.recurrent[direction] += d_hidden_proj @ prev_state.T
                d_state_next = (
                    d_state * (1 - gates[:hidden_size])
                    + self.recurrent[direction].T @ d_hidden_proj
                )
            for row, values in enumerate(d_input_proj):
                grads.inputs[direction, row] = np.bincount(
                    byte_ids.ravel(), values.ravel(), PADDING_ID + 1
                )
        grads.inputs[:, :, PADDING_ID] = 0
        return grads


def encode_windows(windows: Sequence[bytes]) -> np.ndarray:
    """Encode windows as padded columns of byte values, lowercasing ASCII letters."""
    lengths = np.array([len(window) for window in windows])
    byte_ids = np.full((len(windows), lengths.max()), PADDING_ID, np.int16)
    byte_ids[np.arange(lengths.max()) < lengths[:, None]] = np.frombuffer(
        b"".join(windows).lower(), np.uint8
    )
    return np.ascontiguousarray(byte_ids.T, np.intp)


def train(
    windows: Sequence[bytes],
    labels: np.ndarray,
    num_labels: int,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    rate: float = 0.02,
) -> ByteTagger:
    """Train a tagger to predict a window's label at every byte, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.random(num_labels, hidden_size, rng)
    byte_ids = encode_windows(windows)
    exp_avgs = list(map(np.zeros_like, tagger))
    exp_avg_sqs = list(map(np.zeros_like, tagger))
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        grads = tagger.gradient(
            byte_ids.take(batch_indices, axis=1), labels[batch_indices]
        )
        norm = max(1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            tagger, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad / norm - exp_avg)
            exp_avg_sq += 0.01 * ((grad / norm) ** 2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return tagger
