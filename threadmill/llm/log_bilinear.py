"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two previous symbols are scaled by position and summed into a predicted vector. A symbol's
score is the dot product of its target embedding with that vector, plus a bias, plus the log of its unigram frequency.
"""

from __future__ import annotations

import math

import numpy as np

CONTEXT_SIZE = 2
NOISE_SAMPLES = 8

_BATCH_SIZE = 1024
_NOISE_GROUPS = 64
_TABLE_BLOCK_SIZE = 512
_LEARNING_RATE = 0.2


class LogBilinear:
    """A log-bilinear model with all weights in one flat array, so they are easy to update, serialize and average."""

    def __init__(self, frequencies: np.ndarray, weights: np.ndarray) -> None:
        self.frequencies = frequencies
        self.weights = weights

    @classmethod
    def random(cls, frequencies: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        num_weights = (2 * len(frequencies) + CONTEXT_SIZE) * dimensions + len(
            frequencies
        )
        model = cls(
            frequencies,
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32),
        )
        _, _, position_scales, biases = model.parts(model.weights)
        position_scales[:], biases[:] = 1 / CONTEXT_SIZE, 0
        return model

    def parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context embeddings, target embeddings, position scales and biases."""
        num_symbols = len(self.frequencies)
        vectors = params[:-num_symbols].reshape(2 * num_symbols + CONTEXT_SIZE, -1)
        return (
            vectors[:num_symbols],
            vectors[num_symbols:-CONTEXT_SIZE],
            vectors[-CONTEXT_SIZE:],
            params[-num_symbols:],
        )

    def gradient(self, ngrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE loss for distinguishing each n-gram's last symbol from noise samples.

        The n-grams are split into equal groups, one per row of ``noise``, so the noise scores are one batched matmul.
        """
        contexts, targets, position_scales, biases = self.parts(self.weights)
        context_vecs = contexts.take(ngrams[:CONTEXT_SIZE], axis=0)
        target_vecs = targets.take(ngrams[-1], axis=0)
        predicted = np.einsum("pnd,pd->nd", context_vecs, position_scales)
        # A score's frequency term cancels against the noise probability, leaving only the number of noise samples.
        logit_offsets = biases - float(np.log(noise.shape[1]))
        grad_data = (
            _sigmoid(
                np.einsum("nd,nd->n", predicted, target_vecs)
                + logit_offsets[ngrams[-1]]
            )
            - 1
        )
        grouped = predicted.reshape(len(noise), -1, targets.shape[1])
        noise_vecs = targets.take(noise, axis=0)
        grad_noise = _sigmoid(
            noise_vecs @ grouped.swapaxes(1, 2) + logit_offsets[noise][:, :, None]
        )
        grad_predicted = grad_data[:, None] * target_vecs + (
            grad_noise.swapaxes(1, 2) @ noise_vecs
        ).reshape(predicted.shape)

        # Unpickled weights carry their own copy of the dtype object, which makes ``add.at`` many times slower.
        grad = np.zeros(len(self.weights), self.weights.dtype.type)
        grad_contexts, grad_targets, grad_scales, grad_biases = self.parts(grad)
        for position in range(CONTEXT_SIZE):
            _scatter_add_rows(
                grad_contexts,
                ngrams[position],
                grad_predicted * position_scales[position],
            )
        grad_scales[:] = np.einsum("pnd,nd->pd", context_vecs, grad_predicted)
        _scatter_add_rows(grad_targets, ngrams[-1], grad_data[:, None] * predicted)
        _scatter_add_rows(grad_targets, noise.ravel(), grad_noise @ grouped)
        np.add.at(grad_biases, ngrams[-1], grad_data)
        np.add.at(grad_biases, noise.ravel(), grad_noise.sum(axis=2).ravel())
        return grad

    def learn(
        self, ngrams: np.ndarray, grad_squares: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass over the shuffled n-grams, accumulating squared gradients in ``grad_squares``."""
        ngrams = ngrams.take(rng.permutation(ngrams.shape[1]), axis=1)
        starts = range(0, ngrams.shape[1], _BATCH_SIZE)
        noise_batches = rng.choice(
            len(self.frequencies),
            (len(starts), _NOISE_GROUPS, NOISE_SAMPLES),
            p=self.frequencies,
        )
        for start, noise in zip(starts, noise_batches):
            batch = ngrams[:, start : start + _BATCH_SIZE].astype(np.intp)
            grad = self.gradient(
                batch, noise[: math.gcd(batch.shape[1], _NOISE_GROUPS)]
            )
            grad_squares += grad * grad
            self.weights -= _LEARNING_RATE * grad / np.sqrt(grad_squares)

    def log_normalizers(self) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for every context.

        The exponentiated scores factorize by position, so the sums for all context pairs are a matrix product.
        """
        contexts, targets, position_scales, biases = self.parts(
            self.weights.astype(np.float64)
        )
        half_priors = (biases + np.log(self.frequencies)) / CONTEXT_SIZE

        def compute_factors(
            block: slice, position: int
        ) -> tuple[np.ndarray, np.ndarray]:
            scores = (contexts[block] * position_scales[position]) @ targets.T
            scores += half_priors
            max_scores = scores.max(axis=1, keepdims=True)
            scores -= max_scores
            return np.exp(scores, out=scores), max_scores

        table = np.empty((len(contexts), len(contexts)), self.weights.dtype)
        blocks = [
            slice(start, start + _TABLE_BLOCK_SIZE)
            for start in range(0, len(contexts), _TABLE_BLOCK_SIZE)
        ]
        for rows in blocks:
            row_factors, row_max = compute_factors(rows, 0)
            for columns in blocks:
                column_factors, column_max = compute_factors(columns, 1)
                table[rows, columns] = (
                    np.log(row_factors @ column_factors.T) + row_max + column_max.T
                )
        return table

    def log_probabilities(
        self, ngrams: np.ndarray, log_normalizers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of the normalized probability of each n-gram's last symbol."""
        contexts, targets, position_scales, biases = self.parts(self.weights)
        log_probs = (biases + np.log(self.frequencies))[ngrams[-1]] - log_normalizers[
            ngrams[0], ngrams[1]
        ]
        for start in range(0, len(log_probs), 4 * _BATCH_SIZE):
            batch = slice(start, start + 4 * _BATCH_SIZE)
            predicted = np.einsum(
                "pnd,pd->nd",
                contexts.take(ngrams[:CONTEXT_SIZE, batch], axis=0),
                position_scales,
            )
            log_probs[batch] += np.einsum(
                "nd,nd->n", predicted, targets.take(ngrams[-1, batch], axis=0)
            )
        return log_probs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices. ``np.add.at`` is only fast on flat arrays."""
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
