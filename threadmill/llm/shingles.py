"""64-bit hashes of words and word n-grams (shingles), for a single text or a batch of texts.

For paragraph-length texts, NumPy's per-call overhead outweighs the computation, so texts are batched into one array.
"""

from __future__ import annotations

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

MAX_WIDTH = 256

_POSITION_WEIGHTS = np.array(
    [xxhash.xxh3_64_intdigest(b"place", seed) | 1 for seed in range(MAX_WIDTH)],
    np.uint64,
)


class RaggedArray(NamedTuple):
    """Variable-length lists stored in one flat array. List ``n`` is ``values[bounds[n] : bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """Start offsets of the non-empty lists."""
        return self.bounds[:-1][self.sizes > 0]

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the indices into ``values`` of the first ``sizes[n]`` elements of each list ``n``."""
        bounds = np.concatenate([[0], sizes.cumsum()])
        return RaggedArray(
            np.arange(bounds[-1]) + (self.bounds - bounds)[:-1].repeat(sizes), bounds
        )

    def changes(self) -> RaggedArray:
        """Return, for each list, the indices into ``values`` where a run of equal values starts."""
        is_run_start = np.ones(len(self.values), bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_run_start[1:])
        is_run_start[self.firsts] = True
        indices = np.flatnonzero(is_run_start)
        return RaggedArray(indices, indices.searchsorted(self.bounds))

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def to_arrow(self, dtype: type) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values.astype(dtype)
        )


def word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of words delimited by ASCII whitespace, as a two-row array."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T


def word_counts(texts: list[bytes]) -> np.ndarray:
    starts, _ = word_offsets(b" ".join(texts))
    return np.diff(_cumulative_word_counts(texts, starts))


def hash_text_words(texts: list[bytes]) -> RaggedArray:
    """Return the word hashes of each text after ASCII lowercasing. Each distinct word is hashed only once."""
    joined = b" ".join(texts).lower()
    starts, ends = word_offsets(joined)
    offsets = np.concatenate([[0], (ends - starts).cumsum()], dtype=np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, b" \t\n\v\f\r")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    hashes = hash_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    return RaggedArray(
        hashes.take(words.indices.to_numpy()), _cumulative_word_counts(texts, starts)
    )


def _cumulative_word_counts(texts: list[bytes], word_starts: np.ndarray) -> np.ndarray:
    """Return the word count before each text, then the total. ``word_starts`` indexes the space-joined texts."""
    return word_starts.searchsorted(
        np.cumsum([0, *map(len, texts)]) + np.arange(len(texts) + 1)
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per n-gram of ``width`` word hashes, in order, or an empty array if there are too few words."""
    return (
        np.correlate(hashes, _POSITION_WEIGHTS[:width])
        if 0 < width <= len(hashes)
        else hashes[:0]
    )


def distinct_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct shingles of word hashes. Fewer than ``width`` words form a single shingle."""
    shingles = np.sort(ngram_hashes(hashes, min(width, len(hashes))))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingles of a text after ASCII lowercasing."""
    return distinct_shingles(hash_words(text.lower().split()), width)


def shingle_sets(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return the :func:`distinct_shingles` of each list of word hashes."""
    sizes = word_hashes.sizes
    ngrams = np.concatenate(
        [ngram_hashes(word_hashes.values, width), np.zeros(width - 1, np.uint64)]
    )
    short_indices = word_hashes.heads(np.where(sizes < width, sizes, 0))
    weights = _POSITION_WEIGHTS[
        short_indices.values - word_hashes.bounds[:-1].repeat(short_indices.sizes)
    ]
    ngrams[short_indices.values[short_indices.firsts]] = np.add.reduceat(
        word_hashes.values[short_indices.values] * weights, short_indices.firsts
    )

    indices, bounds = word_hashes.heads(np.maximum(sizes - width + 1, sizes > 0))
    shingles = RaggedArray(ngrams[indices], bounds)
    for text_shingles in shingles.split():
        text_shingles.sort()
    indices, bounds = shingles.changes()
    return RaggedArray(shingles.values[indices], bounds)
