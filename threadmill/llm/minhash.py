"""MinHash signatures, LSH banding, and the signature filter and exact Jaccard check used to match pairs of texts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col, substring, xxhash64

from threadmill.llm.shingles import (
    MAX_WIDTH,
    RaggedArray,
    hash_text_words,
    shingle_set,
    shingle_sets,
)
from threadmill.llm.tasks import to_utf8_bytes

SKETCH_SCHEMA = "length long, size long, fingerprint string, signature binary"

# Signatures store only the low 16 bits of each minimum, as in b-bit MinHash (Li and König, 2010).
_SIGNATURE_DTYPE = np.dtype("<u2")

# Above this many candidates per member, counting a tile's shared shingles costs less than the exact checks it avoids.
_HIGH_DEGREE_THRESHOLD = 2


class MinHash:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The ``hashes`` minima are split into the longest bands for which a pair exactly at the threshold has a false
    negative probability of at most ``max_miss``. The full-signature filter is tuned to the same bound.
    More similar pairs are missed far less often, and pairs below the threshold never match.
    """

    def __init__(
        self,
        hashes: int = 260,
        max_miss: float = 1e-6,
        percent: int = 75,
        width: int = 5,
    ) -> None:
        if not (0 < percent < 100 and 0 < width <= MAX_WIDTH):
            raise ValueError(
                f"percent must lie between 0 and 100, and width between 1 and {MAX_WIDTH}"
            )
        self.percent, self.width = percent, width
        similarity = percent / 100
        valid_band_sizes = [
            rows
            for rows in range(1, hashes + 1)
            if (1 - similarity**rows) ** (hashes // rows) <= max_miss
        ]
        if not valid_band_sizes:
            raise ValueError(
                f"{hashes} hashes are too few to miss at most {max_miss} of the links"
            )
        self.rows = max(valid_band_sizes)
        self.bands = hashes // self.rows
        hashes = self.bands * self.rows
        binomial_pmf = (
            math.comb(hashes, n) * similarity**n * (1 - similarity) ** (hashes - n)
            for n in range(hashes)
        )
        self.least_agreement = sum(cdf <= max_miss for cdf in accumulate(binomial_pmf))
        multipliers, self._terms = np.random.default_rng(0).integers(
            2**32, size=(2, hashes), dtype=np.uint32
        )
        self._factors = multipliers | 1

    def sketch(self, text: bytes) -> tuple[int, str | None, bytes | None]:
        """Return the shingle set's size, 128-bit fingerprint and signature. The last two are None for an empty set."""
        _, *columns = self.sketches(pa.array([text]))
        return tuple(column[0].as_py() for column in columns)

    def sketches(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``SKETCH_SCHEMA`` columns: each text's word count followed by its :meth:`sketch`."""
        word_hashes = hash_text_words(to_utf8_bytes(texts))
        sets = shingle_sets(word_hashes, self.width)
        is_empty = sets.sizes == 0
        fingerprints = pa.array(
            list(map(xxhash.xxh3_128_hexdigest, sets.split())), pa.string(), is_empty
        )
        signatures = pa.array(
            [minima.tobytes() for minima in self._minima(sets)], pa.binary(), is_empty
        )
        return [
            pa.array(word_hashes.sizes),
            pa.array(sets.sizes),
            fingerprints,
            signatures,
        ]

    def _minima(self, sets: RaggedArray) -> np.ndarray:
        keys = (sets.values >> 32).astype(np.uint32)
        offsets = sets.firsts
        hashed = np.empty_like(keys)
        minima_by_hash = np.empty((len(self._factors), len(offsets)), np.uint32)
        for multiplier, increment, hash_minima in zip(
            self._factors, self._terms, minima_by_hash
        ):
            # Multiply-add hashing modulo 2 ** 32 is universal in its high bits, which determine the minimum.
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, offsets, out=hash_minima)
        minima = np.zeros((len(sets.sizes), len(minima_by_hash)), _SIGNATURE_DTYPE)
        minima[sets.sizes > 0] = minima_by_hash.T
        return minima

    def bucket(self, signature_col: str, band_col: str) -> Column:
        """Return the LSH bucket key of a signature for the given band."""
        band_bytes = self.rows * _SIGNATURE_DTYPE.itemsize
        return xxhash64(
            band_col,
            substring(signature_col, col(band_col) * band_bytes + 1, band_bytes),
        )

    def screen(self, tile: list[tuple]) -> Iterator[tuple]:
        """Compare the signatures in a tile and yield the members on either side of a candidate pair.

        A pair that collides in several bands is emitted only for the first. A tile with a null band skips this check.
        """
        (bucket, *_), (tile_id, *_), (band, *_), *columns, signatures = zip(*tile)
        ids, components, sizes, is_outside, is_probe, is_target = map(np.array, columns)
        minima = np.frombuffer(b"".join(signatures), _SIGNATURE_DTYPE).reshape(
            len(tile), -1
        )
        candidates: dict[int, list[int]] = {}
        for row in np.flatnonzero(is_probe):
            size_ok = 100 * np.minimum(sizes, sizes[row]) >= self.percent * np.maximum(
                sizes, sizes[row]
            )
            others = np.flatnonzero(
                is_target
                & size_ok
                & (components != components[row])
                & (~is_outside | (ids > ids[row]))
            )
            if not len(others):
                continue
            hash_matches = minima[others] == minima[row]
            is_similar = np.count_nonzero(hash_matches, axis=1) >= self.least_agreement
            band_matches = hash_matches[is_similar].reshape(-1, self.bands, self.rows)
            others = others[is_similar][
                ~band_matches[:, : band or 0].all(axis=2).any(axis=1)
            ]
            if len(others):
                candidates.update(
                    {other: [] for other in others.tolist() if other not in candidates}
                )
                candidates[row] = ids[others].tolist()
        return (
            (bucket, tile_id, ids[row], components[row], candidate_ids)
            for row, candidate_ids in candidates.items()
        )

    def confirm(self, tile: list[tuple]) -> Iterator[tuple[int, int]]:
        """Verify a tile's candidate pairs on their full shingle sets and yield a spanning forest of component edges."""
        sets_by_id, parents = defaultdict(list), {}

        def find_root(component: int) -> int:
            while component in parents:
                component = parents[component]
            return component

        _, _, member_ids, components, candidate_lists, texts = zip(*tile)
        shingles = [shingle_set(text, self.width) for text in texts]
        is_high_degree = sum(map(len, candidate_lists)) > _HIGH_DEGREE_THRESHOLD * len(
            tile
        )
        overlap_bounds = (
            _count_shared_shingles(shingles) if is_high_degree else map(len, shingles)
        )
        for member_id, *entry in zip(member_ids, components, shingles, overlap_bounds):
            sets_by_id[member_id].append(entry)
        for member_id, candidate_ids in zip(member_ids, candidate_lists):
            pairs = (
                (a, b)
                for other_id in candidate_ids
                for a in sets_by_id[member_id]
                for b in sets_by_id[other_id]
            )
            for (left_component, left, left_bound), (
                right_component,
                right,
                right_bound,
            ) in pairs:
                if self._suffices(min(left_bound, right_bound), len(left) + len(right)):
                    min_root, max_root = sorted(
                        (find_root(left_component), find_root(right_component))
                    )
                    if min_root != max_root and self.similar(left, right):
                        parents[max_root] = min_root
        return ((component, find_root(component)) for component in parents)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted, non-empty sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self._suffices(intersection_size, len(left) + len(right))

    def _suffices(self, intersection_size: int, total_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def _count_shared_shingles(sets: list[np.ndarray]) -> list[int]:
    """Count each set's shingles that also occur in another set. This is an upper bound on any pairwise overlap."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.add.reduceat(
        counts[inverse] > 1, np.cumsum([0, *map(len, sets[:-1])])
    ).tolist()
