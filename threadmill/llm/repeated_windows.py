"""Find all duplicate sliding windows of words without generating a row for every window in the corpus.

Each window is bucketed by its minimizer, the smallest hash of its half-window n-grams, so identical windows always
collide. Consecutive windows with the same minimizer are shuffled as one *segment*, giving about one row per 13 words.
Colliding segments are verified in two steps. Inside a duplicated passage the segments are identical, so a single
hash (the ``stretch`` column) verifies all their windows. At the passage's boundaries they differ, and the first
document containing each variant is re-read to compare its windows individually. Duplicates within a single text
are detected during the scan and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lit,
)

from threadmill.llm.corpus import KeySet, join_on_key_set
from threadmill.llm.shingles import (
    RaggedArray,
    hash_text_words,
    ngram_hashes,
    hash_words,
)
from threadmill.llm.tasks import (
    HASH_SLICE_BYTES,
    to_utf8_bytes,
    map_rows,
    map_text_arrays,
)
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]

SEGMENTS_SCHEMA = "minimum array<long>, stretch array<long>, start array<int>, windows array<int>, own array<array<int>>"
_WINDOWS_SCHEMA = "doc_id long, text_hash long, window array<long>, start array<int>"
_RANGES_TYPE = pa.list_(pa.list_(pa.int32()))

# 2 ** 64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_windows(
    texts_df: DataFrame, width: int, segment_arrays_df: DataFrame | None = None
) -> DataFrame:
    """Return the ``[start, stop)`` ranges of ``words`` covered by windows that duplicate an earlier window.

    Earlier means in a document with a lower id, or at a lower offset in the same text, even if the two windows
    overlap. ``texts_df`` has a non-null ``doc_id``, ``text_hash`` and ``text``. Ranges may overlap. The first document
    containing a duplicated window is listed with a null range. Windows are compared by their 64-bit hashes.

    Callers that already scan the texts can pass each text's precomputed :func:`compute_minimizer_segments` output
    as ``segment_arrays_df``.
    """

    def compute_segments(texts: pa.Array) -> list[pa.Array]:
        return compute_minimizer_segments(hash_text_words(to_utf8_bytes(texts)), width)

    if segment_arrays_df is None:
        segment_arrays_df = materialize(
            map_text_arrays(
                texts_df, compute_segments, SEGMENTS_SCHEMA, HASH_SLICE_BYTES
            )
        )
    segments_df = _explode_parallel_arrays(segment_arrays_df.drop("own"))
    has_variants = (F.min("stretch") < F.max("stretch")).alias("varied")
    shared_minimizers_df = _find_shared_keys(segments_df, "minimum", has_variants)
    collisions_df = materialize(
        salted_join(
            KeySet(shared_minimizers_df.select("minimum")).narrow(segments_df),
            shared_minimizers_df,
            "minimum",
        )
    )

    mismatched_df = collisions_df.filter("varied").select(
        *DOCUMENT_KEY, "stretch", "start", "windows"
    )
    variants_df = materialize(
        salted_join(
            mismatched_df,
            _find_shared_keys(mismatched_df, "stretch"),
            "stretch",
            "left",
        )
    )

    windows_df = _expand_segments_to_windows(
        texts_df, variants_df.filter("first is null or first = doc_id"), width
    )
    matched_windows_df = salted_join(
        windows_df, _find_shared_keys(windows_df, "window"), "window"
    ).withColumn("windows", lit(1))

    word_range_expr = f"if(first < doc_id, array(start, start + windows + {width - 1}), null) as words"
    return (
        collisions_df.filter("not varied")
        .selectExpr(*DOCUMENT_KEY, word_range_expr)
        .union(
            variants_df.filter("first is not null").selectExpr(
                *DOCUMENT_KEY, word_range_expr
            )
        )
        .union(matched_windows_df.selectExpr(*DOCUMENT_KEY, word_range_expr))
        .union(segment_arrays_df.select(*DOCUMENT_KEY, explode("own")))
    )


def _explode_parallel_arrays(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_KEY, inline(arrays_zip(*df.drop(*DOCUMENT_KEY).columns)))


def _find_shared_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its lowest ``doc_id`` as ``first``."""
    key_stats_df = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *extra_aggs
    )
    return materialize(key_stats_df.filter("first < last").drop("last"))


def _expand_segments_to_windows(
    texts_df: DataFrame, segments_df: DataFrame, width: int
) -> DataFrame:
    """Return one row per window in the given segments. Only texts that contain one of them are shuffled."""

    def hash_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, ranges in rows:
            starts = np.concatenate(
                [
                    np.arange(start, start + count, dtype=np.int32)
                    for start, count in ranges
                ]
            )
            word_start = min(ranges)[0]
            word_stop = max(map(sum, ranges)) + width - 1
            word_hashes = hash_words(
                text.lower().split(maxsplit=word_stop)[word_start:word_stop]
            )
            yield doc_id, text_hash, _window_hashes(
                _half_window_hashes(word_hashes, width), width
            )[starts - word_start], starts

    ranges_df = segments_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(array("start", "windows")).alias("ranges")
    )
    matched_texts_df = join_on_key_set(
        texts_df, segments_df, {"doc_id": texts_df["doc_id"]}, "semi"
    ).join(ranges_df, DOCUMENT_KEY)
    binary_texts_df = matched_texts_df.select(
        *DOCUMENT_KEY, col("text").cast("binary"), "ranges"
    )
    return _explode_parallel_arrays(
        materialize(map_rows(binary_texts_df, hash_windows, _WINDOWS_SCHEMA))
    )


def compute_minimizer_segments(word_hashes: RaggedArray, width: int) -> list[pa.Array]:
    """Group each text's consecutive windows with the same minimizer into segments.

    ``word_hashes`` holds the hashed words of each text. The returned arrays follow ``SEGMENTS_SCHEMA``: each segment's
    minimizer, sum of window hashes, start offset and window count, then the word ranges duplicated within each text.
    """
    window_starts, bounds = word_hashes.heads(
        np.maximum(word_hashes.sizes - width + 1, 0)
    )
    ngrams = _half_window_hashes(word_hashes.values, width)
    minimizers = _sliding_minimum(ngrams, _ngrams_per_window(width))[window_starts]
    hashes = _window_hashes(ngrams, width)[window_starts]
    segments = RaggedArray(minimizers, bounds).changes()
    segment_starts = segments.values
    columns = [
        (minimizers[segment_starts], np.int64),
        (np.add.reduceat(hashes, segment_starts), np.int64),
        (segment_starts - bounds[:-1].repeat(segments.sizes), np.int32),
        (np.diff(segment_starts, append=len(window_starts)), np.int32),
    ]
    within_text_ranges = pa.array(
        [
            _find_repeats_within_text(text_hashes, width)
            for text_hashes in RaggedArray(hashes, bounds).split()
        ],
        _RANGES_TYPE,
    )
    return [
        *(
            RaggedArray(values, segments.bounds).to_arrow(dtype)
            for values, dtype in columns
        ),
        within_text_ranges,
    ]


def _find_repeats_within_text(hashes: np.ndarray, width: int) -> list[list[int]]:
    """Return the word ranges covered by windows that duplicate an earlier window in the same text."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return []
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
            -1, 2
        )
        + [0, width - 1]
    ).tolist()


def _ngrams_per_window(width: int) -> int:
    return width - width // 2


def _half_window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash n-grams just over half a window long, so that a window's first and last n-grams cover it."""
    return ngram_hashes(word_hashes, width // 2 + 1)


def _window_hashes(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Hash each window from the hashes of its first and last n-grams.

    N-gram hashes are linear in their words, so the bits are mixed to keep different sets of windows from having
    the same hash sum.
    """
    last_ngrams = ngrams[_ngrams_per_window(width) - 1 :]
    combined = ngrams[: len(last_ngrams)] * _HASH_MULTIPLIER + last_ngrams
    return ((combined ^ combined >> 32) * _HASH_MULTIPLIER).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the covered width."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
