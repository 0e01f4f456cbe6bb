"""Deduplicate paragraphs across documents, keeping the first occurrence of each.

Each line is a paragraph. MinHash LSH finds candidate pairs among paragraphs of any length, and candidates are
verified by exact Jaccard similarity. All but the first paragraph of each connected component are duplicates.
Consecutive duplicates are removed only if they total enough words, so an edited multi-line passage is removed
while an isolated licence line is kept.

Paragraph matching misses passages that are pasted into the middle of a line or wrapped differently. To catch
those, sliding windows of words are deduplicated too; see :mod:`threadmill.llm.repeated_windows`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from threadmill.llm.clustering import cluster_texts
from threadmill.llm.corpus import (
    KeySet,
    select_id_and_text,
    filter_duplicate_key_candidates,
)
from threadmill.llm.minhash import MinHash
from threadmill.llm.repeated_windows import (
    DOCUMENT_KEY,
    SEGMENTS_SCHEMA,
    find_repeated_windows,
    compute_minimizer_segments,
)
from threadmill.llm.shingles import (
    MAX_WIDTH,
    RaggedArray,
    hash_text_words,
    shingle_sets,
    word_counts,
    word_offsets,
)
from threadmill.llm.tasks import (
    HASH_SLICE_BYTES,
    to_utf8_bytes,
    map_rows,
    map_text_arrays,
    slice_text_batches,
)
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import (
    materialize_and_clean_up,
    materialize,
    materialized,
)

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed_words long, n_removed_paragraphs long, "
    "spans array<struct<start: long, end: long>>, has_repeats boolean, n_paragraph_words long, n_window_words long"
)
_WHITESPACE_PATTERN = re.compile(rb"\s*")

# Upper bound on the probability that two similar paragraphs share no prefix-filter shingle.
_MAX_MISS_PROBABILITY = 1e-6


class _RemovalResult(NamedTuple):
    text: str | None
    n_words: int
    n_removed_words: int = 0
    n_removed_paragraphs: int = 0
    spans: Sequence[tuple[int, int]] = ()
    has_repeats: bool = False
    n_paragraph_words: int = 0
    n_window_words: int = 0


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    minhash: MinHash | None = None,
    paragraphs_only: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, removal counts and removed spans for each input row.

    A paragraph is a duplicate if it is transitively similar to an earlier one, ordered by id and then by line. A run
    of consecutive duplicates is removed if it has at least ``min_words`` words; blank lines do not end a run. The
    default Jaccard similarity threshold is 0.75 over 5-word shingles, and a pair exactly at that threshold is found
    with probability 0.9999. Unless ``paragraphs_only`` is set, any ``min_words`` consecutive words that also occur in
    a document with a lower id, or earlier in the same text, are removed in full too, regardless of line breaks.
    Words are split on ASCII whitespace and compared after lowercasing A-Z.

    ``n_removed_words`` is the sum of ``n_paragraph_words`` (removed as paragraphs) and ``n_window_words`` (removed
    only by window matching). ``has_repeats`` is also true for the document that retains the first occurrence of such
    a run or passage. ``n_words`` is the original word count, and ``spans`` lists the removed code point ranges.
    A null text stays null. Rows with a null id pass through unchanged and are not compared. Duplicate rows get the
    same result, and long texts are never truncated.
    """
    if not 2 <= min_words <= MAX_WIDTH:
        raise ValueError(f"min_words must lie between 2 and {MAX_WIDTH}")
    minhash = minhash or MinHash(hashes=108, max_miss=5e-5)
    texts_df = select_id_and_text(docs, xxhash64("text").alias("text_hash"))
    with_id_df = texts_df.filter("doc_id is not null")
    removals_df = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _cuts(
            _find_duplicates(with_id_df, minhash, min_words, paragraphs_only), min_words
        ),
    )

    def deduplicate_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (
            doc_id,
            text,
            matched_lines,
            duplicate_lines,
            word_ranges,
            shares_window,
        ) in rows:
            result = _remove_duplicate_spans(
                text, matched_lines, duplicate_lines, word_ranges, min_words
            )
            yield doc_id, *result._replace(
                has_repeats=bool(result.has_repeats or shares_window)
            )

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], HASH_SLICE_BYTES
        )
        counts = (word_counts(to_utf8_bytes(batch["text"])) for batch in batches)
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    flagged_df = KeySet(removals_df.select("doc_id")).mark_suspects(texts_df, "suspect")
    candidates_df = (
        flagged_df.filter("suspect")
        .join(removals_df, DOCUMENT_KEY, "left")
        .drop("text_hash", "suspect")
    )
    deduplicated_df = map_rows(
        candidates_df.withColumn("text", col("text").cast("binary")),
        deduplicate_rows,
        _RESULT_SCHEMA,
    )
    default_columns = (
        array() if value == () else lit(value)
        for value in _RemovalResult._field_defaults.values()
    )
    return deduplicated_df.union(
        flagged_df.filter("not suspect").select(
            "doc_id", "text", count_words("text"), *default_columns
        )
    )


def _find_duplicates(
    texts_df: DataFrame, minhash: MinHash, min_words: int, paragraphs_only: bool
) -> DataFrame:
    """Return one row for each duplicated ``line`` and each duplicated range of ``words``.

    The fingerprints are nearly as large as the texts, so every step that needs them runs first. Their storage is
    released before the paragraphs' MinHash signatures are computed.
    """
    spark = texts_df.sparkSession
    with materialized(
        _fingerprint_texts(texts_df, minhash, None if paragraphs_only else min_words)
    ) as fingerprints_df:
        segments_df = fingerprints_df.drop("shingle", "line")
        windows_df = (
            None
            if paragraphs_only
            else materialize_and_clean_up(
                spark, lambda: find_repeated_windows(texts_df, min_words, segments_df)
            )
        )
        paragraphs_df = materialize_and_clean_up(
            spark, lambda: _find_candidate_paragraphs(texts_df, fingerprints_df)
        )
    duplicate_lines_df = materialize_and_clean_up(
        spark, lambda: _find_duplicate_paragraphs(paragraphs_df, minhash)
    )
    duplicates_df = duplicate_lines_df.withColumn("words", lit(None).cast("array<int>"))
    return (
        duplicates_df
        if windows_df is None
        else duplicates_df.unionByName(windows_df, allowMissingColumns=True)
    )


def _cuts(duplicates_df: DataFrame, min_words: int) -> DataFrame:
    """Aggregate duplicates by document, keeping documents with a window match or at least ``min_words`` matched."""
    return (
        duplicates_df.groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set("line").alias("matched"),
            collect_set(when(col("is_later"), col("line"))).alias("later"),
            collect_set("words").alias("passages"),
            bool_or(col("line").isNull()).alias("shares_window"),
            F.sum("length").alias("matched_words"),
        )
        .filter(col("shares_window") | (col("matched_words") >= min_words))
        .drop("matched_words")
    )


def _fingerprint_texts(
    texts_df: DataFrame, minhash: MinHash, window_words: int | None
) -> DataFrame:
    """Compute each text's prefix-filter shingles by line and, if ``window_words`` is set, its minimizer segments.

    Words are hashed once and reused for both.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        lines_by_text = [text.split(b"\n") for text in to_utf8_bytes(texts)]
        text_bounds = np.cumsum([0, *map(len, lines_by_text)])
        paragraphs = hash_text_words(
            [line for text_lines in lines_by_text for line in text_lines]
        )
        prefix_columns = _prefix_filter_shingles(paragraphs, text_bounds, minhash)
        word_hashes = RaggedArray(paragraphs.values, paragraphs.bounds[text_bounds])
        return (
            prefix_columns + compute_minimizer_segments(word_hashes, window_words)
            if window_words
            else prefix_columns
        )

    schema = "shingle array<long>, line array<int>"
    return map_text_arrays(
        texts_df,
        compute_fingerprints,
        f"{schema}, {SEGMENTS_SCHEMA}" if window_words else schema,
        HASH_SLICE_BYTES,
    )


def _find_duplicate_paragraphs(paragraphs_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``line`` and ``length`` of each paragraph in a non-singleton component.

    ``is_later`` is true for all but the first paragraph of the component.
    """
    positions_df = paragraphs_df.select(
        "id", struct("doc_id", "line", "text_hash").alias("place")
    )
    clustered_df = materialize(
        cluster_texts(paragraphs_df, minhash)
        .join(positions_df, "id")
        .drop("id", "size")
    )
    bounds_df = clustered_df.groupBy("component").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    duplicates_df = salted_join(
        clustered_df, bounds_df.filter("first <> last").drop("last"), "component"
    )
    return duplicates_df.selectExpr("place.*", "length", "place <> first as is_later")


def _find_candidate_paragraphs(
    texts_df: DataFrame, fingerprints_df: DataFrame
) -> DataFrame:
    """Return ``line``, ``text`` and an ``id`` for paragraphs that share a prefix-filter shingle with another.

    Most paragraphs share none, so they need no MinHash signature or LSH band rows. The filter admits a few false
    positives, which are harmless, in exchange for not shuffling the texts.
    """
    shingles_df = fingerprints_df.select(
        "doc_id", inline(arrays_zip("shingle", "line"))
    )
    shared_shingles_df = filter_duplicate_key_candidates(shingles_df, "shingle")
    line_key = xxhash64("doc_id", "line").alias("address")
    lines_df = texts_df.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "text")
    ).select("*", line_key)
    candidates_df = (
        KeySet(shared_shingles_df.select(line_key)).narrow(lines_df).drop("address")
    )
    return candidates_df.withColumn("id", monotonically_increasing_id())


def _prefix_filter_shingles(
    paragraphs: RaggedArray, text_bounds: np.ndarray, minhash: MinHash
) -> list[pa.Array]:
    """Return each line's smallest shingle hashes for prefix filtering, and the line number of each hash.

    A similar line lacks at most ``100 - percent`` percent of the shingles, so a prefix one longer than that
    guarantees an overlap. The prefix is capped for long lines, since each of a pair's smallest shingles is in both
    lines with a probability of at least ``percent`` percent. Both arrays are grouped by text, and ``text_bounds``
    holds each text's offset into ``paragraphs``.
    """
    max_prefix_length = math.ceil(
        math.log(_MAX_MISS_PROBABILITY, 1 - minhash.percent / 100)
    )
    shingles = shingle_sets(paragraphs, minhash.width)
    prefix_lengths = np.minimum(
        shingles.sizes * (100 - minhash.percent) // 100 + 1,
        np.minimum(shingles.sizes, max_prefix_length),
    )
    indices, bounds = shingles.heads(prefix_lengths)
    line_numbers = np.arange(len(prefix_lengths)) - text_bounds[:-1].repeat(
        np.diff(text_bounds)
    )
    return [
        RaggedArray(shingles.values[indices], bounds[text_bounds]).to_arrow(np.int64),
        RaggedArray(line_numbers.repeat(prefix_lengths), bounds[text_bounds]).to_arrow(
            np.int32
        ),
    ]


def _remove_duplicate_spans(
    text: bytes | None,
    matched_lines: list[int] | None,
    duplicate_lines: list[int] | None,
    word_ranges: list[list[int]] | None,
    min_words: int,
) -> _RemovalResult:
    """Remove long runs of ``duplicate_lines`` and all ``word_ranges``, each with its trailing whitespace.

    ``has_repeats`` indicates whether ``matched_lines``, which include first occurrences, form a long run.
    """
    if not matched_lines and not word_ranges:
        return (
            _RemovalResult(None, 0)
            if text is None
            else _RemovalResult(_decode_utf8(text), len(text.split()))
        )
    word_starts, word_ends = word_offsets(text)
    newline_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    line_bounds = [
        0,
        *word_starts.searchsorted(newline_offsets).tolist(),
        len(word_starts),
    ]
    has_repeats = bool(_find_long_runs(line_bounds, matched_lines, min_words))
    runs = _find_long_runs(line_bounds, duplicate_lines, min_words)
    n_removed_paragraphs = sum(n_lines for *_, n_lines in runs)
    n_paragraph_words = sum(stop - start for start, stop, _ in runs)
    removed_ranges = _merge_ranges(
        [*((start, stop) for start, stop, _ in runs), *map(tuple, word_ranges)]
    )

    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, stop, _ in removed_ranges:
        byte_start = word_starts[start]
        byte_end = _WHITESPACE_PATTERN.match(text, word_ends[stop - 1]).end()
        if (
            start
            and b"\n" in text[word_ends[stop - 1] : byte_end]
            and b"\n" not in text[word_ends[start - 1] : byte_start]
        ):
            # When removing the tail of a line, drop the leading whitespace instead to preserve the line break.
            byte_start = word_ends[start - 1]
            byte_end = word_ends[stop - 1]
        kept_parts.append(_decode_utf8(text[byte_offset:byte_start]))
        span_start = char_offset + len(kept_parts[-1])
        byte_offset = byte_end
        char_offset = span_start + len(_decode_utf8(text[byte_start:byte_end]))
        spans.append((span_start, char_offset))
    remaining_text = "".join([*kept_parts, _decode_utf8(text[byte_offset:])])
    n_removed_words = sum(stop - start for start, stop, _ in removed_ranges)
    return _RemovalResult(
        remaining_text,
        len(word_starts),
        n_removed_words,
        n_removed_paragraphs,
        spans,
        has_repeats,
        n_paragraph_words,
        n_removed_words - n_paragraph_words,
    )


def _find_long_runs(
    line_bounds: list[int], line_numbers: list[int], min_words: int
) -> list[tuple[int, int, int]]:
    """Return the runs of the given lines with at least ``min_words`` words, using each line's word offset."""
    runs = _merge_ranges(
        [(line_bounds[line], line_bounds[line + 1]) for line in line_numbers]
    )
    return [
        (start, stop, n_lines)
        for start, stop, n_lines in runs
        if stop - start >= min_words
    ]


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Merge adjacent or overlapping ranges into sorted ``(start, stop, n_merged)`` tuples."""
    merged = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start, prev_stop, n_merged = merged.pop()
            merged.append((start, max(prev_stop, stop), n_merged + 1))
        else:
            merged.append((start, stop, 1))
    return merged


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
