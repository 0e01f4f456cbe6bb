"""Compute exact counts of frequent phrases without counting every phrase, using Toivonen's algorithm (1996).

Mining a sample at a lowered threshold yields *candidate* phrases. Their *negative border* is the set of non-candidates
whose subphrases are all candidates. A full pass counts both sets. If no border phrase is frequent, no phrase beyond
the border can be. Otherwise these *misses* become candidates too, and another pass counts the expanded border.

The border includes every pair of candidate words, so it is never materialized: tasks test the subphrases of each
occurrence against size-bounded Bloom filters of the candidates. A false positive only causes one extra phrase to be
counted, across all its occurrences, so even a saturated filter adds shuffle volume but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    left,
    lit,
    pmod,
    regexp_count,
    substring_index,
    xxhash64,
)

from threadmill.llm.tasks import WORD_SLICE_BYTES, to_utf8_bytes, slice_text_batches
from threadmill.runtime.workspace import materialize

UNDETERMINED_LANG = "und"
MAX_FILTER_BYTES = 64 * 2**20

# The sample's threshold is min_count scaled by the sample fraction, then lowered by this factor.
_SAMPLE_THRESHOLD_FACTOR = 0.8
_SAMPLE_BUCKETS = 2**20
_SLICE_BYTES = 4 * 2**20
_OUTPUT_BATCH_ROWS = 2**15

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITERS_TO_PERIODS = bytes.maketrans(
    _SEGMENT_DELIMITERS, b"." * len(_SEGMENT_DELIMITERS)
)

_KEYS_PER_BLOCK = 4
_PROBE_BATCH_SIZE = 2**14

# 2 ** 64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FrequentPhrases:
    """Result of frequent-phrase mining.

    ``counts`` has ``lang``, ``phrase``, ``words`` (phrase length) and ``count``. The empty phrase holds a language's
    total word count. ``passes`` is the number of full passes over the corpus.
    """

    counts: DataFrame
    passes: int


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sample_fraction: float = 0.25,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> FrequentPhrases:
    """Count every phrase of up to ``max_words`` words that occurs at least ``min_count`` times within a ``lang``.

    A-Z are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and
    tabs. Phrases never cross segments, and their occurrences may overlap. A null language becomes ``und``, a null text
    is treated as empty, texts are never truncated, and duplicate rows are counted each time. ``sample_fraction`` and
    ``max_filter_bytes`` affect performance, not the result.
    """
    if min_count < 1 or max_words < 2 or not 0 <= sample_fraction <= 1:
        raise ValueError(
            "min_count must be at least 1, max_words at least 2, and the fraction between 0 and 1"
        )
    columns = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).alias(
        "lang"
    ), col("text").cast("string")
    in_sample = (
        pmod(xxhash64("doc_id"), lit(_SAMPLE_BUCKETS))
        < sample_fraction * _SAMPLE_BUCKETS
    )
    sample_threshold = max(
        int(_SAMPLE_THRESHOLD_FACTOR * sample_fraction * min_count), 1
    )
    candidates = _count(
        docs.filter(in_sample).select(*columns),
        partial(_select_all_phrases, max_words - 1),
        sample_threshold,
    )

    filters = [_build_bloom_filter(candidates, max_filter_bytes)]
    pass_counts = []
    while True:
        pass_counts.append(
            _count(
                docs.select(*columns),
                partial(_select_new_candidates, tuple(filters), max_words),
                min_count,
            )
        )
        # Maximum-length phrases are never extended, so misses among them do not expand the border.
        extensible = pass_counts[-1].filter(col("words").between(1, max_words - 1))
        misses = materialize(extensible.join(candidates, ["lang", "phrase"], "anti"))
        if misses.isEmpty():
            break
        filters.append(_build_bloom_filter(misses, max_filter_bytes))
    for bloom in filters:
        bloom.destroy()
    return FrequentPhrases(reduce(DataFrame.union, pass_counts), len(pass_counts))


class _EncodedTexts:
    """Concatenated texts of one language, encoded as ``codes`` into a ``vocabulary``. A period ends each segment."""

    def __init__(self, lang: bytes, texts: pa.Array) -> None:
        joined = (
            b".".join([b"", *to_utf8_bytes(texts), b""])
            .lower()
            .translate(_DELIMITERS_TO_PERIODS)
        )
        padded = pa.array(
            [joined.replace(b".", b" . ").strip()], pa.large_binary()
        ).view(pa.large_string())
        encoded = pc.ascii_split_whitespace(padded).flatten().dictionary_encode()
        self.lang = lang
        self.vocabulary = encoded.dictionary.cast(pa.binary())
        self.codes = encoded.indices.to_numpy()
        self.is_word = self.codes != self.codes[0]

    @classmethod
    def of_batches(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedTexts]:
        for batch in slice_text_batches(batches, WORD_SLICE_BYTES):
            langs = batch["lang"].dictionary_encode()
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            lang_order = np.argsort(langs.indices.to_numpy())
            lang_ends = np.cumsum(np.bincount(langs.indices))
            for lang, rows in zip(
                to_utf8_bytes(langs.dictionary), np.split(lang_order, lang_ends)
            ):
                for chunk in np.split(
                    rows,
                    np.flatnonzero(np.diff(sizes[rows].cumsum() // _SLICE_BYTES)) + 1,
                ):
                    yield cls(lang, batch["text"].take(chunk))

    def hashes(self, longest: int) -> Iterator[np.ndarray]:
        """For each n from 1 to ``longest``, yield a hash of the language and the n-gram starting at each position."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        token_hashes = np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary)).take(
            self.codes
        )
        ngram_hashes = np.full(
            len(token_hashes), xxhash.xxh3_64_intdigest(self.lang), np.uint64
        )
        for offset in range(longest):
            ngram_hashes = ngram_hashes * _HASH_MULTIPLIER
            ngram_hashes[: len(token_hashes[offset:])] += token_hashes[offset:]
            ngram_hashes ^= ngram_hashes >> 29
            yield ngram_hashes

    def count(self, length: int, mask: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count the ``length``-word phrases that start where ``mask`` is true. The empty phrase starts at every word.

        ``key`` joins the language and phrase with a newline, as one column is cheaper to shuffle than two.
        """
        in_segment = reduce(
            np.logical_and,
            (np.roll(self.is_word, -offset) for offset in range(1, length)),
            self.is_word,
        )
        starts = np.flatnonzero(mask & in_segment)
        if not length:
            yield pa.record_batch({"key": [self.lang + b"\n"], "count": [len(starts)]})
            return
        ngrams = pa.table(
            {
                f"word{offset}": self.codes[offset:].take(starts)
                for offset in range(length)
            }
        )
        totals = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        for batch in totals.to_batches(_OUTPUT_BATCH_ROWS):
            phrases = pc.binary_join_element_wise(
                *map(self.vocabulary.take, batch.columns[:length]), b" "
            )
            yield pa.record_batch(
                [pc.binary_join_element_wise(self.lang, phrases, b"\n"), batch[-1]],
                ["key", "count"],
            )


PhraseSelection = Iterator[tuple[int, np.ndarray]]


def _select_all_phrases(longest: int, words: _EncodedTexts) -> PhraseSelection:
    return ((length, words.is_word) for length in range(1, longest + 1))


def _select_new_candidates(
    filters: tuple[Broadcast, ...], longest: int, words: _EncodedTexts
) -> PhraseSelection:
    """Yield, per length, a position mask of the phrases that the latest filter adds to the candidates or their border."""
    *earlier, latest = (bloom.value for bloom in filters)
    if not earlier:
        yield from ((length, words.is_word) for length in (0, 1))
    for length, hashes in enumerate(words.hashes(longest - 1), 2):
        in_earlier = reduce(
            np.logical_or,
            (_bloom_might_contain(blocks, hashes) for blocks in earlier),
            np.zeros(len(hashes), bool),
        )
        in_any = in_earlier | _bloom_might_contain(latest, hashes)
        yield length, in_any & np.roll(in_any, -1) & ~(
            in_earlier & np.roll(in_earlier, -1)
        )


def _count(
    texts: DataFrame,
    selector: Callable[[_EncodedTexts], PhraseSelection],
    min_count: int,
) -> DataFrame:
    """Count the selected phrases in one pass. Map-side aggregation shuffles at most one row per phrase per slice."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _EncodedTexts.of_batches(batches):
            for length, mask in selector(words):
                yield from words.count(length, mask)

    totals = (
        texts.mapInArrow(count_slices, "key binary, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    frequent = totals.filter(col("count") >= min_count).withColumn(
        "key", col("key").cast("string")
    )
    phrase = substring_index("key", "\n", -1)
    lang = left("key", F.length("key") - F.length(phrase) - 1)
    words = regexp_count(phrase, lit("[^ ]+"))
    return materialize(
        frequent.select(
            lang.alias("lang"), phrase.alias("phrase"), words.alias("words"), "count"
        )
    )


def _build_bloom_filter(phrases: DataFrame, max_bytes: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each phrase sets three bits of one 64-bit block.

    Only the blocks are collected to the driver.
    """
    num_blocks = max(min(phrases.count() // _KEYS_PER_BLOCK, max_bytes // 8), 1)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in _EncodedTexts.of_batches(batches):
            boundaries = np.flatnonzero(~words.is_word)
            starts = boundaries[:-1] + 1
            lengths = np.diff(boundaries) - 1
            for length, ngram_hashes in enumerate(words.hashes(lengths.max()), 1):
                hashes = ngram_hashes[starts[lengths == length]]
                yield pa.record_batch(
                    {
                        "cell": _bloom_block_indices(hashes, num_blocks),
                        "bits": _bloom_bit_masks(hashes).view(np.int64),
                    }
                )

    bit_masks = phrases.selectExpr("lang", "phrase as text").mapInArrow(
        compute_bit_masks, "cell long, bits long"
    )
    nonzero_blocks = (
        bit_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _bloom_block_indices(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_blocks) >> 32).view(np.int64)


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12))
    )


def _bloom_might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against the Bloom filter, probing in batches that fit in the CPU cache."""
    batches = np.split(hashes, range(_PROBE_BATCH_SIZE, len(hashes), _PROBE_BATCH_SIZE))
    return np.concatenate(
        [
            _bloom_bit_masks(batch)
            & ~blocks.take(_bloom_block_indices(batch, len(blocks)))
            == 0
            for batch in batches
        ]
    )
