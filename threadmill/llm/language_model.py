"""Score documents with a neural language model trained on the corpus itself.

A token is either a word (ASCII-lowercased and split on ASCII whitespace) or the end-of-text marker. The most
frequent tokens get dedicated symbols; every other word is hashed into a class by its prefix. A log-bilinear
network predicts each symbol from the previous two. Within a class, a word's weight is its count plus one, with
one extra unit reserved for all unseen words, so probabilities sum to one over an open vocabulary.

Word counts stay in a DataFrame. Counts of the most frequent words are shipped to the tasks and the rest are
joined, so the join handles only a small fraction of the tokens and none of the hot keys.

For training, texts are split into chunks of symbols and hash-partitioned into *lanes* of roughly equal size. Each
lane trains one model replica in a single task. All replicas in a stage start from the same weights and are then
averaged. Stages grow in parallelism, so the early steps, which matter most, run sequentially, and a larger corpus
adds more stages. The result is independent of input partitioning and row order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    substring,
    xxhash64,
)

from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.log_bilinear import CONTEXT_SIZE, LogBilinear
from threadmill.llm.tasks import WORD_SLICE_BYTES, map_text_arrays, slice_text_batches
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import discarding_intermediates, materialize

# Cannot collide with a lowercased word. It is symbol 0, and also pads the context before the first word of a text.
END_TOKEN = b"END"

TOKENS_PER_REPLICA = 4_000_000

# Each training stage has this many times as many replicas as the previous one.
_STAGE_GROWTH_FACTOR = 4
_CHUNK_TOKENS = 2048
_SYMBOL_DTYPE = np.dtype("<u2")

# Longer words are stored as a prefix, a space and a 128-bit hash, which bounds the size of every word table.
_MAX_WORD_BYTES = 64
_CLASS_BYTES = 3
_READ_BYTES = 8 * 2**20


class Lexicon:
    """Frequent words with their counts and symbols, ordered by descending count after ``END_TOKEN``."""

    def __init__(
        self, counts: dict[bytes, int], own_symbols: int, classes: int
    ) -> None:
        words = [
            END_TOKEN,
            *sorted(
                counts.keys() - {END_TOKEN}, key=lambda word: (-counts[word], word)
            ),
        ]
        self.words = pa.array(words)
        self.own_words = words[:own_symbols]
        self.classes = classes
        self.counts = np.array([counts.get(word, 0) for word in words])
        self.symbols = np.array(
            [*range(len(self.own_words)), *map(self.class_of, words[own_symbols:])],
            np.int32,
        )

    def class_of(self, word: bytes) -> int:
        return len(self.own_words) + zlib.crc32(word[:_CLASS_BYTES]) % self.classes

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize the texts and return the lexicon indices (-1 for rare words), the symbols and the rare words."""
        tokens = _tokens(texts)
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        rare_words = tokens.filter(word_ids < 0)
        symbols = self.symbols[word_ids]
        prefixes = pc.binary_slice(rare_words, 0, _CLASS_BYTES).dictionary_encode()
        classes = np.fromiter(
            map(self.class_of, prefixes.dictionary.to_pylist()), np.int32
        )
        symbols[word_ids < 0] = classes[prefixes.indices.to_numpy()]
        return word_ids, symbols, rare_words


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds each training ``word`` and its ``count``; ``shares`` holds symbol weights."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    shares: np.ndarray
    network: LogBilinear


@dataclass
class _NormalizerCache:
    """Computes the normalizer table once per worker, as it is far larger than the network that is broadcast."""

    network: LogBilinear

    @cached_property
    def table(self) -> np.ndarray:
        return self.network.log_normalizers()


def fit_language_model(
    docs: DataFrame,
    own_symbols: int = 4096,
    classes: int = 256,
    dimensions: int = 16,
    epochs: int = 1,
    max_sent_words: int = 250_000,
    lane_tokens: int = TOKENS_PER_REPLICA,
    seed: int = 0,
) -> LanguageModel:
    """Count and train on every token of every row. Null texts are treated as empty, and duplicates are not removed.

    The ``own_symbols`` most frequent tokens get dedicated embeddings, with ties broken by byte order. The model is
    deterministic given the rows and the seed, regardless of partitioning. ``max_sent_words`` limits the additional
    counts that are shipped to the tasks instead of being joined, and does not affect scores. A scoring worker needs
    four bytes for each pair of the ``own_symbols + classes`` symbols: 76 MB by default.
    """
    if (
        min(own_symbols, classes) < 1
        or own_symbols + classes > np.iinfo(_SYMBOL_DTYPE).max
    ):
        raise ValueError(
            "there must be an own symbol and a class, and at most 65,535 of both together"
        )
    texts = select_id_and_text(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    bit_length = length(F.bin("count")).alias("bits")
    histogram = (
        counts.groupBy(bit_length)
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    total_tokens = sum(row.tokens for row in histogram)
    vocab_size = sum(row.words for row in histogram)

    def count_words(min_bits: int) -> int:
        return sum(row.words for row in histogram if row.bits >= min_bits)

    candidates = counts.filter(
        bit_length.isin(
            [row.bits for row in histogram if count_words(row.bits + 1) < own_symbols]
        )
    )
    is_frequent = bit_length.isin(
        [row.bits for row in histogram if count_words(row.bits) <= max_sent_words]
    )
    top_words = candidates.orderBy(desc("count"), "word").limit(own_symbols)
    collected = (
        top_words.union(counts.filter(is_frequent | (col("word") == lit(END_TOKEN))))
        .toArrow()
        .to_pydict()
    )
    lexicon = Lexicon(
        dict(zip(collected["word"], collected["count"])), own_symbols, classes
    )

    symbol_weights = _compute_symbol_weights(counts, lexicon)
    network = LogBilinear.random(
        symbol_weights / symbol_weights.sum(), dimensions, seed
    )
    grad_squares = np.ones_like(network.weights)
    num_lanes = math.ceil(total_tokens / lane_tokens)
    with discarding_intermediates(docs.sparkSession):
        chunks = materialize(
            _chunk_texts(texts, lexicon, seed).withColumn(
                "lane", pmod("lot", lit(num_lanes))
            )
        )
        for stage_id, stage in enumerate(_plan_training_stages(num_lanes) * epochs):
            network, grad_squares = _train_stage(
                chunks, stage, network, grad_squares, (seed, stage_id), 2 * lane_tokens
            )
    return LanguageModel(
        counts, total_tokens, vocab_size, lexicon, symbol_weights, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, *extra_columns: Column
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the ``extra_columns`` and metrics for the full text.

    ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the
    size of the training corpus. ``score`` is the model's log10 probability of the text. ``base_score`` is the same
    for a unigram baseline with add-one smoothing. A null or empty text consists of just the end token.
    """
    lexicon, network = model.lexicon, model.network
    normalizers = docs.sparkSession.sparkContext.broadcast(_NormalizerCache(network))
    log_weights = np.log10(model.shares)

    def score_batch(texts: pa.Array) -> list:
        word_ids, symbols, rare_words = lexicon.read(texts)
        ngrams = _build_ngrams(symbols)
        counts = np.where(word_ids < 0, 0, lexicon.counts[word_ids])
        log_ratios = (
            network.log_probabilities(ngrams, normalizers.value.table) / math.log(10)
            - log_weights[ngrams[-1]]
        )
        doc_starts = np.flatnonzero(np.roll(word_ids, 1) == 0)
        token_metrics = (
            np.ones_like(counts),
            counts > 0,
            np.log10(counts + 1),
            log_ratios,
            word_ids < 0,
        )
        *sums, rare_counts = (
            np.add.reduceat(values, doc_starts) for values in token_metrics
        )
        return [
            *sums,
            pa.ListArray.from_arrays(np.cumsum([0, *rare_counts]), rare_words),
        ]

    schema = "n_tokens long, _known long, _log_counts double, _log_per_share double, _rare array<binary>"
    input_df = select_id_and_text(docs, *extra_columns)
    scored = map_text_arrays(input_df, score_batch, schema, _READ_BYTES)
    partial_scores = materialize(
        scored.withColumn("_row", monotonically_increasing_id())
    )
    rare_sums = (
        salted_join(
            partial_scores.select("_row", explode("_rare").alias("word")),
            model.counts,
            "word",
        )
        .groupBy("_row")
        .agg(
            F.count("*").alias("_rare_known"),
            F.sum(log10(col("count") + 1)).alias("_rare_log_counts"),
        )
    )
    log_counts = col("_log_counts") + coalesce("_rare_log_counts", lit(0.0))
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return partial_scores.join(rare_sums, "_row", "left").select(
        *input_df.drop("text").columns,
        "n_tokens",
        (col("_known") + coalesce("_rare_known", lit(0))).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("_log_per_share")).alias("score"),
    )


def _tokens(texts: pa.Array) -> pa.Array:
    """Tokenize all texts into one flat array, with ``END_TOKEN`` after each text."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), END_TOKEN.decode(), " "
    )
    tokens = (
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        .flatten()
        .cast(pa.binary())
    )
    is_long = pc.greater(pc.binary_length(tokens), _MAX_WORD_BYTES)
    digests = [
        word[:_CLASS_BYTES] + b" " + xxhash.xxh3_128_digest(word)
        for word in tokens.filter(is_long).tolist()
    ]
    return (
        pc.replace_with_mask(tokens, is_long, pa.array(digests)) if digests else tokens
    )


def _build_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return one trigram per column. The context at the start of a text is padded with end tokens."""
    previous = np.roll(symbols, 1)
    return np.stack([np.where(previous, np.roll(symbols, 2), 0), previous, symbols])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, WORD_SLICE_BYTES):
        yield pa.record_batch(
            _tokens(batch["text"]).value_counts().flatten(), ["word", "count"]
        )


def _compute_symbol_weights(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol. Each class gets one extra unit for unseen words."""
    class_offset = len(lexicon.own_words)
    weights = np.concatenate(
        [lexicon.counts[:class_offset] + 1.0, np.ones(lexicon.classes)]
    )
    word_class = crc32(substring("word", 1, _CLASS_BYTES)) % lexicon.classes
    for class_id, total in (
        counts.groupBy(word_class).agg(F.sum(col("count") + 1)).collect()
    ):
        weights[class_offset + class_id] += total
    for word, count in zip(lexicon.own_words, lexicon.counts):
        if count:
            weights[lexicon.class_of(word)] -= count + 1
    return weights


def _chunk_texts(texts: DataFrame, lexicon: Lexicon, seed: int) -> DataFrame:
    """Split each text into chunks of ``symbols``, each prefixed with its context and keyed by a hash in ``lot``."""

    def chunk_batch(batch: pa.Array) -> list[pa.Array]:
        symbols = lexicon.read(batch)[1].astype(_SYMBOL_DTYPE)
        step = _CHUNK_TOKENS * _SYMBOL_DTYPE.itemsize
        context = bytes(CONTEXT_SIZE * _SYMBOL_DTYPE.itemsize)
        padded = (
            context + text.tobytes()
            for text in np.split(symbols, np.flatnonzero(symbols == 0)[:-1] + 1)
        )
        with_offsets = (
            (text, range(0, len(text) - len(context), step)) for text in padded
        )
        return [
            pa.array(
                [
                    [text[i : i + len(context) + step] for i in offsets]
                    for text, offsets in with_offsets
                ]
            )
        ]

    chunk_arrays = map_text_arrays(
        texts, chunk_batch, "chunks array<binary>", _READ_BYTES
    )
    chunks = chunk_arrays.select(
        "doc_id", posexplode("chunks").alias("place", "symbols")
    )
    return chunks.select(xxhash64(lit(seed), *chunks.columns).alias("lot"), "symbols")


def _plan_training_stages(num_lanes: int) -> list[range]:
    bounds = [0]
    while bounds[-1] < num_lanes:
        bounds.append(min(_STAGE_GROWTH_FACTOR * bounds[-1] + 1, num_lanes))
    return [range(*pair) for pair in pairwise(bounds)]


def _iter_ngram_batches(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams of a lane's chunks. Only a lane skewed by many duplicate rows needs more than one batch."""

    def to_ngrams(chunks: list[bytes]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, chunks[:-1])]) // _SYMBOL_DTYPE.itemsize
        return np.delete(
            _build_ngrams(np.frombuffer(b"".join(chunks), _SYMBOL_DTYPE)),
            starts[:, None] + range(CONTEXT_SIZE),
            axis=1,
        )

    buffer, buffer_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in batch["symbols"].to_pylist()):
        buffer.append(chunk)
        if (
            buffer_bytes := buffer_bytes + len(chunk)
        ) >= max_tokens * _SYMBOL_DTYPE.itemsize:
            yield to_ngrams(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_ngrams(buffer)


def _train_stage(
    chunks: DataFrame,
    lanes: range,
    network: LogBilinear,
    grad_squares: np.ndarray,
    seed: tuple[int, int],
    max_tokens: int,
) -> tuple[LogBilinear, np.ndarray]:
    """Train one replica per lane from the same initial state, then average the states weighted by token count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = LogBilinear(network.frequencies, network.weights.copy())
        replica_squares = grad_squares.copy()
        num_tokens = 0
        for ngrams in _iter_ngram_batches(batches, max_tokens):
            replica.learn(
                ngrams,
                replica_squares,
                np.random.default_rng(
                    [*seed, num_tokens, zlib.crc32(ngrams[-1].tobytes())]
                ),
            )
            num_tokens += ngrams.shape[1]
        if num_tokens:
            state = np.concatenate([replica.weights, replica_squares]).astype(
                np.float64
            )
            yield pa.record_batch({"tokens": [num_tokens], "state": [state]})

    partitioned = chunks.filter(
        col("lane").between(lanes[0], lanes[-1])
    ).repartitionById(len(lanes), expr("int(lane)"))
    states = (
        partitioned.sortWithinPartitions("lot")
        .select("symbols")
        .mapInArrow(train_replica, "tokens long, state array<double>")
    )
    state_values = states.select(
        "tokens", posexplode_outer("state").alias("place", "value")
    )
    mean_state = (
        state_values.groupBy("place")
        .agg(expr("sum(value * tokens) / sum(tokens) as value"))
        .toArrow()
    )
    if not len(mean_state):
        return network, grad_squares
    weights, mean_squares = np.split(
        mean_state.sort_by("place")["value"].to_numpy().astype(np.float32), 2
    )
    return LogBilinear(network.frequencies, weights), mean_squares
