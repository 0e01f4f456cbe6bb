"""Queries that run each operator on a full corpus with production settings and return a flat report.

``tables_dir`` is a directory containing ``documents.parquet`` and, for queries that need them, ``benchmark.parquet``,
``labels.parquet`` and ``embeddings.parquet``. Most large values are reduced to checksums so that runs are easy
to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from threadmill.functions import collection_literal
from threadmill.llm.collocations import mine_collocations
from threadmill.llm.corpus import in_fold, read_corpus_table
from threadmill.llm.decontamination import find_contamination
from threadmill.llm.language_id import fit_language_identifier, identify_languages
from threadmill.llm.language_model import fit_language_model, score_documents
from threadmill.llm.near_duplicates import group_near_duplicates
from threadmill.llm.packing import pack_documents
from threadmill.llm.personal_data import SHAPED_KINDS, find_personal_data
from threadmill.llm.quality import score_document_quality
from threadmill.llm.repeated_passages import remove_repeated_passages
from threadmill.llm.secret_scan import SECRET_PATTERNS, find_secrets
from threadmill.llm.sharding import assign_shards
from threadmill.llm.spans import summarize_spans
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.tokenizing import vocabulary_path
from threadmill.llm.whitening import fit_whitening, whiten
from threadmill.runtime.sizing import repartition_small_input

NUM_SHARDS = 16
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Embeddings are quantized to integers so that their sums are exact and results are reproducible across runs.
GRID_STEPS, GRID_ORIGIN = 1024, 100_000


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 size-balanced shards, co-locating identical texts."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    return assign_shards(
        _read_documents(spark, tables_dir), NUM_SHARDS, checksum
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret pattern match counts by kind, their digest, and all spans as ``kind:start:end``."""
    return summarize_spans(
        find_secrets(_read_documents(spark, tables_dir)), SECRET_PATTERNS
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    docs = _read_repartitioned_documents(spark, tables_dir)
    held_out = in_fold(0, 5)
    return identify_languages(
        docs,
        fit_language_identifier(docs.filter(~held_out)),
        held_out.alias("held_out"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(_read_repartitioned_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's rule statistics, its anomaly score, and whether it passes the quality filter."""
    scored_df = score_document_quality(
        _read_repartitioned_documents(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score", "threshold"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    pieces_df = pack_documents(
        _read_documents(spark, tables_dir), vocabulary_path(PACKING_VOCABULARY)
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and the number of items matched."""
    return find_contamination(
        _read_repartitioned_documents(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text after paragraph and passage deduplication, with counts of what was removed."""
    return remove_repeated_passages(
        _read_repartitioned_documents(spark, tables_dir)
    ).drop("spans")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability. One seventh of the documents are ``held_out`` from training."""
    held_out = in_fold(2, 7)
    model = fit_language_model(_read_documents(spark, tables_dir).filter(~held_out))
    return score_documents(
        _read_repartitioned_documents(spark, tables_dir),
        model,
        held_out.alias("held_out"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's tokens using the 32,000-piece vocabulary."""
    return count_tokens(
        _read_repartitioned_documents(spark, tables_dir),
        vocabulary_path(COUNTING_VOCABULARY),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid embedding's ``whitened`` value on the top eight principal components, numbered from 1.

    ``deviation`` is the exact squared distance from the mean, multiplied by n squared. It is null on 64-bit overflow,
    which occurs at a few million vectors; ``deviation_digits`` holds the value up to 38 digits. ``explained`` is the
    component's explained variance ratio, and ``identity_error`` comes from the fitted model. Vectors with an element
    that is null, non-finite or too large to quantize are dropped.
    """

    def quantize(value: Column) -> Column:
        # Spark's floor would convert NaN and infinities to integers. The range check maps them to null instead.
        scaled = GRID_STEPS * value.cast("double")
        return when(F.abs(scaled) < 2**62, floor(scaled) + GRID_ORIGIN)

    embeddings_df = read_corpus_table(spark, tables_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    model = fit_whitening(quantized_df)
    count = lit(model.count).cast("long")
    sums = collection_literal([int(total) for total in model.sums], "array<bigint>")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(count, value), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = whiten(quantized_df, model, "vec_id", "embedding").withColumn(
        "deviation", deviation
    )
    whitened_df = whitened_df.withColumn(
        "digits",
        coalesce("deviation", _wide_sum_of_squares(scaled_diffs)).cast("string"),
    )
    return whitened_df.select(
        "vec_id",
        "deviation",
        "digits",
        posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        get(
            collection_literal(model.explained.tolist(), "array<double>"), "place"
        ).alias("explained"),
        lit(model.identity_error).alias("identity_error"),
        col("digits").alias("deviation_digits"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII counts (email and IP addresses, card and phone numbers), digest and spans."""
    return summarize_spans(
        find_personal_data(_read_documents(spark, tables_dir)), SHAPED_KINDS
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the
    language's total word count.
    """
    count_exprs = "count as a", "left_count as l", "right_count as r", "lang_words as n"
    collocations_df = mine_collocations(
        _read_repartitioned_documents(spark, tables_dir)
    )
    return collocations_df.selectExpr(
        "lang", "bigint(rank) as rank", "phrase", *count_exprs, "score"
    )


def _wide_sum_of_squares(values: Column) -> Column:
    decimals = values.cast("array<decimal(19, 0)>")
    zero = lit(0).cast("decimal(38, 0)")
    return aggregate(decimals, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")


def _read_repartitioned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_input(_read_documents(spark, tables_dir), "doc_id")
