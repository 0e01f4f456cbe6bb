"""Batch jobs that expose the operators as ``python -m threadmill.llm`` commands, reading and writing Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.collocations import mine_collocations
from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.language_id import fit_language_identifier, identify_languages
from threadmill.llm.language_model import fit_language_model, score_documents
from threadmill.llm.minhash import MinHash
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.packing import DEFAULT_CAPACITY, assemble_sequences, pack_documents
from threadmill.llm.personal_data import PII_KINDS, redact_personal_data
from threadmill.llm.quality import score_document_quality
from threadmill.llm.repeated_passages import remove_repeated_passages
from threadmill.llm.secret_scan import redact_secrets
from threadmill.llm.sharding import write_shards
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.whitening import Whitening, fit_whitening, whiten
from threadmill.plans import batch_job
from threadmill.runtime.counters import Report
from threadmill.runtime.files import exists
from threadmill.sources.sinks import write_table


@batch_job
def shard(spark: SparkSession, documents: str, output: str, shards: int) -> Report:
    """Write documents to balanced shards, keeping identical texts in the same shard."""
    docs = spark.read.parquet(documents)
    write_shards(docs, shards, output)
    return {"written": docs.count()}


@batch_job
def redact(spark: SparkSession, documents: str, output: str) -> Report:
    """Write documents with their secrets replaced by a placeholder."""
    return _write_output(redact_secrets(spark.read.parquet(documents)), output)


@batch_job
def languages(
    spark: SparkSession, documents: str, labelled: str, output: str, hidden: int = 8
) -> Report:
    """Train a language identifier on a table of text and lang, and write each document's predicted language."""
    identifier = fit_language_identifier(spark.read.parquet(labelled), hidden=hidden)
    return _write_output(
        identify_languages(spark.read.parquet(documents), identifier), output
    )


@batch_job
def deduplicate(
    spark: SparkSession, documents: str, output: str, percent: int = 75
) -> Report:
    """Write one document from each cluster of near-duplicates."""
    return _write_output(
        drop_near_duplicates(spark.read.parquet(documents), MinHash(percent=percent)),
        output,
    )


@batch_job
def quality(spark: SparkSession, documents: str, labels: str, output: str) -> Report:
    """Write each document's quality rule statistics, anomaly score and filter decision."""
    return _write_output(
        score_document_quality(
            spark.read.parquet(documents), spark.read.parquet(labels)
        ),
        output,
    )


@batch_job
def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 1,
) -> Report:
    """Pack documents into padded training sequences, using a vocabulary file from the tokenizers library."""
    segments = pack_documents(
        spark.read.parquet(documents), tokenizer, capacity, end_id
    )
    return _write_output(assemble_sequences(segments, capacity), output)


@batch_job
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> Report:
    """Write the documents that have no n-gram overlap with any benchmark item."""
    clean_docs = drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window_words
    )
    return _write_output(clean_docs, output)


@batch_job
def remove_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    min_words: int = 50,
    paragraphs_only: bool = False,
) -> Report:
    """Write texts after removing paragraphs and passages that already appear in earlier documents."""
    docs = spark.read.parquet(documents)
    return _write_output(
        remove_repeated_passages(docs, min_words, paragraphs_only=paragraphs_only),
        output,
    )


@batch_job
def score(spark: SparkSession, documents: str, training: str, output: str) -> Report:
    """Train a language model on the training table, and write each document's likelihood under it."""
    model = fit_language_model(spark.read.parquet(training))
    return _write_output(score_documents(spark.read.parquet(documents), model), output)


@batch_job
def tokens(spark: SparkSession, documents: str, model: str, output: str) -> Report:
    """Write each document's token count, computed with a SentencePiece model."""
    return _write_output(count_tokens(spark.read.parquet(documents), model), output)


@batch_job
def whiten_embeddings(
    spark: SparkSession,
    embeddings: str,
    output: str,
    components: int = 8,
    saved_model: str | None = None,
) -> Report:
    """Write each vec_id with its embedding whitened on the top principal components.

    If ``saved_model`` is set, the model is loaded from that path, or fitted and saved there if it does not exist.
    Vectors that are invalid or do not match the model's dimension are counted as dropped.
    """
    vectors = spark.read.parquet(embeddings)
    if saved_model is None:
        model = fit_whitening(vectors, components)
    elif exists(spark, saved_model):
        model = Whitening.load(spark, saved_model)
    else:
        model = fit_whitening(vectors, components).save(spark, saved_model)
    fit_metrics = dict(
        passes=model.components.passes,
        explained=model.explained.sum(),
        identity_error=model.identity_error,
    )
    report = _write_output(whiten(vectors, model, "vec_id"), output)
    return report | {"dropped": vectors.count() - report["written"]} | fit_metrics


@batch_job
def depersonalize(
    spark: SparkSession,
    documents: str,
    output: str,
    kinds: Sequence[str] = PII_KINDS,
    numbered: bool = False,
) -> Report:
    """Write documents with PII replaced by a placeholder for its kind, optionally numbered within each text."""
    return _write_output(
        redact_personal_data(spark.read.parquet(documents), kinds, numbered), output
    )


@batch_job
def collocations(
    spark: SparkSession,
    documents: str,
    output: str,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
) -> Report:
    """Write the top collocations for each language, ranked by association strength."""
    return _write_output(
        mine_collocations(spark.read.parquet(documents), top, min_count, max_words),
        output,
    )


def _write_output(df: DataFrame, output: str) -> Report:
    return {"written": write_table(df, output).count()}


COMMANDS = {
    job.__name__: job
    for job in (
        shard,
        redact,
        languages,
        deduplicate,
        quality,
        pack,
        decontaminate,
        remove_repeats,
        score,
        tokens,
        whiten_embeddings,
        depersonalize,
        collocations,
    )
}
