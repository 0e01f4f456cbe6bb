"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last preserve the input columns, whatever their names, and empty input produces empty output. No stage truncates
long texts. Each result is checkpointed as Parquet in the shared checkpoint directory and read back, so losing an
executor does not recompute earlier stages.

Run it from the command line with ``python corpus_pipeline.py build TABLES OUTPUT``.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from threadmill.cli import main
from threadmill.llm.corpus import read_corpus_table
from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.language_id import fit_language_identifier, filter_by_language_score
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.packing import pack_documents
from threadmill.llm.queries import PACKING_VOCABULARY
from threadmill.llm.secret_scan import redact_secrets
from threadmill.llm.tasks import SLICE_BYTES
from threadmill.llm.tokenizing import vocabulary_path
from threadmill.plans import batch_job
from threadmill.runtime.counters import Report
from threadmill.runtime.workspace import materialize_and_clean_up
from threadmill.sources.sinks import write_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents not mainly in one of those languages.

    Rows whose text is null or has no letters are dropped. Rows with a null ``lang`` and duplicate rows are classified
    by their text like any other. Raises ``ValueError`` if there are texts to classify but none of them is labelled,
    since every row would otherwise be dropped.
    """
    labelled_df = docs if "lang" in docs.columns else docs.withColumn("lang", lit(None))
    identifier = fit_language_identifier(labelled_df)
    if (
        not identifier.languages
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no document with a letter has a lang, so no language can be learned"
        )
    return filter_by_language_score(docs, identifier)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids and their checksum.

    A null or empty text yields only the end-of-text token, long texts are split into pieces, and duplicate rows are
    packed separately.
    """
    # Earlier stages have grown the executor heaps, which leaves little memory for the Python workers.
    pieces_df = pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), slice_bytes=SLICE_BYTES
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, deleting each stage's intermediate tables as it ends."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


@batch_job
def build(spark: SparkSession, tables: str, output: str) -> Report:
    """Clean and pack the documents in a directory of corpus tables, and write the sequence pieces."""
    return {"pieces": write_table(run(spark, tables), output).count()}


if __name__ == "__main__":
    sys.exit(main(commands={"build": build}))
