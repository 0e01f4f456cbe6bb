"""Streaming ingestion of dump files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from threadmill.functions import all_not_null
from threadmill.operators.ranking import last_per_key
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import discarding_intermediates, new_scratch_path
from threadmill.schemas import COMMENTS, USERS
from threadmill.sources.dumps import FRAMING, MALFORMED, RECORD, Dump
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.lines import number_lines
from threadmill.sources.tables import table_path
from threadmill.streaming.streams import (
    append_stream,
    observe_counts,
    deduplicate_stream,
    read_line_stream,
    read_appended,
    run,
)

_INGESTED_SCHEMA = f"{COMMENTS.ddl}, file_name string, line string, kind string"


def stream_ingest_comments_job(
    spark: SparkSession, dump: str, output: str, every: str | None = None
) -> Report:
    """Append comments from incoming dump files to a table and quarantine malformed lines.

    Records are deduplicated on all seven fields, so a changed version of an existing ID is kept. Malformed
    lines are never deduplicated. Valid and quarantined rows are partitions of the same sink, so each batch
    commits both atomically.
    """
    parsed_df = Dump(read_line_stream(spark, dump, COMMENTS), COMMENTS).parsed.filter(
        col("kind") != FRAMING
    )
    is_malformed = col("kind") == MALFORMED
    quarantine_cols = (
        when(is_malformed, col(name)).alias(name) for name in ("file_name", "line")
    )
    df = parsed_df.select(*COMMENTS.columns, *quarantine_cols, "kind")
    hash_input = when(is_malformed, expr("uuid()")).otherwise(to_json(struct("*")))
    df = df.withColumn("fingerprint", unhex(sha2(hash_input, 256)))
    deduped_df = deduplicate_stream(df, "fingerprint").drop("fingerprint")
    return append_stream(
        observe_counts(
            deduped_df, {"loaded": ~is_malformed, "quarantined": is_malformed}
        ),
        output,
        every,
        by=["kind"],
    )


def ingested_comments(spark: SparkSession, output: str) -> DataFrame:
    return (
        read_appended(spark, output, _INGESTED_SCHEMA)
        .filter(col("kind") == RECORD)
        .select(*COMMENTS.columns)
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return (
        read_appended(spark, output, _INGESTED_SCHEMA)
        .filter(col("kind") == MALFORMED)
        .select("file_name", "line")
    )


def stream_ingest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the entire comment dump and return the typed comments table."""
    output = new_scratch_path(spark, "ingested-comments")
    stream_ingest_comments_job(spark, table_path(tables_dir, "comment_dump"), output)
    return ingested_comments(spark, output)


def get_reputation_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "user_id bigint, reputation bigint, last_access_date timestamp_ntz, line_no bigint, file_path string"
    return KeyedTable(
        spark,
        f"{output}/table",
        schema,
        ["user_id"],
        precedence=["file_path", "line_no"],
    )


def _with_delivery_order(lines_df: DataFrame) -> DataFrame:
    """Add ordering columns: text input is ordered by file path and line number, table input by its ``line_no``."""
    if "line_no" in lines_df.columns:
        return lines_df.withColumn("file_path", lit(""))
    numbered_df = number_lines(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    return numbered_df.withColumn("line_no", col("line_in_file"))


def stream_reputation_upserts_job(
    spark: SparkSession, dump: str, output: str, every: str | None = None
) -> Report:
    """Upsert each user's current reputation from incoming user dump files.

    The latest record by delivery order (``file_path``, ``line_no``) is kept, even if records arrive out of order.
    """
    table = get_reputation_table(spark, output)
    totals: Counter[str] = Counter()

    def upsert_batch(lines_df: DataFrame, batch_id: int) -> None:
        counters = Counters()
        with discarding_intermediates(spark):
            users_df = Dump(
                _with_delivery_order(lines_df), USERS, counters
            ).records.filter(all_not_null("id", "reputation"))
            updates_df = users_df.selectExpr(
                "id as user_id",
                "reputation",
                "last_access_date",
                "line_no",
                "file_path",
            )
            if table.upsert(
                last_per_key(updates_df, table.keys, struct(*table.precedence)),
                batch_id,
            ):
                totals.update(counters.report())

    return run(
        spark,
        read_line_stream(spark, dump, USERS).writeStream.foreachBatch(upsert_batch),
        output,
        every,
    ) | dict(totals)


def stream_reputation_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the entire user dump and return each user's current reputation."""
    output = new_scratch_path(spark, "reputations")
    stream_reputation_upserts_job(spark, table_path(tables_dir, "user_dump"), output)
    return get_reputation_table(spark, output).read().drop("file_path")
