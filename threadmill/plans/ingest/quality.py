"""Data quality checks for incoming dumps and loaded tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, length, lit, when

from threadmill.functions import xml
from threadmill.operators.filters import first_failed_check
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import ANSWER, INTEGER, QUESTION, TIMESTAMP, USERS
from threadmill.sources.dumps import (
    DUMP_TABLES,
    FRAMING,
    MALFORMED,
    RECORD,
    Dump,
    classify_lines,
)
from threadmill.sources.lines import read_lines
from threadmill.sources.sinks import write_lines, write_tsv
from threadmill.sources.tables import (
    deduplicate_comments,
    read_table_repartitioned,
    read_table,
)

VALID = "valid"

# Validation rules for user lines, in evaluation order, keyed by the status assigned on failure.
USER_CHECKS = {
    "malformed": f"kind = '{RECORD}'",
    "no_id": "attributes['Id'] <> ''",
    "bad_id": "id is not null",
    "no_reputation": "attributes['Reputation'] <> ''",
    "bad_reputation": "reputation is not null and not startswith(attributes['Reputation'], '-')",
    "bad_last_access": "last_access_date is not null",
}


def _classify_dumps(dumps: Mapping[str, DataFrame]) -> DataFrame:
    columns = ("line_no", "file_name", "line")
    labeled_dfs = (
        lines_df.select(lit(name).alias("dump_name"), *columns)
        for name, lines_df in dumps.items()
    )
    return classify_lines(reduce(DataFrame.union, labeled_dfs))


def _read_dump_tables(
    spark: SparkSession, tables: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table_repartitioned(spark, tables, name) for name in names}


def audit_files(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Return line counts by kind and the first malformed line number for each dump and file."""
    return (
        _classify_dumps(dumps)
        .groupBy("dump_name", "file_name")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_count")
                for kind in (RECORD, MALFORMED, FRAMING)
            ),
            F.min(when(col("kind") == MALFORMED, col("line_no"))).alias(
                "first_malformed"
            ),
        )
    )


def audit_dump_files(spark: SparkSession, tables: str) -> DataFrame:
    """Count the record, malformed and framing lines in every dump file."""
    return audit_files(_read_dump_tables(spark, tables, DUMP_TABLES))


@batch_job
def audit_dump_files_job(spark: SparkSession, dumps: list[str], output: str) -> Report:
    """Count the record, malformed and framing lines in each plain or gzip file in the given directories."""
    counters = Counters()
    audit_df = audit_files(
        {path: read_lines(spark, path, numbered=True) for path in dumps}
    )
    write_tsv(
        counters.watch(
            audit_df, {"files": lit(True), "damaged_files": col("malformed_count") > 0}
        ),
        output,
    )
    return counters.report()


def profile_attributes(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts of present, empty, integer and timestamp values, and the maximum length, per dump and attribute."""
    return (
        _classify_dumps(dumps)
        .select("dump_name", explode("attributes").alias("attribute", "text"))
        .filter(col("attribute") != xml.END_MARKER)
        .groupBy("dump_name", "attribute")
        .agg(
            count("*").alias("present_count"),
            count_if(col("text") == "").alias("empty_count"),
            count(expr(xml.strict_cast_sql("text", INTEGER))).alias("integer_count"),
            count(expr(xml.strict_cast_sql("text", TIMESTAMP))).alias("time_count"),
            F.max(length("text")).cast("bigint").alias("max_length"),
        )
    )


def profile_dump_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the dumps' attributes and their candidate data types without a predefined schema."""
    return profile_attributes(
        _read_dump_tables(spark, tables, ("user_dump", "post_dump", "comment_dump"))
    )


@batch_job
def profile_dump_attributes_job(
    spark: SparkSession, dumps: list[str], output: str
) -> Report:
    """Profile the attributes and candidate data types in dumps of any entity."""
    counters = Counters()
    profile_df = profile_attributes({path: read_lines(spark, path) for path in dumps})
    write_tsv(counters.watch_all(profile_df, "attributes"), output)
    return counters.report()


def validate_user_lines(users: Dump) -> DataFrame:
    """Return all non-framing lines with a ``status`` of either the first failed check or ``valid``."""
    status = first_failed_check(
        {name: expr(check) for name, check in USER_CHECKS.items()}, VALID
    )
    return users.parsed.filter(col("kind") != FRAMING).withColumn("status", status)


def validate_user_records(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the user dump lines, labeling each as valid or with its rejection reason."""
    return validate_user_lines(Dump.from_table(spark, tables, "user_dump")).select(
        "line_no", "status", "line"
    )


@batch_job
def validate_user_records_job(spark: SparkSession, users: str, output: str) -> Report:
    """Write valid user lines to ``status=valid`` and rejected lines to one partition per rejection reason."""
    counters = Counters()
    validated_df = validate_user_lines(Dump.from_files(spark, users, USERS))
    write_lines(
        counters.watch_values(validated_df, "status", [VALID, *USER_CHECKS]),
        output,
        by="status",
    )
    return counters.report()


def audit_foreign_keys(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count null and orphaned foreign keys for each named pair of (foreign keys, referenced keys).

    Keys are aggregated rather than joined, so a hot key yields one row per task and all pairs share one shuffle.
    """
    key_dfs = [
        side_df.toDF("key").select(
            lit(name).alias("link_name"), "key", lit(is_foreign_key).alias("refers")
        )
        for name, sides in relationships.items()
        for side_df, is_foreign_key in zip(sides, (1, 0))
    ]
    # Placeholder rows ensure that a relationship between empty tables still reports zero counts.
    placeholder_df = (
        key_dfs[0]
        .sparkSession.range(1)
        .select(explode(lit(list(relationships))), lit(None), lit(0))
    )
    key_counts_df = (
        reduce(DataFrame.union, [*key_dfs, placeholder_df])
        .groupBy("link_name", "key")
        .agg(F.sum("refers").alias("rows"), (F.min("refers") == 0).alias("is_target"))
    )
    is_orphan = col("key").isNotNull() & ~col("is_target")
    return key_counts_df.groupBy("link_name").agg(
        F.sum("rows").alias("source_rows"),
        F.sum(when(col("key").isNull(), col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(when(is_orphan, col("rows")).otherwise(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def audit_references(spark: SparkSession, tables: str) -> DataFrame:
    """Count the null and orphaned foreign keys between comments, posts and users, which inner joins would drop."""
    users_df = read_table(spark, tables, "site_users").select("id")
    posts_df = read_table(spark, tables, "site_posts")
    comments_df = deduplicate_comments(
        read_table(spark, tables, "site_comments"), "user_id", "post_id"
    )
    questions_df, answers_df = (
        posts_df.filter(col("post_type_id") == post_type)
        for post_type in (QUESTION, ANSWER)
    )
    return audit_foreign_keys(
        {
            "comment_user": (comments_df.select("user_id"), users_df),
            "comment_post": (comments_df.select("post_id"), posts_df.select("id")),
            "post_owner": (posts_df.select("owner_user_id"), users_df),
            "answer_question": (
                answers_df.select("parent_id"),
                questions_df.select("id"),
            ),
            "question_accepted": (
                questions_df.select("accepted_answer_id"),
                answers_df.select("id"),
            ),
        }
    )
