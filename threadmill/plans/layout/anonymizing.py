"""Anonymize comments by removing ids and times of day and randomizing their order.

All other attributes are kept, including guest display names (``UserDisplayName``) and any identifying
information in the text itself. List attributes in ``also_drop`` to remove them as well.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from threadmill.functions import xml
from threadmill.operators.aggregates import distinct_values
from threadmill.operators.ordering import shuffle_into_files
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import publishing
from threadmill.runtime.sizing import partitions_for
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import COMMENTS, DATE, Entity
from threadmill.sources.dumps import Dump
from threadmill.sources.lines import fixed_splits, read_tsv
from threadmill.sources.sinks import write_lines, write_ordered, write_tsv

IDENTIFYING_ATTRIBUTES = ("Id", "UserId")
PUBLISHED_COMMENTS = Entity("comments", {**COMMENTS.types, "creation_date": DATE})

_PUBLISHED_COLUMNS = (
    "post_id",
    "score",
    "text",
    "user_display_name",
    "date(creation_date) as creation_day",
)


def anonymize_line(also_drop: Sequence[str] = ()) -> Column:
    """Return a comment's XML line with identifying attributes removed and its timestamp truncated to a date.

    An invalid creation timestamp is dropped entirely, since it may still contain a time of day.
    """
    retained_attrs = xml.drop_attributes(
        "attribute_text", [*IDENTIFYING_ATTRIBUTES, *also_drop, "CreationDate"]
    )
    date_attr = concat(
        lit(' CreationDate="'),
        col("creation_date").cast("date").cast("string"),
        lit('"'),
    )
    return xml.element(
        "row",
        (
            retained_attrs
            if "CreationDate" in also_drop
            else concat_ws("", retained_attrs, date_attr)
        ),
    )


def anonymize_comments(
    spark: SparkSession, tables: str, seed: int = 0, files: int = 4
) -> DataFrame:
    """Return the anonymized columns of each comment in the dump, with its assigned output file and row number."""
    anonymized_df = Dump.from_table(spark, tables, "comment_dump").records.selectExpr(
        "line_no", *_PUBLISHED_COLUMNS
    )
    return (
        shuffle_into_files(anonymized_df, "line_no", seed, files)
        .numbered()
        .drop("line_no")
    )


@batch_job
def anonymize_comments_job(
    spark: SparkSession,
    comments: str,
    output: str,
    seed: int,
    files: int = 4,
    also_drop: Sequence[str] = (),
) -> Report:
    """Write a shuffled comment dump without ids or times of day, as directories of part files. Keep the seed secret."""
    counters = Counters()
    with fixed_splits(spark):
        records_df = Dump.from_files(spark, comments, COMMENTS, counters).records
        anonymized_df = records_df.select(
            "line_no", anonymize_line(also_drop).alias("line")
        )
        write_ordered(shuffle_into_files(anonymized_df, "line_no", seed, files), output)
    return counters.report()


def write_anonymized_and_distinct(comments: Dump, output: str, seed: int) -> None:
    """Write ``output/anonymize`` and ``output/distinct`` from one scan of the dump, publishing both or neither."""
    spark = comments.lines.sparkSession
    records_df = materialize(
        comments.records.select("line_no", "user_id", anonymize_line().alias("line"))
    )
    with publishing(spark, output) as staging_dir:
        write_lines(
            shuffle_into_files(
                records_df, "line_no", seed, partitions_for(records_df)
            ).arranged(),
            f"{staging_dir}/anonymize",
        )
        write_tsv(distinct_values(records_df, "user_id"), f"{staging_dir}/distinct")


def anonymize_and_distinct(
    spark: SparkSession, tables: str, seed: int = 0
) -> DataFrame:
    """Write the anonymized comments and the distinct commenters, then read both back, labeled by ``branch``."""
    path = new_scratch_path(spark, "delivery")
    write_anonymized_and_distinct(
        Dump.from_table(spark, tables, "comment_dump"), path, seed
    )
    commenters_df = read_tsv(spark, f"{path}/distinct", {"user_id": "bigint"})
    anonymized_df = Dump.from_files(
        spark, f"{path}/anonymize", PUBLISHED_COMMENTS
    ).records
    return anonymized_df.selectExpr(
        "'anonymize' as branch", "user_id", *_PUBLISHED_COLUMNS
    ).unionByName(
        commenters_df.withColumn("branch", lit("distinct")), allowMissingColumns=True
    )


@batch_job
def anonymize_and_distinct_job(
    spark: SparkSession, comments: str, output: str, seed: int | None = None
) -> Report:
    """Write the anonymized comments and the distinct commenters of a dump in one run.

    If no seed is given, a secure random seed is generated and not stored.
    """
    counters = Counters()
    dump = Dump.from_files(spark, comments, COMMENTS, counters)
    write_anonymized_and_distinct(
        dump, output, secrets.randbits(63) if seed is None else seed
    )
    return counters.report()
