"""Approximate aggregations over the comment table, using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, format_string, lit

from threadmill.functions import all_not_null
from threadmill.functions.text import words
from threadmill.functions.times import month_start
from threadmill.operators.aggregates import explode_items
from threadmill.operators.sketches import (
    approximate_percentiles,
    build_hll_sketches,
    estimate_distinct,
    frequent_items,
)
from threadmill.plans import batch_job
from threadmill.plans.summaries.lengths import hourly_lengths
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import new_scratch_path
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table, write_tsv
from threadmill.sources.tables import read_table_repartitioned, read_table


def build_monthly_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog (HLL) sketch of commenter ids per month."""
    valid_comments = comments.filter(all_not_null("user_id", "creation_date"))
    return build_hll_sketches(
        valid_comments, [month_start("creation_date").alias("month_start")], "user_id"
    )


def estimate_commenters_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct commenters per month, per year and overall (``all``) by merging the monthly sketches."""
    year = F.year("month_start")
    month = F.month("month_start")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return estimate_distinct(
        summaries.withColumn("period_name", explode(periods)),
        ["period_name"],
        "commenters",
    )


def approx_distinct_commenters(spark: SparkSession, tables: str) -> DataFrame:
    """Build and save monthly sketches, then estimate distinct commenters per month, per year and overall."""
    sketches = build_monthly_commenter_sketches(
        read_table(spark, tables, "site_comments")
    )
    return estimate_commenters_by_period(
        write_table(sketches, new_scratch_path(spark, "commenter-summaries"))
    )


@batch_job
def summarize_commenters_job(spark: SparkSession, comments: str, output: str) -> Report:
    """Write monthly HLL sketches of commenters for a comment table or a single batch of it."""
    counters = Counters()
    sketches = build_monthly_commenter_sketches(read_entity(spark, comments, COMMENTS))
    write_table(counters.watch_all(sketches, "months"), output)
    return counters.report()


@batch_job
def approx_distinct_commenters_job(
    spark: SparkSession, summaries: list[str], output: str
) -> Report:
    """Merge saved sketches from any number of batches into TSV rows of period, comments and estimated commenters."""
    counters = Counters()
    write_tsv(
        counters.watch_all(
            estimate_commenters_by_period(spark.read.parquet(*summaries)), "periods"
        ),
        output,
    )
    return counters.report()


def approx_length_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of comment length per hour of day."""
    lengths = hourly_lengths(read_table(spark, tables, "site_comments"))
    percentiles = approximate_percentiles(
        lengths, ["hour_of_day"], "text_length", (50, 90, 99)
    )
    return percentiles.selectExpr(
        "hour_of_day", "pct", "count as comment_count", "text_length"
    )


def approx_frequent_words(
    spark: SparkSession, tables: str, min_share: float = 0.001
) -> DataFrame:
    """Return the words that account for at least ``min_share`` of all comment words, with estimated counts."""
    occurrences = explode_items(
        read_table_repartitioned(spark, tables, "site_comments"), words("text"), "word"
    )
    return frequent_items(occurrences, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )
