"""Comment length statistics by hour of day. Length is measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions import all_not_null
from threadmill.operators.aggregates import count_by, histogram_statistics, mean_by
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import Dump
from threadmill.sources.lines import read_tsv
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import read_table

HISTOGRAM_FIELDS = {
    "hour_of_day": "int",
    "text_length": "bigint",
    "comment_count": "bigint",
}


def hourly_lengths(comments: DataFrame) -> DataFrame:
    """Return ``hour_of_day`` and ``text_length`` for each comment with non-null text and creation date."""
    return comments.filter(all_not_null("text", "creation_date")).selectExpr(
        "hour(creation_date) as hour_of_day", "bigint(length(text)) as text_length"
    )


def compute_mean_lengths(comments: DataFrame) -> DataFrame:
    means = mean_by(hourly_lengths(comments), ["hour_of_day"], "text_length")
    return means.toDF("hour_of_day", "comment_count", "mean_length")


def build_length_histogram(comments: DataFrame) -> DataFrame:
    return count_by(
        hourly_lengths(comments), ["hour_of_day", "text_length"], "comment_count"
    )


def compute_length_statistics(histogram: DataFrame) -> DataFrame:
    """Compute the exact median and sample standard deviation per hour from a length histogram."""
    statistics = histogram_statistics(
        histogram, ["hour_of_day"], "text_length", "comment_count"
    )
    return statistics.toDF(
        "hour_of_day",
        "distinct_lengths",
        "comment_count",
        "median_length",
        "stddev_length",
    )


def compute_median_lengths(comments: DataFrame) -> DataFrame:
    """Compute hourly median and standard deviation via a histogram, to avoid shuffling a whole hour to one task."""
    return compute_length_statistics(build_length_histogram(comments)).select(
        "hour_of_day", "median_length", "stddev_length"
    )


def comment_length_mean_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and mean length of the dump's comments per hour of day."""
    return compute_mean_lengths(Dump.from_table(spark, tables, "comment_dump").records)


def comment_length_median_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact median and standard deviation of the dump's comment lengths per hour of day."""
    return compute_median_lengths(
        Dump.from_table(spark, tables, "comment_dump").records
    )


def comment_length_median_from_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the median and standard deviation per hour, along with the size of the underlying histogram."""
    return compute_length_statistics(
        build_length_histogram(Dump.from_table(spark, tables, "comment_dump").records)
    )


def comment_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count the comments in the comment table by hour of day and length."""
    return build_length_histogram(read_table(spark, tables, "site_comments"))


@batch_job
def comment_length_mean_by_hour_job(
    spark: SparkSession, comments: str, output: str
) -> Report:
    """Write TSV rows of hour, comment count and mean length for a comment dump."""
    counters = Counters()
    write_tsv(
        compute_mean_lengths(
            Dump.from_files(spark, comments, COMMENTS, counters).records
        ),
        output,
    )
    return counters.report()


@batch_job
def comment_length_median_by_hour_job(
    spark: SparkSession, comments: str, output: str
) -> Report:
    """Write TSV rows of hour, median length and standard deviation for a comment dump."""
    counters = Counters()
    write_tsv(
        compute_median_lengths(
            Dump.from_files(spark, comments, COMMENTS, counters).records
        ),
        output,
    )
    return counters.report()


@batch_job
def comment_length_histogram_job(
    spark: SparkSession, comments: str, output: str
) -> Report:
    """Write TSV rows of hour, length and comment count for a comment dump."""
    counters = Counters()
    write_tsv(
        build_length_histogram(
            Dump.from_files(spark, comments, COMMENTS, counters).records
        ),
        output,
    )
    return counters.report()


@batch_job
def comment_length_median_from_counts_job(
    spark: SparkSession, source: str, output: str, counted: bool = False
) -> Report:
    """Write TSV rows of hour, distinct length count, comment count, median length and standard deviation.

    ``source`` is a comment dump or, if ``counted`` is set, the files of one or more saved histograms.
    """
    counters = Counters()
    if counted:
        raw_histogram = read_tsv(spark, source, HISTOGRAM_FIELDS)
        is_valid = all_not_null(*HISTOGRAM_FIELDS)
        histogram = counters.watch(
            raw_histogram, {"counts_read": is_valid, "counts_malformed": ~is_valid}
        ).filter(is_valid)
    else:
        histogram = build_length_histogram(
            Dump.from_files(spark, source, COMMENTS, counters).records
        )
    write_tsv(compute_length_statistics(histogram), output)
    return counters.report()
