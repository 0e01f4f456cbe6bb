"""Bin post owners by post count or by reputation.

Counting, averaging, joining and binning form a single lazy plan, so nothing is written if any step fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, max_by, regexp_extract, when

from threadmill.functions import all_not_null
from threadmill.operators.aggregates import mean_by, with_overall_mean
from threadmill.plans import batch_job
from threadmill.plans.summaries.users import count_posts_by_owner
from threadmill.runtime.counters import Counters, JobFailed, Report
from threadmill.schemas import POSTS, USERS
from threadmill.sources.discovery import discover_source
from threadmill.sources.dumps import Dump
from threadmill.sources.lines import read_lines
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import read_table

# Activity bin names, the output label for means, and the default reputation threshold.
ACTIVITY_BINS = BELOW_AVERAGE, ABOVE_AVERAGE = ("belowAverage", "aboveAverage")
MEAN_LABEL = "Average Reputation:"
REPUTATION_THRESHOLD = 5000


def _post_counts_by_owner(posts: Dump) -> DataFrame:
    return count_posts_by_owner(posts.records).toDF("user_id", "post_count")


def _latest_reputations(users: Dump) -> DataFrame:
    """Return each user's last non-null reputation, by line number."""
    valid_df = users.records.filter(all_not_null("id", "reputation"))
    return valid_df.groupBy(col("id").alias("user_id")).agg(
        max_by("reputation", "line_no").alias("reputation")
    )


def activity_bins(posts: Dump, users: Dump) -> DataFrame:
    """Assign a ``bin`` to every owner, including unknown users. A post count equal to the average counts as above."""
    owners_df = with_overall_mean(
        _post_counts_by_owner(posts), "post_count", "average"
    ).join(_latest_reputations(users), "user_id", "left")
    bin_name = when(col("post_count") < col("average"), BELOW_AVERAGE).otherwise(
        ABOVE_AVERAGE
    )
    return owners_df.withColumn("bin", bin_name).drop("average")


def reputation_bin_names(threshold: int) -> tuple[str, str]:
    return f"below{threshold}", f"above{threshold}"


def reputation_bins(
    posts: Dump, users: Dump, threshold: int = REPUTATION_THRESHOLD
) -> DataFrame:
    """Assign a ``bin`` to every owner with a reputation. A reputation equal to the threshold counts as above."""
    below, above = reputation_bin_names(threshold)
    owners_df = _post_counts_by_owner(posts).join(_latest_reputations(users), "user_id")
    return owners_df.withColumn(
        "bin", when(col("reputation") < threshold, below).otherwise(above)
    )


def reputation_by_bin(binned_df: DataFrame) -> DataFrame:
    """Compute the owner count and mean reputation per bin, omitting bins where every reputation is null."""
    return (
        binned_df.groupBy("bin")
        .agg(
            count("*").alias("owner_count"),
            count("reputation").alias("rated_owners"),
            avg("reputation").alias("mean_reputation"),
        )
        .filter("rated_owners > 0")
    )


def parse_saved_reputations(lines_df: DataFrame) -> DataFrame:
    """Parse ``reputation`` from the third tab-separated field of each line, or null if it is not a plain number."""
    reputation_str = regexp_extract(
        "line", r"\A[^\t]*+\t[^\t]*+\t *+(-?\d++(?:\.\d++)?) *+(?:\t|\z)", 1
    )
    return lines_df.withColumn("reputation", reputation_str.try_cast("double"))


def _read_dump_tables(spark: SparkSession, tables: str) -> tuple[Dump, Dump]:
    return Dump.from_table(spark, tables, "post_dump"), Dump.from_table(
        spark, tables, "user_dump"
    )


def bin_users_by_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Bin the post owners in the dumps as below or above the average post count, including their reputation."""
    return activity_bins(*_read_dump_tables(spark, tables))


def bin_users_by_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Bin the known post owners in the dumps at a reputation threshold of 5000, including their post count."""
    return reputation_bins(*_read_dump_tables(spark, tables))


def activity_reputation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean reputation of each activity bin from the raw dumps."""
    return reputation_by_bin(activity_bins(*_read_dump_tables(spark, tables)))


def mean_reputation_of_bin_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean reputation of each activity bin from its saved files."""
    means_df = mean_by(
        parse_saved_reputations(read_table(spark, tables, "old_bin_lines")),
        ["folder"],
        "reputation",
    )
    return means_df.toDF("bin", "counted_lines", "mean_reputation")


def _read_dump_files(
    spark: SparkSession, posts: str, users: str, counters: Counters
) -> tuple[Dump, Dump]:
    return Dump.from_files(spark, posts, POSTS, counters), Dump.from_files(
        spark, users, USERS, counters, numbered=True
    )


@batch_job
def bin_users_by_activity_job(
    spark: SparkSession, posts: str, users: str, output: str
) -> Report:
    """Write each owner's ID, post count and reputation, partitioned by activity bin."""
    counters = Counters()
    binned_df = activity_bins(*_read_dump_files(spark, posts, users, counters))
    write_tsv(
        counters.watch_values(binned_df, "bin", ACTIVITY_BINS),
        output,
        by="bin",
        null="null",
    )
    return counters.report()


@batch_job
def bin_users_by_reputation_job(
    spark: SparkSession,
    posts: str,
    users: str,
    output: str,
    threshold: int = REPUTATION_THRESHOLD,
) -> Report:
    """Write each owner's ID, post count and reputation, partitioned into bins below and above a reputation threshold."""
    counters = Counters()
    binned_df = reputation_bins(
        *_read_dump_files(spark, posts, users, counters), threshold
    )
    write_tsv(
        counters.watch_values(binned_df, "bin", reputation_bin_names(threshold)),
        output,
        by="bin",
    )
    return counters.report()


@batch_job
def activity_reputation_report_job(
    spark: SparkSession, posts: str, users: str, output: str
) -> Report:
    """Compute the mean reputation of each activity bin from the raw dumps and write it, partitioned by bin."""
    counters = Counters()
    means_df = reputation_by_bin(
        activity_bins(*_read_dump_files(spark, posts, users, counters))
    )
    write_tsv(
        means_df.select("bin", lit(MEAN_LABEL).alias("label"), "mean_reputation"),
        output,
        by="bin",
    )
    return counters.report()


@batch_job
def mean_reputation_of_bin_files_job(
    spark: SparkSession, below: str, above: str, output: str
) -> Report:
    """Compute the mean reputation of both activity bins concurrently from their saved files.

    Each bin succeeds or fails independently, and the job fails if either bin fails.
    """

    def write_bin_mean(bin_name: str, path: str) -> None:
        source = discover_source(spark, path)
        reputations_df = (
            parse_saved_reputations(read_lines(spark, path))
            if source.has_lines
            else source.columns("reputation")
        )
        mean_df = mean_by(reputations_df, [], "reputation")
        write_tsv(
            mean_df.select(lit(MEAN_LABEL).alias("label"), "mean"),
            f"{output}/bin={bin_name}",
        )

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(write_bin_mean, name, path)
            for name, path in zip(ACTIVITY_BINS, (below, above))
        }
    errors = {name: future.exception() for name, future in futures.items()}
    report: Report = {
        name: "succeeded" if error is None else f"failed: {error}"
        for name, error in errors.items()
    }
    if any(errors.values()):
        raise JobFailed(report)
    return report
