"""Partition records into directories by year, month or topic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lower, year

from threadmill.functions import all_not_null
from threadmill.functions.text import tag_names
from threadmill.functions.times import parse_month_numbers
from threadmill.operators.aggregates import count_by
from threadmill.operators.filters import route
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import new_scratch_path
from threadmill.schemas import POSTS, USERS
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.sinks import write_lines, write_table, write_tsv
from threadmill.sources.tables import read_table, create_small_dataframe, table_path

# Default bins: one per tag, plus one for posts whose body contains the keyword.
BIN_TAGS = ("wheels", "chain", "weight", "pedals")
BIN_WORD = "bike"

_MONTH_SCHEMA = "user_id bigint, reputation bigint, access_month int"


def with_access_year(users: DataFrame) -> DataFrame:
    return users.filter(all_not_null("last_access_date")).withColumn(
        "access_year", year("last_access_date")
    )


def partition_users_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the user dump's lines with their partition key, the year of last access."""
    records_df = Dump.from_table(spark, tables, "user_dump").records
    return with_access_year(records_df).select("access_year", "line_no", "line")


@batch_job
def partition_users_by_year_job(spark: SparkSession, users: str, output: str) -> Report:
    """Write the raw lines of a user dump, partitioned by year of last access.

    Each task writes directly to the partition of every year in its input, so there is no shuffle or skew by year.
    """
    counters = Counters()
    records_df = Dump.from_files(spark, users, USERS, counters).records
    records_df = counters.watch(
        records_df, {"bad_dates": col("last_access_date").isNull()}
    )
    write_lines(with_access_year(records_df), output, by="access_year")
    return counters.report()


def write_month_partitions(users: DataFrame, path: str) -> None:
    """Write user reputations partitioned by month of last access, ignoring the year."""
    valid_df = users.filter(all_not_null("reputation", "last_access_date"))
    reputations_df = valid_df.selectExpr(
        "id as user_id", "reputation", "month(last_access_date) as access_month"
    )
    write_table(reputations_df, path, by=["access_month"])


def read_month_partitions(
    spark: SparkSession, path: str, months: str | Iterable[str]
) -> DataFrame:
    """Read the users for the given months. Partition pruning skips the files of all other months."""
    month_filter = col("access_month").isin(parse_month_numbers(months))
    return (
        spark.read.schema(_MONTH_SCHEMA)
        .parquet(path)
        .filter(month_filter)
        .select("user_id", "access_month", "reputation")
    )


def month_folders_pruned_read(
    spark: SparkSession, tables: str, months: str = "JAN,FEB,JUL"
) -> DataFrame:
    """Write all users partitioned by month of last access, then read back only the given months."""
    path = new_scratch_path(spark, "reputation-by-month")
    write_month_partitions(read_table(spark, tables, "site_users"), path)
    return read_month_partitions(spark, path, months)


@batch_job
def month_folders_write_job(spark: SparkSession, users: str, output: str) -> Report:
    """Write the reputations from a user table, partitioned by month of last access."""
    counters = Counters()
    write_month_partitions(
        counters.watch_all(read_entity(spark, users, USERS), "users_read"), output
    )
    return counters.report()


@batch_job
def month_folders_read_job(
    spark: SparkSession, folders: str, months: str, output: str
) -> Report:
    """Write user id, month and reputation as TSV for months such as ``JAN,FEB``, reading only those partitions."""
    counters = Counters()
    write_tsv(counters.watch_all(read_month_partitions(spark, folders, months)), output)
    return counters.report()


def bin_names(tags: Sequence[str] = BIN_TAGS, word: str = BIN_WORD) -> list[str]:
    return [*(f"{tag.lower()}-tag" for tag in tags), f"{word.lower()}-post"]


def bin_posts(
    posts: DataFrame, tags: Sequence[str] = BIN_TAGS, word: str = BIN_WORD
) -> DataFrame:
    """Route each post in a batch or stream to one ``bin`` per matching tag, plus one if its body contains ``word``.

    Matching is case-insensitive. Posts with null tags are dropped, even if their body matches.
    """
    conditions = [
        *(array_contains("_tags", tag.lower()) for tag in tags),
        lower("body").contains(word.lower()),
    ]
    tagged_df = posts.filter(all_not_null("tags")).withColumn(
        "_tags", tag_names("tags")
    )
    return route(tagged_df, dict(zip(bin_names(tags, word), conditions))).drop("_tags")


def bin_posts_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the post dump's lines, with one row per line and matching bin."""
    return bin_posts(Dump.from_table(spark, tables, "post_dump").records).select(
        "bin", "line_no", "line"
    )


@batch_job
def bin_posts_by_tag_job(
    spark: SparkSession,
    posts: str,
    output: str,
    tags: Sequence[str] = BIN_TAGS,
    word: str = BIN_WORD,
) -> Report:
    """Write the lines of a post dump to overlapping bins and report the row count of each bin."""
    counters = Counters()
    binned_df = bin_posts(
        Dump.from_files(spark, posts, POSTS, counters).records, tags, word
    )
    write_lines(
        counters.watch_values(binned_df, "bin", bin_names(tags, word)), output, by="bin"
    )
    return counters.report()


def bin_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Write the post dump's bins and return the reported and written row counts of each, for reconciliation."""
    path = new_scratch_path(spark, "post-bins")
    report = bin_posts_by_tag_job(spark, table_path(tables, "post_dump"), path)
    reported_counts = [
        {"bin": name, "reported_rows": report[name]} for name in bin_names()
    ]
    written_counts_df = count_by(
        spark.read.schema("value string, bin string").text(path),
        ["bin"],
        "written_rows",
    )
    return (
        create_small_dataframe(
            spark, reported_counts, "bin string, reported_rows bigint"
        )
        .join(written_counts_df, "bin", "left")
        .fillna(0)
    )
