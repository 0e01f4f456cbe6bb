"""Globally sort a user dump across multiple output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.functions import all_not_null
from threadmill.operators.ordering import FileLayout, sort_into_files
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import USERS
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_ordered


def sort_by_last_access(users: Dump, files: int) -> FileLayout:
    """Sort records by the raw ``LastAccessDate`` string, even if it is not a valid date. Drop records without it."""

    def with_sort_key(dump: Dump) -> DataFrame:
        key = col("attributes")["LastAccessDate"].alias("sort_key")
        return dump.records.select("line_no", key, "line").filter(
            all_not_null("sort_key")
        )

    sample = with_sort_key(users.sampled() or users)
    return sort_into_files(
        with_sort_key(users), "sort_key", "line_no", files, sample=sample
    )


def sort_users_by_last_access(
    spark: SparkSession, tables: str, files: int = 5
) -> DataFrame:
    """Return the user dump's lines with their file and row numbers in a global sort by last access date."""
    return sort_by_last_access(
        Dump.from_table(spark, tables, "user_dump"), files
    ).numbered()


@batch_job
def sort_users_by_last_access_job(
    spark: SparkSession, users: str, output: str, files: int = 5
) -> Report:
    """Sort a user dump by last access date into directories of part files, globally sorted when read in name order."""
    counters = Counters()
    write_ordered(
        sort_by_last_access(Dump.from_files(spark, users, USERS, counters), files),
        output,
    )
    return counters.report()
