"""Pagination for elements with too many children for one line, which are written as one numbered page per line.

Each page is identified by its ``PartNo`` and ``PartCount`` attributes. An element's pages may be spread across files
in any order. The folder also has a metadata file with the number of pages written, which is the only way to detect
that all pages of an element are missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    format_string,
    lit,
    rtrim,
)

from threadmill.functions import ColumnOrName, xml
from threadmill.operators.ranking import last_per_key
from threadmill.runtime.counters import Counters, JobFailed
from threadmill.runtime.files import (
    exists,
    publishing,
    read_metadata_file,
    write_metadata_file,
)
from threadmill.runtime.workspace import materialize_with_metrics
from threadmill.schemas import INTEGER, Entity, to_attribute_name

# ``CommentsBefore`` marks a child element continued from an earlier page of its parent.
PAGE_METADATA = Entity(
    "pages", {"part_no": INTEGER, "part_count": INTEGER, "comments_before": INTEGER}
)
PAGE_ATTRIBUTE_NAMES = [to_attribute_name(column) for column in PAGE_METADATA.columns]

PAGE_NUMBER_COLUMNS = ("id", "part_no", "part_count")

_PAGE_COUNT_FILE = "_pages"


class MissingPages(JobFailed):
    """Raised when paged input is incomplete, so reading it would lose rows."""

    def __init__(self, reason: str) -> None:
        super().__init__({"missing_pages": reason})


def is_page() -> Column:
    """Return whether a row has a ``part_no`` or ``part_count``, valid or not."""
    return coalesce("part_no", "part_count").isNotNull()


def has_valid_page_number() -> Column:
    """Return whether a page has an ``id`` and a ``part_no`` between 1 and ``part_count``."""
    return coalesce(
        col("id").isNotNull() & col("part_no").between(1, col("part_count")), lit(False)
    )


def escape_page_attributes(attributes: ColumnOrName) -> Column:
    """Prefix an underscore to any of a record's own attribute names that collide with the page attributes."""
    return xml.escape_attribute_names(attributes, PAGE_ATTRIBUTE_NAMES)


def add_page_attributes(attributes: ColumnOrName) -> Column:
    """Append the row's ``part_no`` and ``part_count`` to the attribute text as ``PartNo`` and ``PartCount``."""
    return format_string(
        '%s PartNo="%d" PartCount="%d"', rtrim(attributes), "part_no", "part_count"
    )


def write_pages(
    pages: DataFrame, path: str, notes: Mapping[str, str] | None = None
) -> None:
    """Write the ``line`` column as text, with the page count and any ``notes`` as metadata files.

    The count is exact because Spark counts a job's final stage exactly once, even when tasks are retried.
    """
    counters = Counters()
    with publishing(pages.sparkSession, path) as staging_path:
        counters.watch_all(pages.select("line")).write.text(staging_path)
        for name, text in {
            _PAGE_COUNT_FILE: str(counters.report()["written"]),
            **(notes or {}),
        }.items():
            write_metadata_file(pages.sparkSession, f"{staging_path}/{name}", text)


def write_page_table(pages: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table with its row count in a metadata file, and return a DataFrame that reads it back."""
    spark = pages.sparkSession
    with publishing(spark, path) as staging_path:
        pages.write.parquet(staging_path)
        write_metadata_file(
            spark,
            f"{staging_path}/{_PAGE_COUNT_FILE}",
            str(spark.read.schema(pages.schema).parquet(staging_path).count()),
        )
    return spark.read.schema(pages.schema).parquet(path)


def read_expected_page_count(spark: SparkSession, path: str) -> int:
    """Return the page count recorded in a folder's metadata file, or 0 if the file does not exist."""
    return (
        int(read_metadata_file(spark, f"{path}/{_PAGE_COUNT_FILE}"))
        if exists(spark, f"{path}/{_PAGE_COUNT_FILE}")
        else 0
    )


def validate_and_deduplicate_pages(
    pages: DataFrame, label: str, expected_count: int = 0
) -> DataFrame:
    """Validate rows of ``id``, ``part_no``, ``part_count`` and ``line_no``, keeping the last occurrence of each page.

    Raises :class:`MissingPages` unless every id has exactly the pages 1 to ``part_count`` and the total is at least
    ``expected_count``. Pages are only counted, never collected, so an element may have any number of them.
    """
    pages, metrics = materialize_with_metrics(
        last_per_key(pages, PAGE_NUMBER_COLUMNS, "line_no")
    )
    page_stats = pages.groupBy("id").agg(
        count("*").alias("pages"),
        F.min("part_count").alias("least"),
        F.max("part_count").alias("most"),
        bool_and(has_valid_page_number()).alias("in_range"),
    )
    if (
        invalid_row := page_stats.filter(
            "not in_range or least <> most or pages <> most"
        )
        .sort("id")
        .first()
    ):
        reason = f"{invalid_row.pages} of its {invalid_row.most} pages"
        if not invalid_row.in_range or invalid_row.least != invalid_row.most:
            reason = "pages whose numbers do not fit together"
        raise MissingPages(f"{label} {invalid_row.id} has {reason}")
    _validate_page_count(metrics["rows"], expected_count)
    return pages


def validate_row_count(
    table: DataFrame, keys: Sequence[str], expected_count: int
) -> None:
    """Raise :class:`MissingPages` if a table has fewer than ``expected_count`` rows. Counting needs only file footers.

    The ``keys`` are scanned only if there are more rows than expected, since duplicates could then mask missing rows.
    """
    if expected_count:
        row_count = table.count()
        _validate_page_count(
            (
                table.select(*keys).distinct().count()
                if row_count > expected_count
                else row_count
            ),
            expected_count,
        )


def _validate_page_count(actual_count: int, expected_count: int) -> None:
    if actual_count < expected_count:
        raise MissingPages(
            f"{actual_count} of the {expected_count} pages that were written are left"
        )
