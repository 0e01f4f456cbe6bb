"""Audit paged files. Readers fail on the first gap; the audit finds all gaps so that one backfill can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, when, zeroifnull

from threadmill.operators.numbering import number_rows
from threadmill.plans import batch_job
from threadmill.plans.layout.archives import ARCHIVE_PAGE_SIZE, stage_post_pages
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import exists, publishing
from threadmill.runtime.workspace import materialize
from threadmill.schemas import COMMENTS
from threadmill.sources import documents, formats
from threadmill.sources.discovery import discover_source, read_first_file_head
from threadmill.sources.lines import read_lines
from threadmill.sources.nested import (
    parse_nested_records,
    parse_question_records,
    with_page_numbers,
)
from threadmill.sources.page_buffer import get_page_buffer
from threadmill.sources.pages import (
    PAGE_NUMBER_COLUMNS,
    is_page,
    has_valid_page_number,
    read_expected_page_count,
)
from threadmill.sources.sinks import write_table

STATUSES = ("complete", "incomplete", "misnumbered")

_COUNT_COLUMNS = ("pages_found", "pages_missing", "pages_repeated")


def summarize_page_status(pages: DataFrame) -> DataFrame:
    """Count the found, missing and duplicate pages of each id, and derive its ``status``.

    ``pages`` must have the columns ``id``, ``part_no`` and ``part_count``. The status is ``misnumbered`` if the id is
    null, a page number is out of range, or the pages have conflicting counts (the maximum is reported).
    ``pages_missing`` is null for misnumbered ids.
    """
    page_counts = pages.groupBy(*PAGE_NUMBER_COLUMNS).count()
    summary = page_counts.groupBy("id").agg(
        F.max("part_count").alias("part_count"),
        count("*").alias("pages_found"),
        F.sum(col("count") - 1).alias("pages_repeated"),
        (
            bool_and(has_valid_page_number())
            & (F.min("part_count") == F.max("part_count"))
        ).alias("fits"),
    )
    summary = summary.withColumn(
        "pages_missing", expr("if(fits, part_count - pages_found, null)")
    )
    status_sql = "case when not fits then 'misnumbered' when pages_missing > 0 then 'incomplete' else 'complete' end"
    return summary.selectExpr(
        "id", "part_count", *_COUNT_COLUMNS, f"{status_sql} as status"
    )


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Return each range of missing pages as ``id``, ``part_count``, ``first_part`` and ``last_part``.

    Page p has the boundaries p - 1 and p, and its element has the boundaries 0 and ``part_count``. A boundary that
    occurs only once is the start or end of a gap. Missing pages are never enumerated, so even a huge ``part_count``
    adds no cost.
    """
    valid_pages = (
        pages.filter(has_valid_page_number()).select(*PAGE_NUMBER_COLUMNS).distinct()
    )
    element_key = ["id", "part_count"]
    page_bounds = valid_pages.selectExpr(
        *element_key, "explode(array(part_no - 1, part_no)) as edge"
    )
    element_bounds = (
        valid_pages.select(*element_key)
        .distinct()
        .selectExpr(*element_key, "explode(array(0L, part_count))")
    )
    gap_bounds = materialize(
        page_bounds.union(element_bounds)
        .groupBy(*element_key, "edge")
        .count()
        .filter("count = 1")
        .drop("count")
    )
    bounds_by_gap = number_rows(gap_bounds, element_key, ["edge"], "place").groupBy(
        *element_key, expr("place div 2 as gap")
    )
    return bounds_by_gap.agg(
        (F.min("edge") + 1).alias("first_part"), F.max("edge").alias("last_part")
    ).drop("gap")


def read_page_numbers(
    spark: SparkSession, path: str, counters: Counters | None = None
) -> DataFrame:
    """Read ``id``, ``part_no`` and ``part_count`` from each page of posts, questions, threads or histories.

    Duplicates are kept. An unpaged XML element counts as page 1 of 1, and malformed lines are skipped. If ``path`` is
    a stream's directory, its buffered pages are read.
    """
    if exists(spark, (buffer := get_page_buffer(spark, path)).path):
        return buffer.waiting().select(*PAGE_NUMBER_COLUMNS)
    file_head = read_first_file_head(spark, path)
    if formats.table_format(file_head) or formats.is_json(file_head):
        if not documents.is_paged(
            table := discover_source(spark, path, COMMENTS).table
        ):
            raise ValueError(
                f"the table in {path} holds no pages of threads or histories"
            )
        return documents.select_page_numbers(table)
    lines = read_lines(spark, path)
    if "<question" in file_head:
        records = parse_question_records(lines, counters)
    else:
        records = with_page_numbers(parse_nested_records(lines, counters=counters))
    return records.select(
        "id",
        *(
            when(is_page(), col(name)).otherwise(1).alias(name)
            for name in PAGE_NUMBER_COLUMNS[1:]
        ),
    )


def audit_post_pages(
    spark: SparkSession, tables: str, page_size: int = ARCHIVE_PAGE_SIZE
) -> DataFrame:
    """Write the dumps as paged post files and return the page status of each post in those files."""
    return summarize_page_status(
        read_page_numbers(spark, stage_post_pages(spark, tables, page_size))
    )


@batch_job
def audit_pages_job(spark: SparkSession, pages: str, output: str) -> Report:
    """Audit paged files and write two tables: ``elements`` (status per element) and ``gaps`` (missing page ranges).

    ``pages_untraced`` counts pages that were written according to the directory's metadata but are neither found nor
    known to be missing, because every page of their element was lost. Only page numbers are shuffled.
    """
    counters = Counters()
    page_numbers = materialize(read_page_numbers(spark, pages, counters))
    with publishing(spark, output) as staging_path:
        summary = write_table(
            summarize_page_status(page_numbers), f"{staging_path}/elements"
        )
        write_table(find_page_gaps(page_numbers), f"{staging_path}/gaps")
        status_counts = (
            count_if(col("status") == status).alias(status) for status in STATUSES
        )
        totals = (
            summary.agg(
                *status_counts,
                *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            )
            .first()
            .asDict()
        )
    untraced_count = max(
        read_expected_page_count(spark, pages)
        - totals["pages_found"]
        - totals["pages_missing"],
        0,
    )
    return counters.report() | totals | {"pages_untraced": untraced_count}
