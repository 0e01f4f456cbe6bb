"""Inverted indexes from links and words to the posts that contain them.

By default, each posting list is a single row or line. If ``page_size`` is set, lists are split into numbered pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, explode, struct

from threadmill.functions import all_not_null
from threadmill.functions.text import tokenize_post, extract_wiki_links
from threadmill.functions.times import month_start
from threadmill.operators.aggregates import count_by, count_items_per_row
from threadmill.operators.nesting import collect_lists, collect_sorted_list
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.sizing import FIELD_BYTES, get_target_task_bytes
from threadmill.schemas import POSTS, QUESTION
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.pages import write_page_table
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import read_table_repartitioned

WIKI_DOMAIN = "pedia.example"
INDEX_PAGE_SIZE = 20


def build_link_index(
    posts: DataFrame, domain: str, page_size: int | None = None
) -> DataFrame:
    """Map each ``url`` to the ascending ``post_ids`` of non-question posts linking to it, with one id per link."""
    non_questions = posts.filter(~col("post_type_id").eqNullSafe(QUESTION)).filter(
        all_not_null("id")
    )
    links = non_questions.select(
        "id", explode(extract_wiki_links("body", domain)).alias("url")
    )
    return collect_lists(links, "url", "post_ids", "id", page_size=page_size)


def wiki_link_index(
    spark: SparkSession, tables: str, domain: str = WIKI_DOMAIN
) -> DataFrame:
    """Index the dump's answers and other non-question posts by the wiki articles they link to."""
    return build_link_index(Dump.from_table(spark, tables, "post_dump").records, domain)


def wiki_link_index_pages(
    spark: SparkSession,
    tables: str,
    domain: str = WIKI_DOMAIN,
    page_size: int = INDEX_PAGE_SIZE,
) -> DataFrame:
    """Build a paginated link index, so even the most linked article's posting list fits without truncation."""
    return build_link_index(
        Dump.from_table(spark, tables, "post_dump").records, domain, page_size
    )


@batch_job
def wiki_link_index_job(
    spark: SparkSession,
    posts: str,
    output: str,
    domain: str = WIKI_DOMAIN,
    page_size: int | None = None,
) -> Report:
    """Write TSV rows of wiki URL and the space-separated ids of the posts that link to it.

    If ``page_size`` is set, the page number and page count are written between those two columns.
    """
    counters = Counters()
    index = build_link_index(
        Dump.from_files(spark, posts, POSTS, counters).records, domain, page_size
    )
    write_tsv(
        index.withColumn(
            "post_ids", array_join(col("post_ids").cast("array<string>"), " ")
        ),
        output,
    )
    return counters.report()


def build_word_index(posts: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return the ascending ``post_ids`` and number of ``occurrences`` for each ``word`` and ``month_start``.

    A posting list cannot exceed its month's post count, so list sizes are checked only if a month is very large.
    """
    tokenized = posts.select(
        "id",
        month_start("creation_date").alias("month_start"),
        tokenize_post().alias("words"),
    )
    postings = count_items_per_row(tokenized, "words", "word", "uses")
    keys = ["word", "month_start"]
    exceeds_task_size = col("posts") * FIELD_BYTES > get_target_task_bytes(
        posts.sparkSession
    )
    if (
        page_size is None
        and count_by(tokenized, ["month_start"], "posts")
        .filter(exceeds_task_size)
        .isEmpty()
    ):
        return postings.groupBy(*keys).agg(
            collect_sorted_list("id").alias("post_ids"),
            F.sum("uses").alias("occurrences"),
        )
    keyed_postings = postings.withColumn("list", concat_ws(" ", *keys))
    posting = struct("id", "uses")
    index = collect_lists(
        keyed_postings, "list", "postings", posting, page_size=page_size, carried=keys
    )
    occurrences = (
        "aggregate(postings.uses, 0L, (total, uses) -> total + uses) as occurrences"
    )
    return index.selectExpr("*", "postings.id as post_ids", occurrences).drop(
        "list", "postings"
    )


def post_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build the search index of posts by word and month. Use :func:`post_word_index_job` to save it."""
    return build_word_index(read_table_repartitioned(spark, tables, "site_posts"))


def post_word_index_pages(
    spark: SparkSession, tables: str, page_size: int = INDEX_PAGE_SIZE
) -> DataFrame:
    """Build a paginated search index, so even the most frequent word's posting list fits without truncation."""
    return build_word_index(
        read_table_repartitioned(spark, tables, "site_posts"), page_size
    )


def save_word_index(
    posts: DataFrame, path: str, page_size: int | None = None
) -> DataFrame:
    """Write the index and read it back. Files are sorted by word to enable data skipping on lookups."""
    return write_page_table(
        build_word_index(posts, page_size).sortWithinPartitions("word", "month_start"),
        path,
    )


@batch_job
def post_word_index_job(
    spark: SparkSession, posts: str, output: str, page_size: int | None = None
) -> Report:
    """Write the post search index as a table, optionally paginated."""
    return {
        "written": save_word_index(
            read_entity(spark, posts, POSTS), output, page_size
        ).count()
    }
