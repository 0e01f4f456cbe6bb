"""Batch search over a saved inverted index, paged or unpaged.

Only the posting lists of the query terms are read, each once regardless of how many queries share the term. Each
query takes its candidates from its rarest term, so common terms are checked only against those and cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, size, struct

from threadmill.functions.text import words
from threadmill.operators.joins import lookup_join
from threadmill.operators.skew import NO_HOT_KEYS, salted_join
from threadmill.plans import batch_job
from threadmill.plans.summaries.indexes import save_word_index
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import exists
from threadmill.runtime.workspace import new_intermediate_path, materialize
from threadmill.schemas import POSTS
from threadmill.sources.discovery import discover_source
from threadmill.sources.dumps import read_entity
from threadmill.sources.lines import read_lines
from threadmill.sources.pages import (
    validate_and_deduplicate_pages,
    read_expected_page_count,
    validate_row_count,
)
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import (
    read_table_repartitioned,
    read_table,
    create_small_dataframe,
)

EXAMPLE_SEARCHES = (
    "chain lube",
    "Rim, SPOKE rim",
    "can't ride",
    "the bike",
    "chain zzzz",
    "26",
)

# Indexes built for search are paged so that high-frequency terms cannot produce oversized posting lists.
SEARCH_PAGE_SIZE = 10_000

# Maximum number of terms to push down as a scan predicate, which skips index data containing none of them.
MAX_PUSHED_WORDS = 1_000

_PAGE_COLUMNS = ("month_start", "part_no", "part_count")


def find_matching_posts(index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_no`` and ``post_id`` for each post that contains every term in a query's ``text``.

    Queries are tokenized like titles. A query with no terms or an unknown term matches nothing. In a paged index,
    pages are deduplicated, and a page missing from a query term's monthly posting list is an error.
    """
    searches = materialize(
        searches.select("search_no", array_distinct(words("text")).alias("words"))
    )
    terms_df = searches.withColumn("word", explode("words"))
    page_columns = _page_columns(index)
    posting_lists_df = _lookup_posting_lists(
        index.select("word", "post_ids", *page_columns),
        terms_df.select("word").distinct(),
    )
    posting_lists_df = (
        _validate_posting_pages(posting_lists_df)
        if page_columns
        else materialize(posting_lists_df)
    )
    doc_freq_df = posting_lists_df.groupBy("word").agg(
        F.sum(size("post_ids")).alias("posts")
    )
    rarest_term = F.min(struct("posts", "word"))["word"].alias("word")
    rarest_terms_df = (
        salted_join(terms_df, doc_freq_df, "word", "left")
        .groupBy("search_no", "words")
        .agg(rarest_term)
    )

    postings_df = posting_lists_df.select("word", explode("post_ids").alias("post_id"))
    candidates_df = lookup_join(postings_df, rarest_terms_df, "word")
    required_terms_df = candidates_df.select(
        "search_no",
        "post_id",
        size("words").alias("needed"),
        explode("words").alias("word"),
    )
    match_counts_df = (
        required_terms_df.join(postings_df, ["word", "post_id"], "semi")
        .groupBy("search_no", "post_id", "needed")
        .count()
    )
    return match_counts_df.filter("count = needed").select("search_no", "post_id")


def _page_columns(index: DataFrame) -> tuple[str, ...]:
    return _PAGE_COLUMNS if set(_PAGE_COLUMNS) <= set(index.columns) else ()


def _validate_posting_pages(pages: DataFrame) -> DataFrame:
    keyed_pages_df = pages.selectExpr(
        "*", "concat_ws(' in ', word, month_start) as id", "0 as line_no"
    )
    return validate_and_deduplicate_pages(keyed_pages_df, "the list of")


def _lookup_posting_lists(index: DataFrame, terms_df: DataFrame) -> DataFrame:
    pushdown_terms = [
        row.word for row in terms_df.limit(MAX_PUSHED_WORDS + 1).collect()
    ]
    return (
        index.filter(col("word").isin(pushdown_terms))
        if len(pushdown_terms) <= MAX_PUSHED_WORDS
        else lookup_join(index, terms_df, "word")
    )


def search_results(
    index: DataFrame, posts: DataFrame, searches: DataFrame
) -> DataFrame:
    """Join each match from :func:`find_matching_posts` to its post's type, creation date, title and body."""
    post_details_df = posts.selectExpr(
        "id as post_id", "post_type_id", "creation_date", "title", "body"
    )
    results_df = lookup_join(
        post_details_df,
        find_matching_posts(index, searches),
        "post_id",
        find_hot_keys=lambda: NO_HOT_KEYS,
    )
    return results_df.select("search_no", *post_details_df.columns)


def search_saved_index(
    spark: SparkSession, tables: str, searches: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Save the site's inverted index and return the posts matching all terms of each query, numbering queries from 1."""
    index = save_word_index(
        read_table_repartitioned(spark, tables, "site_posts"),
        new_intermediate_path(spark),
        SEARCH_PAGE_SIZE,
    )
    query_rows = [
        {"search_no": search_no, "text": text}
        for search_no, text in enumerate(searches, 1)
    ]
    queries_df = create_small_dataframe(spark, query_rows, "search_no int, text string")
    return search_results(index, read_table(spark, tables, "site_posts"), queries_df)


@batch_job
def search_saved_index_job(
    spark: SparkSession, index: str, posts: str, searches: str, output: str
) -> Report:
    """Run a file of queries, one per line, against an inverted index, building the index if it does not exist.

    Accepts any index written by post-word-index. Matches reflect the posts at index build time. The job fails if
    the index has since lost rows, because their terms would be indistinguishable from unknown terms.
    """
    counters = Counters()
    posts_df = read_entity(spark, posts, POSTS)
    queries_df = read_lines(spark, searches, numbered=True).selectExpr(
        "int(line_no) as search_no", "line as text"
    )
    if not exists(spark, index):
        save_word_index(posts_df, index, SEARCH_PAGE_SIZE)
    index_source = discover_source(spark, index)
    page_columns = _page_columns(index_source.table)
    validate_row_count(
        index_source.table,
        ["word", *(page_columns or ["month_start"])],
        read_expected_page_count(spark, index_source.path),
    )
    results_df = search_results(
        index_source.columns("word", "post_ids", *page_columns), posts_df, queries_df
    )
    write_table(counters.watch_all(results_df, "matches"), output)
    return counters.report()
