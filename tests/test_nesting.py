"""Tests that nested lists keep their structure and order under skew, with one hot key holding a third of the items."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import explode

from tests.support import (
    assert_matches_sql,
    collect_dicts,
    run_duckdb_query,
    max_partition_fraction,
    collect_tuples,
)
from threadmill import catalog, crosscheck
from threadmill.operators import nesting
from threadmill.operators.nesting import ListTooLongError, collect_lists, nest_children
from threadmill.plans.layout.hierarchies import build_thread_pages
from threadmill.plans.summaries.indexes import build_word_index
from threadmill.runtime.session import configured
from threadmill.runtime.workspace import materialize
from threadmill.sources.tables import read_table


@pytest.fixture(scope="module")
def children(spark):
    """Return skewed child rows, each appearing twice, whose items and sort keys do not follow the input row order."""
    base_df = spark.range(9_000).selectExpr("id div 2 as n")
    return materialize(
        base_df.selectExpr(
            "if(n % 3 = 0, 0, n % 500 + 1) as id",
            "xxhash64(n) as at",
            "string(n) as item",
        )
    )


def expected_lists(children, distinct: bool = False) -> dict[int, list[str]]:
    items_by_key = defaultdict(list)
    for key, _, item in collect_tuples(children.distinct() if distinct else children):
        items_by_key[key].append(item)
    return items_by_key


def test_nesting_keeps_childless_parents_and_drops_orphans(spark):
    rows = [(0, 2, "a"), (0, 1, "b"), (9, 3, "c"), (None, 4, "d")]
    children_df = spark.createDataFrame(rows, "id long, at int, v string")
    assert collect_tuples(
        nest_children(spark.range(2), children_df, "id", "list", "v", order="at")
    ) == [(0, ["b", "a"]), (1, [])]


@pytest.mark.parametrize("distinct", [False, True])
def test_hot_key_list_is_range_sorted_into_single_row(
    spark, children, as_if_large, distinct
):
    nested_df = nest_children(
        spark.range(600), children, "id", "list", "item", "at", distinct
    )
    expected = expected_lists(children, distinct)
    assert collect_tuples(nested_df) == [(key, expected[key]) for key in range(600)]


def test_oversized_list_raises_with_its_key_unless_orphaned(
    spark, children, as_if_large, monkeypatch
):
    monkeypatch.setattr(nesting, "MAX_ROW_BYTES", 20_000)
    with pytest.raises(ListTooLongError, match="the list of id 0 "):
        collect_lists(children, "id", "list", "item", "at")
    assert (
        nest_children(spark.range(1, 9), children, "id", "list", "item", "at").count()
        == 8
    )


def test_pages_are_consecutive_and_hot_key_is_spread_across_partitions(
    spark, children, as_if_large
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages_df = nest_children(
            spark.range(600), children, "id", "list", "item", "at", page_size=10
        )
        assert max_partition_fraction(pages_df.select("id", explode("list"))) < 0.25
    items_by_key = expected_lists(children)
    expected = []
    for key in range(600):
        parts = [
            items_by_key[key][start : start + 10]
            for start in range(0, len(items_by_key[key]), 10)
        ] or [[]]
        expected += [
            (key, part_no, len(parts), part) for part_no, part in enumerate(parts, 1)
        ]
    assert collect_tuples(pages_df) == expected


def test_word_index_keeps_all_occurrences_of_frequent_word_in_one_row(
    spark, as_if_large
):
    columns = (
        "id",
        "if(id % 3 = 0, 'hot hot', 'mild') as title",
        "'' as body",
        "timestamp(null) as creation_date",
    )
    posts_df = spark.range(4_500).selectExpr(*columns)
    hot_ids, mild_ids = (
        [n for n in range(4_500) if (n % 3 == 0) == is_hot] for is_hot in (True, False)
    )
    assert collect_tuples(build_word_index(posts_df)) == [
        ("hot", None, hot_ids, 3_000),
        ("mild", None, mild_ids, 3_000),
    ]
    assert collect_tuples(
        build_word_index(posts_df, page_size=1_000).filter("word = 'hot'")
    ) == [
        ("hot", None, 1, 2, hot_ids[:1_000], 2_000),
        ("hot", None, 2, 2, hot_ids[1_000:], 1_000),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "nest_post_comments",
        "nest_question_answers",
        "question_threads",
        "user_history_pages",
        "wiki_link_index",
    ],
)
def test_query_matches_sql_when_most_lists_exceed_size_threshold(spark, awkward, name):
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10"}):
        assert_matches_sql(
            catalog.discover_queries()[name](spark, awkward), name, awkward
        )


def test_thread_pages_contain_each_post_and_comment_once_in_reading_order(
    spark, tables
):
    input_dfs = (
        read_table(spark, tables, name) for name in ("site_posts", "site_comments")
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for page in sorted(
        collect_dicts(build_thread_pages(*input_dfs, 5)),
        key=lambda page: page["part_no"],
    ):
        actual[page["question_id"]] += [
            (entry["kind"], entry["id"], entry["text"]) for entry in page["entries"]
        ]
    for thread in run_duckdb_query(
        tables, crosscheck.render_statement("question_threads")
    ):
        for post in ({"id": thread["question_id"], **thread}, *thread["answers"]):
            kind = "question" if "answers" in post else "answer"
            expected[thread["question_id"]].append((kind, post["id"], post["body"]))
            expected[thread["question_id"]] += [
                ("comment", comment["id"], comment["text"])
                for comment in post["comments"]
            ]
    assert actual == expected
