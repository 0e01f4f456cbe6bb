"""Compare every query that has an exact result with an independent reference implementation in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_query_plan
from threadmill import catalog, crosscheck

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.discover_queries().items()
    if crosscheck.has_statement(name)
}

# These queries switch execution strategy when their input is too large for a single task.
SIZE_DEPENDENT_QUERIES = (
    "answer_delay_percentiles_by_tag",
    "bloom_join_reputable_left",
    "join_users_comments_anti",
    "join_users_comments_full",
    "load_site_export",
    "post_word_index_pages",
    "presorted_join_outer",
    "question_thread_pages",
    "restore_paged_archive",
    "similar_comment_pairs",
    "top_words_by_tag",
)


def compare(spark, name: str, tables: str) -> None:
    result_df = QUERIES_WITH_SQL[name](spark, tables)
    plan = get_query_plan(result_df)
    assert "Scan" in plan
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
    assert_matches_sql(result_df, name, tables)


@pytest.fixture(scope="class")
def comparisons(request, spark, tables, awkward):
    """Yield futures for the selected comparisons, run concurrently because each small query uses only one core."""
    dataset_dirs = {"typical": tables, "awkward": awkward}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["rows"]): pool.submit(
            compare, spark.newSession(), case["name"], dataset_dirs[case["rows"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("rows", ["typical", "awkward"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, comparisons, name, rows):
        comparisons[name, rows].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_strategies(spark, tables, as_if_large, name):
    assert_matches_sql(QUERIES_WITH_SQL[name](spark, tables), name, tables)
