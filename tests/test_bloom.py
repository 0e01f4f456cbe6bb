from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    get_query_plan,
    collect_tuples,
    write_text,
)
from threadmill import crosscheck
from threadmill.operators.bloom import BloomFilter, BloomShape
from threadmill.plans.filtering.membership import (
    bloom_extend_job,
    bloom_filter_comments,
    bloom_train_commenters,
    bloom_train_job,
    filter_watchlist_comments,
)
from threadmill.plans.joins.authors import (
    bloom_join_reputable_anti,
    bloom_join_reputable_full,
    bloom_join_reputable_left,
    bloom_join_reputable_right,
)
from threadmill.runtime.counters import JobFailed
from threadmill.runtime.session import configured
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import Dump
from threadmill.sources.tables import read_table


@pytest.fixture(scope="module")
def evens(spark, tmp_path_factory) -> BloomFilter:
    return BloomFilter.train(spark.range(0, 100_000, 2), "id").save(
        str(tmp_path_factory.mktemp("bloom") / "evens")
    )


def test_shape_matches_standard_sizing_formula():
    assert BloomShape.for_keys(100, 0.01) == BloomShape(958, 7)
    assert BloomShape.for_keys(1, 0.99) == BloomShape(1, 1)
    for capacity, rate in [(0, 0.01), (10, 0), (10, 1)]:
        with pytest.raises(ValueError):
            BloomShape.for_keys(capacity, rate)


def test_no_false_negatives_and_false_positive_rate_near_target(spark, evens):
    marked_df = evens.mark(spark.range(100_000), "id")
    rates = dict(
        marked_df.groupBy(col("id") % 2).agg(expr("avg(int(accepted))")).collect()
    )
    assert evens.key_count == 50_000 and rates[0] == 1
    assert 0.008 < rates[1] < 0.0125


def test_shuffle_probe_matches_broadcast_probe(spark, evens, as_if_large):
    keys_df = spark.range(5_000).selectExpr("string(nullif(id, 0)) as key")
    shuffled_df = replace(evens, max_broadcast_bytes=100).mark(keys_df, "key")
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert collect_tuples(shuffled_df) == collect_tuples(evens.mark(keys_df, "key"))
    assert collect_tuples(shuffled_df.filter("key is null or key = '2'")) == [
        (None, False),
        ("2", True),
    ]


def test_large_filter_avoids_shuffling_rows_when_few_keys_match(
    spark, evens, as_if_large
):
    df = spark.range(5_000).selectExpr("id", "id % 20 as key")
    filtered_df = replace(evens, max_broadcast_bytes=10_000).screen(df, "key")
    assert "hashpartitioning" not in get_query_plan(filtered_df)
    assert collect_tuples(filtered_df) == collect_tuples(evens.screen(df, "key"))


@pytest.mark.parametrize(
    "query", [bloom_join_reputable_left, bloom_join_reputable_full]
)
def test_join_results_are_unchanged_when_filter_is_too_large_to_broadcast(
    spark, awkward, monkeypatch, query
):
    expected = collect_dicts(query(spark, awkward))
    monkeypatch.setattr(BloomFilter, "fits_broadcast", False)
    assert_same_rows(collect_dicts(query(spark, awkward)), expected)


def test_inline_array_probe_matches_join_probe(spark, out):
    small_filter = BloomFilter.train(spark.range(0, 30_000, 10), "id").save(out)
    df = spark.range(2_000)
    keys = expr(
        "if(id = 0, null, array(string(3 * id), string(3 * id + 1), string(id)))"
    )
    inline_df = small_filter.screen_any(df, keys, "first")
    assert small_filter.shape.block_count > 1 and "Exchange" not in get_query_plan(
        inline_df
    )
    assert collect_tuples(inline_df) == collect_tuples(
        replace(small_filter, max_broadcast_bytes=0).screen_any(df, keys, "first")
    )
    assert (10, "30") in collect_tuples(inline_df)


def test_large_watchlist_is_probed_without_shuffle_or_join(spark, tables, out):
    synthetic_words_df = spark.range(100_000).selectExpr(
        "concat('watched', id) as word"
    )
    watchlist_filter = BloomFilter.train(
        synthetic_words_df.union(read_table(spark, tables, "hot_words")), "word"
    ).save(out)
    comments = Dump(read_table(spark, tables, "comment_dump"), COMMENTS)
    matched_df = filter_watchlist_comments(comments, watchlist_filter)
    main_plan, _, subquery_plan = get_query_plan(matched_df).partition("Subqueries")
    assert not watchlist_filter.fits_inline and "comment_dump" not in subquery_plan
    assert not [
        fragment for fragment in ("Exchange", "Join", "_bits") if fragment in main_plan
    ]
    assert (
        collect_tuples(matched_df)
        == collect_tuples(
            filter_watchlist_comments(
                comments, replace(watchlist_filter, max_broadcast_bytes=0)
            )
        )
        != []
    )


@pytest.mark.parametrize("max_bytes", [2**20, 0])
def test_duplicate_rows_are_preserved_and_empty_blocks_reject_all_keys(
    spark, max_bytes
):
    sparse_filter = BloomFilter.train(spark.range(3), "id", capacity=100_000)
    df = spark.range(1_000).selectExpr("id div 2 as id")
    matched_df = replace(sparse_filter, max_broadcast_bytes=max_bytes).screen_any(
        df, expr("array(id + 9, id)"), "first"
    )
    assert collect_tuples(matched_df) == [(key, key) for key in (0, 0, 1, 1, 2, 2)]


def test_empty_filter_rejects_all_keys(spark, out):
    empty_filter = BloomFilter.train(spark.range(0), "id").save(out)
    assert empty_filter.screen(spark.range(100), "id").isEmpty()
    assert empty_filter.screen_any(
        spark.range(100), expr("array(string(id))"), "first"
    ).isEmpty()


def test_every_commenter_is_accepted(spark, site):
    commenter_ids = {
        record["user_id"]
        for record in run_duckdb_query(site, "select user_id from site_comments")
    } - {None}
    users = bloom_train_commenters(spark, site).collect()
    false_positive_flags = [
        user.accepted for user in users if user.user_id not in commenter_ids
    ]
    assert len(users) == len(run_duckdb_query(site, "select id from site_users"))
    assert all(user.accepted for user in users if user.user_id in commenter_ids)
    assert sum(false_positive_flags) <= 0.03 * len(false_positive_flags) + 5
    assert {BloomShape(*user[2:]) for user in users} == {
        BloomShape.for_keys(max(len(commenter_ids), 100), 0.01)
    }


def test_every_comment_with_watchlist_word_is_retained(spark, site):
    records_sql = crosscheck.render_statement("comment_records", "comment_dump")
    comments = run_duckdb_query(
        site,
        f"select line_no, coalesce({crosscheck.render_statement('tokens', 'text')}, []) as t from {records_sql}",
    )
    watchlist = {record["word"] for record in run_duckdb_query(site, "from hot_words")}
    matches = {
        record.line_no: record.matched_token
        for record in bloom_filter_comments(spark, site).collect()
    }
    accepted_tokens = watchlist | set(matches.values())
    first_matches = {
        comment["line_no"]: next(
            (token for token in comment["t"] if token in accepted_tokens), None
        )
        for comment in comments
    }
    assert matches == {
        line_no: token for line_no, token in first_matches.items() if token
    }
    assert len(accepted_tokens - watchlist) <= 5 + 0.03 * len(
        {token for comment in comments for token in comment["t"]}
    )


def test_full_join_adds_only_a_few_false_positive_keys_with_all_their_rows(spark, site):
    joined = collect_dicts(bloom_join_reputable_full(spark, site))
    expected = run_duckdb_query(
        site, crosscheck.render_statement("bloom_join_reputable_left")
    )
    assert_same_rows([pair for pair in joined if pair["u_id"] is not None], expected)
    false_positives = Counter(
        pair["c_user_id"] for pair in joined if pair["u_id"] is None
    )
    comment_counts = Counter(
        record["user_id"]
        for record in run_duckdb_query(site, "select user_id from site_comments")
    )
    assert (
        None not in false_positives
        and len(false_positives) <= 0.03 * len(comment_counts) + 5
    )
    assert all(
        comment_counts[user_id] == count for user_id, count in false_positives.items()
    )
    unmatched = [pair for pair in joined if None in (pair["u_id"], pair["c_id"])]
    assert_same_rows(collect_dicts(bloom_join_reputable_anti(spark, site)), unmatched)


def test_right_join_adds_only_a_few_false_positive_keys_with_all_their_rows(
    spark, site
):
    joined = collect_dicts(bloom_join_reputable_right(spark, site))
    expected = run_duckdb_query(
        site, crosscheck.render_statement("bloom_join_reputable_inner")
    )
    assert_same_rows([pair for pair in joined if pair["user_line"]], expected)
    false_positives = Counter(
        pair["user_id"] for pair in joined if not pair["user_line"]
    )
    comment_counts = Counter(
        record["user_id"]
        for record in run_duckdb_query(
            site, f"from {crosscheck.render_statement('comment_lines')}"
        )
    )
    assert (
        None not in false_positives
        and len(false_positives) <= 0.03 * len(comment_counts) + 5
    )
    assert all(
        comment_counts[user_id] == count for user_id, count in false_positives.items()
    )


def test_extended_filter_matches_filter_trained_on_all_keys(spark, evens):
    partial_filter = BloomFilter.train(spark.range(0, 50_000, 2), "id", capacity=50_000)
    extended_filter = partial_filter.extended(spark.range(40_000, 100_000, 2), "id")
    assert collect_tuples(extended_filter.blocks) == collect_tuples(evens.blocks)
    assert 49_950 < extended_filter.key_count <= 50_000
    assert evens.false_positive_rate() == pytest.approx(0.01, rel=0.1)


def test_over_capacity_filter_is_not_saved(spark, tmp_path, out):
    small_input, large_input = (
        write_text(tmp_path / str(size) / "words", map(str, range(size)))
        for size in (50, 500)
    )
    bloom_train_job(
        spark, write_text(tmp_path / "none" / "words", []), f"{tmp_path}/filter"
    )
    with pytest.raises(JobFailed, match="overfull"):
        bloom_extend_job(spark, f"{tmp_path}/filter", large_input, out)
    assert not Path(out).exists()
    assert (
        bloom_extend_job(spark, f"{tmp_path}/filter", small_input, out)["key_count"]
        == 50
    )
    assert BloomFilter.load(spark, out).screen(spark.range(50), "id").count() == 50


def test_training_large_filter_shuffles_keys_instead_of_bitmaps(spark):
    keys_df = spark.range(30_000)
    with configured(spark, {"spark.sql.shuffle.partitions": "64"}):
        expected = dict(BloomFilter.train(keys_df, "id").blocks.collect())
    blocks_df = BloomFilter.train(keys_df, "id").blocks
    assert get_query_plan(blocks_df).count("Arguments: hashpartitioning") == 1
    assert dict(blocks_df.collect()) == expected
