"""Test that streaming results match batch results regardless of row order, micro-batch boundaries or replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, row, collect_tuples, write_text
from threadmill.runtime.session import configured
from threadmill.sources.tables import table_path
from threadmill.streaming import ingest, routing, summaries

# Stream name -> (job, streaming input tables, static input tables, result reader).
STREAMING_CASES = {
    "stream_word_count": (
        summaries.stream_word_count_job,
        ["site_comments"],
        [],
        lambda spark, out: summaries.get_word_count_table(spark, out).read(),
    ),
    "stream_user_comment_span": (
        summaries.stream_user_comment_span_job,
        ["site_comments"],
        [],
        lambda spark, out: summaries.get_comment_span_table(spark, out).read(),
    ),
    "stream_hourly_comment_length": (
        summaries.stream_hourly_comment_length_job,
        ["site_comments"],
        [],
        lambda spark, out: summaries.get_hourly_length_table(spark, out).read(),
    ),
    "stream_reputation_upserts": (
        ingest.stream_reputation_upserts_job,
        ["user_dump"],
        [],
        lambda spark, out: ingest.get_reputation_table(spark, out)
        .read()
        .drop("file_path"),
    ),
    "stream_ingest_comments": (
        ingest.stream_ingest_comments_job,
        ["comment_dump"],
        [],
        ingest.ingested_comments,
    ),
    "stream_bin_posts": (
        routing.stream_bin_posts_job,
        ["site_posts"],
        [],
        lambda spark, out: routing.read_binned_posts(spark, out).selectExpr(
            "bin", "id as post_id", "title", "tags"
        ),
    ),
    "stream_hot_comment_alerts": (
        routing.stream_hot_comment_alerts_job,
        ["site_comments"],
        ["hot_words", "site_users"],
        routing.alerts,
    ),
    "stream_post_comment_join": (
        routing.stream_post_comment_join_job,
        ["site_posts", "site_comments"],
        [],
        routing.early_comments,
    ),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_alerts_match_sql_when_watch_list_exceeds_inline_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(routing, "MAX_INLINE_WORDS", 1)
    assert_matches_sql(
        routing.stream_hot_comment_alerts(spark, awkward),
        "stream_hot_comment_alerts",
        awkward,
    )


def test_redelivered_comments_are_deduplicated_to_one_alert(
    spark, awkward, tmp_path, out
):
    comments_path = table_path(str(tmp_path), "comments")
    spark.range(50_000, numPartitions=3).selectExpr(
        "1L as id", "'too hot' as text"
    ).write.parquet(comments_path)
    static_paths = [table_path(awkward, name) for name in ("hot_words", "site_users")]
    assert routing.stream_hot_comment_alerts_job(
        spark, comments_path, *static_paths, out
    ) == {"batches": 1, "written": 1}
    assert collect_tuples(routing.alerts(spark, out)) == [
        (1, None, None, None, ["hot"], None)
    ]


def test_skewed_join_state_is_balanced_across_partitions(spark, tmp_path):
    posts_path, comments_path = (
        table_path(str(tmp_path), name) for name in ("posts", "comments")
    )
    noon = "timestamp_ntz'2012-01-01 12:00:00' as creation_date"
    spark.range(3_000).selectExpr("id", noon).write.parquet(posts_path)
    spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 3) as post_id", noon
    ).write.parquet(comments_path)
    for num_partitions in (2, 12):
        output_dir = tmp_path / f"out{num_partitions}"
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            assert (
                routing.stream_post_comment_join_job(
                    spark, posts_path, comments_path, str(output_dir)
                )["matches"]
                == 9_000
            )
        # Each state partition writes its matches to a separate file.
        max_partition_rows = max(
            pq.read_metadata(file).num_rows
            for file in (output_dir / "table").glob("part-*")
        )
        assert max_partition_rows < 1.4 * 9_000 / num_partitions


def test_backlog_salting_limits_post_replication_and_matches_later_comments(
    spark, tmp_path, out
):
    posts_path, comments_path = (
        table_path(str(tmp_path), name) for name in ("posts", "comments")
    )
    noon = "timestamp_ntz'2012-01-01 12:00:00' as creation_date"
    spark.range(499).selectExpr("id", noon).write.parquet(posts_path)
    backlog_df = spark.range(5_000).selectExpr("id", "id % 500 as post_id", noon)
    backlog_df.union(backlog_df.limit(50)).union(
        spark.sql(f"select 5000L, null, {noon}")
    ).write.parquet(comments_path)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            routing.stream_post_comment_join_job(spark, posts_path, comments_path, out)[
                "matches"
            ]
            == 4_990
        )
        salt_col = routing._build_salt_column(
            spark, comments_path, str(tmp_path / "unused"), None
        )
        assert (
            backlog_df.withColumnRenamed("id", "comment_id")
            .select(salt_col)
            .distinct()
            .count()
            < 700
        )

        spark.range(499, 500).selectExpr("id", noon).write.mode("append").parquet(
            posts_path
        )
        spark.range(4_500, 6_000).selectExpr(
            "id", "id % 500 as post_id", noon
        ).write.mode("append").parquet(comments_path)
        routing.stream_post_comment_join_job(spark, posts_path, comments_path, out)
    assert collect_tuples(
        routing.early_comments(spark, out).select("comment_id", "post_id")
    ) == [(comment_id, comment_id % 500) for comment_id in range(6_000)]


def test_ingest_loads_new_files_and_quarantines_malformed_lines(spark, tmp_path, out):
    # Synthetic row, intentionally truncated.
    malformed = '<row Id="2" Te'
    input_dir = write_text(
        tmp_path / "in" / "0.xml",
        ["<comments>", row(Id=1, Text="a"), malformed, malformed, malformed],
    )
    assert ingest.stream_ingest_comments_job(spark, input_dir, out) == {
        "batches": 1,
        "loaded": 1,
        "quarantined": 3,
    }
    write_text(
        tmp_path / "in" / "1.xml.gz",
        [row(Text="a", Id=1), row(Id=1, Text=""), row(Id=1)],
    )
    assert ingest.stream_ingest_comments_job(spark, input_dir, out) == {
        "batches": 1,
        "loaded": 2,
        "quarantined": 0,
    }
    assert ingest.stream_ingest_comments_job(spark, input_dir, out) == {"batches": 0}
    assert collect_tuples(
        ingest.ingested_comments(spark, out).select("id", "text")
    ) == [(1, None), (1, ""), (1, "a")]
    assert (
        collect_tuples(ingest.read_quarantined_lines(spark, out))
        == [("0.xml", malformed)] * 3
    )


def test_late_arriving_file_does_not_overwrite_newer_values(spark, tmp_path, out):
    input_dir = write_text(
        tmp_path / "in" / "1.xml",
        [row(Id=1, Reputation=2), row(Id=1, Reputation=3), "<row"],
    )
    report = ingest.stream_reputation_upserts_job(spark, input_dir, out)
    assert report == {
        "batches": 1,
        "users_read": 2,
        "users_malformed": 1,
        "users_framing": 0,
    }
    write_text(
        tmp_path / "in" / "0.xml.gz",
        ["", "", row(Id=1, Reputation=1), row(Id=2, Reputation=1)],
    )
    ingest.stream_reputation_upserts_job(spark, input_dir, out)
    assert collect_tuples(
        ingest.get_reputation_table(spark, out).read().select("user_id", "reputation")
    ) == [(1, 3), (2, 1)]


def test_bin_posts_reports_row_counts_and_preserves_session_config(spark, awkward, out):
    original_conf = spark.conf.getAll
    report = routing.stream_bin_posts_job(spark, table_path(awkward, "site_posts"), out)
    assert report == {
        "batches": 1,
        "wheels-tag": 1,
        "chain-tag": 3,
        "weight-tag": 0,
        "pedals-tag": 1,
        "bike-post": 1,
    }
    assert spark.conf.getAll == original_conf


def test_running_stream_processes_new_files(spark, tmp_path, out):
    def wait_for_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while ingest.get_reputation_table(spark, out).read().count() < min_rows:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    input_dir = write_text(tmp_path / "in" / "0.xml", [row(Id=1, Reputation=1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.stream_reputation_upserts_job,
            spark,
            input_dir,
            out,
            every="200 milliseconds",
        )
        try:
            wait_for_rows(1)
            write_text(tmp_path / "1.xml", [row(Id=2, Reputation=1)])
            (tmp_path / "1.xml").rename(tmp_path / "in" / "1.xml")
            wait_for_rows(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result()["users_read"] == 2
