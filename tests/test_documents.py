"""Nested documents and a join's pairs are inputs like any other. All rows are made up."""

import gzip
import json
import shutil
from pathlib import Path

import pytest

from tests.support import (
    run_duckdb_query,
    get_query_plan,
    read_text,
    row,
    collect_tuples,
    write_text,
)
from threadmill import catalog, crosscheck
from threadmill.schemas import COMMENTS, POSTS, USERS
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.pages import MissingPages
from threadmill.sources.tables import table_path
from threadmill.streaming import summaries

JOBS = catalog.discover_jobs()
QUERIES = catalog.discover_queries()
THREAD_POSTS_SQL = crosscheck.render_statement("thread_posts", "site_posts")
COMMENT_COLUMNS = "id, post_id, user_id, text"
THREAD_COMMENTS_SQL = f"select distinct {COMMENT_COLUMNS} from site_comments where post_id in (select id from {THREAD_POSTS_SQL})"


def expected(tables_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(record.values())
        for record in run_duckdb_query(tables_dir, f"{sql} order by id")
    ]


def read(spark, path, entity, columns: str) -> list[tuple]:
    return collect_tuples(
        read_entity(spark, str(path), entity).select(*columns.split(", "))
    )


@pytest.fixture(scope="module")
def exported(spark, awkward, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("documents")
    input_paths = [
        table_path(awkward, name) for name in ("site_posts", "site_comments")
    ]
    JOBS["question_threads"](spark, *input_paths, f"{output_dir}/whole")
    JOBS["question_threads"](spark, *input_paths, f"{output_dir}/paged", page_size=2)
    JOBS["user_history_pages"](
        spark, *input_paths, f"{output_dir}/histories", page_size=2
    )
    QUERIES["question_threads"](spark, awkward).write.parquet(f"{output_dir}/parquet")
    for name in ("whole", "paged"):
        write_text(
            output_dir / f"{name} without notes" / "deep" / "a.gz",
            reversed(read_text(output_dir / name)),
        )
    return output_dir


def copy_export_with_lines(export_dir: Path, target_dir: Path, lines: list[str]) -> str:
    """Copy the paged export, keeping its metadata files and replacing its data with ``lines``."""
    shutil.copytree(
        export_dir / "paged", target_dir, ignore=shutil.ignore_patterns("*part-*")
    )
    return write_text(target_dir / "part-0", lines)


@pytest.mark.parametrize(
    "form", ["whole", "paged", "parquet", "whole without notes", "paged without notes"]
)
def test_posts_and_comments_round_trip_through_every_thread_format(
    spark, awkward, exported, form
):
    assert (
        read(spark, exported / form, COMMENTS, COMMENT_COLUMNS)
        == expected(awkward, THREAD_COMMENTS_SQL)
        != []
    )
    posts_sql = f"select id, nullif(question_id, id), if(role = 'question', title, null), body from {THREAD_POSTS_SQL}"
    assert (
        read(spark, exported / form, POSTS, "id, parent_id, title, body")
        == expected(awkward, posts_sql)
        != []
    )


def test_flattened_histories_are_readable_by_downstream_jobs(
    spark, awkward, exported, out
):
    comments = expected(
        awkward,
        f"select distinct {COMMENT_COLUMNS} from site_comments where user_id is not null",
    )
    posts = expected(
        awkward,
        "select id, owner_user_id, score, body from site_posts where owner_user_id is not null",
    )
    report = JOBS["flatten_documents"](spark, f"{exported}/histories", out)
    assert report == dict(posts=len(posts), comments=len(comments))
    assert read(spark, out, COMMENTS, COMMENT_COLUMNS) == comments
    assert read(spark, out, POSTS, "id, owner_user_id, score, body") == posts
    with pytest.raises(ValueError, match="no table of users"):
        read_entity(spark, f"{exported}/histories", USERS)


def test_documents_are_flattened_without_shuffle(spark, exported):
    for layout in ("whole", "paged"):
        assert "Exchange" not in get_query_plan(
            read_entity(spark, f"{exported}/{layout}", COMMENTS)
        )


def test_batch_and_streaming_word_counts_match_for_documents(spark, exported, tmp_path):
    JOBS["comment_word_count"](spark, f"{exported}/paged", f"{tmp_path}/batch")
    JOBS["stream_word_count"](spark, f"{exported}/whole", f"{tmp_path}/stream")
    stream_counts = collect_tuples(
        summaries.get_word_count_table(spark, f"{tmp_path}/stream").read()
    )
    assert (
        sorted(read_text(tmp_path / "batch"))
        == sorted(f"{word}\t{count}" for word, count in stream_counts)
        != []
    )


def test_missing_pages_missing_threads_and_truncated_documents_raise(
    spark, exported, tmp_path
):
    lines = read_text(exported / "paged")
    longest_thread_page = max(lines, key=lambda line: json.loads(line)["part_count"])
    thread_pages = [
        line
        for line in lines
        if json.loads(line)["question_id"]
        == json.loads(longest_thread_page)["question_id"]
    ]
    for name, dropped_lines, error_pattern in [
        ("page", [longest_thread_page], r"question \d+ has \d+ of its"),
        ("thread", thread_pages, "are left"),
    ]:
        with pytest.raises(MissingPages, match=error_pattern):
            read_entity(
                spark,
                copy_export_with_lines(
                    exported, tmp_path / name, sorted({*lines} - {*dropped_lines})
                ),
                COMMENTS,
            )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_entity(
            spark,
            copy_export_with_lines(
                exported, tmp_path / "cut", [*lines[1:], lines[0][:-9]]
            ),
            COMMENTS,
        ).collect()


def test_duplicate_pages_keep_last_occurrence(spark, awkward, exported, tmp_path):
    lines = read_text(exported / "paged")
    stale_lines = [line.replace('"text":"', '"text":"old ') for line in lines]
    records_df = Dump.from_files(
        spark,
        copy_export_with_lines(exported, tmp_path / "twice", stale_lines + lines),
        COMMENTS,
    ).records
    assert collect_tuples(records_df.select(*COMMENT_COLUMNS.split(", "))) == expected(
        awkward, THREAD_COMMENTS_SQL
    )


@pytest.fixture
def dumps(tmp_path) -> tuple[str, str]:
    """Write dumps with leading, trailing and embedded tabs, so joined lines cannot be split on the tab alone."""
    users = [
        row(Id=1, Reputation=5),
        '\t<row\tId="2" AboutMe="a /> b" />\t',
        '\t<row Id="3"/>',
        row(Id=4),
    ]
    comments = [
        row(Id=10, UserId=1),
        '\t<row Id="11"\tUserId="2" Text="/>" />\t',
        '\t<row Id="12" UserId="9"/>\t',
    ]
    return write_text(tmp_path / "u" / "a", users), write_text(
        tmp_path / "c" / "a", [*comments, row(Id=13)]
    )


def test_joined_line_pairs_are_read_as_comments(spark, dumps, tmp_path):
    authored_comments = [(10, 1, None), (11, 2, "/>"), (12, 9, None)]
    JOBS["join_users_comments"](spark, *dumps, f"{tmp_path}/full", "fullouter")
    JOBS["lookup_comment_authors"](
        spark, *reversed(dumps), f"{tmp_path}/looked-up", "left"
    )
    assert (
        read(spark, tmp_path / "full", COMMENTS, "id, user_id, text")
        == authored_comments
    )
    assert read(spark, tmp_path / "looked-up", COMMENTS, "id, user_id, text") == [
        *authored_comments,
        (13, None, None),
    ]
    assert (
        JOBS["append_new_comments"](spark, f"{tmp_path}/full", f"{tmp_path}/table")[
            "inserted"
        ]
        == 3
    )
    report = JOBS["stream_ingest_comments"](
        spark, f"{tmp_path}/full", f"{tmp_path}/streamed"
    )
    assert report == dict(batches=1, loaded=3, quarantined=0)
    with pytest.raises(ValueError, match="a join's pairs"):
        read_entity(spark, f"{tmp_path}/full", USERS)


@pytest.mark.parametrize(
    ("name", "how"),
    [("join_users_comments", "full"), ("lookup_comment_authors", "left")],
)
def test_joining_dump_with_table_matches_joining_ingested_tables(
    spark, awkward, tmp_path, name, how
):
    raw_paths = dict(
        users=table_path(awkward, "user_dump"),
        comments=table_path(awkward, "comment_dump"),
    )
    ingested_paths = {entity: f"{tmp_path}/{entity}" for entity in raw_paths}
    for entity, dump_path in raw_paths.items():
        JOBS["ingest_dump"](spark, entity, dump_path, ingested_paths[entity])

    def run_join(output_name: str, **input_overrides: str) -> list[tuple]:
        JOBS[name](
            spark,
            **ingested_paths | input_overrides,
            output=f"{tmp_path}/{output_name}",
            how=how,
        )
        return collect_tuples(spark.read.parquet(f"{tmp_path}/{output_name}"))

    assert (
        run_join("tables")
        == run_join("a", users=raw_paths["users"])
        == run_join("b", comments=raw_paths["comments"])
        != []
    )


@pytest.mark.parametrize(
    ("name", "content", "fault"),
    [
        ("a.gz", gzip.compress(b'<post Id="1" />\n'), "nested posts"),
        ("a.xml", gzip.compress(row(Id=1).encode()), "compressed with gzip"),
        ("a.xml", f"{row(Id=1)}\t{row(Id=2, UserId=1)}".encode(), "pairs of lines"),
        ("a.xml", row(Id=1).encode("utf-16"), "UTF-16"),
        ("a.xml", b"7z\xbc\xaf\x27\x1c", "archive"),
        ("a.xml", b"Obj\x01", "Avro"),
    ],
    ids=["zipped posts", "misnamed gzip", "pairs", "utf-16", "7z", "avro"],
)
def test_unsupported_file_formats_are_rejected(spark, tmp_path, name, content, fault):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError, match=fault):
        Dump.from_files(spark, str(tmp_path), COMMENTS)
