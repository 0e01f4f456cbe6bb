"""Tests that jobs can read each other's output and that streaming and batch read the same files. Data is synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    get_query_plan,
    read_text,
    row,
    collect_tuples,
    write_parquet,
    write_text,
)
from threadmill import catalog, crosscheck
from threadmill.plans.filtering import searching
from threadmill.plans.joins import enriching
from threadmill.runtime.session import configured
from threadmill.schemas import COMMENTS, POSTS, USERS
from threadmill.sources.discovery import discover_source
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.lines import read_keyed_lines, read_lines, read_tsv, read_words
from threadmill.sources.pages import MissingPages
from threadmill.sources.tables import create_small_dataframe, table_path
from threadmill.streaming import ingest, summaries

JOBS = catalog.discover_jobs()
DUMP_TABLES = ("user_dump", "post_dump", "comment_dump")


@pytest.fixture
def job(spark, tmp_path):
    """Return a job runner that resolves positional arguments such as ``/out`` relative to ``tmp_path``."""

    def run_job(name: str, *args, **options) -> dict:
        is_tmp_path = (
            isinstance(arg, str) and arg.count("/") == 1 and arg[0] == "/"
            for arg in args
        )
        resolved_args = (
            f"{tmp_path}{arg}" if needs_prefix else arg
            for arg, needs_prefix in zip(args, is_tmp_path)
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            return JOBS[name](spark, *resolved_args, **options)

    return run_job


@pytest.fixture(scope="module")
def export(spark, tables, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("loaded") / "export")
    JOBS["load_and_enrich_comments"](
        spark, *(table_path(tables, name) for name in DUMP_TABLES), path
    )
    return path


@pytest.fixture
def delivery(tmp_path) -> str:
    write_text(
        tmp_path / "in" / "day2" / "x=1" / "b.xml.gz",
        [row(Id=2, UserId=7, Text="two"), "<row broken"],
    )
    write_text(tmp_path / "in" / "_partial" / "c.xml", [row(Id=3)])
    return write_text(tmp_path / "in" / "a.xml", [row(Id=1, UserId=7, Text="one")])


def ids(spark, path: Path | str, entity=COMMENTS) -> list[int]:
    return sorted(
        record.id for record in read_entity(spark, str(path), entity).collect()
    )


def test_format_is_detected_from_content_not_file_extension(spark, tmp_path):
    text_dir = write_text(
        tmp_path / "text.parquet" / "a.parquet", ["PAR1 starts this line"]
    )
    parquet_path = write_parquet(
        tmp_path / "table.xml" / "deep" / "a.txt", "word string", [dict(word="x")]
    )
    write_text(tmp_path / "table.xml" / "_SUCCESS", ["hidden"])
    assert collect_tuples(read_words(spark, text_dir)) == [("PAR1 starts this line",)]
    for path in (parquet_path, f"{tmp_path}/table.xml/", f"{tmp_path}/tab*"):
        assert discover_source(spark, path).is_table and collect_tuples(
            read_words(spark, path)
        ) == [("x",)]


def test_mixed_formats_and_schema_mismatches_raise_instead_of_dropping_rows(
    spark, tables, export, tmp_path
):
    write_parquet(tmp_path / "mixed" / "b", COMMENTS.ddl, [dict(id=2)])
    write_text(tmp_path / "mixed" / "a", [row(Id=1)])
    with pytest.raises(Exception, match="b is a Parquet file among text files"):
        read_lines(spark, f"{tmp_path}/mixed/[ab]").count()
    with pytest.raises(ValueError, match="no table of comments"):
        read_entity(spark, table_path(tables, "site_posts"), COMMENTS)
    with pytest.raises(ValueError, match="no table of users"):
        read_entity(spark, f"{export}/enriched_comments", USERS)
    with pytest.raises(ValueError, match="different columns"):
        read_lines(spark, export)
    with pytest.raises(ValueError, match="no column key_text"):
        read_keyed_lines(spark, f"{export}/users")
    with pytest.raises(FileNotFoundError):
        read_entity(spark, f"{export}/votes", USERS)


@pytest.mark.parametrize(
    "line", ['<post Id="1" />', '<question Id="1" />', f"7\t{row(Id=1)}"]
)
def test_nested_and_keyed_files_raise_instead_of_reading_as_empty_dumps(
    spark, tmp_path, line
):
    with pytest.raises(ValueError, match="is no dump of posts: it holds"):
        Dump.from_files(spark, write_text(tmp_path / "in" / "part-0", [line]), POSTS)


def test_load_job_output_can_be_joined_without_renaming(
    spark, job, tables, export, tmp_path
):
    assert_matches_sql(
        spark.read.parquet(f"{export}/enriched_comments"),
        "load_and_enrich_comments",
        tables,
    )
    authored_ids = sorted(
        record.id
        for record in spark.read.parquet(f"{export}/comments").collect()
        if record.user_id
    )
    report = job(
        "join_users_comments",
        f"{export}/users",
        f"{export}/comments",
        "/pairs",
        "inner",
    )
    assert report == {"written": len(authored_ids)} and authored_ids
    job("join_users_comments", export, export, "/outer", "leftouter")
    assert (
        ids(spark, tmp_path / "pairs") == ids(spark, tmp_path / "outer") == authored_ids
    )
    assert ids(spark, f"{export}/enriched_comments") == ids(spark, export)


def test_join_row_counts_match_for_ingested_tables_and_source_dumps(
    job, awkward, tmp_path
):
    users_path, comments_path = (
        table_path(awkward, name) for name in ("user_dump", "comment_dump")
    )
    job("ingest_dump", "users", users_path, "/users")
    job("ingest_dump", "comments", comments_path, "/comments")
    for name, query, args in [
        (
            "join_users_comments",
            "join_users_comments_inner",
            (f"{tmp_path}/users/rows", "/comments", "/a", "inner"),
        ),
        (
            "lookup_comment_authors",
            "lookup_comment_authors_left",
            ("/comments", "/users", "/b", "left"),
        ),
    ]:
        assert job(name, *args) == {
            "written": len(
                run_duckdb_query(awkward, crosscheck.render_statement(query))
            )
        }


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("comment_word_count", {}),
        ("user_comment_span", {}),
        ("anonymize_comments", {"seed": 1}),
        ("grep_dump_lines", {"pattern": '.*UserId="7".*'}),
        ("key_lines_by_attribute", {"attribute": "PostId"}),
    ],
)
def test_job_output_matches_for_dump_and_table_inputs(
    job, export, tmp_path, name, options
):
    job("export_xml", "comments", export, "/dump")
    job(name, f"{export}/comments", "/from-table", **options)
    job(name, "/dump", "/from-dump", **options)
    from_table, from_dump = (
        sorted(read_text(tmp_path / folder)) for folder in ("from-table", "from-dump")
    )
    assert from_table == from_dump != []


def test_table_values_are_not_trimmed_or_rounded(spark, awkward):
    path = table_path(awkward, "site_comments")
    records_df = Dump.from_files(spark, path, COMMENTS, numbered=True).records
    assert collect_tuples(records_df.select(*COMMENTS.columns)) == collect_tuples(
        spark.read.parquet(path)
    )
    assert collect_tuples(records_df.select("line_no")) == [
        (line_no,) for line_no in range(1, 15)
    ]


def test_read_entity_deduplicates_dump_keeping_last_record_per_id(spark, awkward):
    posts_df = read_entity(spark, table_path(awkward, "post_dump"), POSTS)
    assert posts_df.columns == POSTS.columns
    assert collect_tuples(posts_df.select("id", "title")) == [
        (1, "new\n"),
        (2, None),
        (3, None),
        (4, None),
        (5, "a > b"),
    ]


def test_read_tsv_resolves_parquet_columns_by_name(spark, tmp_path):
    parquet_path = write_parquet(
        tmp_path / "counts",
        "n bigint, hour string",
        [dict(n=4, hour="7"), dict(n=5, hour="x")],
    )
    assert collect_tuples(
        read_tsv(spark, parquet_path, {"hour": "int", "n": "bigint"}).select(
            "hour", "n"
        )
    ) == [(None, 5), (7, 4)]


def test_streaming_and_batch_read_the_same_files(spark, job, delivery, tmp_path, out):
    assert job("stream_ingest_comments", delivery, out) == dict(
        batches=1, loaded=2, quarantined=1
    )
    write_text(Path(delivery) / "day3" / "d.xml", [row(Id=4)])
    job("stream_ingest_comments", delivery, out)
    assert collect_tuples(ingest.ingested_comments(spark, out)) == collect_tuples(
        read_entity(spark, delivery, COMMENTS)
    )
    assert ids(spark, out) == [1, 2, 4]


def test_streams_read_dumps_incremental_loads_and_stream_outputs(
    spark, job, delivery, tmp_path
):
    job("stream_ingest_comments", delivery, "/streamed")
    assert job("append_new_comments", "/streamed", "/appended")["inserted"] == 2
    for source in ("in", "streamed", "appended"):
        job("stream_word_count", f"/{source}", f"/{source}-words")
        counts_table = summaries.get_word_count_table(
            spark, f"{tmp_path}/{source}-words"
        )
        assert collect_tuples(counts_table.read()) == [("one", 1), ("two", 1)]

    write_text(Path(delivery) / "e.xml", [row(Id=5, Text="one")])
    job("append_new_comments", delivery, "/appended")
    job("stream_word_count", "/appended", "/appended-words")
    assert ids(spark, tmp_path / "appended") == [1, 2, 5]
    job("grep_dump_lines", "/appended-words", "/found", '.*"one".*')
    assert read_text(tmp_path / "found") == ['<row Word="one" Occurrences="2"/>']
    with pytest.raises(ValueError, match="replaced rather than appended"):
        job("stream_word_count", "/appended-words", "/never")


def test_stream_can_start_on_empty_source_directory(spark, job, tmp_path, out):
    (tmp_path / "in").mkdir()
    assert job("stream_word_count", "/in", out) == {"batches": 0}
    write_parquet(
        tmp_path / "in" / "day1" / "a", COMMENTS.ddl, [dict(id=1, text="late")]
    )
    job("stream_word_count", "/in", out)
    assert collect_tuples(summaries.get_word_count_table(spark, out).read()) == [
        ("late", 1)
    ]


def test_failed_stage_leaves_no_partial_output(job, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(enriching, "enriched_comments", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job(
            "load_and_enrich_comments",
            *(table_path(awkward, name) for name in DUMP_TABLES),
            "/out",
        )
    assert not list(tmp_path.iterdir())


def test_tag_export_is_self_contained(job, tables, tmp_path):
    report = job(
        "extract_tag_export",
        *(table_path(tables, name) for name in DUMP_TABLES),
        "/first",
    )
    job("extract_tag_export", "/first", "/first", "/first", "/second")
    expected = run_duckdb_query(
        tables, crosscheck.render_statement("extract_tag_export")
    )
    for dump_name, name in zip(DUMP_TABLES, ("users", "posts", "comments")):
        lines = sorted(
            record["line"] for record in expected if record["dump_name"] == dump_name
        )
        assert (
            sorted(read_text(tmp_path / "first" / name))
            == sorted(read_text(tmp_path / "second" / name))
            == lines
        )
        assert report[f"{name}_written"] == len(lines) > 0


def test_search_deduplicates_pages_and_raises_on_missing_page(spark):
    def search(*page_numbers: int) -> list[tuple]:
        pages = [
            dict(
                word="rim", month_start=None, part_no=n, part_count=2, post_ids=[10 * n]
            )
            for n in page_numbers
        ]
        schema = "word string, month_start date, part_no bigint, part_count bigint, post_ids array<bigint>"
        searches_df = create_small_dataframe(
            spark, [dict(search_no=1, text="rim")], "search_no int, text string"
        )
        return collect_tuples(
            searching.find_matching_posts(
                create_small_dataframe(spark, pages, schema), searches_df
            )
        )

    assert search(2, 1, 2) == [(1, 10), (1, 20)]
    with pytest.raises(MissingPages, match="the list of rim has 1 of its 2 pages"):
        search(2, 2)


def test_search_reuses_saved_index_in_either_layout(
    spark, job, tables, tmp_path, monkeypatch
):
    posts_path = table_path(tables, "site_posts")
    write_text(tmp_path / "searches" / "0.txt", searching.EXAMPLE_SEARCHES)
    job("search_saved_index", "/built", posts_path, "/searches", "/first")
    job("post_word_index", posts_path, "/whole")
    searches_df = create_small_dataframe(
        spark, [dict(search_no=1, text="Chain")], "search_no int, text string"
    )
    index_df = spark.read.parquet(f"{tmp_path}/built")
    assert "EqualTo(word,chain)" in get_query_plan(
        searching._lookup_posting_lists(
            index_df, searches_df.selectExpr("lower(text) as word")
        )
    )
    monkeypatch.setattr(searching, "save_word_index", None)
    monkeypatch.setattr(searching, "MAX_PUSHED_WORDS", 2)
    job("search_saved_index", "/whole", posts_path, "/searches", "/second")
    for output_name in ("first", "second"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{output_name}"),
            "search_saved_index",
            tables,
        )
