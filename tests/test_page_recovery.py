"""Tests for late, duplicate and missing pages: streams wait for them and audits report them. All data is synthetic."""

import random
from itertools import groupby
from pathlib import Path

import pytest

from tests.support import read_text, collect_tuples, write_text
from threadmill import catalog
from threadmill.plans.layout.page_audit import find_page_gaps, summarize_page_status
from threadmill.runtime.session import configured
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import read_entity
from threadmill.sources.page_buffer import PageBuffer
from threadmill.sources.pages import MissingPages
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import create_small_dataframe, table_path
from threadmill.streaming import assembling

JOBS = catalog.discover_jobs()


def page(post_id: int, part_no: int, part_count: int, *comment_ids: int) -> str:
    comments_xml = "".join(
        f'<comments Id="{comment_id}" Text="a &amp; b"/>' for comment_id in comment_ids
    )
    return f'<post Id="{post_id}" PartNo="{part_no}" PartCount="{part_count}">{comments_xml}</post>'


def make_page_numbers_df(spark, rows: list[tuple]):
    pages = [dict(zip(("id", "part_no", "part_count"), row)) for row in rows]
    return create_small_dataframe(
        spark, pages, "id bigint, part_no bigint, part_count bigint"
    )


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that writes lines to a new input file and runs the streaming job to process it."""

    def write_and_process(file_name: str, *lines: str) -> dict:
        input_dir = write_text(tmp_path / "in" / file_name, lines)
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            return JOBS["stream_flatten_nested_comments"](spark, input_dir, out)

    return write_and_process


def collect_flattened_comments(spark, output_path: str) -> list[tuple]:
    return collect_tuples(
        assembling.flattened_comments(spark, output_path).select(
            "post_id", "child_no", "comment_id"
        )
    )


def test_stream_buffers_post_until_all_pages_arrive(spark, deliver, tmp_path, out):
    unpaged_posts = [
        '<post Id="2"><comments Id="20"/></post>',
        '<post Id="3" Body="PartNo=1"><comments Id="30"/></post>',
    ] * 2
    report = deliver(
        "a.xml",
        page(1, 3, 3, 14),
        page(1, 3, 3, 14),
        page(1, 1, 3, 11, 12),
        page(1, 2, 3)[:-3],
        *unpaged_posts,
    )
    assert report == dict(
        batches=1, posts_read=6, posts_malformed=1, written=4, pages_waiting=2
    )
    JOBS["audit_pages"](spark, out, f"{tmp_path}/audit")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/audit/gaps")) == [
        (1, 3, 2, 2)
    ]

    assert (
        deliver("day2/b.xml.gz", page(1, 2, 3, 13), page(1, 1, 3, 11, 12))[
            "pages_waiting"
        ]
        == 0
    )
    assert (
        deliver("c.xml", page(1, 1, 3, 11, 12), page(1, 2, 3, 13), page(1, 3, 3, 14))[
            "written"
        ]
        == 0
    )
    assert (
        collect_flattened_comments(spark, out)
        == [(1, child_no, 10 + child_no) for child_no in (1, 2, 3, 4)]
        + [(2, 1, 20)] * 2
        + [(3, 1, 30)] * 2
    )
    JOBS["flatten_nested_comments"](spark, f"{tmp_path}/in", f"{tmp_path}/batch")
    assert collect_tuples(read_entity(spark, out, COMMENTS)) == collect_tuples(
        read_entity(spark, f"{tmp_path}/batch", COMMENTS)
    )


def test_stream_failure_after_releasing_pages_loses_no_data(
    spark, deliver, out, monkeypatch
):
    deliver("a.xml", page(1, 2, 2, 12), page(1, 5, 2, 15))
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patched.setattr(assembling, "running_totals", lambda *_: 1 / 0)
        deliver("b.xml", page(1, 1, 2, 11), page(2, 2, 2, 22))
    assert deliver("c.xml", page(2, 1, 2, 21))["pages_waiting"] == 1
    assert collect_flattened_comments(spark, out) == [
        (1, 1, 11),
        (1, 2, 12),
        (2, 1, 21),
        (2, 2, 22),
    ]


def test_buffer_releases_all_pages_of_hot_key_together(spark, as_if_large, tmp_path):
    columns = (
        "if(id < 6000, -1, id) as id",
        "if(id < 6000, id + 1, 1) as part_no",
        "if(id < 6000, 6000L, 2) part_count",
    )
    pages_df = write_table(spark.range(9000).selectExpr(*columns), f"{tmp_path}/in")
    buffer = PageBuffer(spark, f"{tmp_path}/buffer")
    assert buffer.exchange(pages_df.filter("part_no <> 77"), 0).isEmpty()
    released_df = buffer.exchange(pages_df.filter("part_no = 77"), 1)
    assert collect_tuples(released_df.select("id", "part_no")) == [
        (-1, part_no) for part_no in range(1, 6001)
    ]
    assert buffer.waiting().count() == 3000


def test_page_gaps_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for element_id in range(40):
        part_count = rng.randint(1, 12)
        present_parts = rng.choices(
            range(1, part_count + 1), k=rng.randint(1, part_count)
        )
        rows += [(element_id, part_no, part_count) for part_no in present_parts]
        gaps = (
            list(run)
            for is_present, run in groupby(
                range(1, part_count + 1), present_parts.__contains__
            )
            if not is_present
        )
        expected += [(element_id, part_count, gap[0], gap[-1]) for gap in gaps]
    assert collect_tuples(find_page_gaps(make_page_numbers_df(spark, rows))) == expected


def test_audit_handles_invalid_page_numbers_and_huge_page_counts(spark):
    misnumbered_rows = [
        (3, 1, 1),
        (3, 1, 2),
        (4, 0, 1),
        (5, None, 1),
        (6, 1, None),
        (None, 1, 1),
    ]
    pages_df = make_page_numbers_df(
        spark, [(1, 1, 1), (1, 1, 1), (2, 2, 10**15), *misnumbered_rows]
    )
    summary_by_id = {
        row[0]: row[1:] for row in collect_tuples(summarize_page_status(pages_df))
    }
    assert summary_by_id.pop(1) == (1, 1, 0, 1, "complete")
    assert summary_by_id.pop(2) == (10**15, 1, 10**15 - 1, 0, "incomplete")
    assert [(summary[2], summary[-1]) for summary in summary_by_id.values()] == [
        (None, "misnumbered")
    ] * 5
    assert collect_tuples(find_page_gaps(pages_df)) == [
        (2, 10**15, 1, 1),
        (2, 10**15, 3, 10**15),
        (3, 2, 2, 2),
    ]
    assert find_page_gaps(make_page_numbers_df(spark, [])).isEmpty()


def test_audit_reports_malformed_question_line_as_missing_page(spark, tmp_path, out):
    lines = [
        f'<question Id="1" PartNo="{part_no}" PartCount="3"><answers Id="7"/></question>'
        for part_no in (1, 2, 3)
    ]
    input_dir = write_text(
        tmp_path / "in" / "a",
        [lines[0], lines[0], lines[1][:-4], lines[2], '<question Id="2"/>'],
    )
    write_text(tmp_path / "in" / "_pages", ["6"])
    report = JOBS["audit_pages"](spark, input_dir, out)
    expected_counts = dict(
        complete=1,
        incomplete=1,
        pages_found=3,
        pages_missing=1,
        pages_repeated=1,
        pages_untraced=2,
    )
    assert report.items() >= (expected_counts | {"questions_malformed": 1}).items()
    assert collect_tuples(spark.read.parquet(f"{out}/gaps")) == [(1, 3, 2, 2)]


def test_audit_accounts_for_every_thread_page(spark, tables, tmp_path, out):
    input_paths = [table_path(tables, name) for name in ("site_posts", "site_comments")]
    JOBS["question_threads"](spark, *input_paths, f"{tmp_path}/threads", page_size=3)
    lines = read_text(tmp_path / "threads")
    sampled_lines = random.Random(0).sample(lines, len(lines) // 2)
    write_text(tmp_path / "in" / "_pages", [str(len(lines))])
    report = JOBS["audit_pages"](
        spark, write_text(tmp_path / "in" / "a", sampled_lines), out
    )
    assert report["pages_found"] == len(sampled_lines) and report["pages_untraced"] > 0
    gaps = collect_tuples(spark.read.parquet(f"{out}/gaps"))
    assert sum(last - first + 1 for *_, first, last in gaps) == report["pages_missing"]


@pytest.mark.parametrize(("page_size", "copies"), [(None, 1), (2, 2)])
def test_search_raises_when_entire_posting_list_is_missing(
    spark, awkward, tmp_path, out, page_size, copies
):
    posts_path = table_path(awkward, "site_posts")
    searches_dir = write_text(tmp_path / "searches" / "a", ["chain"])
    JOBS["post_word_index"](spark, posts_path, f"{tmp_path}/index", page_size)
    index_df = spark.read.parquet(f"{tmp_path}/index")
    for _ in range(copies):
        index_df.filter(
            index_df.word != index_df.sort("word").first().word
        ).write.parquet(f"{tmp_path}/damaged", "append")
    Path(f"{tmp_path}/damaged/_pages").write_text(
        Path(f"{tmp_path}/index/_pages").read_text()
    )
    with pytest.raises(MissingPages, match="that were written are left"):
        JOBS["search_saved_index"](
            spark, f"{tmp_path}/damaged", posts_path, searches_dir, out
        )
