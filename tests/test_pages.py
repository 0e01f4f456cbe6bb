"""Tests that paged post and question files hold the same data as unpaged ones and that missing pages are detected."""

import json
import random
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.awkward_site import SPECIAL_CHARS_TEXT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    max_partition_fraction,
    get_query_plan,
    read_text,
    row,
    collect_tuples,
    write_site,
    write_text,
)
from threadmill import crosscheck, schemas
from threadmill.cli import main
from threadmill.operators.numbering import running_totals
from threadmill.plans.ingest.loading import flatten_nested_comments_job
from threadmill.plans.layout.archives import (
    restore_paged_archive_job,
    read_archived_records,
)
from threadmill.plans.layout.hierarchies import (
    nest_dumps_to_questions_job,
    nest_post_comments_job,
    nest_question_answers_job,
)
from threadmill.runtime.session import configured
from threadmill.sources.dumps import read_entity
from threadmill.sources.nested import read_nested_posts
from threadmill.sources.pages import MissingPages
from threadmill.sources.tables import table_path

# Synthetic site. Question 1 has many answers, and it and one answer have many comments; thread 2 fills exactly one page.
COMMENT_COUNTS = {1: 7, 2: 2, 11: 8, 12: 1, 14: 3, 30: 4, 404: 2}
POSTS = [
    row(Id=1, PostTypeId=2, ParentId=2),
    row(
        Id=1,
        PostTypeId=1,
        Title=SPECIAL_CHARS_TEXT,
        Body='</question> PartNo="9"',
        Origin="a > b/",
    ),
    row(Id=2, PostTypeId=1, PartNo=77, _PartNo=78),
    row(Id=3, PostTypeId=1, Title=""),
    *(
        row(Id=post_id, PostTypeId=2 + post_id % 3, ParentId=1, CommentsBefore=5)
        for post_id in (14, 10, 12, 11, 13, 15, 16)
    ),
    row(Id=30, PostTypeId=2, ParentId=11),
    row(Id=31, ParentId=1),
]
COMMENTS = [
    *(
        row(Id=9 - n, PostId=post_id, Text=f"{n}{SPECIAL_CHARS_TEXT}")
        for post_id, count in COMMENT_COUNTS.items()
        for n in range(count)
    ),
    *[row(PostId=11)] * 2,
]


@pytest.fixture(scope="module")
def threads(tmp_path_factory) -> str:
    return write_site(
        tmp_path_factory.mktemp("threads"), post_dump=POSTS, comment_dump=COMMENTS
    )


@pytest.fixture(scope="module")
def files(spark, threads, tmp_path_factory) -> Path:
    """Write the site as an archive with page size 3, and as unpaged ``posts`` and ``questions``."""
    archive_dir = tmp_path_factory.mktemp("files") / "archive"
    dump_paths = [table_path(threads, name) for name in ("post_dump", "comment_dump")]
    restore_paged_archive_job(spark, *dump_paths, str(archive_dir), 3)
    nest_post_comments_job(spark, *dump_paths, f"{archive_dir}/posts")
    nest_dumps_to_questions_job(spark, *dump_paths, f"{archive_dir}/questions")
    return archive_dir


def records(spark, questions_path: Path | str) -> list[tuple]:
    return collect_tuples(
        read_archived_records(spark, str(questions_path)).drop("part_no", "part_count")
    )


def write_reordered_lines(lines: list[str], output_dir: Path) -> str:
    """Write the lines in random order, split between a plain text file and a gzip file."""
    lines = random.Random(0).sample(lines, len(lines))
    write_text(output_dir / "more" / "b.gz", lines[::2])
    return write_text(output_dir / "a", lines[1::2])


def test_paged_and_unpaged_posts_flatten_to_same_comments(spark, files, tmp_path):
    def flatten_comments(input_path: Path | str, output_name: str) -> list[tuple]:
        flatten_nested_comments_job(spark, str(input_path), f"{tmp_path}/{output_name}")
        comments_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        assert (
            comments_df.select("line_no", "post_id").distinct().count()
            == len(COMMENT_COUNTS) - 1
        )
        return collect_tuples(comments_df.drop("line_no"))

    pages = read_text(files / "post_pages")
    assert max(len(ElementTree.fromstring(page)) for page in pages) == 3
    assert flatten_comments(files / "posts", "whole") == flatten_comments(
        write_reordered_lines(pages + pages[:5], tmp_path / "in"), "paged"
    )


def test_reads_variable_size_pages_mixed_with_unpaged_posts(spark, tmp_path):
    lines = [
        '<post Id="1" PartNo="3" PartCount="3"><comments/></post>',
        '<post Id="2"><comments/><comments/></post>',
        '<post Id="1" PartCount="3" PartNo="1"><comments/><comments/></post>',
        "<post Id='1' PartNo = '2' PartCount='3'/>",
    ]
    posts_df = read_nested_posts(
        spark, write_text(tmp_path / "in" / "0.xml", lines), "id"
    )
    assert collect_tuples(posts_df) == [
        (2, 1, 1, 0, 2, 2),
        (3, 1, 3, 0, 3, 1),
        (3, 2, 3, 2, 3, 1),
        (3, 3, 3, 2, 3, 1),
    ]


def test_archive_restores_all_records_regardless_of_line_order(spark, files, tmp_path):
    pages = read_text(files / "question_pages")
    restored_df = spark.read.parquet(f"{files}/restored")
    assert collect_tuples(
        read_archived_records(
            spark, write_reordered_lines(pages + pages[:3], tmp_path / "in")
        )
    ) == collect_tuples(restored_df)
    assert collect_tuples(restored_df.drop("part_no", "part_count")) == records(
        spark, files / "questions"
    )
    assert collect_tuples(
        restored_df.groupBy("question_id", "part_no", "part_count").count()
    ) == [
        *((1, part_no, 10, 3 - (part_no == 10)) for part_no in range(1, 11)),
        (2, 1, 1, 3),
        (3, 1, 1, 1),
    ]


def test_query_plan_scans_parsed_pages_once(spark, files):
    restore_plan = get_query_plan(
        read_archived_records(spark, f"{files}/question_pages")
    )
    assert restore_plan.count(") Scan parquet") == 1
    assert "Union" not in get_query_plan(
        read_nested_posts(spark, f"{files}/post_pages", "id")
    )


def test_posts_spanning_pages_or_missing_values_are_restored_once(spark, tmp_path):
    lines = [
        '<question Id="1" PartNo="1" PartCount="2" Score="4" Title="t"><comments/><answers Id="2"/></question>',
        '<question Id="1" PartNo="2" PartCount="2"><answers Id="2" CommentsBefore="0"><comments/></answers></question>',
        '<question Id="3"><answers/></question>',
    ]
    restored_df = read_archived_records(
        spark, write_text(tmp_path / "in" / "0.xml", lines + lines[:1])
    )
    assert collect_tuples(
        restored_df.select(
            "question_id", "post_id", "comment_no", "kind", "id", "score", "title"
        )
    ) == [
        (1, 1, 0, "question", 1, 4, "t"),
        (1, 1, 1, "comment", None, None, None),
        (1, 2, 0, "answer", 2, None, None),
        (1, 2, 1, "comment", None, None, None),
        (3, None, 0, "answer", None, None, None),
        (3, 3, 0, "question", 3, None, None),
    ]


def test_restored_values_match_source_dumps(spark, threads, out):
    restore_paged_archive_job(
        spark,
        *(table_path(threads, name) for name in ("post_dump", "comment_dump")),
        out,
    )
    assert_matches_sql(
        spark.read.parquet(f"{out}/restored"), "restore_paged_archive", threads
    )


def test_restored_table_is_readable_as_comments(spark, files):
    assert read_entity(spark, f"{files}/restored", schemas.COMMENTS).count() == 23


def test_preserves_all_attributes_even_when_names_collide_with_page_metadata(files):
    pages = map(ElementTree.fromstring, read_text(files / "question_pages"))
    first_page_attrs = {
        page.get("Id"): page.attrib for page in pages if page.get("PartNo") == "1"
    }
    assert (
        first_page_attrs["1"]["Origin"] == "a > b/"
        and first_page_attrs["1"]["Body"] == '</question> PartNo="9"'
    )
    assert first_page_attrs["2"] == dict(
        Id="2", PostTypeId="1", _PartNo="77", __PartNo="78", PartNo="1", PartCount="1"
    )


@pytest.mark.parametrize(
    ("source", "page_size"), [("post_pages", None), ("post_pages", 2), ("posts", 1)]
)
def test_chained_nesting_jobs_emit_each_answer_and_comment_once(
    spark, files, out, source, page_size
):
    nest_question_answers_job(
        spark, f"{files}/{source}", out, keep_comments=True, page_size=page_size
    )
    assert records(spark, out) == records(spark, files / "questions")
    for page in map(ElementTree.fromstring, read_text(out)):
        new_answers = [
            answer
            for answer in page.iter("answers")
            if "CommentsBefore" not in answer.attrib
        ]
        assert (
            page_size is None
            or max(len(new_answers), len(list(page.iter("comments")))) <= page_size
        )
        assert ("PartNo" in page.attrib) == (
            page_size is not None
        ) and not page.findall("*[@PartNo]")


def test_paged_pipeline_preserves_record_counts_for_full_site(
    spark, tables, tmp_path, out
):
    dump_paths = [table_path(tables, name) for name in ("post_dump", "comment_dump")]
    nest_post_comments_job(spark, *dump_paths, f"{tmp_path}/pages", page_size=2)
    nest_question_answers_job(spark, f"{tmp_path}/pages", out, keep_comments=True)
    actual_counts = Counter(
        element.tag.rstrip("s")
        for line in read_text(out)
        for element in ElementTree.fromstring(line).iter()
    )
    assert actual_counts == Counter(
        record["kind"]
        for record in run_duckdb_query(
            tables, crosscheck.render_statement("restore_paged_archive")
        )
    )


def test_cli_writes_thread_pages_and_index_pages(spark, awkward, tmp_path, out):
    posts_path, comments_path = (
        table_path(awkward, name) for name in ("site_posts", "site_comments")
    )
    assert (
        main(["question-threads", posts_path, comments_path, out, "--page-size", "100"])
        == 0
    )
    assert_same_rows(
        [*map(json.loads, read_text(out))],
        run_duckdb_query(awkward, crosscheck.render_statement("question_thread_pages")),
    )
    assert (
        main(["post-word-index", posts_path, f"{tmp_path}/index", "--page-size", "20"])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/index"), "post_word_index_pages", awkward
    )


def test_paged_answer_is_emitted_once_when_comments_are_dropped(spark, files, out):
    nest_question_answers_job(spark, f"{files}/post_pages", out)
    assert sorted(
        len(list(ElementTree.fromstring(line).iter())) for line in read_text(out)
    ) == [1, 1, 8]


def test_cli_converts_dumps_to_question_pages_in_one_command(
    spark, threads, files, out
):
    dump_paths = [table_path(threads, name) for name in ("post_dump", "comment_dump")]
    assert main(["nest-dumps-to-questions", *dump_paths, out, "--page-size", "4"]) == 0
    assert len(read_text(out)) == 9 and records(spark, out) == records(
        spark, files / "questions"
    )


@pytest.mark.parametrize(
    ("folder", "command", "message"),
    [
        ("post_pages", "flatten-nested-comments", "post 1 has 2 of its 3 pages"),
        ("post_pages", "nest-question-answers", "post 1 has 2 of its 3 pages"),
        ("question_pages", "restore-questions", "question 1 has 9 of its 10 pages"),
    ],
)
def test_malformed_page_fails_job(
    spark, files, tmp_path, out, capsys, folder, command, message
):
    lines = [
        line[:-3] if 'PartNo="2"' in line else line
        for line in read_text(files / folder)
    ]
    assert main([command, write_reordered_lines(lines, tmp_path / "in"), out]) == 1
    assert message in capsys.readouterr().out and not Path(out).exists()


def test_page_count_file_detects_missing_single_page_question(spark, files, tmp_path):
    lines = read_text(files / "question_pages")
    input_dir = write_reordered_lines(
        [line for line in lines if not line.startswith('<question Id="3"')],
        tmp_path / "in",
    )
    (tmp_path / "in" / "_pages").write_bytes(
        (files / "question_pages" / "_pages").read_bytes()
    )
    with pytest.raises(MissingPages, match="11 of the 12 pages"):
        read_archived_records(spark, input_dir)


@pytest.mark.parametrize(
    "marks", [[(1, 1), (1, 2), (2, 2)], [(1, 2), (3, 2)], [(1, "")]]
)
def test_rejects_inconsistent_page_numbering(spark, tmp_path, marks):
    lines = [
        f'<post Id="1" PartNo="{part_no}" PartCount="{part_count}"/>'
        for part_no, part_count in marks
    ]
    with pytest.raises(MissingPages, match="do not fit together"):
        read_nested_posts(spark, write_text(tmp_path / "in" / "0.xml", lines), "id")


def test_running_totals_spread_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) as key", "id % 2 as weight"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_totals(df, ["key"], ["id"], ["weight"])
        hot_key_df = totals_df.filter("key = -1")
        assert max_partition_fraction(hot_key_df) < 0.8
    assert collect_tuples(hot_key_df.select("id", "weight_before", "weight_total")) == [
        (3 * n, n // 2, 1_000) for n in range(2_000)
    ]
    assert (
        totals_df.filter(
            "key >= 0 and weight_before = 0 and weight_total = weight"
        ).count()
        == 4_000
    )
