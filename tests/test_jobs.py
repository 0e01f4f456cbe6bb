"""End-to-end tests that run the file-based jobs through the CLI."""

import json
import re
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.support import (
    assert_matches_sql,
    get_bytes_read,
    read_partitioned_output,
    read_text,
    row,
    collect_tuples,
    write_text,
)
from threadmill import catalog
from threadmill.cli import build_parser, main
from threadmill.plans.ingest import merging
from threadmill.plans.ingest.merging import CommentTable
from threadmill.runtime.session import configured
from threadmill.schemas import COMMENTS, POSTS, USERS
from threadmill.sources.lines import read_keyed_lines
from threadmill.sources.tables import read_table, table_path

# Synthetic input data. Each dump contains one deliberately truncated line.
TRUNCATED_LINE = '  <row Id="9" Text="cut o'
ANN_OLD_VERSION = row(
    Id=1, Reputation=10, Location="Salem, OR", LastAccessDate="2013-01-05T00:00:00.000"
)
BOB = row(Id=2, Reputation=20, LastAccessDate="2009-12-31T23:59:59.999")
ANN = row(Id=1, Reputation=6000, Location="Paris", LastAccessDate="yesterday")
QUESTION = row(
    Id=10, PostTypeId=1, OwnerUserId=1, Tags="<Chain>", Body="My bike", Origin="x"
)
ANSWER = row(
    Id=11,
    PostTypeId=2,
    ParentId=10,
    OwnerUserId=1,
    Body="http://en.w.example/wiki/A#b " * 2 + "fine",
)
ORPHAN_ANSWER = row(Id=12, PostTypeId=2, ParentId=404, OwnerUserId=3)
FIRST_COMMENT = row(
    Id=100,
    PostId=10,
    UserId=1,
    Text='oil the "chain"',
    CreationDate="2011-02-03T14:15:16.170",
    Origin="y",
)
SECOND_COMMENT = row(
    Id=101,
    PostId=11,
    UserId=1,
    Text='"chain"\toil the Id="5"',
    CreationDate="2012-03-11T14:00:00.000",
)
ORPHAN_COMMENT = "\t" + row(
    Id=102, PostId=404, UserId=3, Text="oil", CreationDate="2012-03-11T02:30:00"
)
GUEST_COMMENT = row(Id=103, PostId=10, UserDisplayName="a\tguest")


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> dict[str, str]:
    """Write each dump as a plain file followed by a gzip file, and return the directories by dump name."""
    root = tmp_path_factory.mktemp("delivery")
    dump_dirs = {}
    dumps = {
        "users": [ANN_OLD_VERSION, BOB, ANN],
        "posts": [QUESTION, ANSWER, ORPHAN_ANSWER],
        "comments": [FIRST_COMMENT, SECOND_COMMENT, ORPHAN_COMMENT, GUEST_COMMENT],
    }
    for name, lines in dumps.items():
        write_text(
            root / name / "0.xml", ['<?xml version="1.0"?>', f"<{name}>", *lines[:2]]
        )
        dump_dirs[name] = write_text(
            root / name / "1.xml.gz", [*lines[2:], TRUNCATED_LINE, f"</{name}>"]
        )
    return dump_dirs


@pytest.fixture
def run(spark, delivery, awkward, tmp_path, out, capsys):
    """Return a function that fills in a command's path placeholders, runs it and parses the printed report."""

    def run_command(command: str, status: int = 0) -> dict:
        table_paths = {
            f"site_{name}": table_path(awkward, f"site_{name}") for name in delivery
        }
        paths = dict(delivery, **table_paths, out=out, tmp=tmp_path, tables=awkward)
        assert main([arg.format(**paths) for arg in command.split()]) == status
        report_entries = (
            line.split("\t") for line in capsys.readouterr().out.splitlines()
        )
        return {
            name: int(value) if value.isdigit() else value
            for name, value in report_entries
        }

    return run_command


USER_COUNTS = {"users_read": 3, "users_malformed": 1, "users_framing": 3}
POST_COUNTS = {"posts_read": 3, "posts_malformed": 1, "posts_framing": 3}
COMMENT_COUNTS = {"comments_read": 4, "comments_malformed": 1, "comments_framing": 3}
MATCHED_LINES = [
    f"{user}\t{comment}"
    for user in (ANN_OLD_VERSION, ANN)
    for comment in (FIRST_COMMENT, SECOND_COMMENT)
]
UNMATCHED_LINES = [f"{BOB}\t", f"\t{ORPHAN_COMMENT}"]

FLAT_OUTPUTS = {
    "comment-word-count {comments} {out}": (
        ["chain\t2", "id\t1", "oil\t3", "the\t2"],
        COMMENT_COUNTS,
    ),
    "user-comment-span {comments} {out}": (
        ["1\t2011-02-03T14:15:16.170\t2012-03-11T14:00:00.000\t2"],
        COMMENT_COUNTS,
    ),
    "comment-length-mean-by-hour {comments} {out}": (["14\t2\t18.5"], COMMENT_COUNTS),
    "comment-length-median-by-hour {comments} {out}": (
        [f"14\t18.5\t{24.5**0.5}"],
        COMMENT_COUNTS,
    ),
    "comment-length-median-from-counts {comments} {out}": (
        [f"14\t2\t2\t18.5\t{24.5**0.5}"],
        COMMENT_COUNTS,
    ),
    "comment-length-histogram {comments} {out}": (
        ["14\t15\t1", "14\t22\t1"],
        COMMENT_COUNTS,
    ),
    "distinct-commenters {comments} {out}": (["1", "3"], COMMENT_COUNTS),
    "wiki-link-index {posts} {out} --domain w.example": (
        ["http://en.w.example/wiki/a\t11 11"],
        POST_COUNTS,
    ),
    "wiki-link-index {posts} {out}": ([], POST_COUNTS),
    "grep-dump-lines {comments} {out} .*cut.o|oil|<row.*404.*": (
        [TRUNCATED_LINE, ORPHAN_COMMENT],
        {"kept": 2},
    ),
    "sample-dump-lines {users}/1.xml.gz {out} 1": (
        [ANN, TRUNCATED_LINE, "</users>"],
        {"kept": 3},
    ),
    "join-users-comments {users} {comments} {out} INNER": (
        MATCHED_LINES,
        USER_COUNTS | COMMENT_COUNTS | {"written": 4},
    ),
    "join-users-comments {users} {comments} {out} Anti": (
        UNMATCHED_LINES,
        USER_COUNTS | COMMENT_COUNTS | {"written": 2},
    ),
    "lookup-comment-authors {comments} {users} {out} LeftOuter": (
        [
            f"{FIRST_COMMENT}\t{ANN}",
            f"{SECOND_COMMENT}\t{ANN}",
            f"{ORPHAN_COMMENT}\t",
            f"{GUEST_COMMENT}\t",
        ],
        USER_COUNTS | COMMENT_COUNTS | {"written": 4},
    ),
    "bloom-join-reputable {users} {comments} {out} inner {tmp}/filter": (
        MATCHED_LINES[2:],
        USER_COUNTS | COMMENT_COUNTS | {"written": 2},
    ),
    "similar-comment-pairs {comments} {out}": (
        [
            f'"chain",oil,the\t{FIRST_COMMENT}\t{SECOND_COMMENT}',
            f'"chain",oil,the\t{SECOND_COMMENT}\t{FIRST_COMMENT}',
        ],
        COMMENT_COUNTS,
    ),
    "similar-comment-groups {comments} {out}": (
        ["100\t100\t2", "101\t100\t2", "102\t102\t1", "103\t103\t1"],
        COMMENT_COUNTS,
    ),
}

PARTITIONED_OUTPUTS = {
    "partition-users-by-year {users} {out}": (
        {"2009": [BOB], "2013": [ANN_OLD_VERSION]},
        USER_COUNTS | {"bad_dates": 1},
    ),
    "bin-posts-by-tag {posts} {out} --tags chain lube": (
        {"chain-tag": [QUESTION], "bike-post": [QUESTION]},
        POST_COUNTS | {"chain-tag": 1, "lube-tag": 0, "bike-post": 1},
    ),
    "bin-users-by-activity {posts} {users} {out}": (
        {"aboveAverage": ["1\t2\t6000"], "belowAverage": ["3\t1\tnull"]},
        POST_COUNTS | USER_COUNTS | {"aboveAverage": 1, "belowAverage": 1},
    ),
    "bin-users-by-reputation {posts} {users} {out}": (
        {"above5000": ["1\t2\t6000"]},
        POST_COUNTS | USER_COUNTS | {"above5000": 1, "below5000": 0},
    ),
    "activity-reputation-report {posts} {users} {out}": (
        {"aboveAverage": ["Average Reputation:\t6000.0"]},
        POST_COUNTS | USER_COUNTS,
    ),
    "validate-user-records {users} {out}": (
        {
            "valid": [ANN_OLD_VERSION, BOB],
            "bad_last_access": [ANN],
            "malformed": [TRUNCATED_LINE],
        },
        dict(
            valid=2,
            malformed=1,
            no_id=0,
            bad_id=0,
            no_reputation=0,
            bad_reputation=0,
            bad_last_access=1,
        ),
    ),
}


@pytest.mark.parametrize("command", FLAT_OUTPUTS)
def test_job_writes_expected_lines_and_reports_counts(run, out, command):
    expected_lines, expected_report = FLAT_OUTPUTS[command]
    assert run(command) == expected_report
    assert sorted(read_text(out)) == sorted(expected_lines)


@pytest.mark.parametrize("command", PARTITIONED_OUTPUTS)
def test_job_writes_expected_partitions_and_reports_counts(run, tmp_path, out, command):
    expected_partitions, expected_report = PARTITIONED_OUTPUTS[command]
    assert run(command) == expected_report
    assert read_partitioned_output(out) == expected_partitions
    assert list(tmp_path.iterdir()) == [Path(out)]


@pytest.mark.parametrize(
    "command",
    [
        "join-users-comments {users} {comments} {out} sideways",
        "lookup-comment-authors {comments} {users} {out} fullouter",
        "presorted-join {users} {comments} {tmp}/prepared {out} anti",
        "join-users-comments {users} {site_posts} {out} inner",
        "lookup-comment-authors {comments} {site_posts} {out} inner",
        "join-keyed-files {users} {comments} {out} leftouter",
        "user-history-pages {site_posts} {site_comments} {out} --page-size 0",
        "store-sync-reputation {site_users} , karma {out} --store-folder {tmp}/store",
        "sample-dump-lines {users} {out} 5",
        "bin-users-by-reputation {posts} {tmp} {out}",
        "month-folders-read {tmp} JAN,SMARCH {out}",
        "distinct-commenters {comments} {users}",
        "query nonsense {tables} {out}",
    ],
)
def test_invalid_arguments_are_rejected_before_writing_output(run, tmp_path, command):
    run(command, status=2)
    assert not list(tmp_path.iterdir())


def test_every_job_has_cli_command():
    help_text = build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in catalog.discover_jobs())


def test_query_result_is_written_as_parquet(spark, run, awkward, out):
    assert run("query posts_per_owner {tables} {out}") == {"written": 4}
    assert_matches_sql(spark.read.parquet(out), "posts_per_owner", awkward)


def test_state_counts_are_printed(run, tmp_path):
    assert (
        run("count-users-by-state {users}")
        == {"OR": 1, "Unknown": 1, "Null or Empty": 1} | USER_COUNTS
    )
    assert not list(tmp_path.iterdir())


def test_saved_histograms_are_merged(run, tmp_path, out):
    write_text(
        tmp_path / "counts" / "part-0",
        ["3\t1\t1", "3\t4\t1", "3\t1\t1", "3\t9\t1", "3\tx"],
    )
    report = run("comment-length-median-from-counts {tmp}/counts {out} --counted")
    assert report == {"counts_read": 4, "counts_malformed": 1}
    assert read_text(out)[0].startswith("3\t3\t4\t2.5\t3.7749")


def test_top_users_are_written_to_single_file_in_descending_order(run, out):
    assert run("top-users-by-reputation {users} {out}") == USER_COUNTS
    assert read_text(out) == [ANN, BOB] and len(list(Path(out).glob("part-*"))) == 1


def test_output_partitions_are_numbered_in_sort_order(run, out):
    assert run("sort-users-by-last-access {users} {out} --files 4") == USER_COUNTS
    assert read_partitioned_output(out) == {
        "00000": [BOB],
        "00001": [ANN_OLD_VERSION],
        "00002": [ANN],
        "00003": [],
    }


def test_keyed_lines_round_trip(spark, run, tmp_path, out):
    report = run("key-lines-by-attribute {comments} {out} UserId")
    assert report == {"records_read": 4, "records_malformed": 1, "records_framing": 3}
    assert collect_tuples(read_keyed_lines(spark, out)) == [
        ("1", FIRST_COMMENT),
        ("1", SECOND_COMMENT),
        ("3", ORPHAN_COMMENT),
    ]
    run("key-lines-by-attribute {comments} {tmp}/names UserDisplayName")
    assert collect_tuples(read_keyed_lines(spark, str(tmp_path / "names"))) == [
        ("a\tguest", GUEST_COMMENT)
    ]


def test_keyed_files_are_joined_on_stored_keys(run, tmp_path, out):
    run("key-lines-by-attribute {users} {tmp}/users Id")
    run("key-lines-by-attribute {comments} {tmp}/comments UserId")
    write_text(tmp_path / "comments" / "more.gz", ["n/a\tno integer", "no tab"])
    report = run("join-keyed-files {tmp}/users {tmp}/comments {out} Outer")
    assert report == dict(
        users_read=3,
        users_without_key=0,
        comments_read=3,
        comments_without_key=2,
        written=6,
    )
    assert sorted(read_text(out)) == sorted(MATCHED_LINES + UNMATCHED_LINES)
    write_text(tmp_path / "comments" / "last", ["02\t any\tvalue "])
    run("join-keyed-files {tmp}/users {tmp}/comments {tmp}/inner inner")
    assert sorted(read_text(tmp_path / "inner")) == sorted(
        [*MATCHED_LINES, f"{BOB}\t any\tvalue "]
    )


ANONYMIZED_LINES = sorted(
    line.strip()
    for line in [
        row(PostId=10, Text='oil the "chain"', Origin="y", CreationDate="2011-02-03"),
        row(PostId=11, Text='"chain"\toil the Id="5"', CreationDate="2012-03-11"),
        row(PostId=404, Text="oil"),
        row(PostId=10, UserDisplayName="a\tguest"),
    ]
)


def test_anonymization_removes_only_ids_and_time_of_day(run, tmp_path, out):
    assert run("anonymize-comments {comments} {out} 7") == COMMENT_COUNTS
    assert sorted(read_text(out)) == ANONYMIZED_LINES
    run("anonymize-comments {comments} {tmp}/stricter 7 --also-drop UserDisplayName")
    assert read_text(tmp_path / "stricter") == [
        re.sub(' UserDisplayName=".*"', "", line) for line in read_text(out)
    ]


def test_anonymize_and_distinct_writes_both_datasets(run, out):
    assert run("anonymize-and-distinct {comments} {out}") == COMMENT_COUNTS
    assert sorted(read_text(f"{out}/anonymize")) == ANONYMIZED_LINES
    assert sorted(read_text(f"{out}/distinct")) == ["1", "3"]


def test_bloom_filter_is_built_from_words_or_ids_and_filters_comments(
    run, tmp_path, out
):
    write_text(tmp_path / "keys" / "a.txt", ["the", "3"])
    write_text(tmp_path / "keys" / "b.txt.gz", ["the", "Oil"])
    assert run("bloom-train {tmp}/keys {tmp}/filter") == {
        "key_count": 3,
        "bit_count": 958,
        "hash_count": 7,
    }
    assert (
        run("bloom-train {site_comments} {tmp}/commenters --column user_id")[
            "key_count"
        ]
        == 5
    )
    assert run(
        "bloom-filter-comments {comments} {out} {tmp}/filter"
    ) == COMMENT_COUNTS | {"kept": 2}
    assert read_text(out) == [FIRST_COMMENT, SECOND_COMMENT]


def test_saved_bloom_filter_must_contain_all_selected_users(run, tmp_path, out):
    write_text(tmp_path / "keys" / "ids.txt", ["1", "3"])
    run("bloom-train {tmp}/keys {tmp}/filter")
    run("bloom-join-reputable {users} {comments} {out} rightouter {tmp}/filter")
    assert sorted(read_text(out)) == sorted([*MATCHED_LINES[2:], f"\t{ORPHAN_COMMENT}"])
    run("bloom-join-reputable {users} {comments} {tmp}/unmatched anti {tmp}/filter")
    assert read_text(tmp_path / "unmatched") == [f"\t{ORPHAN_COMMENT}"]
    run(
        "bloom-join-reputable {users} {comments} {tmp}/wider inner {tmp}/filter --above 15",
        status=2,
    )
    assert not (tmp_path / "wider").exists()


def test_presorted_tables_are_reused_without_original_inputs(run, tmp_path, out):
    report = run("presorted-join {users} {comments} {tmp}/prepared {out} inner")
    assert report == USER_COUNTS | COMMENT_COUNTS | {"written": 4}
    assert run("presorted-join gone gone {tmp}/prepared {tmp}/again OUTER") == {
        "written": 6
    }
    assert sorted(read_text(tmp_path / "again")) == sorted(
        MATCHED_LINES + UNMATCHED_LINES
    )
    assert run("presorted-join {users} {comments} {tmp}/prepared {tmp}/same inner") == {
        "written": 4
    }
    run(
        "presorted-join {users}/0.xml {comments} {tmp}/prepared {tmp}/changed inner",
        status=2,
    )


def test_join_of_loaded_tables_is_written_as_parquet(spark, run, awkward, out):
    run("join-users-comments {site_users} {site_comments} {out} leftouter")
    assert_matches_sql(spark.read.parquet(out), "join_users_comments_left", awkward)


def outline(line: str) -> list:
    def to_nested_list(element: ElementTree.Element) -> list:
        return [element.tag, int(element.get("Id")), *map(to_nested_list, element)]

    return to_nested_list(ElementTree.fromstring(line))


def test_dumps_are_nested_regrouped_and_flattened(spark, run, tmp_path, out):
    assert (
        run("nest-post-comments {posts} {comments} {out}")
        == POST_COUNTS | COMMENT_COUNTS
    )
    question_comments = [["comments", 100], ["comments", 103]]
    answer_comment = ["comments", 101]
    assert sorted(map(outline, read_text(out))) == [
        ["post", 10, *question_comments],
        ["post", 11, answer_comment],
        ["post", 12],
    ]
    question = ElementTree.fromstring(min(read_text(out)))
    assert question.attrib == ElementTree.fromstring(QUESTION).attrib
    assert question[0].attrib == ElementTree.fromstring(FIRST_COMMENT).attrib

    write_text(Path(out) / "part-cut", ['<post Id="13" PostTypeId="1">'])
    assert run("nest-question-answers {out} {tmp}/plain") == POST_COUNTS | {
        "posts_framing": 0
    }
    assert list(map(outline, read_text(tmp_path / "plain"))) == [
        ["question", 10, ["answers", 11]]
    ]
    run("nest-question-answers {out} {tmp}/deep --keep-comments")
    (nested_line,) = read_text(tmp_path / "deep")
    assert outline(nested_line) == [
        "question",
        10,
        *question_comments,
        ["answers", 11, answer_comment],
    ]
    assert (
        run("nest-dumps-to-questions {posts} {comments} {tmp}/direct")
        == POST_COUNTS | COMMENT_COUNTS
    )
    assert read_text(tmp_path / "direct") == [nested_line]

    assert run("flatten-nested-comments {out} {tmp}/flat") == POST_COUNTS | {
        "posts_framing": 0
    }
    flattened_df = spark.read.parquet(str(tmp_path / "flat")).select(
        "post_id", "child_no", "comment_id"
    )
    assert collect_tuples(flattened_df) == [(10, 1, 100), (10, 2, 103), (11, 1, 101)]


def test_page_size_splits_lists_into_numbered_pages(run, tmp_path, out):
    def read_pages(output_dir: str | Path) -> list[tuple]:
        page_pattern = re.compile(r'PartNo="(.)" PartCount="(.)"')
        return sorted(
            (outline(line), *page_pattern.search(line).groups())
            for line in read_text(output_dir)
        )

    run("nest-post-comments {posts} {comments} {out} --page-size 1")
    assert read_pages(out) == [
        (["post", 10, ["comments", 100]], "1", "2"),
        (["post", 10, ["comments", 103]], "2", "2"),
        (["post", 11, ["comments", 101]], "1", "1"),
        (["post", 12], "1", "1"),
    ]
    answers = [
        f'<post Id="{post_id}" PostTypeId="2" ParentId="1"/>' for post_id in (3, 2)
    ]
    write_text(
        tmp_path / "nested" / "0.xml",
        ['<post Id="1" PostTypeId="1"><comments Id="9"/></post>', *answers],
    )
    run(
        "nest-question-answers {tmp}/nested {tmp}/questions --keep-comments --page-size 1"
    )
    assert read_pages(tmp_path / "questions") == [
        (["question", 1, ["answers", 2]], "2", "2"),
        (["question", 1, ["comments", 9], ["answers", 3]], "1", "2"),
    ]
    run("wiki-link-index {posts} {tmp}/links --domain w.example --page-size 1")
    assert sorted(read_text(tmp_path / "links")) == [
        f"http://en.w.example/wiki/a\t{page}\t2\t11" for page in (1, 2)
    ]


def test_xml_comments_and_text_between_children_are_skipped(spark, run, tmp_path, out):
    lines = [
        '<post Id="1"><!-- <comments Id="7"/> --><comments Id="2"><?pi?></comments>a &amp; b<comments Id="3"/></post>',
        '<post Id="4"><!-- two -- dashes --></post>',
        '<post Id="<!-- -->5"/>',
    ]
    write_text(tmp_path / "nested" / "0.xml", lines)
    assert run("flatten-nested-comments {tmp}/nested {out}") == dict(
        posts_read=1, posts_malformed=2, posts_framing=0
    )
    assert collect_tuples(spark.read.parquet(out).select("post_id", "comment_id")) == [
        (1, 2),
        (1, 3),
    ]


def test_user_history_is_paginated(run, out):
    report = run("user-history-pages {site_posts} {site_comments} {out} --page-size 2")
    pages = list(map(json.loads, read_text(out)))
    assert (
        report == {"written": len(pages)}
        and max(page["part_count"] for page in pages) > 1
    )
    assert all(
        len(page["entries"]) == 2 or page["part_no"] == page["part_count"]
        for page in pages
    )


def test_load_site_export_loads_or_quarantines_every_record(spark, run, tmp_path, out):
    lines = [
        FIRST_COMMENT,
        row(Id=104, PostId=12),
        row(Id=105, PostId=11, UserId=3),
        row(),
    ]
    write_text(tmp_path / "comments" / "0.xml", lines)
    report = run("load-site-export {users} {posts} {tmp}/comments {out}")
    assert {
        name: count for name, count in report.items() if count
    } == USER_COUNTS | POST_COUNTS | {
        **dict(users_loaded=2, users_superseded=1, posts_loaded=2, posts_orphan=1),
        **dict(comments_read=4, comments_loaded=2, comments_orphan=1, comments_no_id=1),
    }
    users_df, posts_df, comments_df = (
        spark.read.parquet(f"{out}/{name}") for name in ("users", "posts", "comments")
    )
    assert [users_df.columns, posts_df.columns, comments_df.columns] == [
        USERS.columns,
        POSTS.columns,
        COMMENTS.columns,
    ]
    assert collect_tuples(users_df.select("id", "reputation")) == [(1, 6000), (2, 20)]
    assert collect_tuples(posts_df.select("id", "owner_user_id")) == [(10, 1), (11, 1)]
    assert collect_tuples(comments_df.select("id", "user_id")) == [
        (100, 1),
        (105, None),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/quarantine").select(
            "dump", "file_name", "line_in_file", "status"
        )
    ) == [
        ("comments", "0.xml", 2, "orphan"),
        ("comments", "0.xml", 4, "no_id"),
        ("posts", "1.xml.gz", 1, "orphan"),
        ("posts", "1.xml.gz", 2, "malformed"),
        ("users", "0.xml", 3, "superseded"),
        ("users", "1.xml.gz", 2, "malformed"),
    ]


@pytest.mark.parametrize(
    "command, scans",
    [
        ("sample-dump-lines {tmp}/dump {out} 0.5", 1),
        ("anonymize-comments {tmp}/dump {out} 7", 1),
        ("anonymize-and-distinct {tmp}/dump {out}", 1),
        ("ingest-dump comments {tmp}/dump {out}", 2),
        ("lookup-comment-authors {comments} {tmp}/dump {out} inner", 2),
    ],
)
def test_job_rescans_dump_only_for_line_numbers_and_preserves_conf(
    spark, run, tmp_path, command, scans
):
    write_text(tmp_path / "dump" / "0.xml", [row(Id=1).ljust(9_999)] * 100)
    original_conf = spark.conf.getAll
    initial_bytes_read = get_bytes_read(spark)
    run(command)
    assert round((get_bytes_read(spark) - initial_bytes_read) / 10**6) == scans
    assert spark.conf.getAll == original_conf


def test_sampling_is_independent_of_input_split_size(spark, run, tmp_path, out):
    write_text(tmp_path / "lines" / "0.txt", map(str, range(2_000)))
    run("sample-dump-lines {tmp}/lines {out} 0.5")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        run("sample-dump-lines {tmp}/lines {tmp}/again 0.5")
    assert (
        read_text(out) == read_text(tmp_path / "again")
        and 900 < len(read_text(out)) < 1_100
    )


def test_saved_bins_succeed_or_fail_independently(run, tmp_path, out):
    run("bin-users-by-activity {posts} {users} {tmp}/bins")
    report = run(
        "mean-reputation-of-bin-files {tmp}/bins/bin=belowAverage {tmp}/bins/bin=aboveAverage {out}"
    )
    assert report == {"belowAverage": "succeeded", "aboveAverage": "succeeded"}
    assert read_partitioned_output(out) == {
        "belowAverage": [],
        "aboveAverage": ["Average Reputation:\t6000.0"],
    }
    report = run(
        "mean-reputation-of-bin-files {tmp}/gone {tmp}/bins/bin=aboveAverage {tmp}/half",
        status=1,
    )
    assert report["belowAverage"].startswith("failed") and list(
        read_partitioned_output(tmp_path / "half")
    ) == ["aboveAverage"]


def test_ingest_quarantines_malformed_lines_with_source_location(spark, run, out):
    assert run("ingest-dump users {users} {out}") == USER_COUNTS
    assert collect_tuples(
        spark.read.parquet(f"{out}/rows").select("line_no", "reputation")
    ) == [(3, 10), (4, 20), (5, 6000)]
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select(
        "file_name", "line_in_file", "line"
    )
    assert collect_tuples(quarantine_df) == [("1.xml.gz", 2, TRUNCATED_LINE)]
    assert spark.read.parquet(f"{out}/rows").columns == ["line_no", *USERS.columns]
    assert sorted(path.name for path in Path(out).iterdir()) == ["quarantine", "rows"]


def test_ingest_counts_unrecognized_xml_as_framing_and_writes_empty_tables(
    spark, run, tmp_path, out
):
    write_text(
        tmp_path / "other" / "0.xml", ["<users>", '<user id="1" reputation="10" />']
    )
    assert run("ingest-dump users {tmp}/other {out}") == dict(
        users_read=0, users_malformed=0, users_framing=2
    )
    assert (
        spark.read.parquet(f"{out}/rows").isEmpty()
        and spark.read.parquet(f"{out}/quarantine").isEmpty()
    )


def test_ingest_accepts_delimited_text_only_with_header(spark, run, tmp_path, out):
    write_text(tmp_path / "bare" / "0.csv", ["1,10"])
    write_text(tmp_path / "named" / "0.csv", ["id,reputation", "1,10"])
    run("ingest-dump users {tmp}/bare {out}", status=2)
    assert run("ingest-dump users {tmp}/named {out}") == dict(
        users_read=1, users_malformed=0, users_framing=0
    )
    assert tuple(
        spark.read.parquet(f"{out}/rows").select("id", "reputation").first()
    ) == (1, 10)
    run("key-lines-by-attribute {tmp}/named {tmp}/keyed Reputation")
    assert read_text(tmp_path / "keyed") == ['10\t<row Id="1" Reputation="10"/>']


def test_audit_and_profile_accept_multiple_directories(run, delivery, tmp_path, out):
    assert run("audit-dump-files {users} {posts} {out}") == {
        "files": 4,
        "damaged_files": 2,
    }
    assert f"{delivery['users']}\t1.xml.gz\t3\t1\t1\t1\t6" in read_text(out)
    run("profile-dump-attributes {users} {posts} {tmp}/profile")
    assert f"{delivery['users']}\tLastAccessDate\t3\t0\t0\t2\t23" in read_text(
        tmp_path / "profile"
    )


def test_upsert_from_dump_is_idempotent(run):
    first_report = run("upsert-users-from-dump {site_users} {users} {out}")
    assert first_report == USER_COUNTS | dict(
        inserted=0, updated=2, unchanged=0, untouched=4
    )
    assert run(
        "upsert-users-from-dump {out} {users} {tmp}/next"
    ) == first_report | dict(updated=0, unchanged=2)


def appended(
    read_count: int, malformed_count: int, framing_count: int, inserted: int
) -> dict:
    return dict(
        comments_read=read_count,
        comments_malformed=malformed_count,
        comments_framing=framing_count,
        inserted=inserted,
    )


def test_append_rereads_overwritten_file_in_full(spark, run, tmp_path, out):
    write_text(tmp_path / "in" / "a {b} [c] *%.xml", [row(Id=n) for n in (1, 2, 3)])
    assert run("append-new-comments {tmp}/in {out}") == appended(3, 0, 0, inserted=3)
    write_text(
        tmp_path / "in" / "a {b} [c] *%.xml", [row(Id=n) for n in (4, 5, 6, 3, 7)]
    )
    assert run("append-new-comments {tmp}/in {out}") == appended(5, 0, 0, inserted=4)
    assert collect_tuples(CommentTable(spark, out).read().select("id")) == [
        (n,) for n in range(1, 8)
    ]


def test_append_skips_already_loaded_files(spark, run, out):
    assert run("append-new-comments {comments}/0.xml {out}") == appended(
        2, 0, 2, inserted=2
    )
    assert run("append-new-comments {comments} {out}") == appended(2, 1, 1, inserted=2)
    assert run("append-new-comments {comments} {out}") == appended(0, 0, 0, inserted=0)
    loaded_rows = collect_tuples(
        CommentTable(spark, out).read().select("id", "source_file")
    )
    assert loaded_rows == [
        (100, "0.xml"),
        (101, "0.xml"),
        (102, "1.xml.gz"),
        (103, "1.xml.gz"),
    ]


def test_incremental_append_with_crash_recovery_matches_single_run(
    spark, tables, out, monkeypatch
):
    table = CommentTable(spark, out)
    lines_df = read_table(spark, tables, "comment_dump")
    table.start_with(read_table(spark, tables, "site_comments"))
    table.append_lines(lines_df.filter("line_no < 500"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Simulate a crash after the rows are written but before the read progress is recorded.
        patch.setattr(merging, "write_table", lambda *_: 1 / 0)
        table.append_lines(lines_df)
    table.append_lines(lines_df)
    assert table.append_lines(lines_df) == appended(0, 0, 0, inserted=0)
    assert_matches_sql(table.read(), "append_new_comments", tables)


def test_unrequested_month_partitions_are_pruned(run, tmp_path, out):
    run("month-folders-write {site_users} {tmp}/months")
    for part_file in (tmp_path / "months" / "access_month=1").glob("part-*"):
        part_file.write_text("made-up damage that fails any reader")
    assert run("month-folders-read {tmp}/months JUL,DEC,JUL {out}") == {"written": 1}
    assert read_text(out) == ["1\t7\t1500"]


def test_generated_dump_round_trips_through_ingest_and_export(run, tmp_path):
    write_text(tmp_path / "words" / "list.txt", ["R&D", "<3", '26"'])
    assert run("generate-comments 3 20 {tmp}/words {tmp}/made") == {"written": 60}
    report = run("ingest-dump comments {tmp}/made {out}")
    assert report == {
        "comments_read": 60,
        "comments_malformed": 0,
        "comments_framing": 0,
    }
    assert run("export-xml comments {out}/rows {tmp}/again") == {"written": 60}
    assert sorted(read_text(tmp_path / "again")) == sorted(read_text(tmp_path / "made"))


def test_question_threads_and_word_index_are_written(
    spark, run, awkward, tmp_path, out
):
    assert run("question-threads {site_posts} {site_comments} {out}") == {"written": 4}
    first_thread = min(
        map(json.loads, read_text(out)), key=lambda thread: thread["question_id"]
    )
    assert [answer["id"] for answer in first_thread["answers"]] == [2, 3, 5, 6]
    run("post-word-index {site_posts} {tmp}/index")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "index")), "post_word_index", awkward
    )


def test_saved_summaries_from_multiple_loads_are_merged(run, out):
    assert run("summarize-commenters {site_comments} {tmp}/first") == {"months": 6}
    run("summarize-commenters {site_comments} {tmp}/second")
    run("approx-distinct-commenters {tmp}/first {tmp}/second {out}")
    assert "all\t24\t4" in read_text(out)
