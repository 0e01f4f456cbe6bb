"""Test that jobs read every supported format and reject text that would yield no records. All data is synthetic."""

import bz2
import gzip
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support import read_text, row, collect_tuples, write_text
from threadmill import catalog
from threadmill.cli import main
from threadmill.schemas import COMMENTS, USERS
from threadmill.sources.dumps import read_entity
from threadmill.sources.lines import read_lines, read_words
from threadmill.sources.sinks import write_table_as
from threadmill.sources.tables import create_small_dataframe, table_path
from threadmill.streaming.ingest import ingested_comments

JOBS = catalog.discover_jobs()
TEXTS = [
    None,
    "",
    " padded\t",
    'a "b", c;|',
    '"',
    '""',
    "two\nlines",
    "cr\r",
    "cr\r\nlf",
]
TEXTS += ["\\", '\\"', "#", "null", "é😀"]
COMPRESSORS = {
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def read_comment_rows(spark, path: Path | str, *columns: str) -> list[tuple]:
    return collect_tuples(
        read_entity(spark, str(path), COMMENTS).select(*(columns or COMMENTS.columns))
    )


def write_bytes(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path.parent


@pytest.fixture(scope="module")
def comments(spark):
    """Return comments with text that needs quoting and a timestamp in the session time zone's DST gap."""
    df = create_small_dataframe(
        spark,
        [dict(id=i, text=text) for i, text in enumerate(TEXTS)],
        "id bigint, text string",
    )
    exprs = {
        "id": "id",
        "text": "text",
        "user_id": "id % 2",
        "creation_date": "'2011-03-13 02:30:00.123456'",
    }
    return df.selectExpr(
        *(
            f"cast({exprs.get(c, 'null')} as {dtype}) as {c}"
            for c, dtype in COMMENTS.types.items()
        )
    )


@pytest.mark.parametrize("file_format", ["csv", "tsv", "json", "orc", "parquet"])
def test_table_round_trips_in_every_format(spark, comments, out, file_format):
    write_table_as(comments.repartition(3), f"{out}/full", file_format)
    write_table_as(comments.limit(0), f"{out}/empty", file_format)
    assert read_comment_rows(spark, f"{out}/full") == collect_tuples(comments)
    assert read_comment_rows(spark, f"{out}/empty") == []
    with pytest.raises(ValueError, match="no table of users"):
        read_entity(spark, f"{out}/full", USERS)


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_batch_incremental_and_streaming_jobs_read_non_xml_formats(
    spark, comments, out, file_format
):
    write_table_as(comments, f"{out}/in/day1", file_format)
    JOBS["distinct_commenters"](spark, f"{out}/in", f"{out}/users")
    JOBS["append_new_comments"](spark, f"{out}/in", f"{out}/appended")
    JOBS["stream_ingest_comments"](spark, f"{out}/in", f"{out}/streamed")
    assert sorted(read_text(f"{out}/users")) == ["0", "1"]
    assert read_comment_rows(spark, f"{out}/appended") == collect_tuples(comments)
    assert collect_tuples(
        ingested_comments(spark, f"{out}/streamed")
    ) == collect_tuples(comments)


def test_spreadsheet_csv_columns_are_matched_by_header_name(spark, tmp_path):
    lines = [
        '\ufeff"Id";Größe;Post Id;CreationDate;TEXT',
        '1;x;7;2011-02-03 14:15:16;"a;\nb"',
        "2;;seven;never;",
    ]
    input_dir = write_bytes(tmp_path / "in" / "sheet.xml", "\r\n".join(lines).encode())
    assert read_comment_rows(
        spark, input_dir, "id", "post_id", "creation_date", "text", "user_id"
    ) == [
        (1, 7, datetime(2011, 2, 3, 14, 15, 16), "a;\nb", None),
        (2, None, None, None, None),
    ]


def test_partition_columns_are_discovered_for_delimited_text(spark, tmp_path):
    write_text(tmp_path / "in" / "user_id=7" / "a.csv", ["id,text", "1,one"])
    assert read_comment_rows(spark, tmp_path / "in", "id", "text", "user_id") == [
        (1, "one", 7)
    ]


@pytest.mark.parametrize(
    "second", [["text,id", "two,2"], ["id,text", "2,two,more"], ["id,text", "2"]]
)
def test_mismatched_headers_and_ragged_rows_fail_instead_of_shifting_values(
    spark, tmp_path, second
):
    write_text(tmp_path / "in" / "a.csv", ["id,text", "1,one"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_comment_rows(spark, write_text(tmp_path / "in" / "b.csv", second), "id")


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_compressed_file_format_is_detected_from_content(spark, tmp_path, ending):
    content_by_format = {
        "dump": row(Id=1, Text="one"),
        "json": '{"id": 1, "text": "one"}',
        "csv": "id,text\n1,one",
    }
    for file_format, content in content_by_format.items():
        write_bytes(tmp_path / file_format / f"empty{ending}", COMPRESSORS[ending](b""))
        input_dir = write_bytes(
            tmp_path / file_format / f"part{ending}",
            COMPRESSORS[ending](content.encode()),
        )
        assert read_comment_rows(spark, input_dir, "id", "text") == [(1, "one")]
    with pytest.raises(ValueError, match=f"only names that end in {ending}"):
        read_comment_rows(
            spark,
            write_bytes(
                tmp_path / "renamed" / "part.xml", COMPRESSORS[ending](b"<row />")
            ),
        )


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("1,7,one", "neither XML nor a header"),
        ("city,population\nOslo,1", "neither XML nor a header"),
        ('[{"id": 1, "text": "one"}]', "neither XML nor a header"),
        (
            f"<?xml version='1.0'?>\n<comments>{row(Id=1)}{row(Id=2)}</comments>",
            "XML without line breaks",
        ),
    ],
)
def test_unsupported_text_raises_instead_of_returning_no_records(
    spark, tmp_path, content, reason
):
    with pytest.raises(ValueError, match=reason):
        read_comment_rows(spark, write_text(tmp_path / "in" / "part", [content]))


def test_format_detection_ignores_unrelated_files_and_column_names_in_values(
    spark, tmp_path
):
    for name in "abc":
        write_text(tmp_path / "in" / f"{name}.txt", ["Exported on a Monday."])
    assert read_comment_rows(
        spark,
        write_text(tmp_path / "in" / "d.xml", [row(Id=1, Text="a,id,text,b")]),
        "id",
    ) == [(1,)]


def test_orc_files_are_distinguished_from_text_starting_with_orc(
    spark, comments, tmp_path
):
    input_dir = write_text(tmp_path / "in" / "a", ["ORCHID", "ORC"])
    assert collect_tuples(read_words(spark, input_dir)) == [("ORC",), ("ORCHID",)]
    write_table_as(comments, f"{input_dir}/b", "orc")
    with pytest.raises(Exception, match="is an ORC file among text files"):
        read_lines(spark, f"{input_dir}/[ab]").count()


def test_export_table_command_accepts_dump_input(spark, awkward, out, capsys):
    dump_path = table_path(awkward, "comment_dump")
    assert (
        main(["export-table", "comments", dump_path, out, "--file-format", "xls"]) == 2
    )
    assert (
        main(["export-table", "comments", dump_path, out, "--file-format", "tsv"]) == 0
    )
    assert read_comment_rows(spark, out) == read_comment_rows(spark, dump_path) != []
    assert capsys.readouterr().out == f"written\t{len(read_comment_rows(spark, out))}\n"
