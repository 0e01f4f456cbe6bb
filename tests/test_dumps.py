import re
from datetime import datetime
from xml.parsers import expat

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_site import MALFORMED_LINES, XML_FRAMING_LINES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    get_query_plan,
    row,
)
from threadmill.functions.xml import END_MARKER, entity_to_xml
from threadmill.plans.ingest.exporting import export_posts_xml
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import Dump, classify_lines
from threadmill.sources.nested import flatten_children, parse_nested_records

TRIM_CHARS = "".join(map(chr, range(0x21)))


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_no bigint, line string"
    ).coalesce(1)


def parse_with_expat(line: str) -> dict | None:
    """Parse a line's attributes with Expat as a reference parser. Return None if the line is not a valid record."""
    text, elements = line.strip(TRIM_CHARS), []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: elements.append(
        (name, attributes)
    )
    trimmed_xml = re.sub(
        r""""[^"]*"|'[^']*'""",
        lambda match: match[0][0] + match[0][1:-1].strip(" ") + match[0][0],
        text,
    )
    try:
        parser.Parse(trimmed_xml, True)
    except expat.ExpatError:
        return None
    return elements[0][1] if text.endswith("/>") and elements[0][0] == "row" else None


# Strategies that generate synthetic dump lines, many of them deliberately malformed.
pieces = st.sampled_from(
    [*"a é😀 >/='", "&amp;", "&lt;", "&#xA;", "&#32;", "&quot;", "amp;", " Id="]
)
values = st.lists(pieces).map("".join)
attribute_assignments = st.builds(
    lambda name, equals, quote, value: f" {name}{equals}{quote}{value}{quote}",
    st.sampled_from(["Id", "id", "Text", "Origin", "x.y-z"]),
    st.sampled_from(["=", "=", " = "]),
    st.sampled_from('""\''),
    values,
)
elements = st.builds(
    lambda attributes, end: f"<row{''.join(attributes)}{end}",
    st.lists(attribute_assignments, max_size=3),
    st.just("/>"),
)
corrupted_elements = st.builds(
    lambda text, index, replacement: text[: index % len(text)]
    + replacement
    + text[index % len(text) + 1 :],
    elements,
    st.integers(0, 99),
    st.sampled_from(["", '"', "&", "<", "/>", " ", "\x01", "&#0;"]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(elements | corrupted_elements, min_size=60, max_size=60))
def test_line_parsing_matches_expat(spark, lines):
    for record in classify_lines(make_lines_df(spark, lines)).collect():
        attributes = record.attributes and {
            name: text for name, text in record.attributes.items() if name != END_MARKER
        }
        assert attributes == parse_with_expat(record.line), record.line


def test_classifies_framing_malformed_and_record_lines(spark):
    kinds = dict(
        classify_lines(
            make_lines_df(spark, [*XML_FRAMING_LINES, *MALFORMED_LINES, "\t<row/> "])
        )
        .select("line", "kind")
        .collect()
    )
    assert kinds == {
        **dict.fromkeys(XML_FRAMING_LINES, "framing"),
        **dict.fromkeys(MALFORMED_LINES, "malformed"),
        "\t<row/> ": "record",
    }


def test_text_is_trimmed_first_and_decoded_once(spark):
    lines = [
        '<row Text=" a&#xA; " />',
        '<row Text="&amp;nbsp;" />',
        '<row Text="" />',
        '<row text="a" />',
    ]
    records = (
        Dump(make_lines_df(spark, lines), COMMENTS)
        .records.orderBy("line_no")
        .select("text")
        .collect()
    )
    assert [record.text for record in records] == ["a\n", "&nbsp;", "", None]


def test_invalid_value_nulls_only_its_own_column(spark):
    invalid_numbers = ["+1", "1.0", "1e3", "", "١", "1\n", str(2**63)]
    invalid_timestamps = [
        "2013-02-29T00:00:00.000",
        "2013-02-28T24:00:00.000",
        "2013-02-28T00:00:00",
        "0000-01-01T00:00:00.000",
    ]
    lines = [row(Id=1, Score=number) for number in invalid_numbers] + [
        row(Id=1, CreationDate=timestamp) for timestamp in invalid_timestamps
    ]
    lines.append(
        row(Id=" -007 ", Score=-(2**63), CreationDate="2012-02-29T23:59:59.999")
    )
    typed_df = Dump(make_lines_df(spark, lines), COMMENTS).records.select(
        "id", "score", "creation_date"
    )
    assert set(typed_df.collect()) == {
        (1, None, None),
        (-7, -(2**63), datetime(2012, 2, 29, 23, 59, 59, 999000)),
    }


def test_xml_is_parsed_once_and_scan_is_pruned_to_line_column(spark, tables):
    records_df = Dump.from_table(spark, tables, "comment_dump").records
    plan = get_query_plan(
        records_df.filter("user_id > 0 and text is not null").select("creation_date")
    )
    assert plan.count("from_xml(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_nested_record_is_dropped_if_any_part_is_malformed(spark):
    lines = [
        '<post Id="1"> <comments Id="1" Text=" a/>b "></comments><comments/> </post>',
        '<post Id="2"/>',
        # Synthetic, deliberately malformed lines.
        '<post Id="3"><comments Id="2"/>',
        '<post Id="4"><comments Id="3"/><comments Id="4" Id="5"/></post>',
        '<post Id="5"/><comments Id="6"/></post>',
        '<posts Id="6"/>',
    ]
    records_df = parse_nested_records(make_lines_df(spark, lines))
    assert sorted(record.id for record in records_df.collect()) == [1, 2]
    children_df = flatten_children(records_df, COMMENTS.only("id", "text")).orderBy(
        "child_no"
    )
    assert children_df.collect() == [(1, 1, " a/>b "), (2, None, None)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.text("\"'<>& \t\r\n\x00\x85\u2028\uffffa"),
        min_size=50,
        max_size=50,
    )
)
def test_arbitrary_text_round_trips_through_xml(spark, texts):
    entity = COMMENTS.only("id", "text")
    lines_df = spark.createDataFrame(list(enumerate(texts)), entity.ddl).select(
        entity_to_xml(entity).alias("line")
    )
    records = Dump(lines_df, entity, trim=False).records.orderBy("id").collect()
    illegal_xml_chars = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
    assert [record.text for record in records] == [
        text and illegal_xml_chars.sub("", text) for text in texts
    ]
    assert all(len(record.line.splitlines()) == 1 for record in records)


def test_exported_posts_round_trip(spark, tables, awkward):
    expected_sql = """select * replace (
        date_trunc('millisecond', creation_date) as creation_date, replace(body, chr(1), '') as body) from site_posts"""
    for site in (tables, awkward):
        exported = collect_dicts(export_posts_xml(spark, site))
        assert all(
            parse_with_expat(post.pop("line"))["Id"] == str(post["id"])
            for post in exported
        )
        assert_same_rows(exported, run_duckdb_query(site, expected_sql))
