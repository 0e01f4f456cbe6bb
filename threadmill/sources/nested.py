"""Read nested XML: one ``<post ...><comments ... /></post>`` or one ``<question>`` with its ``<answers>`` per line.

Parsing is all-or-nothing per line: if any part of a line is malformed, its valid children are skipped too.
Attribute text is decoded once and not trimmed.

An element may also be split into pages; see :mod:`threadmill.sources.pages`. The readers never reassemble pages. They
validate that none is missing and annotate each row with the number of preceding comments in its post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    col,
    count_if,
    expr,
    forall,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from threadmill.functions import prevent_inlining, xml
from threadmill.functions.text import trim_text
from threadmill.operators.numbering import running_totals
from threadmill.runtime.counters import Counters
from threadmill.runtime.workspace import materialize_with_metrics
from threadmill.schemas import POSTS, Entity
from threadmill.sources.dumps import FRAMING, MALFORMED, RECORD, count_line_kinds
from threadmill.sources.lines import read_lines
from threadmill.sources.pages import (
    PAGE_ATTRIBUTE_NAMES,
    PAGE_METADATA,
    validate_and_deduplicate_pages,
    is_page,
    escape_page_attributes,
    read_expected_page_count,
)

# Pre-filter that needs no parsing: a line that does not match cannot be a page.
PAGE_ATTRIBUTE_PATTERN = r"Part(?:No|Count)\s*="

# Content that XML allows between elements but is ignored here: comments, processing instructions, CDATA and text.
_NON_ELEMENT_MARKUP_PATTERN = r"<!--(?:[^-]++|-(?!-))*+-->|<\?(?:[^?]++|\?(?!>))++\?>|<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+\]\]>"
_TEXT_CONTENT_PATTERN = rf"(?:[^<>&]++|&(?:amp|lt|gt|quot|apos|#\d++|#x\p{{XDigit}}++);|{_NON_ELEMENT_MARKUP_PATTERN})*+"


def _build_element_pattern(name: str, *child_patterns: str) -> str:
    """Build a regex for an element with any number of children matching the given patterns."""
    content = (
        f"(?:{_TEXT_CONTENT_PATTERN}(?:{'|'.join(child_patterns)}))*+"
        if child_patterns
        else ""
    )
    return rf"<{name}(?:\s[^<]*)?(?:/>|(?<!/)>{content}{_TEXT_CONTENT_PATTERN}</{name}\s*+>)"


def _markup(element_pattern: str) -> Column:
    """Return the line with non-element markup removed, or null unless it is exactly one matching element."""
    line = col("line")
    stripped = when(
        line.contains("<!") | line.contains("<?"),
        regexp_replace(line, _NON_ELEMENT_MARKUP_PATTERN, ""),
    ).otherwise(line)
    return when(line.rlike(rf"\A\s*+{element_pattern}\s*+\z"), stripped)


def _extract_attribute_texts(markup: Column) -> Column:
    """Extract the raw attribute text of each start tag."""
    return regexp_extract_all(markup, lit(r"<[^\s/>]++([^<]*)(?<!/)/?>"), 1)


def _all_decoded(maps: Column) -> Column:
    return forall(maps, lambda attributes: attributes.isNotNull())


def _classify_line(is_well_formed: Column) -> Column:
    return (
        when(is_well_formed, RECORD)
        .when(trim_text("line") == "", FRAMING)
        .otherwise(MALFORMED)
    )


def _split_parent_and_children(df: DataFrame, entity: Entity) -> DataFrame:
    """Split the ``_texts`` and ``_maps`` arrays into parent attributes (first item) and child attributes (the rest)."""
    return (
        df.selectExpr(
            "*",
            "get(_texts, 0) as attribute_text",
            "get(_maps, 0) as attributes",
            "slice(_texts, 2, array_size(_texts)) as child_texts",
            "slice(_maps, 2, array_size(_maps)) as children",
        )
        .selectExpr("*", *xml.typed_columns_sql("attributes", entity))
        .drop("_texts", "_maps")
    )


def parse_nested_records(
    lines: DataFrame,
    entity: Entity = POSTS,
    parent: str = "post",
    child: str = "comments",
    counters: Counters | None = None,
) -> DataFrame:
    """Parse each well-formed line independently into the parent's typed columns and raw ``attribute_text``.

    ``children`` holds one attribute map per child, in order, and ``child_texts`` holds their raw attribute text.
    """
    parsed = classify_nested(lines, entity, parent, child)
    return count_line_kinds(parsed, entity.name, counters).filter(col("kind") == RECORD)


def classify_nested(
    lines: DataFrame,
    entity: Entity = POSTS,
    parent: str = "post",
    child: str = "comments",
) -> DataFrame:
    """Add ``kind`` and the columns of :func:`parse_nested_records` to every line of a batch or stream."""
    parsed = (
        lines.withColumn(
            "_texts",
            _extract_attribute_texts(
                _markup(_build_element_pattern(parent, _build_element_pattern(child)))
            ),
        )
        .withColumn(
            "_maps", prevent_inlining(transform("_texts", xml.decode_attributes))
        )
        .withColumn("kind", _classify_line(_all_decoded(col("_maps"))))
    )
    return _split_parent_and_children(parsed, entity)


def with_page_numbers(records: DataFrame) -> DataFrame:
    """Add ``part_no`` and ``part_count``, which are null for an unpaged element."""
    return records.selectExpr(
        "*",
        *xml.typed_columns_sql(
            "attributes", PAGE_METADATA.only("part_no", "part_count")
        ),
    )


def read_nested_posts(
    spark: SparkSession, path: str, *columns: str, counters: Counters | None = None
) -> DataFrame:
    """Read the selected ``columns`` of :func:`parse_nested_records` from files of paged or unpaged posts, or both.

    Returns one row per unpaged post or page, with ``part_no`` and ``part_count``. ``comments_before`` and
    ``comments_total`` count the post's comments on earlier pages and on all pages. ``line_no`` comes from the first
    page, so it identifies the post. Duplicate unpaged lines are kept as separate posts; pages are deduplicated.
    """
    lines = read_lines(spark, path, numbered=True)
    expected_count = read_expected_page_count(spark, path)
    records = with_page_numbers(
        parse_nested_records(lines, counters=counters)
    ).withColumn("comments", size("child_texts"))
    without_page_attributes = xml.drop_attributes(
        "attribute_text", PAGE_ATTRIBUTE_NAMES
    )
    post_attributes = when(is_page(), without_page_attributes).otherwise(
        escape_page_attributes("attribute_text")
    )
    records = records.withColumn("attribute_text", post_attributes).select(
        "line_no", "part_no", "part_count", "comments", col("id").alias("_id"), *columns
    )

    def as_single_page(df: DataFrame) -> DataFrame:
        page_exprs = (
            "1L as part_no",
            "1L as part_count",
            "0L as comments_before",
            "bigint(comments) as comments_total",
        )
        return df.selectExpr("line_no", *page_exprs, *columns)

    if (
        not expected_count
        and lines.filter(col("line").rlike(PAGE_ATTRIBUTE_PATTERN)).isEmpty()
    ):
        return as_single_page(records)
    records, metrics = materialize_with_metrics(records, pages=count_if(is_page()))
    pages = records.filter(is_page()).selectExpr(
        "_id as id", "part_no", "part_count", "line_no", "comments"
    )
    pages = validate_and_deduplicate_pages(pages, "post", expected_count).withColumn(
        "first_line", expr("if(part_no = 1, line_no, 0)")
    )
    page_totals = running_totals(pages, ["id"], ["part_no"], ["comments", "first_line"])
    paged = page_totals.join(
        records.select("line_no", struct(*columns).alias("_post")), "line_no"
    )
    paged = paged.selectExpr(
        "first_line_total as line_no",
        "part_no",
        "part_count",
        "comments_before",
        "comments_total",
        "_post.*",
    )
    return (
        paged
        if metrics["pages"] == metrics["rows"]
        else as_single_page(records.filter(~is_page())).union(paged)
    )


def parse_question_records(
    lines: DataFrame, counters: Counters | None = None
) -> DataFrame:
    """Parse well-formed question lines into ``id``, nullable ``part_no`` and ``part_count``, and their posts."""
    answer_pattern = _build_element_pattern(
        "answers", _build_element_pattern("comments")
    )
    markup = col("_markup")
    posts = array_prepend(
        regexp_extract_all(markup, lit(answer_pattern), 0),
        regexp_replace(markup, answer_pattern, ""),
    )
    decoded = transform("_texts", lambda texts: transform(texts, xml.decode_attributes))
    parsed = (
        lines.withColumn(
            "_markup",
            _markup(
                _build_element_pattern(
                    "question", _build_element_pattern("comments"), answer_pattern
                )
            ),
        )
        .withColumn("_texts", transform(posts, _extract_attribute_texts))
        .withColumn("_maps", prevent_inlining(decoded))
        .withColumn("kind", _classify_line(forall("_maps", _all_decoded)))
    )
    question_entity = Entity(
        "questions",
        {**POSTS.only("id").types, **PAGE_METADATA.only("part_no", "part_count").types},
    )
    records = count_line_kinds(parsed, question_entity.name, counters).filter(
        col("kind") == RECORD
    )
    return records.selectExpr(
        "line_no",
        *xml.typed_columns_sql("_maps[0][0]", question_entity),
        "_texts",
        "_maps",
    )


def read_nested_questions(
    spark: SparkSession, path: str, *columns: str, counters: Counters | None = None
) -> DataFrame:
    """Read paged or unpaged question files, exploding each line into one row for the question and one per answer.

    Each row has ``question_id``, the line's ``part_no`` and ``part_count``, ``is_question``, and the selected
    ``columns`` of :func:`parse_nested_records`. ``is_start`` is false for a post continued from an earlier page; such
    a row holds only the post's id and its comments after the first ``comments_before``. Questions are deduplicated.
    """
    elements = parse_question_records(
        read_lines(spark, path, numbered=True), counters
    ).selectExpr(
        "line_no",
        "id as question_id",
        "coalesce(part_no, 1) as part_no",
        "coalesce(part_count, 1) as part_count",
        "posexplode(arrays_zip(_texts, _maps)) as (_place, _post)",
    )
    elements = _split_parent_and_children(elements.select("*", "_post.*"), POSTS)
    elements = elements.selectExpr(
        "*", *xml.typed_columns_sql("attributes", PAGE_METADATA.only("comments_before"))
    )
    flag_exprs = (
        "_place = 0 as is_question",
        "if(_place = 0, part_no = 1, comments_before is null) as is_start",
    )
    page_columns = "line_no", "question_id", "part_no", "part_count"
    elements = elements.selectExpr(
        *page_columns,
        *flag_exprs,
        "coalesce(comments_before, 0) comments_before",
        *columns,
    )
    elements, metrics = materialize_with_metrics(
        elements, pages=count_if("is_question")
    )
    pages = (
        elements.filter("is_question")
        .select(*page_columns)
        .withColumnRenamed("question_id", "id")
    )
    latest_pages = validate_and_deduplicate_pages(
        pages, "question", read_expected_page_count(spark, path)
    )
    return (
        elements
        if latest_pages.count() == metrics["pages"]
        else elements.join(latest_pages, "line_no", "semi")
    )


def flatten_children(records: DataFrame, entity: Entity, *parent_columns) -> DataFrame:
    """Explode to one row per child, with the given parent columns, a 1-based ``child_no`` and its typed columns.

    If the records have a ``comments_before`` column, numbering continues across the pages of a post.
    """
    child_offset = (
        col("comments_before") if "comments_before" in records.columns else lit(0)
    ).alias("child_no")
    children = records.select(
        *parent_columns, child_offset, posexplode("children").alias("_at", "_child")
    )
    typed = children.selectExpr("*", *xml.typed_columns_sql("_child", entity))
    return typed.withColumn("child_no", col("child_no") + col("_at") + 1).drop(
        "_at", "_child"
    )
