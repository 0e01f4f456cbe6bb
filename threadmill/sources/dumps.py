"""XML dumps: text files with one ``<row A="..." />`` element per line.

After trimming, each line is classified as one of three kinds:

* a **record** is exactly one well-formed, self-closing element named ``row``;
* any other line that starts with ``<row`` is **malformed**;
* everything else is **framing**, such as the XML declaration, the root tags and blank lines.

Attribute values are trimmed and then decoded once. A value that cannot be cast to its column's type
becomes null without affecting the rest of the record.

A table of users, posts or comments can also be read as a dump. Each row is a record, with its values used as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from threadmill.functions import prevent_inlining, all_not_null, xml
from threadmill.functions.text import trim_text
from threadmill.operators.ranking import last_per_key
from threadmill.runtime.counters import Counters
from threadmill.runtime.sizing import sample_for_skew
from threadmill.runtime.workspace import materialize
from threadmill.schemas import COMMENTS, POSTS, USERS, Entity
from threadmill.sources.discovery import discover_source
from threadmill.sources.lines import read_lines, stable_splits
from threadmill.sources.tables import read_table_repartitioned

RECORD = "record"
MALFORMED = "malformed"
FRAMING = "framing"

DUMP_TABLES = {
    "user_dump": USERS,
    "post_dump": POSTS,
    "comment_dump": COMMENTS,
    "flagged_dump": COMMENTS,
}


def classify_lines(lines_df: DataFrame, trim: bool = True) -> DataFrame:
    """Add each line's ``kind`` and, for records, the encoded ``attribute_text`` and decoded ``attributes`` map.

    Supports batch and streaming DataFrames and needs no schema. ``trim=False`` preserves whitespace around values.
    """
    for name, expr in _build_parsing_columns(trim).items():
        lines_df = lines_df.withColumn(name, expr)
    return lines_df.drop("_element", "_untrimmed")


@cache
def _build_parsing_columns(trim: bool) -> dict[str, Column]:
    non_record_kind = when(trim_text("line").startswith("<row"), MALFORMED).otherwise(
        FRAMING
    )
    return {
        "_element": trim_text("line"),
        "_untrimmed": xml.attribute_text("_element", "row"),
        "attribute_text": xml.trim_values("_untrimmed") if trim else col("_untrimmed"),
        "attributes": prevent_inlining(xml.decode_attributes("attribute_text")),
        "kind": when(col("attributes").isNotNull(), RECORD).otherwise(non_record_kind),
    }


@dataclass(frozen=True)
class Dump:
    """The lines of a dump and the entity they describe. Spark prunes unused columns, so they are never computed."""

    lines: DataFrame
    entity: Entity
    counters: Counters | None = None
    trim: bool = True

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        entity: Entity,
        counters: Counters | None = None,
        numbered: bool = False,
    ) -> Dump:
        """Read a dump or table from a file or directory. ``counters`` collects the line count for each kind."""
        return cls(read_lines(spark, path, numbered, entity), entity, counters)

    @classmethod
    def from_table(cls, spark: SparkSession, tables_path: str, table_name: str) -> Dump:
        """Read a dump whose raw lines have been loaded into one of the site's tables."""
        return cls(
            read_table_repartitioned(spark, tables_path, table_name),
            DUMP_TABLES[table_name],
        )

    @property
    def is_typed(self) -> bool:
        """Whether the lines come from a table with typed columns that need no parsing."""
        return "id" in self.lines.columns

    @property
    def raw(self) -> DataFrame:
        """The raw lines and their positions, without the entity's columns."""
        return self.lines.drop(*self.entity.columns)

    @cached_property
    def parsed(self) -> DataFrame:
        """All lines, with the columns added by :func:`classify_lines` and the entity's typed columns."""
        if self.is_typed:
            parsed_df = self.lines.withColumn(
                "attribute_text", xml.attribute_text("line", "row")
            )
            parsed_df = parsed_df.withColumns(
                {
                    "attributes": xml.decode_attributes("attribute_text"),
                    "kind": lit(RECORD),
                }
            )
        else:
            typed_exprs = xml.typed_columns_sql("attributes", self.entity)
            parsed_df = classify_lines(self.lines, self.trim).selectExpr(
                "*", *typed_exprs
            )
        return count_line_kinds(parsed_df, self.entity.name, self.counters)

    @cached_property
    def records(self) -> DataFrame:
        return self.parsed.filter(col("kind") == RECORD)

    def sampled(self) -> Dump | None:
        """Sample a large dump before parsing, for hot key detection. Return None for a small dump."""
        sample_df = sample_for_skew(self.lines)
        return (
            None if sample_df is None else replace(self, lines=sample_df, counters=None)
        )


def read_entity(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read users, posts or comments from a table or a dump.

    Dumps, and tables that ingest-dump created from them, may contain duplicate ids. The last record for each id is
    kept, and records without an id are dropped.
    """
    source = discover_source(spark, path, entity)
    if source.has_lines:
        records_df = Dump.from_files(spark, path, entity, numbered=True).records
    elif (
        "line_no"
        not in (records_df := source.as_entity(source.complete_table, entity)).columns
    ):
        return records_df
    latest_df = last_per_key(
        records_df.select("line_no", *entity.columns).filter(all_not_null("id")),
        ["id"],
        "line_no",
    )
    with stable_splits(spark):
        return materialize(latest_df.drop("line_no"))


def count_line_kinds(
    parsed_df: DataFrame, prefix: str, counters: Counters | None
) -> DataFrame:
    """Register the line counters ``<prefix>_read``, ``<prefix>_malformed`` and ``<prefix>_framing``.

    The framing count helps distinguish input in the wrong format from empty input.
    """
    if counters is None:
        return parsed_df
    kinds_by_suffix = {"read": RECORD, MALFORMED: MALFORMED, FRAMING: FRAMING}
    return counters.watch(
        parsed_df,
        {
            f"{prefix}_{suffix}": col("kind") == kind
            for suffix, kind in kinds_by_suffix.items()
        },
    )
