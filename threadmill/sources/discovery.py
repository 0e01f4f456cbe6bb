"""Detect an input's format (text, or a Parquet, ORC, JSON or CSV table) from file contents rather than file names.

A job's output directory resolves to the data inside it, so jobs can be chained:

* ``ingest-dump`` output resolves to its ``rows``, and ``append-new-comments`` output to the rows of all its loads;
* an export with ``posts``, ``comments`` and optionally ``users`` resolves to the requested entity;
* streaming output resolves to the committed rows of its ``table``, excluding quarantined lines;
* join output resolves to the comment side of each pair, whether stored as rows or lines;
* threads and histories, paginated or not, resolve to the posts or comments they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from threadmill.runtime.files import (
    count_glob_matches,
    exists,
    find_first_file,
    read_metadata_file,
    iter_visible_files,
)
from threadmill.schemas import COMMENTS, POSTS, USERS, Entity
from threadmill.sources import documents, formats
from threadmill.sources.delimited import Header, cast_known_columns
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.pages import read_expected_page_count
from threadmill.sources.sinks import PAIRS_METADATA_FILE

# Text input is treated as a dump if any sampled file looks like one. The others may be accompanying documentation.
_MAX_SAMPLE_FILES = 16

# Regexes that extract the comment from a joined pair of lines, keyed by line order. Either line may be padded with
# tabs, but each has exactly one "<", and a comment in second position was joined on its UserId.
_PAIR_COMMENT_PATTERNS = {
    "user_line comment_line": r"\A(?:[^<]*<[^<]*>[^<\t]*)?\t([^<]*<[^<]*\sUserId\s*=[^<]*)\z",
    "comment_line user_line": r"\A([^<]*<[^<]*>[^<\t]*)\t",
}

_VISIBLE_FILE_GLOB = "[^_.]*"

# (key column, prefix of the other columns, entity) for tables without an ``id`` column, finest grain first.
_ALTERNATE_KEYS = [
    ("c_id", "c_", COMMENTS),
    ("comment_id", "", COMMENTS),
    ("post_id", "", POSTS),
    ("user_id", "", USERS),
]


@dataclass(frozen=True)
class Source:
    """An input file, glob or recursively read directory. A table with no files requires a ``schema``.

    For text with a ``record_pattern``, the record is the first capture group in each line. Delimited text has
    a ``header``.
    """

    spark: SparkSession
    path: str
    is_table: bool
    schema: str | None = None
    table_format: str = "parquet"
    record_pattern: str | None = None
    header: Header | None = None

    @cached_property
    def options(self) -> dict[str, bool | str]:
        """Reader options that make both batch and streaming reads include every file.

        Spark supports either recursive file lookup or ``name=value`` partition discovery, and by default skips
        non-partition subdirectories. A corrupt JSON document could be an entire thread, so it fails the scan.
        """
        num_partitions, num_entries = (
            count_glob_matches(self.spark, f"{self.path}/{pattern}")
            for pattern in ("[^.]*=*", _VISIBLE_FILE_GLOB)
        )
        base_options = {
            "recursiveFileLookup": not (
                self.is_table and 0 < num_partitions >= num_entries
            ),
            "mode": "failfast",
        }
        return base_options | (self.header.options if self.header else {})

    @cached_property
    def is_keyed(self) -> bool:
        return self.is_table and KeyedTable.is_at(self.spark, self.path)

    @cached_property
    def table(self) -> DataFrame:
        """The table as stored. A directory with mixed schemas is rejected rather than padded with nulls."""
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet()
        if self.is_keyed:
            return KeyedTable.open(self.spark, self.path).read()
        if self.table_format == "json":
            return self.spark.read.json(
                self.path,
                documents.read_saved_schema(self.spark, self.path),
                **self.options,
            )
        if self.header:
            return self.spark.read.csv(self.path, self.header.schema, **self.options)
        df = self.spark.read.load(self.path, self.table_format, **self.options)
        if self.options["recursiveFileLookup"] and count_glob_matches(
            self.spark, f"{self.path}/{_VISIBLE_FILE_GLOB}/{_VISIBLE_FILE_GLOB}"
        ):
            merged_df = self.spark.read.load(
                self.path, self.table_format, **self.options, mergeSchema=True
            )
            if merged_df.columns != df.columns:
                raise ValueError(
                    f"{self.path} holds tables with different columns; name one of them"
                )
        return df

    @cached_property
    def complete_table(self) -> DataFrame:
        """The table for batch reads. If it is paginated, pages are deduplicated and a missing page raises an error."""
        if not documents.is_paged(self.table):
            return self.table
        return documents.validate_document_pages(
            self.table, read_expected_page_count(self.spark, self.path)
        )

    @property
    def has_lines(self) -> bool:
        """Whether the source is text, or a table of raw text with ``line_no`` and ``line`` columns."""
        return not self.is_table or {"line_no", "line"} <= set(self.table.columns)

    def columns(self, *names: str) -> DataFrame:
        """Select the given columns, raising ``ValueError`` if any are missing."""
        if missing_columns := [
            name for name in names if name not in self.table.columns
        ]:
            raise ValueError(
                f"the table in {self.path} has no column {', '.join(missing_columns)}"
            )
        return self.table.select(*names)

    def as_entity(self, df: DataFrame, entity: Entity) -> DataFrame:
        """Conform a batch or streaming read of the table to the entity's schema, keeping the records' own ``line_no``.

        Missing columns become null, like absent XML attributes. A table of a different entity is rejected. For
        joined pairs and records restored from an archive, only the comments are returned.
        """
        if self.header:
            df = cast_known_columns(df)
        if (
            documents.get_nested_record_schemas(df.schema)
            and (df := documents.flatten_nested_table(df, entity)) is None
        ):
            raise ValueError(
                f"{self.path} is no table of {entity.name}: its documents hold none"
            )
        source_columns = set(df.columns)
        key, prefix, detected_entity = next(
            (spec for spec in _ALTERNATE_KEYS if spec[0] in source_columns),
            (None, "", None),
        )
        if "id" in source_columns:
            candidates = (
                entity,
                *(
                    other
                    for other in (USERS, POSTS, COMMENTS)
                    if other.name != entity.name
                ),
            )
            key, prefix, detected_entity = (
                "id",
                "",
                max(
                    candidates,
                    key=lambda candidate: len(
                        source_columns.intersection(candidate.columns)
                    ),
                ),
            )
        if detected_entity is None or detected_entity.name != entity.name:
            raise ValueError(
                f"{self.path} is no table of {entity.name}: its columns are {', '.join(df.columns)}"
            )
        if prefix:
            df = df.filter(f"{key} is not null")
        if {"kind", "comment_no"} <= source_columns:
            df = df.filter("kind = 'comment'")
        column_mapping = {column: prefix + column for column in entity.columns} | {
            "id": key
        }
        source_exprs = {
            column: f"`{name}`" if name in source_columns else "null"
            for column, name in column_mapping.items()
        }
        cast_exprs = [
            f"cast({source_exprs[column]} as {data_type}) as {column}"
            for column, data_type in entity.types.items()
        ]
        return exclude_quarantined(df).selectExpr(
            *(["line_no"] if {"id", "line_no"} <= source_columns else []), *cast_exprs
        )


def exclude_quarantined(df: DataFrame) -> DataFrame:
    """Filter out the malformed lines that streaming ingestion quarantines in a partition of its table."""
    quarantine_columns = ("kind", "file_name", "line")
    return (
        df.filter("kind = 'record'").drop(*quarantine_columns)
        if set(quarantine_columns) <= set(df.columns)
        else df
    )


def discover_source(
    spark: SparkSession, path: str, entity: Entity | None = None
) -> Source:
    """Detect an input's format from its first file. Any later file in a different format fails at scan time."""
    path = _resolve_data_path(spark, path.rstrip("/") or path, entity)
    head = read_first_file_head(spark, path)
    if columnar_format := formats.table_format(head):
        return Source(spark, path, is_table=True, table_format=columnar_format)
    return (
        Source(spark, path, is_table=False)
        if entity is None
        else _detect_text_source(spark, path, entity, head)
    )


def detect_table_entity(spark: SparkSession, path: str) -> Entity | None:
    """Infer the entity of a JSON or delimited input, for jobs that accept any entity. Return None for other inputs."""
    head = read_first_file_head(
        spark, _resolve_data_path(spark, path.rstrip("/") or path, None)
    )
    if formats.is_json(head) or _parse_header(head):
        for entity in (COMMENTS, POSTS, USERS):
            with suppress(ValueError):
                source = discover_source(spark, path, entity)
                source.as_entity(source.table, entity)
                return entity
    return None


def _parse_header(head: str) -> Header | None:
    return (
        None
        if head.lstrip().startswith("<")
        else Header.of(head.encode("latin-1").decode(errors="replace"))
    )


def read_first_file_head(spark: SparkSession, path: str) -> str:
    """Return the beginning of the input's first non-empty file."""
    file = find_first_file(spark, path, least_bytes=1) or find_first_file(spark, path)
    if file is None:
        raise FileNotFoundError(f"{path} holds no file")
    return formats.read_file_head(spark, file) or next(
        filter(None, _iter_file_heads(spark, path)), ""
    )


def _iter_file_heads(spark: SparkSession, path: str) -> Iterator[str]:
    return (
        formats.read_file_head(spark, file)
        for file in islice(
            iter_visible_files(spark, path, least_bytes=1), _MAX_SAMPLE_FILES
        )
    )


def _detect_text_source(
    spark: SparkSession, path: str, entity: Entity, head: str
) -> Source:
    if formats.is_json(head) or exists(spark, f"{path}/{documents.SCHEMA_FILE}"):
        return Source(spark, path, is_table=True, table_format="json")
    if exists(spark, f"{path}/{PAIRS_METADATA_FILE}"):
        if entity.name != COMMENTS.name:
            raise ValueError(
                f"{path} is no dump of {entity.name}: it holds a join's pairs, which stand for comments"
            )
        pair_order = read_metadata_file(spark, f"{path}/{PAIRS_METADATA_FILE}")
        return Source(
            spark,
            path,
            is_table=False,
            record_pattern=_PAIR_COMMENT_PATTERNS[pair_order],
        )
    if format_description := formats.describe_non_dump_format(head):
        raise ValueError(
            f"{path} is no dump of {entity.name}: it holds {format_description}"
        )
    if not head.strip() or head.lstrip().startswith("<"):
        return Source(spark, path, is_table=False)
    if header := _parse_header(head):
        return Source(spark, path, is_table=True, table_format="csv", header=header)
    if not any(map(formats.has_elements, _iter_file_heads(spark, path))):
        raise ValueError(
            f"{path} is no dump of {entity.name}: it holds neither XML nor a header that names columns"
        )
    return Source(spark, path, is_table=False)


def _resolve_data_path(spark: SparkSession, path: str, entity: Entity | None) -> str:
    def has_subpaths(*names: str) -> bool:
        return all(exists(spark, f"{path}/{name}") for name in names)

    if entity is not None and has_subpaths(POSTS.name, COMMENTS.name):
        return f"{path}/{entity.name}"
    if has_subpaths("rows", "quarantine"):
        return f"{path}/rows"
    if has_subpaths("checkpoint/offsets"):
        return f"{path}/table"
    if has_subpaths("initial/rows") or has_subpaths("load-00000000/rows"):
        return f"{path}/{{initial,load-*}}/rows"
    return path
