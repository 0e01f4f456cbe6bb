"""Read text files, or equivalent tables, as DataFrames with one row per line."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    split,
    when,
)

from threadmill.functions.text import unescape_field
from threadmill.functions.xml import entity_to_xml
from threadmill.operators.joins import lookup_join
from threadmill.runtime.session import configured
from threadmill.runtime.sizing import get_conf_bytes
from threadmill.runtime.workspace import materialize
from threadmill.schemas import Entity
from threadmill.sources.discovery import Source, discover_source, exclude_quarantined
from threadmill.sources.formats import TABLE_SIGNATURES

_GLOB_CHAR_PATTERN = re.compile(r"[][{}*?\\]")
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"
_POSITION_COLUMNS = ("file_path", "block_start", "block", "position")
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_FIXED_SPLIT_SETTINGS = {
    _MIN_PARTITIONS_KEY: "1024",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "4m",
}


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False, entity: Entity | None = None
) -> DataFrame:
    """Read a file, or all plain and gzip files under a folder, as ``line_no``, ``file_name`` and ``line``.

    By default ``line_no`` is only a unique ID. With ``numbered`` it is sequential from 1 across the files
    in name order, and ``file_path`` and ``line_in_file`` are added. This costs an extra scan, so use it
    only when input order matters. A table's existing line numbers are preserved, so they must be unique.

    Rows of any other table are serialized as dump lines. If ``entity`` is given, the table must match that
    entity, and its typed columns are included in the result.
    """
    source = discover_source(spark, path, entity)
    if not source.is_table:
        return _scan_to_lines(
            extract_text_lines(
                source, spark.read.options(**source.options).text(source.path)
            ),
            numbered,
        )
    lines = table_to_lines(
        source,
        materialize(source.table) if source.is_keyed else source.complete_table,
        entity,
    )
    return lines if "line_no" in lines.columns else _scan_to_lines(lines, numbered)


def reject_columnar_files(text_df: DataFrame) -> DataFrame:
    """Make a batch or streaming text scan fail on a columnar file, which would otherwise be read as garbled lines."""
    line, is_text = col("value"), lit(True)
    for name, (magic, suffix_pattern) in TABLE_SIGNATURES.items():
        article = "an" if name[0] in "AEIOU" else "a"
        error = raise_error(
            concat(
                "_metadata.file_path",
                lit(f" is {article} {name} file among text files"),
            )
        )
        is_text = when(
            line.startswith(magic) & line.rlike(rf"\A{magic}{suffix_pattern}"), error
        ).otherwise(is_text)
    return text_df.filter(is_text)


def extract_text_lines(source: Source, text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan, extracting records if the source has a record pattern."""
    if source.record_pattern is None:
        return reject_columnar_files(text_df)
    return (
        reject_columnar_files(text_df)
        .withColumn("value", regexp_extract("value", source.record_pattern, 1))
        .filter("value <> ''")
    )


def table_to_lines(source: Source, df: DataFrame, entity: Entity | None) -> DataFrame:
    """Convert a batch or streaming table scan to lines, or to a text scan's ``value`` if it has no line numbers."""
    if source.has_lines:
        file_name = "file_name" if "file_name" in df.columns else _FILE_NAME_EXPR
        return df.selectExpr("bigint(line_no) as line_no", file_name, "line")
    if entity is None:
        df = exclude_quarantined(df)
        return df.select(entity_to_xml(Entity("rows", dict(df.dtypes))).alias("value"))
    df = source.as_entity(df, entity).withColumn("value", entity_to_xml(entity))
    if "line_no" in df.columns:
        return df.selectExpr(
            "line_no", _FILE_NAME_EXPR, "value as line", *entity.columns
        )
    return df


def read_listed_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Read numbered lines from exactly these files, escaping any glob characters in their paths."""
    return _scan_to_lines(
        reject_columnar_files(
            spark.read.text(
                [_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", file) for file in files]
            )
        ),
        numbered=True,
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each input ``file`` under a path, with a ``version`` based on its size and mtime. No file is opened."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.selectExpr(
        "path as file",
        "concat(length, ' bytes at ', unix_millis(modificationTime)) as version",
    )


def stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which all scans of a file use the same splits, even if executors are added or removed.

    Line numbering requires this, and fails rather than produce wrong numbers. Every batch job runs in this context.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return configured(spark, {_MIN_PARTITIONS_KEY: str(min_partitions)})


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which the same files get the same unnumbered ``line_no`` on any cluster, in one scan."""
    return configured(spark, _FIXED_SPLIT_SETTINGS)


def _scan_to_lines(text_df: DataFrame, numbered: bool) -> DataFrame:
    has_gzip = any(name.endswith(".gz") for name in text_df.inputFiles())
    lines = _repartition_large_gzip(text_df) if has_gzip else _with_positions(text_df)
    return (
        number_lines(lines)
        if numbered
        else lines.selectExpr(
            "position as line_no", *lines.drop(*_POSITION_COLUMNS).columns
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and block to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        _FILE_NAME_EXPR,
        "_metadata.file_path",
        "_metadata.file_block_start as block_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) as block",
        "value as line",
        *text_df.drop("value").columns,
    )


def _with_positions(text_df: DataFrame, first: int = 0) -> DataFrame:
    return with_file_metadata(text_df).withColumn(
        "position", monotonically_increasing_id() + first
    )


def _repartition_large_gzip(text_df: DataFrame) -> DataFrame:
    """Rebalance the lines of large gzip files across tasks. Gzip is not splittable, so one task reads each file."""
    max_partition_bytes = get_conf_bytes(
        text_df.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > max_partition_bytes
    )
    rebalanced = _with_positions(text_df.filter(is_large_gzip), first=2**62).hint(
        "rebalance"
    )
    return _with_positions(text_df.filter(~is_large_gzip)).union(rebalanced)


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign sequential line numbers from file metadata and scan ``position``, without sorting the lines.

    The running total covers only one count per block; each line's number is its position plus its block's offset.
    """
    blocks = lines.groupBy("file_path", "block_start", "block").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )

    def block_offset(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size") - col("first") + 1

    offsets = blocks.select(
        "block",
        block_offset(Window.orderBy("file_path", "block_start")).alias("overall"),
        block_offset(Window.partitionBy("file_path").orderBy("block_start")).alias(
            "in_file"
        ),
    )
    return lookup_join(lines, offsets, "block", "left").selectExpr(
        "position + coalesce(overall, raise_error('the input changed while it was read')) as line_no",
        *lines.drop(*_POSITION_COLUMNS).columns,
        "file_path",
        "position + in_file as line_in_file",
    )


def read_words(spark: SparkSession, path: str, column: str = "word") -> DataFrame:
    """Read a word list verbatim from a text file with one word per line, or from a table column."""
    if (source := discover_source(spark, path)).is_table:
        return source.columns(column)
    return read_lines(spark, path).select(col("line").alias(column))


def read_tsv(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Read tab-separated fields by position, or table columns by name. Missing or uncastable fields become null."""
    if not (source := discover_source(spark, path)).has_lines:
        return source.columns(*fields).select(
            *(col(name).try_cast(dtype) for name, dtype in fields.items())
        )
    cast_exprs = (
        f"try_cast(get(fields, {i}) as {dtype}) as `{name}`"
        for i, (name, dtype) in enumerate(fields.items())
    )
    return (
        read_lines(spark, path)
        .select(split("line", "\t").alias("fields"))
        .selectExpr(*cast_exprs)
    )


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Split each line on its first tab into ``key_text`` and ``line``, or read these columns from a table."""
    if (source := discover_source(spark, path)).is_table and (
        not source.has_lines or "key_text" in source.table.columns
    ):
        return source.columns("key_text", "line")
    fields = split("line", "\t", 2)
    return read_lines(spark, path).select(
        unescape_field(fields[0]).alias("key_text"),
        coalesce(get(fields, 1), lit("")).alias("line"),
    )
