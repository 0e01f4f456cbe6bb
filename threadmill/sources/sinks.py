"""Batch output writers. Every write is atomic and never overwrites an existing directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, to_json

from threadmill.functions.times import format_time
from threadmill.functions.xml import entity_to_xml
from threadmill.operators.ordering import FileLayout
from threadmill.runtime.files import make_directory, publishing, write_metadata_file
from threadmill.schemas import TIMESTAMP, Entity
from threadmill.sources.delimited import WRITE_OPTIONS
from threadmill.sources.documents import SCHEMA_FILE, is_paged
from threadmill.sources.pages import write_pages

PAIRS_METADATA_FILE = "_pairs"

# Spark data source and writer options for each flat table format.
_TABLE_WRITERS = {
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
    "json": ("json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}),
    "csv": ("csv", WRITE_OPTIONS),
    "tsv": ("csv", {**WRITE_OPTIONS, "sep": "\t"}),
}


def write_lines(
    rows: DataFrame,
    path: str,
    by: str | None = None,
    notes: Mapping[str, str] | None = None,
) -> None:
    """Write the ``line`` column as text, optionally partitioned into ``<by>=<value>`` directories.

    ``notes`` maps file names to the contents of metadata files that describe the output for downstream jobs.
    """
    partition_cols = [by] if by else []
    with publishing(rows.sparkSession, path) as staging_path:
        rows.select("line", *partition_cols).write.partitionBy(*partition_cols).text(
            staging_path
        )
        for name, content in (notes or {}).items():
            write_metadata_file(rows.sparkSession, f"{staging_path}/{name}", content)


def write_pairs(pairs_df: DataFrame, path: str) -> None:
    """Write ``user_line`` and ``comment_line`` tab-separated, with nulls as empty strings.

    The column order is recorded in a metadata file.
    """
    line = concat_ws("\t", *(coalesce(name, lit("")) for name in pairs_df.columns))
    write_lines(
        pairs_df.select(line.alias("line")),
        path,
        notes={PAIRS_METADATA_FILE: " ".join(pairs_df.columns)},
    )


def write_tsv(
    rows: DataFrame,
    path: str,
    by: str | None = None,
    separator: str = "\t",
    null: str = "",
) -> None:
    """Write all columns except ``by`` as delimited text, without a header or quoting.

    Timestamps use the dump format. Apply ``escape_field`` first to text that may contain tabs or line breaks.
    """

    def format_field(name: str, dtype: str) -> Column:
        return coalesce(
            format_time(name) if dtype == TIMESTAMP else col(name).cast("string"),
            lit(null),
        )

    fields = [format_field(name, dtype) for name, dtype in rows.dtypes if name != by]
    write_lines(rows.withColumn("line", concat_ws(separator, *fields)), path, by)


def write_dump(rows: DataFrame, entity: Entity, path: str) -> None:
    """Write typed rows as an XML dump: one ``row`` element per line, with no declaration or root element."""
    write_lines(rows.select(entity_to_xml(entity).alias("line")), path)


def write_documents(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, including null fields. Record the schema and, if paged, the page count as metadata."""
    lines_df = rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line")
    )
    write_fn = write_pages if is_paged(rows) else write_lines
    write_fn(lines_df, path, notes={SCHEMA_FILE: rows.schema.json()})


def write_ordered(layout: FileLayout, path: str) -> None:
    """Write the ``line`` column to one ``file_index=<n>`` directory per file in the layout, including empty files.

    To preserve row order, read the directories and their part files in name order.
    """
    spark = layout.rows.sparkSession
    with publishing(spark, path) as staging_path:
        layout.arranged().select("line", "file_index").write.partitionBy(
            "file_index"
        ).text(staging_path)
        for name in layout.file_names():
            make_directory(spark, f"{staging_path}/file_index={name}")


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*by).parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_table_as(rows: DataFrame, path: str, file_format: str) -> None:
    """Write a flat table as parquet, orc, json, csv or tsv, using options that round-trip its values."""
    if file_format not in _TABLE_WRITERS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(_TABLE_WRITERS)}"
        )
    spark_format, options = _TABLE_WRITERS[file_format]
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.save(staging_path, spark_format, **options)
        if spark_format == "json":
            write_metadata_file(
                rows.sparkSession, f"{staging_path}/{SCHEMA_FILE}", rows.schema.json()
            )
