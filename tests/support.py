"""Shared test helpers."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from threadmill import crosscheck
from threadmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def run_duckdb_query(tables_dir: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.execute(f"create view {path.stem} as select * from '{path}'")
    return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order. Column order must match, and floats are compared to nine digits."""

    def non_float_key(row: dict) -> str:
        return repr(
            [
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        assert non_float_key(actual_row) == non_float_key(expected_row)
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, query_name: str, tables_dir: str | Path) -> None:
    assert_same_rows(
        collect_dicts(df),
        run_duckdb_query(tables_dir, crosscheck.render_statement(query_name)),
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output without capturing stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes the session's JVM has read from local input files so far."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def row(**attributes) -> str:
    """Build an XML dump line with the given attributes."""
    escapes = {'"': "&quot;", "\n": "&#xA;", "\r": "&#xD;", "\t": "&#x9;"}
    return (
        "  <row"
        + "".join(
            f' {name}="{escape(str(value), escapes)}"'
            for name, value in attributes.items()
        )
        + " />"
    )


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a plain or gzip file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def read_text(folder: Path | str) -> list[str]:
    """Recursively read the lines of all part files in an output directory, in path order."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def read_partitioned_output(folder: Path | str) -> dict[str, list[str]]:
    """Return the sorted lines of each ``name=value`` partition directory, keyed by partition value."""
    return {
        path.name.partition("=")[2]: sorted(read_text(path))
        for path in Path(folder).glob("*=*")
    }


def write_parquet(path: Path, schema: str, rows: Iterable[dict]) -> str:
    """Write rows to a single Parquet file. Missing columns are written as null."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
    return str(path)


def write_site(folder: Path, **rows_by_table: list) -> str:
    """Write all site tables to a directory. Dumps may be passed as raw lines, and omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        if rows and isinstance(rows[0], str):
            rows = [
                dict(line_no=3 * i + 1, file_name=f"{i // 8}.xml", line=text)
                for i, text in enumerate(rows)
            ]
        write_parquet(folder / f"{name}.parquet", schema, rows)
    return str(folder)
