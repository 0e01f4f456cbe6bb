"""Incremental upserts and appends from new dumps into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from threadmill.functions import all_not_null
from threadmill.operators.joins import lookup_join
from threadmill.operators.merging import OUTCOMES, upsert
from threadmill.operators.ranking import first_per_key, last_per_key
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import find_first_file, list_names, publishing
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import COMMENTS, USERS
from threadmill.sources.discovery import discover_source
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.lines import list_files, read_lines, read_listed_files
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import read_table_repartitioned, read_table

_EMPTY_LOAD_COUNTERS = {
    "comments_read": 0,
    "comments_malformed": 0,
    "comments_framing": 0,
    "inserted": 0,
}


def upsert_users(users: DataFrame, dump: Dump) -> DataFrame:
    """Upsert the dump's latest record per id into ``users`` and return all rows with their ``outcome``."""
    records_df = dump.records.selectExpr("line_no", *USERS.columns).filter(
        all_not_null("id")
    )
    return upsert(users, last_per_key(records_df, ["id"], "line_no"), "id")


def upsert_users_from_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the user dump into a new copy of the user table and return that copy."""
    merged_df = upsert_users(
        read_table(spark, tables, "site_users"),
        Dump.from_table(spark, tables, "user_dump"),
    )
    return write_table(merged_df, new_scratch_path(spark, "users"))


@batch_job
def upsert_users_from_dump_job(
    spark: SparkSession, users: str, dump: str, output: str
) -> Report:
    """Merge a user dump into a user table and write the result as a new version.

    The previous version is never modified, so it stays intact if the merge is interrupted.
    """
    counters = Counters()
    changes = Dump.from_files(spark, dump, USERS, counters, numbered=True)
    merged_df = upsert_users(read_entity(spark, users, USERS), changes)
    write_table(counters.watch_values(merged_df, "outcome", OUTCOMES), output)
    return counters.report()


class CommentTable:
    """An append-only table with one row per comment id and one directory per load.

    Each load commits its rows and its manifest of source files atomically, so an interrupted load can be
    retried. Files are identified by path, size and modification time. If any of these changes, the file is
    reread in full, which is safe because inserts are idempotent by id.
    """

    _ROWS = f"{COMMENTS.ddl}, source_file string"
    _FILES = "file string, version string"
    _INITIAL, _LOAD = "initial", "load-"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        return self._read("rows", self._ROWS, self._folders(self._INITIAL, self._LOAD))

    def loaded_files(self) -> DataFrame:
        """Return every ``file`` and ``version`` that has been loaded."""
        return self._read("files", self._FILES, self._folders(self._LOAD))

    def start_with(self, comments: DataFrame) -> None:
        """Initialize a new table with previously loaded comments. No-op if the table already has data."""
        if not self._folders(self._INITIAL, self._LOAD):
            initial_df = comments.distinct().withColumn(
                "source_file", lit(None).cast("string")
            )
            with publishing(
                self._spark, f"{self._path}/{self._INITIAL}"
            ) as staging_path:
                initial_df.write.parquet(f"{staging_path}/rows")

    def append_files(self, path: str) -> Report:
        """Insert the first record for each id not yet in the table. Previously loaded files are not opened."""
        files = self._unknown(list_files(self._spark, path))
        file_paths = [row.file for row in files.collect()]
        return (
            self._insert(read_listed_files(self._spark, file_paths), files)
            if file_paths
            else dict(_EMPTY_LOAD_COUNTERS)
        )

    def append_lines(self, lines: DataFrame) -> Report:
        """Like :meth:`append_files`, but for a table of lines. Files are identified by name and content checksum."""
        checksum = expr(
            "concat(count(*), ' lines with checksum ', bit_xor(xxhash64(line_no, line))) as version"
        )
        files = self._unknown(
            lines.groupBy(col("file_name").alias("file")).agg(checksum)
        )
        if files.isEmpty():
            return dict(_EMPTY_LOAD_COUNTERS)
        return self._insert(
            lookup_join(lines, files.selectExpr("file as file_name"), "file_name"),
            files,
        )

    def _unknown(self, files: DataFrame) -> DataFrame:
        return materialize(files.join(self.loaded_files(), files.columns, "anti"))

    def _insert(self, lines: DataFrame, files: DataFrame) -> Report:
        counters = Counters()
        load_number = len(self._folders(self._LOAD))
        records_df = Dump(lines, COMMENTS, counters).records.filter(all_not_null("id"))
        records_df = records_df.selectExpr(
            *COMMENTS.columns, "file_name as source_file", "line_no"
        )
        new_records_df = (
            first_per_key(records_df, ["id"], "line_no")
            .drop("line_no")
            .join(self.read().select("id"), "id", "anti")
        )
        with publishing(
            self._spark, f"{self._path}/{self._LOAD}{load_number:08d}"
        ) as staging_path:
            counters.watch_all(new_records_df, "inserted").write.parquet(
                f"{staging_path}/rows"
            )
            write_table(files, f"{staging_path}/files")
        return counters.report()

    def _folders(self, *prefixes: str) -> list[str]:
        return [
            name
            for name in list_names(self._spark, self._path)
            if name.startswith(prefixes)
        ]

    def _read(self, subdir: str, schema: str, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{name}/{subdir}" for name in folders)
        )


def append_new_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Append the dump's new comments to a new copy of the comment table and return that copy."""
    table = CommentTable(spark, new_scratch_path(spark, "comments"))
    table.start_with(read_table(spark, tables, "site_comments"))
    table.append_lines(read_table_repartitioned(spark, tables, "comment_dump"))
    return table.read()


@batch_job
def append_new_comments_job(
    spark: SparkSession, dump: str, table: str, start_with: str | None = None
) -> Report:
    """Append comments from new dump files to a table, deduplicating by id.

    ``start_with`` is the path of a Parquet table of comments used to initialize a new table.
    """
    target = CommentTable(spark, table)
    if start_with is not None:
        target.start_with(read_entity(spark, start_with, COMMENTS))
    if find_first_file(spark, dump) is None:
        return target.append_files(dump)
    if (
        source := discover_source(spark, dump, COMMENTS)
    ).is_table or source.record_pattern:
        return target.append_lines(
            read_lines(spark, dump, numbered=True, entity=COMMENTS)
        )
    return target.append_files(source.path)
