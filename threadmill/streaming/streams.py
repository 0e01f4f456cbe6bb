"""Sources, sinks and settings shared by all streaming jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import (
    exists,
    find_first_file,
    is_file,
    publishing,
    read_metadata_file,
    write_metadata_file,
)
from threadmill.runtime.session import configured, is_local_mode
from threadmill.runtime.workspace import cached, discarding_intermediates
from threadmill.schemas import LINES_SCHEMA, Entity
from threadmill.sources.discovery import Source, discover_source
from threadmill.sources.dumps import Dump
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.lines import (
    with_file_metadata,
    table_to_lines,
    extract_text_lines,
)
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import create_small_dataframe

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000

_POLL_SECONDS = 5

# A query copies the session config on start, so only one query at a time may temporarily override it.
_QUERY_START_LOCK = threading.Lock()
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _load_stream(reader: DataStreamReader, source: Source) -> DataFrame:
    path = source.path
    if source.is_keyed:
        raise ValueError(
            f"the rows of {path} are replaced rather than appended, so no stream can follow them"
        )
    if is_file(source.spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, slash, file_name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{file_name}}}"
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
    return reader.options(
        **source.options, maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    ).load(path)


def _read_source_stream(
    spark: SparkSession, path: str, entity: Entity | None, expected_schema: str | None
) -> DataFrame:
    """Open ``path`` as a stream. An empty directory is read as a table with ``expected_schema``, or as text if None."""
    if find_first_file(spark, path) is None:
        source = Source(
            spark, path, is_table=expected_schema is not None, schema=expected_schema
        )
    else:
        source = discover_source(spark, path, entity)
    if not source.is_table:
        return with_file_metadata(
            extract_text_lines(
                source, _load_stream(spark.readStream.format("text"), source)
            )
        )
    reader = spark.readStream.format(source.table_format).schema(source.table.schema)
    lines_df = table_to_lines(source, _load_stream(reader, source), entity)
    return lines_df if "line_no" in lines_df.columns else with_file_metadata(lines_df)


def read_line_stream(
    spark: SparkSession, path: str, entity: Entity | None = None
) -> DataFrame:
    """Stream lines from a directory recursively, yielding the same lines as ``read_lines`` for the entity."""
    return _read_source_stream(
        spark,
        path,
        entity,
        LINES_SCHEMA if path.rstrip("/").endswith(".parquet") else None,
    )


def read_entity_stream(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Stream users, posts or comments from the table files or dump files under a directory, recursively."""
    return Dump(
        _read_source_stream(spark, path, entity, entity.ddl), entity
    ).records.select(*entity.columns)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null key, no matter how late its duplicates arrive.

    Spark shuffles all rows for a key to the single task that holds its state. To keep a heavily duplicated
    key from overloading that task, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def observe_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each condition as observed metrics, for the job report and batch progress events."""
    return df.observe(
        "counts",
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings the session leaves unset. Local mode needs only one state store per core."""
    defaults = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_SETTINGS)
    )
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        conf_key: value
        for conf_key, value in defaults.items()
        if spark.conf.get(conf_key, None) is None
    }


def get_state_partitions(spark: SparkSession, output: str) -> int:
    """Return the number of state partitions for the stream writing to ``output``, which is fixed on its first run."""
    if not exists(spark, f"{output}/layout"):
        conf_key = "spark.sql.shuffle.partitions"
        with publishing(spark, f"{output}/layout") as staging_path:
            write_metadata_file(
                spark,
                f"{staging_path}/partitions",
                _get_state_defaults(spark).get(conf_key) or spark.conf.get(conf_key),
            )
    return int(read_metadata_file(spark, f"{output}/layout/partitions"))


def run(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> Report:
    """Process all available data and stop, or keep running if given a trigger interval such as ``1 minute``."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _QUERY_START_LOCK, configured(spark, _get_state_defaults(spark)):
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    totals = Counter(batches=0)
    last_batch_id = -1
    finished = False
    try:
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.numInputRows:
                    last_batch_id = progress.batchId
                    totals.update(
                        *(
                            counts.asDict()
                            for counts in progress.observedMetrics.values()
                        ),
                        batches=1,
                    )
    finally:
        query.stop()
    return dict(totals)


def append_stream(
    df: DataFrame, output: str, every: str | None, by: Sequence[str] = ()
) -> Report:
    """Append to the table in ``output``. Spark's file sink commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/table")
    return run(
        df.sparkSession, writer.partitionBy(*by) if by else writer, output, every
    )


def append_transformed(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    every: str | None,
) -> Report:
    """Apply ``transform`` to each micro-batch and append the result as its own partition, exactly once."""
    return append_batches(df, lambda batch_df, _: transform(batch_df), output, every)


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    output: str,
    every: str | None,
) -> Report:
    """Like :func:`append_transformed`, but ``transform`` also receives the batch ID, which is stable across replays."""
    totals: Counter[str] = Counter()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{output}/table/batch={batch_id}"
        counters = Counters()
        with cached(batch_df) as cached_df, discarding_intermediates(
            batch_df.sparkSession
        ):
            _commit_state(cached_df)
            if not exists(batch_df.sparkSession, batch_path):
                write_table(
                    counters.watch_all(transform(cached_df, batch_id)), batch_path
                )
                totals.update(counters.report())

    return run(
        df.sparkSession, df.writeStream.foreachBatch(write_batch), output, every
    ) | dict(totals)


def read_appended(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the committed rows of a stream's append-only table. The result is empty before the first batch."""
    if not exists(spark, f"{output}/table"):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{output}/table").drop("batch")


def upsert_stream(
    df: DataFrame, table: KeyedTable, output: str, every: str | None
) -> Report:
    """Upsert the aggregate rows updated by each micro-batch. Replayed batches are detected by batch ID."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, batch_id):
            _commit_state(updates_df)

    return run(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        every,
    )


def _commit_state(batch_df: DataFrame) -> None:
    """Evaluate the whole batch, which Spark requires in order to commit its state even if the rows are unused."""
    batch_df.write.format("noop").mode("append").save()
