"""Tests for line readers, output publishing, counters and the shared workspace directory."""

import time
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id, udf

from tests.support import read_text, collect_tuples, write_text
from threadmill.operators.ordering import shuffle_into_files, sort_into_files
from threadmill.runtime.counters import Counters
from threadmill.runtime.files import exists, publishing
from threadmill.runtime.session import configured
from threadmill.runtime.workspace import (
    discarding_intermediates,
    materialize_and_clean_up,
    materialize,
    get_workspace_dir,
)
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.lines import read_lines, read_tsv
from threadmill.sources.sinks import write_lines, write_ordered, write_tsv


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    line_counts = {"a b+c.xml": 900, "b.xml.gz": 4000, "c.xml.gz": 3, "d.xml": 1}
    for name, count in line_counts.items():
        input_dir = write_text(
            tmp_path / "in" / name, (f"line {i} of {name}" for i in range(1, count + 1))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines = collect_tuples(
            read_lines(spark, input_dir, numbered=True).select(
                "line_no", "file_name", "line_in_file", "line"
            )
        )
        assert read_lines(spark, input_dir).select("line_no").distinct().count() == len(
            lines
        )
    expected = [
        (name, i, f"line {i} of {name}")
        for name, count in line_counts.items()
        for i in range(1, count + 1)
    ]
    assert lines == [(line_no, *line) for line_no, line in enumerate(expected, 1)]


def test_large_gzip_file_is_spread_across_partitions(spark, tmp_path):
    input_dir = write_text(tmp_path / "in" / "big.gz", map(str, range(50_000)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_partition_conf):
        assert (
            read_lines(spark, input_dir).select(spark_partition_id()).distinct().count()
            > 1
        )


def test_files_in_subdirectories_are_read_in_path_order(spark, tmp_path):
    for name in ("b.xml", "a/2.xml.gz", "a/x=1/3.xml", "_hidden/4.xml"):
        write_text(tmp_path / "in" / name, [name])
    lines_df = read_lines(spark, str(tmp_path / "in"), numbered=True)
    assert collect_tuples(lines_df.select("line_no", "line")) == [
        (1, "a/2.xml.gz"),
        (2, "a/x=1/3.xml"),
        (3, "b.xml"),
    ]


def test_sorted_output_has_requested_partition_count_with_small_part_files(spark, out):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, '02000', lpad(id, 5, '0')) as key"
    )
    write_ordered(
        sort_into_files(
            df.withColumn("line", col("key")), "key", "id", 5, part_bytes=4_096
        ),
        out,
    )
    partitions = [
        read_text(partition_dir)
        for partition_dir in sorted(Path(out).glob("file_index=*"))
    ]
    assert (
        len(partitions) == 5
        and all(partitions)
        and sum("02000" in lines for lines in partitions) == 1
    )
    assert sum(partitions, []) == sorted(row.key for row in df.collect())
    assert (
        max(
            len(part_file.read_text().split())
            for part_file in Path(out).rglob("part-*")
        )
        < 900
    )


def test_read_lines_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path))


def test_delimited_text_preserves_field_positions(spark, tmp_path, out):
    df = spark.createDataFrame(
        [(None, 1.5, datetime(2012, 3, 11, 2, 30))],
        "a string, b double, c timestamp_ntz",
    )
    write_tsv(df, out)
    assert read_text(out) == ["\t1.5\t2012-03-11T02:30:00.000"]
    schema = {"a": "string", "b": "double", "c": "int", "d": "string"}
    assert collect_tuples(read_tsv(spark, out, schema)) == [("", 1.5, None, None)]
    write_tsv(df.drop("c"), str(tmp_path / "other"), separator=";", null="null")
    assert read_text(tmp_path / "other") == ["null;1.5"]


def test_existing_output_is_not_overwritten(spark, out):
    write_lines(spark.sql("select 'first' as line"), out)
    with pytest.raises(FileExistsError):
        write_lines(spark.sql("select 'second' as line"), out)
    assert read_text(out) == ["first"]


def test_failed_write_leaves_no_partial_output(spark, tmp_path, out):
    with pytest.raises(KeyboardInterrupt), publishing(spark, out) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_counters_are_reported_when_plan_branch_is_empty(spark, out):
    counters = Counters()
    observed_df = counters.watch_all(spark.range(10), "seen").filter("id < 0")
    write_tsv(observed_df.groupBy("id").count().join(spark.range(5), "id"), out)
    assert counters.report() == {"seen": 10}


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    outer_df = materialize(spark.range(3))
    with discarding_intermediates(spark):
        inner_file = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in inner_file
    assert not exists(spark, inner_file)
    assert outer_df.count() == 3


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    intermediates = []
    result_df = materialize_and_clean_up(
        spark,
        lambda: intermediates.append(materialize(spark.range(3)))
        or intermediates[0].filter("id > 0"),
    )
    assert not exists(spark, intermediates[0].inputFiles()[0])
    assert collect_tuples(result_df) == [(1,), (2,)]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_upserts_ignores_replays_and_compacts(spark, out):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, value string").coalesce(1)

    table = KeyedTable(
        spark,
        out,
        "key int, value string",
        ["key"],
        base=create_df((1, "base"), (2, "base")),
        max_changes=2,
    )
    assert table.upsert(create_df((2, "first"), (3, "first")), version=0)
    assert not table.upsert(create_df((2, "replayed")), version=0)
    assert table.upsert(create_df((3, None)), version=5)
    assert collect_tuples(table.read()) == [(1, "base"), (2, "first"), (3, None)]
    assert table.superseded_folders() == []

    table.upsert(create_df((4, "third")))
    table.upsert(create_df((1, "fourth")))
    assert collect_tuples(table.read()) == [
        (1, "fourth"),
        (2, "first"),
        (3, None),
        (4, "third"),
    ]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"0000000006-snapshot", "0000000007-changes"}
    assert len(table.superseded_folders()) == 3


def test_keyed_table_expires_only_its_own_superseded_directories(spark, out):
    KeyedTable(spark, out, "id long", ["id"]).upsert(spark.range(1))
    table = KeyedTable(spark, out, "id long", ["id"], max_changes=1)
    for row_count in (2, 3, 4):
        table.upsert(spark.range(row_count))
    remaining_dirs = [path.name.lstrip("0") for path in sorted(Path(out).iterdir())]
    assert (
        remaining_dirs == ["-changes", "2-snapshot", "3-changes", "3-snapshot"]
        and table.read().count() == 4
    )


def test_task_retry_does_not_lose_or_duplicate_rows(spark, out):
    @udf("string", useArrow=False)
    def fail_on_first_attempt(row_id):
        if row_id % 100 == 99 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")
        return str(row_id)

    counters = Counters()
    shuffled_df = shuffle_into_files(
        spark.range(1_000), "id", seed=3, files=2
    ).arranged()
    write_lines(
        counters.watch_all(
            shuffled_df.select(fail_on_first_attempt("id").alias("line"))
        ),
        out,
    )
    assert read_text(out) == [str(row.id) for row in shuffled_df.collect()]
    assert counters.report() == {"written": 1_000}


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 10
    materialize(spark.range(1_000).repartition(3, "id"))
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_small_intermediate_is_written_to_few_files_without_aqe(spark):
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "600"},
    ):
        df = materialize(spark.range(5_000).selectExpr("id div 2").distinct())
    assert (
        df.count() == 2_500
        and len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )
