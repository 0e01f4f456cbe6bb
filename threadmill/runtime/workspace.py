"""Intermediate data, stored in the cluster's shared checkpoint directory so that it survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from threadmill.runtime.files import qualify_path, resolve_path
from threadmill.runtime.session import configured, is_local_mode
from threadmill.runtime.sizing import compact_small_output

_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset, and then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="threadmill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_workspace_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in the workspace directory and read it back, truncating its lineage.

    Unlike a checkpoint, a table gives downstream steps accurate size statistics and supports column pruning.
    """
    return _write_and_reload(rows, new_intermediate_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then immediately delete the intermediate tables it created."""
    path = new_intermediate_path(spark)
    with discarding_intermediates(spark):
        return _write_and_reload(compute(), path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a block. Tables derived from it in the block are kept."""
    path = new_scratch_path(rows.sparkSession, "intermediate")
    try:
        yield _write_and_reload(rows, path)
    finally:
        fs, hadoop_path = resolve_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique workspace path, registered for cleanup by any enclosing :func:`discarding_intermediates`."""
    path = new_scratch_path(spark, "intermediate")
    for scope_paths in _open_scopes.get():
        scope_paths.append(path)
    return path


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    # The table makes upstream shuffle files obsolete. Without cleanup they would fill the disks until the next GC.
    with configured(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        compact_small_output(rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created within the block."""
    scope_paths: list[str] = []
    token = _open_scopes.set((*_open_scopes.get(), scope_paths))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for path in scope_paths:
            fs, hadoop_path = resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame, collecting its row count (``rows``) and the given aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
