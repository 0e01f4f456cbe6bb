"""File and directory utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def find_first_file(
    spark: SparkSession, pattern: str, least_bytes: int = 0
) -> str | None:
    """Return the first file of at least ``least_bytes`` that Spark would read for a path or glob, or None."""
    return next(iter_visible_files(spark, pattern, least_bytes), None)


def iter_visible_files(
    spark: SparkSession, pattern: str, least_bytes: int = 0
) -> Iterator[str]:
    """Lazily list the files of at least ``least_bytes`` that Spark would read for a path or glob."""
    fs, hadoop_path = resolve_path(spark, pattern)

    def walk(status) -> Iterator[str]:
        if status.isDirectory():
            children = fs.listStatusIterator(status.getPath())
            while children.hasNext():
                if not _HIDDEN_FILE_PATTERN.fullmatch(
                    (child := children.next()).getPath().getName()
                ):
                    yield from walk(child)
        elif status.getLen() >= least_bytes:
            yield status.getPath().toString()

    return (
        file for status in fs.globStatus(hadoop_path) or () for file in walk(status)
    )


def read_head_bytes(
    spark: SparkSession, path: str, num_bytes: int, unpacked: bool = False
) -> bytes:
    """Read the first bytes of a file. If ``unpacked``, decompress by file extension as Spark's readers do."""
    fs, hadoop_path = resolve_path(spark, path)
    codecs = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
        if unpacked
        else None
    )
    with closing(
        codecs.createInputStream(fs.getConf(), hadoop_path)
        if unpacked
        else fs.open(hadoop_path)
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target exists."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as the metadata of a saved layout. Fails if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` when the block succeeds.

    The output is published atomically, so an interrupted job is safe to rerun. An existing target
    raises an error and is never overwritten. On failure, only the staging directory is deleted.
    """
    fs, target_path = resolve_path(spark, qualify_path(spark, target))
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    staging_dir = f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_path = resolve_path(spark, staging_dir)
    try:
        yield staging_dir
        rename(spark, staging_dir, target)
    except BaseException:
        fs.delete(staging_path, True)
        raise


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory under ``folder`` and delete it recursively on exit."""
    path = f"{folder}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
