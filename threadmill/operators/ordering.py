"""Distribute rows across a fixed number of files, in sorted or random order.

Each file consists of consecutive partitions of about ``part_bytes`` (by default, the target task size).
Each partition is sorted and written by its own task, so a low file count does not limit parallelism.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from threadmill.functions import ColumnOrName, collection_literal
from threadmill.functions.hashing import seeded_randint, seeded_hash
from threadmill.runtime.sizing import (
    input_bytes,
    sample_for_skew,
    get_target_task_bytes,
)
from threadmill.runtime.workspace import materialize

# Spark numbers its output files with five digits, and lexicographic order must match numeric order.
_MAX_FILES = 50_000
_SAMPLE_KEYS_PER_PART = 1_000
_MAX_SAMPLE_KEYS = 1_000_000
_RANDOM_KEY_BITS = 44

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class FileLayout:
    """Rows with their target partition (``_part``), the sort order within it, and a partition-to-file mapping."""

    rows: DataFrame
    order: Sequence[ColumnOrName]
    file_of_part: list[int]
    files: int

    def file_names(self) -> list[str]:
        """Return the file indices, zero-padded so that they sort correctly as strings."""
        return [f"{file_index:05d}" for file_index in range(self.files)]

    def arranged(self) -> DataFrame:
        """Repartition by ``_part``, sort within partitions, and add each row's file name as ``file_index``."""
        names = self.file_names()
        file_name = collection_literal(
            [names[i] for i in self.file_of_part], "array<string>"
        )[col("_part")]
        partitioned_df = self.rows.repartitionById(
            len(self.file_of_part), "_part"
        ).withColumn("file_index", file_name)
        return partitioned_df.sortWithinPartitions("file_index", *self.order)

    def numbered(self) -> DataFrame:
        """Add ``file_index`` and a 1-based ``row_in_file``, using only per-partition row counts for the offsets."""
        layout, part_sizes = self, {}
        if len(set(self.file_of_part)) < len(self.file_of_part):
            layout = replace(self, rows=materialize(self.rows))
            part_sizes = dict(layout.rows.groupBy("_part").count().collect())
        rows_per_file, offsets = Counter(), []
        for part, file_index in enumerate(self.file_of_part):
            offsets.append({"file": file_index, "row": rows_per_file[file_index] + 1})
            rows_per_file[file_index] += part_sizes.get(part, 0)
        offset = collection_literal(offsets, "array<struct<file int, row bigint>>")[
            col("_part")
        ]
        row_number = offset["row"] + monotonically_increasing_id().bitwiseAND(
            _ROW_INDEX_MASK
        )
        return (
            layout.arranged()
            .withColumns({"file_index": offset["file"], "row_in_file": row_number})
            .drop("_part")
        )


def sort_into_files(
    df: DataFrame,
    key: str,
    id_col: str,
    files: int,
    part_bytes: int | None = None,
    sample: DataFrame | None = None,
) -> FileLayout:
    """Range-partition by a non-null string key so that the files, read in sequence, are globally sorted.

    Equal keys go to the same file but may span partitions. ``repartitionByRange`` would assign a hot key to
    a single task, on top of a range that is already nearly full. Boundaries are computed from a bounded
    number of sampled keys; callers can pass their own ``sample`` if they have a cheaper one.
    """
    num_parts = _parts_per_file(df, files, part_bytes) * files
    salted_key = struct(
        col(key).alias("key"),
        seeded_randint(2**_RANDOM_KEY_BITS, 0, id_col).alias("lot"),
    )
    candidates_df = (sample or sample_for_skew(df) or df).select(
        salted_key, seeded_hash(1, id_col).alias("_draw")
    )
    sample_size = min(num_parts * _SAMPLE_KEYS_PER_PART, _MAX_SAMPLE_KEYS)
    sampled = sorted(
        tuple(row[0])
        for row in candidates_df.orderBy("_draw").limit(sample_size).collect()
    )

    file_bounds = [
        (first_key, 0)
        for first_key in compute_balanced_boundaries(
            (value for value, _ in sampled), files
        )
    ]
    quantiles = (
        [sampled[len(sampled) * i // num_parts] for i in range(1, num_parts)]
        if sampled and num_parts > files
        else []
    )
    bounds = sorted({*file_bounds, *quantiles})
    bounds_array = collection_literal(
        [{"key": value, "lot": salt} for value, salt in bounds],
        "array<struct<key string, lot bigint>>",
    )
    assigned_df = df.withColumn(
        "_part", search_sorted(bounds_array, len(bounds), salted_key)
    )
    return FileLayout(
        assigned_df,
        [key],
        [0, *(bisect_right(file_bounds, bound) for bound in bounds)],
        files,
    )


def shuffle_into_files(
    df: DataFrame, id_col: str, seed: int, files: int, part_bytes: int | None = None
) -> FileLayout:
    """Distribute rows randomly across files. Anyone with the seed can reverse the shuffle, so keep it private."""
    parts_per_file = _parts_per_file(df, files, part_bytes)
    random_key = seeded_randint(2**_RANDOM_KEY_BITS, seed, id_col)
    assigned_df = df.withColumn(
        "_part",
        shiftright(random_key * (files * parts_per_file), _RANDOM_KEY_BITS).cast("int"),
    )
    return FileLayout(
        assigned_df,
        [random_key, id_col],
        [part // parts_per_file for part in range(files * parts_per_file)],
        files,
    )


def compute_balanced_boundaries(keys: Iterable[str], files: int) -> list[str]:
    """Return the first key of every file after the first, chosen to minimize the size of the largest file.

    Files are left empty only if there are too few distinct keys.
    """
    key_counts = sorted(Counter(keys).items())

    def compute_bounds(capacity: int) -> list[str]:
        bounds, current_size = [], 0
        for key, count in key_counts:
            if current_size and current_size + count > capacity:
                bounds.append(key)
                current_size = 0
            current_size += count
        return bounds

    capacities = range(sum(count for _, count in key_counts) + 1)
    bounds = compute_bounds(
        bisect_left(
            capacities, True, key=lambda capacity: len(compute_bounds(capacity)) < files
        )
    )
    unused_keys = sorted({key for key, _ in key_counts[1:]} - set(bounds))
    num_extra = min(files - 1 - len(bounds), len(unused_keys))
    return sorted(
        [
            *bounds,
            *(
                unused_keys[len(unused_keys) * (2 * i + 1) // (2 * num_extra)]
                for i in range(num_extra)
            ),
        ]
    )


def _parts_per_file(df: DataFrame, files: int, part_bytes: int | None) -> int:
    if not 1 <= files <= _MAX_FILES:
        raise ValueError(f"there must be 1 to {_MAX_FILES} files")
    num_parts = max(input_bytes(df), 1) / (
        part_bytes or get_target_task_bytes(df.sparkSession)
    )
    return min(math.ceil(num_parts / files), _MAX_FILES // files)


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = collection_literal(
        [2**bit for bit in reversed(range(length.bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
