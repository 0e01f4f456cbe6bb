"""Partition documents into size-balanced shards, keeping identical texts in the same shard.

Identical texts form an atomic group, groups are ordered by text hash, and a shard is a contiguous range of
groups. Binary search finds the minimum capacity at which a greedy pass fits all groups into the requested shards.

The search runs on totals aggregated over blocks of the hash range rather than on individual groups. It treats
multi-group blocks as divisible, which gives a lower bound. Blocks that straddle a greedy shard boundary are then
split by Spark until none remain. At that point the bound is attained, so it is the exact optimum. Each
refinement round adds at most 2,048 totals per shard, regardless of the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from threadmill.functions import collection_literal
from threadmill.llm.corpus import select_id_and_text
from threadmill.operators.numbering import number_rows
from threadmill.operators.ordering import search_sorted
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import materialize

# A block with at most this many groups is split into single groups; a larger one into 2 ** _SPLIT_BITS sub-blocks.
_LISTED_GROUPS = 2048
_SPLIT_BITS = 8


class KeyBlock(NamedTuple):
    """Totals for the groups whose keys share a prefix, differing only in the lowest ``bits`` bits."""

    first_key: int
    bits: int
    size: int
    groups: int


def assign_shards(docs: DataFrame, num_shards: int, *carried: Column) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``carried`` passthrough columns, ``shard`` and ``slot`` for each input row.

    A document's size is its UTF-8 byte length plus one, and its slot is its zero-based row number within the shard.
    The assignment minimizes the largest shard size over all contiguous partitions. A null text has size 1 and is
    treated as empty. Identical texts, including duplicate rows, get consecutive slots ordered by id, nulls first.
    Shards are empty only if there are too few groups.
    """
    rows = materialize(
        docs.select(
            col("doc_id").cast("long"),
            _size().alias("size"),
            *carried,
            _key().alias("_key"),
        )
    )
    sharded_df = rows.withColumn(
        "shard", _shard_id_column(compute_shard_boundaries(rows, num_shards))
    )
    return number_rows(sharded_df, ["shard"], ["_key", "doc_id"], "slot").drop(
        "_key", "group_rows"
    )


def write_shards(docs: DataFrame, num_shards: int, output: str) -> None:
    """Write ``doc_id`` and ``text`` partitioned by shard. Reading a shard's files in name order gives slot order."""
    rows = select_id_and_text(docs, _key().alias("_key"), _size().alias("size"))
    sharded_df = rows.withColumn(
        "shard", _shard_id_column(compute_shard_boundaries(rows, num_shards))
    )
    sorted_df = sharded_df.repartitionByRange("_key", "doc_id").sortWithinPartitions(
        "shard", "_key", "doc_id"
    )
    with publishing(docs.sparkSession, output) as staging_path:
        sorted_df.select("doc_id", "text", "shard").write.partitionBy("shard").parquet(
            staging_path
        )


def compute_shard_boundaries(rows: DataFrame, num_shards: int) -> list[int]:
    """Return the lowest ``_key`` of each shard after the first. ``rows`` must have ``_key`` and ``size`` columns."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups_df = materialize(rows.groupBy("_key").agg(F.sum("size").alias("size")))
    blocks = _compute_block_sizes(groups_df, lit(64 - _SPLIT_BITS))
    while blocks:
        block_offsets = [0, *accumulate(block.size for block in blocks)]
        capacity = _find_min_capacity(blocks, block_offsets, num_shards)
        blocks_to_split = {
            _find_block_containing(blocks, block_offsets, boundary)
            for boundary in _greedy_boundaries(
                blocks, block_offsets, num_shards, capacity
            )
        }
        if len(blocks) < num_shards:
            blocks_to_split.update(block for block in blocks if block.groups > 1)
        if not (blocks_to_split := blocks_to_split - {None}):
            return [
                blocks[index].first_key
                for index in _balanced_boundaries(block_offsets, num_shards, capacity)
            ]
        blocks = sorted(
            [*set(blocks) - blocks_to_split, *_open(groups_df, blocks_to_split)]
        )
    return []


def _size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _key() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _compute_block_sizes(groups_df: DataFrame, bits: Column) -> list[KeyBlock]:
    """Aggregate group sizes and counts by block, skipping groups for which ``bits`` is null."""
    totals_df = (
        groups_df.withColumn("bits", bits)
        .filter("bits is not null")
        .groupBy("bits", expr("shiftright(_key, bits)"))
        .agg(
            F.min("_key").alias("first_key"),
            F.sum("size").alias("size"),
            count("*").alias("groups"),
        )
    )
    return sorted(
        KeyBlock(*row) for row in totals_df.select(*KeyBlock._fields).collect()
    )


def _open(groups_df: DataFrame, blocks: set[KeyBlock]) -> list[KeyBlock]:
    prefixes_by_bits = defaultdict(list)
    for block in blocks:
        child_bits = 0 if block.groups <= _LISTED_GROUPS else block.bits - _SPLIT_BITS
        prefixes_by_bits[block.bits, child_bits].append(block.first_key >> block.bits)
    child_bits_exprs = [
        when(shiftright("_key", bits).isin(prefixes), child_bits)
        for (bits, child_bits), prefixes in prefixes_by_bits.items()
    ]
    return _compute_block_sizes(groups_df, coalesce(*child_bits_exprs))


def _find_block_containing(
    blocks: Sequence[KeyBlock], block_offsets: Sequence[int], offset: int
) -> KeyBlock | None:
    """Return the block that strictly contains a byte offset, or None if the offset is on a block boundary."""
    index = bisect_right(block_offsets, offset) - 1
    return blocks[index] if block_offsets[index] < offset else None


def _greedy_boundaries(
    blocks: Sequence[KeyBlock],
    block_offsets: Sequence[int],
    num_shards: int,
    capacity: int,
) -> list[int]:
    """Fill shards greedily and return their end byte offsets. Only single-group blocks are indivisible."""
    boundaries, end = [], 0
    for _ in range(num_shards):
        end = min(end + capacity, block_offsets[-1])
        if (
            block := _find_block_containing(blocks, block_offsets, end)
        ) and block.groups == 1:
            end = block_offsets[bisect_right(block_offsets, end) - 1]
        boundaries.append(end)
    return boundaries


def _find_min_capacity(
    blocks: Sequence[KeyBlock], block_offsets: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _greedy_boundaries(blocks, block_offsets, num_shards, capacity)[-1]
            == block_offsets[-1]
        )

    return bisect_left(range(block_offsets[-1] + 1), True, key=is_feasible)


def _balanced_boundaries(
    block_offsets: Sequence[int], num_shards: int, capacity: int
) -> list[int]:
    """Return the starting block index of each shard after the first.

    Shards stay within ``capacity``, and spare capacity is spread across them rather than left to the last ones.
    """
    num_blocks = len(block_offsets) - 1
    num_shards = min(num_shards, num_blocks)
    earliest_starts = [num_blocks]
    for _ in range(num_shards - 1):
        earliest_starts.append(
            bisect_left(block_offsets, block_offsets[earliest_starts[-1]] - capacity)
        )
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start_offset = block_offsets[boundaries[-1]]
        target_offset = start_offset + (block_offsets[-1] - start_offset) // (
            remaining_shards + 1
        )
        latest_start = min(
            bisect_right(block_offsets, start_offset + capacity) - 1,
            num_blocks - remaining_shards,
        )
        candidates = range(
            max(earliest_starts[remaining_shards], boundaries[-1] + 1), latest_start + 1
        )
        boundaries.append(
            min(
                (abs(block_offsets[index] - target_offset), index)
                for index in candidates
            )[1]
        )
    return boundaries[1:]


def _shard_id_column(starts: list[int]) -> Column:
    return search_sorted(
        collection_literal(starts, "array<bigint>"), len(starts), col("_key")
    )
