import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, crc32, lit

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, read_table_rows
from threadmill.llm import sharding
from threadmill.llm.queries import document_shards
from threadmill.llm.sharding import assign_shards, write_shards


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimize the largest shard size over all contiguous partitions using dynamic programming."""
    best = prefix_sums = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best[-1]


def assert_valid_shard_layout(rows: list, num_shards: int) -> Counter:
    """Assert that slots are contiguous, duplicate texts are adjacent in one shard, and the max shard size is minimal."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
        shard_sizes[row.shard] += row.size
    group_sizes = [
        sum(row.size for row in group)
        for _, group in groupby(rows, lambda row: row.text_crc32)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len(group_sizes) == len(shards_by_checksum) and all(
        len(shard_ids) == 1 for shard_ids in shards_by_checksum.values()
    )
    assert sorted(shard_sizes) == list(range(min(num_shards, len(group_sizes))))
    assert max(shard_sizes.values()) == optimal_max_shard_size(group_sizes, num_shards)
    return shard_sizes


def collect_shard_assignments(spark, rows, num_shards):
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    return assign_shards(corpus(spark, rows), num_shards, checksum).collect()


def test_corpus_is_sharded_optimally(spark, tables):
    rows = document_shards(spark, tables).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(tables, "documents")
    }
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    shard_sizes = assert_valid_shard_layout(rows, 16)
    assert max(shard_sizes.values()) < 1.2 * min(shard_sizes.values())


def test_multilevel_block_splitting_handles_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SPLIT_BITS", 2)
    monkeypatch.setattr(sharding, "_LISTED_GROUPS", 20)
    rng = random.Random(1)
    rows = [
        (i, "hot" if i % 3 == 0 else f"{i} " * rng.randint(1, 9)) for i in range(900)
    ]
    assert_valid_shard_layout(collect_shard_assignments(spark, rows, 7), 7)


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_assigns_slots_to_all_edge_case_rows(spark, shards):
    rows = collect_shard_assignments(spark, EDGE_CASE_ROWS, shards)
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (i, len((text or "").encode()) + 1) for i, text in EDGE_CASE_ROWS
    )
    assert_valid_shard_layout(rows, shards)


def test_written_shards_match_assignments(spark, out):
    rows = [(i, f"text {i % 40}") for i in range(100)]
    write_shards(corpus(spark, rows), 4, out)
    written = spark.read.parquet(out).select("doc_id", "shard").collect()
    assert sort_rows(written) == sort_rows(
        (row.doc_id, row.shard) for row in collect_shard_assignments(spark, rows, 4)
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_shard_assignments(spark, [], 4) == []
    with pytest.raises(ValueError):
        collect_shard_assignments(spark, [], 0)
