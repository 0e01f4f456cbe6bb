"""Bloom filters that are built, stored and probed as DataFrames.

The filter is blocked (Putze, Sanders and Singler, 2007): all bits of a key fall in one block, and each
block is one row. A probe is therefore a single equi-join, which is a broadcast join for most filters. A filter
too large to broadcast is probed with the distinct keys only. Blocks are large enough that the standard
false-positive rate formula still applies.

A row with an array of keys is probed without a join: a scalar subquery sends the blocks to every task as one array.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    posexplode,
)

from threadmill.functions import collection_literal, prevent_inlining, all_not_null
from threadmill.operators.aggregates import distinct_values
from threadmill.operators.joins import lookup_join
from threadmill.operators.nesting import collect_sorted_list
from threadmill.operators.skew import NO_HOT_KEYS
from threadmill.runtime.files import publishing, read_metadata_file, write_metadata_file
from threadmill.runtime.sizing import MAX_BROADCAST_BYTES, get_shuffle_partitions
from threadmill.runtime.workspace import materialize, materialize_with_metrics

DEFAULT_RATE = 0.01
MIN_CAPACITY = 100

_BLOCK_BITS = 8192
_MAX_INLINE_BLOCKS = 8
_BLOCKS_SCHEMA = "block bigint, words array<bigint>"


@dataclass(frozen=True)
class BloomShape:
    """The dimensions of a Bloom filter and the mapping from keys to bit positions."""

    bit_count: int
    hash_count: int

    @classmethod
    def for_keys(
        cls, capacity: int, rate: float, max_bits: float = math.inf
    ) -> BloomShape:
        """Return the smallest shape for ``capacity`` keys at false-positive ``rate``, capped at ``max_bits``."""
        if capacity < 1 or not 0 < rate < 1:
            raise ValueError(
                "a filter needs room for at least one key and a rate between 0 and 1"
            )
        bit_count = max(
            int(min(-capacity * math.log(rate) / math.log(2) ** 2, max_bits)), 1
        )
        return cls(
            bit_count, max(math.floor(bit_count * math.log(2) / capacity + 0.5), 1)
        )

    @property
    def block_count(self) -> int:
        return math.ceil(self.bit_count / _BLOCK_BITS)

    @property
    def words_per_block(self) -> int:
        return math.ceil(self.bit_count / self.block_count / 64)

    def block_sql(self, digest: str) -> str:
        return f"pmod({digest}, {self.block_count}L)"

    def width_sql(self, block: str) -> str:
        """Return SQL for a block's width in bits. Leading blocks get an extra bit so widths sum to ``bit_count``."""
        width, remainder = divmod(self.bit_count, self.block_count)
        return (
            f"if({block} < {remainder}, {width + 1}L, {width}L)"
            if remainder
            else f"{width}L"
        )

    def positions_sql(self, digest: str, width: str | None = None) -> list[str]:
        """Return SQL for each of a key's bit positions in its block, using a precomputed ``width`` if given."""
        width = width or self.width_sql(self.block_sql(digest))
        return [
            f"int(pmod(xxhash64({digest}, {i}), {width}))"
            for i in range(self.hash_count)
        ]

    def test_sql(self, digest: str, words: str, width: str | None = None) -> str:
        checks = (
            f"getbit({words}[shiftright({pos}, 6)], {pos} & 63) = 1"
            for pos in self.positions_sql(digest, width)
        )
        return " and ".join(checks)


def _digest_sql(key: str) -> str:
    """Return SQL that hashes the key as a string, so a filter built from a file of IDs also matches integer columns."""
    return f"xxhash64(cast(`{key}` as string))"


def _explode_key_bits(keys_df: DataFrame, key: str, shape: BloomShape) -> DataFrame:
    """Return one row per bit of each key: its ``block``, the ``word`` index in it, and the single-bit mask ``bits``."""
    digests = keys_df.selectExpr(f"{_digest_sql(key)} as digest").withColumn(
        "block", expr(shape.block_sql("digest"))
    )
    if shape.block_count > get_shuffle_partitions(keys_df.sparkSession):
        # In a large filter few of a task's bits share a word, so shuffling keys is cheaper than shuffling their bits.
        digests = digests.repartition("block")
    positions = digests.selectExpr(
        "block",
        f"explode(array({', '.join(shape.positions_sql('digest'))})) as position",
    )
    return positions.selectExpr(
        "block", "position >> 6 as word", "shiftleft(1L, position & 63) as bits"
    )


def _build_dense_blocks(bits_df: DataFrame, shape: BloomShape) -> DataFrame:
    words_df = bits_df.groupBy("block", "word").agg(bit_or("bits").alias("bits"))
    sparse_df = words_df.groupBy("block").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) as filled")
    )
    dense_sql = f"transform(sequence(0, {shape.words_per_block - 1}), word -> coalesce(filled[word], 0L)) as words"
    return sparse_df.selectExpr("block", dense_sql)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set whose membership tests can give false positives but never false negatives."""

    blocks: DataFrame
    shape: BloomShape
    key_count: int
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def train(
        cls,
        df: DataFrame,
        key: str,
        capacity: int | None = None,
        rate: float = DEFAULT_RATE,
        max_bytes: float = math.inf,
    ) -> BloomFilter:
        """Build a filter from a column's non-null values. Capacity defaults to their distinct count, at least 100.

        The size is capped at ``max_bytes``, at the cost of a higher false-positive rate.
        """
        keys_df, metrics = materialize_with_metrics(distinct_values(df, key))
        capacity = max(metrics["rows"], MIN_CAPACITY) if capacity is None else capacity
        shape = BloomShape.for_keys(capacity, rate, 8 * max_bytes)
        return cls(
            _build_dense_blocks(_explode_key_bits(keys_df, key, shape), shape),
            shape,
            metrics["rows"],
        )

    def extended(self, df: DataFrame, key: str) -> BloomFilter:
        """Return a filter of the same shape with a column's non-null values added. The original keys are not needed.

        A value that already matches is indistinguishable from an existing key and does not increase ``key_count``.
        """
        keys_df = self.mark(materialize(distinct_values(df, key)), key, "_known")
        keys_df, metrics = materialize_with_metrics(keys_df.filter("not _known"))
        existing_bits = self.blocks.select(
            "block", posexplode("words").alias("word", "bits")
        ).filter("bits <> 0")
        blocks = _build_dense_blocks(
            existing_bits.union(_explode_key_bits(keys_df, key, self.shape)), self.shape
        )
        return replace(self, blocks=blocks, key_count=self.key_count + metrics["rows"])

    def false_positive_rate(self) -> float:
        """Estimate the false-positive rate from the fraction of bits set in each block."""
        fill_sql = f"aggregate(words, 0, (total, word) -> total + bit_count(word)) / {self.shape.width_sql('block')}"
        (total,) = self.blocks.selectExpr(
            f"zeroifnull(sum(pow({fill_sql}, {self.shape.hash_count})))"
        ).first()
        return total / self.shape.block_count

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        metadata = json.loads(read_metadata_file(spark, f"{path}/_filter.json"))
        shape = BloomShape(metadata["bit_count"], metadata["hash_count"])
        return cls(
            spark.read.schema(_BLOCKS_SCHEMA).parquet(path),
            shape,
            metadata["key_count"],
        )

    def save(self, path: str) -> BloomFilter:
        """Write the filter to a new directory and return it reloaded from that path."""
        spark = self.blocks.sparkSession
        with publishing(spark, path) as staging_path:
            self.blocks.write.parquet(staging_path)
            write_metadata_file(
                spark, f"{staging_path}/_filter.json", json.dumps(self.describe())
            )
        return BloomFilter.load(spark, path)

    def describe(self) -> dict[str, int]:
        return {
            "key_count": self.key_count,
            "bit_count": self.shape.bit_count,
            "hash_count": self.shape.hash_count,
        }

    @property
    def fits_broadcast(self) -> bool:
        return self.shape.bit_count <= 8 * self.max_broadcast_bytes

    @property
    def fits_inline(self) -> bool:
        """Whether the filter is small enough (a few kilobytes) to embed in the query as a literal."""
        return self.fits_broadcast and self.shape.block_count <= _MAX_INLINE_BLOCKS

    def mark(self, df: DataFrame, key: str, output_col: str = "accepted") -> DataFrame:
        """Add a boolean column indicating whether each row's key matches the filter. Null keys never match."""
        if self.fits_broadcast:
            return self._probe(df, key, output_col)
        matched_keys = self._probe(distinct_values(df, key), key, output_col).filter(
            col(output_col)
        )
        joined = lookup_join(
            df, matched_keys, key, "left", max_broadcast_bytes=self.max_broadcast_bytes
        )
        return joined.select(*df.columns, all_not_null(output_col).alias(output_col))

    def _probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        probe_df = df.withColumn("_digest", expr(_digest_sql(key)))
        probe_df = probe_df.withColumn("_block", expr(self.shape.block_sql("_digest")))
        # Precompute the width: repeating it for every bit makes the generated method too long for the JVM to compile.
        blocks = self.blocks.toDF("_block", "_words").withColumn(
            "_width", expr(self.shape.width_sql("_block"))
        )
        joined = probe_df.join(
            broadcast(blocks) if self.fits_broadcast else blocks, "_block", "left"
        )
        bits_are_set = self.shape.test_sql("_digest", "_words", "_width")
        match_sql = f"`{key}` is not null and _words is not null and {bits_are_set}"
        return joined.select(*df.columns, expr(match_sql).alias(output_col))

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key matches the filter."""
        return self.mark(df, key, "_accepted").filter("_accepted").drop("_accepted")

    def screen_any(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Return the rows where any element of the ``keys`` array matches, with the first match as ``output_col``.

        A filter small enough to broadcast is probed within each row, with no explode or shuffle. For a larger one,
        only the exploded keys are joined to the filter, and the matches are joined back by row ID.
        """
        if not self.fits_broadcast:
            indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
            matches = self.screen(
                indexed.select("_row", posexplode(keys).alias("_place", output_col)),
                output_col,
            )
            first_matches = matches.groupBy("_row").agg(
                min_by(output_col, "_place").alias(output_col)
            )
            return lookup_join(
                indexed, first_matches, "_row", find_hot_keys=lambda: NO_HOT_KEYS
            ).drop("_row")
        check = self.shape.test_sql(
            "digest", f"bits[int({self.shape.block_sql('digest')})]"
        )
        matches = f"filter(_keys, key -> key is not null and exists(array({_digest_sql('key')}), digest -> {check}))"
        # Reference _bits only once so that Spark inlines it here. As a column it would be copied into every row.
        first_match = expr(
            f"transform(array(_bits), bits -> get({matches}, 0))[0]"
        ).alias(output_col)
        probed = df.withColumns({"_keys": keys, "_bits": self._bits()}).select(
            *df.columns, first_match
        )
        return probed.withColumn(output_col, prevent_inlining(col(output_col))).filter(
            all_not_null(output_col)
        )

    def _bits(self) -> Column:
        """Return all blocks as one array, with null for empty blocks: a literal if tiny, else a scalar subquery."""
        if self.fits_inline:
            block_words = dict(self.blocks.collect())
            return collection_literal(
                [block_words.get(block) for block in range(self.shape.block_count)],
                "array<array<bigint>>",
            )
        block_ids = self.blocks.sparkSession.range(self.shape.block_count).toDF("block")
        return (
            block_ids.join(self.blocks, "block", "left")
            .agg(collect_sorted_list("words", "block"))
            .scalar()
        )
