"""Helpers for reading corpus tables and filtering documents by key without shuffling their text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from threadmill.operators.bloom import BloomFilter
from threadmill.operators.skew import salted_join
from threadmill.runtime.sizing import MAX_BROADCAST_BYTES
from threadmill.runtime.workspace import materialize, materialize_with_metrics
from threadmill.sources.tables import table_path

# A hash table of a million keys, each one or two integers, takes less than 128 MiB.
MAX_BROADCAST_KEYS = 1_000_000

_PREFILTER_FP_RATE = 0.002


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``labels`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that all operators use, plus any extra expressions."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


class KeySet:
    """A set of distinct keys over one or more integer columns, used to filter other DataFrames.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast directly, which avoids shuffling wide rows. For larger sets, a
    size-bounded Bloom filter is broadcast instead, and only the rows that pass it are shuffled.
    """

    def __init__(self, keys: DataFrame, max_broadcast_keys: int | None = None) -> None:
        self._keys, metrics = materialize_with_metrics(keys.distinct())
        self._screen, self._is_overfull = None, False
        if metrics["rows"] > (
            MAX_BROADCAST_KEYS if max_broadcast_keys is None else max_broadcast_keys
        ):
            digests = self._keys.select(_digest(map(col, keys.columns)).alias("digest"))
            bloom = BloomFilter.train(
                digests,
                "digest",
                rate=_PREFILTER_FP_RATE,
                max_bytes=MAX_BROADCAST_BYTES,
            )
            self._screen = replace(bloom, blocks=materialize(bloom.blocks))
            self._is_overfull = bloom.shape.bit_count == 8 * MAX_BROADCAST_BYTES

    def mark_suspects(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Flag rows whose key columns may match a key. Every match without nulls is flagged, plus any false positives."""
        key_cols = self._keys.columns
        if self._screen is None:
            flagged_keys = broadcast(self._keys.withColumn(flag_col, lit(True)))
            return df.join(flagged_keys, key_cols, "left").fillna(False, flag_col)
        return self._screen.mark(
            df.withColumn("_key", _digest(map(col, key_cols))), "_key", flag_col
        ).drop("_key")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to rows matching a single-column key, allowing a few false positives.

        Rows are shuffled only if the Bloom filter has reached its size limit.
        """
        candidates = (
            self.mark_suspects(df, "_suspect").filter("_suspect").drop("_suspect")
        )
        return (
            salted_join(candidates, self._keys, *self._keys.columns, "semi")
            if self._is_overfull
            else candidates
        )

    def match(self, df: DataFrame, on: Mapping[str, Column], how: str) -> DataFrame:
        """Run a null-safe ``semi`` or ``anti`` join against the keys. ``df`` may have any column names.

        ``on`` maps each key column to an expression over ``df``.
        """
        keys, key_cols = self._keys, self._keys.columns
        if self._screen is None:
            return df.join(
                broadcast(keys),
                [on[name].eqNullSafe(keys[name]) for name in key_cols],
                how,
            )
        wrapped = df.select(
            struct("*").alias("_row"), *(on[name].alias(name) for name in key_cols)
        )
        flagged = self.mark_suspects(wrapped, "_suspect")
        joined = flagged.filter("_suspect").join(
            keys, [flagged[name].eqNullSafe(keys[name]) for name in key_cols], how
        )
        return (
            joined if how == "semi" else joined.union(flagged.filter("not _suspect"))
        ).select("_row.*")


def join_on_key_set(
    df: DataFrame, keys: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` against a single-use :class:`KeySet` built from the columns named in ``on``."""
    return KeySet(keys.select(*on)).match(df, on, how)


def filter_duplicate_key_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate integer ``key``, plus a few false positives. Counting shuffles only the keys."""
    return KeySet(df.groupBy(key).count().filter("count > 1").select(key)).narrow(df)


def _digest(columns: Iterable[Column]) -> Column:
    return xxhash64(*(column.cast("long") for column in columns))
