"""Seeded hashes for deterministic pseudo-random values, and the partition hash that routes keys to store hosts.

Values derived from a seed and the row's contents are stable across task retries, unlike
``rand()`` after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from threadmill.functions import ColumnOrName


def seeded_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and column values."""
    return xxhash64(lit(seed).cast("bigint"), *columns)


def seeded_randint(bound: int | Column, seed: int, *columns: ColumnOrName) -> Column:
    """Return a deterministic, uniformly distributed integer in ``[0, bound)``."""
    return pmod(seeded_hash(seed, *columns), lit(bound))


def seeded_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Return a deterministic, uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(2**53)


def partition_hash(key: ColumnOrName) -> Column:
    """Hash the key's signed UTF-8 bytes to a signed 32-bit value using ``h = 31 * h + byte``, starting at 1."""

    def sign_extend(value: Column, bits: int) -> Column:
        return shiftright(shiftleft(value, 64 - bits), 64 - bits)

    def update_hash(acc: Column, hex_byte: Column) -> Column:
        return sign_extend(
            acc * 31 + sign_extend(conv(hex_byte, 16, 10).cast("bigint"), 8), 32
        )

    return aggregate(
        regexp_extract_all(F.hex(key), lit(".."), 0), lit(1).cast("bigint"), update_hash
    )
