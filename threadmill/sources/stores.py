"""Key-value stores that shard named hashes across several hosts.

A store is read and written as rows of ``host, hash_name, entry_key, entry_value``. Rows are routed to
hosts by Spark expressions, so routing is the same for every store implementation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from threadmill.functions.hashing import partition_hash
from threadmill.schemas import STORE_ENTRIES_SCHEMA
from threadmill.sources.keyed_table import KeyedTable

ENTRY_KEY = ("host", "hash_name", "entry_key")


class Location(NamedTuple):
    host: str
    hash_name: str


class Store(Protocol):
    def read(self, locations: Sequence[Location]) -> DataFrame:
        """Return the entries at the given locations, without contacting any other host."""

    def write(self, entries_df: DataFrame) -> None:
        """Idempotently upsert entries, which must be unique by host, hash and key. A null value deletes the entry."""


class TableStore:
    """A Parquet-backed store, partitioned by host and hash so that reads scan only the requested partitions.

    It replaces live hosts in dry runs and tests, and holds exports too large to fit in their memory.
    ``entries_df`` provides the initial contents.
    """

    def __init__(
        self, spark: SparkSession, path: str, entries_df: DataFrame | None = None
    ) -> None:
        self._table = KeyedTable(
            spark,
            path,
            STORE_ENTRIES_SCHEMA,
            ENTRY_KEY,
            partition_by=Location._fields,
            base=entries_df,
        )

    def read(self, locations: Sequence[Location]) -> DataFrame:
        hosts_by_hash: dict[str, list[str]] = {}
        for host, hash_name in locations:
            hosts_by_hash.setdefault(hash_name, []).append(host)
        predicates = (
            (col("hash_name") == name) & col("host").isin(hosts)
            for name, hosts in hosts_by_hash.items()
        )
        entries_df = self._table.read().filter(reduce(or_, predicates, lit(False)))
        return entries_df.filter("entry_value is not null").select(
            *ENTRY_KEY, "entry_value"
        )

    def write(self, entries_df: DataFrame) -> None:
        self._table.upsert(entries_df)


def parse_hosts(hosts: str | Iterable[str]) -> list[str]:
    """Parse hosts from an iterable or a comma-separated string, preserving their order."""
    host_names = [
        host.strip()
        for host in (hosts.split(",") if isinstance(hosts, str) else hosts or ())
    ]
    if not host_names or not all(host_names):
        raise ValueError("name at least one host, and leave none empty")
    return host_names


def get_hash_locations(hosts: str | Iterable[str], hash_name: str) -> list[Location]:
    """Return the location of each shard of a hash, in host order."""
    if not hash_name:
        raise ValueError("name the hash")
    return [Location(host, hash_name) for host in parse_hosts(hosts)]


def route_entries(
    pairs_df: DataFrame, hosts: str | Iterable[str], hash_name: str
) -> DataFrame:
    """Assign each ``entry_key``/``entry_value`` pair to a host, using the same key hashing as the store's clients."""
    host_names = [location.host for location in get_hash_locations(hosts, hash_name)]
    host = get(
        lit(host_names),
        (F.abs(partition_hash("entry_key")) % len(host_names)).cast("int"),
    )
    return pairs_df.select(
        host.alias("host"),
        lit(hash_name).alias("hash_name"),
        "entry_key",
        "entry_value",
    )
