"""A Redis-backed store built on Spark's Python data source API.

Executors need this package and the optional ``redis`` package. A Redis host serves one request at a time,
so each hash on each host is read by a single task with a paginated scan; all tasks write in parallel.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from itertools import islice
from pkgutil import resolve_name

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from threadmill.schemas import STORE_ENTRIES_SCHEMA
from threadmill.sources.stores import ENTRY_KEY, Location

_ENTRIES_PER_PAGE = 5_000
_DEFAULT_PORT = 6379
_COLUMNS = (*ENTRY_KEY, "entry_value")


def connect(host: str):
    """Create a Redis client for ``host`` or ``host:port``."""
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "install the redis package on all executors to use Redis hosts"
        ) from error
    hostname, _, port = host.partition(":")
    return redis.Redis(hostname, int(port or _DEFAULT_PORT), decode_responses=True)


class RedisStore:
    """Read and write store entries as Redis hashes.

    ``connector`` is the client factory, given as ``module:function``; override it to add TLS or authentication.
    """

    def __init__(
        self, spark: SparkSession, connector: str = f"{__name__}:connect"
    ) -> None:
        spark.dataSource.register(RedisHashes)
        self._spark = spark
        self._connector = connector

    def read(self, locations: Sequence[Location]) -> DataFrame:
        reader = self._spark.read.format(RedisHashes.name())
        entries = reader.options(
            connector=self._connector, locations=json.dumps(locations)
        ).load()
        # HSCAN may return duplicate entries while Redis is rehashing.
        return entries.dropDuplicates(list(ENTRY_KEY))

    def write(self, entries: DataFrame) -> None:
        writer = entries.select(*_COLUMNS).write.format(RedisHashes.name())
        writer.option("connector", self._connector).mode("append").save()


class RedisHashes(DataSource):
    @classmethod
    def name(cls) -> str:
        return "redis_hashes"

    def schema(self) -> str:
        return STORE_ENTRIES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _HashReader(
            self.options["connector"], json.loads(self.options["locations"])
        )

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("a whole hash is never cleared; use the mode append")
        return _HashWriter(self.options["connector"])


class _HashReader(DataSourceReader):
    def __init__(self, connector: str, locations: list[list[str]]) -> None:
        self._connector = connector
        self._locations = locations

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(location) for location in self._locations]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        host, hash_name = partition.value
        with closing(resolve_name(self._connector)(host)) as client:
            entries = iter(client.hscan_iter(hash_name, count=_ENTRIES_PER_PAGE))
            while page := list(islice(entries, _ENTRIES_PER_PAGE)):
                keys, values = map(list, zip(*page))
                yield pa.record_batch(
                    [[host] * len(page), [hash_name] * len(page), keys, values],
                    names=_COLUMNS,
                )


class _HashWriter(DataSourceArrowWriter):
    def __init__(self, connector: str) -> None:
        self._connector = connector

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        clients = {}
        with ExitStack() as connections:
            for batch in iterator:
                entries_by_location = defaultdict(dict)
                for host, hash_name, key, value in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    entries_by_location[host, hash_name][key] = value
                for (host, hash_name), entries in entries_by_location.items():
                    if host not in clients:
                        clients[host] = connections.enter_context(
                            closing(resolve_name(self._connector)(host))
                        )
                    if upserts := {
                        key: value
                        for key, value in entries.items()
                        if value is not None
                    }:
                        clients[host].hset(hash_name, mapping=upserts)
                    if keys_to_delete := entries.keys() - upserts.keys():
                        clients[host].hdel(hash_name, *keys_to_delete)
        return WriterCommitMessage()
