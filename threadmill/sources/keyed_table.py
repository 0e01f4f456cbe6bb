"""A merge-on-read Parquet table that supports upserts, stored as a series of versioned folders.

An upsert writes only its own rows; after ``max_changes`` upserts the table is compacted into a snapshot.
Each folder is committed atomically and each version is used once, so an interrupted or replayed write neither
loses nor duplicates rows. Only one writer at a time is supported.

A writer deletes its own folders once two newer snapshots exist, which gives readers a full compaction cycle to
finish. It never deletes folders from earlier runs; :meth:`KeyedTable.superseded_folders` lists those.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from threadmill.operators.ranking import last_per_key
from threadmill.runtime.files import (
    count_glob_matches,
    list_names,
    publishing,
    read_metadata_file,
    resolve_path,
    write_metadata_file,
)
from threadmill.sources.tables import create_small_dataframe

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_FOLDER_PATTERN = re.compile(rf"\d{{10}}-({_CHANGES}|{_SNAPSHOT})")
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. The row with the highest ``precedence`` values wins; ties go to the latest write.

    ``base`` holds the table's initial rows. It is read in place and never modified.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    base: DataFrame | None = None
    max_changes: int = 16
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return (
            count_glob_matches(spark, f"{path}/[0-9]*-{{{_CHANGES},{_SNAPSHOT}}}") > 0
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open a table from its layout file. A table with a ``base`` is not self-contained and has no such file."""
        latest_folder = max(filter(_FOLDER_PATTERN.fullmatch, list_names(spark, path)))
        return cls(
            spark,
            path,
            **json.loads(
                read_metadata_file(spark, f"{path}/{latest_folder}/{_LAYOUT_FILE}")
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the key columns are pushed down to the file scans."""
        folders = self._live_folders()
        layers = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in folders
        ]
        if self.base is not None and not any(
            name.endswith(_SNAPSHOT) for name in folders
        ):
            layers.insert(0, self.base)
        if not layers:
            return create_small_dataframe(self.spark, [], self.schema)
        if len(layers) == 1:
            return layers[0]
        history = reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)),
        )
        return last_per_key(
            history, self.keys, struct(*self.precedence, "_layer")
        ).drop("_layer")

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert rows with unique keys as the given or next version. Return False if the version is not new."""
        latest_version = max(
            (int(name.split("-")[0]) for name in self._folders()), default=-1
        )
        if version is not None and version <= latest_version:
            return False
        version = latest_version + 1 if version is None else version
        self._write(df, version, _CHANGES)
        if len(self._live_folders()) > self.max_changes:
            self._expire_own_folders()
            self._write(self.read(), version, _SNAPSHOT)
        return True

    def superseded_folders(self) -> list[str]:
        """List the folders replaced by a snapshot. They are safe to delete once all earlier readers have finished."""
        return [
            f"{self.path}/{name}"
            for name in self._folders()[: -len(self._live_folders())]
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:010d}-{kind}"
        with publishing(self.spark, folder) as staging_path:
            df.write.partitionBy(*self.partition_by).parquet(staging_path)
            if self.base is None:
                layout = {
                    "schema": self.schema,
                    "keys": self.keys,
                    "precedence": self.precedence,
                }
                write_metadata_file(
                    self.spark, f"{staging_path}/{_LAYOUT_FILE}", json.dumps(layout)
                )
        self._written.append(folder)

    def _expire_own_folders(self) -> None:
        superseded = self.superseded_folders()
        while self._written and self._written[0] in superseded:
            fs, hadoop_path = resolve_path(self.spark, self._written.pop(0))
            fs.delete(hadoop_path, True)

    def _folders(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.path)
            if _FOLDER_PATTERN.fullmatch(name)
        ]

    def _live_folders(self) -> list[str]:
        folders = self._folders()
        return folders[
            max(
                (i for i, name in enumerate(folders) if name.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]
