"""Save two tables with the same bucketing and sort order, so they can be joined repeatedly without a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.operators.joins import normalize_join_type
from threadmill.operators.skew import HotKeys, SaltingPlan
from threadmill.runtime.files import (
    qualify_path,
    publishing,
    read_metadata_file,
    write_metadata_file,
)
from threadmill.runtime.sizing import input_bytes, partitions_for, get_target_task_bytes

PRESORTED_JOIN_TYPES = ("inner", "full")


def save_presorted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    path: str,
    num_buckets: int | None = None,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    origin: str = "",
) -> None:
    """Save the rows with a non-null join key as two bucketed tables, with one sorted file per bucket.

    Hot keys are salted before bucketing to avoid skewed buckets. By default the number of buckets is
    estimated from the input size. ``origin`` is stored in the metadata to identify these inputs.
    """
    spark = left.sparkSession
    left, right = (side.filter(col(key).isNotNull()) for side in (left, right))
    num_buckets = num_buckets or _estimate_bucket_count(left, right)
    salting = SaltingPlan(
        key,
        HotKeys.of(left, key) if left_hot is None else left_hot,
        HotKeys.of(right, key) if right_hot is None else right_hot,
    )
    sides = {
        "left": (salting.left(left), salting.left_hot),
        "right": (salting.right(right), salting.right_hot),
    }
    layout = {"key": key, "buckets": num_buckets, "origin": origin}
    with publishing(spark, path) as staging_path:
        for side, (df, hot_keys) in sides.items():
            writer = df.repartition(num_buckets, *salting.columns).write.bucketBy(
                num_buckets, *salting.columns
            )
            with _temporary_table_name(spark) as table:
                writer.sortBy(*salting.columns).saveAsTable(
                    table, format="parquet", path=f"{staging_path}/{side}"
                )
            layout[side] = {
                "schema": df.schema.toNullable().toDDL(),
                "hot_keys": list(hot_keys.pieces.items()),
            }
        write_metadata_file(spark, f"{staging_path}/layout.json", json.dumps(layout))


def read_presorted_origin(spark: SparkSession, path: str) -> str | None:
    return json.loads(read_metadata_file(spark, f"{path}/layout.json")).get("origin")


def join_presorted(spark: SparkSession, path: str, how: str) -> DataFrame:
    """Sort-merge join the tables written by :func:`save_presorted` in this or an earlier session."""
    how = normalize_join_type(how, PRESORTED_JOIN_TYPES)
    layout = json.loads(read_metadata_file(spark, f"{path}/layout.json"))
    salting = SaltingPlan(
        layout["key"],
        *(HotKeys(dict(layout[side]["hot_keys"])) for side in ("left", "right")),
    )
    bucket_columns = ", ".join(f"`{name}`" for name in salting.columns)

    def read_bucketed_table(side: str) -> DataFrame:
        location = (
            qualify_path(spark, f"{path}/{side}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"create table {table} ({layout[side]['schema']}) using parquet "
                f"clustered by ({bucket_columns}) sorted by ({bucket_columns}) into {layout['buckets']} buckets "
                f"location '{location}'"
            )
            return spark.table(table)

    return salting.join(
        read_bucketed_table("left").hint("merge"), read_bucketed_table("right"), how
    )


def _estimate_bucket_count(*sides: DataFrame) -> int:
    spark = sides[0].sparkSession
    num_buckets = max(
        *map(partitions_for, sides),
        sum(map(input_bytes, sides)) // get_target_task_bytes(spark),
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps the files.
    """
    name = f"presorted_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
