"""DataFrame size estimation: cheap statistics for choosing a strategy, measured sizes for guarding broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 128 * 2**20

# Fixed overhead per field in a Spark row (excluding variable-length data) and per row in a join's hash table.
FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 48

# The size Spark reports for a source without statistics, and the conservatively large size assumed instead.
_UNKNOWN_SIZE_BYTES = 2**63 - 1
_FALLBACK_SIZE_BYTES = 2**30

_TYPICAL_COMPRESSION_RATIO = 8
_SAMPLE_BYTES_PER_PARTITION = 64 * 2**10

# Below this size, parsing compressed text is faster than shuffling it to another task.
_MIN_TASK_BYTES = 192 * 2**10

# When both are enabled, Spark coalesces small shuffle partitions automatically.
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as ``64MB``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the session's advisory partition size in bytes."""
    return get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources from plan statistics, without reading data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(
        _FALLBACK_SIZE_BYTES if size >= _UNKNOWN_SIZE_BYTES else size for size in sizes
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input is small enough for a single task."""
    return input_bytes(rows) * _TYPICAL_COMPRESSION_RATIO <= get_target_task_bytes(
        rows.sparkSession
    )


def is_plain_table_scan(rows: DataFrame) -> bool:
    """Return whether the plan is only a projection over a table scan, and therefore cheap to read twice."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return node.children().isEmpty()


def sample_for_skew(rows: DataFrame) -> DataFrame | None:
    """Sample a few hundred rows per shuffle partition. Return None if the input fits one task regardless of skew."""
    if fits_one_task(rows):
        return None
    sample_bytes = (
        get_shuffle_partitions(rows.sparkSession) * _SAMPLE_BYTES_PER_PARTITION
    )
    return rows.sample(fraction=min(sample_bytes / input_bytes(rows), 1.0), seed=1)


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input before expensive per-row work if its scan would leave most cores idle."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    target_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    scan_tasks = (
        size_bytes // get_conf_bytes(spark, "spark.sql.files.openCostInBytes") + 1
    )
    return (
        rows.repartition(target_tasks, key) if target_tasks >= 2 * scan_tasks else rows
    )


def partitions_for(rows: DataFrame) -> int:
    """Return a size-based partition count, capped at the shuffle partition count, for when AQE cannot choose one."""
    return min(
        get_shuffle_partitions(rows.sparkSession),
        input_bytes(rows) // _MIN_TASK_BYTES + 1,
    )


def compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a small result before writing if the session would otherwise write one file per shuffle partition."""
    spark = rows.sparkSession
    if all(spark.conf.get(key) == "true" for key in _AQE_COALESCE_SETTINGS):
        return rows
    num_files_by_size = input_bytes(rows) // get_conf_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    num_files = max(num_files_by_size, spark.sparkContext.defaultParallelism)
    return (
        rows.repartition(num_files)
        if 4 * num_files <= get_shuffle_partitions(spark)
        else rows
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates the uncompressed size of each row."""
    return F.expr(
        " + ".join(
            _build_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
        )
    )


def _build_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _build_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_build_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        size_sql = f"octet_length(to_json({expr}))"
    else:
        return f"{FIELD_BYTES}L"
    return f"{FIELD_BYTES}L + coalesce({size_sql}, 0)"


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of a join hash table built from the rows."""
    return zeroifnull(F.sum(estimate_row_bytes(rows) + _HASH_ENTRY_BYTES))


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure whether the rows fit in ``max_bytes``. Tables already larger on disk are rejected without a scan."""
    if input_bytes(rows) > max_bytes:
        return False
    return rows.agg(estimate_broadcast_bytes(rows)).first()[0] <= max_bytes
