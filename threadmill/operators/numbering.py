"""Row numbers and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from threadmill.functions import ColumnOrName
from threadmill.runtime.sizing import fits_one_task
from threadmill.runtime.workspace import materialize


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add the 0-based row number within each group as ``output_col`` and the group size as ``group_rows``.

    A plain window would send a whole group to one task. Instead, the rows are range-partitioned and sorted, so a
    large group spans many partitions and the window only sees one count per group and partition. The ``group_by``
    columns must not be null. The input is read twice, once to sample the range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*group_by)
    partition_stats = partitioned.groupBy(*group_by, "_range").agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    offsets = partition_stats.select(
        *group_by,
        "_range",
        (
            F.sum("_rows").over(window.orderBy("_range")) - col("_rows") - col("_first")
        ).alias("_shift"),
        F.sum("_rows").over(window).alias("group_rows"),
    )
    row_number = (col("_place") + col("_shift")).alias(output_col)
    return partitioned.join(offsets, [*group_by, "_range"]).select(
        *df.columns, row_number, "group_rows"
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's sum over the group's preceding rows, ``<col>_before``, and its total, ``<col>_total``.

    As in :func:`number_rows`, a large group is summed across range partitions. The ``group_by`` columns must not
    be null, and ``order_by`` must have no ties.
    """

    def add_window_sums(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_sums = {
            f"{name}_before": zeroifnull(F.sum(name).over(preceding_window))
            for name in value_cols
        }
        return input_df.withColumns(
            prefix_sums
            | {f"{name}_total": F.sum(name).over(full_window) for name in value_cols}
        )

    if fits_one_task(df):
        return add_window_sums(df, group_by, order_by)
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_sums = add_window_sums(
        partitioned.groupBy(*group_by, "_range").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        ),
        group_by,
        ["_range"],
    )
    joined = (
        add_window_sums(partitioned, [*group_by, "_range"], order_by)
        .alias("own")
        .join(partition_sums.alias("run"), [*group_by, "_range"])
    )
    prefix_sums = (
        f"own.{name}_before + run.{name}_before as {name}_before" for name in value_cols
    )
    totals = (f"run.{name}_total" for name in value_cols)
    return joined.selectExpr(
        *(f"own.`{name}`" for name in df.columns), *prefix_sums, *totals
    )
