"""Pairwise co-occurrence counts for a vocabulary of labels, such as tags."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threadmill.functions import all_not_null
from threadmill.operators.nesting import collect_sorted_list
from threadmill.runtime.sizing import get_shuffle_partitions
from threadmill.runtime.workspace import materialize_with_metrics


def overlap_matrix(
    memberships: DataFrame, label_col: str, member_col: str, page_size: int = 1024
) -> DataFrame:
    """Return one row per ordered label pair: ``left``, ``right``, their sizes, and the ``shared`` member count.

    A null member adds its label to the matrix but is not counted. The data is first aggregated to the non-zero
    cells, and members with identical labels are processed once. The zero cells are filled in afterwards, at a
    cost that depends on the vocabulary size rather than the data size. Both steps split the vocabulary into
    pages, so no row holds every label and no task holds every cell of a member or label.
    """
    pairs = memberships.select(
        col(label_col).alias("label"), col(member_col).alias("member")
    ).distinct()
    label_sizes, metrics = materialize_with_metrics(
        pairs.groupBy("label").agg(count("member").alias("size"))
    )
    num_pages = max(math.ceil(metrics["rows"] / page_size), 1)
    page = pmod(xxhash64("label"), lit(num_pages)).cast("int").alias("page")
    num_partitions = get_shuffle_partitions(memberships.sparkSession)

    member_labels = (
        pairs.filter(all_not_null("member"))
        .groupBy("member", page)
        .agg(collect_sorted_list("label").alias("labels"))
    )
    label_set_counts = (
        member_labels.select("member", col("labels").alias("lefts"))
        .join(member_labels, "member")
        .groupBy("lefts", "page", "labels")
        .agg(count("*").alias("members"))
    )
    nonzero_cells = (
        label_set_counts.select(explode("lefts").alias("left"), "labels", "members")
        .select("left", explode("labels").alias("right"), "members")
        .groupBy("left", "right")
        .agg(F.sum("members").alias("shared"))
    )

    right_pages = label_sizes.groupBy(page).agg(
        collect_list(struct("label", "size")).alias("columns")
    )
    left_by_page = label_sizes.toDF("left", "left_size").withColumn(
        "page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    all_cells = (
        left_by_page.join(right_pages, "page")
        .repartition(num_partitions, "left", "page")
        .select("left", "left_size", inline("columns").alias("right", "right_size"))
    )
    return all_cells.join(nonzero_cells, ["left", "right"], "left").fillna(
        {"shared": 0}
    )
