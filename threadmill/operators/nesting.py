"""Sorted lists per key, such as the children of a parent or the postings of an index.

There are two output layouts. The caller chooses between them; the layout never depends on the data size.

* **Unpaginated**: one row per key. A list too large for one task is range-partitioned, sorted in parallel and
  then concatenated. A list that exceeds the row size limit raises an error naming its key.
* **Paginated**, given a ``page_size``: rows of consecutive items, with a 1-based ``part_no`` and ``part_count``.
  A large list is numbered across range partitions and never collected into one row, so there is no size limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from threadmill.functions import ColumnOrName, as_column, all_not_null
from threadmill.operators.joins import lookup_join
from threadmill.operators.numbering import number_rows
from threadmill.operators.skew import salted_join
from threadmill.runtime.sizing import (
    fits_one_task,
    estimate_row_bytes,
    get_target_task_bytes,
)
from threadmill.runtime.workspace import materialize, materialize_with_metrics

# Spark's row size limit. Executors need several times a row's size in heap, so paginate well before reaching it.
MAX_ROW_BYTES = 2**31 - 1

PAGE_COLUMNS = ("part_no", "part_count")


class ListTooLongError(ValueError):
    """Raised when a key's list exceeds the maximum row size."""


def collect_sorted_list(
    item: ColumnOrName, order: ColumnOrName | None = None, distinct: bool = False
) -> Column:
    """Aggregate items into a list sorted by ``order``, or by value if omitted. Use only for small groups."""
    collect = collect_set if distinct else collect_list
    if order is None:
        return sort_array(collect(item))
    return sort_array(
        collect(struct(as_column(order).alias("order"), as_column(item).alias("item")))
    )["item"]


def collect_lists(
    rows: DataFrame,
    key: str,
    list_col: str,
    item: ColumnOrName,
    order: ColumnOrName | None = None,
    distinct: bool = False,
    page_size: int | None = None,
    carried: Sequence[str] = (),
    wanted_keys: DataFrame | None = None,
) -> DataFrame:
    """Collect the items of each non-null key into a sorted list in ``list_col``.

    ``carried`` columns must be functionally dependent on the key. If ``wanted_keys`` is given, all other keys
    are filtered out before the lists are collected.
    """
    if page_size is not None and page_size < 1:
        raise ValueError("a page must hold at least one item")
    order_cols = [] if order is None else [as_column(order).alias("_order")]
    entries = rows.filter(all_not_null(key)).select(
        key, *carried, *order_cols, as_column(item).alias("_item")
    )
    list_agg = collect_sorted_list(
        "_item", "_order" if order_cols else None, distinct
    ).alias(list_col)
    keys = [key, *carried]
    sort_by = "_order" if order_cols else "_item"

    small_df, large_df = _split_by_list_size(entries, key, wanted_keys)
    lists = small_df.groupBy(*keys).agg(list_agg)
    if page_size is not None:
        lists = _paginate_lists(lists, keys, list_col, page_size)
    if large_df is None:
        return lists

    large_df = materialize(large_df.distinct() if distinct else large_df)
    if page_size is not None:
        page_cols = expr(f"_number div {page_size} + 1"), expr(
            f"(group_rows - 1) div {page_size} + 1"
        )
        return lists.union(
            number_rows(large_df, [key], [sort_by], "_number")
            .groupBy(*keys, *page_cols)
            .agg(list_agg)
        )
    if oversized := _find_oversized_keys(
        large_df.select(key, "_item"), key, MAX_ROW_BYTES
    ).first():
        raise ListTooLongError(
            f"the {list_col} of {key} {oversized[key]!r} take {oversized['_bytes']} bytes; ask for pages"
        )
    partitioned = large_df.repartitionByRange(key, sort_by).withColumn(
        "_range", spark_partition_id()
    )
    partial_lists = materialize(partitioned.groupBy(*keys, "_range").agg(list_agg))
    return lists.union(
        partial_lists.groupBy(*keys).agg(
            flatten(collect_sorted_list(list_col, "_range"))
        )
    )


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    list_col: str,
    item: ColumnOrName,
    order: ColumnOrName | None = None,
    distinct: bool = False,
    page_size: int | None = None,
) -> DataFrame:
    """Nest each child, as ``item``, in the ``list_col`` array of the unique parent with the same ``key``.

    A parent without children gets an empty list, on a single page. Orphaned children are dropped. For large
    inputs this happens before aggregation, so the children of a deleted parent cannot exceed the row size limit.
    """
    wanted_keys = None
    if not fits_one_task(children):
        parents = materialize(parents)
        wanted_keys = parents.select(key)
    lists = collect_lists(
        children,
        key,
        list_col,
        item,
        order,
        distinct,
        page_size,
        wanted_keys=wanted_keys,
    )
    if page_size is None:
        nested = parents.join(lists, key, "left")
    else:
        nested = salted_join(materialize(lists), parents, key, "right").fillna(
            1, PAGE_COLUMNS
        )
    empty_list = array().cast(lists.schema[list_col].dataType)
    return nested.select(*parents.columns, *lists.columns[1:]).withColumn(
        list_col, coalesce(list_col, empty_list)
    )


def _split_by_list_size(
    entries: DataFrame, key: str, wanted_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into those whose list one task can sort and the rest, or ``None`` if no list is too large."""

    def filter_keys(rows: DataFrame) -> DataFrame:
        return rows if wanted_keys is None else rows.join(wanted_keys, key, "semi")

    if fits_one_task(entries):
        return filter_keys(entries), None
    entries = materialize(entries)
    large_keys, metrics = materialize_with_metrics(
        _find_oversized_keys(entries, key, get_target_task_bytes(entries.sparkSession))
    )
    if not metrics["rows"]:
        return filter_keys(entries), None
    small_df = lookup_join(entries, large_keys, key, "left").filter("_bytes is null")
    return filter_keys(small_df.drop("_bytes")), lookup_join(
        entries, filter_keys(large_keys.select(key)), key
    )


def _find_oversized_keys(entries: DataFrame, key: str, limit: int) -> DataFrame:
    sizes = entries.groupBy(key).agg(
        F.sum(estimate_row_bytes(entries.drop(key))).alias("_bytes")
    )
    return sizes.filter(col("_bytes") > limit)


def _paginate_lists(
    lists: DataFrame, keys: list[str], list_col: str, page_size: int
) -> DataFrame:
    with_page_count = lists.withColumn("part_count", ceil(size(list_col) / page_size))
    exploded = with_page_count.withColumn(
        "part_no", explode(sequence(lit(1), "part_count"))
    )
    page = F.slice(
        list_col, ((col("part_no") - 1) * page_size + 1).cast("int"), page_size
    )
    return exploded.select(*keys, *PAGE_COLUMNS, page.alias(list_col))
