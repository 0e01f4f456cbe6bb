"""Equi-joins of two DataFrames on a shared join key."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from threadmill.operators.skew import HotKeys, salted_join
from threadmill.runtime.sizing import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    fits_broadcast,
    is_plain_table_scan,
)
from threadmill.runtime.workspace import materialize_with_metrics

JOIN_TYPES = ("inner", "left", "right", "full", "anti")
LOOKUP_TYPES = ("inner", "left")
_JOIN_TYPE_ALIASES = {
    "leftouter": "left",
    "rightouter": "right",
    "fullouter": "full",
    "outer": "full",
}


def normalize_join_type(name: str, allowed: Sequence[str] = JOIN_TYPES) -> str:
    """Return the canonical name of a join type, accepting spellings such as ``LeftOuter`` or ``left_outer``."""
    normalized = re.sub(r"[\s_-]", "", name.lower())
    normalized = _JOIN_TYPE_ALIASES.get(normalized, normalized)
    if normalized not in allowed:
        raise ValueError(
            f"unknown join type {name!r}; choose from {', '.join(allowed)}"
        )
    return normalized


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: HotKeys | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join two large DataFrames. Rows with a null join key are dropped first, even in outer joins.

    ``anti`` is symmetric: it returns the unmatched rows of both sides without computing the matches.
    Each side is sampled for hot keys unless they are provided.
    """
    how = normalize_join_type(how)
    left, right = (df.filter(col(key).isNotNull()) for df in (left, right))
    left_hot_keys = HotKeys.of(left, key) if left_hot_keys is None else left_hot_keys
    right_hot_keys = (
        HotKeys.of(right, key) if right_hot_keys is None else right_hot_keys
    )
    if how != "anti":
        return salted_join(left, right, key, how, left_hot_keys, right_hot_keys)
    left_only = salted_join(
        left, right.select(key).distinct(), key, "anti", left_hot_keys
    )
    right_only = salted_join(
        right, left.select(key).distinct(), key, "anti", right_hot_keys
    )
    return left_only.unionByName(right_only, allowMissingColumns=True)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    find_hot_keys: Callable[[], HotKeys] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Enrich ``df`` with the columns of a lookup table. A left join also keeps rows with a null join key.

    The lookup table is computed once and sized in the same pass. A small one is broadcast, so ``df`` is not
    shuffled. Otherwise a salted shuffle join is used, and only then are the hot keys of ``df`` detected.
    """
    how = normalize_join_type(how, LOOKUP_TYPES)
    if is_plain_table_scan(lookup_df):
        can_broadcast = fits_broadcast(lookup_df, max_broadcast_bytes)
    else:
        lookup_df, metrics = materialize_with_metrics(
            lookup_df, bytes=estimate_broadcast_bytes(lookup_df)
        )
        can_broadcast = metrics["bytes"] <= max_broadcast_bytes
    if can_broadcast:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, find_hot_keys and find_hot_keys())
