import re
from collections import Counter

import pytest

from tests.support import max_partition_fraction, get_query_plan, collect_tuples
from threadmill.operators.joins import (
    JOIN_TYPES,
    equi_join,
    normalize_join_type,
    lookup_join,
)
from threadmill.operators.skew import HotKeys, salted_join
from threadmill.runtime.session import configured
from threadmill.runtime.workspace import materialize
from threadmill.sources.presorted import join_presorted, save_presorted

# Key 1 is hot on both sides, keys 2 and 3 are hot on one side, and keys 4 and 5 have no match.
LEFT_ROWS = [
    (key, f"l{i % 4}")
    for i, key in enumerate(Counter({1: 6, 2: 9, 3: 1, 4: 7, 6: 1, None: 5}).elements())
]
RIGHT_ROWS = [
    (key, f"r{i % 4}")
    for i, key in enumerate(Counter({1: 5, 2: 1, 3: 8, 5: 6, 6: 1, None: 4}).elements())
]
LEFT_HOT_KEYS = HotKeys({1: 4, 2: 16, 4: 8, None: 8})
RIGHT_HOT_KEYS = HotKeys({1: 8, 3: 16, 5: 8, None: 8})


@pytest.fixture(scope="module")
def sides(spark):
    return (
        materialize(
            spark.createDataFrame(LEFT_ROWS, "key bigint, left string").coalesce(1)
        ),
        materialize(
            spark.createDataFrame(RIGHT_ROWS, "key bigint, right string").coalesce(1)
        ),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are exact duplicates of one row."""
    df = spark.range(30_000, numPartitions=8)
    return materialize(
        df.selectExpr("if(id % 3 = 0, -1, id) as key", "if(id % 3 = 0, 0, id) as value")
    )


def nested_loop_join(how: str) -> Counter:
    left, right = (
        [row for row in rows if row[0] is not None] for rows in (LEFT_ROWS, RIGHT_ROWS)
    )
    matched = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    left_only = [(key, a, None) for key, a in left if key not in dict(right)]
    right_only = [(key, None, b) for key, b in right if key not in dict(left)]
    unmatched = {"inner": [], "left": left_only, "right": right_only}.get(
        how, left_only + right_only
    )
    return Counter(unmatched if how == "anti" else unmatched + matched)


def count_joined_rows(joined_df) -> Counter:
    return Counter(collect_tuples(joined_df.select("key", "left", "right")))


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "hot", [(None, None), (LEFT_HOT_KEYS, RIGHT_HOT_KEYS)], ids=["plain", "salted"]
)
def test_equi_join_matches_nested_loop_join(sides, how, hot):
    assert count_joined_rows(equi_join(*sides, "key", how, *hot)) == nested_loop_join(
        how
    )


def test_salted_join_preserves_rows_with_null_keys(sides):
    left_df, right_df = sides
    salted_df = salted_join(
        left_df, right_df, "key", "full", LEFT_HOT_KEYS, RIGHT_HOT_KEYS
    )
    assert count_joined_rows(salted_df) == count_joined_rows(
        left_df.join(right_df, "key", "full")
    )


def test_hot_key_detection_skips_small_inputs(skewed):
    assert not HotKeys.of(skewed, "key")


def test_hot_key_is_detected_and_salted_across_partitions(spark, skewed, as_if_large):
    assert list(HotKeys.of(skewed, "key").pieces) == [-1]
    right_df = spark.range(-1, 100).toDF("key")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert max_partition_fraction(skewed.join(right_df, "key", "full")) > 0.33
        assert (
            max_partition_fraction(salted_join(skewed, right_df, "key", "full")) < 0.15
        )


def test_join_type_names_are_case_insensitive():
    assert [
        normalize_join_type(name)
        for name in ("INNER", "LeftOuter", "right_outer", "Outer")
    ] == list(JOIN_TYPES[:4])
    with pytest.raises(ValueError, match="cross"):
        normalize_join_type("cross")


def test_lookup_join_broadcasts_only_below_size_threshold(spark, sides, as_if_large):
    left_df, right_df = sides
    broadcast_df, shuffled_df = (
        lookup_join(left_df, right_df, "key", "left", max_broadcast_bytes=limit)
        for limit in (10**6, 10)
    )
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert (
        count_joined_rows(broadcast_df)
        == count_joined_rows(shuffled_df)
        == count_joined_rows(left_df.join(right_df, "key", "left"))
    )
    with pytest.raises(ValueError):
        lookup_join(left_df, right_df, "key", "full")


def test_small_lookup_derived_from_large_table_is_materialized_and_broadcast(
    spark, sides, as_if_large
):
    lookup_df = spark.range(100_000).selectExpr("id % 3 as key").distinct()
    plan = get_query_plan(
        lookup_join(sides[0], lookup_df, "key", max_broadcast_bytes=1_000)
    )
    assert "BroadcastHashJoin" in plan and "Aggregate" not in plan


def test_broadcast_threshold_applies_to_uncompressed_size(spark, sides, as_if_large):
    padded_df = materialize(
        spark.range(200, numPartitions=1).selectExpr(
            "id as key", "repeat('x', 5000) as filler"
        )
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(sides[0], padded_df, "key", max_broadcast_bytes=100_000)
    )


@pytest.mark.parametrize(
    "buckets, hot",
    [(1, (None, None)), (5, (LEFT_HOT_KEYS, RIGHT_HOT_KEYS))],
    ids=["plain", "salted"],
)
def test_presorted_tables_join_without_shuffle_in_new_session(
    spark, sides, out, buckets, hot
):
    save_presorted(*sides, "key", out, buckets, *hot)
    assert not spark.catalog.listTables()
    for how in ("inner", "full"):
        joined_df = join_presorted(spark.newSession(), out, how)
        assert "SortMergeJoin" in get_query_plan(joined_df) and not re.search(
            r"Exchange \(", get_query_plan(joined_df)
        )
        assert count_joined_rows(joined_df) == nested_loop_join(how)
    with pytest.raises(ValueError):
        join_presorted(spark, out, "anti")
