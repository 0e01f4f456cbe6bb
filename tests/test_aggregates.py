"""Tests for grouped statistics, ranking and sessionization against plain Python reference results."""

import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import get_query_plan, collect_tuples
from threadmill.operators.aggregates import (
    count_items_per_row,
    histogram_statistics,
    mean_by,
)
from threadmill.operators.quantiles import exact_quantiles
from threadmill.operators.ranking import top_k, top_k_per_group
from threadmill.operators.sessions import sessionize
from threadmill.runtime.session import configured


def test_histogram_statistics_match_raw_value_statistics(spark):
    large_value = 10**12
    counts = [
        ("even", 1, 1),
        ("even", 1, 1),
        ("even", 4, 1),
        ("even", 9, 1),
        ("one", 5, 1),
        ("one", 6, 0),
    ]
    counts += [("far", large_value, 2), ("far", large_value + 1, 1), ("none", None, 3)]
    histogram_df = spark.createDataFrame(counts, "name string, value bigint, n bigint")
    assert collect_tuples(
        histogram_statistics(histogram_df, ["name"], "value", "n")
    ) == [
        ("even", 3, 4, 2.5, pytest.approx(statistics.stdev([1, 1, 4, 9]))),
        ("far", 2, 3, large_value, pytest.approx(statistics.stdev([0, 0, 1]))),
        ("one", 1, 1, 5.0, None),
    ]


def test_mean_of_empty_input_returns_no_rows(spark):
    assert mean_by(spark.range(0), [], "id").isEmpty()


@pytest.mark.parametrize("band_width", [1, 37, 10**9])
def test_quantiles_are_exact_for_any_band_width(spark, band_width):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-500, 500) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 3000)
    }
    groups[0] = [7] * 100 + [10**6]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, value bigint"),
        ["key"],
        "value",
        quantiles,
        band_width,
    )
    expected = [
        (key, len(values), *np.quantile(values, [*quantiles.values()]))
        for key, values in sorted(groups.items())
    ]
    assert np.allclose(collect_tuples(actual_df), expected)


def test_count_items_per_row(spark):
    df = spark.createDataFrame(
        [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["c"])],
        "id int, items array<string>",
    )
    assert collect_tuples(count_items_per_row(df, "items", "item", "n")) == [
        (1, "a", 1),
        (1, "b", 2),
        (4, "c", 1),
    ]


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    assert "TakeOrderedAndProject" in get_query_plan(top_k(df, [desc("id")], 3))
    limited_df = top_k_per_group(df, ["key"], [desc("id")], 2)
    assert "2, Partial" in get_query_plan(limited_df)
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        two_stage_rows = collect_tuples(top_k_per_group(df, ["key"], [desc("id")], 2))
    assert (
        collect_tuples(limited_df)
        == two_stage_rows
        == [(996, 0, 2), (997, 1, 2), (998, 0, 1), (999, 1, 1)]
    )


def test_sessionize_matches_sequential_reference(spark):
    rng, gap = random.Random(5), timedelta(minutes=30)
    start = datetime(1969, 12, 30)
    events = [
        (rng.randrange(3), start + timedelta(minutes=5 * rng.randrange(1200)))
        for _ in range(700)
    ]
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    events_df = spark.createDataFrame(
        [*events, (None, start), (1, None)], "key int, time timestamp_ntz"
    )
    assert collect_tuples(sessionize(events_df, "key", "time", gap)) == expected
