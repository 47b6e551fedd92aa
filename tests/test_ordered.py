"""Tests for row numbering, running totals and quantiles against window function or pure Python equivalents."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.ordered import (
    explode_sequence,
    add_lead_value,
    add_group_row_number,
    add_running_totals,
    top_n_per_group,
)
from smeltery.operators.quantiles import (
    add_cumulative_counts,
    add_rank_scores,
    percentile_from_counts,
)
from smeltery.operators.star import surrogate_key
from smeltery.runtime import create_literal_df
from tests.support import to_multiset, get_physical_plan

RNG = random.Random(1)
ROWS = [
    (RNG.choice(["hot"] * 6 + ["a", "z", None]), position, RNG.choice([None, -2, 1, 5]))
    for position in range(90)
]


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, ROWS, "key string, place int, value int"
    ).repartition(5, "value")


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_regardless_of_partitioning(
    spark, any_size, partitions
):
    names = ["b", "a", None, "𝒶", "ｚ", "B", *["same"] * 30]
    df = create_literal_df(
        spark, [(name,) for name in names], "name string"
    ).repartition(partitions)
    expected = enumerate([None, *sorted(filter(None, names))], start=10)
    assert to_multiset(surrogate_key(df, "key", ["name"], start=10)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_function(any_size, rows, keys):
    window = Window.partitionBy(*keys)
    running_total = F.zeroifnull(F.sum("value").over(window.orderBy(F.desc("place"))))
    expected_df = rows.select(
        "*", running_total, F.zeroifnull(F.sum("value").over(window))
    )
    assert to_multiset(
        add_running_totals(
            rows, keys, [F.desc("place")], {"so_far": "value"}, {"all": "value"}
        )
    ) == to_multiset(expected_df)


def test_lead_value_matches_window_function(any_size, rows):
    expected_df = rows.select(
        "*", F.lead("value").over(Window.partitionBy("key").orderBy("place"))
    )
    assert to_multiset(
        add_lead_value(rows, "next", "value", ["key"], ["place"])
    ) == to_multiset(expected_df)


def test_row_numbering_distributes_identical_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(600, numPartitions=12).select(
        F.floor(F.col("id") / 1000).alias("key")
    )
    numbered_rows = (
        add_group_row_number(duplicates_df, "number", ["key"], ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.number for row in numbered_rows) == list(range(1, 601))
    assert len({row.task for row in numbered_rows}) > 1


def test_top_n_applies_limit_before_shuffle(rows):
    top_df = top_n_per_group(rows, "rank", ["key"], [F.desc("place")], 2)
    assert "Partial" in get_physical_plan(
        top_df
    ) and "WindowGroupLimit" in get_physical_plan(top_df)
    assert top_df.count() == 8


def test_top_n_with_large_limit_splits_skewed_group(spark, as_if_large):
    top_df = top_n_per_group(
        spark.range(3000).withColumn("key", F.col("id") < 5),
        "rank",
        ["key"],
        ["id"],
        1001,
    )
    assert "_slice" in get_physical_plan(top_df) and top_df.dtypes[-1] == (
        "rank",
        "int",
    )
    assert to_multiset(top_df) == to_multiset(
        [(n, True, n + 1) for n in range(5)]
        + [(n + 4, False, n) for n in range(1, 1002)]
    )


def test_explode_sequence_emits_each_number_once(spark, any_size):
    exploded_df = explode_sequence(
        create_literal_df(spark, [(1,), (3,), (10,)], "last int"), "number", "last"
    )
    assert to_multiset(exploded_df) == to_multiset(
        (last, number) for last in (1, 3, 10) for number in range(1, last + 1)
    )


def test_quantiles_are_exact(any_size, rows):
    counts_df = rows.groupBy("key", (F.col("place") % 11).alias("days")).count()
    percentiles = (1, 50, 95, 100)
    percentile_exprs = [
        percentile_from_counts("days", percentile) for percentile in percentiles
    ]
    actual_df = (
        add_cumulative_counts(counts_df, ["key"], "days")
        .groupBy("key")
        .agg(*percentile_exprs)
    )
    for key, *quantiles in actual_df.collect():
        days = sorted(position % 11 for row_key, position, _ in ROWS if row_key == key)
        assert quantiles == [
            days[math.ceil(len(days) * percentile / 100) - 1]
            for percentile in percentiles
        ]


def test_tied_values_get_equal_rank_scores(spark, any_size):
    values = [1] * 9 + [2, 3, 3, 4, 50, 60, 60, 70]
    scored_df = add_rank_scores(
        create_literal_df(spark, [(value,) for value in values], "value int"),
        5,
        score=F.col("value"),
    )
    assert to_multiset(scored_df) == to_multiset(
        (value, 1 + 5 * values.index(value) // len(values)) for value in values
    )
