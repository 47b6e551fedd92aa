"""Approximate aggregates stay within their error bounds, and sampling is uniform and deterministic."""

from collections import Counter

from smeltery.marts.customers import approx_period_buyers
from smeltery.operators.sampling import sample_per_group
from smeltery.quality.gate import violation_sample
from smeltery.quality.profiles import (
    approx_amount_quantiles,
    approx_distinct_profile,
    approx_hot_keys,
)
from smeltery.runtime import create_literal_df
from tests.support import to_multiset, fetch_sql_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, any_folder):
    exact_rows = fetch_sql_rows(
        any_folder,
        "column_profile",
        "table_name, column_name, row_count - null_count, distinct_count",
    )
    estimates = {
        row[:3]: row.distinct_estimate
        for row in approx_distinct_profile(spark, any_folder).collect()
    }
    assert len(estimates) == 32
    assert all(is_close(estimates[row[:3]], row[3]) for row in exact_rows)


def test_sampling_is_deterministic_and_uniform_with_duplicate_rows(spark):
    rows = [
        (group, value) for group in range(400) for value in ["copy"] * 5 + list("abcde")
    ]
    df = create_literal_df(spark, rows, "group int, value string")
    sampled_rows = sample_per_group(df, "group", size=2).collect()
    assert to_multiset(
        sample_per_group(df.repartition(7), "group", size=2)
    ) == to_multiset(sampled_rows)
    duplicate_histogram = Counter(
        Counter(row.group for row in sampled_rows if row.value == "copy").values()
    )
    # Of 400 samples of size two, 222 are expected to contain one "copy" row and 89 to contain two.
    assert 190 < duplicate_histogram[1] < 255 and 62 < duplicate_histogram[2] < 116
