"""Approximate aggregates from mergeable, bounded-size sketches. Each scans its input once and shuffles only sketches.

A large table is scanned by hundreds of thousands of tasks, whose sketches would overload a single reducer. They are
therefore merged in two stages: first within salt buckets, and then across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from smeltery.functions.measures import total
from smeltery.runtime import get_salt_bucket_count

# An HLL sketch with 2 ** 14 registers uses at most 16 KB and estimates distinct counts with about 1% error.
DISTINCT_BITS = 14
# A KLL sketch with this many values per level has a rank error of about 0.02%.
QUANTILE_WIDTH = 16_384
# With this many counters, the frequency error is less than 0.1% of the row count.
TRACKED_VALUES = 4096


def _group_by_salted_keys(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    return rows.withColumn(
        "_tasks", F.spark_partition_id() % get_salt_bucket_count(rows.sparkSession)
    ).groupBy(*keys, "_tasks")


def _distinct_sketch(column: str) -> Column:
    # Hash first so that the sketch can count any data type, as well as empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_BITS
    )


def merged_distinct_count(sketch_column: str) -> Column:
    """Merge a column of HLL sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def distinct_sketches(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``row_count`` and an HLL ``sketch`` of its distinct non-null values."""
    partials = _group_by_salted_keys(rows, keys).agg(
        F.count("*").alias("row_count"), _distinct_sketch(column).alias("sketch")
    )
    return partials.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def distinct_estimates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``filled_count`` and approximate ``distinct_estimate`` of each column's non-null values."""
    summaries = [
        F.struct(
            F.count(name).alias("filled"), _distinct_sketch(name).alias("sketch")
        ).alias(name)
        for name in columns
    ]
    partials = _group_by_salted_keys(rows, []).agg(*summaries)
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            total(f"{name}.filled").alias("filled_count"),
            merged_distinct_count(f"{name}.sketch").alias("distinct_estimate"),
        )
        for name in columns
    ]
    return partials.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )


def quantile_estimates(
    rows: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of an integer column: one row per group and ``percent``, with the exact ``row_count``.

    Each estimate is an actual value from its group, with no loss of precision. Nulls are ignored.
    """
    partials = _group_by_salted_keys(rows.filter(F.isnotnull(column)), keys).agg(
        F.count("*").alias("row_count"),
        F.kll_sketch_agg_bigint(column, QUANTILE_WIDTH).alias("sketch"),
    )
    merged = partials.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_WIDTH).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles)).alias(
        "percent", column
    )
    return merged.select("*", by_percent).select(*keys, "percent", "row_count", column)


def frequent_values(
    rows: DataFrame, keys: Sequence[str], column: str, min_share: float
) -> DataFrame:
    """Return the values whose ``row_estimate`` is at least ``min_share`` of their group's exact ``filled_count``."""
    max_items = F.lit(TRACKED_VALUES)
    partials = _group_by_salted_keys(rows.filter(F.isnotnull(column)), keys).agg(
        F.count("*").alias("filled_count"),
        F.call_function("approx_top_k_accumulate", column, max_items).alias("sketch"),
    )
    merged = partials.groupBy(*keys).agg(
        F.sum("filled_count").alias("filled_count"),
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
    )
    # At most 1 / min_share values can reach the threshold, so requesting twice that many misses none.
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    return (
        merged.select(
            *keys, "filled_count", F.inline(top_k).alias(column, "row_estimate")
        )
        .filter(F.col("row_estimate") >= F.col("filled_count") * min_share)
        .select(*keys, column, "filled_count", "row_estimate")
    )
