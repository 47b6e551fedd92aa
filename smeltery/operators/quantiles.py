"""Exact quantiles, computed from counts per distinct value to avoid collecting a group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import integer_divide
from smeltery.operators.ordered import add_running_totals


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Given a ``count`` per group and value, add the cumulative count ``_up_to`` and the group total ``_in_group``."""
    return add_running_totals(
        counts, keys, [value_column], {"_up_to": "count"}, {"_in_group": "count"}
    )


def percentile_from_counts(value_column: str, percent: int) -> Column:
    """Aggregate ``add_cumulative_counts`` output to the value at ascending rank ceil(n * percent / 100)."""
    return F.min(
        F.when(
            F.col("_up_to") * 100 >= F.col("_in_group") * percent, F.col(value_column)
        )
    )


def add_rank_scores(df: DataFrame, levels: int, **measures: Column) -> DataFrame:
    """Add a score from 1 to ``levels`` for each integer measure, in a column named after its keyword.

    The score is 1 + floor(levels * w / n), where w of the n rows have a strictly lower value, so ties get the same
    score. Only the minimum value for each score is collected; the rows are then scored without a shuffle.
    """
    values = df.select(
        *[measure.cast("bigint").alias(name) for name, measure in measures.items()]
    )
    counts = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    count_below = F.col("_up_to") - F.col("count")
    score = (1 + integer_divide(levels * count_below, F.col("_in_group"))).alias(
        "score"
    )
    cutoffs = (
        add_cumulative_counts(counts, ["measure"], "value")
        .groupBy("measure", score)
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for name, level, min_value in sorted(cutoffs):
        scores[name] = F.when(measures[name] >= min_value, level).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
