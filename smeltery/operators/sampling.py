"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.ordered import top_n_per_group
from smeltery.runtime import materialize


def _exponential_variate(row_hash: Column, draw_index: Column) -> Column:
    """Derive a standard exponential variate from a row hash and a draw index."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_hash, draw_index), 11) + 1) / float(
        2**53
    )
    return -F.log(uniform)


def sample_per_group(
    df: DataFrame, group_key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each group without replacement, adding ``sample_no`` and ``population``.

    Each row gets a random priority from a hash of its content, so the sample does not depend on row order or
    partitioning. Duplicate rows need independent priorities, but only the lowest ``size`` of them can be selected.
    Those are generated directly, as order statistics of exponential variates (Rényi, 1953).
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    num_copies = F.col("_copies")
    priority = F.aggregate(
        F.sequence(F.lit(1), "_copy"),
        F.lit(0.0),
        lambda acc, draw_index: acc
        + _exponential_variate(F.col("_hash"), draw_index)
        / (num_copies - draw_index + 1),
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    candidates = (
        row_counts.withColumn("_hash", F.xxhash64(F.lit(seed), *hash_inputs))
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least(num_copies, F.lit(size))))
        )
        .withColumn("_priority", priority)
    )
    sampled = top_n_per_group(candidates, "sample_no", [group_key], ["_priority"], size)
    populations = row_counts.groupBy(F.col(group_key).alias("_group")).agg(
        F.sum(num_copies).alias("population")
    )
    other_columns = [name for name in df.columns if name != group_key]
    return sampled.join(
        populations, F.col(group_key).eqNullSafe(F.col("_group"))
    ).select(group_key, "sample_no", "population", *other_columns)
