"""Order-dependent calculations that do not require a whole group to fit in one task.

A window sends each group to a single task, and an unpartitioned window sends the whole table to one. These
operators use a plain window only after checking that no group is hot. Otherwise they range-partition the rows,
compute within each partition, and combine the results using per-partition summary rows.

``keys`` are columns or expressions; null is treated as a regular key. ``order`` lists sort expressions.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName, as_column
from smeltery.operators.joins import find_hot_keys
from smeltery.runtime import hot_rows, is_small, materialize, get_salt_bucket_count

_HELPER_COLUMNS = ("_group", "_slice", "_place", "_carried")


def has_hot_group(df: DataFrame, keys: Sequence[ColumnOrName]) -> bool:
    """Check by sampling whether any group is too large for one task. Small tables do not trigger a Spark job."""
    return (
        not is_small(df)
        and not find_hot_keys(df.select(_group_key_struct(keys)), ["_group"]).isEmpty()
    )


def _group_key_struct(keys: Sequence[ColumnOrName]) -> Column:
    fields = [
        as_column(key).alias(f"key_{index}")
        for index, key in enumerate(keys or [F.lit(0)])
    ]
    return F.struct(*fields).alias("_group")


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and the row position ``_place``.

    ``_place`` increases across all rows and is consecutive within a partition. The input partition ID is the
    last range key, so that even a run of identical rows can be split. The result is materialized because range
    boundaries are sampled and could change on recomputation.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    positions = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_origin").sortWithinPartitions(*order).withColumns(positions)
    )


def _range_partition_by_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    return _range_partition_and_sort(
        df.select("*", _group_key_struct(keys)), [*keys, *order]
    )


def add_global_row_number(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Add a gapless row number over all rows as the first column. Tied rows get consecutive numbers."""
    partitioned = _range_partition_and_sort(df, order)
    # Collects only one row per partition, regardless of table size.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    min_positions = {
        partition_id: min_position for partition_id, min_position, _ in partition_stats
    }
    sizes = {partition_id: count for partition_id, _, count in partition_stats}
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    offsets = [
        first_number - min_positions.get(partition_id, 0)
        for partition_id, first_number in enumerate(starts)
    ]
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return partitioned.select((F.col("_place") + offset).alias(name), *df.columns)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add ``running`` totals up to and including each row, and ``overall`` totals for its whole group.

    Both map output column names to the values to sum; nulls count as 0. With no ``keys``, the whole table is
    one group.
    """
    values = {
        name: F.zeroifnull(value)
        for name, value in {**running, **(overall or {})}.items()
    }

    def sum_over(name: str, value: ColumnOrName, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if name in running else Window.unboundedFollowing
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    if keys and not has_hot_group(df, keys):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: sum_over(name, value, group_window)
                for name, value in values.items()
            }
        )

    partitioned = _range_partition_by_group(df, keys, order)
    group_window = Window.partitionBy("_group")
    offsets = [
        (sum_over(name, name, group_window.orderBy("_slice")) - F.col(name)).alias(name)
        for name in values
    ]
    boundary_df = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            {"_carried": F.struct(*offsets), "_slices": F.count("*").over(group_window)}
        )
        .filter(F.col("_slices") > 1)
    )
    totals = {
        name: sum_over(name, value, _local_group_window())
        + F.zeroifnull(F.col("_carried")[name])
        for name, value in values.items()
    }
    return (
        _join_boundary_values(partitioned, boundary_df)
        .withColumns(totals)
        .drop(*_HELPER_COLUMNS)
    )


def add_group_row_number(
    df: DataFrame,
    name: str,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group's row count as ``group_size``."""
    return add_running_totals(
        df,
        keys,
        order,
        {name: F.lit(1)},
        {group_size: F.lit(1)} if group_size else None,
    )


def add_lead_value(
    df: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add ``value`` from the next row in the group, or null for the group's last row."""
    if keys and not has_hot_group(df, keys):
        return df.withColumn(
            name, F.lead(value).over(Window.partitionBy(*keys).orderBy(*order))
        )

    partitioned = _range_partition_by_group(df, keys, order)
    boundary_df = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.min_by(value, "_place").alias("_first"))
        .withColumn(
            "_carried",
            F.lead("_first").over(Window.partitionBy("_group").orderBy("_slice")),
        )
        .filter(F.isnotnull("_carried"))
    )
    is_last_local_row = F.lead("_place").over(_local_group_window()).isNull()
    lead_value = F.when(is_last_local_row, F.col("_carried")).otherwise(
        F.lead(value).over(_local_group_window())
    )
    return (
        _join_boundary_values(partitioned, boundary_df)
        .withColumn(name, lead_value)
        .drop(*_HELPER_COLUMNS)
    )


def _local_group_window() -> WindowSpec:
    """Return a window over a group's rows within a single range partition."""
    return Window.partitionBy("_group", "_slice").orderBy("_place")


def _join_boundary_values(df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Broadcast join the values carried across partition boundaries.

    Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    """
    return df.join(
        F.broadcast(boundary_df.select("_group", "_slice", "_carried")),
        ["_group", "_slice"],
        "left",
    )


def top_n_per_group(
    df: DataFrame,
    name: str,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in the column ``name``.

    Spark applies a small limit within each task before the shuffle, so a hot group shuffles only a few rows
    per task. For larger limits, hot groups are numbered using range partitioning.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_df = add_group_row_number(df, name, keys, order).filter(
            F.col(name) <= limit
        )
        return top_df.withColumn(name, F.col(name).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def explode_sequence(df: DataFrame, name: str, end_column: str) -> DataFrame:
    """Repeat each row with ``name`` running from 1 to a positive ``end_column``, splitting long ranges across tasks."""
    chunk_size = hot_rows(df.sparkSession)
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), end_column, F.lit(chunk_size)))
    )
    repartitioned = chunks.repartition(
        get_salt_bucket_count(df.sparkSession), *chunks.columns
    )
    numbers = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, end_column)
    )
    return repartitioned.withColumn(name, F.explode(numbers)).drop("_first")
