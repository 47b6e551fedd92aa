"""Column-level data profiling. Each profile scans its table once and aggregates before shuffling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from smeltery.functions.keys import normalize_key_if_string, key_format_pattern
from smeltery.functions.measures import total
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.runtime import create_literal_df


def _unpivot_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot([], list(columns), "column_name", "value")


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct value of each column. Values are compared exactly, and null counts as a value."""
    return (
        _unpivot_values(rows, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def key_shapes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per format pattern of each key column, with the minimum value as an example."""
    return (
        _unpivot_values(rows, columns)
        .groupBy("column_name", key_format_pattern("value").alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )


def key_overlap(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    exact: bool = False,
) -> DataFrame:
    """Count the distinct non-null keys found on the left only, on the right only and on both sides."""

    def tag_keys(rows: DataFrame, key: str, is_left: bool) -> DataFrame:
        return rows.select(
            normalize_key_if_string(rows, key, exact).alias("key"),
            F.lit(is_left).alias("is_left"),
        )

    all_keys = tag_keys(left, left_key, True).unionByName(
        tag_keys(right, right_key, False)
    )
    key_presence = (
        all_keys.filter(F.isnotnull("key"))
        .groupBy("key")
        .agg(
            F.bool_or("is_left").alias("in_left"),
            F.bool_or(~F.col("is_left")).alias("in_right"),
        )
    )
    return key_presence.agg(
        F.count_if(~F.col("in_right")).alias("left_only"),
        F.count_if(~F.col("in_left")).alias("right_only"),
        F.count_if(F.col("in_left") & F.col("in_right")).alias("in_both"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of several tables: row, null and exact distinct counts, min, max and max string length.

    All columns are unpivoted into a single aggregation, with one value column per data type, so that min and
    max use the type's native ordering before being cast to string.
    """
    dtypes = dict.fromkeys(
        [
            StringType(),
            *(field.dataType for rows in tables.values() for field in rows.schema),
        ]
    )
    value_columns = {dtype: f"_slot_{index}" for index, dtype in enumerate(dtypes)}
    qualified_names = [
        (table, name) for table, rows in tables.items() for name in rows.columns
    ]
    column_ids = {
        qualified_name: column_id
        for column_id, qualified_name in enumerate(qualified_names)
    }
    typed_nulls = {dtype: F.lit(None).cast(dtype) for dtype in value_columns}

    def unpivot_table(table: str, rows: DataFrame) -> DataFrame:
        stack_args = []
        for field in rows.schema:
            stack_args.append(F.lit(column_ids[table, field.name]))
            stack_args.extend(
                field.name if dtype == field.dataType else typed_nulls[dtype]
                for dtype in value_columns
            )
        return rows.select(
            F.stack(F.lit(len(rows.columns)), *stack_args).alias(
                "_column", *value_columns.values()
            )
        )

    is_not_null = F.coalesce(
        *[F.when(F.isnotnull(name), True) for name in value_columns.values()],
        F.lit(False),
    )
    profiles = (
        union_all(unpivot_table(table, rows) for table, rows in tables.items())
        .groupBy("_column", *value_columns.values())
        .count()
        .groupBy("_column")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(~is_not_null, F.col("count"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.coalesce(
                *[
                    _cast_to_string(F.min(name), dtype)
                    for dtype, name in value_columns.items()
                ]
            ).alias("min_value"),
            F.coalesce(
                *[
                    _cast_to_string(F.max(name), dtype)
                    for dtype, name in value_columns.items()
                ]
            ).alias("max_value"),
            F.max(F.length(value_columns[StringType()])).alias("max_length"),
        )
    )
    all_columns_df = create_literal_df(
        profiles.sparkSession,
        [
            (column_id, *qualified_name)
            for qualified_name, column_id in column_ids.items()
        ],
        "_column int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        all_columns_df.join(profiles, "_column", "left")
        .drop("_column")
        .fillna(0, count_columns)
    )


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1) if isinstance(dtype, TimestampNTZType) else text
    )


def profile_tables(
    profile_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    read_table: Callable[[str], DataFrame],
    columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run a profile or check on selected columns of each table and union the results, labelled by ``table_name``."""
    return union_all(
        prepend_literal_columns(profile_fn(read_table(table), names), table_name=table)
        for table, names in columns.items()
    )
