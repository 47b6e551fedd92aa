"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.runtime import HOT_ROWS_SETTING
from smeltery.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)
from smeltery.specs import get_job_sql

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}

# Exercise the large-data code paths with a few dozen rows: disable automatic broadcast joins and
# shuffle partition coalescing, and treat a key with four rows as a hot key.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_ROWS_SETTING: "3",
}

# One valid synthetic line for each source.
VALID_LINES = {
    CUSTOMERS: ["1,K1,Ana,Bo,S,,2020-01-01"],
    PRODUCTS: ["1,AA-BB-P1,Tent,5,M,2020-01-01,"],
    SALES: ["W1,P1,1,20240101,20240105,20240110,20,2,10"],
    DEMOGRAPHICS: ["NASK1,1980-05-05,female"],
    LOCATIONS: ["K-1,DE"],
    CATEGORIES: ["AA_BB,Camp,Tents,Yes"],
}


class CapturedWrite(NamedTuple):
    """The output path, physical plan and session configuration captured at the time of a write."""

    path: str
    plan: str
    settings: Mapping[str, str]

    def sorts_by_partition(self) -> bool:
        """Return whether Spark would sort each task's rows before writing them to multiple partitions."""
        return int(self.settings.get("spark.sql.maxConcurrentOutputFileWriters", 0)) < 2

    def split_bytes(self) -> int:
        """Return the maximum input split size per task, in bytes."""
        return int(self.settings.get("spark.sql.files.maxPartitionBytes", 128 * 2**20))


def get_data_folder(scale_factor: str) -> str:
    """Return the folder of the supplied tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_raw(folder: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write tuples to a folder of raw Parquet tables. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_landing_files(
    landing_folder: Path,
    delivery_date: date,
    lines_by_table: Mapping[str, Sequence[str]],
) -> None:
    """Write one CSV file with a header to the landing folder for each given source."""
    for table, lines in lines_by_table.items():
        folder = (
            landing_folder / f"delivery_date={delivery_date}" / f"source_name={table}"
        )
        folder.mkdir(parents=True)
        (folder / "extract.csv").write_text(
            "\n".join([",".join(RAW_SCHEMAS[table].names), *lines])
        )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a task that raises, so writing the DataFrame fails after other tasks have written their output."""
    first_field = df.schema[0]
    error_col = (
        F.raise_error("This task fails for the test")
        .cast(first_field.dataType)
        .alias(first_field.name)
    )
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(error_col),
        allowMissingColumns=True,
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_sql_rows(folder: str, query_name: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB and return the selected columns or expressions."""
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({get_job_sql(query_name)})"
        ).fetchall()


def get_duckdb_dtypes(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the column names and types of a DuckDB relation in ``DataFrame.dtypes`` format."""
    spark_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in relation.types
    ]
    return list(zip(relation.columns, spark_types, strict=True))


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, including duplicates, with a tolerance for doubles."""
    with connect_duckdb(folder) as connection:
        connection.sql(sql).create("expected")
        connection.from_arrow(result_df.toArrow()).create("actual")
        assert result_df.dtypes == get_duckdb_dtypes(connection.table("expected"))

        order_by = ", ".join(
            f'"{name}"'
            for name, dtype in sorted(
                result_df.dtypes, key=lambda field: field[1] == "double"
            )
        )
        match_condition = " AND ".join(
            f'(a."{name}" IS NOT DISTINCT FROM e."{name}"'
            + (
                f' OR abs(a."{name}" - e."{name}") <= 1e-9 * (1 + abs(e."{name}")))'
                if dtype == "double"
                else ")"
            )
            for name, dtype in result_df.dtypes
        )
        mismatches = connection.sql(f"""
            SELECT a::VARCHAR, e::VARCHAR
            FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_no FROM actual) AS a
            FULL JOIN (SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_no FROM expected) AS e
                ON a.row_no = e.row_no
            WHERE (a.row_no = e.row_no AND {match_condition}) IS NOT TRUE
            ORDER BY coalesce(a.row_no, e.row_no)
            LIMIT 2
        """).fetchall()
        assert (
            not mismatches
        ), f"The first differing rows, as (actual, expected): {mismatches}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
