"""Spark catalog registration, which exposes the stored tables to SQL users.

All tables are registered as external, so changing a catalog entry never deletes data.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Maps each partition value to its location.
Partitions = Mapping[str | None, str]

_RESERVED_NAMESPACE_COMMENT = "(a layer of a Smeltery warehouse)"


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _has_matching_schema(spark: SparkSession, name: str, schema: StructType) -> bool:
    catalog_columns = [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
    ]
    return catalog_columns == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]


def _release_table_name(spark: SparkSession, name: str, table_type: str | None) -> None:
    """Make a catalog name available. A managed table is renamed, because dropping it would delete its files."""
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type is not None:
        backup_name = f"{name}_replaced_{uuid.uuid4().hex[:8]}"
        log.warning("%s was a managed table; it is kept as %s", name, backup_name)
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")


def is_reserved(spark: SparkSession, namespace: str) -> bool:
    """Return whether a persistent warehouse has reserved the namespace for its tables."""
    return (
        spark.catalog.databaseExists(namespace)
        and _RESERVED_NAMESPACE_COMMENT
        in spark.catalog.getDatabase(namespace).description
    )


def create_namespace(
    spark: SparkSession, namespace: str, location: str, reserve: bool
) -> None:
    """Create a namespace if it does not exist. ``reserve`` adds a comment that stops scratch warehouses using it."""
    if not spark.catalog.databaseExists(namespace):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_to_sql_literal(location)}"
        )
    if reserve and not is_reserved(spark, namespace):
        comment = f"{spark.catalog.getDatabase(namespace).description} {_RESERVED_NAMESPACE_COMMENT}".strip()
        spark.sql(f"COMMENT ON NAMESPACE {namespace} IS {_to_sql_literal(comment)}")


def register_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register a Parquet directory as an external table. An existing definition with a different schema is replaced."""
    table_type = _get_table_type(spark, name)
    if table_type == "EXTERNAL" and _has_matching_schema(spark, name, schema):
        relocate_table(spark, name, location)
        return
    _release_table_name(spark, name, table_type)
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {_to_sql_literal(location)}"
    )


def relocate_table(spark: SparkSession, name: str, location: str) -> None:
    """Point a registered table at a new location with the same schema."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(location)}")


def register_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    column: str,
    partitions: Partitions,
) -> None:
    """Register a table partitioned by ``column``, using a staging name until all its partitions have been added."""
    staging_name = f"{name}_draft_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({column}) LOCATION {_to_sql_literal(location)}"
    )
    add_partitions(spark, staging_name, column, partitions)
    _release_table_name(spark, name, _get_table_type(spark, name))
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def add_partitions(
    spark: SparkSession, name: str, column: str, partitions: Partitions
) -> None:
    """Add partitions to a registered table."""
    clauses = [
        f"PARTITION ({column} = {_to_sql_literal(value)}) LOCATION {_to_sql_literal(path)}"
        for value, path in partitions.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def publish_sql_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a query over stored tables as a permanent view, replacing any existing definition."""
    table_type = _get_table_type(spark, name)
    if table_type != "VIEW":
        _release_table_name(spark, name, table_type)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_scan(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table or view by name, optionally selecting only the given columns."""
    df = spark.table(name)
    return df if columns is None else df.select(*columns)
