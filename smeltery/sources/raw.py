"""Raw tables stored as Parquet, with one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources import files
from smeltery.sources.schemas import RAW_SCHEMAS


def has_raw_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Check whether a raw table exists in a folder."""
    return files.exists(spark, f"{folder}/{table}.parquet")


def read_raw(
    spark: SparkSession, folder: str, table: str, *extra_tables: str
) -> DataFrame:
    """Read a raw table using its declared schema, together with any extra tables that share that schema."""
    paths = [f"{folder}/{name}.parquet" for name in (table, *extra_tables)]
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(*paths)
