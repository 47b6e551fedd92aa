"""Ingest individual sources across all deliveries. Malformed lines are rejected, and no error threshold applies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime import frees_scratch, create_literal_df, run_concurrently
from smeltery.sources.delimited import csv_ingest
from smeltery.sources.delivered import DeliveredFiles, open_deliveries
from smeltery.sources.deliveries import Delivery, find_deliveries
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DELIVERED_SCHEMAS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.warehouse import Warehouse, full_refresh


def ingest_by_delivery(
    warehouse: Warehouse, deliveries: Sequence[Delivery], source: str
) -> DataFrame:
    """Write a source's typed rows and rejected lines, partitioned by delivery date, and return all stored rows.

    Reloading a delivery overwrites its partition and leaves the other partitions unchanged.
    """
    spark = warehouse.spark
    table = warehouse.table("bronze", f"{source}_by_delivery")
    quarantine = warehouse.table("quarantine", f"{source}_lines")
    if delivery_dates := [
        delivery.delivery_date for delivery in deliveries if source in delivery.paths
    ]:
        inspection = DeliveredFiles(spark, deliveries, [source]).inspection
        run_concurrently(
            spark,
            lambda: table.replace_partitions(
                inspection.accepted_rows(source),
                "delivery_date",
                emptied=delivery_dates,
            ),
            lambda: quarantine.replace_partitions(
                inspection.rejected_lines(), "delivery_date", emptied=delivery_dates
            ),
        )
    else:
        table.declare(DELIVERED_SCHEMAS[source], "delivery_date")
    return table.read()


@frees_scratch
def ingest_customer_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the delivered customer files as typed raw rows, preserving whitespace, quotes and case."""
    return ingest_by_delivery(
        Warehouse(spark, target), find_deliveries(spark, folder, CUSTOMERS), CUSTOMERS
    )


@frees_scratch
def ingest_sales_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the delivered sales files into a typed raw table partitioned by delivery date."""
    return ingest_by_delivery(
        Warehouse(spark, target), find_deliveries(spark, folder, SALES), SALES
    )


def read_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product files from all deliveries as typed rows, without writing to the warehouse."""
    deliveries = find_deliveries(spark, folder, PRODUCTS)
    if paths := [
        delivery.paths[PRODUCTS]
        for delivery in deliveries
        if delivery.has_files(spark, PRODUCTS)
    ]:
        return csv_ingest(spark, paths, BRONZE_SCHEMAS[PRODUCTS], max_errors=None)
    return create_literal_df(spark, [], BRONZE_SCHEMAS[PRODUCTS])


@frees_scratch
def ingest_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate every delivered line against its declared schema, and quarantine those that cannot be loaded."""
    rejected_df = open_deliveries(spark, folder).rejected_lines()
    return full_refresh(
        rejected_df, Warehouse(spark, target).table("quarantine", "ingest_rejects")
    )
