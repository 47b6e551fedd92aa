"""Small jobs that load typed tables into the warehouse and query it by catalog name."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.cleanse import add_load_timestamp
from smeltery.operators.history import filter_current_rows
from smeltery.plans.layers import DEFAULT_AS_OF, open_layers
from smeltery.plans.silver import silver_customers
from smeltery.sources.catalog import publish_view, table_scan
from smeltery.sources.raw import read_raw
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from smeltery.sources.warehouse import Warehouse, full_refresh, overwrite_with_schema


def load_customer_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite bronze customers with a Parquet extract, enforcing the declared types and string length limit."""
    table = Warehouse(spark, target).table("bronze", CUSTOMERS)
    return overwrite_with_schema(
        spark.read.parquet(f"{folder}/{CUSTOMERS}.parquet"),
        table,
        BRONZE_SCHEMAS[CUSTOMERS],
    )


def load_sales_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite bronze sales with a Parquet extract that is already typed."""
    return full_refresh(
        read_raw(spark, folder, SALES), Warehouse(spark, target).table("bronze", SALES)
    )


def stamp_sales_delta(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Add a load timestamp to the sales delta."""
    return add_load_timestamp(read_raw(spark, folder, SALES_DELTA), as_of)


def publish_cost_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a session view of the product versions and a derived view of the current costs."""
    versions = publish_view(
        open_layers(spark, folder).silver(PRODUCTS), "product_versions"
    )
    return publish_view(
        filter_current_rows(versions, "prd_end_dt").select(
            "prd_key", "prd_nm", "prd_cost"
        ),
        "cost_list",
    )


def customer_directory(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Reload silver customers and read back their ids and names through the catalog."""
    warehouse = Warehouse(spark, target)
    silver_customers(spark, folder, warehouse.folder)
    return table_scan(
        spark,
        warehouse.table("silver", CUSTOMERS).name,
        ["cst_id", "cst_firstname", "cst_lastname"],
    )
