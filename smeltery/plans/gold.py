"""Build and publish the gold star schema, using the target warehouse's silver tables where they exist."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.dimensional import (
    StarSchema,
    build_calendar,
    fact_rows,
    denormalize_star,
)
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, open_layers_with_fallback
from smeltery.plans.publishing import DIMENSIONS, commit_gold, get_gold_table, read_star
from smeltery.runtime import frees_scratch, scratch_space, run_concurrently
from smeltery.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, SALES
from smeltery.sources.warehouse import (
    Version,
    Warehouse,
    cluster_by_partition,
    full_refresh,
)

log = logging.getLogger(__name__)

STAR_CUSTOMER_COLUMNS = (
    "customer_id",
    "gender",
    "birthdate",
    "country",
    "marital_status",
)
STAR_PRODUCT_COLUMNS = (
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
)

# Metadata key marking a fact table that a stream appends to. Its rows bypass silver, so it cannot be rebuilt from there.
STREAMED = "streamed"


def stage_star(
    warehouse: Warehouse, layers: Layers, by_day: bool = False
) -> dict[str, Version]:
    """Stage both dimensions and the fact table without publishing them.

    ``by_day`` partitions the fact table by order date, which costs a shuffle but enables partition pruning.
    """
    customer_table, product_table, fact_table = (
        get_gold_table(warehouse, name) for name in (*DIMENSIONS, FACT_SALES)
    )
    staged_customers, staged_products, sales_df = run_concurrently(
        warehouse.spark,
        lambda: customer_table.stage(layers.dim_customers),
        lambda: product_table.stage(layers.dim_products),
        lambda: layers.silver(SALES),
    )
    fact_df = fact_rows(
        sales_df,
        product_table.read(staged_products),
        customer_table.read(staged_customers),
    )
    staged_fact = (
        fact_table.stage(cluster_by_partition(fact_df, "order_date"), "order_date")
        if by_day
        else fact_table.stage(fact_df)
    )
    return {
        DIM_CUSTOMERS: staged_customers,
        DIM_PRODUCTS: staged_products,
        FACT_SALES: staged_fact,
    }


def publish_star(
    warehouse: Warehouse, layers: Layers, by_day: bool = False
) -> StarSchema:
    """Rebuild both dimensions and the fact table, and publish them atomically."""
    commit_gold(warehouse, stage_star(warehouse, layers, by_day))
    return read_star(warehouse)


def publish_dimension(warehouse: Warehouse, name: str, layers: Layers) -> DataFrame:
    """Rebuild and publish one dimension, and return the stored rows.

    Surrogate keys are regenerated, so a published fact table is also rebuilt. Raises ``ValueError`` if it is streamed.
    """
    table = get_gold_table(warehouse, name)
    fact_version = get_gold_table(warehouse, FACT_SALES).version()
    if fact_version is None:
        dimension_df = (
            layers.dim_customers if name == DIM_CUSTOMERS else layers.dim_products
        )
        commit_gold(warehouse, {name: table.stage(dimension_df)})
    elif fact_version.notes.get(STREAMED):
        raise ValueError(f"The streamed fact depends on the present keys of {name}")
    else:
        publish_star(
            warehouse, layers, by_day=fact_version.partition_by == "order_date"
        )
    return table.read()


def rebuild_gold(warehouse: Warehouse, layers: Layers) -> None:
    """Rebuild the published star schema tables from current silver data, unless the fact table is streamed."""
    published_dimensions = [
        name for name in DIMENSIONS if get_gold_table(warehouse, name).exists()
    ]
    fact_version = get_gold_table(warehouse, FACT_SALES).version()
    if fact_version and fact_version.notes.get(STREAMED):
        log.warning(
            "The star of %s is fed by a stream, and does not follow silver",
            warehouse.folder,
        )
    elif fact_version:
        publish_star(
            warehouse, layers, by_day=fact_version.partition_by == "order_date"
        )
    else:
        for name in published_dimensions:
            publish_dimension(warehouse, name, layers)


@frees_scratch
def dim_customers(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the customer dimension from the CRM and both ERP tables, rebuilding any published fact table."""
    warehouse = Warehouse(spark, target)
    return publish_dimension(
        warehouse, DIM_CUSTOMERS, open_layers_with_fallback(warehouse, folder, as_of)
    )


@frees_scratch
def dim_products(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the dimension of current products with their categories, rebuilding any published fact table."""
    warehouse = Warehouse(spark, target)
    return publish_dimension(
        warehouse, DIM_PRODUCTS, open_layers_with_fallback(warehouse, folder, as_of)
    )


@frees_scratch
def dim_dates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a date dimension covering order, ship and due dates, for weekly or quarterly reporting."""
    warehouse = Warehouse(spark, target)
    sales_df = open_layers_with_fallback(warehouse, folder).silver(SALES)
    return full_refresh(build_calendar(sales_df), warehouse.table("gold", "dim_dates"))


@frees_scratch
def fact_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    by_day: bool = False,
) -> DataFrame:
    """Publish the sales fact table together with the dimensions it references."""
    warehouse = Warehouse(spark, target)
    return publish_star(
        warehouse, open_layers_with_fallback(warehouse, folder, as_of), by_day
    ).fact_sales


def sales_star(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    by_day: bool = False,
) -> DataFrame:
    """Publish the star schema and return sales denormalized with customer and product attributes."""
    warehouse = Warehouse(spark, target)
    with scratch_space(spark):
        star = publish_star(
            warehouse, open_layers_with_fallback(warehouse, folder, as_of), by_day
        )
    return denormalize_star(star, STAR_CUSTOMER_COLUMNS, STAR_PRODUCT_COLUMNS)
