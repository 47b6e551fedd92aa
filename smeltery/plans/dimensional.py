"""The star schema: a customer dimension, a dimension of current products, and the sales fact table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.codes import coalesce_known_values
from smeltery.functions.dates import format_int_date, month_of
from smeltery.operators.history import filter_current_rows
from smeltery.operators.joins import Lookup, enrich_master, lookup_join
from smeltery.operators.star import Dimension, resolve_surrogate_keys, surrogate_key
from smeltery.sources.schemas import FACT_SCHEMA, SALES_DATE_COLUMNS

# Maps silver sales columns to their business names.
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shippin_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Leading sort columns for surrogate key assignment. The remaining columns break ties.
CUSTOMER_ORDER = ("customer_id",)
PRODUCT_ORDER = ("start_date", "product_number")


class StarSchema(NamedTuple):
    """A fact table and the two dimensions it references."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def enrich_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich the CRM customer master data with birth date, gender and country from the ERP."""
    erp_dfs = [
        demographics.select("cid", "bdate", "gen"),
        locations.select("cid", "cntry"),
    ]
    return enrich_master(customers, [Lookup(df, "cst_key", "cid") for df in erp_dfs])


def customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without surrogate keys. The CRM gender takes precedence when known."""
    return enrich_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        coalesce_known_values(["cst_gndr", "gen"]).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"),
    )


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category, subcategory and maintenance flag to product versions."""
    return lookup_join(
        products,
        Lookup(categories.select("id", "cat", "subcat", "maintenance"), "cat_id", "id"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without surrogate keys, using the current version of each product."""
    return enrich_products(
        filter_current_rows(products, "prd_end_dt"), categories
    ).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def add_customer_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a surrogate key to the output of ``customer_rows``, ordered by customer ID."""
    return surrogate_key(df, "customer_key", CUSTOMER_ORDER)


def add_product_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a surrogate key to the output of ``product_rows``, ordered by start date and product number."""
    return surrogate_key(df, "product_key", PRODUCT_ORDER)


def fact_rows(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from cleaned sales lines, retaining the extra columns in ``keep``.

    Sales join to the current product version regardless of order date.
    """
    dimensions = [
        Dimension(dim_products, "sls_prd_key", "product_number", "product_key"),
        Dimension(dim_customers, "sls_cust_id", "customer_id", "customer_key"),
    ]
    return (
        resolve_surrogate_keys(sales, dimensions)
        .withColumnsRenamed(SALES_COLUMN_MAPPING)
        .select(*FACT_SCHEMA.names, *keep)
    )


def build_calendar(sales: DataFrame) -> DataFrame:
    """Build a date dimension covering every month with an order, ship or due date in the cleaned sales.

    A continuous range would span millennia because of outlier years such as 1899 and 9999. A week is identified by
    both ``iso_year`` and ``iso_week``, since the ISO year can differ from the calendar year around New Year.
    """
    months = (
        sales.select(
            F.explode(F.array(*map(month_of, SALES_DATE_COLUMNS))).alias("first_day")
        )
        .dropna()
        .distinct()
    )
    dates = months.select(
        F.explode(F.sequence("first_day", F.last_day("first_day"))).alias(
            "calendar_date"
        )
    )
    date_col = F.col("calendar_date")
    return dates.select(
        format_int_date(date_col).alias("date_key"),
        date_col,
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
        F.extract(F.lit("YEAROFWEEK"), date_col).alias("iso_year"),
        F.weekofyear(date_col).alias("iso_week"),
        (F.weekday(date_col) + 1).alias("iso_weekday"),
        (F.weekday(date_col) >= 5).alias("is_weekend"),
    )


def attribute_lookup(
    dimension: DataFrame, join_key: str, dimension_key: str, attributes: Sequence[str]
) -> Lookup:
    """Build a lookup that adds only ``attributes``, which may include the dimension key itself."""
    return Lookup(
        dimension.select(F.col(dimension_key).alias("_found_by"), *attributes),
        join_key,
        "_found_by",
    )


def denormalize_star(
    star: StarSchema,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Join the requested dimension columns to every fact row, skipping joins that would add no columns."""
    lookups = []
    for dimension, join_key, requested_columns in (
        (star.dim_customers, "customer_key", customer_columns),
        (star.dim_products, "product_key", product_columns),
    ):
        if attributes := [name for name in requested_columns if name != join_key]:
            lookups.append(
                attribute_lookup(dimension, join_key, join_key, attributes)._replace(
                    is_unique=True, is_stored=True
                )
            )
    return enrich_master(star.fact_sales, lookups)
