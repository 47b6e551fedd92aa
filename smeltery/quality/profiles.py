"""Exact and approximate profiles of the source data, used to design the cleansing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.operators import profile, sketches
from smeltery.operators.checks import union_layers
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.profile import profile_tables
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize, small_tasks
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

SILVER_CATEGORICAL_COLUMNS = {
    CUSTOMERS: ("cst_gndr", "cst_marital_status"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
}
BRONZE_CATEGORICAL_COLUMNS = SILVER_CATEGORICAL_COLUMNS | {
    CATEGORIES: ("cat", "subcat", "maintenance")
}

TEXT_KEYS = {
    CUSTOMERS: ("cst_key",),
    PRODUCTS: ("prd_key",),
    SALES: ("sls_ord_num", "sls_prd_key"),
    DEMOGRAPHICS: ("cid",),
    LOCATIONS: ("cid",),
    CATEGORIES: ("id",),
}

AMOUNT_PERCENTILES = (1, 25, 50, 75, 99)

# Halfway between the 1% that must be reported and the 0.5% that must not, so estimation error cannot cross either.
HOT_KEY_MIN_FRACTION = 0.0075


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct values of every categorical column with their row counts, before and after cleansing."""
    layers = open_layers(spark, folder)
    return union_layers(
        bronze=profile_tables(
            profile.distinct_values, layers.bronze, BRONZE_CATEGORICAL_COLUMNS
        ),
        silver=profile_tables(
            profile.distinct_values, layers.silver, SILVER_CATEGORICAL_COLUMNS
        ),
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column: null count, exact distinct count, range and maximum string length."""
    layers = open_layers(spark, folder)
    # Keep tasks small because each one holds every distinct value it reads in memory.
    with small_tasks(spark):
        return materialize(
            profile.column_profile(
                {table: layers.bronze(table) for table in BRONZE_SCHEMAS}
            )
        )


def key_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the formats of the raw string keys, to diagnose join key mismatches between sources."""
    return profile_tables(
        profile.key_shapes, open_layers(spark, folder).bronze, TEXT_KEYS
    )


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well CRM and ERP customer keys overlap, before and after the ERP ids are cleaned."""
    layers = open_layers(spark, folder)
    overlaps = [
        prepend_literal_columns(
            profile.key_overlap(
                layers.bronze(CUSTOMERS), "cst_key", read(table), "cid"
            ),
            erp_table=table,
            key_form=form,
        )
        for table in (DEMOGRAPHICS, LOCATIONS)
        for form, read in (("raw", layers.bronze), ("cleaned", layers.silver))
    ]
    return union_all(overlaps).withColumnsRenamed(
        {"left_only": "crm_only", "right_only": "erp_only"}
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to identify keys and categorical columns cheaply."""
    columns_by_table = {table: schema.names for table, schema in BRONZE_SCHEMAS.items()}
    return profile_tables(
        sketches.distinct_estimates, open_layers(spark, folder).bronze, columns_by_table
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the cleaned line amounts per order year, to set outlier thresholds."""
    sales = open_layers(spark, folder).silver(SALES)
    amounts = sales.select(
        F.year("sls_order_dt").alias("order_year"), F.col("sls_sales").alias("amount")
    )
    quantiles = sketches.quantile_estimates(
        amounts, ["order_year"], "amount", AMOUNT_PERCENTILES
    )
    return quantiles.withColumnRenamed("row_count", "line_count")


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers and products with about 1% of the sales lines or more, such as catch-all accounts."""
    keys = {
        "sls_cust_id": F.col("sls_cust_id").cast("string"),
        "sls_prd_key": normalize_key("sls_prd_key"),
    }
    sales = open_layers(spark, folder).bronze(SALES)
    key_values = sales.withColumns(keys).unpivot(
        [], list(keys), "column_name", "key_value"
    )
    hot_keys = sketches.frequent_values(
        key_values, ["column_name"], "key_value", HOT_KEY_MIN_FRACTION
    )
    return hot_keys.withColumnRenamed("row_estimate", "line_estimate")
