"""Dry runs of individual transformations on full tables, for inspecting a rule before using or changing it.

Nothing is persisted. Where a transformation rewrites a value, the raw and cleaned values are shown side by side.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions import codes, dates, keys, measures
from smeltery.operators import cleanse
from smeltery.operators.checks import sort_report
from smeltery.operators.history import filter_current_rows
from smeltery.operators.star import Dimension, resolve_surrogate_keys, surrogate_key
from smeltery.plans import cleansing, dimensional
from smeltery.plans.layers import DEFAULT_AS_OF, open_layers
from smeltery.sources.schemas import (
    CATEGORIES,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURE_COLUMNS,
)

# Default product keys for the end date preview.
PREVIEW_PRODUCT_KEYS = ("KI-FU-FU-70001-230", "NV-HL-HL-70002")


def _preview_raw_and_cleaned(
    spark: SparkSession,
    folder: str,
    table: str,
    raw_columns: Sequence[str],
    cleaned_expr: Column,
) -> DataFrame:
    return (
        open_layers(spark, folder)
        .bronze(table)
        .select(*raw_columns, cleaned_expr.alias("cleaned"))
    )


def preview_end_dates(
    spark: SparkSession, folder: str, products: Sequence[str] = PREVIEW_PRODUCT_KEYS
) -> DataFrame:
    """Show source and derived end dates side by side for the given raw product keys."""
    versions = cleanse.filter_keys(
        open_layers(spark, folder).bronze(PRODUCTS), "prd_key", products
    )
    return cleansing.rebuild_product_periods(versions, end="prd_end_dt_test").drop(
        "prd_cost", "prd_line"
    )


def preview_all_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show source and derived end dates side by side for every product version."""
    versions = open_layers(spark, folder).bronze(PRODUCTS)
    return cleansing.rebuild_product_periods(versions, end="prd_end_dt_test").drop(
        "prd_cost", "prd_line"
    )


def preview_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Show raw and repaired amount, price and quantity side by side for every sales line."""
    raw_columns = {
        "old_sales": "sls_sales",
        "old_price": "sls_price",
        "old_quantities": "sls_quantity",
    }
    lines = (
        open_layers(spark, folder)
        .bronze(SALES)
        .withColumns({alias: F.col(name) for alias, name in raw_columns.items()})
    )
    return cleansing.repair_measures(lines).select(*raw_columns, *raw_columns.values())


def preview_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Show each line's raw measures with its repaired amount."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        SALES,
        SALES_MEASURE_COLUMNS,
        measures.repair_amount(*SALES_MEASURE_COLUMNS),
    )


def preview_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Show each line's raw measures with its repaired quantity."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        SALES,
        SALES_MEASURE_COLUMNS,
        measures.repair_quantity(*SALES_MEASURE_COLUMNS),
    )


def preview_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Show each line's raw measures with its repaired price."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        SALES,
        SALES_MEASURE_COLUMNS,
        measures.repair_price(*SALES_MEASURE_COLUMNS),
    )


def preview_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show each integer order date with its parsed date."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        SALES,
        ["sls_ord_num", "sls_order_dt"],
        dates.parse_int_date("sls_order_dt"),
    )


def preview_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Show each product line code with its label."""
    label = codes.decode_codes("prd_line", cleansing.PRODUCT_LINES)
    return _preview_raw_and_cleaned(
        spark, folder, PRODUCTS, ["prd_id", "prd_line"], label
    )


def preview_coded_products(spark: SparkSession, folder: str) -> DataFrame:
    """Show the raw product versions with a known product line code, ignoring case and surrounding spaces."""
    versions = (
        open_layers(spark, folder)
        .bronze(PRODUCTS)
        .withColumn("code", F.trim("prd_line"))
    )
    return cleanse.filter_keys(versions, "code", list(cleansing.PRODUCT_LINES)).drop(
        "code"
    )


def preview_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Show each cost before and after missing values are filled."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        PRODUCTS,
        ["prd_id", "prd_cost"],
        codes.fill_missing("prd_cost", 0),
    )


def preview_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show each product start timestamp before and after truncation to a date."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        PRODUCTS,
        ["prd_id", "prd_start_dt"],
        dates.truncate_to_date("prd_start_dt"),
    )


def preview_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Show each raw product key with the category id and product number extracted from it."""
    raw_keys = (
        open_layers(spark, folder)
        .bronze(PRODUCTS)
        .select(F.col("prd_key").alias("raw_key"))
    )
    return cleanse.split_composite_key(raw_keys, "raw_key", cleansing.PRODUCT_KEY_PARTS)


def preview_erp_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Show each raw ERP gender value with its standardized label."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        DEMOGRAPHICS,
        ["cid", "gen"],
        codes.merge_synonyms("gen", cleansing.GENDER_SPELLINGS),
    )


def preview_birth_dates(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show each birth date before and after future dates are set to null."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        DEMOGRAPHICS,
        ["cid", "bdate"],
        dates.nullify_future_dates("bdate", as_of),
    )


def preview_demographic_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Show each ERP demographic id with and without its prefix."""
    return _preview_raw_and_cleaned(
        spark,
        folder,
        DEMOGRAPHICS,
        ["cid"],
        keys.strip_key_prefix("cid", cleansing.ERP_CUSTOMER_PREFIX),
    )


def preview_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Show each ERP location id with and without its hyphens."""
    return _preview_raw_and_cleaned(
        spark, folder, LOCATIONS, ["cid"], keys.remove_key_separator("cid")
    )


def preview_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Show each ERP country with its standardized name."""
    country = codes.standardize_values("cntry", cleansing.COUNTRY_SPELLINGS)
    return _preview_raw_and_cleaned(spark, folder, LOCATIONS, ["cid", "cntry"], country)


def preview_trimmed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Show each customer record's names before and after trimming."""
    name_columns = ["cst_firstname", "cst_lastname"]
    raw_columns = [F.col(name).alias(f"raw_{name}") for name in name_columns]
    return cleanse.trim_columns(
        open_layers(spark, folder)
        .bronze(CUSTOMERS)
        .select("cst_id", *raw_columns, *name_columns),
        name_columns,
    )


def preview_identified_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Show the raw customer records with a non-null id, which are the candidates for silver."""
    return cleanse.drop_null_keys(
        open_layers(spark, folder).bronze(CUSTOMERS), ["cst_id"]
    )


def preview_newest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Show the latest raw record for each customer id."""
    return cleansing.get_latest_customer_records(
        open_layers(spark, folder).bronze(CUSTOMERS)
    )


def preview_current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Show the current versions of the cleaned products."""
    return filter_current_rows(
        open_layers(spark, folder).silver(PRODUCTS), "prd_end_dt"
    ).select(*CLEANED_SCHEMAS[PRODUCTS].names)


def preview_product_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Show the full version history of the cleaned products, sorted by product and validity period."""
    columns = ["prd_key", "cat_id", "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost"]
    return sort_report(
        open_layers(spark, folder).silver(PRODUCTS).select(*columns), columns
    )


def preview_category_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Show the category joined to each product version, including historical versions."""
    layers = open_layers(spark, folder)
    versions = layers.silver(PRODUCTS).select("prd_id", "prd_key", "cat_id")
    return dimensional.enrich_products(versions, layers.silver(CATEGORIES))


def preview_customer_matches(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the ERP attributes joined to each customer."""
    layers = open_layers(spark, folder, as_of)
    customers = layers.silver(CUSTOMERS).select("cst_id", "cst_key", "cst_gndr")
    return dimensional.enrich_customers(
        customers, layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)
    )


def preview_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Show each customer's CRM and ERP gender with the resolved value."""
    source_columns = ["cst_gndr", "gen"]
    resolved_gender = codes.coalesce_known_values(source_columns).alias("gender")
    return preview_customer_matches(spark, folder).select(
        "cst_id", *source_columns, resolved_gender
    )


def preview_product_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Show the product key that each sales line's product number resolves to."""
    layers = open_layers(spark, folder)
    lines = layers.silver(SALES).select(
        "sls_ord_num", "sls_prd_key", F.col("sls_prd_key").alias("product_number")
    )
    products = Dimension(
        layers.dim_products, "sls_prd_key", "product_number", "product_key"
    )
    return resolve_surrogate_keys(lines, [products])


def preview_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys in date order to the cleaned sales lines, which have no source key."""
    lines = (
        open_layers(spark, folder).silver(SALES).select(*CLEANED_SCHEMAS[SALES].names)
    )
    return surrogate_key(lines, "line_key", ["sls_order_dt", "sls_ord_num"])
