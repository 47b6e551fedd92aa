"""Row-level detail for the violations counted in the quality reports, used to correct the source data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import format_int_date
from smeltery.functions.keys import normalize_key, strip_key_prefix
from smeltery.operators import checks
from smeltery.operators.checks import union_layers
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.history import filter_current_rows
from smeltery.operators.joins import Lookup
from smeltery.operators.profile import profile_tables
from smeltery.plans.cleansing import CUSTOMER_ATTRIBUTES, ERP_CUSTOMER_PREFIX
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, open_layers
from smeltery.quality import assertions
from smeltery.quality.assertions import LATER_DATES, ORDER_DATE, PRIMARY_KEYS
from smeltery.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)


def _check_bronze_and_silver(
    layers: Layers, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_layers(
        bronze=check(layers.bronze(table)), silver=check(layers.silver(table))
    )


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """List string values with leading or trailing spaces, before and after cleansing."""
    layers = open_layers(spark, folder)
    return union_layers(
        bronze=profile_tables(
            checks.check_whitespace,
            layers.bronze,
            assertions.BRONZE_WHITESPACE_CHECK_COLUMNS,
        ),
        silver=profile_tables(
            checks.check_whitespace,
            layers.silver,
            assertions.SILVER_WHITESPACE_CHECK_COLUMNS,
        ),
    )


def check_costs(spark: SparkSession, folder: str) -> DataFrame:
    """List product versions whose cost is missing or negative, before and after cleansing."""

    def find_violations(products: DataFrame) -> DataFrame:
        return checks.check_non_negative(products, "prd_cost").select(
            "prd_id", "prd_key", "prd_cost"
        )

    return _check_bronze_and_silver(
        open_layers(spark, folder), PRODUCTS, find_violations
    )


def check_prices(spark: SparkSession, folder: str) -> DataFrame:
    """List sales lines whose price is missing or negative, before and after cleansing."""

    def find_violations(sales: DataFrame) -> DataFrame:
        return checks.check_non_negative(sales, "sls_price").select(
            "sls_ord_num", "sls_prd_key", "sls_price"
        )

    return _check_bronze_and_silver(open_layers(spark, folder), SALES, find_violations)


def check_period_order(spark: SparkSession, folder: str) -> DataFrame:
    """List product versions that end before they start, in the source and after validity periods are rebuilt."""
    period_columns = ("prd_start_dt", "prd_end_dt")

    def find_violations(products: DataFrame) -> DataFrame:
        timestamps = [F.col(name).cast("timestamp_ntz") for name in period_columns]
        return checks.check_period_order(products, *period_columns).select(
            "prd_id", "prd_key", "prd_nm", *timestamps
        )

    return _check_bronze_and_silver(
        open_layers(spark, folder), PRODUCTS, find_violations
    )


def check_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List raw sales dates that are out of range or are not valid calendar dates."""
    return checks.check_int_dates(
        open_layers(spark, folder).bronze(SALES),
        SALES_DATE_COLUMNS,
        keep=["sls_ord_num"],
    )


def check_date_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """List sales lines ordered after their ship or due date, before and after cleansing."""
    layers = open_layers(spark, folder)

    def find_violations(sales: DataFrame) -> DataFrame:
        violations = checks.check_date_sequence(sales, ORDER_DATE, LATER_DATES)
        return violations.select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", *SALES_DATE_COLUMNS
        )

    int_dates = {name: format_int_date(name) for name in SALES_DATE_COLUMNS}
    return union_layers(
        bronze=find_violations(layers.bronze(SALES)),
        silver=find_violations(layers.silver(SALES)).withColumns(int_dates),
    )


def check_measures(spark: SparkSession, folder: str) -> DataFrame:
    """List missing, non-positive or inconsistent measures in sorted order, before and after cleansing."""

    def find_violations(sales: DataFrame) -> DataFrame:
        return checks.check_measures(sales, *SALES_MEASURE_COLUMNS).select(
            *SALES_MEASURE_COLUMNS
        )

    violations = _check_bronze_and_silver(
        open_layers(spark, folder), SALES, find_violations
    )
    return checks.sort_report(violations, ["layer", *SALES_MEASURE_COLUMNS])


def check_future_dates(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List ERP customers whose birth date is after ``as_of``."""
    demographics = open_layers(spark, folder).bronze(DEMOGRAPHICS)
    return checks.check_future_dates(demographics, "bdate", as_of).select(
        "cid", "bdate"
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate or null customer and product ids, before and after cleansing."""
    layers = open_layers(spark, folder)

    def find_violations(df: DataFrame, keys: list[str]) -> DataFrame:
        return checks.key_violations(df, keys).withColumnRenamed(keys[0], "key_value")

    keys = {table: [key] for table, key in PRIMARY_KEYS.items()}
    return union_layers(
        bronze=profile_tables(find_violations, layers.bronze, keys),
        silver=profile_tables(find_violations, layers.silver, keys),
    )


def duplicate_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List customer records with a duplicate or null id. Deduplication keeps the record ranked first."""
    customers = open_layers(spark, folder).bronze(CUSTOMERS)
    return checks.find_duplicate_rows(
        customers, ["cst_id"], "cst_create_date", CUSTOMER_ATTRIBUTES
    )


def duplicate_demographic_rows(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List cleaned ERP records with a duplicate or null id. Duplicates cause fan-out in the customer join."""
    demographics = (
        open_layers(spark, folder, as_of)
        .silver(DEMOGRAPHICS)
        .select("cid", "bdate", "gen")
    )
    return checks.find_duplicate_rows(demographics, ["cid"], "bdate", ["cid", "gen"])


def orphan_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    """List raw sales lines whose product number matches no product version."""
    layers = open_layers(spark, folder)
    return checks.find_orphan_rows(
        layers.bronze(SALES), assertions.build_product_lookup(layers)
    )


def orphan_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List raw sales lines whose customer id is not among the cleaned customers."""
    layers = open_layers(spark, folder)
    return checks.find_orphan_rows(
        layers.bronze(SALES), assertions.build_customer_lookup(layers)
    )


def orphan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """List ERP location ids that match no CRM customer even after their hyphens are removed."""
    return assertions.find_orphan_location_ids(open_layers(spark, folder))


def orphan_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """List ERP demographic ids that match no CRM customer even after their prefix is removed.

    The anti join is not null-aware, so a null customer number does not suppress the results.
    """
    layers = open_layers(spark, folder)
    cleaned_id = strip_key_prefix("cid", ERP_CUSTOMER_PREFIX)
    customer_lookup = Lookup(layers.silver(CUSTOMERS), "cid", "cst_key")
    return checks.find_orphan_normalized_keys(
        layers.bronze(DEMOGRAPHICS), cleaned_id, customer_lookup, null_aware=False
    )


def customers_without_location(spark: SparkSession, folder: str) -> DataFrame:
    """List customers with no ERP location, and therefore no country in gold."""
    layers = open_layers(spark, folder)
    customers = layers.silver(CUSTOMERS).select("cst_id", "cst_key")
    return checks.find_orphan_rows(
        customers, Lookup(layers.silver(LOCATIONS), "cst_key", "cid"), null_aware=False
    )


def orphan_categories(spark: SparkSession, folder: str) -> DataFrame:
    """List category ids of current products that are missing from the lookup, and lookup ids that are unused."""
    layers = open_layers(spark, folder)
    used_ids = filter_current_rows(layers.silver(PRODUCTS), "prd_end_dt").select(
        normalize_key("cat_id").alias("category_id")
    )
    lookup_ids = layers.bronze(CATEGORIES).select(
        normalize_key("id").alias("category_id")
    )
    return (
        union_all(
            [
                prepend_literal_columns(used_ids, is_listed=False),
                prepend_literal_columns(lookup_ids, is_listed=True),
            ]
        )
        .filter(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(F.count("*").alias("row_count"), F.count_if("is_listed").alias("listings"))
        .filter(F.col("listings").isin(F.lit(0), F.col("row_count")))
        .select(
            "category_id",
            F.when(F.col("listings") == 0, "not_in_lookup")
            .otherwise("unused")
            .alias("problem"),
            "row_count",
        )
    )


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate business keys in the dimensions, which cause fan-out when joined to sales."""
    layers = open_layers(spark, folder)

    def find_duplicate_keys(dimension: str, df: DataFrame, key: str) -> DataFrame:
        duplicate_keys = checks.join_fanout(df, [key])
        return prepend_literal_columns(
            duplicate_keys.select(
                F.col(key).cast("string").alias("business_key"), "duplicates"
            ),
            dimension=dimension,
        )

    customer_duplicates = find_duplicate_keys(
        DIM_CUSTOMERS, layers.customer_rows, "customer_id"
    )
    return customer_duplicates.unionByName(
        find_duplicate_keys(DIM_PRODUCTS, layers.product_rows, "product_number")
    )


def star_integrity(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List fact rows with no match in the product or customer dimension."""
    star = open_layers(spark, folder, as_of).star
    return checks.star_integrity(
        star.fact_sales,
        missing_product=Lookup(star.dim_products, "product_key", "product_key"),
        missing_customer=Lookup(star.dim_customers, "customer_key", "customer_key"),
    )
