"""Change tracking: snapshot diffs between deliveries, customer history, and point-in-time product costs."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.history import build_change_periods, join_as_of, latest_per_key
from smeltery.plans.cleansing import CUSTOMER_ATTRIBUTES, standardize_customers
from smeltery.plans.layers import read_customer_records, open_layers
from smeltery.runtime import create_literal_df, materialize
from smeltery.sources.delivered import open_deliveries
from smeltery.sources.schemas import CUSTOMERS, PRODUCTS, SALES

VERSION_COLUMNS = ("prd_start_dt", "prd_id", "prd_cost", "prd_line")


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Diff two snapshots with unique keys, returning ``change_type`` and, for updates, ``changed_columns``."""
    before = old_df.select(*keys, F.struct(*compare_cols).alias("old"))
    after = new_df.select(*keys, F.struct(*compare_cols).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_cols = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in compare_cols
    ]
    return (
        before.join(after, list(keys), "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            *keys,
            change_type.alias("change_type"),
            F.when(change_type == "update", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Derive customer inserts, updates and deletes by comparing each full delivery with the previous one."""
    deliveries = open_deliveries(spark, folder, [CUSTOMERS])
    dates = deliveries.dates
    date_pairs = create_literal_df(
        spark, pairwise(dates), "delivery_date date, next_delivery date"
    )

    records = drop_null_keys(deliveries.accepted_rows(CUSTOMERS), ["cst_id"])
    keys = ["delivery_date", "cst_id"]
    latest_records = latest_per_key(
        records, keys, "cst_create_date", CUSTOMER_ATTRIBUTES
    )
    snapshots = materialize(standardize_customers(latest_records))

    previous = snapshots.join(date_pairs, "delivery_date").withColumn(
        "delivery_date", F.col("next_delivery")
    )
    current = snapshots.filter(F.col("delivery_date").isin(dates[1:]))
    return diff_snapshots(
        previous, current, keys, [*CUSTOMER_ATTRIBUTES, "cst_create_date"]
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 customer history, with one validity period per attribute change."""
    keys = ["cst_id", "cst_create_date"]
    records = drop_null_keys(
        read_customer_records(folder, open_layers(spark, folder)), keys
    )
    daily_records = standardize_customers(
        latest_per_key(records, keys, "cst_create_date", CUSTOMER_ATTRIBUTES)
    )
    return build_change_periods(
        daily_records, "cst_id", "cst_create_date", CUSTOMER_ATTRIBUTES
    )


def join_effective_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join cleaned sales lines to the cleaned product version effective on the order date.

    Rebuilt validity periods have no gaps. After excluding versions superseded on their start date, the
    effective version is therefore the latest one starting on or before the order date.
    """
    has_valid_period = F.isnull("prd_end_dt") | (
        F.col("prd_end_dt") >= F.col("prd_start_dt")
    )
    versions = products.filter(has_valid_period).select("prd_key", *VERSION_COLUMNS)
    return join_as_of(
        sales, "sls_prd_key", "sls_order_dt", versions, "prd_key", "prd_start_dt"
    )


def sales_at_version(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each sale with the product version and cost effective on its order date."""
    layers = open_layers(spark, folder)
    sales = layers.silver(SALES).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    return join_effective_product_version(sales, layers.silver(PRODUCTS))
