"""Surrogate key management across loads: stable key assignment, fact backfills and key drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.incremental.deltas import fingerprint, noting_merge
from smeltery.incremental.star import LAST_KEY, last_key
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.joins import Lookup, lookup_join, find_unknown_keys
from smeltery.operators.star import surrogate_key
from smeltery.plans.cleansing import clean_products, clean_sales
from smeltery.plans.dimensional import add_product_surrogate_key, product_rows
from smeltery.runtime import frees_scratch, run_concurrently
from smeltery.sources.raw import has_raw_table, read_raw
from smeltery.sources.schemas import (
    CATEGORIES,
    CLEANED_SCHEMAS,
    CUSTOMER_DELTA,
    CUSTOMERS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
)
from smeltery.sources.warehouse import Table, Warehouse, concurrent_partition_writers

# Keyed sales are partitioned by the load that resolved their customer key; the value is null for unresolved lines.
RESOLVED_LOAD_COLUMN = "settled_in_load"


def customer_key_map(warehouse: Warehouse) -> Table:
    """Return the table mapping each ``customer_id`` to its ``customer_key`` and the ``first_load`` it appeared in."""
    return warehouse.table("gold", "customer_keys")


def extend_key_map(key_map: Table, records: DataFrame) -> int:
    """Assign the next surrogate keys to new customer ids, in id order, and return the load number.

    Load numbers start at 1. A previously loaded batch keeps its number, and earlier loads are not rewritten.
    """
    load_id = fingerprint(records)
    previous_load_ids = key_map.notes().get("deltas", [])
    if load_id in previous_load_ids:
        return previous_load_ids.index(load_id) + 1
    ids = (
        drop_null_keys(records, ["cst_id"])
        .select(F.col("cst_id").alias("customer_id"))
        .distinct()
    )
    load_number = len(previous_load_ids) + 1
    max_key = 0
    if key_map.exists():
        ids = find_unknown_keys(ids, key_map.read(), "customer_id")
        max_key = last_key(key_map, "customer_key")
    new_keys = surrogate_key(ids, "customer_key", ["customer_id"], start=max_key + 1)
    mappings = new_keys.select(
        "customer_id", "customer_key", F.lit(load_number).alias("first_load")
    )
    if key_map.exists():
        mappings = mappings.unionByName(key_map.read(partitions=[load_number]))
    metadata = {**noting_merge(key_map, load_id), LAST_KEY: max_key + new_keys.count()}
    key_map.replace_partitions(mappings, "first_load", notes=metadata)
    return load_number


@frees_scratch
def stable_customer_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the extract's customers, then to new ones in each delta. Existing keys never change."""
    key_map = customer_key_map(Warehouse(spark, target))
    for table in (CUSTOMERS, CUSTOMER_DELTA):
        if has_raw_table(spark, folder, table):
            extend_key_map(key_map, read_raw(spark, folder, table))
    return key_map.read()


def _with_customer_keys(
    sales_df: DataFrame, key_map: Table, load_number: int
) -> DataFrame:
    keyed = lookup_join(
        sales_df,
        Lookup(
            key_map.read().drop("first_load"),
            "sls_cust_id",
            "customer_id",
            is_stored=True,
        ),
    )
    is_resolved = F.isnotnull("customer_key") | F.isnull("sls_cust_id")
    return keyed.withColumn(RESOLVED_LOAD_COLUMN, F.when(is_resolved, load_number))


def store_keyed_sales(
    sales: Table, cleaned_sales: DataFrame, key_map: Table, load_number: int
) -> None:
    """Write sales with their customer keys. Lines with an unknown customer id go to the null partition."""
    with concurrent_partition_writers(sales.spark):
        sales.replace(
            _with_customer_keys(cleaned_sales, key_map, load_number),
            RESOLVED_LOAD_COLUMN,
        )


def backfill_customer_keys(sales: Table, key_map: Table, load_number: int) -> None:
    """Backfill unresolved sales lines with newly mapped customer keys. Partitions from earlier loads are not read."""
    sales_df = sales.read(partitions=[None, load_number]).select(
        *CLEANED_SCHEMAS[SALES].names
    )
    with concurrent_partition_writers(sales.spark):
        sales.replace_partitions(
            _with_customer_keys(sales_df, key_map, load_number),
            RESOLVED_LOAD_COLUMN,
            emptied=[None],
        )


@frees_scratch
def late_customer_repair(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill stored sales with the keys of late-arriving customers, and return the previously unresolved lines."""
    warehouse = Warehouse(spark, target)
    key_map = customer_key_map(warehouse)
    sales = warehouse.table("gold", "keyed_sales")
    if not sales.exists():
        load_number = extend_key_map(key_map, read_raw(spark, folder, CUSTOMERS))
        store_keyed_sales(
            sales, clean_sales(read_raw(spark, folder, SALES)), key_map, load_number
        )
    load_number = extend_key_map(key_map, read_raw(spark, folder, CUSTOMER_DELTA))
    backfill_customer_keys(sales, key_map, load_number)
    output_cols = (
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        "customer_key",
    )
    return sales.read(partitions=[None, load_number]).select(
        *output_cols, F.isnotnull("customer_key").alias("resolved")
    )


def product_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Map old product keys to their new values after applying the product delta, for re-keying stored facts."""
    categories = read_raw(spark, folder, CATEGORIES)

    def get_min_keys(alias: str, *tables: str) -> DataFrame:
        dimension = add_product_surrogate_key(
            product_rows(clean_products(read_raw(spark, folder, *tables)), categories)
        )
        normalized = dimension.withColumn(
            "product_number", normalize_key("product_number")
        ).dropna(subset="product_number")
        return normalized.groupBy("product_number").agg(
            F.min("product_key").alias(alias)
        )

    old_keys, new_keys = run_concurrently(
        spark,
        lambda: get_min_keys("old_key", PRODUCTS),
        lambda: get_min_keys("new_key", PRODUCTS, PRODUCT_DELTA),
    )
    status = (
        F.when(F.isnull("old_key"), "new")
        .when(F.col("old_key") == F.col("new_key"), "same")
        .otherwise("moved")
    )
    return old_keys.join(new_keys, "product_number", "right").withColumn(
        "status", status
    )
