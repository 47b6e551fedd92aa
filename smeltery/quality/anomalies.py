"""Sales anomalies that can only be detected by comparing multiple lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.joins import balanced_join
from smeltery.operators.quantiles import add_cumulative_counts, percentile_from_counts
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize
from smeltery.sources.schemas import SALES

OUTLIER_FACTOR = 10


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order and product combinations. A ``variants`` count of 1 means exact duplicates.

    Duplicates are rare, so only key hashes are shuffled to find candidates, and only those are compared in full.
    """
    keys = {"sls_ord_num": "order_number", "sls_prd_key": "product_number"}
    sales = drop_null_keys(open_layers(spark, folder).bronze(SALES), list(keys))
    lines = sales.withColumns(
        {name: normalize_key(name) for name in keys}
    ).withColumnsRenamed(keys)
    hashed_df = lines.withColumn("key_hash", F.xxhash64(*keys.values()))
    duplicate_hashes = materialize(
        hashed_df.groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("key_hash")
    )
    variants = (
        balanced_join(hashed_df, duplicate_hashes, ["key_hash"], "semi")
        .groupBy(*lines.columns)
        .count()
    )
    return (
        variants.groupBy(*keys.values())
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("variants"),
            total(F.col("sls_sales") * F.col("count")).alias("total_amount"),
        )
        .filter(F.col("line_count") > 1)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests whether a group has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates.

    Min and max are enough to detect conflicts, so distinct counts are computed only for the affected orders.
    """
    sales = drop_null_keys(open_layers(spark, folder).silver(SALES), ["sls_ord_num"])
    lines = sales.select(
        normalize_key("sls_ord_num").alias("order_number"),
        "sls_cust_id",
        "sls_order_dt",
    )
    orders = lines.groupBy("order_number").agg(
        (
            _has_multiple_values("sls_cust_id") | _has_multiple_values("sls_order_dt")
        ).alias("conflict")
    )
    conflicting_orders = materialize(orders.filter("conflict").select("order_number"))
    return (
        balanced_join(lines, conflicting_orders, ["order_number"], "semi")
        .groupBy("order_number")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sls_cust_id").alias("customers"),
            F.count_distinct("sls_order_dt").alias("order_dates"),
            F.count_if(F.isnull("sls_cust_id")).alias("lines_without_customer"),
            F.count_if(F.isnull("sls_order_dt")).alias("lines_without_date"),
        )
    )


def price_outliers(
    spark: SparkSession, folder: str, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find lines priced at least ``factor`` times, or at most ``1 / factor`` times, their product's median price."""
    sales = drop_null_keys(open_layers(spark, folder).silver(SALES), ["sls_prd_key"])
    price = F.col("sls_price")
    median_price = F.col("usual_price")
    lines = sales.filter(price > 0).select(
        "sls_ord_num",
        normalize_key("sls_prd_key").alias("product_number"),
        "sls_order_dt",
        price,
    )
    price_counts = materialize(lines.groupBy("product_number", price).count())
    medians = (
        add_cumulative_counts(price_counts, ["product_number"], "sls_price")
        .groupBy("product_number")
        .agg(percentile_from_counts("sls_price", 50).alias("usual_price"))
    )
    is_outlier = (price >= median_price * factor) | (price * factor <= median_price)
    return balanced_join(lines, medians, ["product_number"], condition=is_outlier)
