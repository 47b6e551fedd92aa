"""Revenue impact of duplicate and unmatched keys, used to prioritise corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.cleanse import (
    drop_null_keys,
    prepend_literal_columns,
    union_all,
)
from smeltery.operators.joins import enrich_master, find_unknown_keys
from smeltery.plans.dimensional import attribute_lookup
from smeltery.plans.layers import open_layers
from smeltery.quality.listings import join_fanout
from smeltery.runtime import materialize
from smeltery.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, PRODUCTS, SALES


def _aggregate_sales_by_key(sales: DataFrame, key: str, key_alias: str) -> DataFrame:
    """Aggregate line count and revenue per non-null key, returning the key as a normalised string."""
    return (
        drop_null_keys(sales, [key])
        .groupBy(normalize_key(F.col(key).cast("string")).alias(key_alias))
        .agg(F.count("*").alias("line_count"), total("sls_sales").alias("revenue"))
    )


def fanout_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the extra lines and revenue that each duplicate dimension key, in isolation, adds to the fact table."""
    sales = open_layers(spark, folder).silver(SALES)
    sales_by_key = union_all(
        prepend_literal_columns(
            _aggregate_sales_by_key(sales, key, "business_key"), dimension=dimension
        )
        for dimension, key in (
            (DIM_CUSTOMERS, "sls_cust_id"),
            (DIM_PRODUCTS, "sls_prd_key"),
        )
    )
    duplicate_keys = join_fanout(spark, folder)
    extra_copies = F.col("duplicates") - 1
    return duplicate_keys.join(sales_by_key, ["dimension", "business_key"]).select(
        *duplicate_keys.columns,
        "line_count",
        (F.col("line_count") * extra_copies).alias("surplus_lines"),
        (F.col("revenue") * extra_copies).alias("surplus_revenue"),
    )


def suggest_product_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """List unmatched product numbers in the sales with their revenue and a suggested match.

    The suggestion is a known number found by trimming spaces or, failing that, also dropping a suffix such as ``-OLD``.
    """
    layers = open_layers(spark, folder)
    known_numbers = materialize(
        layers.silver(PRODUCTS)
        .select(normalize_key("prd_key").alias("number"))
        .distinct()
    )
    sales_by_product = _aggregate_sales_by_key(
        layers.silver(SALES), "sls_prd_key", "unknown_number"
    )
    unmatched = materialize(
        find_unknown_keys(
            sales_by_product, known_numbers.toDF("unknown_number"), "unknown_number"
        )
    )
    trimmed = F.trim("unknown_number")
    candidates = {
        "trimmed": trimmed,
        "shortened": F.regexp_replace(trimmed, r"-[^-]*\z", ""),
    }
    match_columns = {candidate: f"found_{candidate}" for candidate in candidates}
    lookups = [
        attribute_lookup(known_numbers.toDF(name), candidate, name, [name])
        for candidate, name in match_columns.items()
    ]
    suggestion = F.coalesce(*match_columns.values()).alias("suggested_number")
    return enrich_master(unmatched.withColumns(candidates), lookups).select(
        *unmatched.columns, suggestion
    )
