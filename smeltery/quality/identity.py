"""Entity resolution for customers who appear under more than one id."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import lower_ascii, normalize_key
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.graph import connected_components, link_by_shared_key
from smeltery.operators.joins import Lookup, lookup_join
from smeltery.operators.similarity import find_pairs_within_one_edit
from smeltery.plans.layers import DEFAULT_AS_OF, read_customer_records, open_layers
from smeltery.sources.schemas import CUSTOMERS, DEMOGRAPHICS


def link_by_customer_number(records: DataFrame) -> DataFrame:
    """Build edges between ids that share a customer number. Blank numbers are ignored."""
    customer_numbers = records.select(
        "cst_id", normalize_key("cst_key").alias("number")
    ).filter(F.col("number") != "")
    return link_by_shared_key(customer_numbers, "cst_id", "number")


def similar_customers(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find pairs of ids with the same birth date and names within an edit distance of one."""
    layers = open_layers(spark, folder, as_of)
    name_columns = ("cst_firstname", "cst_lastname")
    customers = layers.silver(CUSTOMERS).select(
        "cst_id", "cst_key", *[lower_ascii(name).alias(name) for name in name_columns]
    )
    birth_dates = layers.silver(DEMOGRAPHICS).select("cid", "bdate").dropna()
    enriched = lookup_join(customers, Lookup(birth_dates, "cst_key", "cid"))
    return find_pairs_within_one_edit(enriched, "cst_id", "bdate", name_columns).toDF(
        "customer_a", "customer_b", "distance"
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ids transitively linked by shared customer numbers, using the smallest id as the master id."""
    records = drop_null_keys(
        read_customer_records(folder, open_layers(spark, folder)), ["cst_id"]
    )
    ids = records.select("cst_id").distinct()
    return connected_components(
        ids, "cst_id", link_by_customer_number(records), "master_id", "cluster_size"
    )
