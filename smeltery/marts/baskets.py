"""Market basket analysis: association rules and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.operators.cleanse import drop_null_keys, union_all
from smeltery.operators.itemsets import Baskets, item_column_names
from smeltery.operators.joins import balanced_join
from smeltery.plans.layers import open_layers
from smeltery.runtime import keeps_only_result, materialize, run_concurrently
from smeltery.sources.schemas import SALES


def build_order_baskets(sales: DataFrame, min_baskets: int) -> Baskets:
    """Build a basket of distinct products per order, dropping lines without an order or product number."""
    valid_lines = drop_null_keys(sales, ["sls_ord_num", "sls_prd_key"])
    basket_items = valid_lines.select(
        normalize_key("sls_ord_num").alias("basket"),
        normalize_key("sls_prd_key").alias("item"),
    )
    return Baskets(basket_items, min_baskets)


def compute_association_rules(baskets: Baskets) -> DataFrame:
    """Compute confidence and lift for every product pair that meets the minimum support.

    ``confidence`` is the fraction of baskets containing the first product that also contain the second. ``lift`` is
    the confidence divided by the fraction of all baskets that contain the second product.
    """
    pairs, item_support, basket_count = run_concurrently(
        baskets.spark,
        lambda: baskets.frequent_sets(2)[2].toDF("product_a", "product_b", "together"),
        lambda: materialize(baskets.item_support()),
        baskets.count,
    )
    with_support_a = balanced_join(
        pairs, item_support.toDF("product_a", "baskets_a"), ["product_a"]
    )
    joined = balanced_join(
        with_support_a,
        item_support.toDF("product_b", "baskets_b"),
        ["product_b"],
        key_source=pairs,
    )
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("together", "baskets_a", "baskets_b")
    )
    return joined.withColumns(
        {
            "confidence": count_ab / count_a,
            "lift": count_ab * basket_count / (count_a * count_b),
        }
    )


def basket_pairs(spark: SparkSession, folder: str, min_baskets: int = 5) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    return compute_association_rules(
        build_order_baskets(open_layers(spark, folder).bronze(SALES), min_baskets)
    )


@keeps_only_result
def frequent_baskets(
    spark: SparkSession, folder: str, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of three or more products, as candidates for bundles."""
    if max_size < 3:
        raise ValueError(
            "A bundle has at least three products; basket_pairs finds sets of two"
        )
    itemsets_by_size = build_order_baskets(
        open_layers(spark, folder).bronze(SALES), min_baskets
    ).frequent_sets(max_size)
    bundles = union_all(
        (itemsets for size, itemsets in itemsets_by_size.items() if size >= 3),
        fill_missing=True,
    )
    product_cols = [
        F.col(name).alias(f"product_{i}")
        for i, name in enumerate(item_column_names(max_size), start=1)
    ]
    return bundles.select(*product_cols, F.col("support").alias("baskets"))
