"""Item-to-item recommendations of products that a customer has not purchased yet.

Products are scored by how often they are ordered together with the customer's past purchases (Deshpande and Karypis,
2004). Best sellers the customer has not purchased are also scored by their share of all buyers, which backfills every
list. This avoids a cross join between customers and the product catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.marts.baskets import compute_association_rules, build_order_baskets
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.joins import balanced_join, materialize_for_join, measured_join
from smeltery.operators.ordered import (
    explode_sequence,
    add_global_row_number,
    top_n_per_group,
)
from smeltery.plans.layers import open_layers
from smeltery.runtime import (
    get_max_broadcast_bytes,
    measure_memory_bytes,
    hot_rows,
    materialize,
    run_concurrently,
    small_tasks,
    get_salt_bucket_count,
)
from smeltery.sources.schemas import SALES

TRAIN_CUTOFF_DATE = date(2024, 7, 1)

# Association rule thresholds: products must be ordered together often enough to rule out chance.
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE = 0.05
MIN_LIFT = 2

# Scores are integer millionths, so sums and ties do not depend on summation order.
SCORE_SCALE = 1_000_000
# Outweighs all other scores combined, which excludes purchased products without an extra join.
EXCLUSION_SCORE = -(2**62)
# A vote packs the product rank (high bits) and score (this many low bits) into one integer. Score 0 marks an exclusion.
SCORE_BITS = SCORE_SCALE.bit_length()

# Estimated scores per purchased product, and target scores per task. Both affect only partitioning, not results.
VOTES_PER_PRODUCT = 10
TARGET_SCORES_PER_TASK = 2_000_000


def _scaled_score(ratio: Column) -> Column:
    return F.ceil(ratio * SCORE_SCALE).alias("score")


def _pack_rank_and_score(score: Column) -> Column:
    return (F.shiftleft(F.col("rank").cast("bigint"), SCORE_BITS) + score).alias("vote")


def _rank_products_by_popularity(customer_items: DataFrame) -> DataFrame:
    """Rank products by descending buyer count. The ``rank`` is used as the product ID downstream."""
    buyer_counts = customer_items.groupBy("item").agg(F.count("*").alias("buyers"))
    return add_global_row_number(buyer_counts, "rank", [F.desc("buyers"), "item"])


def _build_association_rules(purchases: DataFrame) -> DataFrame:
    """Build rules from an antecedent ``product`` to a consequent ``item``, scored by confidence."""
    pairs = compute_association_rules(
        build_order_baskets(purchases, MIN_SHARED_ORDERS)
    ).filter(F.col("lift") >= MIN_LIFT)
    both_directions = F.stack(
        F.lit(2),
        "product_a",
        "product_b",
        "baskets_a",
        "product_b",
        "product_a",
        "baskets_b",
    )
    rules = pairs.select(
        "together", both_directions.alias("product", "item", "baskets")
    )
    confidence = F.col("together") / F.col("baskets")
    return materialize(
        rules.filter(confidence >= MIN_CONFIDENCE).select(
            "product", "item", _scaled_score(confidence)
        )
    )


def _build_customer_stats(
    customer_items: DataFrame, catalogue: DataFrame, count: int
) -> DataFrame:
    """Count each customer's products (``owns``) and the best sellers (``reach``) needed to yield ``count`` new ones."""
    best_sellers = F.broadcast(
        catalogue.filter(F.col("rank") <= 2 * count).select("item", "rank")
    )
    max_excluded = F.when(F.count("rank") <= count, F.count("rank")).otherwise(
        F.count("*")
    )
    per_customer = customer_items.join(best_sellers, "item", "left").groupBy(
        "customer_id"
    )
    return materialize(
        per_customer.agg(
            F.count("*").alias("owns"), (max_excluded + count).alias("reach")
        )
    )


def _build_popularity_scores(customers: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return packed popularity scores (``votes``) for each customer's top ``reach`` best sellers."""
    candidates = balanced_join(
        explode_sequence(customers.select("customer_id", "reach"), "rank", "reach"),
        popularity,
        ["rank"],
    )
    return candidates.select(
        "customer_id", F.array(_pack_rank_and_score(F.col("score"))).alias("votes")
    )


def _build_item_scores(rules: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Collect packed scores (``votes``) per ``item``: one for each associated product, plus an exclusion for itself."""
    rule_scores = balanced_join(rules, catalogue, ["item"]).select(
        F.col("product").alias("item"), _pack_rank_and_score(F.col("score"))
    )
    scores = rule_scores.unionByName(
        catalogue.select("item", _pack_rank_and_score(F.lit(0)))
    )
    return materialize(
        scores.groupBy("item").agg(F.collect_list("vote").alias("votes"))
    )


def _collect_customer_scores(
    customer_items: DataFrame,
    item_scores: DataFrame,
    popularity_scores: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Partition all ``votes`` by customer. Item scores small enough to broadcast are joined after the shuffle."""
    if measure_memory_bytes(item_scores) >= get_max_broadcast_bytes(
        customer_items.sparkSession
    ):
        related_scores = balanced_join(customer_items, item_scores, ["item"]).drop(
            "item"
        )
        return related_scores.unionByName(popularity_scores).repartition(
            num_partitions, "customer_id"
        )
    repartitioned = customer_items.unionByName(
        popularity_scores, allowMissingColumns=True
    ).repartition(num_partitions, "customer_id")
    joined = repartitioned.join(
        F.broadcast(item_scores.withColumnRenamed("votes", "ballot")), "item", "left"
    )
    return joined.select("customer_id", F.coalesce("ballot", "votes").alias("votes"))


def _select_top_products(customer_scores: DataFrame, count: int) -> DataFrame:
    """Sum the scores in ``votes`` per customer and product, and keep each customer's top ``count`` products."""
    exploded = customer_scores.select("customer_id", F.explode("votes").alias("vote"))
    rank = F.shiftright("vote", SCORE_BITS).alias("rank")
    score = F.col("vote") % 2**SCORE_BITS
    total_score = F.sum(F.when(score == 0, EXCLUSION_SCORE).otherwise(score)).alias(
        "score"
    )
    scores = (
        exploded.groupBy("customer_id", rank)
        .agg(total_score)
        .filter(F.col("score") > 0)
    )
    return top_n_per_group(
        scores, "place", ["customer_id"], [F.desc("score"), "rank"], count
    ).drop("score")


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Recommend up to ``count`` unpurchased products for every customer in the cleaned sales lines.

    Scores far outnumber purchases, so they stay in one array per purchase until partitioned by customer, and are then
    summed and ranked. Only skewed customers, with too many scores for one task, have them exploded before the shuffle.
    """
    spark = purchases.sparkSession
    purchased_items = purchases.select(
        F.col("sls_cust_id").alias("customer_id"),
        normalize_key("sls_prd_key").alias("item"),
    )

    def summarize_purchases() -> tuple[DataFrame, DataFrame, DataFrame]:
        customer_items = materialize(purchased_items.distinct())
        catalogue = _rank_products_by_popularity(customer_items)
        return (
            customer_items,
            catalogue,
            _build_customer_stats(customer_items, catalogue, count),
        )

    with small_tasks(spark):
        (customer_items, catalogue, customers), rules = run_concurrently(
            spark, summarize_purchases, lambda: _build_association_rules(purchases)
        )
        item_scores = _build_item_scores(rules, catalogue)
    is_skewed = F.col("owns") * VOTES_PER_PRODUCT > hot_rows(spark)
    skewed_customers = materialize(customers.filter(is_skewed).select("customer_id"))
    num_customers, max_rank, num_customer_items = (
        customers.agg(F.count("*"), F.max("reach"), F.sum("owns")).fillna(0).first()
    )
    popularity_score = _scaled_score(F.try_divide("buyers", F.lit(num_customers)))
    popularity = materialize(
        catalogue.filter(F.col("rank") <= max_rank).select("rank", popularity_score)
    )

    regular_items, skewed_items = (
        balanced_join(customer_items, skewed_customers, ["customer_id"], how)
        for how in ("anti", "semi")
    )
    num_partitions = max(
        get_salt_bucket_count(spark),
        num_customer_items * VOTES_PER_PRODUCT // TARGET_SCORES_PER_TASK,
    )
    regular_scores = _collect_customer_scores(
        regular_items,
        item_scores,
        _build_popularity_scores(customers.filter(~is_skewed), popularity),
        num_partitions,
    )
    skewed_scores = (
        balanced_join(skewed_items, item_scores, ["item"])
        .drop("item")
        .union(_build_popularity_scores(customers.filter(is_skewed), popularity))
    )
    top_products = _select_top_products(regular_scores, count).unionByName(
        _select_top_products(skewed_scores, count)
    )
    product_lookup = catalogue.select("rank", F.col("item").alias("product_number"))
    return measured_join(
        materialize_for_join(top_products, product_lookup), product_lookup, ["rank"]
    ).select("customer_id", "place", "product_number")


def product_recommendations(
    spark: SparkSession,
    folder: str,
    trained_before: date = TRAIN_CUTOFF_DATE,
    count: int = 10,
) -> DataFrame:
    """Recommend new products for each customer, training on purchases made before ``trained_before``."""
    sales = drop_null_keys(
        open_layers(spark, folder).silver(SALES), ["sls_cust_id", "sls_prd_key"]
    )
    return recommend(sales.filter(F.col("sls_order_dt") < trained_before), count)
