"""Exact frequent itemset mining for baskets of any size.

Infrequent items are pruned first. Itemsets are then extended one item at a time, and only from occurrences of frequent
itemsets (Apriori; Agrawal and Srikant, 1994).

This is cheap for ordinary baskets, but enumerating even the pairs of a very large one has quadratic cost. However, a
frequent itemset must also occur outside the ``min_support - 1`` largest baskets of each of its items. Each item is
therefore excluded from those baskets during candidate generation (prefix filtering; Chaudhuri et al., 2006), and the
support counts are completed by checking the few excluded baskets. The results are complete and exact.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.cleanse import union_all
from smeltery.operators.joins import balanced_join, materialize_for_join, find_hot_keys
from smeltery.operators.ordered import top_n_per_group
from smeltery.runtime import is_small, materialize, get_salt_bucket_count

# Baskets with more items than this are considered large and are processed in blocks of about this size.
ITEMS_PER_BLOCK = 32


def item_column_names(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items, in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


class Baskets:
    """Baskets of distinct items, materialized once after pruning items with too few lines to reach ``min_support``.

    ``lines`` must have the non-null columns ``basket`` and ``item``.
    """

    def __init__(self, lines: DataFrame, min_support: int):
        self.spark = lines.sparkSession
        self._min_support = min_support
        # Keep one row per item for hot baskets, so that no array is too large for a single task.
        split_key = F.when(F.col("is_hot"), F.struct("item")).alias("apart")
        pruned = _flag_hot_baskets(_nullify_infrequent_items(lines, min_support), lines)
        chunks = materialize(
            pruned.groupBy("basket", split_key).agg(
                F.sort_array(F.collect_set("item")).alias("items")
            )
        )
        is_ordinary = F.isnull("apart") & (F.size("items") <= ITEMS_PER_BLOCK)
        large_chunks = chunks.filter(~is_ordinary)
        basket_sizes = large_chunks.groupBy("basket").agg(
            F.sum(F.size("items")).alias("size")
        )
        basket_items = large_chunks.select("basket", F.explode("items").alias("item"))
        self._large_baskets = large_chunks.select("basket").distinct()
        self._ordinary = chunks.filter(is_ordinary).select("items")
        self._large = materialize(
            balanced_join(basket_items, materialize(basket_sizes), ["basket"])
        )

    def count(self) -> int:
        """Count all baskets, including those that contain only infrequent items."""
        return self._ordinary.select().union(self._large_baskets.select()).count()

    def item_support(self) -> DataFrame:
        """Return the ``support`` (basket count) of each ``item`` that was not pruned."""
        items = self._ordinary.select(F.explode("items").alias("item")).union(
            self._large.select("item")
        )
        return items.groupBy("item").agg(F.count("*").alias("support"))

    def frequent_sets(self, max_size: int) -> dict[int, DataFrame]:
        """Return frequent itemsets keyed by size, from 2 to ``max_size``, with their item columns and ``support``."""
        min_support = self._min_support
        exclusions = self._set_aside(min_support - 1)
        remaining_items = self._remaining(exclusions)
        blocks = _group_into_blocks(remaining_items)
        # Occurrences in ordinary baskets carry the subsequent ``items``; those in large ones carry the ``basket`` ID.
        singletons = [
            _explode_next_item(self._ordinary.filter(F.size("items") > 1), "item"),
            remaining_items,
        ]
        prefixes = union_all(singletons, fill_missing=True).withColumnRenamed(
            "item", *item_column_names(1)
        )
        itemsets_by_size = {}
        for size in range(2, max_size + 1):
            occurrences = _extend_occurrences(prefixes, blocks, size)
            counts = occurrences.groupBy(*item_column_names(size)).agg(
                F.count("*").alias("support")
            )
            itemsets_by_size[size] = materialize(
                self._completed(
                    counts, item_column_names(size), exclusions, min_support
                )
            )
            if size < max_size:
                prefixes = materialize(
                    _prune_occurrences(occurrences, itemsets_by_size[size], size)
                )
        return itemsets_by_size

    def _set_aside(self, num_baskets: int) -> DataFrame:
        """Return each item's ``num_baskets`` largest baskets to exclude (``aside_in``) and ``large_baskets`` count."""
        largest = top_n_per_group(
            self._large, "place", ["item"], [F.desc("size"), "basket"], num_baskets
        )
        counts = self._large.groupBy("item").agg(F.count("*").alias("large_baskets"))
        return materialize(
            largest.groupBy("item")
            .agg(F.collect_list("basket").alias("aside_in"))
            .join(counts, "item")
        )

    def _remaining(self, exclusions: DataFrame) -> DataFrame:
        """Return the large-basket items that pass the prefix filter, with the number of ``blocks`` in their basket."""
        remaining_items = balanced_join(
            self._large,
            exclusions,
            ["item"],
            "anti",
            F.array_contains("aside_in", F.col("basket")),
        )
        return remaining_items.select(
            "basket", "item", F.ceil(F.col("size") / ITEMS_PER_BLOCK).alias("blocks")
        )

    def _completed(
        self,
        counts: DataFrame,
        item_cols: Sequence[str],
        exclusions: DataFrame,
        min_support: int,
    ) -> DataFrame:
        """Add support from excluded baskets that contain the whole itemset, then filter by ``min_support``."""
        candidates = counts = materialize_for_join(counts, exclusions)
        for item_col in item_cols:
            lookup = exclusions.toDF(
                item_col, f"{item_col}_aside_in", f"{item_col}_large"
            )
            candidates = balanced_join(
                candidates, lookup, [item_col], "left", key_source=counts
            )
        excluded_baskets = reduce(
            F.array_union, [f"{item_col}_aside_in" for item_col in item_cols]
        )
        max_extra_support = F.least(
            F.array_size(excluded_baskets),
            *[F.zeroifnull(f"{item_col}_large") for item_col in item_cols],
        )
        candidate_baskets = candidates.filter(
            F.col("support") + max_extra_support >= min_support
        ).select(
            *item_cols, "support", F.explode_outer(excluded_baskets).alias("basket")
        )
        flagged = candidate_baskets = materialize_for_join(
            candidate_baskets, self._large
        )
        for item_col in item_cols:
            membership = self._large.select(
                "basket",
                F.col("item").alias(item_col),
                F.lit(True).alias(f"{item_col}_is_there"),
            )
            flagged = balanced_join(
                flagged,
                membership,
                ["basket", item_col],
                "left",
                key_source=candidate_baskets,
            )
        has_all_items = reduce(
            and_, [F.col(f"{item_col}_is_there") for item_col in item_cols]
        )
        return (
            flagged.groupBy(*item_cols)
            .agg((F.max("support") + F.count_if(has_all_items)).alias("support"))
            .filter(F.col("support") >= min_support)
        )


def _nullify_infrequent_items(lines: DataFrame, min_support: int) -> DataFrame:
    """Set items with fewer than ``min_support`` lines to null. The lines are kept so their baskets still count."""
    frequent_items = materialize(
        lines.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    with_counts = balanced_join(
        lines, frequent_items, ["item"], "left", right_is_unique=True
    )
    return with_counts.select(
        "basket", F.when(F.isnotnull("count"), F.col("item")).alias("item")
    )


def _flag_hot_baskets(df: DataFrame, lines: DataFrame) -> DataFrame:
    if is_small(lines):
        return df.withColumn("is_hot", F.lit(False))
    hot_baskets = materialize(
        find_hot_keys(lines, ["basket"]).select("basket", F.lit(True).alias("is_hot"))
    )
    return balanced_join(
        df, hot_baskets, ["basket"], "left", key_source=lines, right_is_unique=True
    )


def _explode_next_item(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Explode ``items`` into ``item_col``, keeping only the subsequent items in each row's array."""
    exploded = occurrences.select("*", F.posexplode("items").alias("place", item_col))
    return exploded.withColumn(
        "items", F.slice("items", F.col("place") + 2, ITEMS_PER_BLOCK)
    ).drop("place")


def _group_into_blocks(remaining_items: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("item"), "blocks").alias("block")
    return remaining_items.groupBy("basket", block).agg(
        F.collect_list("item").alias("partners")
    )


def _extend_occurrences(
    occurrences: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Extend each itemset occurrence with every item in its basket that sorts after its last item.

    Occurrences in large baskets are joined to each block, repartitioning by basket and block to spread the work.
    """
    last_item_col, new_item_col = item_column_names(size)[-2:]
    block_index = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = occurrences.filter(F.isnotnull("basket")).withColumn(
        "block", block_index
    )
    repartitioned = replicated.repartition(
        get_salt_bucket_count(blocks.sparkSession), "basket", "block"
    )
    joined = repartitioned.join(blocks, ["basket", "block"])
    large_occurrences = joined.withColumn(new_item_col, F.explode("partners")).drop(
        "block", "partners"
    )
    return _explode_next_item(occurrences, new_item_col).unionByName(
        large_occurrences.filter(F.col(new_item_col) > F.col(last_item_col))
    )


def _prune_occurrences(
    occurrences: DataFrame, frequent_itemsets: DataFrame, size: int
) -> DataFrame:
    """Keep occurrences of frequent itemsets, unless their basket is known to have no subsequent items."""
    can_extend = F.isnull("items") | (F.size("items") > 0)
    return balanced_join(
        occurrences.filter(can_extend),
        frequent_itemsets,
        item_column_names(size),
        "semi",
    )
