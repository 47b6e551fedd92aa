"""Tests for connected components, fuzzy matching and frequent itemsets against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from smeltery.operators.graph import connected_components, link_by_shared_key
from smeltery.operators.itemsets import ITEMS_PER_BLOCK, Baskets
from smeltery.operators.similarity import (
    find_pairs_within_one_edit,
    find_pairs_within_two_edits,
)
from smeltery.runtime import create_literal_df
from tests.support import to_multiset


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_connected_components_handle_long_chains_cycles_and_stars(spark, any_size):
    ids = random.Random(3).sample(range(-20, 200), 110)
    chain = ids[:70]
    cycle = ids[70:80]
    star = ids[80:105]
    isolated = ids[105:]
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:2]),
        *((star[0], node) for node in star),
    ]
    components_df = connected_components(
        create_literal_df(spark, [(node,) for node in ids], "id bigint"),
        "id",
        create_literal_df(spark, edges, "node_a bigint, node_b bigint"),
        root="root",
        size="size",
    )
    expected_components = [chain, cycle, star, *([node] for node in isolated)]
    assert to_multiset(components_df) == to_multiset(
        (node, min(nodes), len(nodes))
        for nodes in expected_components
        for node in nodes
    )


def test_shared_key_produces_linear_number_of_edges(spark):
    assert (
        link_by_shared_key(
            spark.range(1000).withColumn("key", F.lit("same")), "id", "key"
        ).count()
        == 999
    )


def test_fuzzy_pairs_within_one_edit_match_brute_force(spark, any_size):
    rng = random.Random(4)
    words = [
        "".join(letters)
        for length in range(4)
        for letters in product("a𝒷", repeat=length)
    ]
    records = [
        (rng.randrange(70), rng.choice([1, 1, 2]), *rng.choices(words, k=2))
        for _ in range(90)
    ]
    expected = {}
    for left, right in product(records, repeat=2):
        distance = edit_distance(left[2], right[2]) + edit_distance(left[3], right[3])
        if left[0] < right[0] and left[1] == right[1] and distance <= 1:
            expected[left[0], right[0]] = min(
                distance, expected.get((left[0], right[0]), 1)
            )

    records_with_nulls = [
        (98, None, "a", "a"),
        (99, None, "a", "a"),
        (97, 1, None, "a"),
    ]
    df = create_literal_df(
        spark,
        records + records_with_nulls,
        "id int, block int, first string, last string",
    )
    pairs_df = find_pairs_within_one_edit(df, "id", "block", ["first", "last"])
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_fuzzy_pairs_within_two_edits_match_brute_force(spark, any_size):
    rng = random.Random(7)
    records = [
        (record_id, record_id % 2, "".join(rng.choices("a𝒷c", k=rng.randint(0, 5))))
        for record_id in range(50)
    ]
    expected_pairs = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 2
    ]
    df = create_literal_df(
        spark,
        [*records, records[0], (98, None, "a"), (99, 1, None)],
        "id int, block int, name string",
    )
    assert to_multiset(
        find_pairs_within_two_edits(df, "id", "block", "name")
    ) == to_multiset(expected_pairs)


@pytest.mark.parametrize("min_support, max_size", [(1, 2), (4, 4)])
def test_frequent_itemsets_match_brute_force_for_small_and_large_baskets(
    spark, any_size, min_support, max_size
):
    rng = random.Random(5)
    baskets = [rng.sample(range(12), rng.randint(1, 6)) for _ in range(60)]
    baskets += [
        rng.sample(range(90), ITEMS_PER_BLOCK + extra)
        for extra in (0, 1, 1, 2, 3, 4, 5, 6)
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items + items[:1]
    ]

    itemset_miner = Baskets(
        create_literal_df(spark, rows, "basket int, item int"), min_support
    )
    assert itemset_miner.count() == len(baskets)
    candidate_items = {
        item
        for item, count in Counter(item for _, item in rows).items()
        if count >= min_support
    }
    expected_support = Counter(
        item for items in baskets for item in items if item in candidate_items
    )
    assert dict(itemset_miner.item_support().collect()) == expected_support
    for size, itemsets_df in itemset_miner.frequent_sets(max_size).items():
        counts = Counter(
            subset for items in baskets for subset in combinations(sorted(items), size)
        )
        assert to_multiset(itemsets_df) == to_multiset(
            (*subset, count) for subset, count in counts.items() if count >= min_support
        )


def test_full_catalog_basket_avoids_combinatorial_explosion(spark):
    full_catalog_basket_df = spark.range(100_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = create_literal_df(
        spark, product(range(2), (5, 6, 7)), "basket int, item bigint"
    )
    assert Baskets(full_catalog_basket_df.union(small_baskets_df), 3).frequent_sets(3)[
        3
    ].collect() == [(5, 6, 7, 3)]
