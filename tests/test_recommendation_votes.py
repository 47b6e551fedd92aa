"""Tests that votes are aggregated in each customer's partition, with the same result for every execution strategy."""

import pytest

from smeltery.models import recommendations
from smeltery.runtime import HOT_ROWS_SETTING, configured, create_literal_df
from tests.support import to_multiset, get_physical_plan


def test_only_purchases_are_shuffled_when_item_scores_are_broadcast(
    spark, over_threshold
):
    def pack_score(rank, score):
        return (rank << recommendations.SCORE_BITS) + score

    purchases_df = create_literal_df(
        spark, [(1, "A"), (1, "B")], "customer_id bigint, item string"
    )
    item_scores = [
        ("A", [pack_score(1, 0), pack_score(2, 9), pack_score(3, 4)]),
        ("B", [pack_score(2, 0), pack_score(3, 4), pack_score(5, 1_000_000)]),
    ]
    item_scores_df = create_literal_df(
        spark, item_scores, "item string, votes array<bigint>"
    )
    popular_df = create_literal_df(
        spark, [(1, [pack_score(4, 7)])], "customer_id bigint, votes array<bigint>"
    )
    top_df = recommendations._select_top_products(
        recommendations._collect_customer_scores(
            purchases_df, item_scores_df, popular_df, 3
        ),
        5,
    )
    assert get_physical_plan(top_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(top_df.select("place", "rank")) == to_multiset(
        [(1, 5), (2, 3), (3, 4)]
    )


@pytest.mark.parametrize("hot_rows", ["15", "100000"])
def test_recommendations_do_not_depend_on_skew_threshold(spark, as_if_large, hot_rows):
    # Synthetic data: A and B are bought together, and C is the best seller.
    baskets = ["AB"] * 3 + ["C"] * 6 + ["A"]
    sales = [
        (f"W{customer_id}", item, customer_id)
        for customer_id, items in enumerate(baskets)
        for item in items
    ]
    purchases_df = create_literal_df(
        spark, sales, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint"
    )
    expected_by_basket = {"AB": "C", "C": "AB", "A": "BC"}
    expected = [
        (customer_id, *ranked_item)
        for customer_id, items in enumerate(baskets)
        for ranked_item in enumerate(expected_by_basket[items], start=1)
    ]
    with configured(spark, {HOT_ROWS_SETTING: hot_rows}):
        assert to_multiset(recommendations.recommend(purchases_df, 2)) == to_multiset(
            expected
        )
