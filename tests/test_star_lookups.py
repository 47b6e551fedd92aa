"""Tests that surrogate key lookups avoid unnecessary shuffles and sorts of the sales rows."""

from smeltery import runtime
from smeltery.operators.star import Dimension, resolve_surrogate_keys
from smeltery.runtime import create_literal_df
from tests.support import to_multiset, get_physical_plan

EXPECTED_RESOLVED_ROWS = to_multiset([(5, 10), (5, 11), (6, None), (7, None)])


def resolved(spark):
    sales_df = create_literal_df(
        spark, [("p1 ", 5), ("P2", 6), (None, 7)], "sold string, amount int"
    )
    products_df = create_literal_df(
        spark, [("P1", 10), ("p1", 11), (None, 12)], "number string, product_key bigint"
    )
    return resolve_surrogate_keys(
        sales_df, [Dimension(products_df, "sold", "number", "product_key")]
    )


def test_sales_are_not_shuffled_when_dimension_keys_fit_in_memory(
    spark, over_threshold
):
    fact_df = resolved(spark)
    assert "Exchange hashpartitioning" not in get_physical_plan(fact_df)
    assert to_multiset(fact_df) == EXPECTED_RESOLVED_ROWS


def test_uses_shuffled_hash_join_when_keys_exceed_broadcast_limit(
    spark, over_threshold, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    fact_df = resolved(spark)
    assert "ShuffledHashJoin" in get_physical_plan(
        fact_df
    ) and "Broadcast" not in get_physical_plan(fact_df)
    assert to_multiset(fact_df) == EXPECTED_RESOLVED_ROWS
