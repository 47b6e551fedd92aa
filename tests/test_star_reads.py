"""Tests that star schema reads do not shuffle the fact table when dimension attributes fit in memory."""

from smeltery.plans.dimensional import StarSchema, denormalize_star
from smeltery.runtime import create_literal_df
from tests.support import to_multiset, get_physical_plan


def test_dimension_attributes_are_joined_without_shuffling_fact_table(
    spark, over_threshold
):
    star = StarSchema(
        create_literal_df(spark, [(1, "Peru")], "customer_key bigint, country string"),
        create_literal_df(spark, [(2, "Camp")], "product_key bigint, category string"),
        create_literal_df(
            spark,
            [(1, 2), (1, 2), (None, 2), (1, None)],
            "customer_key bigint, product_key bigint",
        ),
    )
    sales_df = denormalize_star(star, ["country"], ["category"])
    assert "Exchange hashpartitioning" not in get_physical_plan(sales_df)
    assert to_multiset(sales_df) == {
        (1, 2, "Peru", "Camp"): 2,
        (None, 2, None, "Camp"): 1,
        (1, None, "Peru", None): 1,
    }
