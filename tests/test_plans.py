"""Tests for the physical plans of the core loads: pushdown and shuffle avoidance."""

import pytest

from smeltery.operators.checks import find_orphan_keys
from smeltery.plans.layers import open_layers
from smeltery.quality.assertions import build_customer_lookup
from smeltery.quality.listings import check_future_dates, orphan_sales_customers
from smeltery.runtime import configured
from smeltery.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import get_data_folder, get_physical_plan

# At this threshold the sample customer table is too large to broadcast, but the invalid customer keys still fit.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "40k"}


@pytest.mark.parametrize(
    "table, shuffles",
    [
        (CUSTOMERS, 1),
        (PRODUCTS, 1),
        (SALES, 0),
        (DEMOGRAPHICS, 0),
        (LOCATIONS, 0),
        (CATEGORIES, 0),
    ],
)
def test_cleansing_shuffles_only_versioned_tables(spark, odd_folder, table, shuffles):
    assert (
        get_physical_plan(open_layers(spark, odd_folder).silver(table)).count(
            "Exchange"
        )
        == shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder):
    plan = get_physical_plan(check_future_dates(spark, odd_folder))
    assert (
        "GreaterThan(bdate,2025-01-01)" in plan
        and "ReadSchema: struct<cid:string,bdate:date>" in plan
    )


def test_orphan_check_with_large_parent_table_does_not_shuffle_sales(spark):
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        plan = get_physical_plan(
            orphan_sales_customers(spark, get_data_folder("sf0.1"))
        )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_orphan_check_aggregates_by_key_before_join(spark):
    layers = open_layers(spark, get_data_folder("sf0.01"))
    plan = get_physical_plan(
        find_orphan_keys(layers.bronze(SALES), build_customer_lookup(layers))
    )
    assert plan.index("Join") < plan.index("HashAggregate(keys=[sls_cust_id")


def test_product_marts_do_not_shuffle_sales_by_customer(spark):
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        plan = get_physical_plan(
            open_layers(spark, get_data_folder("sf0.1")).sales_with(
                product=["product_line"]
            )
        )
    customer_join, _ = (line for line in plan.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in customer_join
