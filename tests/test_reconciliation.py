"""Tests that layer reconciliation does not shuffle or duplicate the sales lines."""

from datetime import date

import pytest

from smeltery.quality.reconciliation import layer_reconciliation
from tests.shop import SHOP_TABLES, customer, product, make_sale
from tests.support import to_multiset, get_physical_plan, write_raw

# Synthetic data: P1 is listed in two categories, and customer 2 has three location rows.
TABLES = SHOP_TABLES | {
    "crm_cust_info": [
        customer(2, "Two"),
        customer(4, "Four"),
        customer(4, "Four"),
        customer(None, "Nobody"),
    ],
    "crm_prd_info": [
        product(1, "P1", 5),
        product(2, "p1", 5, category="CC-DD"),
        product(3, "p2 ", 6),
        (None,) * 7,
    ],
    "erp_loc_a101": [("K-2", "Peru"), ("K-2", "Chile"), ("k2 ", None)],
    "crm_sales_details": [
        *[make_sale("W1", "P1 ", 2)] * 2,
        make_sale("W2", "P2", 4, ordered=20240210),
        make_sale("W3", "P1", 9, ordered=20240310),
        make_sale("W4", "P9", 2, ordered=20240410),
        make_sale("W5", None, 4, ordered=20240510),
        make_sale("W6", "P2", None, ordered=20240510),
        (None,) * 9,
    ],
}
EXPECTED_MONTHLY_ROWS = to_multiset(
    [
        (date(2024, 1, 1), 2, 20, 20, 0, 12, 120, 0),
        (date(2024, 2, 1), 1, 10, 10, 0, 1, 10, 0),
        (date(2024, 3, 1), 1, 10, 10, 0, 2, 20, 20),
        (date(2024, 4, 1), 1, 10, 10, 0, 3, 30, 30),
        (date(2024, 5, 1), 2, 20, 20, 0, 2, 20, 20),
        (None, 1, 0, 0, 0, 1, 0, 0),
    ]
)


@pytest.fixture
def folder(tmp_path):
    return write_raw(tmp_path, **TABLES)


def test_only_monthly_totals_are_shuffled_when_dimensions_are_large(
    spark, folder, over_threshold
):
    monthly_df = layer_reconciliation(spark, folder)
    plan = get_physical_plan(monthly_df)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert to_multiset(monthly_df) == EXPECTED_MONTHLY_ROWS


def test_duplicate_keys_fan_out_and_null_or_unknown_keys_are_unmatched(
    spark, folder, any_size
):
    assert to_multiset(layer_reconciliation(spark, folder)) == EXPECTED_MONTHLY_ROWS
