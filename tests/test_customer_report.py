"""The customer mart counts distinct orders and products in separate aggregations, with a bounded input split size."""

from datetime import date

from smeltery.marts.customers import customer_report
from tests.shop import SHOP_TABLES, customer, product, make_sale
from tests.support import to_multiset, write_raw

# Synthetic test data. P1 is listed in two categories, and customer 2 in two countries.
TABLES = SHOP_TABLES | {
    "crm_cust_info": [
        customer(2, "Two"),
        customer(4, "Four"),
        customer(6, "Six"),
        customer(None, "Nobody"),
    ],
    "crm_prd_info": [
        product(1, "P1", 5),
        product(2, "P1", 5, category="CC-DD"),
        product(3, "P2", 6),
    ],
    "erp_loc_a101": [("K-2", "Peru"), ("K-2", "Chile")],
    "crm_sales_details": [
        *[make_sale("W1", "P1", 2)] * 2,
        make_sale("w1 ", "p2 ", 2, ordered=20240301),
        make_sale("W2", "P9", 2, ordered=0),
        make_sale("W3", "P1", None),
        (None, None, 4, *[None] * 6),
    ],
}


def test_distinct_counts_avoid_expand_and_scan_orders_and_products_separately(
    spark, tmp_path, writes
):
    customer_report(spark, write_raw(tmp_path, **TABLES))
    (totals_write,) = (write for write in writes if "sls_ord_num" in write.plan)
    scans = [line for line in totals_write.plan.splitlines() if "FileScan" in line]
    assert "Expand" not in totals_write.plan
    assert not any("sls_ord_num" in scan and "sls_prd_key" in scan for scan in scans)
    assert totals_write.split_bytes() <= 16 * 2**20


def test_duplicate_lines_and_keys_inflate_sums_but_not_order_counts(
    spark, tmp_path, any_size
):
    sales_metrics = (2, 3, 6, 60, date(2024, 1, 10), date(2024, 3, 1), 30.0)
    empty_metrics = (0, 0, 0, 0, None, None, None)
    assert to_multiset(
        customer_report(spark, write_raw(tmp_path, **TABLES))
    ) == to_multiset(
        [
            (1, 2, "Chile", *sales_metrics),
            (2, 2, "Peru", *sales_metrics),
            (3, 4, None, *empty_metrics),
            (4, 6, None, *empty_metrics),
        ]
    )
