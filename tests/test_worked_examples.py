"""Tests for reports against hand-calculated expected results."""

from datetime import date

from smeltery.marts.backlog import order_backlog
from smeltery.marts.bridge import revenue_bridge
from smeltery.marts.products import product_report
from smeltery.plans.gold import dim_dates
from smeltery.plans.previews import preview_coded_products
from smeltery.quality.priorities import fanout_impact, suggest_product_numbers
from tests.shop import SHOP_TABLES, product, make_sale
from tests.support import to_multiset, write_raw


def write_shop_tables(tmp_path, *sales, **table_overrides):
    return write_raw(
        tmp_path, **SHOP_TABLES | {"crm_sales_details": sales} | table_overrides
    )


def test_backlog_counts_order_once_while_any_line_is_open(spark, tmp_path):
    folder = write_shop_tables(
        tmp_path,
        make_sale("W1", "P1", 2, ordered=18991231, shipped=20240102, due=20230101),
        make_sale(
            "w1 ", "P2", 2, ordered=20240101, shipped=20240103, due=20240102, price=5
        ),
        make_sale("W1", "P1", 2, ordered=20240104, shipped=99991231, due=0),
        make_sale("W2", "P1", 2, ordered=20240102, shipped=20240102),
        make_sale("W3", "P1", 2, ordered=20240103, shipped=20240101),
    )
    backlog_rows = order_backlog(
        spark, folder, first_day=date(2024, 1, 1), last_day=date(2024, 1, 4)
    ).collect()
    expected = [
        (1, 0, 2, 1, 15, 1),
        (1, 2, 1, 1, 5, 1),
        (0, 1, 0, 0, 0, 0),
        (1, 0, 1, 1, 10, 0),
    ]
    assert [row[2:] for row in sorted(backlog_rows)] == expected


def test_revenue_bridge_decomposes_change_and_skips_nonconsecutive_years(
    spark, tmp_path
):
    folder = write_shop_tables(
        tmp_path,
        make_sale("W1", "P1", 2, ordered=20210101, quantity=2, price=4),
        make_sale("W1", "P1", 2, ordered=20210101, price=2),
        make_sale("W1", "P2", 2, ordered=20210101, price=7),
        make_sale("W2", "P1", 2, ordered=20220101, price=5),
        make_sale("W2", "P3", 2, ordered=20220101, price=20),
        make_sale("W3", "P1", 2, ordered=20240101),
        crm_prd_info=[*SHOP_TABLES["crm_prd_info"], product(3, "P3", 1)],
    )
    assert revenue_bridge(spark, folder).collect() == [
        (2022, "Camp", 17, 20, 7, -6, 1, 25)
    ]


def test_iso_weeks_have_at_most_seven_days(spark, tmp_path):
    date_rows = dim_dates(
        spark,
        write_shop_tables(
            tmp_path, make_sale("W1", "P1", 2, ordered=20240101, shipped=20241231)
        ),
    ).collect()
    first_week_day_counts = to_multiset(
        (row.year, row.iso_year) for row in date_rows if row.iso_week == 1
    )
    assert first_week_day_counts == {(2024, 2024): 7, (2024, 2025): 2}


def test_reports_fanout_impact_and_suggests_matches_for_orphan_keys(spark, tmp_path):
    sales = [
        make_sale("W1", "P1", 2, price=30),
        make_sale("W2", " p1", 2),
        make_sale("W3", "P2-OLD", 4),
        make_sale("W4", "X", 4),
    ]
    folder = write_shop_tables(
        tmp_path,
        *sales,
        erp_loc_a101=[("K-2", country) for country in ("DE", "US", "Chile")]
    )
    assert fanout_impact(spark, folder).collect() == [
        ("dim_customers", "2", 3, 2, 4, 80)
    ]
    expected_suggestions = [
        (" P1", 1, 10, "P1"),
        ("P2-OLD", 1, 10, "P2"),
        ("X", 1, 10, None),
    ]
    assert to_multiset(suggest_product_numbers(spark, folder)) == to_multiset(
        expected_suggestions
    )


def test_product_report_includes_products_without_sales(spark, tmp_path):
    folder = write_shop_tables(
        tmp_path,
        make_sale("W1", "P1", 2),
        make_sale("w1", "P1", 2, quantity=2),
        make_sale("W2", "P1", 4),
    )
    report_df = product_report(spark, folder).select(
        "product_number", "order_count", "buyers", "revenue"
    )
    assert to_multiset(report_df) == to_multiset([("P1", 2, 2, 40), ("P2", 0, 0, 0)])


def test_whitespace_padded_product_line_codes_are_recognized(spark, tmp_path):
    product_rows = [
        (product_id, None, None, None, code, None, None)
        for product_id, code in enumerate([" m", "R ", "X", None])
    ]
    preview_rows = preview_coded_products(
        spark, write_raw(tmp_path, crm_prd_info=product_rows)
    ).collect()
    assert {row.prd_line for row in preview_rows} == {" m", "R "}
