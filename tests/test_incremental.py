"""Incremental merges rewrite only the affected data, tolerate failures and are idempotent."""

from datetime import date

import pytest

from smeltery.incremental import keys
from smeltery.plans.gold import fact_sales
from smeltery.plans.ingest import ingest_sales_files
from smeltery.plans.publishing import unused_folders
from smeltery.quality.gate import sales_quarantine
from smeltery.runtime import create_literal_df
from smeltery.sources.schemas import SALES
from tests.support import VALID_LINES, to_multiset, write_landing_files


def get_changed_partitions(before, after):
    return {value for value, _ in before.folders.items() ^ after.folders.items()}


def make_sales_df(spark, origin, *order_months):
    rows = [
        (order, month and date(2024, month, 5), origin) for order, month in order_months
    ]
    return create_literal_df(spark, rows, "number string, day date, origin string")


def test_each_new_delta_increments_load_number(spark, warehouse):
    key_map = keys.customer_key_map(warehouse)
    load_numbers = [
        keys.extend_key_map(key_map, spark.range(*id_range).toDF("cst_id"))
        for id_range in [(5, 7), (6, 8), (1, 2), (6, 8)]
    ]
    assert load_numbers == [1, 2, 3, 2] and to_multiset(key_map.read()) == to_multiset(
        [(5, 1, 1), (6, 2, 1), (7, 3, 2), (1, 4, 3)]
    )


def test_reloading_delivery_overwrites_only_that_delivery(spark, warehouse, tmp_path):
    first_date = date(2024, 10, 31)
    second_date = date(2024, 11, 30)
    for delivery_date in (first_date, second_date):
        write_landing_files(tmp_path / "landing", delivery_date, VALID_LINES)
    write_landing_files(
        tmp_path / "resent", second_date, {SALES: VALID_LINES[SALES] * 3}
    )
    ingest_sales_files(spark, str(tmp_path / "landing"), warehouse.folder)
    stored_df = ingest_sales_files(spark, str(tmp_path / "resent"), warehouse.folder)
    assert to_multiset(stored_df.select("delivery_date")) == {
        (first_date,): 1,
        (second_date,): 3,
    }
