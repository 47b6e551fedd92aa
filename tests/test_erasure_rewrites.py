"""Bulk customer erasure scans each table once and does not shuffle the retained rows."""

import pytest

from smeltery.incremental import erasure
from smeltery.incremental.erasure import _erase_rows, _infer_subject_key, erase_customer
from smeltery.plans.gold import fact_sales
from smeltery.plans.ingest import ingest_rejects
from smeltery.quality.gate import sales_quarantine
from smeltery.runtime import create_literal_df
from smeltery.sources.raw import read_raw
from smeltery.sources.schemas import BRONZE_SCHEMAS, ERASURE_REQUESTS, LOCATIONS, SALES
from tests.shop import SHOP_TABLES, make_sale
from tests.support import to_multiset, with_failing_task, write_raw

# Synthetic test data. Customers 1 and 3 have no master record, so their fact rows are identical to the one with a null
# customer ID. Customer 2 has two locations (hence two dimension rows) and two erasure requests.
TABLES = SHOP_TABLES | {
    SALES: [
        make_sale("W1", "P1", 2),
        make_sale("W2", None, 4),
        *(make_sale("W3", "P1", customer_id) for customer_id in (1, 1, 3, None)),
    ],
    LOCATIONS: [("K-2", "Peru"), ("k-2 ", "Chile"), (None, "Peru")],
    ERASURE_REQUESTS: [
        (10, 2, None, None),
        (11, 2, "", None),
        (12, 1, None, None),
        (13, None, None, None),
    ],
}


def test_retained_rows_are_rewritten_without_shuffle(
    spark, warehouse, over_threshold, writes
):
    table = warehouse.table("silver", "accepted_sales")
    table.replace(
        create_literal_df(spark, [(1,), (2,), (2,), (None,)], "sls_cust_id bigint")
    )
    subjects_df = create_literal_df(spark, [("id 1",)], "subject string")
    staged, erased_df = _erase_rows(
        table, _infer_subject_key("silver", ["sls_cust_id"]), subjects_df
    )
    assert "Exchange hashpartitioning" not in writes[-1].plan
    assert to_multiset(table.read(staged)) == {(2,): 2, (None,): 1} and to_multiset(
        erased_df
    ) == {(1, "id 1"): 1}


def test_failed_erasure_leaves_no_extra_copy_of_subject_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = write_raw(tmp_path / "raw", **TABLES)
    original_report = erasure._report
    for name in BRONZE_SCHEMAS:
        warehouse.table("bronze", name).replace(read_raw(spark, folder, name))
    monkeypatch.setattr(
        erasure, "_report", lambda *args: with_failing_task(original_report(*args))
    )
    with pytest.raises(Exception, match="fails for the test"):
        erasure.apply_erasure_requests(
            warehouse, read_raw(spark, folder, ERASURE_REQUESTS)
        )
    on_disk_df = spark.read.parquet(
        f"{warehouse.folder}/bronze/{SALES}/data", recursiveFileLookup=True
    )
    assert to_multiset(
        on_disk_df.select("sls_cust_id").filter("sls_cust_id IN (1, 2)")
    ) == {(1,): 2, (2,): 1}
