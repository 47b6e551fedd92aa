"""Tests that the sales quality gate writes rows without buffering them in memory for a sort."""

from smeltery.quality.gate import sales_quarantine
from tests.shop import SHOP_TABLES
from tests.support import to_multiset, write_raw


def test_accepted_and_quarantined_rows_are_written_without_sorting(
    spark, tmp_path, writes
):
    quarantined_df = sales_quarantine(spark, write_raw(tmp_path, **SHOP_TABLES))
    expected_violations = [
        ("W2", "sequence"),
        ("W3", "product,customer,sequence"),
        (None, "customer,sequence"),
    ]
    assert to_multiset(quarantined_df.select("sls_ord_num", "reasons")) == to_multiset(
        expected_violations
    )
    (combined_write,) = (write for write in writes if "/accepted_sales/" in write.path)
    assert not combined_write.sorts_by_partition()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
