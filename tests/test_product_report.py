"""Tests that the product mart limits input partition size when counting distinct orders and buyers."""

from smeltery.marts.products import product_report
from tests.shop import SHOP_TABLES
from tests.support import to_multiset, write_raw


def test_distinct_counts_use_small_partitions_and_restore_session_conf(
    spark, tmp_path, writes
):
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    report_df = product_report(spark, write_raw(tmp_path, **SHOP_TABLES))
    assert to_multiset(
        report_df.select("product_number", "order_count", "buyers")
    ) == to_multiset([("P1", 1, 1), ("P2", 1, 1)])
    (totals_write,) = (write for write in writes if "Expand" in write.plan)
    assert totals_write.split_bytes() <= 16 * 2**20
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
