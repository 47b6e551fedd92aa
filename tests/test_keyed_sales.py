"""Writing sales with their customer keys does not buffer the sales rows in memory."""

from smeltery.incremental.keys import late_customer_repair
from tests.shop import DELTAS, SHOP_TABLES
from tests.support import to_multiset, write_raw


def test_keyed_sales_are_written_without_sorting(spark, tmp_path, as_if_large, writes):
    repaired_df = late_customer_repair(
        spark, write_raw(tmp_path, **SHOP_TABLES, **DELTAS)
    )
    assert to_multiset(
        repaired_df.select("sls_ord_num", "customer_key")
    ) == to_multiset([("W3", 3), (None, 3)])
    sales_writes = [write for write in writes if "/keyed_sales/" in write.path]
    assert len(sales_writes) == 2
    assert not any(
        "Sort" in write.plan or write.sorts_by_partition() for write in sales_writes
    )
