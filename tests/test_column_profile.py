"""Tests that column profiling aggregates values with a bounded input split size."""

import pytest

from smeltery.quality.profiles import column_profile
from smeltery.runtime import configured, small_tasks
from tests.support import to_multiset, write_raw


@pytest.mark.parametrize("split, expected", [("1g", 16 * 2**20), ("1m", 2**20)])
def test_aggregation_caps_split_size_and_respects_smaller_session_value(
    spark, tmp_path, writes, split, expected
):
    folder = write_raw(
        tmp_path,
        crm_sales_details=[(*[None] * 8, price) for price in (9, 10, 10, None)],
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split}):
        profile_df = column_profile(spark, folder).filter("column_name = 'sls_price'")
    assert to_multiset(profile_df) == to_multiset(
        [("crm_sales_details", "sls_price", 4, 1, 2, "9", "10", None)]
    )
    assert [
        write.split_bytes() for write in writes if "HashAggregate" in write.plan
    ] == [expected]


def test_overlapping_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first_context = small_tasks(spark)
    second_context = small_tasks(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(16 * 2**20)
    assert spark.conf.getAll == original_conf
