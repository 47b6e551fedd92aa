"""Tests that replay batches and the fact table built from them are written with compression."""

from pathlib import Path

from smeltery.streaming.sales import stream_fact_sales
from tests.shop import SHOP_TABLES
from tests.support import write_raw


def test_replay_batches_are_partitioned_without_sorting_and_use_zstd(
    spark, tmp_path, writes
):
    warehouse_path = tmp_path / "warehouse"
    assert (
        stream_fact_sales(
            spark, write_raw(tmp_path, **SHOP_TABLES), str(warehouse_path)
        ).count()
        == 4
    )
    (replay_write,) = (write for write in writes if Path(write.path).name == "waves")
    assert not replay_write.sorts_by_partition()
    assert {file.suffixes[-2] for file in warehouse_path.rglob("part-*.parquet")} == {
        ".zstd"
    }
