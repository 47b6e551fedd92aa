"""Tests for warehouse tables: full refresh, failed writes, partitions and catalog names."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from smeltery.runtime import create_literal_df
from smeltery.sources import files
from smeltery.sources.catalog import publish_sql_view, table_scan
from smeltery.sources.schemas import BIGINT, INT, TEXT, columns
from smeltery.sources.warehouse import (
    Warehouse,
    delete_owned_folders,
    full_refresh,
    overwrite_with_schema,
)
from tests.support import to_multiset, with_failing_task

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_monthly_df(spark, *rows):
    return create_literal_df(spark, rows, "id int, month date")


def test_full_refresh_replaces_rows_without_affecting_existing_readers(
    spark, warehouse
):
    table = warehouse.table("silver", "numbers")
    snapshot_df = full_refresh(spark.range(3), table)
    assert spark.table(table.name).count() == 3
    full_refresh(spark.range(5), table)
    assert (
        snapshot_df.count(),
        table.read().count(),
        table_scan(spark, "silver.numbers", ["id"]).count(),
    ) == (3, 5, 5)


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(with_failing_task(spark.range(100)))
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.name))
        == to_multiset([(0,), (1,), (2,)])
    )


def test_staged_rows_are_invisible_until_committed(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.declare(columns(id=BIGINT))
    staged_version = table.stage(spark.range(4), notes={"load": 1})
    assert spark.table(table.name).count() == 0
    table.commit(staged_version)
    reopened_table = Warehouse(spark, warehouse.folder).table("silver", "numbers")
    assert (reopened_table.read().count(), reopened_table.notes()) == (4, {"load": 1})


def test_only_specified_partitions_are_replaced(spark, warehouse):
    table = warehouse.table("silver", "months")
    old_version = table.replace(
        make_monthly_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)), "month"
    )
    new_version = table.replace_partitions(
        make_monthly_df(spark, (4, None)), "month", emptied=[FEBRUARY]
    )
    assert new_version.folders["2024-01-01"] == old_version.folders["2024-01-01"]
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.name))
        == to_multiset([(1, JANUARY), (4, None)])
    )

    table.replace_partitions(make_monthly_df(spark, (5, MARCH)), "month")
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(1, JANUARY), (4, None), (5, MARCH)]
    )
    assert table.read(partitions=[None]).collect() == [(4, None)]


def test_commit_based_on_stale_version_is_rejected(spark, warehouse):
    table = warehouse.table("silver", "months")
    table.replace(make_monthly_df(spark, (1, JANUARY)), "month")
    stale_version = table.stage_partitions(
        make_monthly_df(spark, (2, FEBRUARY)), "month"
    )
    table.replace_partitions(make_monthly_df(spark, (3, MARCH)), "month")
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit(stale_version)
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY), (3, MARCH)])


def test_mismatched_partition_column_is_rejected(spark, warehouse):
    table = warehouse.table("silver", "months")
    table.replace(make_monthly_df(spark, (1, JANUARY)))
    with pytest.raises(ValueError, match="not by month"):
        table.replace_partitions(make_monthly_df(spark, (2, JANUARY)), "month")


@pytest.mark.parametrize(
    "row", [("x", "name"), ("3000000000", "name"), ("1", "n" * 51)]
)
def test_overwrite_rejects_rows_that_violate_schema(spark, warehouse, row):
    table = warehouse.table("bronze", "typed")
    schema = columns(id=INT, name=TEXT)
    assert (
        overwrite_with_schema(
            create_literal_df(spark, [("7", "n" * 50)], "id string, name string"),
            table,
            schema,
        )
        .first()
        .id
        == 7
    )
    with pytest.raises(PySparkException, match="does not fit"):
        overwrite_with_schema(
            create_literal_df(spark, [row], "id string, name string"), table, schema
        )
    assert table.read().first().id == 7


def test_outdated_table_definition_is_replaced(spark, warehouse):
    table = warehouse.table("bronze", "changing")
    table.replace(spark.range(2))
    table.declare(columns(id=BIGINT, name=TEXT))
    assert spark.table(table.name).columns == ["id", "name"]
    publish_sql_view(spark, table.name, "SELECT 1 AS one")
    assert spark.table(table.name).collect() == [(1,)]


def test_name_collision_preserves_managed_table_data(spark, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS old_bronze")
    spark.range(9).write.saveAsTable("old_bronze.numbers")
    Warehouse(spark, str(tmp_path), prefix="old_").table("bronze", "numbers").replace(
        spark.range(2)
    )
    table_names = [
        table.name
        for table in spark.catalog.listTables("old_bronze")
        if not table.isTemporary
    ]
    assert sorted(
        spark.table(f"old_bronze.{name}").count() for name in table_names
    ) == [2, 9]


def test_superseded_and_uncommitted_writes_are_listed_as_unused(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    superseded = table.replace(spark.range(1))
    _ = table.replace(spark.range(2))
    uncommitted = table.stage(spark.range(3))

    def get_unused_folder_names(retained_versions=()):
        return {
            folder.rpartition("/")[2]
            for folder in table.unused_folders(retained_versions)
        }

    assert get_unused_folder_names() == {
        *superseded.folders.values(),
        *uncommitted.folders.values(),
    }
    assert get_unused_folder_names(retained_versions=[superseded.number]) == {
        *uncommitted.folders.values()
    }


def test_multi_table_commit_is_atomic(spark, warehouse, monkeypatch):
    tables = [warehouse.table("silver", name) for name in ("first", "second")]
    original_publish = files.publish_text
    tables[0].replace(spark.range(1))

    def crash_on_release(session, path, text):
        if "_releases" in path:
            raise ConnectionError("This crash is made up for the test")
        original_publish(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish_text", crash_on_release)
        warehouse.commit_together(
            {table: table.stage(spark.range(2)) for table in tables}
        )
    assert (
        tables[0].read().count() == spark.table("silver.first").count() == 1
        and not tables[1].exists()
    )
    warehouse.commit_together({table: table.stage(spark.range(3)) for table in tables})
    assert [
        (table.read().count(), spark.table(table.name).count()) for table in tables
    ] == [(3, 3)] * 2


def test_scratch_warehouse_does_not_overwrite_persistent_catalog_entries(
    spark, warehouse
):
    warehouse.table("gold", "numbers").replace(spark.range(5))
    Warehouse(spark).table("gold", "numbers").replace(spark.range(2))
    assert (
        spark.table("gold.numbers").count(),
        spark.table("scratch_gold.numbers").count(),
    ) == (5, 2)


def test_only_folders_written_by_current_run_are_deleted(spark, warehouse, tmp_path):
    table = warehouse.table("silver", "numbers")
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    (tmp_path / "warehouse/silver/numbers/data/write=wearlier").mkdir()
    assert delete_owned_folders(table.unused_folders()) == table.unused_folders() != []
    assert table.read().count() == 2


def test_reading_unloaded_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="gold.absent has not been loaded"):
        warehouse.table("gold", "absent").read()
