"""Tests for layer loads: ordering, error budget, audit trail, restarts and reruns. All input data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from smeltery.plans.bronze import (
    get_loaded_delivery_dates,
    load_audit,
    load_bronze,
    load_deliveries,
    drop_superseded_deliveries,
)
from smeltery.plans.gold import publish_star
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, open_layers
from smeltery.sources.delivered import DeliveredFiles
from smeltery.sources.deliveries import find_deliveries
from smeltery.sources.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES
from smeltery.sources.warehouse import Table
from smeltery.specs import get_job_sql
from tests.support import (
    VALID_LINES,
    assert_matches_sql,
    write_landing_files,
    with_failing_task,
    get_physical_plan,
)

FIRST = date(2024, 10, 31)
SECOND = date(2024, 11, 30)


def get_load_statuses(report):
    return [load.status for load in report.tables]


def with_failing_sales(read_bronze):
    return lambda table: (
        with_failing_task(read_bronze(table)) if table == SALES else read_bronze(table)
    )


def test_unreadable_file_fails_only_its_own_table(spark, warehouse, tmp_path):
    write_landing_files(tmp_path / "landing", FIRST, VALID_LINES)
    (delivery,) = find_deliveries(spark, str(tmp_path / "landing"))
    Path(delivery.paths[PRODUCTS], "cut_short.csv.gz").write_bytes(
        b"not a compressed file"
    )
    (report,) = load_deliveries(warehouse, [delivery])
    assert get_load_statuses(report) == [
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
        "skipped",
    ]


def test_load_audit_matches_reference_sql(spark, any_folder):
    audit_df = load_audit(spark, any_folder)
    assert_matches_sql(
        audit_df.drop("error", "duration_ms"),
        get_job_sql("bronze_load_outcomes"),
        any_folder,
    )
    assert all(
        row.duration_ms >= 0 and (row.error is not None) == (row.status == "failed")
        for row in audit_df.collect()
    )


def test_superseded_deliveries_are_not_reloaded(spark, warehouse, tmp_path):
    for delivery_date in (FIRST, SECOND):
        write_landing_files(tmp_path / "landing", delivery_date, VALID_LINES)
    deliveries = find_deliveries(spark, str(tmp_path / "landing"))
    assert drop_superseded_deliveries(warehouse, deliveries) == deliveries
    load_deliveries(warehouse, deliveries)
    assert drop_superseded_deliveries(warehouse, deliveries) == deliveries[1:]


def test_failed_fact_load_does_not_publish_dimensions(spark, warehouse, odd_folder):
    layers = open_layers(spark, odd_folder)
    publish_star(warehouse, layers)
    with pytest.raises(PySparkException):
        publish_star(
            warehouse, Layers(spark, DEFAULT_AS_OF, with_failing_sales(layers.bronze))
        )
    assert [table.current().number for table in warehouse.tables()] == [1, 1, 1]


def test_each_table_is_written_once_without_revalidating_lines(
    spark, warehouse, tmp_path, monkeypatch
):
    for delivery_date in (FIRST, SECOND):
        write_landing_files(tmp_path / "landing", delivery_date, VALID_LINES)
    plans, original_stage = [], Table.stage

    def spy_on_stage(table, df, *args, **kwargs):
        plans.extend([get_physical_plan(df)] * (table.namespace == "bronze"))
        return original_stage(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", spy_on_stage)
    load_deliveries(warehouse, find_deliveries(spark, str(tmp_path / "landing")))
    assert len(plans) == 6 and not any("RLIKE" in plan for plan in plans)


def test_failed_write_falls_back_to_previous_delivery(
    spark, warehouse, tmp_path, monkeypatch
):
    for delivery_date in (FIRST, SECOND):
        write_landing_files(tmp_path / "landing", delivery_date, VALID_LINES)
    rows_of = DeliveredFiles.rows_of

    def inject_sales_failure(delivered, *args):
        return (
            with_failing_task(rows_of(delivered, *args))
            if args == (SALES, SECOND)
            else rows_of(delivered, *args)
        )

    monkeypatch.setattr(DeliveredFiles, "rows_of", inject_sales_failure)
    load_deliveries(warehouse, find_deliveries(spark, str(tmp_path / "landing")))
    assert (
        list(get_loaded_delivery_dates(warehouse).values())
        == [SECOND] * 2 + [FIRST] * 4
    )


def test_failed_load_preserves_rows_with_outdated_schema(spark, warehouse, tmp_path):
    for table_name in (CUSTOMERS, PRODUCTS):
        warehouse.table("bronze", table_name).replace(spark.range(7))
    write_landing_files(
        tmp_path / "landing", FIRST, VALID_LINES | {PRODUCTS: ["broken"] * 11}
    )
    load_deliveries(warehouse, find_deliveries(spark, str(tmp_path / "landing")))
    assert spark.table(f"bronze.{CUSTOMERS}").columns == BRONZE_SCHEMAS[CUSTOMERS].names
    assert spark.table(f"bronze.{PRODUCTS}").count() == 7
