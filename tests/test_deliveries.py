"""Tests for delivery-level quality checks and the quality gate that enforces them. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from smeltery.incremental.changes import delivery_diff
from smeltery.plans import gate, gold
from smeltery.plans.bronze import get_loaded_delivery_dates, get_rejected_lines_table
from smeltery.plans.ingest import ingest_rejects, read_product_files
from smeltery.quality.deliveries import check_headers, delivery_volumes, triage_rejects
from smeltery.sources.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tests.support import (
    VALID_LINES,
    to_multiset,
    get_data_folder,
    write_landing_files,
    with_failing_task,
)

SALES_LINE = VALID_LINES[SALES][0]
BASELINE_DELIVERY = VALID_LINES | {SALES: [SALES_LINE] * 20}
DELIVERY_WITHOUT_SALES = {
    source: lines for source, lines in BASELINE_DELIVERY.items() if source != SALES
}


def day(day_of_month):
    return date(2024, 11, day_of_month)


def land(folder, *deliveries, first=1):
    for day_of_month, lines in enumerate(deliveries, start=first):
        write_landing_files(folder / "landing", day(day_of_month), lines)
    return str(folder / "landing")


def test_volume_check_flags_missing_halved_and_doubled_sources(spark, tmp_path):
    landing_path = land(
        tmp_path,
        BASELINE_DELIVERY,
        DELIVERY_WITHOUT_SALES,
        *(BASELINE_DELIVERY | {SALES: [SALES_LINE] * count} for count in (22, 11, 22)),
    )
    volumes = delivery_volumes(spark, landing_path).collect()
    assert len(volumes) == 30
    assert sorted(tuple(row[:6]) for row in volumes if row.suspicious) == [
        (day(2), SALES, 0, 0, 20, -1.0),
        (day(4), SALES, 1, 11, 22, -0.5),
        (day(5), SALES, 1, 22, 11, 1.0),
    ]


def test_export_headers_are_validated(spark, tmp_path):
    export_files = {
        "source_erp/LOC_A101.csv": "CNTRY,CID\nDE,K-1",
        "source_erp/CUST_AZ12.csv": "CID,BDATE,SEX\ncid,bdate,gen",
        "source_erp/PX_CAT_G1V2.csv": '\ufeff"Id", "Cat", "Subcat", "Maintenance"\r\nAA_BB,Camp,Tents,Yes',
        "source_crm/cust_info.csv": f"\n{VALID_LINES[CUSTOMERS][0]}",
    }
    for name, text in export_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    headers = check_headers(spark, str(tmp_path)).collect()
    results_by_file = {
        row.file.rpartition("/")[2]: (row.status, row.harmless) for row in headers
    }
    assert results_by_file == {
        "LOC_A101.csv": ("reordered", False),
        "CUST_AZ12.csv": ("different", False),
        "PX_CAT_G1V2.csv": ("matches", True),
        "cust_info.csv": ("missing", False),
    }
    volumes = delivery_volumes(spark, str(tmp_path)).collect()
    assert sorted(row.source_name for row in volumes if row.suspicious) == [
        PRODUCTS,
        SALES,
    ]


def test_rejects_and_changes_are_detected_in_landing_folder(spark, tmp_path):
    modified_lines = {
        LOCATIONS: ["K-1;DE", "K-2,DE,", "K-3"],
        CUSTOMERS: ["1,K1,Ana,Bok,S,,2020-01-01", "cst_id,cst_key"],
    }
    landing_path = land(tmp_path, VALID_LINES, VALID_LINES | modified_lines)
    assert to_multiset(
        triage_rejects(spark, landing_path).select(
            "source_name", "line_no", "remedy", "mended_text"
        )
    ) == to_multiset(
        [
            (LOCATIONS, 2, "replace_semicolons", "K-1,DE"),
            (LOCATIONS, 3, "trim_trailing_comma", "K-2,DE"),
            (LOCATIONS, 4, "resend", None),
            (CUSTOMERS, 3, "resend", None),
        ]
    )
    assert (
        ingest_rejects(spark, landing_path).count() == 4
        and read_product_files(spark, landing_path).count() == 2
    )
    assert delivery_diff(spark, landing_path).collect() == [
        (day(2), 1, "update", "cst_lastname")
    ]


def test_quality_gate_blocks_each_failure_type_and_resumes_on_rerun(
    spark, warehouse, tmp_path, monkeypatch
):
    unknown_product_line = SALES_LINE.replace("P1", "P9")
    landing_path = land(
        tmp_path,
        DELIVERY_WITHOUT_SALES,
        BASELINE_DELIVERY
        | {SALES: [SALES_LINE] * 16 + [unknown_product_line] * 4 + ["broken"] * 10},
        BASELINE_DELIVERY | {SALES: [SALES_LINE] * 20 + ["broken"] * 11},
        BASELINE_DELIVERY | {SALES: [SALES_LINE] * 14},
        BASELINE_DELIVERY | {SALES: [SALES_LINE] * 31},
        BASELINE_DELIVERY | {SALES: [SALES_LINE] * 15 + [unknown_product_line] * 5},
        BASELINE_DELIVERY | {SALES: ["broken"] * 11},
    )
    (
        tmp_path / f"landing/delivery_date={day(7)}/source_name={LOCATIONS}/more.csv"
    ).write_text("cntry,cid")
    with pytest.raises(gate.DeliveryBlockedError, match="header"):
        gate.delivery_gate(spark, landing_path, warehouse.folder, strict=True)

    land(tmp_path, BASELINE_DELIVERY | {SALES: [SALES_LINE] * 15}, first=8)
    original_fact_rows = gold.fact_rows
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            gold,
            "fact_rows",
            lambda *args: with_failing_task(original_fact_rows(*args)),
        )
        gate.delivery_gate(spark, landing_path, warehouse.folder)
    assert set(get_loaded_delivery_dates(warehouse).values()) == {day(2)}
    assert [
        spark.table(name).count()
        for name in (f"bronze.{SALES}", f"silver.{SALES}", "gold.fact_sales")
    ] == [20] * 3

    assert sorted(
        map(
            tuple,
            gate.delivery_gate(
                spark, landing_path, warehouse.folder, strict=True
            ).collect(),
        )
    ) == [
        (day(1), "absent", SALES, None, 0, 0),
        (day(2), "published", None, day(2), 20, 400),
        (day(3), "rejects", SALES, day(2), 20, 400),
        (day(4), "volume", SALES, day(2), 20, 400),
        (day(5), "volume", SALES, day(2), 20, 400),
        (day(6), "integrity", None, day(2), 20, 400),
        (day(7), "header", LOCATIONS, day(2), 20, 400),
        (day(8), "published", None, day(8), 15, 300),
    ]
    assert to_multiset(
        get_rejected_lines_table(warehouse).read().select("delivery_date")
    ) == {(day(2),): 10}
    assert spark.table("gold.fact_sales").count() == 15


def test_sample_data_covers_every_quality_gate_outcome(spark, empty_folder):
    outcomes = {
        row.outcome
        for row in gate.delivery_gate(spark, get_data_folder("sf0.001")).collect()
    }
    assert outcomes == {
        "absent",
        "header",
        "rejects",
        "volume",
        "integrity",
        "published",
    }
    assert gate.delivery_gate(spark, empty_folder, strict=True).isEmpty()
