"""Tests for delimited file ingestion: headers, line numbers and error budgets. All test data is synthetic."""

import gzip
from datetime import date

import pytest

from smeltery.operators.cleanse import prepend_literal_columns
from smeltery.runtime import configured, create_literal_df
from smeltery.sources.delimited import (
    ErrorBudgetExceeded,
    LineValidation,
    csv_ingest,
    read_lines,
)
from smeltery.sources.deliveries import FORMATS, find_deliveries, lay_out_files
from smeltery.sources.formats import LineFormat
from smeltery.sources.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    INT,
    LOCATIONS,
    RAW_SCHEMAS,
    TEXT,
    columns,
)
from tests.support import to_multiset, get_physical_plan

TYPED = columns(id=INT, name=TEXT)
ALL_TEXT = columns(id=TEXT, name=TEXT)
DAY = date(2024, 10, 31)


def test_padding_and_quotes_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfID,NAME\r\n1, a \r\n\r\n2,"b\r\n3,\n4,NULL'
    )
    df = csv_ingest(spark, str(tmp_path), TYPED, max_errors=0)
    assert to_multiset(df) == to_multiset(
        [(1, " a "), (2, '"b'), (3, None), (4, "NULL")]
    )
    assert "partitioning" not in get_physical_plan(df)


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id;name\n1;a,b\n"))
    assert csv_ingest(spark, str(tmp_path), TYPED, separator=";").collect() == [
        (1, "a,b")
    ]


def test_only_first_line_of_each_file_is_treated_as_header(spark, tmp_path):
    (tmp_path / "repeats.csv").write_text("id,name\n1,a\nid,name\n")
    (tmp_path / "starts_blank.csv").write_text("\n2,b\n")
    (tmp_path / "empty.csv").write_text("")
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert to_multiset(csv_ingest(spark, str(tmp_path), ALL_TEXT)) == to_multiset(
            [("1", "a"), ("id", "name"), ("2", "b")]
        )


def test_error_budget_applies_per_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("id,name\n1,a\n" + "x,y\n" * 10)
    assert csv_ingest(spark, str(tmp_path), TYPED).count() == 2
    (tmp_path / "c.csv").write_text("id,name\n" + "x,y\n" * 11)
    with pytest.raises(ErrorBudgetExceeded, match="c.csv has 11 rejected lines"):
        csv_ingest(spark, str(tmp_path), TYPED)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    malformed_line_numbers = set(range(7, 400, 37))
    lines = [
        (
            "broken"
            if line_no in malformed_line_numbers
            else "" if line_no % 50 == 0 else f"{line_no},n"
        )
        for line_no in range(1, 400)
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = prepend_literal_columns(
            read_lines(spark.read, str(tmp_path)), source_name="source"
        )
        validation = LineValidation(lines_df, {"source": LineFormat(TYPED)})
        assert lines_df.select("_offset").distinct().count() > 5
        assert {
            row.line_no for row in validation.rejected_lines().collect()
        } == malformed_line_numbers
        expected = [
            (int(line.partition(",")[0]), "n") for line in lines[1:] if "," in line
        ]
        assert to_multiset(validation.accepted_rows("source")) == to_multiset(expected)
        counts = validation.tally("source")
        assert (counts.accepted, counts.rejected) == (
            len(expected),
            len(malformed_line_numbers),
        )


@pytest.mark.parametrize("lines_per_piece, text_files", [(1000, 1), (10, 4)])
def test_part_files_are_validated_as_one_logical_file(
    spark, tmp_path, lines_per_piece, text_files
):
    lines_by_number = {
        line_no: "broken" if line_no % 3 == 0 else f"K{line_no},DE"
        for line_no in range(1, 40)
    }
    archive_df = create_literal_df(
        spark,
        [(DAY, LOCATIONS, 4, *line) for line in reversed(lines_by_number.items())],
        RAW_SCHEMAS[EXTRACT_LINES],
    )
    lay_out_files(
        archive_df, str(tmp_path / "landing"), lines_per_piece=lines_per_piece
    )
    assert len(list(tmp_path.rglob("*.txt"))) == text_files

    (delivery,) = find_deliveries(spark, str(tmp_path / "landing"))
    validation = LineValidation(delivery.lines(spark, LOCATIONS), FORMATS)
    assert validation.tally(LOCATIONS).worst_file_rejected == 13
    assert {row.line_no for row in validation.rejected_lines().collect()} == set(
        range(3, 40, 3)
    )
    expected = [(f"K{line_no}", "DE") for line_no in range(2, 40) if line_no % 3]
    assert to_multiset(validation.accepted_rows(LOCATIONS)) == to_multiset(expected)


def test_export_folder_is_discovered_as_single_delivery(spark, tmp_path):
    (tmp_path / "source_erp").mkdir()
    for table in (DEMOGRAPHICS, CATEGORIES, "erp_notes"):
        (
            tmp_path / "source_erp" / f"{table.removeprefix('erp_').upper()}.csv"
        ).write_text("header\n")
    (delivery,) = find_deliveries(spark, str(tmp_path))
    assert delivery.paths.keys() == {DEMOGRAPHICS, CATEGORIES}


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_deliveries(spark, str(tmp_path / "absent"))
