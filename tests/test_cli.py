"""Tests for the CLI, from loading exported files to querying the star schema with SQL."""

from datetime import date, datetime

import pytest

from smeltery.cli import build_parser, main
from smeltery.jobs import all_jobs
from smeltery.sources import files
from smeltery.sources.schemas import SALES
from tests.support import VALID_LINES, write_landing_files

NOW = datetime(2026, 3, 4, 5, 6)


def test_loads_and_queries_exported_files(spark, tmp_path, capsys):
    for table, lines in VALID_LINES.items():
        source_system, _, name = table.partition("_")
        path = tmp_path / "export" / f"source_{source_system}" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["header", *lines]))
    export_path, warehouse_path, output_path = (
        str(tmp_path / name) for name in ("export", "warehouse", "output")
    )

    assert (
        main(
            [
                "warehouse_refresh",
                export_path,
                "--target",
                warehouse_path,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).select(
        "order_number", "country"
    ).collect() == [("W1", "Germany")]

    spark.sql("DROP VIEW gold.dim_customers")
    spark.sql("DROP TABLE gold.stored_dim_customers")
    assert (
        main(["sql", warehouse_path, "SELECT first_name FROM gold.dim_customers"]) == 0
    )
    assert "Ana" in capsys.readouterr().out

    assert (
        main(["customer_report", warehouse_path, "--output", str(tmp_path / "report")])
        == 0
    )
    assert (tmp_path / "warehouse" / "gold" / "customer_report").is_dir()

    assert main(["unused", warehouse_path]) == 0
    # After the initial load, the only unused folders are the empty ones the tables were created with.
    unused_folders = capsys.readouterr().out.splitlines()
    assert len(unused_folders) >= 12 and not any(
        files.has_data_files(spark, folder) for folder in unused_folders
    )


@pytest.mark.parametrize("job", ["load_bronze", "warehouse_refresh"])
def test_failed_load_returns_nonzero_exit_code(spark, tmp_path, job):
    write_landing_files(tmp_path, date(2024, 10, 31), {SALES: VALID_LINES[SALES]})
    assert main([job, str(tmp_path)]) == 1


@pytest.mark.parametrize(
    "command, setting, value",
    [
        (["load_bronze", "in", "--no-strict"], "strict", False),
        (["top_products", "in", "--places", "3"], "places", 3),
        (
            ["order_forecast", "in", "--forecast-to", "2025-03-31"],
            "forecast_to",
            date(2025, 3, 31),
        ),
        (["preview_end_dates", "in", "--products", "A", "B"], "products", ["A", "B"]),
    ],
)
def test_job_settings_are_parsed_as_typed_options(command, setting, value):
    assert getattr(build_parser(NOW).parse_args(command), setting) == value


def test_help_lists_every_job():
    help_text = build_parser(NOW).format_help()
    assert all(name in help_text for name in all_jobs())
