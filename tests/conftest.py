"""Shared test fixtures, including the Spark session and a temporary warehouse."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from smeltery.runtime import configured
from smeltery.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    CapturedWrite,
    get_data_folder,
    get_physical_plan,
    write_raw,
)

# Reduce planning and reporting overhead, which dominates thousands of tiny jobs. Query plans are unaffected.
TEST_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("smeltery-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("managed")))
        .config(map=TEST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_large"])
def any_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test once with the default config and once on the code paths for large, skewed tables."""
    with configured(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run a test on the code paths for large, skewed tables."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def over_threshold(spark: SparkSession) -> Iterator[None]:
    """Lower the automatic broadcast join threshold so that every table exceeds it."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[CapturedWrite]:
    """Capture every Parquet write made during a test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(
        writer: DataFrameWriter, path: str, **options: str | None
    ) -> None:
        captured_writes.append(
            CapturedWrite(
                path, get_physical_plan(writer._df), writer._spark.conf.getAll
            )
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_folder", "empty_folder"])
def small_folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "odd_folder", "empty_folder"])
def any_folder(request: pytest.FixtureRequest) -> str:
    return (
        get_data_folder(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )
