"""Every deterministic job returns exactly the columns, types and rows of its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from smeltery.jobs import all_jobs
from smeltery.runtime import configured
from smeltery.sources.warehouse import NAMESPACE_PREFIX_KEY
from smeltery.specs import get_job_sql, statements
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_data_folder,
    get_physical_plan,
)

JOBS_WITH_SQL = [name for name in all_jobs() if name in statements()]

# Matches Cartesian products, nested loop joins, Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|EvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def assert_scalable_plan(df):
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))


def compare(spark, name, folder, settings):
    session = spark.newSession()
    with configured(session, settings):
        result_df = all_jobs()[name](session, folder)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, get_job_sql(name), folder)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every Parquet write, so that intermediate outputs are covered as well as results."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, checked_writes, odd_folder, empty_folder):
    """Submit the selected comparisons to a thread pool, each with its own Spark session and namespaces."""
    inputs = {
        "supplied": (get_data_folder("sf0.001"), {}),
        "odd_as_if_large": (odd_folder, LARGE_DATA_CONF),
        "empty": (empty_folder, {}),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for index, case in enumerate(selected_cases):
        folder, settings = inputs[case["tables"]]
        case_settings = settings | {NAMESPACE_PREFIX_KEY: f"case{index}_"}
        futures[case["name"], case["tables"]] = pool.submit(
            compare, spark, case["name"], folder, case_settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_checks_detect_result_mismatches_and_unscalable_plans(
    spark, checked_writes, empty_folder, tmp_path
):
    reference_sql = "SELECT unnest([0, 1, 1])::BIGINT AS id"
    for mismatched_df in (
        spark.range(2),
        spark.range(3),
        spark.sql("SELECT explode(array(0, 1, 1)) AS id"),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(mismatched_df, reference_sql, empty_folder)
    with pytest.raises(AssertionError):
        spark.range(9, numPartitions=2).select(
            F.rank().over(Window.orderBy("id"))
        ).write.parquet(f"{tmp_path}/ranks")
