"""Tests for scratch space and concurrent actions."""

from types import SimpleNamespace

import pytest

from smeltery.plans.bronze import load_bronze
from smeltery.plans.gold import dim_products
from smeltery.runtime import (
    keeps_only_result,
    materialize,
    scratch_space,
    get_checkpoint_dir,
    run_concurrently,
)
from smeltery.sources import files


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = [
        files.qualify_path(spark, path)
        for path in materialize(spark.range(5)).inputFiles()
    ]
    checkpoint_dir = files.qualify_path(spark, get_checkpoint_dir(spark))
    assert paths and all(path.startswith(checkpoint_dir) for path in paths)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_space(spark):
        (scratch_paths,) = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()
        )
    assert not any(files.exists(spark, path) for path in scratch_paths)
    assert outer_df.count() == 1


@pytest.mark.parametrize("job", [load_bronze, dim_products])
def test_job_writing_to_warehouse_cleans_up_scratch_data(
    spark, warehouse, odd_folder, job
):
    entries_before = files.list_folder(spark, get_checkpoint_dir(spark))
    assert job(spark, odd_folder, warehouse.folder).collect()
    assert files.list_folder(spark, get_checkpoint_dir(spark)) == entries_before


def test_multi_step_job_keeps_only_final_result(spark):
    entries_before = set(files.list_folder(spark, get_checkpoint_dir(spark)))
    result_df = keeps_only_result(
        lambda session: materialize(materialize(session.range(3)))
    )(spark)
    assert (
        result_df.count() == 3
        and len(
            set(files.list_folder(spark, get_checkpoint_dir(spark))) - entries_before
        )
        == 1
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(1000).count, lambda: "quick") == [
        1000,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
