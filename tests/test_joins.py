"""Salted joins return the same rows as unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators import joins
from smeltery.operators.joins import (
    SKEW_JOIN_SETTING,
    Lookup,
    balanced_join,
    enrich_master,
    flag_unmatched,
)
from smeltery.runtime import configured, is_small, create_literal_df
from tests.support import to_multiset, with_failing_task, get_physical_plan


def make_keyed_df(spark, keys, value_col, kind="int"):
    return create_literal_df(
        spark,
        [(key, index) for index, key in enumerate(keys)],
        f"key {kind}, {value_col} int",
    )


@pytest.fixture
def salted_by_hand(spark, as_if_large):
    with configured(spark, {SKEW_JOIN_SETTING: "false"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("conditional", [False, True])
def test_salted_join_matches_unsalted_join_with_skew_on_either_side(
    spark, salted_by_hand, how, conditional
):
    left_df = make_keyed_df(
        spark, [1] * 20 + [2] * 2 + [3] * 9 + [4] * 8 + [None] * 7 + [5, 6], "a"
    )
    right_df = make_keyed_df(
        spark,
        [1] * 2 + [2] * 20 + [3] * 9 + [None] * 7 + [7] * 8 + [5],
        "b",
        kind="bigint",
    )
    condition = (F.col("a") + F.col("b")) % 3 == 0 if conditional else None
    joined_df = balanced_join(left_df, right_df, ["key"], how, condition)
    unsalted_df = left_df.join(
        right_df,
        (left_df.key == right_df.key) & (condition if conditional else F.lit(True)),
        how,
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        unsalted_df
        if how in ("semi", "anti")
        else unsalted_df.select(left_df.key, "a", "b")
    )


def test_hot_key_is_distributed_across_partitions(spark, salted_by_hand):
    left_df = spark.range(900, numPartitions=30).select(
        F.floor(F.col("id") / 1000).alias("key")
    )
    joined_df = balanced_join(left_df, spark.range(50).toDF("key"), ["key"], "left")
    rows_per_partition = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 900 and len(rows_per_partition) > 1


def test_every_hot_key_gets_salt_buckets_proportional_to_row_count(spark, as_if_large):
    right_df = spark.range(600 * 6 + 54, numPartitions=8).selectExpr(
        "least(id DIV 6, 599) AS key"
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with configured(spark, many_partitions_conf):
        assert joins._estimate_salt_buckets(
            right_df, ["key"], F.col("key")
        ) == dict.fromkeys(range(599), 2) | {599: 20}
        assert (
            balanced_join(
                spark.range(601).toDF("key"), right_df, ["key"], "left"
            ).count()
            == right_df.count() + 1
        )


def test_aqe_handles_skew_without_sampling_between_aggregations_on_join_key(
    spark, as_if_large
):
    left_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id < 900, id % 50, 0) AS key", "id"
    )
    right_df = (
        spark.range(500)
        .groupBy((F.col("id") % 50).alias("key"))
        .agg(F.count("*").alias("weight"))
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    low_threshold_conf = {
        f"spark.sql.adaptive.{setting}": "2k" for setting in size_settings
    }
    with configured(spark, low_threshold_conf):
        assert "_salt" not in get_physical_plan(
            balanced_join(with_failing_task(left_df), right_df, ["key"], "left")
        )
        totals_df = (
            balanced_join(left_df, right_df, ["key"], "left")
            .groupBy("key")
            .agg(F.sum("id"), F.sum("weight"))
        )
        assert len(totals_df.collect()) == 50 and "skew=true" in get_physical_plan(
            totals_df
        )


def test_table_is_broadcast_only_below_size_threshold(spark, any_size):
    joined_df = balanced_join(spark.range(100), spark.range(10), ["id"], "left")
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast_enabled


def test_joining_small_batch_does_not_shuffle_large_table(spark):
    batch_df = make_keyed_df(spark, [5, 5, -1, None], "a")
    large_df = spark.range(3_000_000).select(F.col("id").alias("key"), "id")
    joined_df = balanced_join(batch_df, large_df, ["key"], "left")
    assert not is_small(large_df) and "SortMergeJoin" not in get_physical_plan(
        joined_df
    )
    assert to_multiset(joined_df) == to_multiset(
        [(5, 0, 5), (5, 1, 5), (-1, 2, None), (None, 3, None)]
    )


def test_unsupported_join_type_is_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        balanced_join(spark.range(1), spark.range(1), ["id"], "full")


def test_enrichment_preserves_all_rows_and_matches(spark, any_size):
    master_df = create_literal_df(spark, [("k1",), (" k1",), (None,)], "number string")
    lookup_df = create_literal_df(
        spark, [("K1 ", "a"), ("k1", "b"), (None, "c")], "cid string, value string"
    )
    lookups = [Lookup(lookup_df, "number", "cid")]
    assert to_multiset(enrich_master(master_df, lookups)) == to_multiset(
        [("k1", "a"), ("k1", "b"), (" k1", None), (None, None)]
    )
    assert to_multiset(enrich_master(master_df, lookups, exact=True)) == to_multiset(
        [("k1", "b"), (" k1", None), (None, None)]
    )


def test_flag_unmatched_does_not_duplicate_rows(spark, any_size):
    df = make_keyed_df(spark, [1] * 5 + [2] * 5 + [None], "a").drop("a")
    flagged_df = flag_unmatched(
        df, "unknown", Lookup(make_keyed_df(spark, [1, 1, None, 3], "b"), "key", "key")
    )
    assert to_multiset(flagged_df) == {(1, False): 5, (2, True): 5, (None, True): 1}
