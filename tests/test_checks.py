"""Tests for the generic data quality checks and cleansing operators, using hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators import checks, cleanse, profile
from smeltery.operators.checks import Rule
from smeltery.operators.joins import Lookup
from smeltery.plans.cleansing import PRODUCT_KEY_PARTS
from smeltery.quality.listings import check_measures
from smeltery.quality.reconciliation import reconcile_gender
from smeltery.runtime import create_literal_df, materialize
from tests.support import to_multiset, get_physical_plan


def keys(spark, values, dtype="int"):
    return create_literal_df(spark, [(value,) for value in values], f"key {dtype}")


@pytest.mark.parametrize(
    "parent, orphans, plain_orphans",
    [
        ([1], {2}, {2, None}),
        ([1, None], set(), {2, None}),
        ([], {1, 2, None}, {1, 2, None}),
    ],
)
def test_orphan_checks_follow_sql_not_in_semantics(
    spark, any_size, parent, orphans, plain_orphans
):
    child_df = keys(spark, [1, 2, None])
    lookup = Lookup(keys(spark, parent), "key", "key")
    assert {
        row.key for row in checks.find_orphan_rows(child_df, lookup).collect()
    } == orphans
    assert dict(
        checks.find_orphan_keys(child_df.union(child_df), lookup).collect()
    ) == dict.fromkeys(orphans, 2)
    assert {
        row.key
        for row in checks.find_orphan_rows(child_df, lookup, null_aware=False).collect()
    } == plain_orphans


def test_single_null_key_is_a_key_violation_but_not_join_fanout(spark):
    df = keys(spark, ["a", "A ", "b", None], "string")
    assert to_multiset(checks.key_violations(df, ["key"])) == to_multiset(
        [("A", 2), (None, 1)]
    )
    assert to_multiset(checks.key_violations(df, ["key"], exact=True)) == to_multiset(
        [(None, 1)]
    )
    assert to_multiset(checks.join_fanout(df, ["key"])) == to_multiset([("A", 2)])


def test_orphan_surrogate_key_violates_star_schema_integrity(spark):
    violations_df = checks.star_integrity(
        keys(spark, [1, 2, None]), missing=Lookup(keys(spark, [1]), "key", "key")
    )
    assert to_multiset(violations_df) == to_multiset([(2, True), (None, True)])


def test_rules_on_one_table_share_a_scan(spark):
    df = materialize(keys(spark, [-1, 0, 5, None]))
    report_df = checks.quality_report(
        [
            Rule("t", "negative", "key", df, F.col("key") < 0),
            Rule("t", "huge", "key", df, F.col("key") > 9),
        ]
    )
    assert get_physical_plan(report_df).count("FileScan") == 1
    assert to_multiset(report_df.select("rule", "violations", "passed")) == to_multiset(
        [("negative", 1, False), ("huge", 0, True)]
    )


@pytest.mark.parametrize("job", [check_measures, reconcile_gender])
def test_reports_sort_nulls_first(spark, any_size, odd_folder, job):
    rows = job(spark, odd_folder).collect()
    assert len(rows) > 5 and rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_sort_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(600, numPartitions=12).select(
        F.floor(F.col("id") / 1000).alias("key")
    )
    partition_ids = (
        checks.sort_report(duplicates_df, ["key"])
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 600 and len(set(partition_ids)) > 1


def test_overlap_counts_each_key_once(spark):
    left_df = keys(spark, ["a", "a", "b", None], "string")
    right_df = keys(spark, ["A ", "c", "d", None], "string")
    assert profile.key_overlap(left_df, "key", right_df, "key").collect() == [(1, 2, 1)]


def test_profile_min_and_max_use_native_column_type(spark):
    df = create_literal_df(
        spark, [(9, "9"), (10, "10 "), (10, None)], "number int, text string"
    )
    assert to_multiset(profile.column_profile({"t": df})) == to_multiset(
        [
            ("t", "number", 3, 0, 2, "9", "10", None),
            ("t", "text", 3, 1, 2, "10 ", "9", 3),
        ]
    )


def test_composite_keys_are_split_by_position(spark):
    df = keys(spark, ["AA-BB-PN-1 ", "AA-B", None], "string")
    assert to_multiset(
        cleanse.split_composite_key(df, "key", PRODUCT_KEY_PARTS).drop("key")
    ) == to_multiset([("AA_BB", "PN-1 "), ("AA_B", ""), (None, None)])


def test_filter_keys_matches_normalized_keys_unless_exact(spark):
    df = keys(spark, ["a ", "A", " a", None], "string")
    assert to_multiset(cleanse.filter_keys(df, "key", ["a"])) == to_multiset(
        [("a ",), ("A",)]
    )
    assert cleanse.filter_keys(df, "key", ["A"], exact=True).collect() == [("A",)]
