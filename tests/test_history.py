"""Tests for latest-record deduplication, validity periods and as-of joins."""

import random
from datetime import date, timedelta

from smeltery.operators.history import (
    build_change_periods,
    filter_current_rows,
    derive_end_dates,
    join_as_of,
    latest_per_key,
)
from smeltery.runtime import create_literal_df
from tests.support import to_multiset


def day(offset):
    return None if offset is None else date(2020, 1, 1) + timedelta(offset)


def test_latest_per_key_keeps_latest_record_and_sorts_null_dates_last(spark):
    records = [
        ("k1", day(1), "old"),
        ("K1 ", day(2), "b"),
        ("k1", day(2), "a"),
        ("k1", None, "x"),
        ("k2", None, "y"),
    ]
    df = create_literal_df(spark, records, "key string, made date, name string")
    for exact, expected_names in ((False, ["a", "y"]), (True, ["a", "b", "y"])):
        assert (
            sorted(
                row.name
                for row in latest_per_key(
                    df, ["key"], "made", ["name"], exact
                ).collect()
            )
            == expected_names
        )


def test_end_date_is_day_before_next_version_starts(spark, any_size):
    start_dates = [None, date(2019, 3, 1), date(2020, 3, 1), date(2020, 3, 1)]
    df = create_literal_df(
        spark,
        [("p", *version) for version in enumerate(start_dates)],
        "key string, id int, start date",
    )
    periods_df = derive_end_dates(df, ["key"], "start", "end", ["id"])
    expected_end_dates = [date(2019, 2, 28), date(2020, 2, 29), date(2020, 2, 29), None]
    assert to_multiset(periods_df.select("id", "end")) == to_multiset(
        enumerate(expected_end_dates)
    )
    assert filter_current_rows(periods_df, "end").first().id == 3


def test_new_period_starts_only_when_tracked_value_changes(spark):
    names = [None, None, "a", "a", None]
    records = [(1, day(10 * index), name) for index, name in enumerate(names)]
    df = create_literal_df(spark, records, "id int, made date, name string")
    assert to_multiset(build_change_periods(df, "id", "made", ["name"])) == to_multiset(
        [
            (1, 1, None, day(0), day(19)),
            (1, 2, "a", day(20), day(39)),
            (1, 3, None, day(40), None),
        ]
    )


def test_as_of_join_finds_effective_version_in_long_history(spark, any_size):
    rng = random.Random(2)
    version_starts = [("long", start) for start in range(0, 13_000, 3)]
    version_starts += [("short", 5), ("short", 5), ("short", None), (None, 1)]
    versions = [
        (key, day(start), cost) for cost, (key, start) in enumerate(version_starts)
    ]
    sale_offsets = [
        -1,
        0,
        191,
        192,
        12_287,
        12_288,
        99_999,
        None,
        *rng.sample(range(13_000), 40),
    ]
    sales = [
        (key, day(offset))
        for key in ("long", "short", "unknown", None)
        for offset in sale_offsets
    ]

    def get_effective_version(key, sale_date):
        candidates = [
            row[1:]
            for row in versions
            if key and row[0] == key and row[1] and sale_date and row[1] <= sale_date
        ]
        return max(candidates, default=(None, None))

    sales_df = create_literal_df(spark, sales, "key string, sold date")
    versions_df = create_literal_df(
        spark, versions, "product string, start date, cost int"
    )
    joined_df = join_as_of(sales_df, "key", "sold", versions_df, "product", "start")
    assert to_multiset(joined_df) == to_multiset(
        (*sale, *get_effective_version(*sale)) for sale in sales
    )
