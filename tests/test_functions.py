"""Tests for column functions against hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltery.functions import codes, dates, faults, keys, measures
from smeltery.plans import cleansing
from smeltery.runtime import configured, create_literal_df

AS_OF = datetime(2025, 1, 1)
MEASURES = ("amount", "quantity", "price")

# Maps raw (amount, quantity, price) to the expected repaired values.
EXPECTED_REPAIRS = {
    (20, 2, 10): (20, 2, 10),
    (None, 2, 10): (20, 2, 10),
    (-20, 2, 10): (20, 2, 10),
    (25, 2, 10): (20, 2, 10),
    (20, 2, -10): (20, 2, 10),
    (25, 2, -10): (20, 2, 12),
    (None, 2, -10): (20, 2, None),
    (25, 2, None): (25, 2, 12),
    (-25, 2, None): (None, 2, -12),
    (20, 2, 0): (0, 2, 10),
    (20, 0, 10): (0, 2, 10),
    (20, -2, 10): (-20, 2, 10),
    (20, None, 10): (20, 2, 10),
    (None, 2, None): (None, 2, None),
    (20, 0, None): (20, None, None),
    (20, 0, 0): (0, None, None),
    (20, None, 0): (20, None, None),
    (1, 2**31 - 1, -(2**31)): ((2**31 - 1) * 2**31, 2**31 - 1, 0),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, data_type, expr, expected):
    df = create_literal_df(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert dict(df.select("value", expr).collect()) == expected


def make_measures_df(spark, rows):
    return create_literal_df(spark, rows, "amount int, quantity int, price int")


def test_code_lookup_ignores_case_and_spaces_but_not_tabs(spark):
    expected = {
        " s": "Single",
        "M ": "Married",
        "\tM": "n/a",
        "Single": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        codes.decode_codes("value", cleansing.MARITAL_STATUSES),
        expected,
    )


def test_synonyms_map_to_same_label(spark):
    expected = {
        " female": "Female",
        "F": "Female",
        "MALE ": "Male",
        "x": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        codes.merge_synonyms("value", cleansing.GENDER_SPELLINGS),
        expected,
    )


def test_unmapped_countries_preserve_case(spark):
    expected = {
        "de": "Germany",
        " usa": "United States",
        " peru ": "peru",
        " ": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        codes.standardize_values("value", cleansing.COUNTRY_SPELLINGS),
        expected,
    )


def test_coalesce_returns_first_known_value(spark):
    df = create_literal_df(
        spark,
        [("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
        "crm string, erp string",
    )
    assert [
        row[0]
        for row in df.select(codes.coalesce_known_values(["crm", "erp"])).collect()
    ] == [
        "Male",
        "Female",
        "n/a",
    ]


def test_only_missing_values_are_filled(spark):
    assert_maps(spark, "int", codes.fill_missing("value", 0), {None: 0, -5: -5, 3: 3})


def test_key_prefix_is_stripped_once_ignoring_case(spark):
    expected = {
        "NASK1": "K1",
        "nasK1": "K1",
        "NASNAS1": "NAS1",
        "NAS": "",
        " NASK1": " NASK1",
        None: None,
    }
    assert_maps(spark, "string", keys.strip_key_prefix("value", "NAS"), expected)


def test_only_ascii_hyphens_are_removed(spark):
    assert_maps(
        spark,
        "string",
        keys.remove_key_separator("value"),
        {"K-0-1": "K01", "K–1 ": "K–1 ", None: None},
    )


def test_key_normalization_uppercases_and_trims_trailing_spaces(spark):
    assert_maps(
        spark,
        "string",
        keys.normalize_key("value"),
        {"k1  ": "K1", " k1": " K1", "k1\t": "K1\t", None: None},
    )


def test_key_format_pattern_masks_only_ascii_letters_and_digits(spark):
    assert_maps(
        spark,
        "string",
        keys.key_format_pattern("value"),
        {"Kd-07 ": "Aa-99 ", "Ä_1": "Ä_9", "": "", None: None},
    )


def test_integer_dates_require_eight_digits(spark, any_ansi_mode):
    expected = {
        10000101: date(1000, 1, 1),
        15821010: date(1582, 10, 10),
        99991231: date(9999, 12, 31),
    }
    expected |= dict.fromkeys(
        [0, -1, -20230101, 2023011, 202301011, 19000229, -(2**31), None]
    )
    assert_maps(spark, "int", dates.parse_int_date("value"), expected)


def test_integer_dates_parse_exactly_the_valid_calendar_dates(spark, any_ansi_mode):
    parsed_df = (
        spark.range(20230000, 20250000)
        .select("id", dates.parse_int_date("id").alias("day"))
        .dropna()
    )
    valid_dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(365 + 366)]
    assert dict(parsed_df.collect()) == {
        int(day.strftime("%Y%m%d")): day for day in valid_dates
    }
    assert parsed_df.filter(dates.format_int_date("day") != F.col("id")).isEmpty()


def test_strict_parsing_raises_only_on_nonexistent_dates(spark):
    strict_expr = dates.parse_int_date("value", strict=True)
    assert_maps(spark, "int", strict_expr, {0: None, 20240229: date(2024, 2, 29)})
    with pytest.raises(PySparkException, match="No such day: 20230230"):
        assert_maps(spark, "int", strict_expr, {20230230: None})


def test_only_dates_after_as_of_date_are_nullified(spark):
    unchanged_dates = [date(1900, 1, 1), date(2025, 1, 1), None]
    expected = {day: day for day in unchanged_dates} | {date(2025, 1, 2): None}
    assert_maps(spark, "date", dates.nullify_future_dates("value", AS_OF), expected)


def test_load_timestamp_ignores_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            spark.range(1).select(dates.timestamp_ntz_literal(AS_OF)).first()[0]
            == AS_OF
        )


def test_each_measure_is_repaired_from_raw_values(spark, any_ansi_mode):
    rules = (measures.repair_amount, measures.repair_quantity, measures.repair_price)
    repair_exprs = [rule(*MEASURES) for rule in rules]
    assert {
        row[:3]: row[3:]
        for row in make_measures_df(spark, EXPECTED_REPAIRS)
        .select("*", *repair_exprs)
        .collect()
    } == EXPECTED_REPAIRS


def test_strict_repair_raises_on_division_by_zero(spark):
    with pytest.raises(PySparkException, match="Zero price"):
        make_measures_df(spark, [(20, 0, 0)]).select(
            measures.repair_quantity(*MEASURES, strict=True)
        ).collect()


def test_measures_are_flagged_unless_all_positive_and_consistent(spark, any_ansi_mode):
    df = make_measures_df(spark, [*EXPECTED_REPAIRS, (20, -2, -10), (0, 65536, 65536)])
    assert df.filter(~faults.has_inconsistent_measures(*MEASURES)).collect() == [
        (20, 2, 10)
    ]


def test_is_padded_detects_leading_and_trailing_spaces(spark):
    expected = {
        " a": True,
        "a ": True,
        " ": True,
        "a b": False,
        "": False,
        "\ta\u00a0": False,
        None: None,
    }
    assert_maps(spark, "string", faults.is_padded("value"), expected)
    assert_maps(
        spark,
        "string",
        faults.is_padded("value", leading_only=True),
        {" a": True, "a ": False},
    )


def test_integer_date_errors_are_classified(spark):
    expected = dict.fromkeys([19900101, 20500101, None]) | {20230230: "no_such_day"}
    expected |= dict.fromkeys([19891231, 20500102, 0, -1], "out_of_bounds")
    assert_maps(spark, "int", faults.classify_int_date_error("value"), expected)
