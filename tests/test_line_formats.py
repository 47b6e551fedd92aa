"""Line validation against a plain Python reading of the same rules. All lines are made up for the tests."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.runtime import create_literal_df
from smeltery.sources.formats import LineFormat
from smeltery.sources.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from tests.support import to_multiset

ALL_TYPES_SCHEMA = columns(id=BIGINT, name=TEXT, cost=INT, born=DATE, seen=TIMESTAMP)


def convert(text, data_type):
    if text == "" or data_type == TEXT:
        return text or None
    if data_type in (INT, BIGINT):
        bound = 2**31 if data_type == INT else 2**63
        if re.fullmatch(r"[+-]?[0-9]+", text) and -bound <= int(text) < bound:
            return int(text)
    elif re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?", text
    ):
        return (date if data_type == DATE else datetime).fromisoformat(text)
    raise ValueError(text)


def validate_line(line, schema):
    """Return a line's validation status and its parsed row, which is None unless the line is accepted."""
    fields = line.split(",")
    if line.strip(" ") == "":
        return "blank", None
    if len(fields) != len(schema):
        return "field_count", None
    try:
        row = tuple(
            convert(text, column.dataType)
            for text, column in zip(fields, schema, strict=True)
        )
    except ValueError:
        return "bad_value", None
    return (
        ("too_long", None)
        if any(isinstance(value, str) and len(value) > 50 for value in row)
        else ("accepted", row)
    )


def assert_matches_python_validation(spark, lines, schema):
    line_format = LineFormat(schema)
    expected = {line: validate_line(line, schema) for line in lines}
    lines_df = create_literal_df(
        spark, [(line,) for line in expected], "line_text string"
    )
    assert dict(lines_df.select("line_text", line_format.verdict()).collect()) == {
        line: status for line, (status, _) in expected.items()
    }
    parsed_rows = [
        tuple(row.values()) for row in line_format.parse(lines_df).toArrow().to_pylist()
    ]
    assert to_multiset(parsed_rows) == to_multiset(
        row for _, row in expected.values() if row
    )


@pytest.mark.parametrize("kind, bound", [(INT, 2**31), (BIGINT, 2**63)])
def test_integers_are_accepted_within_type_range(spark, kind, bound):
    steps = [
        0,
        *(sign * 10**power for power in range(len(str(bound))) for sign in (1, -1)),
    ]
    numbers = [0, 7, *(bound + step - offset for step in steps for offset in (0, 1))]
    lines = [
        f"{sign}{zeros}{number}"
        for number in numbers
        for sign in ("", "+", "-")
        for zeros in ("", "0" * 25)
    ]
    assert_matches_python_validation(
        spark,
        [*lines, "+", "-", "--1", " 1", "1 ", "1.0", "1e3", "1L", "١"],
        columns(n=kind),
    )


def test_only_valid_calendar_dates_are_accepted(spark):
    lines = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    lines += [f"{year:04d}-02-29" for year in range(2500)]
    lines += [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2024-1-1",
        "20240101",
        "2024-01-01 ",
        "2024-01-01 00:00:00",
    ]
    assert_matches_python_validation(spark, lines, columns(day=DATE))


def test_timestamp_time_component_is_optional(spark):
    times = [
        "",
        " 00:00:00",
        " 23:59:59",
        " 24:00:00",
        " 12:60:00",
        " 12:00:60",
        " 12:00",
        "T12:00:00",
        " 12:00:00.5",
    ]
    assert_matches_python_validation(
        spark, [f"2024-02-29{time}" for time in times], columns(seen=TIMESTAMP)
    )


def test_text_length_counts_characters_not_bytes(spark):
    lines = [character * length for character in "aä𝒶" for length in (50, 51, 12_000)]
    assert_matches_python_validation(
        spark, [*lines, " ", "\t", '"NULL"'], columns(name=TEXT)
    )


BORDERLINE_FIELDS = ["", "", "7", "-3000000000", "2024-02-29", "2023-02-29", "x" * 51]
FIELDS = st.sampled_from(BORDERLINE_FIELDS) | st.text(' "a1-\r;', max_size=3)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELDS, min_size=4, max_size=6).map(",".join),
        min_size=60,
        max_size=120,
    )
)
def test_rejection_reason_is_first_failed_check(spark, texts):
    assert_matches_python_validation(spark, texts, ALL_TYPES_SCHEMA)


def test_custom_separator_is_matched_literally(spark):
    lines_df = create_literal_df(spark, [("1|a,b",), ("1,a",)], "line_text string")
    assert LineFormat(columns(id=INT, name=TEXT), separator="|").parse(
        lines_df
    ).collect() == [(1, "a,b")]


@pytest.mark.parametrize("separator", ["", ";;", "-", "1"])
def test_ambiguous_separators_are_rejected(separator):
    with pytest.raises(ValueError, match="separator"):
        LineFormat(ALL_TYPES_SCHEMA, separator)
