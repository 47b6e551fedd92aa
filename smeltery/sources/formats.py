"""Validate delimited lines and parse them into typed rows.

Fields map to columns by position, quotes are ordinary characters, empty fields are null and text is not trimmed.
Spark's CSV reader is too permissive for this: it parses dates leniently, silently drops some malformed lines and cannot
report why a line failed. Instead, the schema is compiled to a regular expression, so a valid line costs a single match.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.sources.schemas import BIGINT, DATE, INT, MAX_TEXT_LENGTH, TEXT, TIMESTAMP


def _bounded_number_pattern(limit: int) -> str:
    """Build a regex for numbers up to ``limit``: fewer digits, a lower first differing digit, or ``limit`` itself."""
    digits = str(limit)
    lower_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        "(?:"
        + "|".join([rf"\d{{0,{len(digits) - 1}}}+", *lower_patterns, digits])
        + ")"
    )


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return rf"[+-]?+(?=\d)0*+{_bounded_number_pattern(bound - 1)}|-0*+{bound}"


_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    rf"(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
)
_VALID_DATE_PATTERN = (
    rf"(?:(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|{_LEAP_DAY_PATTERN})"
)

# Required format for each non-text type. Any matching value is guaranteed to cast successfully.
VALUE_PATTERNS = {
    INT: _integer_pattern(32),
    BIGINT: _integer_pattern(64),
    DATE: _VALID_DATE_PATTERN,
    TIMESTAMP: _VALID_DATE_PATTERN + r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}

ACCEPTED, BLANK = "accepted", "blank"
REJECT_REASONS = ("field_count", "bad_value", "too_long")


def is_blank() -> Column:
    """Check whether ``line_text`` is empty or all spaces."""
    return F.trim("line_text") == ""


@dataclass(frozen=True)
class LineFormat:
    """The record format of a delimited file. Its methods operate on the ``line_text`` column."""

    schema: StructType
    separator: str = ","
    max_length: int = MAX_TEXT_LENGTH

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\d +:-]", self.separator):
            raise ValueError(
                "The separator must be one character that numbers and dates do not contain"
            )
        for field in self.schema:
            if field.dataType not in (TEXT, *VALUE_PATTERNS):
                raise ValueError(
                    f"{field.name} has the unsupported type {field.dataType.simpleString()}"
                )

    def verdict(self) -> Column:
        """Classify each line as ``accepted``, ``blank``, or the first of the ``REJECT_REASONS`` that applies."""
        any_text = f"{self._text_character}*+"
        return (
            F.when(self._fits(), ACCEPTED)
            .when(is_blank(), BLANK)
            .when(~self._has_fields(any_text for _ in self.schema), "field_count")
            .when(~self._has_fields(self._patterns(any_text)), "bad_value")
            .otherwise("too_long")
        )

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Filter to valid lines and parse them, returning the ``keep`` columns followed by the schema columns."""
        return self.convert(lines.filter(self._fits()), keep)

    def convert(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse lines already known to be valid, returning the same columns as ``parse``."""
        fields = F.split("line_text", re.escape(self.separator)).alias("_fields")
        raw_values = [F.get("_fields", index) for index in range(len(self.schema))]
        typed_values = [
            F.when(raw_value != "", raw_value)
            .try_cast(field.dataType)
            .alias(field.name)
            for field, raw_value in zip(self.schema, raw_values, strict=True)
        ]
        return lines.select(*keep, fields).select(*keep, *typed_values)

    @property
    def _text_character(self) -> str:
        return f"[^{re.escape(self.separator)}]"

    def _patterns(self, text_pattern: str) -> list[str]:
        return [
            VALUE_PATTERNS.get(field.dataType, text_pattern) for field in self.schema
        ]

    def _fits(self) -> Column:
        return self._has_fields(
            self._patterns(f"{self._text_character}{{0,{self.max_length}}}+")
        )

    def _has_fields(self, patterns: Iterable[str]) -> Column:
        """Check that a line is not blank and that each field is empty or matches its pattern.

        Every field is an atomic group, so a malformed line fails without backtracking through the earlier fields.
        """
        field_patterns = [
            f"(?>(?:{pattern})?(?!{self._text_character}))" for pattern in patterns
        ]
        return F.col("line_text").rlike(
            rf"\A(?! *+\z){re.escape(self.separator).join(field_patterns)}\z"
        )


def validate_lines_by_source(formats: Mapping[str, LineFormat]) -> Column:
    """Validate each line against the format for its ``source_name``. The result is null for unknown sources."""
    source = F.col("source_name")
    return F.coalesce(
        *[
            F.when(source == name, line_format.verdict())
            for name, line_format in formats.items()
        ]
    )
