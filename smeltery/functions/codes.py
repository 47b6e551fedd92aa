"""Map codes and synonyms to standard labels. Matching ignores case and surrounding spaces."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName

UNKNOWN = "n/a"


def _lookup_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    entries = [
        F.lit(text)
        for raw_code, label in labels.items()
        for text in (raw_code.upper(), label)
    ]
    return F.try_element_at(F.create_map(*entries), F.upper(F.trim(code)))


def _invert_synonym_groups(groups: Mapping[str, Sequence[str]]) -> dict[str, str]:
    return {
        synonym: label for label, synonyms in groups.items() for synonym in synonyms
    }


def decode_codes(
    code: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map each code to its label, using ``default`` for null and unmapped codes."""
    return F.coalesce(_lookup_label(code, labels), F.lit(default))


def merge_synonyms(
    value: ColumnOrName, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> Column:
    """Map each synonym to its canonical label, using ``default`` for all other values."""
    return decode_codes(value, _invert_synonym_groups(groups), default)


def standardize_values(
    value: ColumnOrName, groups: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> Column:
    """Standardize known synonyms in a column with no fixed set of values, such as country.

    Null and blank values map to ``blank``. Unmapped values are trimmed and keep their case.
    """
    return F.coalesce(
        _lookup_label(value, _invert_synonym_groups(groups) | {"": blank}),
        F.trim(value),
        F.lit(blank),
    )


def coalesce_known_values(
    sources: Sequence[ColumnOrName], unknown: str = UNKNOWN
) -> Column:
    """Return the first value that is neither null nor ``unknown``, falling back to ``unknown``."""
    return F.coalesce(
        *[F.nullif(source, F.lit(unknown)) for source in sources], F.lit(unknown)
    )


def fill_missing(column: ColumnOrName, value: Any) -> Column:
    """Replace null with ``value``."""
    return F.coalesce(column, F.lit(value))
