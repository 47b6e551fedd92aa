"""Expressions for cleaning and normalizing string keys."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions import ColumnOrName, as_column


def normalize_key(key: ColumnOrName) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(key))


def normalize_key_if_string(df: DataFrame, key: str, exact: bool = False) -> Column:
    """Apply ``normalize_key`` to a string column unless ``exact`` is set. Other types are returned unchanged."""
    is_string = isinstance(df.schema[key].dataType, StringType)
    return normalize_key(key) if is_string and not exact else F.col(key)


def strip_key_prefix(key: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case. Keys without the prefix are unchanged."""
    has_prefix = F.upper(F.substring(key, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(key, F.lit(len(prefix) + 1))).otherwise(
        as_column(key)
    )


def remove_key_separator(key: ColumnOrName, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(key, F.lit(separator), F.lit(""))


def key_format_pattern(key: ColumnOrName) -> Column:
    """Return a key's format pattern, e.g. ``'Kd-07 '`` becomes ``'Aa-99 '``."""
    return F.translate(
        key, ascii_uppercase + ascii_lowercase + digits, "A" * 26 + "a" * 26 + "9" * 10
    )


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the string length never changes."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
