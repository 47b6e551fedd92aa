"""Row-level cleansing transformations. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from smeltery.functions.dates import timestamp_ntz_literal
from smeltery.functions.keys import normalize_key_if_string, normalize_key
from smeltery.sources.schemas import LOAD_TIME_COLUMN


class KeyPart(NamedTuple):
    """A substring of a composite key. ``start`` is 1-based; without a ``length`` it extends to the end of the key."""

    start: int
    length: int | None = None
    replace: tuple[str, str] | None = None


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns. Other whitespace is preserved."""
    return df.withColumns({name: F.trim(name) for name in columns})


def split_composite_key(
    df: DataFrame, source_col: str, parts: Mapping[str, KeyPart]
) -> DataFrame:
    """Split a composite key into named columns by position. A part may overwrite ``source_col``."""

    def extract_part(part: KeyPart) -> Column:
        substring = F.substr(
            source_col,
            F.lit(part.start),
            None if part.length is None else F.lit(part.length),
        )
        return (
            F.replace(substring, *map(F.lit, part.replace))
            if part.replace
            else substring
        )

    return df.withColumns({name: extract_part(part) for name, part in parts.items()})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null. The predicate is pushed down to the scan."""
    return reduce(DataFrame.where, [F.col(key).isNotNull() for key in keys], df)


def filter_keys(
    df: DataFrame, key: str, values: Sequence[Any], exact: bool = False
) -> DataFrame:
    """Keep rows whose key is in ``values``. String matching ignores case and trailing spaces unless ``exact``."""
    allowed_values = [
        normalize_key(F.lit(value)) if isinstance(value, str) and not exact else value
        for value in values
    ]
    return df.filter(normalize_key_if_string(df, key, exact).isin(allowed_values))


def add_load_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add a load timestamp column set to ``as_of``."""
    return df.withColumn(LOAD_TIME_COLUMN, timestamp_ntz_literal(as_of))


def conform_to_schema(
    df: DataFrame, schema: StructType, max_length: int | None = None
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types.

    An invalid cast, or a string longer than ``max_length``, fails the job regardless of the
    session's ANSI setting. Values are never silently truncated or set to null.
    """

    def cast_field(field: StructField) -> Column | str:
        has_length_limit = max_length is not None and isinstance(
            field.dataType, StringType
        )
        if df.schema[field.name].dataType == field.dataType and not has_length_limit:
            return field.name
        raw = F.col(field.name)
        value = raw.try_cast(field.dataType)
        is_invalid = raw.isNotNull() & value.isNull()
        if has_length_limit:
            is_invalid |= F.length(value) > max_length
        error = F.raise_error(f"A value does not fit the declared column {field.name}")
        return F.when(is_invalid, error).otherwise(value).alias(field.name)

    return df.select(*map(cast_field, schema))


def prepend_literal_columns(df: DataFrame, **labels: Any) -> DataFrame:
    """Add literal columns, such as the source layer name, before the existing columns."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)
