"""Building blocks for feature vectors."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot_encode(value: Column, categories: Sequence[Any]) -> Column:
    """Return an array with 1.0 for the category that matches ``value`` and 0.0 for all others."""
    return F.transform(
        F.lit(list(categories)),
        lambda category: category.eqNullSafe(value).cast("double"),
    )


def one_hot_encode_weekday(date_col: str) -> Column:
    """One-hot encode the weekday as Tuesday to Sunday, with Monday as the reference category."""
    return one_hot_encode(F.weekday(date_col), range(1, 7))


def assemble_feature_vector(scalars: Sequence[Column], *arrays: Column) -> Column:
    """Concatenate numeric scalar and array columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(
        F.concat(F.array(*scalars).cast("array<double>"), *arrays)
    ).alias("features")
