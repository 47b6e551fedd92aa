"""Surrogate key generation for dimension tables and surrogate key lookup for fact tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.operators.joins import Lookup, enrich_master
from smeltery.operators.ordered import add_global_row_number


class Dimension(NamedTuple):
    """A dimension table and its keys: the fact table's ``fact_key`` joins to the dimension's ``business_key``."""

    table: DataFrame
    fact_key: str
    business_key: str
    surrogate_key: str


def surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add a gapless surrogate key as the first column, ordered by ``order_by`` ascending with nulls first.

    Ties are broken by the remaining columns, so the keys are deterministic regardless of input
    order or partitioning.
    """
    return add_global_row_number(
        df,
        name,
        [*order_by, *(column for column in df.columns if column not in order_by)],
        start,
    )


def resolve_surrogate_keys(
    fact_df: DataFrame, dimensions: Sequence[Dimension], exact: bool = False
) -> DataFrame:
    """Replace a fact table's business keys with surrogate keys. Unmatched rows are kept with a null key."""
    lookups = [
        Lookup(
            table.select(business_key, surrogate_column),
            fact_key,
            business_key,
            is_stored=True,
        )
        for table, fact_key, business_key, surrogate_column in dimensions
    ]
    return enrich_master(fact_df, lookups, exact).drop(
        *[dimension.fact_key for dimension in dimensions]
    )
