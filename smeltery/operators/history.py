"""Operators for versioned records: latest record per key, validity periods and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key_if_string
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.joins import balanced_join
from smeltery.operators.ordered import add_lead_value, top_n_per_group
from smeltery.runtime import materialize

# A row is compared with at most 2 ** PAGE_BITS periods in one join.
PAGE_BITS = 6


def latest_first_order(order_by: str, tie_break: Sequence[str] = ()) -> list[Column]:
    """Return sort expressions: ``order_by`` descending (nulls last), then ``tie_break`` ascending (nulls first)."""
    return [F.desc_nulls_last(order_by), *map(F.asc_nulls_first, tie_break)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_break: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Return the latest record for each key. Each partition is deduplicated locally before the shuffle."""
    partition_keys = [normalize_key_if_string(df, key, exact) for key in keys]
    return top_n_per_group(
        df, "_recency", partition_keys, latest_first_order(order_by, tie_break), 1
    ).drop("_recency")


def derive_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_break: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or to null for the latest version.

    The end date has the same type as ``start_col``. An existing ``end_col`` may be used as a tie-breaker.
    """
    partition_keys = [normalize_key_if_string(df, key, exact) for key in keys]
    with_next_start = add_lead_value(
        df, "_next_start", start_col, partition_keys, [start_col, *tie_break]
    )
    return with_next_start.withColumn(
        end_col, F.col("_next_start") - F.expr("INTERVAL 1 DAY")
    ).drop("_next_start")


def filter_current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, identified by a null end date."""
    return df.filter(F.col(end_col).isNull())


def build_change_periods(
    daily_records: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods, with a new numbered version for each change in ``tracked_cols``.

    Expects at most one record per key and day. This bounds the rows per key, so the window needs no skew handling.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = F.struct(*tracked_cols)
    changes = daily_records.withColumn(
        "_changed", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("_changed")
    return changes.select(
        key,
        F.row_number().over(window).alias("version"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("valid_to"),
    )


def join_as_of(
    df: DataFrame,
    key: str,
    date_col: str,
    versions: DataFrame,
    version_key: str,
    start_col: str,
    exact: bool = False,
) -> DataFrame:
    """Join each row to the latest version of its key that started on or before the row's date.

    Returns exactly one row per input row, with nulls if no version matches. Ties on the start date are
    broken by the remaining columns in descending order.

    Long histories are searched as a tree of pages: one join selects a page of periods and the next searches
    within it, so the cost per row is logarithmic in the number of versions. Rows default to the first page
    unless a later one covers their date, so the upper-level joins need pages only for the few long histories.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (version_key, start_col)
    ]
    keyed_versions = versions.select(
        normalize_key_if_string(versions, version_key, exact).alias("_key"),
        start_col,
        *attribute_cols,
    )
    periods = materialize(
        _build_disjoint_periods(keyed_versions, start_col, attribute_cols)
    )
    max_period_index = periods.agg(F.max("_page")).first()[0] or 0

    def is_date_in_range(from_col: str) -> Column:
        return (F.col(date_col) >= F.col(from_col)) & F.coalesce(
            F.col(date_col) < F.col("_until"), F.lit(True)
        )

    keyed = df.withColumns(
        {"_key": normalize_key_if_string(df, key, exact), "_parent": F.lit(0)}
    )
    for shift in reversed(range(PAGE_BITS, max_period_index.bit_length(), PAGE_BITS)):
        later_pages = (
            periods.filter(F.col("_page") >= 2**shift)
            .groupBy("_key", F.shiftright("_page", shift).alias("_page"))
            .agg(
                F.min(start_col).alias("_from"),
                F.max_by("_until", start_col).alias("_until"),
            )
        )
        keyed = _join_child_pages(
            keyed, materialize(later_pages), is_date_in_range("_from")
        ).drop("_from")
    return _join_child_pages(keyed, periods, is_date_in_range(start_col)).drop(
        "_key", "_parent"
    )


def _build_disjoint_periods(
    versions: DataFrame, start_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to one version per key and day, adding a 0-based index ``_page`` and an exclusive end ``_until``.

    Deduplication bounds the rows per key, so the window needs no skew handling.
    """
    descending_order = [
        F.desc_nulls_last(name) for name in (start_col, *attribute_cols)
    ]
    daily_versions = top_n_per_group(
        drop_null_keys(versions, ["_key", start_col]),
        "_page",
        ["_key", start_col],
        descending_order,
        1,
    )
    window = Window.partitionBy("_key").orderBy(start_col)
    return daily_versions.withColumns(
        {
            "_page": F.row_number().over(window) - 1,
            "_until": F.lead(start_col).over(window),
        }
    )


def _join_child_pages(
    df: DataFrame, pages: DataFrame, range_condition: Column
) -> DataFrame:
    """Descend one tree level by replacing each row's ``_parent`` with the child page that covers its date."""
    child_pages = pages.withColumn("_parent", F.shiftright("_page", PAGE_BITS))
    joined = balanced_join(
        df, child_pages, ["_key", "_parent"], "left", range_condition
    )
    return joined.withColumn("_parent", F.zeroifnull("_page")).drop("_page", "_until")
