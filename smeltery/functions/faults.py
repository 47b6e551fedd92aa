"""Row-level data quality predicates that are true for invalid data. Nulls are not flagged unless stated otherwise.

These expressions are shared by the listings, reports, quarantine gate and stream monitor.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName, as_column
from smeltery.functions.dates import parse_int_date

# Inclusive bounds for plausible yyyymmdd business dates.
EARLIEST_INT_DATE = 19900101
LATEST_INT_DATE = 20500101


def is_padded(text: ColumnOrName, leading_only: bool = False) -> Column:
    """Check for leading or trailing spaces. Tabs and non-breaking spaces are not flagged."""
    text = as_column(text)
    return (
        text.startswith(" ")
        if leading_only
        else text.startswith(" ") | text.endswith(" ")
    )


def is_missing_or_negative(number: ColumnOrName) -> Column:
    """Check whether a number is null or negative."""
    return F.coalesce(as_column(number) < 0, F.lit(True))


def is_after_any(date: ColumnOrName, later_dates: Sequence[ColumnOrName]) -> Column:
    """Check whether a date is after any of the dates that should follow it."""
    return as_column(date) > (
        F.least(*later_dates) if len(later_dates) > 1 else as_column(later_dates[0])
    )


def is_future(date: ColumnOrName, as_of: datetime) -> Column:
    """Check whether a date is after the ``as_of`` date."""
    return as_column(date) > F.lit(as_of.date())


def is_out_of_bounds(
    int_date: ColumnOrName, low: int = EARLIEST_INT_DATE, high: int = LATEST_INT_DATE
) -> Column:
    """Check whether an integer date is out of range, which also catches zero, negatives and wrong digit counts."""
    return ~as_column(int_date).between(low, high)


def classify_int_date_error(
    int_date: ColumnOrName, low: int = EARLIEST_INT_DATE, high: int = LATEST_INT_DATE
) -> Column:
    """Return the error type of an integer date: ``out_of_bounds``, ``no_such_day``, or null if there is no error."""
    is_invalid_date = (
        as_column(int_date).isNotNull() & parse_int_date(int_date).isNull()
    )
    return F.when(is_out_of_bounds(int_date, low, high), "out_of_bounds").when(
        is_invalid_date, "no_such_day"
    )


def has_inconsistent_measures(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Check whether any measure is null or non-positive, or the amount differs from ``quantity * price``."""
    quantity = as_column(quantity).cast("bigint")
    price = as_column(price)
    is_valid = (
        (quantity > 0)
        & (price > 0)
        & (as_column(amount) == F.try_multiply(quantity, price))
    )
    return ~F.coalesce(is_valid, F.lit(False))
