"""Date expressions, including conversions for source dates stored as ``yyyymmdd`` integers."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName, as_column


def parse_int_date(int_date: ColumnOrName, strict: bool = False) -> Column:
    """Parse a ``yyyymmdd`` integer into a date.

    Values that are not eight digits return null. Invalid eight-digit dates, such as 20230230,
    also return null, or fail the job if ``strict`` is set.

    This runs on every sales line, and Spark inlines it into each filter on the date. The expression therefore
    avoids string parsing and is kept short, so the generated code stays small enough for the JVM to compile.
    """
    int_date = as_column(int_date)
    year = F.call_function("div", int_date, F.lit(10_000))
    month = F.call_function("div", int_date % 10_000, F.lit(100))
    has_eight_digits = int_date.between(10_000_000, 99_999_999)
    # Spark has no try_make_date. Adding zero days with try_add emulates it: invalid dates return null.
    parsed = F.when(
        has_eight_digits, F.try_add(F.make_date(year, month, int_date % 100), F.lit(0))
    )
    if not strict:
        return parsed
    return F.coalesce(
        parsed,
        F.when(
            has_eight_digits,
            F.raise_error(F.format_string("No such day: %d", int_date)),
        ),
    )


def format_int_date(date: ColumnOrName) -> Column:
    """Convert a date to a ``yyyymmdd`` integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal, without time zone conversion."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def nullify_future_dates(date: ColumnOrName, as_of: datetime) -> Column:
    """Replace dates after the ``as_of`` date with null. Dates on or before it are kept."""
    date = as_column(date)
    return F.when(date <= F.lit(as_of.date()), date)
