"""Expressions for repairing and summing integer measures.

Each repair derives one measure from the other two. All three must read the raw values, so apply them in a
single ``select`` or ``withColumns``. Arithmetic is 64-bit and division truncates toward zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName, as_column


def _cast_to_bigint(*measures: ColumnOrName) -> list[Column]:
    return [as_column(measure).cast("bigint") for measure in measures]


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, truncating toward zero. Division by zero returns null."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``quantity * abs(price)``. If that is null, fall back to the original amount when it is positive."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return F.coalesce(quantity * F.abs(price), F.when(amount > 0, amount))


def repair_quantity(
    amount: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    strict: bool = False,
) -> Column:
    """Return the quantity if it is positive, otherwise ``amount / abs(price)``.

    Dividing by a zero price returns null, or fails the job if ``strict`` is set.
    """
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    repaired = F.when(quantity > 0, quantity)
    if strict:
        repaired = repaired.when(
            (price == 0) & amount.isNotNull(),
            F.raise_error("Zero price and no quantity"),
        )
    return repaired.otherwise(integer_divide(amount, F.abs(price)))


def repair_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the price if it is positive, otherwise ``amount / quantity``."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return F.when(price > 0, price).otherwise(integer_divide(amount, quantity))


def total(measure: ColumnOrName) -> Column:
    """Sum a measure, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(measure), F.lit(0))
