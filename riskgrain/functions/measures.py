"""Aggregate measures that do not depend on row order.

A floating-point sum changes with the order in which partitions are combined,
so a mean rounded to a few places can flip on a tie.  These measures sum the
values exactly as decimals (a double is taken at its shortest decimal form,
e.g. 12.22) and round the exact quotient half away from zero with integer
division, so the result is the same on one core or a thousand executors.
All of them are ordinary partial + final aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places kept when a double is summed exactly.
DOUBLE_SCALE = 18


def _exact_sum(col: Column, integral: bool) -> Column:
    # Integers add up as longs (fast, and an overflow fails the query under ANSI
    # rules instead of wrapping); doubles as DECIMAL(38,18) at their decimal form.
    if integral:
        return F.sum(col.cast(T.LongType())).cast(T.DecimalType(38, 0))
    return F.sum(col.cast(T.DecimalType(38, DOUBLE_SCALE)))


def _decimal_sum(col: Column) -> tuple[Column, Column]:
    """The exact sum of doubles, and whether it holds all of them: values from 1e20 up fit no decimal."""
    exact = col.try_cast(T.DecimalType(38, DOUBLE_SCALE))
    total = F.try_sum(exact)
    return total, total.isNotNull() & (F.count(exact) == F.count(col))


def rounded_mean(col: str | Column, places: int, *, integral: bool, factor: int = 1) -> Column:
    """Mean of the non-null values times ``factor``, rounded half away from zero.

    NULL when there are no values.  ``integral`` says whether the input column
    holds integers (summed as DECIMAL(38,0)) or doubles (DECIMAL(38,18)).
    Doubles too large for that give the mean in floating point.
    """
    c = F.col(col) if isinstance(col, str) else col
    if integral:
        return rounded_quotient(_exact_sum(c, integral), F.count(c), places, factor)
    total, complete = _decimal_sum(c)
    return F.when(complete, rounded_quotient(total, F.count(c), places, factor)).otherwise(F.round(F.avg(c) * factor, places))


def rounded_quotient(total: Column, n: Column, places: int, factor: int = 1) -> Column:
    """factor x total / n rounded half away from zero to ``places``; NULL when n is 0.

    ``total`` is an exact (decimal or integer) sum, so the division is exact:
    floor((2 |S| factor 10^p + n) / 2n) is |S|/n rounded half up to p places.
    """
    numerator = F.abs(total) * F.lit(2 * factor * 10**places) + n
    quotient = F.call_function("div", numerator, n * F.lit(2))
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast(T.DoubleType()) / F.lit(float(10**places)))


def exact_sum(col: str | Column, *, integral: bool) -> Column:
    """Exact sum of a column as a decimal (scale 0 for integers, 18 for doubles)."""
    c = F.col(col) if isinstance(col, str) else col
    return _exact_sum(c, integral)


def rounded_rate_pct(status: str | Column = "loan_status", places: int = 2) -> Column:
    """100 x mean of the non-null statuses, rounded half away from zero."""
    return rounded_mean(status, places, integral=True, factor=100)


def exact_mean(col: str | Column, *, integral: bool = False) -> Column:
    """Unrounded mean of the non-null values, summed exactly; NULL without values.

    Integers are summed as a long and divided once; doubles are summed as
    decimals and the quotient is taken to 18 places before it becomes the
    nearest double.  Either way the result is independent of partitioning,
    unless doubles too large for a decimal call for a floating-point mean.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    if integral:
        return F.when(n > 0, F.sum(c.cast(T.LongType())).cast(T.DoubleType()) / n)
    total, complete = _decimal_sum(c)
    return F.when(complete, (total / n.cast(T.DecimalType(20, 0))).cast(T.DoubleType())).otherwise(F.avg(c))
