"""Safe ratios and exact half-up percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct(a: Column, b: Column, digits: int) -> Column:
    """``round(100·a / b, digits)`` rounded half up on the exact value; NULL when ``b`` is 0.

    Computed in integer arithmetic, ``(2·a·10^(digits+2) + b) div (2·b)``, so no binary
    rounding error can push a value across a half.
    """
    scale = 10 ** (digits + 2)
    a = a.cast("bigint")
    b = b.cast("bigint")
    q = _int_div(a * F.lit(2 * scale) + b, b * F.lit(2))
    return F.when(b != 0, q.cast("double") / F.lit(10 ** digits))


def _int_div(x: Column, y: Column) -> Column:
    # Floor division that stays in longs; a quotient of doubles is off for counts above 2^53.
    return F.when(y != 0, F.call_function("div", x - F.pmod(x, y), y))


def median(values: Column) -> Column:
    """Median of an array of numbers as a double, the mean of the middle two if their number is even; NULL if empty."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return (low + high).cast("double") / 2


# Digits behind the point in the exact sums behind exact_mean.
SUM_SCALE = 18


def exact_mean(c: Column) -> Column:
    """Mean of a fractional column that does not depend on summation order.

    Each value is summed as a ``decimal(38, 18)``, so the sum is exact whatever the
    partitioning. NULLs are ignored; the mean of no values is NULL.
    """
    return mean_of(exact_sum(c), F.count(c))


def mean_of(total: Column, n: Column) -> Column:
    """``total / n`` as a double; NULL when there is nothing to average."""
    return F.when(n > 0, total.cast("double") / n)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a fractional column, as a ``decimal(38, 18)``."""
    return F.sum(c.cast(f"decimal(38,{SUM_SCALE})"))
