"""Exact rounding helpers.

Reports round ratios "half away from zero". Rounding a binary double can land on
the wrong side of a tie (23/160 is 14.375 exactly but not as a double), so ratios
of integers are rounded in integer arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(a: Column, b: Column) -> Column:
    """Integral division of non-negative bigints."""
    return F.call_function("div", a, b)


def round_div(num: Column, den: Column) -> Column:
    """num / den rounded to the nearest integer, ties away from zero; null unless den > 0."""
    n = num.cast("bigint")
    d = den.cast("bigint")
    q = _idiv(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.signum(n).cast("bigint") * q)


def ratio_rounded(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded to `digits` decimals, ties away from zero, as double; null unless den > 0."""
    scale = 10**digits
    return (round_div(num.cast("bigint") * F.lit(scale), den)).cast("double") / F.lit(float(scale))


def percent_2dp(num: Column, den: Column) -> Column:
    """num / den * 100 at 2 decimals, ties away from zero, or 0.0 when den is not positive."""
    return F.coalesce(ratio_rounded(num.cast("bigint") * 100, den, 2), F.lit(0.0))


def hundredths(x: Column) -> Column:
    """A value stored at 2 decimals as an exact integer count of hundredths."""
    return F.round(x * 100).cast("bigint")
