"""Exact rounding and the aggregate expressions shared by the KPI queries.

Money is decimal(18,6). Means, rates and ratios are computed from exact
sums and counts and rounded once, half away from zero, with integral
division, so a mean never drifts by being rounded twice and no floating
point enters a reported amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for money and for any 64-bit quantity.
WIDE = T.DecimalType(25, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator ÷ denominator rounded half away from zero to ``places`` digits.

    Both inputs must be exact (integers or decimals of scale 6 or less).
    The quotient is formed by integral division of exact values, so the
    result is the correctly rounded ratio. A zero or NULL denominator, or a
    ratio too large for a decimal(18, places), gives NULL.
    """
    scaled = numerator * F.lit(10**places)
    den = F.abs(denominator)
    quotient = F.call_function("div", F.abs(scaled) * F.lit(2) + den, den * F.lit(2))
    signed = (F.signum(scaled) * F.signum(denominator)).cast("long") * quotient
    value = (signed.cast(T.DecimalType(38, 0)) / F.lit(10**places)).try_cast(T.DecimalType(18, places))
    # What the long quotient can hold; the cast above decides whether it fits the result.
    fits = F.abs(numerator.cast("double")) < F.abs(denominator.cast("double")) * F.lit(9e18 / 10**places)
    return F.when((denominator != 0) & fits, value)


def exact_mean(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded once to ``places``."""
    x = _col(c).cast(WIDE)
    return round_ratio(F.sum(x), F.count(x), places)


def exact_sum(c: Column | str, places: int, precision: int = 22) -> Column:
    """Aggregate: sum of the non-NULL values rounded half away from zero; NULL if none."""
    return F.round(F.sum(_col(c).cast(WIDE)), places).cast(T.DecimalType(precision, places))


def rounded_stddev(c: Column | str, places: int = 2) -> Column:
    """Aggregate: sample standard deviation rounded to ``places``; NULL below two values."""
    return F.round(F.stddev_samp(_col(c).cast("double")), places).cast(T.DecimalType(18, places))


def count_yes(flag: Column | str) -> Column:
    return F.count_if(_col(flag) == F.lit("YES"))


def on_time_rate(flag: Column | str = "is_on_time") -> Column:
    """Aggregate: 100 × 'YES' flags ÷ non-NULL flags to 2 places; NULL without flags.

    Rows with an unknown flag are left out, not counted as late.
    """
    f = _col(flag)
    return rate_from_counts(count_yes(f), F.count(f))


def rate_from_counts(yes: Column, known: Column) -> Column:
    """100 × yes ÷ known as decimal(5,2), rounded half away from zero."""
    return round_ratio(yes * F.lit(100), known, 2).cast(T.DecimalType(5, 2))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both values are present.

    NULL, never an error, with fewer than two such rows or a constant
    variable, which is where Spark's ``corr`` would divide by zero.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double the way NumPy does: scale, round ties to even, unscale."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
