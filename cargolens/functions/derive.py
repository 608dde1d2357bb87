"""Derived columns of the clean fact table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.functions.numeric import round_ratio
from cargolens.schema import RATIO


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_time_days(later: Column | str, po_sent: Column | str) -> Column:
    """Days from the purchase order to a later milestone; may be negative."""
    return F.datediff(_col(later), _col(po_sent)).cast("int")


def is_on_time(delivered: Column | str, scheduled: Column | str) -> Column:
    """'YES' when delivered on or before schedule, 'NO' after it, NULL if a date is missing."""
    d, s = _col(delivered), _col(scheduled)
    return F.when(d.isNull() | s.isNull(), F.lit(None).cast("string")).when(d <= s, "YES").otherwise("NO")


def _ratio(numerator: Column, denominator: Column, factor: int) -> Column:
    """factor × numerator ÷ denominator as ``round_ratio`` gives it, in whole millionths where they fit a long.

    Within these bounds a double still tells two millionths apart, and
    whole numbers are many times faster than wide decimals.
    """

    def millionths(x: Column) -> Column:
        return F.rint(x.cast("double") * F.lit(1e6)).cast("long")

    n, d = millionths(numerator), millionths(denominator)
    hundredths = F.call_function("div", n * F.lit(200 * factor) + d, d * F.lit(2))
    fits = (numerator >= 0) & (numerator < 400_000_000) & (denominator > 0) & (denominator < 2_000_000_000)
    quick = (hundredths.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).try_cast(RATIO)
    return F.when(fits, quick).otherwise(round_ratio(numerator * F.lit(factor), denominator, 2))


def freight_pct_of_value(freight: Column | str, value: Column | str) -> Column:
    """100 × freight ÷ value to 2 places; NULL on a missing input or a zero value."""
    f, v = _col(freight), _col(value)
    return F.when(f.isNotNull() & v.isNotNull() & (v != 0), _ratio(f, v, 100))


def freight_cost_per_kg(freight: Column | str, weight: Column | str) -> Column:
    """Freight ÷ weight to 2 places; NULL on a missing input or a zero weight."""
    f, w = _col(freight), _col(weight)
    return F.when(f.isNotNull() & w.isNotNull() & (w != 0), _ratio(f, w, 1))


def quantity_tier(quantity: Column | str) -> Column:
    """Order-size tier label of a line quantity.

    The labels are fixed text; the fourth one has no space after its dash.
    """
    q = _col(quantity)
    return (
        F.when(q < 1000, "Under 1,000")
        .when(q < 5000, "1,000 - 4,999")
        .when(q < 10000, "5,000 - 9,999")
        .when(q < 25000, "10,000 -24,999")
        .otherwise("25,000+")
    )


# Tier labels in numeric order, the smallest orders first.
QUANTITY_TIERS = ["Under 1,000", "1,000 - 4,999", "5,000 - 9,999", "10,000 -24,999", "25,000+"]
