"""Parsing raw shipment text into typed values.

Each parser comes with a matching ``*_fails`` predicate. A parser returns
NULL for text it cannot read; the predicate is true exactly where a strict
build would stop on that text, so a validation job can list the bad values
while the build itself keeps going with NULLs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.functions.text import blank_to_null, trim_spaces
from cargolens.schema import DECIMAL

# Date layouts accepted in raw date fields, tried in this order.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "M/d/yy", "d-MMM-yyyy", "d-MMM-yy")

# Two-digit years at or above this value belong to the 1900s.
CENTURY_PIVOT = 70

# The shape of text each known layout can read. Parsing is tried only on
# text of the right shape, so a value costs at most one parse attempt
# instead of a failed attempt per layout.
_LAYOUT_SHAPES = {
    "yyyy-M-d": r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    "M/d/yyyy": r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4,}\z",
    "M/d/yy": r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z",
    "d-MMM-yyyy": r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4,}\z",
    "d-MMM-yy": r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z",
}

# Month names, each after a dot, so that a name's place gives its number.
_MONTHS = ".jan.feb.mar.apr.may.jun.jul.aug.sep.oct.nov.dec"

_INTEGER = r"\A[+-]?[0-9]+\z"
_POSITIVE = r"\A0*[1-9][0-9]*\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DIGITS_AND_DOTS = r"\A[0-9.]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two_digit_year(fmt: str) -> bool:
    return re.search(r"(?<!y)yy(?!y)", fmt) is not None


def _canonical_date_text(t: Column, century_pivot: int) -> Column:
    """Rewrite the five known layouts into yyyy-M-d text; NULL for any other text.

    Two-digit years get their century and month names their number here.
    Spark casts text of this one layout to a date many times faster than it
    reads a date by a pattern.
    """
    slash = t.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z")
    month_name = t.rlike(r"\A[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})\z")

    def middle(separator: str) -> Column:
        return F.substring_index(F.substring_index(t, separator, 2), separator, -1)

    def year(separator: str) -> Column:
        short = F.substring(t, -2, 2)
        century = F.when(short >= F.lit(f"{century_pivot:02d}"), F.lit("19")).otherwise(F.lit("20"))
        return F.when(F.substring(t, -3, 1) == separator, F.concat(century, short)).otherwise(F.substring(t, -4, 4))

    # An unknown month name gets number 0, which no date has.
    month = ((F.instr(F.lit(_MONTHS), F.concat(F.lit("."), F.lower(middle("-")))) + 3) / 4).cast("int").cast("string")
    return (
        F.when(t.rlike(_LAYOUT_SHAPES["yyyy-M-d"]), t)
        .when(slash, F.concat_ws("-", year("/"), F.substring_index(t, "/", 1), middle("/")))
        .when(month_name, F.concat_ws("-", year("-"), month, F.substring_index(t, "-", 1)))
    )


def canonical_date_text(c: Column | str, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Trimmed date text in the default layouts rewritten to yyyy-M-d; NULL if it has none of them."""
    return _canonical_date_text(trim_spaces(c), century_pivot)


def parse_canonical_date(x: Column | str) -> Column:
    """A date from text already rewritten by ``canonical_date_text``; NULL if it is no real day."""
    return _col(x).try_cast("date")


def parse_date(c: Column | str, formats=DATE_FORMATS, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Trimmed text as a date in one of the given layouts; NULL if none fits.

    Impossible days such as 2019-02-30 fit no layout. A two-digit year
    from ``century_pivot`` up belongs to the 1900s, below it to the 2000s,
    so 6/2/99 is 1999-06-02. The default layouts are first rewritten into
    one of them; other layout lists are tried one by one, each only
    on text of its shape where the shape is known.
    """
    t = trim_spaces(c)
    if tuple(formats) == DATE_FORMATS:
        return parse_canonical_date(_canonical_date_text(t, century_pivot))
    candidates = []
    for fmt in formats:
        d = F.try_to_date(t, fmt)
        if _two_digit_year(fmt):
            d = F.when(F.year(d) >= 2000 + century_pivot, F.add_months(d, -1200)).otherwise(d)
        shape = _LAYOUT_SHAPES.get(fmt)
        candidates.append(F.when(t.rlike(shape), d) if shape else d)
    return F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def date_fails(c: Column | str, formats=DATE_FORMATS) -> Column:
    """True for non-blank text that no date layout can read."""
    return blank_to_null(c).isNotNull() & parse_date(c, formats).isNull()


def parse_int(c: Column | str) -> Column:
    """Trimmed text as a 32-bit integer with optional sign; '30.0' is not one."""
    t = trim_spaces(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def int_fails(c: Column | str) -> Column:
    return blank_to_null(c).isNotNull() & parse_int(c).isNull()


def positive_integer(c: Column | str) -> Column:
    """Trimmed text kept only when it is all digits and above zero.

    '0', '-1', '+5', '1,234' and '12.0' all become NULL. This parser never
    fails a build.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_POSITIVE), t.try_cast("long"))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as decimal(18,6): optional sign, fraction and exponent.

    '1,250.00', 'n/a' and 'TBD' do not parse.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_NUMBER), t.try_cast(DECIMAL))


def decimal_fails(c: Column | str) -> Column:
    return blank_to_null(c).isNotNull() & parse_decimal(c).isNull()


def nonzero_decimal(c: Column | str) -> Column:
    """``parse_decimal`` with zero turned into NULL; negative values are kept."""
    value = parse_decimal(c)
    return F.when(value != 0, value)


def parse_measure(c: Column | str) -> Column:
    """Untrimmed text made only of digits and dots, as decimal(18,6).

    Placeholders such as 'Weight Recorded Separately', padded numbers and
    negative values become NULL; '1.2.3' passes the guard but does not parse.
    """
    x = _col(c)
    return F.when(x.rlike(_DIGITS_AND_DOTS), x.try_cast(DECIMAL))


def is_measure_text(c: Column | str) -> Column:
    """True for untrimmed text made only of digits and dots."""
    return _col(c).rlike(_DIGITS_AND_DOTS)


def measure_fails(c: Column | str) -> Column:
    """True for digits-and-dots text that is still not a number, like '1.2.3' or '.'."""
    x = _col(c)
    return x.rlike(_DIGITS_AND_DOTS) & x.try_cast(DECIMAL).isNull()


def is_placeholder_measure(c: Column | str) -> Column:
    """True for non-NULL weight or freight text that cleaning turns into NULL as a note."""
    x = _col(c)
    return x.isNotNull() & ~x.rlike(_DIGITS_AND_DOTS)
