"""Text standardization as Spark Column expressions.

Every function maps a Column to a Column and stays inside the JVM, so it
runs under whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks the word breaks added after each character that is not a letter,
# digit or space, so that they can be taken out again afterwards.
_BREAK = "\u0001 "

# Found in any text that title case may change: a word that starts lower case
# or goes on upper case, a digit, or a character beyond printable ASCII.
_NOT_TITLE_CASE = r"(?<![A-Za-z])[a-z]|(?<=[A-Za-z])[A-Z]|[^ -/:-~]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(_col(c))


def _nonempty(t: Column) -> Column:
    # Not nullif: Spark gives its argument a projection of its own, which copies the whole row.
    return F.when(t != "", t)


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn the empty string into NULL."""
    return _nonempty(trim_spaces(c))


def upper_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code such as an incoterm; blank becomes NULL."""
    return _nonempty(F.upper(trim_spaces(c)))


def title_case(c: Column | str) -> Column:
    """Trim spaces, then start every word upper case and continue it lower case.

    A word is a maximal run of letters or digits in any script, so
    "cote d'ivoire" becomes "Cote D'Ivoire" and "guinea-bissau" becomes
    "Guinea-Bissau". Spark's ``initcap`` only starts words after a space,
    so a marked space is added after every other non-alphanumeric
    character, ``initcap`` runs, and the marks are removed: all built-in,
    code-generated string functions. Plain text that is in title case
    already, as most names are, skips these steps. A blank value stays ''
    and NULL stays NULL.
    """
    t = trim_spaces(c)
    marked = F.regexp_replace(t, r"([^\p{L}\p{Nd} ])", "$1" + _BREAK)
    return F.when(t.rlike(_NOT_TITLE_CASE), F.replace(F.initcap(marked), F.lit(_BREAK), F.lit(""))).otherwise(t)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, newlines and tabs included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def strip_sql_fences(c: Column | str) -> Column:
    """Remove surrounding whitespace and Markdown code fences around SQL text.

    An opening fence counts only when it is a lower-case ```sql at the
    start of a line, and it goes with the whitespace after it; a closing
    fence is a ``` at the end of a line or of the text and goes with the
    whitespace before it. Anything else, such as a ```SQL fence or a lead-in
    sentence, is kept. NULL stays NULL.
    """
    text = strip_whitespace(c)
    unfenced = F.regexp_replace(text, r"(?mdU)^```sql\s*|\s*```$", "")
    return strip_whitespace(unfenced)
