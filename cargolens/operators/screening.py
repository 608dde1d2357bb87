"""Label SQL statements, such as a log of model replies, as acceptable single
SELECTs or rejected, with the first rule that fails. Nothing is executed.

The rules are a text check, not access control: they reject a column named
``created_at`` (it contains CREATE) and any statement that starts with
WITH, yet accept ``SELECT ... INTO``. They run as Column expressions over
a whole table of statements, with no UDF and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.text import strip_sql_fences, strip_whitespace

# Substrings that reject a statement, tested in this order.
BLOCKED_KEYWORDS = [
    "DROP",
    "DELETE",
    "UPDATE",
    "INSERT",
    "ALTER",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
    "CREATE",
    "EXECUTE",
    "CALL",
    ";--",
    "/*",
]

# Reason texts of the screening outcome.
OK = "OK"
NOT_SELECT = "Rejected: query does not start with SELECT."
BLOCKED = "Rejected: query contains blocked keyword '{}'."
MULTIPLE = "Rejected: multiple statements not allowed."


def screening_reason(cleaned: Column) -> Column:
    """The first failing rule's reason for a cleaned statement, or 'OK'.

    A NULL statement is screened as the empty string.
    """
    text = F.coalesce(cleaned, F.lit(""))
    upper = strip_whitespace(F.upper(text))
    reason = F.when(~upper.startswith("SELECT"), F.lit(NOT_SELECT))
    for keyword in BLOCKED_KEYWORDS:
        reason = reason.when(upper.contains(keyword), F.lit(BLOCKED.format(keyword)))
    without_final_semicolons = F.regexp_replace(strip_whitespace(text), r";+\z", "")
    return reason.when(without_final_semicolons.contains(";"), F.lit(MULTIPLE)).otherwise(F.lit(OK))


def screen_statements(df: DataFrame, col: str, key: str) -> DataFrame:
    """One row per distinct ``key``: the fence-stripped statement, whether it is valid, and why."""
    one = df.dropDuplicates([key])
    cleaned = strip_sql_fences(F.col(col))
    labelled = one.select(F.col(key), cleaned.alias("cleaned_sql"))
    reason = screening_reason(F.col("cleaned_sql"))
    return labelled.select(key, "cleaned_sql", (reason == F.lit(OK)).alias("valid"), reason.alias("reason"))


def fence_stripped(df: DataFrame, col: str, key: str) -> DataFrame:
    """One row per distinct ``key`` with the statement's surrounding whitespace and fences removed."""
    return df.dropDuplicates([key]).select(F.col(key), strip_sql_fences(F.col(col)).alias("cleaned_sql"))


def reason_counts(screened: DataFrame, key: str) -> DataFrame:
    """How many statements have each screening reason."""
    return screened.groupBy("reason").agg(F.count(F.col(key)).alias("requests"))


def runnable_text(cleaned: Column) -> Column:
    """A valid statement ready for Spark: surrounding whitespace and final semicolons removed."""
    return F.regexp_replace(strip_whitespace(cleaned), r";+\z", "")


# Java's Unicode whitespace class, spelled out for engines whose \s is ASCII only.
_WHITESPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duckdb_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


_DUCKDB_STRIPPED = _duckdb_trim(
    f"regexp_replace({_duckdb_trim('response_text')}, '(?m)^```sql{_WHITESPACE}*|{_WHITESPACE}*```$', '', 'g')"
)

_DUCKDB_BLOCKED = "\n".join(
    f"  WHEN contains(up, '{k}') THEN 'Rejected: query contains blocked keyword ''{k}''.'" for k in BLOCKED_KEYWORDS
)

# Reference SQL for DuckDB over ``assistant_requests``: each request's reply
# with surrounding whitespace and Markdown fences removed.
STRIP_SQL_FENCES_SQL = f"""
SELECT request_id, {_DUCKDB_STRIPPED} AS cleaned_sql
FROM (SELECT DISTINCT ON (request_id) request_id, response_text FROM assistant_requests)"""

# Each request's reply labelled with the first failing screening rule, or OK.
SCREEN_GENERATED_SQL_SQL = f"""
WITH s AS ({STRIP_SQL_FENCES_SQL}),
u AS (SELECT request_id, cleaned_sql, coalesce(cleaned_sql, '') AS t, {_duckdb_trim("upper(coalesce(cleaned_sql, ''))")} AS up FROM s),
r AS (
  SELECT request_id, cleaned_sql, CASE
  WHEN NOT starts_with(up, 'SELECT') THEN 'Rejected: query does not start with SELECT.'
{_DUCKDB_BLOCKED}
  WHEN contains(regexp_replace({_duckdb_trim("t")}, ';+$', ''), ';') THEN 'Rejected: multiple statements not allowed.'
  ELSE 'OK' END AS reason
  FROM u
)
SELECT request_id, cleaned_sql, reason = 'OK' AS valid, reason FROM r"""

# How often each screening outcome occurs across the logged requests.
SCREENING_REASON_COUNTS_SQL = f"SELECT reason, count(*) AS requests FROM ({SCREEN_GENERATED_SQL_SQL}) GROUP BY reason"
