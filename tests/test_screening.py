"""Screening rules on hand-written statements.

The statements are made up for the test; none of them is run.
"""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cargolens.functions.text import strip_sql_fences
from cargolens.operators import screening
from cargolens.plans.assistant import RejectedStatement, result_rows, run_statement

CASES = [
    ("select country from t", screening.OK),
    ("SELECT 1;;", screening.OK),
    ("```sql\nSELECT 1\n```", screening.OK),
    ("SELECT * INTO x FROM t", screening.OK),
    ("WITH a AS (SELECT 1) SELECT * FROM a", screening.NOT_SELECT),
    ("DROP TABLE t", screening.NOT_SELECT),
    ("", screening.NOT_SELECT),
    (None, screening.NOT_SELECT),
    ("SELECT created_at FROM t", screening.BLOCKED.format("CREATE")),
    ("SELECT 1; DROP TABLE t", screening.BLOCKED.format("DROP")),
    ("SELECT 1 /* c */", screening.BLOCKED.format("/*")),
    ("SELECT 1;-- c", screening.BLOCKED.format(";--")),
    ("SELECT 1; SELECT 2", screening.MULTIPLE),
    ("SELECT 'a;b'", screening.MULTIPLE),
    ("```SQL\nSELECT 1\n```", screening.NOT_SELECT),
    ("Here is the query:\n```sql\nSELECT 1\n```", screening.NOT_SELECT),
    ("  \n\tselect 1 ;  ", screening.OK),
]


def test_screening_reasons(spark):
    rows = [(i, sql) for i, (sql, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows + rows[:3], "request_id long, response_text string")
    got = {r["request_id"]: (r["valid"], r["reason"]) for r in screening.screen_statements(df, "response_text", "request_id").collect()}
    assert len(got) == len(CASES)
    for i, (_, reason) in enumerate(CASES):
        assert got[i] == (reason == screening.OK, reason), CASES[i]


def test_fences(spark):
    cases = [
        ("```sql\nSELECT 1;\n```", "SELECT 1;"),
        ("  ```sql   SELECT 1```  ", "SELECT 1"),
        ("```SQL\nSELECT 1\n```", "```SQL\nSELECT 1"),
        ("Lead-in:\n```sql\nSELECT 1\n```\n", "Lead-in:\nSELECT 1"),
        ("\tSELECT  1 \n", "SELECT  1"),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected string")
    for r in df.select(strip_sql_fences(F.col("raw")).alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


def test_fence_stripping_is_idempotent_without_markers(spark):
    df = spark.createDataFrame([("  SELECT 1  ",), ("```sql\nSELECT 2\n```",)], "s string")
    once = df.select(strip_sql_fences(F.col("s")).alias("s"))
    twice = once.select(strip_sql_fences(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()


def test_reason_counts_sum_to_requests(spark):
    df = spark.createDataFrame([(i, sql) for i, (sql, _) in enumerate(CASES)], "request_id long, response_text string")
    counts = screening.reason_counts(screening.screen_statements(df, "response_text", "request_id"), "request_id")
    assert sum(r["requests"] for r in counts.collect()) == len(CASES)


def test_run_statement_rejects_and_runs(spark):
    with pytest.raises(RejectedStatement):
        run_statement(spark, "DROP TABLE t")
    assert run_statement(spark, "SELECT 41 + 1 AS x;").collect()[0]["x"] == 42
    for call in ("reflect(", "Java_Method (", "system.builtin.`try_reflect`("):
        with pytest.raises(RejectedStatement, match="Java"):
            run_statement(spark, f"SELECT {call}'java.lang.System', 'getProperty', 'user.name')")


def test_statements_cannot_read_files_by_path(spark, small_tables):
    with pytest.raises(AnalysisException):
        run_statement(spark, f"SELECT * FROM parquet.`{small_tables}/nation.parquet`")


def test_result_rows_keep_nulls_and_repeated_names(spark):
    rows = result_rows(run_statement(spark, "SELECT 1 AS a, 2 AS a, NULL AS b")).collect()
    assert [r["result_row"] for r in rows] == ['{"a":1,"a_2":2,"b":null}']
