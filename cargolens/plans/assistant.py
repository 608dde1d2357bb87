"""Jobs over the SQL assistant's request log: clean and screen the model's
replies as a table, and run screened read-only statements on the KPI views.

Turning questions into SQL and answers into prose needs a hosted language
model; those steps are outside this library, which works on the logged
replies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import screening
from cargolens.plans.inputs import assistant_requests
from cargolens.plans.reporting import KPI_VIEWS, publish_views, stored_clean
from cargolens.session import run_dir
from cargolens.sources.tables import literal_rows, replace_table


class RejectedStatement(ValueError):
    """An ad hoc statement failed screening and was not run."""


def strip_sql_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged reply with its surrounding whitespace and Markdown fences removed."""
    return screening.fence_stripped(assistant_requests(spark, source_dir), "response_text", "request_id")


def screened_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged reply labelled valid or rejected, lazily."""
    return screening.screen_statements(assistant_requests(spark, source_dir), "response_text", "request_id")


def screen_generated_sql(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Label every logged reply and store the labelled table; nothing is executed."""
    return replace_table(screened_requests(spark, source_dir), target or run_dir(spark, "screened_sql"))


def screening_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many requests end with each screening outcome."""
    return screening.reason_counts(screened_requests(spark, source_dir), "request_id")


def run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """Screen one ad hoc statement and, if it passes, run it with Spark SQL.

    Raises ``RejectedStatement`` with the screening reason otherwise. A
    statement can read tables and views, but no files by path.
    """
    row = (
        literal_rows(spark, [(statement,)], "sql string")
        .select(
            screening.screening_reason(F.col("sql")).alias("reason"),
            screening.runnable_text(F.col("sql")).alias("runnable"),
        )
        .first()
    )
    if row["reason"] != screening.OK:
        raise RejectedStatement(row["reason"])
    if calls_java(row["runnable"]):
        raise RejectedStatement("calls Java code")
    with tables_only(spark):
        return spark.sql(row["runnable"])


def calls_java(statement: str) -> bool:
    """Whether a statement names a function that runs any Java method, which could write files or stop the session."""
    return re.search(r"\b(?:reflect|try_reflect|java_method)\s*\(", statement.replace("`", ""), re.IGNORECASE) is not None


@contextmanager
def tables_only(spark: SparkSession) -> Iterator[None]:
    """Statements analysed meanwhile cannot name a file's path as a table."""
    setting = "spark.sql.runSQLOnFiles"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def result_rows(result: DataFrame) -> DataFrame:
    """Each row as JSON with its NULLs; a column name that comes again gets its position added."""
    names = [c if c not in result.columns[:i] else f"{c}_{i + 1}" for i, c in enumerate(result.columns)]
    renamed = result.toDF(*[f"_{i}" for i in range(len(names))])
    row = F.struct(*[F.col(f"_{i}").alias(name) for i, name in enumerate(names)])
    return renamed.select(F.to_json(row, {"ignoreNullFields": "false"}).alias("result_row"))


# Statements handed to the driver, parsed and submitted together.
STATEMENT_BATCH = 64


def run_logged_statements(spark: SparkSession, screened: DataFrame, target: str) -> DataFrame:
    """Run every distinct valid statement of a screened log against the published views.

    Each statement's result is stored under ``target`` as rows of JSON; a
    statement Spark cannot parse or run, such as one dividing by zero,
    gives one row with its error instead of stopping the others. Statement
    texts reach the driver, where Spark parses SQL, in batches streamed
    from the executors, so the driver never holds the whole log; each
    batch's statements run side by side.
    """
    schema = "statement string, status string, result_row string"
    distinct = (
        screened.where(F.col("valid"))
        .select(screening.runnable_text(F.col("cleaned_sql")).alias("runnable"))
        .distinct()
        .orderBy("runnable")
    )

    def run(item: tuple[int, str]) -> tuple[str, str] | None:
        i, sql = item
        if calls_java(sql):
            return sql, "error: calls Java code"
        try:
            result = spark.sql(sql)
            rows = result_rows(result).select(F.lit(sql).alias("statement"), F.lit("ok").alias("status"), "result_row")
            rows.write.parquet(f"{target}/result_{i:09d}")
            return None
        except (PySparkException, Py4JJavaError) as exc:
            return sql, f"error: {str(exc).strip().splitlines()[0]}"

    def flush(batch: list[tuple[int, str]], pool: ThreadPoolExecutor) -> None:
        failures = [f for f in pool.map(run, batch) if f is not None]
        if failures:
            literal_rows(spark, [(sql, status, None) for sql, status in failures], schema).write.parquet(
                f"{target}/result_{batch[0][0]:09d}_errors"
            )

    batch: list[tuple[int, str]] = []
    with tables_only(spark), ThreadPoolExecutor(max_workers=8) as pool:
        for i, row in enumerate(distinct.toLocalIterator()):
            batch.append((i, row["runnable"]))
            if len(batch) == STATEMENT_BATCH:
                flush(batch, pool)
                batch = []
        if batch:
            flush(batch, pool)
    written = literal_rows(spark, [], schema)
    try:
        return written.unionByName(spark.read.schema(schema).parquet(f"{target}/result_*"))
    except PySparkException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return written
        raise


def queried_views(screened: DataFrame) -> list[str]:
    """The KPI views that valid statements of a screened log name."""
    named = [F.max(F.lower("cleaned_sql").contains(name)).alias(name) for name in KPI_VIEWS]
    found = screened.where("valid").agg(*named).first()
    return [name for name in KPI_VIEWS if found[name]]


def ad_hoc_sql(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the logged replies that pass screening against the stored fact table and KPI views.

    A KPI that the log asks for is stored first, so that it is computed once
    and not for each statement.
    """
    out = target or run_dir(spark, "ad_hoc_sql")
    screened = screened_requests(spark, source_dir)
    publish_views(stored_clean(spark, source_dir, out), {name: f"{out}/{name}" for name in queried_views(screened)})
    return run_logged_statements(spark, screened, f"{out}/results")
