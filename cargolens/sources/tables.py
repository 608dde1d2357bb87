"""Reading the shipment tables and writing results as replaceable snapshots.

Every reader declares its schema; nothing is inferred. A written table is
a snapshot: the data goes to a new folder, and only when that write has
finished is a one-line commit record added. Readers take the newest
committed snapshot, so a run that stops midway leaves the previous table
in place and never a mix of old and new files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.schema import FEED_SCHEMA, RAW_SCHEMA, REQUESTS_SCHEMA

SHIPMENT_LINES = "shipment_lines"
SHIPMENT_FEED = "shipment_feed"
ASSISTANT_REQUESTS = "assistant_requests"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows built inside the JVM, without a Python worker."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_shipment_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw line extract under the declared 33-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The later feed of line versions under its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The assistant request log under its declared schema."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def stage_snapshot(df: DataFrame, root: str) -> tuple[str, str]:
    """Write ``df`` as a new, not yet visible snapshot of the table at ``root``.

    Returns its version and data folder, for ``commit_snapshot``.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    data = f"{root.rstrip('/')}/data/{version}"
    df.write.mode("errorifexists").parquet(data)
    return version, data


def commit_snapshot(spark: SparkSession, root: str, version: str, data: str) -> None:
    """Make a staged snapshot the table's current one with a one-line commit record."""
    commit = spark.range(1).select(F.lit(version).alias("version"), F.lit(data).alias("path"))
    commit.write.mode("append").json(f"{root.rstrip('/')}/commits")


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot of the table at ``root`` and commit it.

    Returns the snapshot's data folder. If the write fails, nothing is
    committed and readers keep seeing the previous snapshot.
    """
    version, data = stage_snapshot(df, root)
    commit_snapshot(df.sparkSession, root, version, data)
    return data


def latest_snapshot(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Data folder of the newest committed snapshot at ``root``, of a version below ``before`` if given, or None."""
    try:
        commits = spark.read.schema("version string, path string").json(f"{root.rstrip('/')}/commits")
        if before:
            commits = commits.where(F.col("version") < before)
        newest = commits.agg(F.max_by("path", "version").alias("path")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return newest["path"] if newest else None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of the table at ``root``."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the table's new snapshot and return the stored table."""
    path = write_snapshot(df, root)
    return df.sparkSession.read.parquet(path)
