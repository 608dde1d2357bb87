"""Jobs that load the raw extract and build the clean fact table.

The build deduplicates, parses and stages the lines in one pass, each with
its unparseable values, checks the key of the staged lines, lists those
values, and only then makes the staged lines the fact table's new snapshot.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import cleaning, profile, quality
from cargolens.plans.inputs import measured_lines, raw_lines
from cargolens.schema import CLEAN_SCHEMA, UNPARSED
from cargolens.session import compiled_methods, run_dir
from cargolens.sources.csv_extract import read_raw_csv
from cargolens.sources.tables import (
    SHIPMENT_LINES,
    commit_snapshot,
    replace_table,
    stage_snapshot,
)

log = logging.getLogger(__name__)


class KeyViolationError(RuntimeError):
    """The kept lines have NULL or repeated ids; the fact table was not written."""


class CastFailureError(RuntimeError):
    """A strict build met values it cannot parse; the fact table was not written."""


@dataclass
class BuildResult:
    clean: DataFrame
    clean_path: str
    cast_failures: DataFrame


def load_raw(raw: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Replace the raw table at ``target`` with ``raw`` as one snapshot; return it and its row count.

    Values are stored exactly as delivered. A read error such as a
    malformed CSV row fails the write, and nothing is committed.
    """
    stored = replace_table(raw, target)
    n = stored.count()
    log.info("raw table %s holds %d rows", target, n)
    return stored, n


def load_raw_shipments(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw line extract into the raw table under the declared schema, values untouched."""
    stored, _ = load_raw(raw_lines(spark, source_dir), target or run_dir(spark, "raw_shipments"))
    return stored


def load_raw_csv(spark: SparkSession, csv_path: str, tables_dir: str) -> DataFrame:
    """Load the line extract from its CSV file or folder into the raw table of ``tables_dir``, for all other jobs to read.

    The new table replaces an older one as one snapshot. A malformed record
    fails the job and leaves the old table.
    """
    stored, _ = load_raw(read_raw_csv(spark, csv_path), f"{tables_dir.rstrip('/')}/{SHIPMENT_LINES}")
    return stored


def load_check(raw: DataFrame, n: int = 5) -> DataFrame:
    """Row count of the raw table beside a sample of ``n`` of its rows."""
    count = raw.agg(F.count(F.lit(1)).alias("row_count")).withColumn("_one", F.lit(1))
    sample = raw.limit(n).withColumn("_one", F.lit(1))
    return sample.join(F.broadcast(count), "_one").drop("_one")


def raw_load_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sanity check after the load: total row count plus a five-row sample."""
    return load_check(raw_lines(spark, source_dir))


def build_clean_table(raw: DataFrame, target: str, strict: bool = False) -> BuildResult:
    """Deduplicate, check, clean and write the fact table under ``target``.

    The clean lines are staged once, and their key is checked before
    anything else is written: a NULL or repeated id raises
    ``KeyViolationError`` and leaves all tables as they were. Unparseable
    values become NULL in the fact table and are listed in the cast-failure
    table; with ``strict`` any such value raises ``CastFailureError`` before
    either is written. The fact table's snapshot is the staged lines, which
    are not written again.
    """
    spark = raw.sparkSession
    with compiled_methods(spark):
        version, data = stage_snapshot(cleaning.checked_rows(cleaning.keep_first_lines(raw)), f"{target}/staged_kept")
    staged = spark.read.parquet(data)
    sample = [tuple(r) for r in cleaning.key_violations(staged.select("id")).limit(5).collect()]
    if sample:
        raise KeyViolationError(f"kept lines break the id key, for example (id, n) = {sample}")
    failures = staged.where(F.col(UNPARSED).isNotNull()).select("id", F.inline(UNPARSED))
    if strict:
        bad = [tuple(r) for r in failures.limit(5).collect()]
        if bad:
            raise CastFailureError(f"values a strict build cannot parse, for example {bad}")
    failures_table = replace_table(failures, f"{target}/cast_failures")
    commit_snapshot(spark, f"{target}/clean_shipments", version, data)
    return BuildResult(spark.read.schema(CLEAN_SCHEMA).parquet(data), data, failures_table)


def build_clean_shipments(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Whole cleaning job over the raw extract; returns the stored fact table."""
    return build_clean_table(raw_lines(spark, source_dir), target or run_dir(spark, "clean_shipments")).clean


def _kept_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.keep_first_lines(raw_lines(spark, source_dir))


def cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-blank raw value of the kept lines that a strict build cannot parse."""
    return cleaning.cast_failures(_kept_lines(spark, source_dir))


def clean_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the kept lines that are NULL or repeated, with their counts."""
    return cleaning.key_violations(cleaning.dedupe_keep_first(raw_lines(spark, source_dir), tie_breaks=[]).select("id"))


def shipment_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-line data-quality report over the raw and clean tables."""
    return quality.quality_report(raw_lines(spark, source_dir), measured_lines(spark, source_dir))


def dedupe_removed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw line dropped by deduplication, with the id kept in its place."""
    return cleaning.dedupe_removed_rows(raw_lines(spark, source_dir))


def placeholder_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw weight and freight texts that cleaning turns into NULL, with counts."""
    return quality.placeholder_value_counts(raw_lines(spark, source_dir))


def country_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """How raw country spellings collapse under cleaning."""
    return quality.country_name_variants(raw_lines(spark, source_dir))


def raw_missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw extract with NULLs, their count and share."""
    return profile.missing_summary(raw_lines(spark, source_dir))
