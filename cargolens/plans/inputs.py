"""Inputs shared by the jobs: the raw extract and the clean lines derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.cleaning import clean_shipments, measured_shipments
from cargolens.sources.tables import (
    ASSISTANT_REQUESTS,
    SHIPMENT_FEED,
    SHIPMENT_LINES,
    latest_snapshot,
    read_feed,
    read_requests,
    read_shipment_lines,
    table_path,
)


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw line extract in ``source_dir``: the one last loaded from CSV, or else the Parquet table put there."""
    loaded = latest_snapshot(spark, f"{source_dir.rstrip('/')}/{SHIPMENT_LINES}")
    return read_shipment_lines(spark, loaded or table_path(source_dir, SHIPMENT_LINES))


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean fact table as a lazy plan over the raw extract in ``source_dir``."""
    return clean_shipments(raw_lines(spark, source_dir))


def measured_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean lines with the columns of the KPIs and numeric profiles; the scan reads no others.

    Queries for single figures read them this way; the reporting jobs build
    the fact table once and read the stored one.
    """
    return measured_shipments(raw_lines(spark, source_dir))


def feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed of later line versions in ``source_dir``."""
    return read_feed(spark, table_path(source_dir, SHIPMENT_FEED))


def assistant_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assistant request log in ``source_dir``."""
    return read_requests(spark, table_path(source_dir, ASSISTANT_REQUESTS))
