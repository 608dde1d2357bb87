"""Profiling jobs over the clean fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import names, prices, profile
from cargolens.plans.inputs import clean_lines, measured_lines
from cargolens.session import work_dir


def _checkpointed(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """The named clean columns, derived once and checkpointed to the shared work folder.

    Quartile-based profiles read the clean lines in several passes (ranks,
    then counts), so deriving them once is cheaper than once per pass.
    """
    work_dir(spark)
    return measured_lines(spark, source_dir).select(*columns).checkpoint(eager=True)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every clean column."""
    return profile.table_profile(clean_lines(spark, source_dir))


def missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean columns with missing values."""
    return profile.missing_summary(clean_lines(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of the nine numeric columns."""
    return profile.describe_numeric(_checkpointed(spark, source_dir, profile.DESCRIBE_COLUMNS))


def approx_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics with sketched quartiles of the nine numeric columns."""
    return profile.approx_describe_numeric(measured_lines(spark, source_dir))


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier counts by the 1.5 IQR rule with exact quartiles."""
    return profile.iqr_outliers(_checkpointed(spark, source_dir, profile.OUTLIER_COLUMNS))


def approx_iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier counts by the 1.5 IQR rule with sketched quartiles."""
    return profile.approx_iqr_outliers(measured_lines(spark, source_dir))


def iqr_outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean lines and columns outside the IQR fences."""
    return profile.iqr_outlier_rows(_checkpointed(spark, source_dir, ["id", *profile.OUTLIER_COLUMNS]))


def top_countries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The countries with the most clean lines."""
    return profile.value_counts(measured_lines(spark, source_dir), "country", k)


def shipment_mode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines per shipment mode."""
    return profile.value_counts(measured_lines(spark, source_dir), "shipment_mode")


def top_product_groups(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The product groups with the most clean lines."""
    return profile.value_counts(measured_lines(spark, source_dir), "product_group", k)


def lead_time_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Histogram of actual lead time."""
    return profile.histogram(measured_lines(spark, source_dir), "actual_lead_time_days", bins)


def unit_price_log_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Histogram of unit price with bins equal in log10 space."""
    return profile.log_histogram(measured_lines(spark, source_dir), "unit_price", bins)


def lead_time_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density curve of actual lead time."""
    return profile.density(measured_lines(spark, source_dir), "actual_lead_time_days")


def unit_price_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density curve of unit price in log10 space."""
    return profile.log_density(measured_lines(spark, source_dir), "unit_price")


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of eight numeric columns."""
    return profile.correlation_matrix(measured_lines(spark, source_dir))


def top_correlations(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The strongest correlations among distinct column pairs."""
    return profile.top_correlations(measured_lines(spark, source_dir), k=k)


def vendor_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose unit price is far from the same product's median price across vendors."""
    return prices.price_outliers(_checkpointed(spark, source_dir, ["id", "item_description", "vendor", "unit_price"]))


def name_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor and country names that cleaning leaves apart, each with the commonest spelling of the same name."""
    return names.spelling_groups(measured_lines(spark, source_dir), ["vendor", "country"])
