"""Whole reporting jobs and SQL access.

The KPI and profiling jobs build the clean fact table once, store it, and
compute every output from the stored table, so the deduplication shuffle
runs once per job instead of once per output. Each output is written as
its own snapshot for dashboards to read.

``publish_kpi_views`` stores the fact table and the nine KPIs and keeps a
view of each in the catalog under a stable name, for SQL users.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import changes, kpi, profile, reports
from cargolens.plans.build import build_clean_table
from cargolens.plans.feed import rebuild_clean_after_merge
from cargolens.plans.inputs import raw_lines
from cargolens.schema import CLEAN_SCHEMA
from cargolens.session import run_dir
from cargolens.sources.tables import replace_table, write_snapshot

# Name under which SQL users find the clean fact table.
FACT_TABLE_VIEW = "clean_shipment_pricing"

# The nine KPI views, by the names SQL users query them under.
KPI_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vw_otd_by_country": kpi.otd_by_country,
    "vw_otd_by_shipment_mode": kpi.otd_by_shipment_mode,
    "vw_lead_time_summary": kpi.lead_time_summary,
    "vw_freight_efficiency_by_mode": kpi.freight_efficiency_by_mode,
    "vw_vendor_scorecard": kpi.vendor_scorecard,
    "vw_spend_by_product_country": kpi.spend_by_product_country,
    "vw_monthly_trend": kpi.monthly_trend,
    "vw_late_shipment_drivers": kpi.late_shipment_drivers,
    "vw_quantity_vs_price": kpi.quantity_vs_price,
}

# The KPIs that the reporting job computes from the fact table.
KPI_REPORT: dict[str, Callable[[DataFrame], DataFrame]] = {
    "otd_overall": kpi.otd_overall,
    **{name.removeprefix("vw_"): fn for name, fn in KPI_VIEWS.items()},
    "quantity_price_correlation": kpi.quantity_price_correlation,
}

# The rankings and the summary, each with the stored KPIs it is built from.
RANKINGS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "country_otd_vs_average": (reports.country_otd_vs_average, ["otd_by_country"]),
    "mode_rankings": (reports.mode_rankings, ["otd_by_shipment_mode", "freight_efficiency_by_mode"]),
    "top_vendors": (reports.top_vendors, ["vendor_scorecard"]),
    "spend_share_by_product_group": (reports.spend_share_by_product_group, ["spend_by_product_country"]),
    "top_late_drivers": (reports.top_late_drivers, ["late_shipment_drivers"]),
    "vendor_quadrants": (reports.vendor_quadrants, ["vendor_scorecard"]),
    "price_tier_bands": (reports.price_tier_bands, ["quantity_vs_price"]),
    "spend_by_country_product": (reports.spend_by_country_product, ["spend_by_product_country"]),
    "late_combos_by_vendor": (reports.late_combos_by_vendor, ["late_shipment_drivers"]),
    "kpi_summary": (
        reports.kpi_summary,
        ["otd_overall", "otd_by_country", "freight_efficiency_by_mode", "vendor_scorecard", "late_shipment_drivers", "quantity_price_correlation"],
    ),
}

# Every output of the profiling job.
PROFILE_REPORT: dict[str, Callable[[DataFrame], DataFrame]] = {
    "table_profile": profile.table_profile,
    "missing_summary": profile.missing_summary,
    "describe_numeric": profile.describe_numeric,
    "iqr_outliers": profile.iqr_outliers,
    "top_countries": lambda df: profile.value_counts(df, "country", 10),
    "shipment_mode_counts": lambda df: profile.value_counts(df, "shipment_mode"),
    "top_product_groups": lambda df: profile.value_counts(df, "product_group", 5),
    "lead_time_histogram": lambda df: profile.histogram(df, "actual_lead_time_days"),
    "unit_price_log_histogram": lambda df: profile.log_histogram(df, "unit_price"),
    "lead_time_density": lambda df: profile.density(df, "actual_lead_time_days"),
    "unit_price_density": lambda df: profile.log_density(df, "unit_price"),
    "correlation_matrix": profile.correlation_matrix,
    "top_correlations": profile.top_correlations,
}

# The profiles that follow from another stored one, which the profiling job reads instead of the fact table.
FROM_PROFILES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "missing_summary": (profile.missing_columns, "table_profile"),
    "top_correlations": (profile.strongest_pairs, "correlation_matrix"),
}


def publish_views(clean: DataFrame, stored: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Register the fact table and the nine KPI views as temporary views, replacing older ones.

    ``stored`` gives a folder for each KPI that many statements will read:
    it is computed and written there once, and its view reads the result.
    """
    views = {FACT_TABLE_VIEW: clean} | {name: fn(clean) for name, fn in KPI_VIEWS.items()}
    for name, folder in (stored or {}).items():
        views[name] = replace_table(views[name], folder)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_reports(outputs: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Store each output as a snapshot under ``target``; returns the stored paths by name."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        return name, write_snapshot(df, f"{target}/{name}")

    # The outputs are independent small jobs; submitting them from several
    # threads lets Spark schedule them side by side instead of one by one.
    with ThreadPoolExecutor(max_workers=min(8, len(outputs))) as pool:
        return dict(pool.map(write, outputs.items()))


def _listing(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per stored output: its name, path and row count."""
    return _union_all(
        [
            spark.read.parquet(path).agg(F.lit(name).alias("report"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("rows"))
            for name, path in paths.items()
        ]
    )


def stored_clean(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    return build_clean_table(raw_lines(spark, source_dir), f"{target}/build").clean


def kpi_report(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Whole KPI reporting job: build the fact table once, store every KPI, and from those the rankings and the summary."""
    out = target or run_dir(spark, "kpi_report")
    clean = stored_clean(spark, source_dir, out)
    paths = write_reports({name: fn(clean) for name, fn in KPI_REPORT.items()}, out)
    rankings = {name: fn(*(spark.read.parquet(paths[base]) for base in bases)) for name, (fn, bases) in RANKINGS.items()}
    return _listing(spark, paths | write_reports(rankings, out))


def profile_report(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Whole profiling job: build the fact table once, store its profiles, and from those the ones that follow from them."""
    out = target or run_dir(spark, "profile_report")
    clean = stored_clean(spark, source_dir, out)
    paths = write_reports({name: fn(clean) for name, fn in PROFILE_REPORT.items() if name not in FROM_PROFILES}, out)
    following = {name: fn(spark.read.parquet(paths[base])) for name, (fn, base) in FROM_PROFILES.items()}
    return _listing(spark, paths | write_reports(following, out))


def kpi_changes_after_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every KPI figure that the merged feed changes, before and after.

    Both versions of the fact table and of the KPIs are stored under the
    target, so a change can be followed to its lines.
    """
    out = target or run_dir(spark, "kpi_changes")
    versions = {"before": stored_clean(spark, source_dir, f"{out}/before"), "after": rebuild_clean_after_merge(spark, source_dir, f"{out}/after")}
    stored = []
    for name, clean in versions.items():
        paths = write_reports({kpi_name: fn(clean) for kpi_name, fn in KPI_REPORT.items()}, f"{out}/{name}")
        stored.append({kpi_name: spark.read.parquet(path) for kpi_name, path in paths.items()})
    return changes.changed_figures(*stored)


def publish(spark: SparkSession, source_dir: str, target: str) -> dict[str, str]:
    """Store the fact table and the KPIs and keep a view of each in the catalog; returns the stored paths by view.

    Older views of these names are replaced, and the catalog entries that
    stood for their tables go; stored files stay.
    """
    build = build_clean_table(raw_lines(spark, source_dir), f"{target}/build")
    paths = {FACT_TABLE_VIEW: build.clean_path} | write_reports({name: fn(build.clean) for name, fn in KPI_VIEWS.items()}, target)
    for name, path in paths.items():
        # A table for each snapshot: statements that may not name files can still read the view.
        table = f"{name}_{path.rpartition('/')[2].replace('-', '_')}"
        spark.catalog.createTable(table, path=path, source="parquet", schema=CLEAN_SCHEMA if name == FACT_TABLE_VIEW else None)
        spark.catalog.dropTempView(name)  # it would hide the view that lasts
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
        for old in spark.catalog.listTables(pattern=f"{name}_*"):
            if re.fullmatch(rf"{name}_\d{{20}}_[0-9a-f]{{8}}", old.name) and old.name != table:
                spark.sql(f"DROP TABLE IF EXISTS {old.name}")
    return paths


def publish_kpi_views(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the fact table and the KPIs, then publish them as views for SQL users.

    The views are kept in the session's catalog, so other sessions, and with
    a lasting catalog later ones, can query them. Each run replaces them.
    Returns the published names with the row count of each.
    """
    paths = publish(spark, source_dir, target or run_dir(spark, "kpi_views"))
    return _listing(spark, paths).select(F.col("report").alias("view_name"), "rows")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count and description of tables or views, as text for a language model's prompt: table_name, row_count, schema_text."""
    rows = []
    for name in names:
        table = spark.table(name)
        columns = "".join(f"\n  - {f.name} ({f.dataType.simpleString()})" for f in table.schema.fields)
        rows.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(f"Table: {name}\nColumns:{columns}").alias("schema_text")))
    return _union_all(rows)


def assistant_schema_catalog(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the fact table and the KPI views for later sessions, and describe each as a new session finds it."""
    paths = publish(spark, source_dir, target or run_dir(spark, "kpi_views"))
    return describe_tables(spark.newSession(), list(paths))
