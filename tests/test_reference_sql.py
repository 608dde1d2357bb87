"""Spark jobs against reference SQL run in DuckDB over the same tables.

The SQL is written independently of the Spark code, with exact integer
arithmetic for every rounded figure, so agreement on the sample tables
and on the folder of odd rows (NULLs, repeats, repeated keys) checks the
cleaning rules and every KPI end to end.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from cargolens.operators import cleaning, cube, kpi, prices, profile, quality, reports
from cargolens.plans import build, kpis, profiling
from cargolens.plans.build import KeyViolationError
from cargolens.plans.inputs import clean_lines

CASES = {
    "otd_overall": (kpis.otd_overall, kpi.OTD_OVERALL_SQL),
    "otd_by_country": (kpis.otd_by_country, kpi.OTD_BY_COUNTRY_SQL),
    "otd_by_shipment_mode": (kpis.otd_by_shipment_mode, kpi.OTD_BY_SHIPMENT_MODE_SQL),
    "lead_time_summary": (kpis.lead_time_summary, kpi.LEAD_TIME_SUMMARY_SQL),
    "freight_efficiency_by_mode": (kpis.freight_efficiency_by_mode, kpi.FREIGHT_EFFICIENCY_BY_MODE_SQL),
    "vendor_scorecard": (kpis.vendor_scorecard, kpi.VENDOR_SCORECARD_SQL),
    "vendor_scorecard_min_orders": (kpis.vendor_scorecard_min_orders, kpi.VENDOR_SCORECARD_MIN_ORDERS_SQL),
    "spend_by_product_country": (kpis.spend_by_product_country, kpi.SPEND_BY_PRODUCT_COUNTRY_SQL),
    "monthly_trend": (kpis.monthly_trend, kpi.MONTHLY_TREND_SQL),
    "late_shipment_drivers": (kpis.late_shipment_drivers, kpi.LATE_SHIPMENT_DRIVERS_SQL),
    "late_shipment_drivers_top20": (kpis.late_shipment_drivers_top20, kpi.LATE_SHIPMENT_DRIVERS_TOP20_SQL),
    "quantity_vs_price": (kpis.quantity_vs_price, kpi.QUANTITY_VS_PRICE_SQL),
    "quantity_price_correlation": (kpis.quantity_price_correlation, kpi.QUANTITY_PRICE_CORRELATION_SQL),
    "otd_by_country_mode": (kpis.otd_by_country_mode, kpi.OTD_BY_COUNTRY_MODE_SQL),
    "monthly_otd_rate": (kpis.monthly_otd_rate, kpi.MONTHLY_OTD_RATE_SQL),
    "vendor_lead_time_slip": (kpis.vendor_lead_time_slip, kpi.VENDOR_LEAD_TIME_SLIP_SQL),
    "freight_by_mode_above_value": (kpis.freight_by_mode_above_value, kpi.FREIGHT_BY_MODE_ABOVE_VALUE_SQL),
    "at_risk_shipments": (kpis.at_risk_shipments, kpi.AT_RISK_SHIPMENTS_SQL),
    "shipment_quality_report": (build.shipment_quality_report, quality.SHIPMENT_QUALITY_REPORT_SQL),
    "clean_key_violations": (build.clean_key_violations, cleaning.CLEAN_KEY_VIOLATIONS_SQL),
    "top_countries": (profiling.top_countries, profile.TOP_COUNTRIES_SQL),
    "shipment_mode_counts": (profiling.shipment_mode_counts, profile.SHIPMENT_MODE_COUNTS_SQL),
    "top_product_groups": (profiling.top_product_groups, profile.TOP_PRODUCT_GROUPS_SQL),
    "country_otd_vs_average": (kpis.country_otd_vs_average, reports.COUNTRY_OTD_VS_AVERAGE_SQL),
    "country_otd_vs_average_min50": (kpis.country_otd_vs_average_min50, reports.COUNTRY_OTD_VS_AVERAGE_MIN50_SQL),
    "top_vendors": (kpis.top_vendors, reports.TOP_VENDORS_SQL),
    "spend_share_by_product_group": (kpis.spend_share_by_product_group, reports.SPEND_SHARE_BY_PRODUCT_GROUP_SQL),
    "top_late_drivers": (kpis.top_late_drivers, reports.TOP_LATE_DRIVERS_SQL),
    "price_tier_bands": (kpis.price_tier_bands, reports.PRICE_TIER_BANDS_SQL),
    "spend_by_country_product": (kpis.spend_by_country_product, reports.SPEND_BY_COUNTRY_PRODUCT_SQL),
    "late_combos_by_vendor": (kpis.late_combos_by_vendor, reports.LATE_COMBOS_BY_VENDOR_SQL),
    "mode_rankings": (kpis.mode_rankings, reports.MODE_RANKINGS_SQL),
    "vendor_quadrants": (kpis.vendor_quadrants, reports.VENDOR_QUADRANTS_SQL),
    "kpi_summary": (kpis.kpi_summary, reports.KPI_SUMMARY_SQL),
    "worst_vendor_per_country": (kpis.worst_vendor_per_country, kpi.WORST_VENDOR_PER_COUNTRY_SQL),
    "cost_per_kg_vs_ocean": (kpis.cost_per_kg_vs_ocean, kpi.COST_PER_KG_VS_OCEAN_SQL),
    "top_vendor_spend_share": (kpis.top_vendor_spend_share, kpi.TOP_VENDOR_SPEND_SHARE_SQL),
    "monthly_trend_yoy": (kpis.monthly_trend_yoy, kpi.MONTHLY_TREND_YOY_SQL),
    "otd_by_vendor_mode": (kpis.otd_by_vendor_mode, kpi.OTD_BY_VENDOR_MODE_SQL),
    "freight_cost_trend_by_mode": (kpis.freight_cost_trend_by_mode, kpi.FREIGHT_COST_TREND_BY_MODE_SQL),
    "describe_numeric": (profiling.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    "iqr_outliers": (profiling.iqr_outliers, profile.IQR_OUTLIERS_SQL),
    "iqr_outlier_rows": (profiling.iqr_outlier_rows, profile.IQR_OUTLIER_ROWS_SQL),
    "missing_summary": (profiling.missing_summary, profile.MISSING_SUMMARY_SQL),
    "correlation_matrix": (profiling.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    "top_correlations": (profiling.top_correlations, profile.TOP_CORRELATIONS_SQL),
    "lead_time_histogram": (profiling.lead_time_histogram, profile.LEAD_TIME_HISTOGRAM_SQL),
    "unit_price_log_histogram": (profiling.unit_price_log_histogram, profile.UNIT_PRICE_LOG_HISTOGRAM_SQL),
    "table_profile": (profiling.table_profile, profile.TABLE_PROFILE_SQL),
    "vendor_price_outliers": (profiling.vendor_price_outliers, prices.PRICE_OUTLIERS_SQL),
    "yearly_kpi_cube": (kpis.yearly_kpi_cube, cube.YEARLY_KPI_CUBE_SQL),
    "country_delay_attribution": (kpis.country_delay_attribution, cube.COUNTRY_DELAY_ATTRIBUTION_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def _duck(folder):
    con = duckdb.connect()
    for name in ("shipment_lines", "assistant_requests", "shipment_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def test_clean_table_matches_reference(spark, folder):
    con = _duck(folder)
    expected = con.execute(cleaning.CLEAN_SHIPMENTS_SQL).fetchall()
    got = clean_lines(spark, folder).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, folder, name):
    fn, sql = CASES[name]
    expected = _duck(folder).execute(cleaning.over_clean_shipments(sql)).fetchall()
    got = fn(spark, folder).collect()
    assert _rows(got) == _rows(expected)
