"""Every job by name, each a function of (spark, folder of input tables)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cargolens.plans import assistant, build, feed, kpis, profiling, reporting

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_raw_shipments": build.load_raw_shipments,
    "raw_load_check": build.raw_load_check,
    "build_clean_shipments": build.build_clean_shipments,
    "cast_failures": build.cast_failures,
    "clean_key_violations": build.clean_key_violations,
    "shipment_quality_report": build.shipment_quality_report,
    "dedupe_removed_rows": build.dedupe_removed_rows,
    "placeholder_value_counts": build.placeholder_value_counts,
    "country_name_variants": build.country_name_variants,
    "raw_missing_summary": build.raw_missing_summary,
    "publish_kpi_views": reporting.publish_kpi_views,
    "assistant_schema_catalog": reporting.assistant_schema_catalog,
    "kpi_changes_after_merge": reporting.kpi_changes_after_merge,
    "otd_overall": kpis.otd_overall,
    "otd_by_country": kpis.otd_by_country,
    "otd_by_shipment_mode": kpis.otd_by_shipment_mode,
    "lead_time_summary": kpis.lead_time_summary,
    "freight_efficiency_by_mode": kpis.freight_efficiency_by_mode,
    "vendor_scorecard": kpis.vendor_scorecard,
    "vendor_scorecard_min_orders": kpis.vendor_scorecard_min_orders,
    "spend_by_product_country": kpis.spend_by_product_country,
    "monthly_trend": kpis.monthly_trend,
    "late_shipment_drivers": kpis.late_shipment_drivers,
    "late_shipment_drivers_top20": kpis.late_shipment_drivers_top20,
    "quantity_vs_price": kpis.quantity_vs_price,
    "quantity_price_correlation": kpis.quantity_price_correlation,
    "otd_by_country_mode": kpis.otd_by_country_mode,
    "worst_vendor_per_country": kpis.worst_vendor_per_country,
    "freight_by_mode_above_value": kpis.freight_by_mode_above_value,
    "cost_per_kg_vs_ocean": kpis.cost_per_kg_vs_ocean,
    "monthly_otd_rate": kpis.monthly_otd_rate,
    "otd_by_vendor_mode": kpis.otd_by_vendor_mode,
    "freight_cost_trend_by_mode": kpis.freight_cost_trend_by_mode,
    "top_vendor_spend_share": kpis.top_vendor_spend_share,
    "vendor_lead_time_slip": kpis.vendor_lead_time_slip,
    "monthly_trend_yoy": kpis.monthly_trend_yoy,
    "at_risk_shipments": kpis.at_risk_shipments,
    "country_otd_vs_average": kpis.country_otd_vs_average,
    "country_otd_vs_average_min50": kpis.country_otd_vs_average_min50,
    "mode_rankings": kpis.mode_rankings,
    "top_vendors": kpis.top_vendors,
    "spend_share_by_product_group": kpis.spend_share_by_product_group,
    "top_late_drivers": kpis.top_late_drivers,
    "vendor_quadrants": kpis.vendor_quadrants,
    "price_tier_bands": kpis.price_tier_bands,
    "kpi_summary": kpis.kpi_summary,
    "spend_by_country_product": kpis.spend_by_country_product,
    "late_combos_by_vendor": kpis.late_combos_by_vendor,
    "late_delivery_risk": kpis.late_delivery_risk,
    "yearly_kpi_cube": kpis.yearly_kpi_cube,
    "country_delay_attribution": kpis.country_delay_attribution,
    "kpi_report": reporting.kpi_report,
    "table_profile": profiling.table_profile,
    "missing_summary": profiling.missing_summary,
    "describe_numeric": profiling.describe_numeric,
    "approx_describe_numeric": profiling.approx_describe_numeric,
    "iqr_outliers": profiling.iqr_outliers,
    "approx_iqr_outliers": profiling.approx_iqr_outliers,
    "iqr_outlier_rows": profiling.iqr_outlier_rows,
    "top_countries": profiling.top_countries,
    "shipment_mode_counts": profiling.shipment_mode_counts,
    "top_product_groups": profiling.top_product_groups,
    "lead_time_histogram": profiling.lead_time_histogram,
    "unit_price_log_histogram": profiling.unit_price_log_histogram,
    "lead_time_density": profiling.lead_time_density,
    "unit_price_density": profiling.unit_price_density,
    "correlation_matrix": profiling.correlation_matrix,
    "top_correlations": profiling.top_correlations,
    "vendor_price_outliers": profiling.vendor_price_outliers,
    "name_spelling_groups": profiling.name_spelling_groups,
    "profile_report": reporting.profile_report,
    "strip_sql_fences": assistant.strip_sql_fences,
    "screen_generated_sql": assistant.screen_generated_sql,
    "screening_reason_counts": assistant.screening_reason_counts,
    "ad_hoc_sql": assistant.ad_hoc_sql,
    "merge_feed_into_raw": feed.merge_feed_into_raw,
    "rebuild_clean_after_merge": feed.rebuild_clean_after_merge,
    "stale_feed_records": feed.stale_feed_records,
    "stream_clean_feed": feed.stream_clean_feed,
    "stream_otd_by_country": feed.stream_otd_by_country,
    "stream_at_risk_alerts": feed.stream_at_risk_alerts,
}
