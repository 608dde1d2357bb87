"""KPI and report jobs: each reads the raw extract in a folder of tables,
derives the clean lines, and returns one KPI result.

These are the entry points a scheduler or notebook calls; the logic
lives in ``cargolens.operators.kpi``, which takes any clean DataFrame, and
``cargolens.operators.reports``, which takes KPI results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import cube, kpi, reports, risk
from cargolens.plans.inputs import measured_lines
from cargolens.session import work_dir


def otd_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall on-time delivery rate."""
    return kpi.otd_overall(measured_lines(spark, source_dir))


def otd_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery per destination country."""
    return kpi.otd_by_country(measured_lines(spark, source_dir))


def otd_by_shipment_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate and mean actual lead time per shipment mode."""
    return kpi.otd_by_shipment_mode(measured_lines(spark, source_dir))


def lead_time_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean planned and actual lead time and schedule variance."""
    return kpi.lead_time_summary(measured_lines(spark, source_dir))


def freight_efficiency_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight share of value, cost per kilogram and total freight per mode."""
    return kpi.freight_efficiency_by_mode(measured_lines(spark, source_dir))


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor scorecard over all vendors."""
    return kpi.vendor_scorecard(measured_lines(spark, source_dir))


def vendor_scorecard_min_orders(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Vendor scorecard for vendors with at least ``min_orders`` line items."""
    return kpi.vendor_scorecard(measured_lines(spark, source_dir), min_orders=min_orders)


def spend_by_product_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per product group and destination country."""
    return kpi.spend_by_product_country(measured_lines(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order count, value and lead time."""
    return kpi.monthly_trend(measured_lines(spark, source_dir))


def late_shipment_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines and mean days late per country, mode and vendor."""
    return kpi.late_shipment_drivers(measured_lines(spark, source_dir))


def late_shipment_drivers_top20(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The combinations with the most late lines."""
    return kpi.most_late(late_shipment_drivers(spark, source_dir), k)


def quantity_vs_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit price per order-quantity tier."""
    return kpi.quantity_vs_price(measured_lines(spark, source_dir))


def quantity_price_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of order quantity and unit price."""
    return kpi.quantity_price_correlation(measured_lines(spark, source_dir))


def otd_by_country_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery per country and shipment mode."""
    return kpi.otd_by_country_mode(measured_lines(spark, source_dir))


def otd_by_vendor_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery per vendor and shipment mode."""
    return kpi.otd_by_vendor_mode(measured_lines(spark, source_dir))


def freight_cost_trend_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean freight cost per kilogram per shipment mode."""
    return kpi.freight_cost_trend_by_mode(measured_lines(spark, source_dir))


def monthly_otd_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery by scheduled delivery month."""
    return kpi.monthly_otd_rate(measured_lines(spark, source_dir))


def vendor_lead_time_slip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned against actual lead time and late lines per vendor."""
    return kpi.vendor_lead_time_slip(measured_lines(spark, source_dir))


def freight_by_mode_above_value(spark: SparkSession, source_dir: str, threshold: float = 10000) -> DataFrame:
    """Freight per mode over lines worth more than ``threshold`` dollars."""
    return kpi.freight_by_mode_above_value(measured_lines(spark, source_dir), threshold)


def worst_vendor_per_country(spark: SparkSession, source_dir: str, min_known: int = 1) -> DataFrame:
    """The least punctual vendor of each country."""
    return kpi.worst_vendor_per_country(measured_lines(spark, source_dir), min_known)


def cost_per_kg_vs_ocean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost per kilogram per mode relative to Ocean."""
    return kpi.cost_per_kg_vs_ocean(measured_lines(spark, source_dir))


def monthly_trend_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend against the same month a year earlier."""
    return kpi.monthly_trend_yoy(measured_lines(spark, source_dir))


def top_vendor_spend_share(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The vendors with the highest order value and their share of spend."""
    return kpi.top_vendor_spend_share(measured_lines(spark, source_dir), k)


def at_risk_shipments(spark: SparkSession, source_dir: str, as_of: dt.date | str = "2024-01-01") -> DataFrame:
    """Open lines past their scheduled delivery date on ``as_of``."""
    return kpi.at_risk_shipments(measured_lines(spark, source_dir), as_of)


def country_otd_vs_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country on-time rates against their plain average."""
    return reports.country_otd_vs_average(otd_by_country(spark, source_dir))


def country_otd_vs_average_min50(spark: SparkSession, source_dir: str, min_shipments: int = 50) -> DataFrame:
    """Country on-time rates against their plain average, for countries with enough lines."""
    return reports.country_otd_vs_average(otd_by_country(spark, source_dir), min_shipments=min_shipments)


def mode_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment modes ranked three ways."""
    return reports.mode_rankings(otd_by_shipment_mode(spark, source_dir), freight_efficiency_by_mode(spark, source_dir))


def top_vendors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The vendors with the largest order value."""
    return reports.top_vendors(vendor_scorecard(spark, source_dir), k)


def spend_share_by_product_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and share of spend per product group."""
    return reports.spend_share_by_product_group(spend_by_product_country(spark, source_dir))


def top_late_drivers(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The combinations with the most late lines, labelled."""
    return reports.top_late_drivers(late_shipment_drivers(spark, source_dir), k)


def vendor_quadrants(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top vendors placed in price and reliability quadrants."""
    return reports.vendor_quadrants(vendor_scorecard(spark, source_dir), k)


def price_tier_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity tiers with unit price bands."""
    return reports.price_tier_bands(quantity_vs_price(spark, source_dir))


# Clean columns the executive summary reads.
_SUMMARY_COLUMNS = [
    "country",
    "shipment_mode",
    "vendor",
    "is_on_time",
    "line_item_quantity",
    "line_item_value",
    "unit_price",
    "freight_cost_usd",
    "freight_pct_of_value",
    "freight_cost_per_kg",
    "planned_lead_time_days",
    "actual_lead_time_days",
]


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row executive summary.

    The summary reads the clean lines through seven aggregates, so the
    columns it needs are derived once and checkpointed to the shared work
    folder rather than re-derived for each aggregate.
    """
    work_dir(spark)
    clean = measured_lines(spark, source_dir).select(*_SUMMARY_COLUMNS).checkpoint(eager=True)
    return reports.kpi_summary(
        kpi.otd_overall(clean),
        kpi.otd_by_country(clean),
        kpi.freight_efficiency_by_mode(clean),
        kpi.vendor_scorecard(clean),
        kpi.late_shipment_drivers(clean),
        kpi.quantity_price_correlation(clean),
    )


def spend_by_country_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per country and product group."""
    return reports.spend_by_country_product(spend_by_product_country(spark, source_dir))


def late_combos_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country and mode combinations with late lines per vendor."""
    return reports.late_combos_by_vendor(late_shipment_drivers(spark, source_dir))


def late_delivery_risk(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Chance of late delivery of every line scheduled since ``cutoff``, learned from the lines delivered before it."""
    return risk.late_delivery_risk(measured_lines(spark, source_dir), cutoff)


def yearly_kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly volume, value and punctuality beside the year before, for any mix of country, mode and product group."""
    return cube.yearly_kpi_cube(measured_lines(spark, source_dir))


def country_delay_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time lines of each country against what its vendors and modes achieve elsewhere."""
    return cube.country_delay_attribution(measured_lines(spark, source_dir))
