"""Eight hand-built raw lines, cleaned and run through every KPI, against values worked out by hand.

All values are made up for the test. Rows 1-3 share a key except that
row 3's order number has a trailing space, so only row 2 is dropped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cargolens.operators import cleaning, kpi, profile, quality, reports
from tests.helpers import as_dicts, raw_frame

WCS = "Weight Captured Separately"
FIC = "Freight Included in Commodity Cost"

_COLS = [
    "id",
    "po_so_number",
    "country",
    "shipment_mode",
    "vendor",
    "product_group",
    "po_sent_to_vendor_date",
    "scheduled_delivery_date",
    "delivered_to_client_date",
    "line_item_quantity",
    "line_item_value",
    "unit_price",
    "weight_kilograms",
    "freight_cost_usd",
]

_ROWS = [
    (1, "SO-1", " cote d'ivoire ", "Air", "acme (pvt) ltd", "ARV", "2020-01-10", "2020-02-09", "2020-02-09", "999", "200", "10", "8", "2.01"),
    (2, "SO-1", "kenya", "Air", "dropped", "ARV", "2020-01-10", "2020-02-09", "2020-03-09", "1", "200", "1", "1", "1"),
    (3, "SO-1 ", "COTE D'IVOIRE", "Air", "ACME (PVT) LTD", "ARV", "2020-01-20", "2020-02-19", "2020-02-24", "1000", "200", "20", WCS, "50"),
    (4, "SO-2", "guinea-bissau", "Ocean", "beta s.a.", "HRDT", "2020-03-01", "2020-05-30", "2020-06-09", "5000", "1000", "0", "0", "30"),
    (5, "SO-3", "guinea-bissau", "Ocean", "beta s.a.", "HRDT", "2020-03-15", "2020-06-13", "", "-1", "0", "5", " 12", "40"),
    (6, "SO-4", "  ", "", "gamma", "ARV", "", "2020-04-01", "2020-04-03", "25000", "", "-2", "100", FIC),
    (7, "SO-5", "zimbabwe", "Truck", "beta s.a.", "ARV", "2020-03-20", "2020-04-19", "2020-04-10", "10000", "600", "12", "40", "90"),
    (8, "SO-6", None, "Truck", "delta", None, "2020-01-31", "", "2020-03-01", "10.0", "50", "8", ".5", "5."),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [dict(zip(_COLS, r), project_code="P1", pq_number="Q1", item_description="kit") for r in _ROWS]
    return raw_frame(spark, rows)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_shipments(raw).cache()


def test_clean_rows(clean):
    got = {
        r["id"]: (
            r["country"],
            r["vendor"],
            r["line_item_quantity"],
            r["unit_price"],
            r["weight_kilograms"],
            r["planned_lead_time_days"],
            r["actual_lead_time_days"],
            r["is_on_time"],
            r["freight_pct_of_value"],
            r["freight_cost_per_kg"],
        )
        for r in as_dicts(clean)
    }
    assert got == {
        1: ("Cote D'Ivoire", "Acme (Pvt) Ltd", 999, D("10"), D("8"), 30, 30, "YES", D("1.01"), D("0.25")),
        3: ("Cote D'Ivoire", "Acme (Pvt) Ltd", 1000, D("20"), None, 30, 35, "NO", D("25.00"), None),
        4: ("Guinea-Bissau", "Beta S.A.", 5000, None, D("0"), 90, 100, "NO", D("3.00"), None),
        5: ("Guinea-Bissau", "Beta S.A.", None, D("5"), None, 90, None, None, None, None),
        6: ("", "Gamma", 25000, D("-2"), D("100"), None, None, "NO", None, None),
        7: ("Zimbabwe", "Beta S.A.", 10000, D("12"), D("40"), 30, 21, "YES", D("15.00"), D("2.25")),
        8: (None, "Delta", None, D("8"), D("0.5"), None, 30, None, D("10.00"), D("10.00")),
    }


def test_clean_schema_is_the_fact_table_schema(clean):
    from cargolens.schema import CLEAN_SCHEMA

    assert [(f.name, f.dataType) for f in clean.schema.fields] == [(f.name, f.dataType) for f in CLEAN_SCHEMA.fields]


def _tuples(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_otd_overall(clean):
    assert kpi.otd_overall(clean).collect()[0][0] == D("40.00")


def test_otd_by_country(clean):
    got = {tuple(r) for r in kpi.otd_by_country(clean).collect()}
    assert got == {
        (None, 1, 0, None),
        ("Zimbabwe", 1, 1, D("100.00")),
        ("Cote D'Ivoire", 2, 1, D("50.00")),
        ("", 1, 0, D("0.00")),
        ("Guinea-Bissau", 2, 0, D("0.00")),
    }


def test_otd_by_shipment_mode(clean):
    got = {tuple(r) for r in kpi.otd_by_shipment_mode(clean).collect()}
    assert got == {
        ("Truck", 2, D("100.00"), D("25.5")),
        ("Air", 2, D("50.00"), D("32.5")),
        ("Ocean", 2, D("0.00"), D("100.0")),
        (None, 1, D("0.00"), None),
    }


def test_lead_time_summary(clean):
    assert tuple(kpi.lead_time_summary(clean).collect()[0]) == (D("45.0"), D("46.5"), D("1.5"))


def test_freight_efficiency_by_mode(clean):
    got = {tuple(r) for r in kpi.freight_efficiency_by_mode(clean).collect()}
    assert got == {
        ("Air", 2, D("13.01"), D("0.25"), D("52.01")),
        ("Truck", 2, D("12.50"), D("6.13"), D("95.00")),
        ("Ocean", 1, D("3.00"), None, D("30.00")),
    }


def test_vendor_scorecard(clean):
    got = {tuple(r) for r in kpi.vendor_scorecard(clean).collect()}
    assert got == {
        ("Gamma", 1, None, D("0.00"), D("-2.00"), None),
        ("Beta S.A.", 3, D("1600.00"), D("50.00"), D("8.50"), D("4.95")),
        ("Acme (Pvt) Ltd", 2, D("400.00"), D("50.00"), D("15.00"), D("7.07")),
        ("Delta", 1, D("50.00"), None, D("8.00"), None),
    }
    assert {r["vendor"] for r in kpi.vendor_scorecard(clean, min_orders=2).collect()} == {"Beta S.A.", "Acme (Pvt) Ltd"}


def test_spend_by_product_country(clean):
    got = {tuple(r) for r in kpi.spend_by_product_country(clean).collect()}
    assert got == {
        ("ARV", "", 1, None, D("-2.00")),
        ("HRDT", "Guinea-Bissau", 2, D("1000.00"), D("5.00")),
        ("ARV", "Zimbabwe", 1, D("600.00"), D("12.00")),
        ("ARV", "Cote D'Ivoire", 2, D("400.00"), D("15.00")),
        (None, None, 1, D("50.00"), D("8.00")),
    }


def test_monthly_trend(clean):
    got = _tuples(kpi.monthly_trend(clean), ["order_month"])
    assert got == [
        (dt.date(2020, 1, 1), 3, D("450.00"), D("31.7")),
        (dt.date(2020, 3, 1), 3, D("1600.00"), D("60.5")),
    ]


def test_late_shipment_drivers(clean):
    got = {tuple(r) for r in kpi.late_shipment_drivers(clean).collect()}
    assert got == {
        ("", None, "Gamma", 1, None),
        ("Cote D'Ivoire", "Air", "Acme (Pvt) Ltd", 1, D("5.0")),
        ("Guinea-Bissau", "Ocean", "Beta S.A.", 1, D("10.0")),
    }


def test_quantity_vs_price_and_bands(clean):
    got = {r["quantity_tier"]: (r["total_shipments"], r["avg_unit_price"], r["unit_price_stddev"]) for r in kpi.quantity_vs_price(clean).collect()}
    assert got == {
        "Under 1,000": (1, D("10.00"), None),
        "1,000 - 4,999": (1, D("20.00"), None),
        "10,000 -24,999": (1, D("12.00"), None),
        "25,000+": (1, D("-2.00"), None),
    }
    bands = _tuples(reports.price_tier_bands(kpi.quantity_vs_price(clean)), ["tier_order"])
    assert [(b[0], b[1], b[3], b[5], b[6]) for b in bands] == [
        ("Under 1,000", 1, D("10.00"), None, None),
        ("1,000 - 4,999", 2, D("20.00"), None, None),
        ("10,000 -24,999", 4, D("12.00"), None, None),
        ("25,000+", 5, D("-2.00"), None, None),
    ]


def test_quantity_price_correlation(clean):
    assert kpi.quantity_price_correlation(clean).collect()[0][0] == pytest.approx(-0.874)


def test_quality_report(raw, clean):
    got = {r["metric"]: r["value"] for r in quality.quality_report(raw, clean).collect()}
    assert got == {
        "raw_row_count": D("8.00"),
        "clean_row_count": D("7.00"),
        "null_weight_rows": D("2.00"),
        "nullpct_weights": D("28.57"),
        "null_freight_rows": D("1.00"),
        "nullpct_freight": D("14.29"),
        "null_price_rows": D("1.00"),
        "nullpct_price": D("14.29"),
        "null_qty_rows": D("2.00"),
        "nullpct_qty": D("28.57"),
    }


def test_country_average_is_unweighted(clean):
    rows = reports.country_otd_vs_average(kpi.otd_by_country(clean)).collect()
    assert [r["avg_country_rate"] for r in rows] == [pytest.approx(37.5)] * 5
    assert len(rows) == 5


def test_spend_share_by_product_group(clean):
    got = {tuple(r) for r in reports.spend_share_by_product_group(kpi.spend_by_product_country(clean)).collect()}
    assert got == {("ARV", D("1000.00"), 48.8), ("HRDT", D("1000.00"), 48.8), (None, D("50.00"), 2.4)}


def test_kpi_summary(clean):
    parts = kpi.otd_overall, kpi.otd_by_country, kpi.freight_efficiency_by_mode, kpi.vendor_scorecard, kpi.late_shipment_drivers, kpi.quantity_price_correlation
    row = reports.kpi_summary(*(part(clean) for part in parts)).collect()[0].asDict()
    assert row == {
        "overall_otd_pct": D("40.00"),
        "best_country": "Zimbabwe",
        "worst_country": "",
        "cheapest_mode": "Ocean",
        "top_vendor": "Gamma",
        "top_late_combo": None,
        "top_late_count": 1,
        "quantity_price_correlation": pytest.approx(-0.874),
    }


def test_describe_quartiles(clean):
    got = {r["column_name"]: (r["q25"], r["q50"], r["q75"]) for r in profile.describe_numeric(clean).collect()}
    assert got["unit_price"] == (5.75, 9.0, 11.5)
    assert got["line_item_value"] == (87.5, 200.0, 500.0)
    assert got["freight_cost_usd"] == (11.25, 35.0, 47.5)
    assert got["actual_lead_time_days"] == (30.0, 30.0, 35.0)


def test_iqr_outliers(clean):
    got = {r["column_name"]: (r["lower"], r["upper"], r["outliers"], r["non_null"]) for r in profile.iqr_outliers(clean).collect()}
    assert got["actual_lead_time_days"] == (22.5, 42.5, 2, 5)
    for c in ("unit_price", "line_item_value", "freight_cost_usd"):
        assert got[c][2:] == (0, 6)
    rows = profile.iqr_outlier_rows(clean).collect()
    assert sorted((r["id"], r["column_name"], r["value"]) for r in rows) == [
        (4, "actual_lead_time_days", 100.0),
        (7, "actual_lead_time_days", 21.0),
    ]


def test_cast_failures_empty_for_clean_fixture(raw):
    kept = cleaning.dedupe_keep_first(raw)
    assert cleaning.cast_failures(kept).count() == 0
    assert cleaning.key_violations(kept).count() == 0


def test_dedupe_removed_rows(raw):
    assert [tuple(r) for r in cleaning.dedupe_removed_rows(raw).collect()] == [(2, 1)]
