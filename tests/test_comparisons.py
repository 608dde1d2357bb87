"""Price outliers, late-delivery risk, the yearly cube and spelling groups on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.operators.cube import country_delay_attribution, yearly_kpi_cube
from cargolens.operators.names import spelling_groups
from cargolens.operators.prices import price_outliers, quartiles_by_group
from cargolens.operators.risk import late_delivery_risk
from cargolens.plans.inputs import measured_lines
from cargolens.schema import CLEAN_SCHEMA


def clean_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in CLEAN_SCHEMA.fields) for r in rows], CLEAN_SCHEMA)


def test_quartiles_of_one_very_large_and_many_small_groups(spark):
    rng = random.Random(2)
    values = [("large", round(rng.uniform(1, 90), 4)) for _ in range(4000)] + [(f"g{k}", rng.randint(1, 9)) for k in range(300) for _ in range(k % 7 + 1)]
    rows = [(g, Decimal(str(v))) for g, v in values] + [(None, Decimal(1)), ("large", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,6)")
    found = {r.g: r for r in quartiles_by_group(df, "g", "v").collect()}
    assert len(found) == 301
    for group, r in found.items():
        expected = np.quantile([v for g, v in values if g == group], [0.25, 0.5, 0.75])
        assert [float(r.q1), float(r.median), float(r.q3)] == pytest.approx(expected.tolist(), abs=1e-7)


def test_prices_on_the_bound_are_no_outliers_and_vendors_do_not_matter(spark):
    prices = [10, 11, 12, 13, 14, 18, "18.000001", 6, "5.999999", None]
    rows = [{"id": k, "item_description": "kit", "vendor": f"v{k % 3}", "unit_price": p and Decimal(str(p))} for k, p in enumerate(prices)]
    rows += [{"id": 50, "item_description": None, "unit_price": Decimal(999)}, {"id": 51, "item_description": "other", "unit_price": Decimal(999)}]
    # The quartiles are 10, 12 and 14, so the bounds are 4 and 20.
    rows += [{"id": 60, "item_description": "kit", "unit_price": Decimal(20)}, {"id": 61, "item_description": "kit", "unit_price": Decimal(4)}]
    assert price_outliers(clean_frame(spark, rows)).collect() == []
    rows[-1]["unit_price"] = Decimal("-500")
    far = price_outliers(clean_frame(spark, rows)).collect()
    assert [(r.id, r.median_unit_price, r.pct_from_median) for r in far] == [(61, Decimal(12), Decimal("-4266.67"))]
    assert price_outliers(clean_frame(spark, [])).collect() == []


def test_late_risk_beats_the_constant_and_ignores_what_comes_later(spark, tables_root):
    lines = measured_lines(spark, os.path.join(tables_root, "sf0.01")).checkpoint()
    cutoff = dt.date(2023, 1, 1)
    rows = {r.id: r for r in late_delivery_risk(lines, cutoff).collect()}
    assert len(rows) == lines.where(F.col("scheduled_delivery_date") >= F.lit(cutoff)).count()
    assert all(0 <= r.late_probability <= 1 for r in rows.values())
    past = lines.where((F.col("scheduled_delivery_date") < F.lit(cutoff)) & (F.col("delivered_to_client_date") < F.lit(cutoff)))
    share = past.agg(F.avg((F.col("is_on_time") == "NO").cast("int"))).first()[0]
    known = [(r.late_probability, r.is_on_time == "NO") for r in rows.values() if r.is_on_time]
    assert np.mean([(p - y) ** 2 for p, y in known]) < 0.97 * np.mean([(share - y) ** 2 for _, y in known])
    late = F.when(F.col("scheduled_delivery_date") >= F.lit(cutoff), F.lit(dt.date(2025, 1, 1))).otherwise(F.col("delivered_to_client_date"))
    changed = late_delivery_risk(lines.withColumn("delivered_to_client_date", late), cutoff).collect()
    assert {r.id: round(r.late_probability, 9) for r in changed} == {i: round(r.late_probability, 9) for i, r in rows.items()}


def test_late_risk_without_a_varied_past(spark):
    new = {"id": 1, "scheduled_delivery_date": dt.date(2023, 5, 1), "country": ""}
    old = {"id": 2, "scheduled_delivery_date": dt.date(2022, 5, 1), "delivered_to_client_date": dt.date(2022, 6, 1), "is_on_time": "NO"}
    assert [r.late_probability for r in late_delivery_risk(clean_frame(spark, [new]), dt.date(2023, 1, 1)).collect()] == [0.5]
    assert [r.late_probability for r in late_delivery_risk(clean_frame(spark, [new, old]), dt.date(2023, 1, 1)).collect()] == [1.0]
    assert late_delivery_risk(clean_frame(spark, [old]), dt.date(2023, 1, 1)).collect() == []


def test_cube_tells_totals_from_missing_values(spark):
    def line(year, country, value):
        return {"po_sent_to_vendor_date": dt.date(year, 3, 1), "country": country, "line_item_value": value and Decimal(value), "is_on_time": "YES"}

    rows = [line(2020, None, "1.005"), line(2020, "Kenya", None), line(2021, None, "3"), line(2022, "", None), {"country": "Kenya"}]
    cube = {(r.order_year, r.all_countries, r.country): r for r in yearly_kpi_cube(clean_frame(spark, rows)).where("all_modes AND all_product_groups").collect()}
    assert cube.keys() == {(2020, True, None), (2020, False, None), (2020, False, "Kenya"), (2021, True, None), (2021, False, None), (2022, True, None), (2022, False, "")}
    assert cube[2020, True, None].shipments == 2 and cube[2020, False, None].total_value_usd == Decimal("1.01")
    assert cube[2021, False, None].prev_year_shipments == 1 and cube[2021, True, None].prev_year_shipments == 2
    assert cube[2022, False, ""].prev_year_shipments is None and cube[2022, False, ""].total_value_usd is None


def test_a_country_is_compared_with_others_only(spark):
    rows = [{"country": c, "vendor": "v", "shipment_mode": None, "is_on_time": flag} for c, flag in [("A", "NO"), ("A", "NO"), ("B", "YES"), (None, "NO")]]
    rows += [{"country": "A", "vendor": "only here", "is_on_time": "YES"}, {"country": "A", "vendor": "v", "is_on_time": None}]
    found = {r.country: tuple(r)[1:] for r in country_delay_attribution(clean_frame(spark, rows)).collect()}
    assert found == {"A": (3, 2, 0, 1.0), "B": (1, 1, 1, 0.0), None: (1, 1, 0, pytest.approx(1 / 3))}


def test_spellings_of_one_name(spark):
    names = ["Côte D'Ivoire"] * 2 + ["Cote DIvoire"] * 2 + ["COTE D IVOIRE", "Ltd", "Limited", "--", "-", "", None, "№ 5", "No5"]
    found = {r.name: tuple(r)[2:] for r in spelling_groups(clean_frame(spark, [{"vendor": n} for n in names]), ["vendor", "country"]).collect()}
    assert found["Côte D'Ivoire"] == (2, "Cote DIvoire", 3) and found["COTE D IVOIRE"] == (1, "Cote DIvoire", 3)
    assert found["--"] == (1, "--", 1) and found["Ltd"] == (1, "Ltd", 1) and len(found) == 9
