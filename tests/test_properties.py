"""Laws and brute-force checks on the sample tables for jobs whose output has no exact SQL form."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.operators import cleaning, profile
from cargolens.plans import assistant, build, kpis, profiling, reporting
from cargolens.plans.inputs import clean_lines, raw_lines
from cargolens.schema import CLEAN_SCHEMA


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def clean_pdf(spark, folder):
    return clean_lines(spark, folder).toPandas()


def test_load_check_rows_come_from_the_extract(spark, folder):
    rows = build.raw_load_check(spark, folder).collect()
    raw = raw_lines(spark, folder)
    n = raw.count()
    assert len(rows) == min(5, n)
    assert {r["row_count"] for r in rows} == {n}
    raw_rows = {tuple(r) for r in raw.collect()}
    for r in rows:
        assert tuple(r)[:-1] in raw_rows


def test_dedupe_counts_add_up(spark, folder):
    raw = raw_lines(spark, folder)
    removed = build.dedupe_removed_rows(spark, folder).count()
    assert removed + cleaning.dedupe_keep_first(raw).count() == raw.count()


def test_country_counts_sum_to_clean_rows(spark, folder):
    total = kpis.otd_by_country(spark, folder).agg(F.sum("total_shipments")).first()[0]
    assert total == clean_lines(spark, folder).count()


def test_screening_counts_sum_to_requests(spark, folder):
    total = assistant.screening_reason_counts(spark, folder).agg(F.sum("requests")).first()[0]
    assert total == assistant.strip_sql_fences(spark, folder).count()


def test_approx_quartiles_are_values_within_rank_bound(spark, folder, clean_pdf):
    for r in profiling.approx_describe_numeric(spark, folder).collect():
        values = np.sort(clean_pdf[r["column_name"]].dropna().astype(float).to_numpy())
        n = len(values)
        assert r["count"] == n
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = np.nonzero(np.isclose(values, r[key], rtol=1e-12, atol=0))[0] + 1
            assert ranks.size > 0, (r["column_name"], key)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_outlier_counts_match_their_fences(spark, folder, clean_pdf):
    for r in profiling.approx_iqr_outliers(spark, folder).collect():
        s = clean_pdf[r["column_name"]].dropna().astype(float)
        assert r["non_null"] == len(s)
        assert r["outliers"] == int(((s < r["lower"]) | (s > r["upper"])).sum())


def _density(values: np.ndarray):
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-(((grid[:, None] - values[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    width = (values.max() - values.min()) / 40
    return grid, dens, dens * n * width


def test_lead_time_density_matches_brute_force(spark, folder, clean_pdf):
    rows = sorted(profiling.lead_time_density(spark, folder).collect())
    grid, dens, scaled = _density(clean_pdf["actual_lead_time_days"].dropna().astype(float).to_numpy())
    assert [r["point"] for r in rows] == list(range(1, 201))
    assert [r["x"] for r in rows] == pytest.approx(list(grid))
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
    assert [r["scaled_count"] for r in rows] == pytest.approx(list(scaled), rel=1e-9)


def test_unit_price_density_matches_brute_force(spark, folder, clean_pdf):
    rows = sorted(profiling.unit_price_density(spark, folder).collect())
    prices = clean_pdf["unit_price"].dropna().astype(float)
    grid, dens, scaled = _density(np.log10(prices[prices > 0].to_numpy()))
    assert [r["x"] for r in rows] == pytest.approx(list(10**grid))
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
    assert [r["scaled_count"] for r in rows] == pytest.approx(list(scaled), rel=1e-9)


def test_histogram_counts_sum_to_values(spark, folder, clean_pdf):
    rows = profiling.lead_time_histogram(spark, folder).collect()
    assert len(rows) == 40
    assert sum(r["n"] for r in rows) == clean_pdf["actual_lead_time_days"].notna().sum()


def test_kpi_report_stores_every_output(spark, folder, scratch):
    listing = {r["report"]: r for r in reporting.kpi_report(spark, folder, target=scratch).collect()}
    assert set(listing) == {*reporting.KPI_REPORT, *reporting.RANKINGS}
    for name in ("kpi_summary", "vendor_quadrants", "mode_rankings"):
        stored, direct = spark.read.parquet(listing[name]["path"]), getattr(kpis, name)(spark, folder)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    stored = spark.read.parquet(listing["otd_by_country"]["path"])
    direct = kpis.otd_by_country(spark, folder)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_profile_report_stores_every_output(spark, folder, scratch):
    listing = {r["report"]: r for r in reporting.profile_report(spark, folder, target=scratch).collect()}
    assert set(listing) == set(reporting.PROFILE_REPORT)
    assert listing["correlation_matrix"]["rows"] == 64
    assert listing["table_profile"]["rows"] == 38


def test_profiles_that_follow_from_others_do_not_read_the_lines_again(spark, folder, scratch, monkeypatch):
    def again(*_):
        raise AssertionError("computed a second time")

    monkeypatch.setattr(profile, "correlation_matrix", again)
    monkeypatch.setattr(profile, "table_profile", again)
    listing = {r["report"]: r["path"] for r in reporting.profile_report(spark, folder, target=scratch).collect()}
    monkeypatch.undo()
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{scratch}/build/staged_kept/data/*")
    for name in ("missing_summary", "top_correlations"):
        stored, direct = spark.read.parquet(listing[name]), reporting.PROFILE_REPORT[name](clean)
        assert direct.count() and sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_published_views_answer_sql(spark, folder, scratch):
    counts = {r["view_name"]: r["rows"] for r in reporting.publish_kpi_views(spark, folder, target=scratch).collect()}
    assert set(counts) == {reporting.FACT_TABLE_VIEW, *reporting.KPI_VIEWS}
    other = spark.newSession()
    for name in counts:
        assert other.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] == counts[name]
    assert assistant.run_statement(other, "SELECT * FROM vw_otd_by_country").count() == counts["vw_otd_by_country"]


def test_the_catalog_describes_what_a_new_session_finds(spark, folder, scratch):
    rows = {}
    for run in ("first", "again"):
        rows[run] = {r["table_name"]: r for r in reporting.assistant_schema_catalog(spark, folder, target=f"{scratch}/{run}").collect()}
    assert rows["first"] == rows["again"] and set(rows["again"]) == {reporting.FACT_TABLE_VIEW, *reporting.KPI_VIEWS}
    assert rows["again"]["vw_otd_by_country"]["schema_text"] == (
        "Table: vw_otd_by_country\nColumns:\n  - country (string)\n  - total_shipments (bigint)\n  - on_time_shipments (bigint)\n"
        "  - on_time_delivery_rate_pct (decimal(5,2))"
    )
    # One table stands behind each view, however often they are published.
    assert len([t for t in spark.catalog.listTables() if t.name.startswith("vw_monthly_trend")]) == 2


def test_ad_hoc_results_equal_running_each_statement(spark, folder, scratch):
    out = assistant.ad_hoc_sql(spark, folder, target=scratch)
    rows = out.collect()
    ok = [r for r in rows if r["status"] == "ok"]
    assert ok
    statement = ok[0]["statement"]
    direct = spark.sql(statement).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("j")).collect()
    assert sorted(r["j"] for r in direct) == sorted(r["result_row"] for r in ok if r["statement"] == statement)


def test_ad_hoc_statements_read_stored_kpis(spark, folder, scratch):
    queried = assistant.queried_views(assistant.screened_requests(spark, folder))
    assistant.ad_hoc_sql(spark, folder, target=scratch)
    clean = spark.table(reporting.FACT_TABLE_VIEW)
    assert queried
    for name in queried:
        view, direct = spark.table(name), reporting.KPI_VIEWS[name](clean)
        assert "Aggregate" not in view._jdf.queryExecution().executedPlan().toString()
        assert view.dtypes == direct.dtypes
        assert sorted(map(tuple, view.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_describe_matches_duckdb_quantiles(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shipment_lines AS SELECT * FROM read_parquet('{folder}/shipment_lines.parquet')")
    got = {r["column_name"]: r for r in profile.describe_numeric(clean_lines(spark, folder)).collect()}
    expected = con.execute(cleaning.over_clean_shipments(profile.DESCRIBE_NUMERIC_SQL)).fetchall()
    for row in expected:
        assert got[row[0]]["q50"] == pytest.approx(row[6])
