"""Profiling results against pandas and NumPy computed on the same small data.

The data is random numbers made up for the test, with NULLs, repeats,
negatives and a constant column mixed in.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cargolens.operators import profile


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(50, 20, n).round(2)
    b = (a * 0.5 + rng.normal(0, 5, n)).round(2)
    c = rng.integers(-30, 200, n).astype(float)
    a[rng.choice(n, 40, replace=False)] = np.nan
    b[rng.choice(n, 25, replace=False)] = np.nan
    c[:5] = c[5]
    return pd.DataFrame({"id": np.arange(n), "a": a, "b": b, "c": c, "k": np.full(n, 3.0)})


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "id long, a double, b double, c double, k double")


def test_describe_matches_pandas(df, frame):
    cols = ["a", "b", "c"]
    got = {r["column_name"]: r for r in profile.describe_numeric(df, cols).collect()}
    expected = frame[cols].describe().round(2)
    for c in cols:
        row = got[c]
        assert row["count"] == int(expected.loc["count", c])
        for stat, key in [("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]:
            assert row[stat] == pytest.approx(expected.loc[key, c], abs=0.0100001), (c, stat)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)


def test_describe_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profile.describe_numeric(df, ["x"]).collect()[0]
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None and row["std"] is None


def test_approx_quartiles_within_rank_bound(df, frame):
    cols = ["a", "b", "c"]
    got = {r["column_name"]: r for r in profile.approx_describe_numeric(df, cols).collect()}
    for c in cols:
        values = np.sort(frame[c].dropna().to_numpy())
        n = len(values)
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got[c][key]
            ranks = np.nonzero(np.isclose(values, v))[0] + 1
            assert ranks.size > 0
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_iqr_outliers_match_pandas(df, frame):
    got = {r["column_name"]: r for r in profile.iqr_outliers(df, ["a", "c"]).collect()}
    for c in ["a", "c"]:
        s = frame[c].dropna()
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[c]["lower"] == pytest.approx(lo) and got[c]["upper"] == pytest.approx(hi)
        assert got[c]["outliers"] == int(((s < lo) | (s > hi)).sum())
        assert got[c]["non_null"] == len(s)
    rows = profile.iqr_outlier_rows(df, ["a", "c"]).collect()
    assert sum(1 for r in rows if r["column_name"] == "a") == got["a"]["outliers"]


def test_approx_outlier_counts_agree_with_their_fences(df, frame):
    for r in profile.approx_iqr_outliers(df, ["a", "b"]).collect():
        s = frame[r["column_name"]].dropna()
        assert r["outliers"] == int(((s < r["lower"]) | (s > r["upper"])).sum())


def test_correlation_matrix_matches_pandas(df, frame):
    cols = ["a", "b", "c", "k"]
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, cols).collect()}
    assert len(got) == 16
    expected = frame[cols].corr().round(2)
    for a in cols:
        for b in cols:
            e = expected.loc[a, b]
            if math.isnan(e):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(e, abs=1e-9)
            assert got[(a, b)] == got[(b, a)]


def test_pairwise_population(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 5.0), (9.0, 4.0)], "x double, y double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == 0.5


def test_top_correlations_order(df, frame):
    cols = ["a", "b", "c", "k"]
    got = [tuple(r) for r in profile.top_correlations(df, cols, k=5).collect()]
    m = frame[cols].corr().round(2)
    pairs = []
    for j, a in enumerate(cols):
        for i, b in enumerate(cols[:j]):
            if not math.isnan(m.loc[a, b]):
                pairs.append((-abs(m.loc[a, b]), i, j, a, b, m.loc[a, b]))
    expected = [(a, b, v) for _, _, _, a, b, v in sorted(pairs)[:5]]
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in expected]


def test_histogram_matches_numpy(df, frame):
    rows = sorted(profile.histogram(df, "c", bins=40).collect())
    counts, edges = np.histogram(frame["c"].dropna(), bins=40)
    assert [r["n"] for r in rows] == list(counts)
    assert [r["lo"] for r in rows] == pytest.approx(list(edges[:-1]))
    assert rows[-1]["hi"] == pytest.approx(edges[-1])


def test_histogram_of_constant_column_puts_everything_in_last_bin(df):
    rows = sorted(profile.histogram(df, "k", bins=40).collect())
    assert len(rows) == 40 and rows[-1]["n"] == 400 and sum(r["n"] for r in rows) == 400


def test_log_histogram_drops_non_positive(spark):
    values = [(-1.0,), (0.0,), (1.0,), (10.0,), (100.0,), (None,)]
    rows = sorted(profile.log_histogram(spark.createDataFrame(values, "x double"), "x", bins=2).collect())
    assert [r["n"] for r in rows] == [1, 2]
    assert rows[0]["lo"] == pytest.approx(1.0) and rows[1]["hi"] == pytest.approx(100.0)


def test_density_matches_formula(df, frame):
    rows = sorted(profile.density(df, "a").collect())
    v = frame["a"].dropna().to_numpy()
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(v.min(), v.max(), 200)
    dens = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["x"] for r in rows] == pytest.approx(list(grid))
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
    width = (v.max() - v.min()) / 40
    assert [r["scaled_count"] for r in rows] == pytest.approx(list(dens * n * width), rel=1e-9)


def test_density_of_constant_column_is_empty(df):
    assert profile.density(df, "k").count() == 0


def test_missing_summary_matches_pandas(df, frame):
    got = {r["column_name"]: (r["missing_count"], r["missing_pct"]) for r in profile.missing_summary(df).collect()}
    missing = frame.isnull().sum()
    pct = (missing / len(frame) * 100).round(2)
    expected = {c: (int(missing[c]), float(pct[c])) for c in frame.columns if missing[c] > 0}
    assert got == expected


def test_table_profile(df):
    rows = sorted(profile.table_profile(df).collect())
    assert [(r["position"], r["column_name"], r["data_type"]) for r in rows] == [
        (1, "id", "bigint"),
        (2, "a", "double"),
        (3, "b", "double"),
        (4, "c", "double"),
        (5, "k", "double"),
    ]
    assert {r["row_count"] for r in rows} == {400}


def test_ranked_quantiles_match_numpy_across_partitions(spark):
    rng = np.random.default_rng(11)
    # Made-up values: one column with heavy repeats, one with a single value, one with two values.
    a = rng.integers(0, 7, 1000).astype(float)
    rows = [(0, float(v)) for v in a] + [(1, 5.0)] + [(2, 1.0), (2, 4.0)]
    values = spark.createDataFrame(rows, "pos int, v double")
    got = {r["pos"]: r["q"] for r in profile.ranked_quantiles(values, [0.1, 0.25, 0.5, 0.75, 0.9], partitions=13).collect()}
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    assert got[0] == pytest.approx(list(np.quantile(a, probs)))
    assert got[1] == pytest.approx([5.0] * 5)
    assert got[2] == pytest.approx(list(np.quantile([1.0, 4.0], probs)))
