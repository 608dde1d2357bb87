"""Single-value cases of the text, date and number rules, and the CSV loader.

All values, including the malformed dates, numbers and CSV rows, are made up
for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cargolens.functions import derive, parse, text
from cargolens.functions.numeric import round_ratio
from cargolens.operators import cleaning
from cargolens.plans.build import load_raw_csv
from cargolens.plans.inputs import raw_lines
from cargolens.sources.csv_extract import MalformedCsvError, read_raw_csv, running_counts
from tests.helpers import raw_frame


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_to_null_trims_spaces_only(spark):
    assert _apply(spark, ["  ", "a\t", " b ", None], text.blank_to_null) == [None, "a\t", "b", None]


def test_upper_code(spark):
    assert _apply(spark, [" exw ", "  "], text.upper_code) == ["EXW", None]


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    got = _apply(
        spark,
        [" cote d'ivoire ", "guinea-bissau", "ACME (PVT) S.A.", "  ", None, "økoline co., ltd", "çamlik a.ş.", "x2y 3rd"],
        text.title_case,
    )
    assert got == ["Cote D'Ivoire", "Guinea-Bissau", "Acme (Pvt) S.A.", "", None, "Økoline Co., Ltd", "Çamlik A.Ş.", "X2y 3rd"]


def test_dates_in_all_layouts(spark):
    got = _apply(spark, ["2006-06-02", "6/2/2006", "2-Jun-06", "2-Jun-2006", "6/2/06", " 6/2/99 ", "1/1/69"], parse.parse_date)
    assert got == [dt.date(2006, 6, 2)] * 5 + [dt.date(1999, 6, 2), dt.date(2069, 1, 1)]


def test_impossible_and_placeholder_dates_fail(spark):
    values = ["2021-02-30", "not a date", "13/25/2020", "", "  ", None, "pending"]
    assert _apply(spark, values, parse.parse_date) == [None] * 7
    assert _apply(spark, values, parse.date_fails) == [True, True, True, False, False, False, True]


def test_pack_size(spark):
    assert _apply(spark, [" 30 ", "30.0", "+5", ""], parse.parse_int) == [30, None, 5, None]
    assert _apply(spark, [" 30 ", "30.0", "+5", ""], parse.int_fails) == [False, True, False, False]


def test_quantity_is_positive_digits_only(spark):
    got = _apply(spark, [" 7 ", "007", "0", "+5", "1,000", "-1", "12.0", "", None], parse.positive_integer)
    assert got == [7, 7, None, None, None, None, None, None, None]


def test_money(spark):
    values = ["1e3", "-4.5", "abc", "1,250.00", " 12.500 ", "5.", ".5", "", "n/a"]
    assert _apply(spark, values, parse.parse_decimal) == [D("1000"), D("-4.5"), None, None, D("12.5"), D("5"), D("0.5"), None, None]
    assert _apply(spark, values, parse.decimal_fails) == [False, False, True, True, False, False, False, False, True]
    assert _apply(spark, ["0", "0.00", "-2"], parse.nonzero_decimal) == [None, None, D("-2")]


def test_weight_and_freight_guard_is_untrimmed(spark):
    values = ["-3", "1e3", "1.2.3", ".", " 12", "0", ".5", "5.", "Weight Recorded Separately", "12\n"]
    assert _apply(spark, values, parse.parse_measure) == [None, None, None, None, None, D("0"), D("0.5"), D("5"), None, None]
    assert _apply(spark, values, parse.measure_fails) == [False, False, True, True, False, False, False, False, False, False]


def test_dedupe_compares_raw_text_and_keeps_lowest_id(spark):
    rows = [
        {"id": 5, "line_item_value": "200"},
        {"id": 6, "line_item_value": "200.0"},
        {"id": 9},
        {"id": 8},
        {"id": None},
        {"id": 3, "po_so_number": "SO-1"},
        {"id": 3, "po_so_number": "SO-1"},
    ]
    kept = cleaning.dedupe_keep_first(raw_frame(spark, rows))
    assert sorted(r["id"] for r in kept.collect()) == [3, 5, 6, 8]
    removed = sorted(cleaning.dedupe_removed_rows(raw_frame(spark, rows)).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in removed] == [(3, 3), (9, 8), (None, 8)]


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id long")
    assert sorted((r["id"] is None, r["id"] or 0, r["n"]) for r in cleaning.key_violations(df).collect()) == [
        (False, 1, 2),
        (True, 0, 1),
    ]


def test_csv_empty_fields_quotes_and_bad_rows(spark, scratch):
    header = ",".join(["id", "project_code", "pq_number"] + [f"c{i}" for i in range(30)])
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write('1,,""' + ',"x ""q"" y"' + "," * 29 + "\n")
    df = read_raw_csv(spark, good)
    row = df.collect()[0]
    assert (row["id"], row["project_code"], row["pq_number"], row["po_so_number"]) == (1, None, "", 'x "q" y')

    tables = os.path.join(scratch, "tables")
    for _ in range(2):
        assert load_raw_csv(spark, good, tables).collect() == [row]
        assert raw_lines(spark, tables).collect() == [row]

    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "a.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write("1,a,b\n")
    with pytest.raises(Exception):
        load_raw_csv(spark, bad, tables)
    assert raw_lines(spark, tables).collect() == [row]

    not_int = os.path.join(scratch, "notint")
    os.makedirs(not_int)
    with open(os.path.join(not_int, "a.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write("x1" + "," * 32 + "\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, not_int).collect()


def test_csv_values_may_hold_line_breaks_wherever_a_file_is_split(spark, scratch):
    notes = ["plain", 'says "yes"', "two\nlines", "\n\n", "a,\r\nb\\", " spaced ", "", None, "\n\"\n\"", "x" * 300]
    rows = [{"id": k if k % 9 else None, "item_description": notes[k % len(notes)], "vendor": notes[k * 7 % len(notes)]} for k in range(400)]
    lines = raw_frame(spark, rows)
    folder = os.path.join(scratch, "csv")
    quoting = {"quote": '"', "escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.coalesce(2).write.options(header=True, **quoting).csv(folder)
    usual = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in usual:
            spark.conf.set(name, "2000")
        got = read_raw_csv(spark, folder).checkpoint()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert got.exceptAll(lines).count() == lines.exceptAll(got).count() == 0


def test_csv_quotes_that_never_end_are_refused(spark, scratch):
    with open(os.path.join(scratch, "open.csv"), "w", encoding="utf-8") as f:
        f.write("id" + ",c" * 32 + "\n1,\"never closed" + "," * 31 + "\n2" + "," * 32 + "\n")
    with pytest.raises(MalformedCsvError):
        read_raw_csv(spark, os.path.join(scratch, "open.csv"))


def test_removed_copies_are_emitted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_EMIT_CHUNK", 2)
    rows = [{"id": 4, "project_code": "P"}] * 7 + [{"id": 9, "project_code": "P"}] * 3 + [{"id": None}] * 2
    got = sorted((r[0] or 0, r[1] or 0) for r in cleaning.dedupe_removed_rows(raw_frame(spark, rows)).collect())
    assert got == [(0, 0)] + [(4, 4)] * 6 + [(9, 4)] * 3


def test_csv_lines_are_counted_where_they_are_read(spark):
    # Lines made up for the test: the second part of the file begins inside quotes.
    rows = [("a", 0, 1, "x", 0), ("a", 0, 2, 'y"', 1), ("a", 0, 3, "z", 0), ("a", 9, 4, 'w"', 1), ("a", 9, 5, "v", 0)]
    lines = spark.createDataFrame(rows, "file string, start long, line long, value string, quotes long").coalesce(1)
    counted = running_counts(lines)
    assert "Exchange" not in counted._jdf.queryExecution().toString()
    got = [(r.line, r.odd, r.begun0, r.begun1) for r in counted.collect()]
    assert got == [(1, 0, 1, 0), (2, 0, 2, 0), (3, 1, 2, 1), (4, 0, 1, 0), (5, 1, 1, 1)]


def test_dates_are_cast_and_not_read_by_a_pattern(spark):
    # Values made up for the test.
    texts = ["6/2/99", "2-jun-2019", "31-Xyz-2019", "12019-06-02", "2019-02-30", "2019-06"]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(parse.parse_date("t").alias("d"))
    assert [r.d and r.d.isoformat() for r in dates.collect()] == ["1999-06-02", "2019-06-02", None, None, None, None]
    assert "gettimestamp" not in dates._jdf.queryExecution().toString()


def test_ratios_in_whole_numbers_equal_exact_ones(spark):
    values = ["0", "0.000001", "0.005", "1", "3", "76.73", "1660.44", "399999999.999999", "400000000", "1999999999.999999", "2000000000", "999999999999.999999", "-2.5"]
    one = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(18,6)").alias("v"))
    pairs = one.select(F.col("v").alias("f")).crossJoin(one).where("v != 0")
    rows = pairs.select(
        "f", "v", derive.freight_pct_of_value("f", "v").alias("pct"), round_ratio(F.col("f") * 100, F.col("v"), 2).alias("exact_pct"),
        derive.freight_cost_per_kg("f", "v").alias("kg"), round_ratio(F.col("f"), F.col("v"), 2).alias("exact_kg"),
    ).collect()
    assert len(rows) == 156
    assert [r for r in rows if (r.pct, r.kg) != (r.exact_pct, r.exact_kg)] == []
