"""Properties of the plans: deduplication is stable, no Python UDF runs in batch
jobs, and no window spans the whole fact table without a partition key."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cargolens.functions import derive
from cargolens.operators import cleaning, profile
from cargolens.plans import build, kpis, profiling
from cargolens.plans.inputs import raw_lines
from cargolens.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from cargolens.session import compiled_methods
from cargolens.sources.tables import read_shipment_lines, table_path
from tests.helpers import raw_frame


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "odd")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedupe_is_idempotent_and_ignores_partitioning(spark, folder):
    raw = read_shipment_lines(spark, table_path(folder, "shipment_lines"))
    once = cleaning.dedupe_keep_first(raw)
    assert _sorted(cleaning.dedupe_keep_first(once)) == _sorted(once)
    shuffled = raw.repartition(7, "vendor").sortWithinPartitions("country")
    assert _sorted(cleaning.dedupe_keep_first(shuffled)) == _sorted(once)


def test_clean_table_ignores_partitioning(spark, folder):
    raw = read_shipment_lines(spark, table_path(folder, "shipment_lines"))
    a = cleaning.clean_shipments(raw.coalesce(1))
    b = cleaning.clean_shipments(raw.repartition(5))
    assert _sorted(a) == _sorted(b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_copies_each_line_twice(spark):
    plan = _plan(cleaning.checked_rows(raw_frame(spark, [{"id": 1}])))
    assert len(re.findall(r"\bProject \[", plan)) == 2


def test_only_parsing_leaves_the_shared_method(spark):
    with compiled_methods(spark):
        plan = _plan(cleaning.checked_rows(raw_frame(spark, [{"id": 1}]).where(F.col("id") > 0)))
    assert re.search(r"\*\(\d+\) Filter", plan) and not re.search(r"\*\(\d+\) Project", plan)


@pytest.mark.parametrize(
    "job",
    [
        kpis.otd_by_country,
        kpis.vendor_scorecard,
        kpis.worst_vendor_per_country,
        profiling.describe_numeric,
        profiling.correlation_matrix,
        profiling.lead_time_density,
        build.dedupe_removed_rows,
        build.cast_failures,
    ],
)
def test_batch_jobs_have_no_python_udf(spark, folder, job):
    plan = _plan(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_no_unpartitioned_window_over_lines(spark, folder):
    for job in (kpis.otd_by_country, build.dedupe_removed_rows, kpis.worst_vendor_per_country):
        plan = _plan(job(spark, folder))
        assert "SinglePartition" not in plan


def test_strict_build_stops_on_unparseable_values(spark, folder, scratch):
    raw = raw_lines(spark, os.path.join(os.path.dirname(folder), "sf0.001"))
    if cleaning.cast_failures(cleaning.dedupe_keep_first(raw)).count() == 0:
        pytest.skip("no unparseable values in the sample")
    with pytest.raises(build.CastFailureError):
        build.build_clean_table(raw, scratch, strict=True)
    assert build.build_clean_table(raw, scratch).clean.count() > 0


def test_single_kpis_do_not_read_descriptive_columns(spark, folder):
    plan = _plan(kpis.otd_by_country(spark, folder))
    scan = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "brand" not in scan and "dosage" not in scan and "country" in scan


def test_build_with_a_broken_key_writes_no_tables(spark, folder, scratch):
    raw = raw_lines(spark, folder).limit(20)
    # Made-up second order line under the id of the first one.
    broken = raw.unionByName(raw.limit(1).withColumn("project_code", F.lit("other")))
    with pytest.raises(build.KeyViolationError):
        build.build_clean_table(broken, scratch)
    assert os.listdir(scratch) == ["staged_kept"]


def test_large_quantities_and_ratios_are_reported(spark):
    # Made-up values near the limits of their types.
    values = spark.createDataFrame([(9999999999999, 1), (1, 1)], "line_item_quantity long, x int")
    row = profile.describe_numeric(values, ["line_item_quantity"]).first()
    assert (row["count"], row["mean"], row["max"]) == (2, 5000000000000.0, 9999999999999.0)
    ratio = spark.range(1).select(derive.freight_cost_per_kg(F.lit("999999999999").cast("decimal(18,6)"), F.lit("0.0002").cast("decimal(18,6)")))
    assert str(ratio.first()[0]) == "4999999999995000.00"


def test_lines_without_duplicates_are_not_moved(spark, scratch):
    # Made-up order lines; the first ten come twice, the second time with a higher id.
    rows = spark.range(2000).select("id", *[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS[1:]])
    copies = rows.where("id < 10").withColumn("id", F.col("id") + 5000)
    rows.unionByName(copies).coalesce(1).write.parquet(f"{scratch}/lines")
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/lines")
    kept = cleaning.keep_first_lines(stored)
    assert _sorted(kept) == _sorted(cleaning.dedupe_keep_first(stored)) == _sorted(rows)
    # Lines that stay in the partition they were read in keep the file's order.
    ids = [r["id"] for r in kept.select("id").collect()]
    assert sum(a < b for a, b in zip(ids, ids[1:])) > 1900


def test_build_parses_and_writes_the_lines_once(spark, folder, scratch):
    raw = raw_lines(spark, os.path.join(os.path.dirname(folder), "sf0.001"))
    result = build.build_clean_table(raw, scratch)
    assert result.clean.columns == CLEAN_COLUMNS
    assert os.listdir(f"{scratch}/clean_shipments") == ["commits"]
    assert [os.path.basename(result.clean_path)] == os.listdir(f"{scratch}/staged_kept/data")
    assert _sorted(result.cast_failures) == _sorted(cleaning.cast_failures(cleaning.dedupe_keep_first(raw)))
