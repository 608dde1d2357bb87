"""Feed merge, stale records and the feed streams against brute-force versions.

Feed records here are made up for the test: a few lines with several
versions, copies, late arrivals and a record without an id.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cargolens.schema import FEED_SCHEMA, RAW_COLUMNS
from cargolens.sources.tables import read_snapshot, replace_table
from cargolens.streaming import feed_stream
from tests.helpers import raw_frame

T0 = dt.datetime(2024, 2, 1, 8, 0, 0)


def _record(feed_id, line_id, extracted_h, received_h, **raw):
    values = {"id": line_id, **raw}
    return (feed_id, T0 + dt.timedelta(hours=extracted_h), T0 + dt.timedelta(hours=received_h)) + tuple(
        values.get(c) for c in RAW_COLUMNS
    )


def _records():
    base = {"project_code": "P", "pq_number": "Q", "item_description": "kit", "scheduled_delivery_date": "2024-01-10"}
    return [
        # Line 1: two versions, the newer one arrives first and the older one late.
        _record(10, 1, 5, 6, country="kenya", delivered_to_client_date="2024-01-09", line_item_value="10", **base),
        _record(11, 1, 1, 30, country="ghana", delivered_to_client_date="", line_item_value="10", **base),
        # Line 2: one version delivered twice.
        _record(12, 2, 2, 3, country="kenya", delivered_to_client_date="", line_item_value="20", **base),
        _record(12, 2, 2, 3, country="kenya", delivered_to_client_date="", line_item_value="20", **base),
        # Line 3: new to the raw table, two versions in order; the later one is delivered late.
        _record(13, 3, 3, 4, country="zambia", delivered_to_client_date="", line_item_value="30", **base),
        _record(14, 3, 7, 8, country="zambia", delivered_to_client_date="2024-01-20", line_item_value="30", **base),
        # No id: ignored.
        _record(15, None, 1, 2, country="chad", **base),
        # Line 4: ties on extraction and arrival, broken by feed_id.
        _record(16, 4, 9, 10, country="mali", delivered_to_client_date="", line_item_value="40", **base),
        _record(17, 4, 9, 10, country="niger", delivered_to_client_date="2024-01-01", line_item_value="40", **base),
    ]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(_records(), FEED_SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        {"id": 1, "country": "old", "line_item_value": "1"},
        {"id": 1, "country": "old copy", "line_item_value": "1"},
        {"id": 2, "country": "old", "line_item_value": "2"},
        {"id": 5, "country": "untouched", "line_item_value": "5"},
        {"id": None, "country": "no id", "line_item_value": "6"},
        {"id": None, "country": "no id", "line_item_value": "6"},
    ]
    return raw_frame(spark, rows)


def _brute_latest(rows):
    latest = {}
    for r in rows:
        feed_id, extracted, received, line_id = r[0], r[1], r[2], r[3]
        if line_id is None:
            continue
        if line_id not in latest or (extracted, received, feed_id) > latest[line_id][0]:
            latest[line_id] = ((extracted, received, feed_id), r[3:])
    return {k: v[1] for k, v in latest.items()}


def _write_feed(spark, rows, folder, name):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_alerts_are_raised_and_withdrawn_as_versions_arrive(spark, scratch):
    base = {"country": "kenya", "scheduled_delivery_date": "2024-01-10"}
    overdue, delivered = {**base, "delivered_to_client_date": ""}, {**base, "delivered_to_client_date": "2024-01-30"}
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("feed", "alerts", "checkpoint"))
    os.makedirs(source)
    steps = [
        ([_record(1, 1, 1, 2, **overdue), _record(2, 2, 1, 2, **overdue), _record(3, None, 1, 2, **overdue)], {1: "raised", 2: "raised"}, {1, 2}),
        ([_record(4, 1, 5, 6, **delivered), _record(5, 3, 5, 6, **overdue)], {1: "withdrawn", 3: "raised"}, {2, 3}),
        # An older version of line 1 comes late, and line 2 again as it was.
        ([_record(6, 1, 3, 9, **overdue), _record(2, 2, 1, 2, **overdue)], {}, {2, 3}),
    ]
    for step, (rows, changes, open_) in enumerate(steps):
        _write_feed(spark, rows, source, f"part{step}")
        stream = feed_stream.read_feed_stream(spark, os.path.join(source, "*"))
        feed_stream.start_alerts(stream, target, checkpoint, available_now=True).awaitTermination()
        assert dict(map(tuple, feed_stream.changed_alerts(spark, target).collect())) == changes
        assert {r["id"] for r in feed_stream.open_alerts(spark, target).collect()} == open_


def test_a_repeated_batch_starts_from_the_table_before_it(spark, scratch):
    table = os.path.join(scratch, "t")
    for batch, value in ((0, 10), (1, 11), (1, 12)):
        feed_stream._store(spark.range(value, value + 1), table, batch)
    assert feed_stream._stored_before(spark, table, 0) is None
    assert feed_stream._stored_before(spark, table, 1).first()[0] == 10
    assert feed_stream._stored_before(spark, table, 2).first()[0] == read_snapshot(spark, table).first()[0] == 12


def test_older_files_that_arrive_late_are_kept(spark, scratch, small_tables):
    records = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(small_tables, "shipment_feed.parquet"))
    middle = records.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    source, sink, checkpoint = (os.path.join(scratch, name) for name in ("feed.parquet", "sink", "checkpoint"))
    for half in (F.col("received_at") > middle, F.col("received_at") <= middle):
        records.where(half).write.mode("append").parquet(source)
        stream = feed_stream.read_feed_stream(spark, source)
        feed_stream.start_clean_feed(stream, sink, checkpoint, available_now=True).awaitTermination()
    assert spark.read.parquet(sink).count() == records.select("feed_id").distinct().count()


def test_batch_cleaning_of_feed_drops_copies(spark, records):
    cleaned = feed_stream.cleaned_feed(records)
    assert cleaned.count() == 8
    assert cleaned.columns[:3] == ["feed_id", "extracted_at", "received_at"]
    assert cleaned.where(F.col("feed_id") == 12).select("country").collect()[0][0] == "Kenya"


def test_raw_snapshot_survives_failed_write(spark, raw, scratch):
    table = os.path.join(scratch, "t")
    replace_table(raw, table)
    broken = raw.withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(broken, table)
    assert read_snapshot(spark, table).count() == raw.count()
