"""Structured Streaming jobs over the feed of line versions.

* ``start_clean_feed`` cleans each record as it arrives and appends it to a
  cleaned feed table, once for each feed_id however late a copy comes. The
  feed_ids seen are kept in a state store on disk.
* ``start_on_time_delivery`` keeps the latest version of every line and the
  on-time delivery by country as of each micro-batch.
* ``start_alerts`` keeps the open alerts for overdue lines, and marks those
  that the last micro-batch raised or withdrew.

A late record with an older version changes nothing, whatever the order of
arrival. The cleaned feed is an append-only file sink; the other results are
snapshots, one for each micro-batch. With a checkpoint both give exactly-once
output: a restarted query resumes from it, and a micro-batch that has to be
repeated starts again from the snapshot before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cargolens.operators.cleaning import clean_rows, duckdb_clean_sql, with_first
from cargolens.operators.feed import version_key
from cargolens.operators.kpi import OTD_BY_COUNTRY_SQL, otd_by_country
from cargolens.schema import FEED_SCHEMA
from cargolens.sources.tables import commit_snapshot, latest_snapshot, read_snapshot, stage_snapshot

FEED_TIMING = ["feed_id", "extracted_at", "received_at"]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table at ``path``, one file or a folder of part files, as a stream of records."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file, which a stream refuses otherwise.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def cleaned_feed(records: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a record, then apply the per-row cleaning rules.

    Works on a stream or a batch DataFrame; the output has the feed timing
    columns followed by the 38 clean columns.
    """
    return clean_rows(records.dropDuplicates(["feed_id"]), keep=FEED_TIMING)


def _start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _STATE_ON_DISK)  # the query keeps the setting it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def start_clean_feed(
    records: DataFrame, sink: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Continuously clean feed records and append them to the cleaned feed table at ``sink``."""
    writer = cleaned_feed(records).writeStream.format("parquet").option("path", sink)
    return _start(writer, records.sparkSession, checkpoint, available_now, processing_time)


_LINE_FIELDS = ["country", "is_on_time"]
_ALERT_FIELDS = ["country", "vendor", "shipment_mode", "scheduled_delivery_date", "delivered_to_client_date"]


def line_versions(records: DataFrame, fields: list[str]) -> DataFrame:
    """Row-cleaned line versions with an id, reduced to their timing and ``fields``."""
    return clean_rows(records.where(F.col("id").isNotNull()), keep=FEED_TIMING).select("id", *FEED_TIMING, *fields)


def latest_of(versions: DataFrame) -> DataFrame:
    """The latest version of each line: the last extracted, then received, then the highest feed_id."""
    fields = F.struct(*[c for c in versions.columns if c != "id"])
    return versions.groupBy("id").agg(F.max_by(fields, version_key()).alias("version")).select("id", "version.*")


def _store(df: DataFrame, table: str, batch: int) -> DataFrame:
    """Store ``df`` as the state of ``table`` after micro-batch ``batch``."""
    version, data = stage_snapshot(df, table)
    commit_snapshot(df.sparkSession, table, f"{batch:020d}-{version}", data)
    return df.sparkSession.read.schema(df.schema).parquet(data)


def _stored_before(spark: SparkSession, table: str, batch: int) -> DataFrame | None:
    path = latest_snapshot(spark, table, before=f"{batch:020d}")
    return spark.read.parquet(path) if path else None


def start_on_time_delivery(
    records: DataFrame, target: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Continuously keep on-time delivery by country, read with ``on_time_delivery``.

    A micro-batch costs one pass over the current lines, of which six
    narrow columns are stored, however many versions they have had.
    """

    def refresh(versions: DataFrame, batch: int) -> None:
        known = _stored_before(versions.sparkSession, f"{target}/lines", batch)
        lines = _store(latest_of(versions.unionByName(known) if known else versions), f"{target}/lines", batch)
        _store(otd_by_country(lines), f"{target}/otd_by_country", batch)

    writer = line_versions(records, _LINE_FIELDS).writeStream.foreachBatch(refresh)
    return _start(writer, records.sparkSession, checkpoint, available_now, processing_time)


def on_time_delivery(spark: SparkSession, target: str) -> DataFrame:
    """On-time delivery by country as of the last micro-batch, each line counted in its latest version."""
    return read_snapshot(spark, f"{target}/otd_by_country")


def alert_changes(known: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Alerts after the lines in ``latest`` changed, with ``change``: raised, withdrawn, or open as before.

    A line is overdue if its latest version had passed its scheduled day
    undelivered when it was received.
    """
    rows = latest.withColumn("was_open", F.lit(False))
    if known:
        rows = rows.unionByName(known.where("change <> 'withdrawn'").drop("change").withColumn("was_open", F.lit(True)))
    fields = F.struct(*[c for c in latest.columns if c != "id"])
    lines = rows.groupBy("id").agg(F.max_by(fields, version_key()).alias("version"), F.max("was_open").alias("was_open"))
    lines = lines.select("id", "version.*", "was_open")
    undelivered = F.col("delivered_to_client_date").isNull()
    overdue = F.coalesce(undelivered & (F.col("scheduled_delivery_date") < F.to_date("received_at")), F.lit(False))
    change = F.when(overdue, F.when(F.col("was_open"), "open").otherwise("raised")).when(F.col("was_open"), "withdrawn")
    return lines.withColumn("change", change).where(F.col("change").isNotNull()).drop("was_open")


def start_alerts(
    records: DataFrame, target: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Continuously raise and withdraw alerts for overdue lines, read with ``open_alerts`` and ``changed_alerts``.

    The latest version of each line is kept in a state store on disk, so a
    micro-batch handles the lines it touches and the open alerts only.
    """

    def refresh(latest: DataFrame, batch: int) -> None:
        _store(alert_changes(_stored_before(latest.sparkSession, target, batch), latest), target, batch)

    writer = latest_of(line_versions(records, _ALERT_FIELDS)).writeStream.outputMode("update").foreachBatch(refresh)
    return _start(writer, records.sparkSession, checkpoint, available_now, processing_time)


def open_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that are open after the last micro-batch."""
    return read_snapshot(spark, target).where("change <> 'withdrawn'").select(
        "id",
        "country",
        "vendor",
        "shipment_mode",
        "scheduled_delivery_date",
        F.datediff(F.to_date("received_at"), "scheduled_delivery_date").alias("days_overdue"),
        F.col("received_at").alias("alerted_at"),
    )


def changed_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Columns id and change (raised or withdrawn) of the alerts that the last micro-batch changed."""
    return read_snapshot(spark, target).where("change <> 'open'").select("id", "change")


# Reference SQL for DuckDB over ``shipment_feed``, stating the final result
# each stream reaches once every record has arrived.

_LATEST_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, received_at DESC, feed_id DESC) AS rn
  FROM shipment_feed WHERE id IS NOT NULL)
WHERE rn = 1"""

STREAM_CLEAN_FEED_SQL = duckdb_clean_sql(
    source="(SELECT DISTINCT ON (feed_id) * FROM shipment_feed)", dedupe=False, keep=tuple(FEED_TIMING)
)

STREAM_OTD_BY_COUNTRY_SQL = with_first(
    "clean", duckdb_clean_sql(source=f"({_LATEST_RECORDS_SQL})", dedupe=False), OTD_BY_COUNTRY_SQL
)

STREAM_AT_RISK_ALERTS_SQL = f"""
WITH latest AS ({duckdb_clean_sql(source=f"({_LATEST_RECORDS_SQL})", dedupe=False, keep=tuple(FEED_TIMING))})
SELECT id, country, vendor, shipment_mode, scheduled_delivery_date,
       CAST(datediff('day', scheduled_delivery_date, CAST(received_at AS DATE)) AS INTEGER) AS days_overdue,
       received_at AS alerted_at
FROM latest
WHERE delivered_to_client_date IS NULL AND scheduled_delivery_date < CAST(received_at AS DATE)"""
