"""Streaming jobs over device messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions import lenient_double, utc_day
from sensilab.plans.devices import (ANY, DEVICE_EVENT_SCHEMA, MOTION_COLUMNS, label_motion, parse_motion, subscribe,
                                    thermostat_alerts_of)
from sensilab.session import run_folder, table
from sensilab.streaming.merged import MergedTable
from sensilab.streaming.sinks import ddl, insert_new, stored_rows
from sensilab.streaming.sources import run_to_end, table_stream


def phone_motion_ingest(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream phone accel messages into the flat, labelled motion store.

    Each micro-batch is parsed once and fanned out to the store, a JSON debug tap and a
    quarantine for unparseable payloads. The store only receives event ids it does not hold yet
    (checked within the arrival days the batch touches), and the tap and quarantine are written
    under folders keyed by batch id, so a replayed batch after a failure duplicates nothing (an event
    sent again in a later batch shows up there again); the checkpoint holds the source offsets.
    """
    out = out or run_folder(spark, "phone_motion_ingest")
    recordings = table(spark, table_dir, "recordings")
    events = table_stream(spark, table_dir, "device_events", DEVICE_EVENT_SCHEMA, max_files_per_trigger)
    phone = subscribe(events, "phone", ANY, "accel")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_motion(batch).withColumn("day", utc_day("received")).persist()
        try:
            good = label_motion(parsed.where(F.col("_valid")), recordings).select(*MOTION_COLUMNS, "day")
            # The tap depends on the batch alone, so a batch that is repeated after a stop writes it whole again.
            good.drop("day").dropDuplicates(["event_id"]).write.mode("overwrite").json(f"{out}/debug/batch={batch_id}")
            insert_new(good, f"{out}/store", "event_id", "day")
            bad = parsed.where(~F.col("_valid")).select(
                "event_id", "device_id", "ts", "received", "payload", F.lit("payload is not an object with an object d").alias("reason"))
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    query = (phone.writeStream.foreachBatch(fan_out).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    like = label_motion(parse_motion(spark.createDataFrame([], DEVICE_EVENT_SCHEMA)), recordings).select(*MOTION_COLUMNS)
    return stored_rows(spark, f"{out}/store", ddl(like))


def thermostat_alerts(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream thermostat status messages into safe or critical alert texts; each event id is
    appended once, whatever the batch boundaries or restarts."""
    out = out or run_folder(spark, "thermostat_alerts")
    events = table_stream(spark, table_dir, "device_events", DEVICE_EVENT_SCHEMA, max_files_per_trigger)
    status = subscribe(events, "thermostat", ANY, "status")

    def append(batch: DataFrame, batch_id: int) -> None:
        insert_new(thermostat_alerts_of(batch.withColumn("day", utc_day("received")), keep=["day"]),
                   f"{out}/alerts", "event_id", "day")

    query = (status.writeStream.foreachBatch(append).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return stored_rows(spark, f"{out}/alerts", ddl(thermostat_alerts_of(spark.createDataFrame([], DEVICE_EVENT_SCHEMA))))


def device_event_archive(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every distinct message once into a folder partitioned by the UTC day of arrival."""
    out = out or run_folder(spark, "device_event_archive")
    events = table_stream(spark, table_dir, "device_events", DEVICE_EVENT_SCHEMA, max_files_per_trigger)
    def append(batch: DataFrame, batch_id: int) -> None:
        insert_new(batch.withColumn("day", utc_day("received")), f"{out}/archive", "event_id", "day")

    query = (events.writeStream.foreachBatch(append).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    back = stored_rows(spark, f"{out}/archive", f"{DEVICE_EVENT_SCHEMA}, day date")
    return back.select("event_id", "device_type", "device_id", "event_type", "format", "ts", "received",
                       "recording_id", "payload", "day")


STATUS_PAYLOAD = "d struct<temp: string, humidity: string, location: struct<longitude: string, latitude: string>>"
STATUS_SCHEMA = ("device_id string, updated timestamp, temp struct<ts: timestamp, event_id: bigint, temp: double>, "
                 "humidity struct<ts: timestamp, event_id: bigint, humidity: double>, "
                 "place struct<ts: timestamp, event_id: bigint, longitude: double, latitude: double>")


def thermostat_states(events: DataFrame) -> DataFrame:
    """What each status message says of its thermostat: every value with its time and message, null if it isn't there."""
    status = subscribe(events, "thermostat", ANY, "status").where(F.col("ts").isNotNull())
    said = status.select("device_id", "ts", "event_id", F.from_json("payload", STATUS_PAYLOAD)["d"].alias("d")).where("d IS NOT NULL")
    values = {name: lenient_double(F.col(f"d.{path}")).alias(name) for name, path in (
        ("temp", "temp"), ("humidity", "humidity"), ("longitude", "location.longitude"), ("latitude", "location.latitude"))}

    def known(*names: str):
        whole = F.struct("ts", "event_id", *names)
        return F.when(F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names)), whole)

    return said.select("device_id", "ts", "event_id", *values.values()).select(
        "device_id", F.col("ts").alias("updated"), known("temp").alias("temp"), known("humidity").alias("humidity"),
        known("longitude", "latitude").alias("place"))


def latest_states(states: DataFrame) -> DataFrame:
    """One row for each thermostat with the latest of each value. Structs compare by time, then message."""
    return states.groupBy("device_id").agg(*[F.max(name).alias(name) for name in ("updated", "temp", "humidity", "place")])


def thermostat_status_board(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream thermostat messages into a table of the last known state of every thermostat.

    Each value is the latest that the thermostat has sent, so a message without a field leaves the value as it was, and
    late or repeated messages never replace newer values."""
    out = out or run_folder(spark, "thermostat_status_board")
    events = table_stream(spark, table_dir, "device_events", DEVICE_EVENT_SCHEMA, max_files_per_trigger)
    board = MergedTable(out, STATUS_SCHEMA, "device_id", latest_states)
    query = (thermostat_states(events).writeStream.foreachBatch(board.write).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return board.read(spark).select("device_id", "updated", "temp.temp", "humidity.humidity", "place.longitude", "place.latitude")


# Reference SQL (DuckDB dialect) over a view named device_events.
THERMOSTAT_STATUS_BOARD_SQL = """
WITH e AS (SELECT event_id, device_id, ts, try(json_extract(payload, '$.d')) AS d FROM device_events
           WHERE device_type = 'thermostat' AND event_type = 'status' AND ts IS NOT NULL),
v AS (SELECT device_id, ts, event_id, try_cast(trim(d ->> 'temp') AS DOUBLE) AS temp, try_cast(trim(d ->> 'humidity') AS DOUBLE) AS humidity,
             try_cast(d ->> '$.location.longitude' AS DOUBLE) AS longitude, try_cast(d ->> '$.location.latitude' AS DOUBLE) AS latitude
      FROM e WHERE json_type(d) = 'OBJECT'),
m AS (SELECT device_id, max(ts) AS updated,
             max({'ts': ts, 'id': event_id, 'v': temp}) FILTER (WHERE temp IS NOT NULL AND NOT isnan(temp)) AS t,
             max({'ts': ts, 'id': event_id, 'v': humidity}) FILTER (WHERE humidity IS NOT NULL AND NOT isnan(humidity)) AS h,
             max({'ts': ts, 'id': event_id, 'x': longitude, 'y': latitude}) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS p
      FROM v GROUP BY device_id)
SELECT device_id, updated, t.v AS temp, h.v AS humidity, p.x AS longitude, p.y AS latitude FROM m
"""
