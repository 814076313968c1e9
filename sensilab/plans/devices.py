"""Device messages from the IoT platform: address-based subscription, parsing of phone motion
and thermostat payloads, and previews. These transformations serve batch and stream inputs
alike; the streaming jobs in :mod:`sensilab.streaming` apply them per micro-batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensilab.functions import lenient_double, number_text, utc_day
from sensilab.operators.ordering import count_before, first_rows, row_index
from sensilab.session import materialize, table

DEVICE_EVENT_SCHEMA = ("event_id bigint, device_type string, device_id string, event_type string, format string, "
                       "ts timestamp, received timestamp, recording_id bigint, payload string")
ANY = "+"

# Phone motion payload fields and the motion-store columns they become.
MOTION_FIELDS = [("ax", "X"), ("ay", "Y"), ("az", "Z"), ("oa", "alpha"), ("ob", "beta"), ("og", "gamma")]
MOTION_AXES = [c for _, c in MOTION_FIELDS]
# Fields are read as text so that numbers sent as strings are converted like real numbers.
MOTION_PAYLOAD = StructType([StructField("d", StructType(
    [StructField(f, StringType()) for f, _ in MOTION_FIELDS] + [StructField("id", StringType())]))])
THERMOSTAT_PAYLOAD = StructType([StructField("d", StructType([StructField("temp", StringType())]))])
TEMPERATURE_LIMIT = 40.0


def subscribe(events: DataFrame, device_type: str = ANY, device_id: str = ANY, event_type: str = ANY) -> DataFrame:
    """Messages whose address matches; each part is an exact value or '+' for any value."""
    out = events
    for col, want in (("device_type", device_type), ("device_id", device_id), ("event_type", event_type)):
        if want != ANY:
            out = out.where(F.col(col) == F.lit(want))
    return out


def parse_motion(events: DataFrame) -> DataFrame:
    """Flatten phone motion payloads: X, Y, Z, alpha, beta, gamma as doubles (numbers sent as
    text converted; missing, null or non-numeric fields null) and SENSORID. ``_valid`` is false
    when the payload is not a JSON object whose ``d`` is an object."""
    j = F.from_json("payload", MOTION_PAYLOAD).alias("_j")
    parsed = events.withColumn("_j", j)
    d = F.col("_j.d")
    return parsed.select("*", *[lenient_double(d[f]).alias(c) for f, c in MOTION_FIELDS],
                         d["id"].alias("SENSORID"), d.isNotNull().alias("_valid")).drop("_j")


def label_motion(parsed: DataFrame, recordings: DataFrame) -> DataFrame:
    """Attach the recording's class; rows without a known recording get a null CLASS."""
    labels = recordings.select("recording_id", F.col("class").cast("int").alias("CLASS"))
    return parsed.join(labels, "recording_id", "left")


MOTION_COLUMNS = ["event_id", "device_id", "ts", *MOTION_AXES, "SENSORID", "CLASS"]


def motion_rows(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """The motion store as one batch: one row per distinct phone accel event with a valid
    payload, flattened and labelled."""
    phone = subscribe(events, "phone", ANY, "accel").dropDuplicates(["event_id"])
    parsed = parse_motion(phone).where(F.col("_valid"))
    return label_motion(parsed, recordings).select(*MOTION_COLUMNS)


def motion_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return motion_rows(table(spark, table_dir, "device_events"), table(spark, table_dir, "recordings"))


def thermostat_alerts_of(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Safe or critical alert texts for thermostat status messages with a numeric temperature
    (<= limit is safe). Messages without one emit nothing."""
    temp = lenient_double(F.from_json("payload", THERMOSTAT_PAYLOAD)["d"]["temp"])
    keep = keep or []
    rows = events.select("event_id", "device_id", "ts", temp.alias("temp"), *keep).where(F.col("temp").isNotNull())
    critical = F.col("temp") > F.lit(TEMPERATURE_LIMIT)
    text = number_text(F.col("temp"))
    message = F.when(critical, F.format_string("Temperature (%s) critical", text)).otherwise(
        F.format_string("Temperature (%s) within safe limits", text))
    return rows.select("event_id", "device_id", "ts", "temp",
                       F.when(critical, F.lit("critical")).otherwise(F.lit("safe")).alias("level"), message.alias("message"), *keep)


def thermostat_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unbroken runs of critical thermostat readings, one row each, numbered from 1 per device in time order.

    A safe reading ends an incident, a pause doesn't. All critical readings of one incident have the same number of
    safe readings before them, which tells incidents apart. Readings without a time are left out."""
    status = subscribe(table(spark, table_dir, "device_events"), "thermostat", ANY, "status").dropDuplicates(["event_id"])
    readings = materialize(thermostat_alerts_of(status.where(F.col("ts").isNotNull())))
    safe = F.col("level") == "safe"
    placed = count_before(readings, ["ts", "event_id"], by=["device_id"], flag=safe, name="safe_before").where(~safe)
    runs = placed.groupBy("device_id", "safe_before").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("n_readings"), F.max("temp").alias("peak"))
    totals = readings.groupBy("device_id").agg(F.count_if(safe).alias("all_safe"))
    return row_index(materialize(runs), ["safe_before"], by=["device_id"], name="place").join(totals, "device_id").select(
        "device_id", (F.col("place") + 1).cast("int").alias("incident"), "started", "ended", "n_readings", "peak",
        (F.col("safe_before") == F.col("all_safe")).alias("ongoing"))


def device_event_subscribe(spark: SparkSession, table_dir: str, device_type: str = "phone",
                           device_id: str = "ph-00c0ffee", event_type: str = ANY) -> DataFrame:
    """Messages of one address pattern, one row per event id."""
    events = table(spark, table_dir, "device_events")
    picked = subscribe(events, device_type, device_id, event_type).dropDuplicates(["event_id"])
    return picked.select("event_id", "device_type", "device_id", "event_type", "ts", "received", "recording_id", "payload")


def device_event_head(spark: SparkSession, table_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` messages in arrival order."""
    events = table(spark, table_dir, "device_events")
    top = first_rows(events, n, [F.col("received").asc(), F.col("event_id").asc()])
    return top.select("pos", "event_id", "device_type", "device_id", "event_type", "ts", "received", "payload")


# Reference SQL (DuckDB dialect) over views named device_events and recordings.
DEVICE_EVENT_SUBSCRIBE_SQL = """
SELECT DISTINCT ON (event_id) event_id, device_type, device_id, event_type, ts, received, recording_id, payload
FROM device_events WHERE device_type = 'phone' AND device_id = 'ph-00c0ffee'
"""

DEVICE_EVENT_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received, event_id) AS INTEGER) AS pos, event_id, device_type, device_id,
       event_type, ts, received, payload
FROM device_events ORDER BY received, event_id LIMIT 20
"""

THERMOSTAT_INCIDENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, device_id, ts, try(json_extract(payload, '$.d')) AS d FROM device_events
           WHERE device_type = 'thermostat' AND event_type = 'status' AND ts IS NOT NULL),
r AS (SELECT event_id, device_id, ts, nullif(try_cast(trim(d ->> 'temp') AS DOUBLE), 'NaN'::DOUBLE) AS temp FROM e WHERE json_type(d) = 'OBJECT'),
s AS (SELECT *, count(*) FILTER (WHERE temp <= 40) OVER (PARTITION BY device_id ORDER BY ts, event_id) AS safe,
             count(*) FILTER (WHERE temp <= 40) OVER (PARTITION BY device_id) AS all_safe FROM r WHERE temp IS NOT NULL)
SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY safe) AS INTEGER) AS incident, min(ts) AS started,
       max(ts) AS ended, count(*) AS n_readings, max(temp) AS peak, safe = all_safe AS ongoing
FROM s WHERE temp > 40 GROUP BY device_id, safe, all_safe
"""

MOTION_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM device_events WHERE device_type = 'phone' AND event_type = 'accel'),
p AS (SELECT e.*, try(json_extract(payload, '$.d')) AS d FROM e),
m AS (
  SELECT event_id, device_id, ts, recording_id,
    nullif(try_cast(trim(d ->> 'ax') AS DOUBLE), 'NaN'::DOUBLE) AS X, nullif(try_cast(trim(d ->> 'ay') AS DOUBLE), 'NaN'::DOUBLE) AS Y,
    nullif(try_cast(trim(d ->> 'az') AS DOUBLE), 'NaN'::DOUBLE) AS Z, nullif(try_cast(trim(d ->> 'oa') AS DOUBLE), 'NaN'::DOUBLE) AS alpha,
    nullif(try_cast(trim(d ->> 'ob') AS DOUBLE), 'NaN'::DOUBLE) AS beta, nullif(try_cast(trim(d ->> 'og') AS DOUBLE), 'NaN'::DOUBLE) AS gamma,
    d ->> 'id' AS SENSORID
  FROM p WHERE json_type(d) = 'OBJECT'
)
SELECT m.event_id, m.device_id, m.ts, X, Y, Z, alpha, beta, gamma, SENSORID, r.class AS CLASS
FROM m LEFT JOIN recordings r USING (recording_id)
"""


DEVICE_TABLES = ["device_events", "machine_captures", "machines", "recordings", "vibration_points"]


def device_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every device id with the names of the tables that know it, to find unregistered and silent devices."""
    known = [table(spark, table_dir, name).select("device_id", F.lit(name).alias("name")).distinct() for name in DEVICE_TABLES]
    ids = reduce(DataFrame.union, known)
    return ids.groupBy("device_id").agg(F.array_sort(F.collect_set("name")).alias("seen_in"))


def device_feed_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of the message feed by day of arrival and kind of message: redeliveries, unreadable payloads, missing
    times and delays. All measures but ``deliveries`` count a message once."""
    group = ["day", "device_type", "event_type"]
    events = table(spark, table_dir, "device_events").withColumn("day", utc_day("received"))
    root = F.try_parse_json("payload")
    readable = F.coalesce(F.schema_of_variant(F.try_variant_get(root, "$.d", "variant")).startswith("OBJECT"), F.lit(False))
    delay = (F.unix_micros("received") - F.unix_micros("ts")) / 1e6
    once = events.groupBy(*group, "event_id").agg(
        F.count("*").alias("times"), F.first("payload").alias("payload"), F.first("ts").alias("ts"), F.first("received").alias("received"))
    return once.groupBy(*group).agg(
        F.sum("times").alias("deliveries"), F.count("*").alias("messages"), F.count_if(~readable).alias("unreadable"),
        F.count_if(F.col("ts").isNull()).alias("no_time"), F.count_if(F.col("ts") > F.col("received")).alias("ahead"),
        F.max(delay).alias("max_delay"))


# Reference SQL (DuckDB dialect) over views named after the tables.
DEVICE_INVENTORY_SQL = "SELECT device_id, list_sort(list(DISTINCT name)) AS seen_in FROM (" + " UNION ALL ".join(
    f"SELECT device_id, '{name}' AS name FROM {name}" for name in DEVICE_TABLES) + ") GROUP BY 1"
DEVICE_FEED_AUDIT_SQL = """
WITH once AS (SELECT CAST(received AS DATE) AS day, device_type, event_type, event_id, count(*) AS times, any_value(payload) AS payload,
  any_value(ts) AS ts, any_value(received) AS received FROM device_events GROUP BY 1, 2, 3, 4)
SELECT day, device_type, event_type, CAST(sum(times) AS BIGINT) AS deliveries, count(*) AS messages,
  count(*) FILTER (WHERE CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.d'), '') <> 'OBJECT' ELSE true END) AS unreadable,
  count(*) FILTER (WHERE ts IS NULL) AS no_time, count(*) FILTER (WHERE ts > received) AS ahead,
  max((epoch_us(received) - epoch_us(ts)) / 1e6) AS max_delay
FROM once GROUP BY 1, 2, 3
"""
