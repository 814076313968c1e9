"""Release of messages at a steady pace, so that bursts don't overrun what stands behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensilab.plans.devices import ANY, parse_motion, subscribe
from sensilab.session import run_folder, table
from sensilab.sources.queue import enqueue, queue_stream
from sensilab.streaming.sinks import stored_rows

QUEUED = "event_id bigint, device_id string, arrived bigint, place bigint"
RELEASED = f"{QUEUED}, left bigint"


def release_times(queued: DataFrame, gap: int, lead: int | None = None) -> DataFrame:
    """``queued`` with ``left``, the microsecond at which each message leaves: when it has arrived and ``gap`` microseconds
    have passed since the message before it.

    The message at place p leaves at p * gap plus the greatest ``arrived - place * gap`` up to there, so a batch needs from
    all earlier ones only that maximum, ``lead``. One task orders the batch, whose size the source limits."""
    ahead = F.max(F.col("arrived") - F.col("place") * gap).over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return queued.withColumn("left", F.col("place") * gap + F.greatest(ahead, F.lit(lead).cast("long")))


def phone_motion_throttle(spark: SparkSession, table_dir: str, out: str | None = None, per_second: int = 10,
                          messages_per_batch: int = 20_000) -> DataFrame:
    """Phone motion messages with the time at which they are let through to the document store, ``per_second`` at most.

    All devices share one queue, in order of arrival. Every batch takes ``messages_per_batch`` messages at most from it
    and writes a folder of its own. A run that goes on in the same ``out`` neither loses nor repeats messages; new ones join
    the end of the queue. ``waiting`` counts the messages that were still queued when a message arrived."""
    out = out or run_folder(spark, "phone_motion_throttle")
    gap = 1_000_000 // per_second
    phone = parse_motion(subscribe(table(spark, table_dir, "device_events"), "phone", ANY, "accel")).where("_valid")
    rows = enqueue(phone.select("event_id", "device_id", F.unix_micros("received").alias("arrived")), f"{out}/queue", "event_id",
                   ["arrived", "event_id"])
    schema = f"{RELEASED}, batch bigint"
    taken = stored_rows(spark, f"{out}/released", schema).count()

    def release(batch: DataFrame, batch_id: int) -> None:
        before = stored_rows(spark, f"{out}/released/batch={batch_id - 1}", RELEASED)
        lead = before.agg(F.max(F.col("left") - F.col("place") * gap)).first()[0]
        release_times(batch, gap, lead).write.mode("overwrite").parquet(f"{out}/released/batch={batch_id}")

    query = (queue_stream(spark, f"{out}/queue", QUEUED, rows, messages_per_batch, taken).writeStream.foreachBatch(release)
             .option("checkpointLocation", f"{out}/checkpoint").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    held = F.col("left") - F.col("arrived")
    return stored_rows(spark, f"{out}/released", schema).select(
        "event_id", "device_id", F.timestamp_micros("arrived").alias("received"), F.timestamp_micros("left").alias("released"),
        F.greatest(F.ceil(held / gap) - 1, F.lit(0)).cast("long").alias("waiting"))


# Reference SQL (DuckDB dialect) over a view named device_events, for ten messages a second.
PHONE_MOTION_THROTTLE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, device_id, received, try(json_extract(payload, '$.d')) AS d FROM device_events
           WHERE device_type = 'phone' AND event_type = 'accel'),
q AS (SELECT event_id, device_id, received, epoch_us(received) AS r, row_number() OVER (ORDER BY received, event_id) AS n
      FROM e WHERE json_type(d) = 'OBJECT'),
t AS (SELECT *, n * 100000 + max(r - n * 100000) OVER (ORDER BY n) AS f FROM q)
SELECT event_id, device_id, received, make_timestamptz(f) AS released,
       n - 1 - (SELECT count(*) FROM t u WHERE u.n < t.n AND u.f <= t.r) AS waiting
FROM t
"""
