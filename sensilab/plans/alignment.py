"""Washer readings of different sensors brought together by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.operators.ordering import fill_gaps
from sensilab.session import materialize, table
from sensilab.streaming.feed import latest_revisions, revision_number

MOTOR = ["frequency", "speed", "voltage"]
WATER = ["temperature", "hardness"]


def washer_sensor_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every motor reading with the latest water temperature and hardness known at its time, and when they were measured.

    Of several values measured at one time, that of the greatest ``_id`` counts. Before the first measurement, value
    and time are null."""
    changes = table(spark, table_dir, "washer_docs")
    rows = materialize(latest_revisions(changes.where(revision_number("_rev").isNotNull())))
    known = rows.groupBy("ts").agg(*[
        F.max_by(F.struct(F.col(c).alias("value"), "ts"), F.when(F.col(c).isNotNull(), F.col("_id"))).alias(c) for c in WATER])
    latest = fill_gaps(materialize(known), WATER, ["ts"], backward=False)
    motor = rows.where(F.coalesce(*MOTOR).isNotNull()).select("_id", "ts", *MOTOR)
    return motor.join(latest, "ts", "left").select("_id", "ts", *MOTOR, *[
        F.col(c)[part].alias(name) for c in WATER for part, name in (("value", c), ("ts", f"{c}_ts"))])


# Reference SQL (DuckDB dialect) over a view named washer_docs.
WASHER_SENSOR_ALIGNMENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY CAST(regexp_extract(_rev, '^([0-9]+)-', 1) AS HUGEINT) DESC, ts DESC, _rev DESC) AS k
  FROM washer_docs WHERE regexp_matches(_rev, '^[0-9]+-')
), docs AS (SELECT * FROM ranked WHERE k = 1)
SELECT m._id, m.ts, m.frequency, m.speed, m.voltage, t.temperature, t.ts AS temperature_ts, h.hardness, h.ts AS hardness_ts
FROM docs m
LEFT JOIN LATERAL (SELECT temperature, ts FROM docs d WHERE d.temperature IS NOT NULL AND d.ts <= m.ts ORDER BY d.ts DESC, d._id DESC LIMIT 1) t ON true
LEFT JOIN LATERAL (SELECT hardness, ts FROM docs d WHERE d.hardness IS NOT NULL AND d.ts <= m.ts ORDER BY d.ts DESC, d._id DESC LIMIT 1) h ON true
WHERE coalesce(m.frequency, m.speed, m.voltage) IS NOT NULL
"""
