"""Phone motion analytics over the motion store: class balance, per-axis distributions and
correlations, and the hand-off export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.operators.stats import axis_moments, correlation_matrix
from sensilab.plans.devices import MOTION_AXES, MOTION_ROWS_SQL, motion_table
from sensilab.session import run_folder
from sensilab.sources.files import write_single_file

MOTION_EXPORT_SCHEMA = ("event_id bigint, X double, Y double, Z double, alpha double, beta double, gamma double, "
                        "SENSORID string, CLASS int")


def motion_class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled motion rows per class (the null group counts 0 labelled rows)."""
    return motion_table(spark, table_dir).groupBy("CLASS").agg(
        F.count("CLASS").alias("n"), F.count(F.lit(1)).alias("rows"))


def motion_axis_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, extremes and moments of each motion axis per class."""
    stats = axis_moments(motion_table(spark, table_dir), MOTION_AXES, ["CLASS"], "axis")
    return stats.select("CLASS", "axis", "n", "min", "max", "mean", "sd", "skewness", "kurtosis")


def motion_correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson r between every ordered pair of the six motion channels."""
    return correlation_matrix(motion_table(spark, table_dir), MOTION_AXES).select("col_a", "col_b", "n", "r")


def motion_json_export(spark: SparkSession, table_dir: str, target: str | None = None,
                       compression: str | None = "gzip") -> DataFrame:
    """Export the motion store as one JSON-lines file (gzip by default) and read it back."""
    target = target or run_folder(spark, "motion_json_export")
    rows = motion_table(spark, table_dir).select("X", "Y", "Z", "alpha", "beta", "gamma", "SENSORID", "CLASS", "event_id")
    write_single_file(rows, target, "json", compression)
    back = spark.read.schema(MOTION_EXPORT_SCHEMA).json(target)
    return back.select("event_id", "X", "Y", "Z", "alpha", "beta", "gamma", "SENSORID", "CLASS")


# Reference SQL (DuckDB dialect) over views named device_events and recordings.
MOTION_CLASS_BALANCE_SQL = "WITH mr AS (" + MOTION_ROWS_SQL + """)
SELECT CLASS, count(CLASS) AS n, count(*) AS rows FROM mr GROUP BY CLASS
"""

MOTION_AXIS_STATS_SQL = "WITH mr AS (" + MOTION_ROWS_SQL + """),
long AS (UNPIVOT (SELECT CLASS, X, Y, Z, alpha, beta, gamma FROM mr) ON X, Y, Z, alpha, beta, gamma INTO NAME axis VALUE v),
mu AS (SELECT CLASS, axis, avg(v) AS mu FROM long GROUP BY ALL),
m AS (SELECT l.CLASS, l.axis, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
             avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4
      FROM long l JOIN mu ON l.CLASS IS NOT DISTINCT FROM mu.CLASS AND l.axis = mu.axis GROUP BY ALL)
SELECT CLASS, axis, n, min, max, mean, sqrt(m2) AS sd, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis
FROM m
"""
