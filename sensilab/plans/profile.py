"""Table profiles: row count, field count and typed field names of any set of tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.session import table

# The source tables of the sensor jobs.
SENSOR_TABLES = ["device_events", "recordings", "washer_docs", "rep_orders", "activity_readings", "building_log",
                 "machines", "vibration_points", "sonar_lines", "newswires"]


def profile(name: str, df: DataFrame) -> DataFrame:
    """One row per top-level column of ``df``: position, name, simple type name, the number of
    fields and the row count. The schema comes from metadata; the count is a lazy aggregate."""
    fields = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
                       F.lit(f.dataType.simpleString()).alias("type"))
              for i, f in enumerate(df.schema.fields)]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.lit(name).alias("table"), F.explode(F.array(*fields)).alias("f"),
                          F.lit(len(fields)).alias("n_fields"), "n_rows").select(
        "table", "f.position", "f.name", "f.type", "n_fields", "n_rows")


def table_profile(spark: SparkSession, table_dir: str, names: Sequence[str] = tuple(SENSOR_TABLES)) -> DataFrame:
    """Profile of each sensor table."""
    return reduce(DataFrame.unionByName, [profile(n, table(spark, table_dir, n)) for n in names])
