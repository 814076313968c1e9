"""Sonar returns: parsing of the raw CSV lines into features and a coded label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions.columns import lenient_double
from sensilab.operators import matrix
from sensilab.session import run_folder, table

N_FEATURES = 60
# Sonar labels in sorted order; a label's index is its position here.
LABELS = ["M", "R"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each trimmed line on ',' into 60 numbers and a label. ``reason`` is null for a valid
    line and says what is wrong otherwise (field count, a field that is not a finite number, or
    a label other than M or R in any case)."""
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    fields = F.split(text, ",")
    values = F.transform(F.slice(fields, 1, N_FEATURES), lenient_double)
    label = F.upper(F.trim(F.try_element_at(fields, F.lit(N_FEATURES + 1))))
    parsed = lines.select("line_id", "line", fields.alias("_f"), values.alias("features"), label.alias("label"))
    bad_value = F.exists("features", lambda v: v.isNull() | (F.abs(v) == F.lit(float("inf"))))
    reason = (F.when(F.size("_f") != N_FEATURES + 1, F.lit("expected 61 fields"))
               .when(bad_value, F.lit("a feature is not a finite number"))
               .when(~F.col("label").isin(*LABELS), F.lit("label is not M or R")))
    return parsed.withColumn("reason", reason).drop("_f")


def sonar_rows(lines: DataFrame) -> DataFrame:
    """Valid sonar lines as (line_id, features, label, label_index)."""
    index = F.when(F.col("label") == LABELS[0], 0).otherwise(1)
    return parse_lines(lines).where(F.col("reason").isNull()).select(
        "line_id", "features", "label", index.cast("int").alias("label_index"))


def sonar_parse(spark: SparkSession, table_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parsed sonar lines; invalid lines go to ``quarantine`` with the reason, by default a folder of this run."""
    lines = table(spark, table_dir, "sonar_lines")
    parse_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "errorifexists").parquet(quarantine or f"{run_folder(spark, 'sonar_parse')}/quarantine")
    return sonar_rows(lines)


def sonar_gram_weighted_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """The matrix expression sum(t(U) %*% (W * (U %*% t(U)))) over the valid sonar lines, with their number ``n``.

    U has a row for each feature and a column for each line; W counts 0, 1, 2, ... row by row. Without lines both are 0."""
    rows = sonar_rows(table(spark, table_dir, "sonar_lines")).select("features")
    weighted = matrix.elementwise(matrix.generate(spark, N_FEATURES, N_FEATURES), matrix.gram(rows, "features"))
    sums = rows.select(F.posexplode("features").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"))
    return rows.agg(F.count("*").alias("n")).crossJoin(F.broadcast(matrix.weighted_total(sums, weighted))).select(
        "n", F.coalesce("total", F.lit(0.0)).alias("total"))
