"""Washing-machine document collection: statistics of the water-sensor readings, chart data,
and the collection's copies and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions import hash_unit
from sensilab.operators.ordering import exact_quantiles, row_index
from sensilab.operators.stats import boxplot_stats, correlation_matrix, histogram, kurtosis_variants, pair_measures
from sensilab.session import run_folder, table
from sensilab.sources.files import read_documents, write_documents, write_single_file

# Sensor fields of the washer documents: the water sensor's and the motor sensor's.
MEASUREMENTS = ["temperature", "hardness", "flowrate", "voltage", "frequency", "speed"]
WASHER_COLUMNS = ["_id", "_rev", "ts", "count", "flowrate", "fluidlevel", "frequency", "hardness", "speed",
                  "temperature", "voltage"]
WASHER_SCHEMA = ("_id string, _rev string, ts bigint, count bigint, flowrate bigint, fluidlevel string, "
                 "frequency bigint, hardness bigint, speed bigint, temperature bigint, voltage bigint")


def washer(spark: SparkSession, table_dir: str) -> DataFrame:
    return table(spark, table_dir, "washer_docs")


def temperature_moments(docs: DataFrame) -> DataFrame:
    """Extremes and moments of temperature and its covariance and correlation with hardness,
    all in one aggregate over the collection as stored."""
    t = F.col("temperature")
    pair = pair_measures(t.cast("double"), F.col("hardness").cast("double"))
    return docs.agg(
        F.count(t).alias("n"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(t).alias("mean_temperature"), F.stddev_pop(t).alias("sd_temperature"),
        F.skewness(t).alias("skew_temperature"), (F.kurtosis(t) + 3).alias("kurtosis_temperature"),
        pair["n"].alias("n_pairs"), pair["cov"].alias("cov_temperature_hardness"),
        pair["r"].alias("corr_temperature_hardness"))


def washer_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Temperature extremes and moments, and how temperature relates to water hardness."""
    return temperature_moments(washer(spark, table_dir))


def temperature_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten equal-width temperature bins with their counts."""
    return histogram(washer(spark, table_dir), "temperature", 10)


def temperature_boxplot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of temperature."""
    return boxplot_stats(washer(spark, table_dir), "temperature")


def temperature_run_chart(spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A reproducible sample of temperature readings in time order, numbered from 0. A document
    revision is sampled by the hash of (_id, _rev), so re-delivered copies are kept together."""
    docs = washer(spark, table_dir).where(F.col("temperature").isNotNull())
    sample = docs.where(hash_unit(seed, F.col("_id"), F.col("_rev")) < fraction)
    ranked = row_index(sample, ["ts", "_id", "_rev"], name="pos")
    return ranked.select("pos", "ts", "temperature")


def washer_position_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The i-th temperature reading beside the i-th hardness reading, each series in time
    order; the longer series' tail is left out and both lengths are reported."""
    docs = washer(spark, table_dir)
    order = ["ts", "_id", "_rev"]
    t = row_index(docs.where(F.col("temperature").isNotNull()).select(*order, "temperature"), order, name="pos")
    h = row_index(docs.where(F.col("hardness").isNotNull()).select(*order, "hardness"), order, name="pos")
    lengths = docs.agg(F.count("temperature").alias("len_t"), F.count("hardness").alias("len_h"))
    pairs = t.select("pos", "temperature").join(h.select("pos", "hardness"), "pos")
    return pairs.crossJoin(F.broadcast(lengths)).select("pos", "temperature", "hardness", "len_t", "len_h")


def washer_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact median and sample standard deviation of temperature."""
    docs = washer(spark, table_dir)
    med = exact_quantiles(docs, "temperature", [0.5], (), ["median"]).select("median")
    base = docs.agg(F.count("temperature").alias("n"), F.stddev_samp("temperature").alias("sd_sample"))
    return base.join(med, how="left").select("n", "median", "sd_sample")


def washer_median_approx(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of temperature from a mergeable quantile sketch."""
    docs = washer(spark, table_dir)
    return docs.agg(F.count("temperature").alias("n"),
                    F.percentile_approx("temperature", 0.5, accuracy).cast("double").alias("median"))


def washer_kurtosis_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kurtosis conventions side by side for temperature and hardness."""
    return kurtosis_variants(washer(spark, table_dir), ["temperature", "hardness"])


def washer_correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson r and covariance for every ordered pair of washer measurements."""
    return correlation_matrix(washer(spark, table_dir), MEASUREMENTS)


def washer_doc_copy(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """Copy the collection into a new document folder without _id and _rev, and read it back."""
    target = target or run_folder(spark, "washer_doc_copy")
    write_documents(washer(spark, table_dir), target)
    schema = ", ".join(f for f in WASHER_SCHEMA.split(", ") if not f.startswith("_"))
    return read_documents(spark, target, schema).select(
        "ts", "count", "flowrate", "fluidlevel", "frequency", "hardness", "speed", "temperature", "voltage")


def washer_parquet_export(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """Export the collection as one Parquet file in a new folder, and read it back."""
    target = target or run_folder(spark, "washer_parquet_export")
    write_single_file(washer(spark, table_dir), target, "parquet")
    return spark.read.parquet(target)


def register_washing(spark: SparkSession, path: str, view: str = "washing") -> DataFrame:
    """Load a JSON-lines washer collection with a detected schema, register it as a view and
    return ``SELECT *`` over the view."""
    read_documents(spark, path).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


# Reference SQL (DuckDB dialect) over a view named washer_docs.
WASHER_MOMENTS_SQL = """
WITH t AS (SELECT avg(temperature) AS mu FROM washer_docs),
m AS (
  SELECT count(temperature) AS n, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
         avg(temperature) AS mean_temperature,
         avg(power(temperature - mu, 2)) AS m2, avg(power(temperature - mu, 3)) AS m3, avg(power(temperature - mu, 4)) AS m4
  FROM washer_docs, t
), p AS (
  SELECT count(*) AS n_pairs, covar_pop(temperature, hardness) AS cov, stddev_pop(temperature) AS sa, stddev_pop(hardness) AS sb
  FROM washer_docs WHERE temperature IS NOT NULL AND hardness IS NOT NULL
)
SELECT n, min_temperature, max_temperature, mean_temperature, sqrt(m2) AS sd_temperature,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skew_temperature,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis_temperature,
       n_pairs, cov AS cov_temperature_hardness,
       CASE WHEN sa > 0 AND sb > 0 THEN cov / (sa * sb) END AS corr_temperature_hardness
FROM m, p
"""

TEMPERATURE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(temperature AS DOUBLE) AS v FROM washer_docs WHERE temperature IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper FROM b, range(10) r(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v >= lower AND (v < upper OR (bin = 9 AND v <= upper))) AS count
FROM g
"""

TEMPERATURE_BOXPLOT_SQL = """
WITH v AS (SELECT CAST(temperature AS DOUBLE) AS v FROM washer_docs WHERE temperature IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM v, q)
SELECT n, q1, median, q3, whisker_low, whisker_high,
       CASE WHEN n > 0 THEN (SELECT count(*) FROM v WHERE v < whisker_low OR v > whisker_high) END AS n_outliers
FROM q, w
"""

TEMPERATURE_RUN_CHART_SQL = """
WITH s AS (
  SELECT ts, _id, _rev, temperature FROM washer_docs
  WHERE temperature IS NOT NULL
    AND CAST(('0x' || substr(md5('0:' || _id || ':' || _rev), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
)
SELECT row_number() OVER (ORDER BY ts, _id, _rev) - 1 AS pos, ts, temperature FROM s
"""

WASHER_POSITION_PAIRS_SQL = """
WITH t AS (SELECT row_number() OVER (ORDER BY ts, _id, _rev) - 1 AS pos, temperature FROM washer_docs WHERE temperature IS NOT NULL),
h AS (SELECT row_number() OVER (ORDER BY ts, _id, _rev) - 1 AS pos, hardness FROM washer_docs WHERE hardness IS NOT NULL)
SELECT t.pos, temperature, hardness, (SELECT count(temperature) FROM washer_docs) AS len_t,
       (SELECT count(hardness) FROM washer_docs) AS len_h
FROM t JOIN h ON t.pos = h.pos
"""

WASHER_MEDIAN_SQL = """
SELECT count(temperature) AS n, quantile_cont(temperature, 0.5) AS median, stddev_samp(temperature) AS sd_sample FROM washer_docs
"""

WASHER_KURTOSIS_VARIANTS_SQL = """
WITH long AS (UNPIVOT (SELECT temperature, hardness FROM washer_docs) ON temperature, hardness INTO NAME "column" VALUE v),
mu AS (SELECT "column", avg(v) AS mu, count(v) AS n FROM long GROUP BY 1),
m AS (SELECT l."column", any_value(n) AS n, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 4)) AS m4
      FROM long l JOIN mu USING ("column") GROUP BY 1)
SELECT "column", n,
  CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis,
  CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess,
  CASE WHEN n = 0 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m4 / power(m2 * n / (n - 1), 2) END AS sample_scaled,
  CASE WHEN m2 > 0 AND n >= 4 THEN 3 + ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS bias_corrected
FROM m
"""

WASHER_CORRELATION_MATRIX_SQL = """
WITH c AS (SELECT unnest(['temperature', 'hardness', 'flowrate', 'voltage', 'frequency', 'speed']) AS name),
long AS (
  SELECT a.name AS col_a, b.name AS col_b,
         CAST(CASE a.name WHEN 'temperature' THEN temperature WHEN 'hardness' THEN hardness WHEN 'flowrate' THEN flowrate
              WHEN 'voltage' THEN voltage WHEN 'frequency' THEN frequency ELSE speed END AS DOUBLE) AS x,
         CAST(CASE b.name WHEN 'temperature' THEN temperature WHEN 'hardness' THEN hardness WHEN 'flowrate' THEN flowrate
              WHEN 'voltage' THEN voltage WHEN 'frequency' THEN frequency ELSE speed END AS DOUBLE) AS y
  FROM washer_docs, c a, c b
)
SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       covar_pop(x, y) AS cov,
       CASE WHEN stddev_pop(x) FILTER (WHERE y IS NOT NULL) > 0 AND stddev_pop(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) FILTER (WHERE y IS NOT NULL) * stddev_pop(y) FILTER (WHERE x IS NOT NULL)) END AS r
FROM long GROUP BY 1, 2
"""
