"""Building sensor log: widen the long (time, itemname, value) log into typed metric columns,
gap-fill them per device over time, summarise them and model room occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensilab.functions import hash_key16, item_device, lenient_double, parse_utc_time
from sensilab.operators.ordering import exact_size_cut, fill_gaps, last_rows
from sensilab.operators.stats import classification_report, describe
from sensilab.session import materialize, table

# The numeric metrics a building item can report, matched case-sensitively inside item names.
NUMERIC_METRICS = ["temperature", "humidity", "carbonDioxide", "illuminance", "pressure"]
OCCUPANCY = "Occupancy"
OCCUPANCY_STATES = ["free", "occupied"]
# Features of the occupancy models, in this order.
OCCUPANCY_FEATURES = ["temperature", "carbonDioxide", "humidity", "pressure"]


def widen_metrics(log: DataFrame) -> DataFrame:
    """One row per log row with ``id``, ``ts`` and one typed column per metric, set where the
    item name contains the metric, else null. Keeps every row, so it is not a pivot."""
    name = F.col("itemname")
    numeric = [F.when(name.contains(m), lenient_double("value")).alias(m) for m in NUMERIC_METRICS]
    occ = F.when(name.contains(OCCUPANCY) & F.col("value").isin(*OCCUPANCY_STATES), F.col("value")).alias(OCCUPANCY)
    return log.select(item_device(name).alias("id"), parse_utc_time("time").alias("ts"), "time", "itemname", "value",
                      *numeric, occ)


def widen_fill(log: DataFrame) -> DataFrame:
    """:func:`widen_metrics`, then per device id in order of (ts nulls last, itemname, value)
    carry the last non-null value of each metric forward and fill leading gaps backward."""
    wide = widen_metrics(log)
    order = [("ts", True), "itemname", "value"]
    filled = fill_gaps(wide, NUMERIC_METRICS + [OCCUPANCY], order, by=["id"])
    return filled


def building_widen_fill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed, gap-filled building readings: one row per log row."""
    filled = widen_fill(table(spark, table_dir, "building_log"))
    return filled.select("id", "ts", "itemname", *NUMERIC_METRICS, OCCUPANCY)


def building_describe(spark: SparkSession, table_dir: str, approx: bool = False) -> DataFrame:
    """count, mean, sample deviation, exact quartiles and extremes of each filled metric."""
    filled = building_widen_fill(spark, table_dir)
    return describe(filled if approx else materialize(filled), NUMERIC_METRICS, approx=approx)


def building_describe_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """The metric summary with sketch-based quartiles (rank error below 1/10000 of n)."""
    return building_describe(spark, table_dir, approx=True)


def occupancy_time_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct timestamps per filled occupancy state."""
    filled = building_widen_fill(spark, table_dir).where(F.col(OCCUPANCY).isNotNull())
    return filled.groupBy(OCCUPANCY).agg(F.count_distinct("ts").alias("n_times"))


def building_item_devices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Devices in the log with their item names, row counts and the metrics they report."""
    log = table(spark, table_dir, "building_log")
    items = log.groupBy("itemname").agg(F.count(F.lit(1)).alias("rows"))
    metrics = F.filter(F.array(*[F.lit(m) for m in NUMERIC_METRICS + [OCCUPANCY]]), lambda m: F.col("itemname").contains(m))
    items = items.select(item_device("itemname").alias("id"), "itemname", "rows", metrics.alias("m"))
    return items.groupBy("id").agg(
        F.count("itemname").alias("n_items"), F.sum("rows").cast("long").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("m")))).alias("metrics"))


def building_sensor_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reporting habits of every device and metric, to find sensors that are missing, silent or send unusable values.

    Neighbouring times are compared within a day, then from day to day, so no task gets all times of a busy sensor."""
    metrics = [*NUMERIC_METRICS, OCCUPANCY]
    wide = widen_metrics(table(spark, table_dir, "building_log"))
    reports = F.array(*[F.when(F.col("itemname").contains(m), F.struct(F.lit(m).alias("metric"), F.col(m).isNotNull().alias("usable")))
                        for m in metrics])
    rows = wide.select("id", "ts", F.inline(F.filter(reports, lambda r: r.isNotNull())))
    times = rows.groupBy("id", "metric", "ts").agg(F.count("*").alias("n_rows"), F.count_if("usable").alias("n_usable"))
    at = F.when(F.col("n_usable") > 0, F.unix_micros("ts"))
    placed = times.select("id", "metric", "n_rows", "n_usable", at.alias("at"), F.floor(at / 86_400_000_000).alias("day"))
    in_day = Window.partitionBy("id", "metric", "day").orderBy("at")
    gap = F.when(F.col("day").isNotNull(), F.col("at") - F.lag("at").over(in_day))
    days = placed.withColumn("gap", gap).groupBy("id", "metric", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_usable").alias("n_usable"), F.min("at").alias("first"),
        F.max("at").alias("last"), F.max("gap").alias("gap"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy("id", "metric").orderBy(F.col("day").asc_nulls_first()))
    sensors = days.withColumn("night", night).groupBy("id", "metric").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_usable").alias("n_usable"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.greatest(F.max("gap"), F.max("night")).alias("gap"))
    expected = wide.select("id").distinct().select("id", F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    end = wide.agg(F.unix_micros(F.max("ts")).alias("end"))
    return expected.join(sensors, ["id", "metric"], "left").crossJoin(F.broadcast(end)).select(
        "id", "metric", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_usable", F.lit(0)).alias("n_usable"),
        F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"),
        (F.col("gap") / 1e6).alias("max_gap"), ((F.col("end") - F.col("last")) / 1e6).alias("silence"))


def building_room_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly climate and occupancy of each room, from the readings as they are, before any gap is filled.

    A room is the part of an item name between its first and its last '_'. Rows without a room or a time are left out;
    a metric without values in an hour is null."""
    wide = widen_metrics(table(spark, table_dir, "building_log"))
    seconds = F.unix_seconds("ts")
    placed = wide.where(F.col("ts").isNotNull() & F.col("itemname").rlike("(?s)_.*_")).select(
        "*", F.regexp_extract("itemname", "(?s)^[^_]*_(.*)_", 1).alias("room"),
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"))
    occupied = F.when(F.col(OCCUPANCY) == "occupied", 1.0).when(F.col(OCCUPANCY) == "free", 0.0)
    return placed.groupBy("room", "hour").agg(
        F.count("*").alias("n_rows"), *[F.avg(m).alias(m) for m in NUMERIC_METRICS], F.avg(occupied).alias("occupied_share"))


def building_log_tail(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` log rows in time order (unparseable times last), numbered 1..n."""
    log = table(spark, table_dir, "building_log").withColumn("_ts", parse_utc_time("time"))
    order = [F.col("_ts").asc_nulls_last(), F.col("itemname").asc(), F.col("value").asc_nulls_first()]
    reverse = [F.col("_ts").desc_nulls_first(), F.col("itemname").desc(), F.col("value").desc_nulls_last()]
    return last_rows(log, n, order, reverse).select("pos", "time", "itemname", "value")


def holdout_rows(log: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Filled rows with an occupancy state and all numeric metrics, with ``label`` (1 occupied)
    and an exact-size ``split``: the ceil(fraction * n) rows with the smallest row hash test."""
    filled = widen_fill(log)
    complete = filled.where(F.col(OCCUPANCY).isNotNull())
    for m in NUMERIC_METRICS:
        complete = complete.where(F.col(m).isNotNull())
    keyed = complete.withColumn("_h", hash_key16(seed, F.col("time"), F.col("itemname"), F.coalesce(F.col("value"), F.lit(""))))
    cut = exact_size_cut(materialize(keyed), "_h", test_fraction)
    return cut.withColumn("label", F.when(F.col(OCCUPANCY) == "occupied", 1).otherwise(0).cast("int"))


def building_holdout_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact-size 80/20 holdout of the complete filled rows for occupancy modelling."""
    rows = holdout_rows(table(spark, table_dir, "building_log"))
    return rows.select("id", "ts", "itemname", *NUMERIC_METRICS, "label", "split")


def occupancy_rule_report(spark: SparkSession, table_dir: str, co2_limit: float = 600.0) -> DataFrame:
    """Classification report of the rule 'occupied when CO2 is above the limit' on the test rows."""
    test = building_holdout_split(spark, table_dir).where(F.col("split") == "test")
    scored = test.withColumn("prediction", F.when(F.col("carbonDioxide") > co2_limit, 1).otherwise(0))
    return classification_report(scored, "label", "prediction", [0, 1])


# Reference SQL (DuckDB dialect) for the filled building rows, over a view named building_log.
FILLED_BUILDING_SQL = """
WITH wide AS (
  SELECT split_part(itemname, '_', 1) AS id,
         try_strptime(time || '+00', '%Y-%m-%d %H:%M:%S.%g%z') AS ts,
         time, itemname, value,
         CASE WHEN itemname LIKE '%temperature%' THEN nullif(try_cast(trim(value) AS DOUBLE), 'NaN'::DOUBLE) END AS temperature,
         CASE WHEN itemname LIKE '%humidity%' THEN nullif(try_cast(trim(value) AS DOUBLE), 'NaN'::DOUBLE) END AS humidity,
         CASE WHEN itemname LIKE '%carbonDioxide%' THEN nullif(try_cast(trim(value) AS DOUBLE), 'NaN'::DOUBLE) END AS carbonDioxide,
         CASE WHEN itemname LIKE '%illuminance%' THEN nullif(try_cast(trim(value) AS DOUBLE), 'NaN'::DOUBLE) END AS illuminance,
         CASE WHEN itemname LIKE '%pressure%' THEN nullif(try_cast(trim(value) AS DOUBLE), 'NaN'::DOUBLE) END AS pressure,
         CASE WHEN itemname LIKE '%Occupancy%' AND value IN ('free', 'occupied') THEN value END AS Occupancy
  FROM building_log
), filled AS (
  SELECT id, ts, time, itemname, value,
    coalesce(last_value(temperature IGNORE NULLS) OVER w, first_value(temperature IGNORE NULLS) OVER a) AS temperature,
    coalesce(last_value(humidity IGNORE NULLS) OVER w, first_value(humidity IGNORE NULLS) OVER a) AS humidity,
    coalesce(last_value(carbonDioxide IGNORE NULLS) OVER w, first_value(carbonDioxide IGNORE NULLS) OVER a) AS carbonDioxide,
    coalesce(last_value(illuminance IGNORE NULLS) OVER w, first_value(illuminance IGNORE NULLS) OVER a) AS illuminance,
    coalesce(last_value(pressure IGNORE NULLS) OVER w, first_value(pressure IGNORE NULLS) OVER a) AS pressure,
    coalesce(last_value(Occupancy IGNORE NULLS) OVER w, first_value(Occupancy IGNORE NULLS) OVER a) AS Occupancy
  FROM wide
  WINDOW w AS (PARTITION BY id ORDER BY ts ASC NULLS LAST, itemname, value ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY id ORDER BY ts ASC NULLS LAST, itemname, value ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
"""

BUILDING_WIDEN_FILL_SQL = FILLED_BUILDING_SQL + """
SELECT id, ts, itemname, temperature, humidity, carbonDioxide, illuminance, pressure, Occupancy FROM filled
"""

BUILDING_DESCRIBE_SQL = FILLED_BUILDING_SQL + """, long AS (
  UNPIVOT (SELECT temperature, humidity, carbonDioxide, illuminance, pressure FROM filled)
  ON temperature, humidity, carbonDioxide, illuminance, pressure INTO NAME metric VALUE v
)
SELECT metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY metric
"""

BUILDING_ROOM_HOURS_SQL = FILLED_BUILDING_SQL + """
SELECT regexp_extract(itemname, '^[^_]*_(.*)_', 1) AS room, date_trunc('hour', ts) AS hour, count(*) AS n_rows,
       avg(temperature) AS temperature, avg(humidity) AS humidity, avg(carbonDioxide) AS carbonDioxide,
       avg(illuminance) AS illuminance, avg(pressure) AS pressure,
       avg(CASE Occupancy WHEN 'occupied' THEN 1.0 WHEN 'free' THEN 0.0 END) AS occupied_share
FROM wide WHERE ts IS NOT NULL AND regexp_matches(itemname, '_.*_') GROUP BY 1, 2
"""

BUILDING_SENSOR_CHECK_SQL = FILLED_BUILDING_SQL + """,
metrics AS (SELECT unnest(['temperature', 'humidity', 'carbonDioxide', 'illuminance', 'pressure', 'Occupancy']) AS metric),
reports AS (SELECT id, metric, ts, CASE metric WHEN 'temperature' THEN temperature IS NOT NULL WHEN 'humidity' THEN humidity IS NOT NULL
              WHEN 'carbonDioxide' THEN carbonDioxide IS NOT NULL WHEN 'illuminance' THEN illuminance IS NOT NULL
              WHEN 'pressure' THEN pressure IS NOT NULL ELSE Occupancy IS NOT NULL END AS usable
            FROM wide JOIN metrics ON contains(itemname, metric)),
counts AS (SELECT id, metric, count(*) AS n_rows, count(*) FILTER (WHERE usable) AS n_usable FROM reports GROUP BY id, metric),
gaps AS (SELECT id, metric, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY id, metric ORDER BY ts) AS gap
         FROM (SELECT DISTINCT id, metric, ts FROM reports WHERE usable AND ts IS NOT NULL)),
spans AS (SELECT id, metric, min(ts) AS first_ts, max(ts) AS last_ts, max(gap) / 1e6 AS max_gap FROM gaps GROUP BY id, metric)
SELECT id, metric, coalesce(n_rows, 0) AS n_rows, coalesce(n_usable, 0) AS n_usable, first_ts, last_ts, max_gap,
       (epoch_us((SELECT max(ts) FROM wide)) - epoch_us(last_ts)) / 1e6 AS silence
FROM (SELECT DISTINCT id FROM wide) CROSS JOIN metrics LEFT JOIN counts USING (id, metric) LEFT JOIN spans USING (id, metric)
"""

OCCUPANCY_TIME_COUNTS_SQL = FILLED_BUILDING_SQL + """
SELECT Occupancy, count(DISTINCT ts) AS n_times FROM filled WHERE Occupancy IS NOT NULL GROUP BY Occupancy
"""

BUILDING_ITEM_DEVICES_SQL = """
SELECT split_part(itemname, '_', 1) AS id, count(DISTINCT itemname) AS n_items, count(*) AS n_rows,
       list_sort(list_distinct(flatten(list(
         list_filter(['temperature', 'humidity', 'carbonDioxide', 'illuminance', 'pressure', 'Occupancy'], lambda m: contains(itemname, m)))))) AS metrics
FROM building_log GROUP BY 1
"""

BUILDING_LOG_TAIL_SQL = """
WITH o AS (
  SELECT time, itemname, value, row_number() OVER (ORDER BY try_strptime(time, '%Y-%m-%d %H:%M:%S.%g') DESC NULLS FIRST,
         itemname DESC, value DESC NULLS LAST) AS r
  FROM building_log
)
SELECT CAST(least(5, (SELECT count(*) FROM building_log)) - r + 1 AS INTEGER) AS pos, time, itemname, value FROM o WHERE r <= 5
"""

BUILDING_HOLDOUT_SPLIT_SQL = FILLED_BUILDING_SQL + """, complete AS (
  SELECT *, substr(md5('42:' || time || ':' || itemname || ':' || coalesce(value, '')), 1, 16) AS h FROM filled
  WHERE Occupancy IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND carbonDioxide IS NOT NULL
    AND illuminance IS NOT NULL AND pressure IS NOT NULL
), ranked AS (SELECT *, row_number() OVER (ORDER BY h) - 1 AS i, count(*) OVER () AS n FROM complete)
SELECT id, ts, itemname, temperature, humidity, carbonDioxide, illuminance, pressure,
       CAST(CASE WHEN Occupancy = 'occupied' THEN 1 ELSE 0 END AS INTEGER) AS label,
       CASE WHEN i < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM ranked
"""


def _forest(trees: int = 10, depth: int = 12, seed: int = 7):
    from pyspark.ml.classification import RandomForestClassifier
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", featuresCol="features")


def _occupancy_features(rows: DataFrame) -> DataFrame:
    from sensilab.models.features import as_vector
    return rows.withColumn("features", as_vector(F.array(*[F.col(c) for c in OCCUPANCY_FEATURES])))


def building_occupancy_forest(spark: SparkSession, table_dir: str, trees: int = 10, out: str | None = None) -> DataFrame:
    """Random forest (10 trees) predicting occupancy from filled metrics: fit on the training
    rows, applied to the test rows. The classification report and the training and test accuracy
    are written beside the predictions."""
    from sensilab.session import run_folder

    out = out or run_folder(spark, "building_occupancy_forest")
    rows = _occupancy_features(holdout_rows(table(spark, table_dir, "building_log"))).persist()
    try:
        model = _forest(trees).fit(rows.where(F.col("split") == "train"))
        scored = model.transform(rows).withColumn("prediction", F.col("prediction").cast("int"))
        scored = scored.select("id", "ts", "itemname", "label", "prediction", "split").persist()
        test = scored.where(F.col("split") == "test")
        classification_report(test, "label", "prediction", [0, 1]).coalesce(1).write.mode("errorifexists").json(f"{out}/report")
        scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(
            F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0)).alias("accuracy")).coalesce(1).write.mode(
            "errorifexists").json(f"{out}/accuracy")
        test.drop("split").write.mode("errorifexists").parquet(f"{out}/predictions")
        scored.unpersist()
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/predictions")


LEARNING_FRACTIONS = [0.1, 0.325, 0.55, 0.775, 1.0]


def building_learning_curve(spark: SparkSession, table_dir: str, folds: int = 5, trees: int = 10,
                            parallelism: int = 4) -> DataFrame:
    """Training and validation accuracy of the occupancy forest at five training sizes: for each
    fraction and each of five hash-assigned folds, a forest is fitted on that fraction of the
    other folds' rows and scored on them and on the held-out fold. Fits run concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    rows = _occupancy_features(holdout_rows(table(spark, table_dir, "building_log")).where(F.col("split") == "train"))
    key = [F.col("time"), F.col("itemname"), F.coalesce(F.col("value"), F.lit(""))]
    from sensilab.functions import hash_unit
    rows = rows.select("features", "label", F.floor(hash_unit(5, *key) * folds).cast("int").alias("fold"),
                       hash_unit(6, *key).alias("u")).persist()

    def run(task):
        fraction, fold = task
        train = rows.where((F.col("fold") != fold) & (F.col("u") < fraction))
        model = _forest(trees).fit(train)
        hit = F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))
        tr = model.transform(train).agg(F.count(F.lit(1)).alias("n"), hit.alias("acc")).first()
        va = model.transform(rows.where(F.col("fold") == fold)).agg(hit.alias("acc")).first()
        return (fraction, fold, float(tr["n"]), float(tr["acc"]), None if va["acc"] is None else float(va["acc"]))

    try:
        tasks = [(f, k) for f in LEARNING_FRACTIONS for k in range(folds)]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(run, tasks))
    finally:
        rows.unpersist()
    scores = spark.createDataFrame(results, "fraction double, fold int, n double, train double, val double")
    return scores.groupBy("fraction").agg(F.avg("n").alias("n_train"), F.avg("train").alias("train_mean"),
                                          F.stddev_pop("train").alias("train_sd"), F.avg("val").alias("val_mean"),
                                          F.stddev_pop("val").alias("val_sd"))
