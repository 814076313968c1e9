"""Wrist accelerometer readings labelled by activity: class energy and its regression, label
coding, train/test split, model features and a tuned two-activity classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions import hash_unit
from sensilab.models.features import as_vector, frequency_index, one_hot_drop_last, p_normalized
from sensilab.session import run_folder, table
from sensilab.sources.files import read_labelled_tree

AXES = ["x", "y", "z"]
READING_SCHEMA = "x int, y int, z int"


def readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return table(spark, table_dir, "activity_readings")


def class_energy(df: DataFrame) -> DataFrame:
    """Per class sqrt(sum x^2 + sum y^2 + sum z^2) in doubles (each sum skips its nulls)."""
    sq = [F.sum(F.col(a).cast("double") * F.col(a).cast("double")) for a in AXES]
    return df.groupBy("class").agg(F.sqrt(sum((F.coalesce(s, F.lit(0.0)) for s in sq), F.lit(0.0))).alias("label"))


def with_class_energy(df: DataFrame) -> DataFrame:
    """Every reading with its class energy as ``label``; the per-class table is tiny, so AQE
    broadcasts it at run time."""
    return df.join(class_energy(df), "class").select("source", "line", "class", *AXES, "label")


def activity_class_energy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading with its activity class's signal energy, the regression target."""
    return with_class_energy(readings(spark, table_dir))


def activity_class_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequency-ranked activity class index."""
    return frequency_index(readings(spark, table_dir), "class", "classIndex")


def with_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """Reproducible split of readings by the hash of (source, line)."""
    u = hash_unit(seed, F.col("source"), F.col("line"))
    return df.withColumn("split", F.when(u >= train_fraction, F.lit("test")).otherwise(F.lit("train")))


def activity_train_test_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """80/20 train/test split of readings, stable across runs and engines."""
    return with_split(readings(spark, table_dir)).select("source", "line", "class", "split")


def feature_rows(df: DataFrame) -> DataFrame:
    """Model features of complete readings: class index, one-hot class (k - 1 slots), raw axes and
    L1-normalised axes."""
    index = frequency_index(df, "class", "classIndex")
    k = index.agg(F.count(F.lit(1)).alias("_k"))
    coded = df.join(index.select("class", "classIndex"), "class").crossJoin(F.broadcast(k))
    return coded.select("source", "line", "class", "classIndex",
                        one_hot_drop_last(F.col("classIndex"), F.col("_k")).alias("categoryVec"),
                        F.array(*[F.col(a).cast("double") for a in AXES]).alias("features"),
                        p_normalized(AXES, 1.0).alias("features_norm"))


def activity_feature_prep(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Model features of the readings, saved as Parquet; readings with a missing axis go to a
    quarantine folder instead."""
    out = out or run_folder(spark, "activity_feature_prep")
    df = readings(spark, table_dir)
    complete = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    df.where(~complete).withColumn("reason", F.lit("missing axis")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    feature_rows(df.where(complete)).write.mode("errorifexists").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def activity_energy_regression(spark: SparkSession, table_dir: str, max_iter: int = 10, reg: float = 0.3,
                               elastic_net: float = 0.8) -> DataFrame:
    """Elastic-net linear regression of class energy on the raw axes, with R squared."""
    rows = activity_class_energy(spark, table_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    data = rows.select(as_vector(F.array(*[F.col(a).cast("double") for a in AXES])).alias("features"), "label").persist()
    try:
        model = LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net).fit(data)
    finally:
        data.unpersist()
    coef = [float(c) for c in model.coefficients]
    scored = model.transform(rows.select(as_vector(F.array(*[F.col(a).cast("double") for a in AXES])).alias("features"), "label"))
    fit = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("_mean"),
                     F.sum((F.col("label") - F.col("prediction")) ** 2).alias("_sse"),
                     F.sum(F.col("label") * F.col("label")).alias("_ss"))
    sst = F.col("_ss") - F.col("n") * F.col("_mean") * F.col("_mean")
    return fit.select("n", (F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
                      F.lit(coef[0]).alias("coef_x"), F.lit(coef[1]).alias("coef_y"), F.lit(coef[2]).alias("coef_z"),
                      F.lit(float(model.intercept)).alias("intercept"))


# The two activities compared by the tuned classifier.
GRID_CLASSES = ["Phone_call", "Stand_up"]
GRID_P = [1.0, 2.0, 10.0]
GRID_BINS = [2, 4, 8, 16]
GRID_DEPTH = [2, 4, 8, 16]
# A fit is many short jobs, so small tables are faster in few tasks.
ROWS_PER_TASK = 100_000


def weighted_readings(df: DataFrame, by: list[str]) -> DataFrame:
    """The different readings of each group with their number as ``weight``. Axes are whole numbers in a narrow range, so
    readings repeat often, and a model learns the same from one row of weight n as from n equal rows."""
    return df.groupBy(*by, *AXES).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def activity_gbt_grid_search(spark: SparkSession, table_dir: str, folds: int = 4, parallelism: int = 8) -> DataFrame:
    """Cross-validated grid search of boosted trees (10 rounds) over the normalising p-norm,
    maximum bins and depth for two activities; the best setting (highest mean F1, ties to the
    smaller p, bins, depth) is refitted on the training part and scored on the test part. Equal
    readings enter as one weighted row."""
    df = with_split(readings(spark, table_dir).where(F.col("class").isin(*GRID_CLASSES)))
    df = df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    index = frequency_index(df, "class", "label")
    data = weighted_readings(df.withColumn("fold", F.floor(hash_unit(7, F.col("source"), F.col("line")) * folds).cast("int")),
                             ["split", "fold", "class"]).join(F.broadcast(index.select("class", "label")), "class").select(
        "split", "label", "fold", "weight", as_vector(F.array(*[F.col(a).cast("double") for a in AXES])).alias("raw")).persist()
    schema = "p double, max_bins int, max_depth int, mean_f1 double, best boolean, test_accuracy double"
    try:
        data = data.coalesce(1 + data.count() // ROWS_PER_TASK)
        train = data.where(F.col("split") == "train")
        if train.limit(1).count() == 0 or data.select("label").distinct().count() < 2:
            return spark.createDataFrame([], schema)
        norm = Normalizer(inputCol="raw", outputCol="features")
        gbt = GBTClassifier(maxIter=10, seed=0, weightCol="weight")
        grid = (ParamGridBuilder().addGrid(norm.p, GRID_P).addGrid(gbt.maxBins, GRID_BINS)
                .addGrid(gbt.maxDepth, GRID_DEPTH).build())
        cv = CrossValidator(estimator=Pipeline(stages=[norm, gbt]), estimatorParamMaps=grid,
                            evaluator=MulticlassClassificationEvaluator(metricName="f1", weightCol="weight"),
                            numFolds=folds, foldCol="fold", parallelism=parallelism)
        cv_model = cv.fit(train)
        settings = [(float(m[norm.p]), int(m[gbt.maxBins]), int(m[gbt.maxDepth]), float(f))
                    for m, f in zip(grid, cv_model.avgMetrics)]
        best = max(settings, key=lambda s: (s[3], -s[0], -s[1], -s[2]))
        test = cv_model.bestModel.transform(data.where(F.col("split") == "test"))
        hit = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0)
        acc = test.agg((F.sum(hit) / F.sum("weight")).alias("acc"))
        rows = spark.createDataFrame(
            [(p, b, d, f, (p, b, d) == best[:3]) for p, b, d, f in settings],
            "p double, max_bins int, max_depth int, mean_f1 double, best boolean")
        return rows.crossJoin(acc).select("p", "max_bins", "max_depth", "mean_f1", "best",
                                          F.when(F.col("best"), F.col("acc")).alias("test_accuracy"))
    finally:
        data.unpersist()


def read_activity_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a ``root/<class>/<source>`` tree of space-separated 'x y z' lines; folders without an
    underscore in their name are skipped."""
    return read_labelled_tree(spark, root, READING_SCHEMA, " ", "*_*").select("source", "line", "class", *AXES)


# Reference SQL (DuckDB dialect) over a view named activity_readings.
ACTIVITY_CLASS_ENERGY_SQL = """
WITH e AS (SELECT class, sqrt(coalesce(sum(CAST(x AS DOUBLE) * x), 0) + coalesce(sum(CAST(y AS DOUBLE) * y), 0)
                              + coalesce(sum(CAST(z AS DOUBLE) * z), 0)) AS label FROM activity_readings GROUP BY class)
SELECT source, line, class, x, y, z, label FROM activity_readings JOIN e USING (class)
"""

ACTIVITY_CLASS_INDEX_SQL = """
SELECT class, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, encode(class)) - 1 AS DOUBLE) AS classIndex
FROM activity_readings GROUP BY class
"""

ACTIVITY_TRAIN_TEST_SPLIT_SQL = """
SELECT source, line, class,
       CASE WHEN CAST(('0x' || substr(md5('0:' || source || ':' || CAST(line AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 >= 0.8
            THEN 'test' ELSE 'train' END AS split
FROM activity_readings
"""


def activity_equal_axes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings whose x and y are equal, a sign of coupled axes. Nulls never match; repeated readings count once."""
    readings = table(spark, table_dir, "activity_readings").where(F.col("x") == F.col("y"))
    return readings.select("source", "line", "class", "x", "y", "z").dropDuplicates(["source", "line"])


# Reference SQL (DuckDB dialect) over a view named activity_readings.
ACTIVITY_EQUAL_AXES_SQL = """
SELECT DISTINCT ON (source, line) source, line, class, x, y, z FROM activity_readings WHERE x = y
"""
