"""Convergence checks: the training loss per iteration, round or epoch of the iterative models."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.models import network
from sensilab.plans import health, newswire, shake, sonar_model

LOSS_SCHEMA = "model string, step int, loss double"


def _rows(spark: SparkSession, model: str, losses) -> DataFrame:
    return spark.createDataFrame([(model, i + 1, float(v)) for i, v in enumerate(losses)], LOSS_SCHEMA)


def model_loss_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training loss per step of each iterative model: the logistic regression's objective per
    iteration, the boosted trees' log loss per round, and each network's mean loss per epoch."""
    parts = []
    motion = shake.labelled_motion(spark, table_dir)
    train = motion.where(F.col("split") == "train").persist()
    try:
        lr = LogisticRegression(maxIter=200, regParam=0.2, elasticNetParam=0.8).fit(train)
        parts.append(_rows(spark, "shake_logistic_regression", lr.summary.objectiveHistory))
        gbt = GBTClassifier(maxIter=10, seed=0).fit(train)
        parts.append(_rows(spark, "shake_gbt_classifier", gbt.evaluateEachIteration(train)))
    finally:
        train.unpersist()
    parts.append(network.history_frame(spark, sonar_model.train_sonar(spark, table_dir), "sonar_network"))
    news = newswire.train_topic_network(spark, table_dir)
    if news is not None:
        parts.append(network.history_frame(spark, news, "newswire_topic_network"))
    parts.append(network.history_frame(spark, health.train_health(spark, table_dir), "vibration_health_network"))
    return reduce(DataFrame.unionByName, parts)
