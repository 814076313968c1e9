"""Sonar classifier: a dense network trained data-parallel, scored on executors, saved and
reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions import hash_unit
from sensilab.models import network
from sensilab.models.network import Layer, NetworkSpec
from sensilab.operators.stats import classification_report
from sensilab.plans.sonar import N_FEATURES, sonar_rows
from sensilab.session import run_folder, table

# 60 inputs, 60 linear units, 64 ReLU units and two sigmoid outputs (one per label), Adam,
# 50 epochs of batches of 64.
SONAR_SPEC = NetworkSpec(inputs=N_FEATURES, layers=[Layer(60, "linear"), Layer(64, "relu"), Layer(2, "sigmoid")],
                         loss="binary_crossentropy", optimizer="adam", learning_rate=0.001, batch_size=64, epochs=50,
                         epochs_per_round=10, seed=42)


def labelled_sonar(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = sonar_rows(table(spark, table_dir, "sonar_lines"))
    split = F.when(hash_unit(0, F.col("line_id")) < 0.8, F.lit("train")).otherwise(F.lit("test"))
    target = F.array(*[F.when(F.col("label_index") == i, 1.0).otherwise(0.0) for i in range(2)])
    return rows.withColumn("split", split).withColumn("target", target)


def train_sonar(spark: SparkSession, table_dir: str) -> network.Network:
    data = labelled_sonar(spark, table_dir)
    return network.fit(data.where(F.col("split") == "train"), "features", "target", SONAR_SPEC)


def score(net: network.Network, rows: DataFrame) -> DataFrame:
    """Output activations and the predicted class (the larger output) of every row."""
    out = rows.withColumn("_out", network.predict_column(net, "features"))
    return out.withColumn("prediction", F.when(F.col("_out")[1] > F.col("_out")[0], 1).otherwise(0).cast("int"))


def sonar_network_scoring(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Train the sonar network on the training part, save it, score every row on executors and
    write accuracy, precision, recall and F1 of the test part beside the scores."""
    out = out or run_folder(spark, "sonar_network_scoring")
    net = train_sonar(spark, table_dir)
    network.save(net, spark, f"{out}/model")
    scored = score(net, labelled_sonar(spark, table_dir)).select("line_id", "label_index", "prediction", "split")
    scored.write.mode("errorifexists").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    classification_report(scores.where(F.col("split") == "test"), "label_index", "prediction", [0, 1]).coalesce(1).write.mode(
        "errorifexists").json(f"{out}/report")
    return scores


def sonar_model_round_trip(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Save the trained network, reload it in a new session and score every parsed row with both;
    ``before`` and ``after`` are the probabilities of class 1."""
    out = out or run_folder(spark, "sonar_model_round_trip")
    net = train_sonar(spark, table_dir)
    network.save(net, spark, f"{out}/model")
    fresh = spark.newSession()
    reloaded = network.load(fresh, f"{out}/model")
    rows = sonar_rows(table(spark, table_dir, "sonar_lines"))
    before = rows.select("line_id", network.predict_column(net, "features")[1].alias("before"))
    after = sonar_rows(table(fresh, table_dir, "sonar_lines")).select("line_id", network.predict_column(reloaded, "features")[1].alias("after"))
    before.write.mode("errorifexists").parquet(f"{out}/before")
    after.write.mode("errorifexists").parquet(f"{out}/after")
    return spark.read.parquet(f"{out}/before").join(spark.read.parquet(f"{out}/after"), "line_id")
