"""Machine health: a network trained on scaled vibration spectra of healthy and broken machines,
and a stream that scores every new full window and publishes a status event."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.models import network
from sensilab.models.network import Layer, NetworkSpec
from sensilab.plans.vibration import AXES, WINDOW_SIZE, array_spectra, count_windows, scaled_examples, window_spectra
from sensilab.session import materialize, run_folder, table
from sensilab.streaming.sources import run_to_end, table_stream
from sensilab.streaming.windows import VIBRATION_SCHEMA, keyed_state, stream_windows

# 3000 scaled spectrum values in, 3000 and 50 ReLU units, one sigmoid output (1 = healthy);
# plain SGD with learning rate 0.01 and gradient norm clipped at 1, 150 epochs of batches of 72.
# Labelled windows are few and the network is large, so one worker trains it, on 20,000 examples (0.5 GB) at most.
HEALTH_SPEC = NetworkSpec(inputs=WINDOW_SIZE, layers=[Layer(3000, "relu"), Layer(50, "relu"), Layer(1, "sigmoid")],
                          loss="binary_crossentropy", optimizer="sgd", learning_rate=0.01, clip_norm=1.0, batch_size=72,
                          epochs=150, epochs_per_round=50, seed=3, workers=1, most_rows=20_000, precision="float32")
CONDITION_LABELS = {"healthy": 1.0, "broken": 0.0}


def labelled_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scaled spectral examples of every full window, labelled by the machine's known condition."""
    examples = scaled_examples(window_spectra(count_windows(table(spark, table_dir, "vibration_points"))))
    machines = table(spark, table_dir, "machines").select("device_id", "condition")
    label = F.when(F.col("condition") == "healthy", 1.0).when(F.col("condition") == "broken", 0.0)
    return examples.join(machines, "device_id", "left").withColumn("label", label)


def train_health(spark: SparkSession, table_dir: str) -> network.Network:
    rows = labelled_examples(spark, table_dir).where(F.col("label").isNotNull())
    rows = rows.withColumn("target", F.array(F.col("label")))
    return network.fit(rows, "features", "target", HEALTH_SPEC)


def window_scores(net: network.Network, examples: DataFrame) -> DataFrame:
    """Health score per window: the mean network output over its three axis examples."""
    scored = examples.withColumn("_s", network.predict_column(net, "features")[0])
    return scored.groupBy("device_id", "window_id").agg(F.avg("_s").alias("score"))


def vibration_health_training(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Train the health network on windows of machines of known condition, save it, and score
    every window of every machine (including those of unknown condition)."""
    out = out or run_folder(spark, "vibration_health_training")
    net = train_health(spark, table_dir)
    network.save(net, spark, f"{out}/model")
    examples = labelled_examples(spark, table_dir)
    labels = examples.groupBy("device_id", "window_id").agg(F.first("condition").alias("condition"), F.first("label").alias("label"))
    scores = window_scores(net, examples).join(labels, ["device_id", "window_id"])
    scores.write.mode("errorifexists").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores").select("device_id", "window_id", "condition", "label", "score")


def _whole(axis: str):
    """Whether an axis of a capture holds a full window of finite numbers."""
    finite = F.forall(axis, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(axis) == WINDOW_SIZE) & finite, F.lit(False))


def vibration_health_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Health of a fleet's machines by their vibration captures: the network learns from labelled captures
    and scores all of them, labelled or not.

    A fifth of the machines, chosen by a hash, is kept for testing with all their captures (``split``). Captures
    that broke off early or miss samples get no score."""
    captures = table(spark, table_dir, "machine_captures")
    usable = captures.where(_whole("x") & _whole("y") & _whole("z"))
    label = F.when(F.col("condition") == "healthy", 1.0).when(F.col("condition") == "broken", 0.0)
    share = F.conv(F.substring(F.md5(F.concat(F.lit("0:"), "device_id")), 1, 8), 16, 10).cast("double") / 2**32
    facts = usable.select("capture_id", F.when(label.isNotNull(), F.when(share >= 0.8, "test").otherwise("train")).alias("split"),
                          F.array(label).alias("target"))
    examples = materialize(scaled_examples(array_spectra(
        usable.select("device_id", F.col("capture_id").alias("window_id"), *AXES))))
    train = examples.join(facts.where("split = 'train'"), F.col("window_id") == F.col("capture_id"))
    net = network.fit(train, "features", "target", HEALTH_SPEC)
    scores = window_scores(net, examples).select(F.col("window_id").alias("capture_id"), "score")
    return (captures.select("capture_id", "device_id", "condition").join(facts.drop("target"), "capture_id", "left")
            .join(scores, "capture_id", "left").withColumn("healthy", F.col("score") >= 0.5))


def status_events(scores: DataFrame) -> DataFrame:
    """One outbound status event per window: {"healthy": "<score>"} with the score as text."""
    payload = F.to_json(F.struct(F.col("score").cast("string").alias("healthy")))
    return scores.select("device_id", "window_id", F.lit("status").alias("event_type"), "score", payload.alias("payload"))


def vibration_health_stream(spark: SparkSession, table_dir: str, out: str | None = None, model_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every full vibration window arriving on the stream with the health network and
    publish a status event per window. The network is loaded from ``model_path`` or trained on
    the stored recordings first; events are written per batch id, so replays are idempotent."""
    out = out or run_folder(spark, "vibration_health_stream")
    net = network.load(spark, model_path) if model_path else train_health(spark, table_dir)
    points = table_stream(spark, table_dir, "vibration_points", VIBRATION_SCHEMA, max_files_per_trigger)

    def publish(windows: DataFrame, batch_id: int) -> None:
        events = status_events(window_scores(net, scaled_examples(window_spectra(windows))))
        events.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")

    with keyed_state(spark):
        query = (stream_windows(points).writeStream.foreachBatch(publish).option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(f"{out}/events").drop("batch")
