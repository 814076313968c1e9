"""Count windows on a stream: buffer points per machine and emit every full window once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensilab.plans.vibration import WINDOW_SIZE
from sensilab.session import run_folder
from sensilab.streaming.sources import run_to_end, table_stream

VIBRATION_SCHEMA = "device_id string, seq bigint, ts timestamp, x double, y double, z double"
WINDOW_SCHEMA = "device_id string, window_id bigint, pos int, seq bigint, x double, y double, z double"
POINT = np.dtype([("seq", np.int64), ("x", float), ("y", float), ("z", float)])
#: Consecutive seqs whose arrival is recorded in one entry of the state, a bit for each.
BLOCK = 4096


class CountWindows(StatefulProcessor):
    """Emit every full window of a device's ``size`` lowest waiting seqs, each seq once.

    The state of a device has three parts, so that a batch reads and writes only what its points touch. ``waiting`` lists the
    points of no window yet; new ones are appended, and the list is read only when a window is full. ``seen`` records all seqs
    that have arrived, block by block, so a re-sent point is recognised however late it comes. ``progress`` holds two counts."""

    def __init__(self, size: int = WINDOW_SIZE):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "next_window bigint, waiting bigint")
        self.waiting = handle.getListState("waiting", "points binary")
        self.seen = handle.getMapState("seen", "block bigint", "arrived binary")

    def _first_arrivals(self, points: np.ndarray) -> np.ndarray:
        """The points whose seq hasn't arrived before, in order of seq."""
        points = points[np.unique(points["seq"], return_index=True)[1]]
        blocks, places = np.divmod(points["seq"], BLOCK)
        fresh = np.ones(len(points), bool)
        for block in np.unique(blocks):
            here = np.flatnonzero(blocks == block)
            known = self.seen.getValue((int(block),)) if self.seen.containsKey((int(block),)) else None
            arrived = np.unpackbits(np.frombuffer(known[0], np.uint8)) if known else np.zeros(BLOCK, np.uint8)
            fresh[here] = arrived[places[here]] == 0
            if fresh[here].any():
                arrived[places[here]] = 1
                self.seen.updateValue((int(block),), (np.packbits(arrived).tobytes(),))
        return points[fresh]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batches = [batch[list(POINT.names)].astype(dict(POINT.descr)).to_records(index=False).astype(POINT) for batch in rows]
        points = self._first_arrivals(np.concatenate(batches))
        if not len(points):
            return
        next_window, waiting = self.progress.get() if self.progress.exists() else (0, 0)
        full, left = divmod(waiting + len(points), self.size)
        self.progress.update((int(next_window + full), int(left)))
        if not full:
            self.waiting.appendValue((points.tobytes(),))
            return
        if waiting:
            points = np.concatenate([np.frombuffer(old[0], POINT) for old in self.waiting.get()] + [points])
            points = points[np.argsort(points["seq"])]
        self.waiting.clear()
        if left:
            self.waiting.appendValue((points[-left:].tobytes(),))
        place = np.arange(full * self.size)
        yield pd.DataFrame({"device_id": key[0], "window_id": next_window + place // self.size, "pos": (place % self.size).astype(np.int32),
                            **{name: points[name][:len(place)] for name in POINT.names}})


def stream_windows(points: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Full count windows of a point stream, per device, with checkpointed state. Start the query within `keyed_state`."""
    return points.groupBy("device_id").transformWithStateInPandas(CountWindows(size), WINDOW_SCHEMA, "Append", "None")


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which reads and writes single entries."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def vibration_window_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream vibration points and write every full 3000-point window once. Windows are written
    to folders keyed by batch id (replays overwrite their own folder) and the buffer state lives
    in the checkpoint, so a restart neither loses nor repeats a window."""
    out = out or run_folder(spark, "vibration_window_stream")
    points = table_stream(spark, table_dir, "vibration_points", VIBRATION_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")

    with keyed_state(spark):
        query = (stream_windows(points).writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(WINDOW_SCHEMA + ", batch bigint").parquet(f"{out}/windows").drop("batch")
