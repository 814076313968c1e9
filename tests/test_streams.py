"""Streaming jobs equal their batch form across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensilab.plans import devices, vibration
from sensilab.session import run_folder
from sensilab.streaming import devices as device_streams
from sensilab.streaming import feed, windows


def feed_folder(spark, sf001, names, parts=3, keep=None):
    """A table folder whose streamed tables arrive as ``parts`` files ``<name>-<i>.parquet``;
    only the first ``keep`` files are placed now, the rest are returned to be added later."""
    folder = tempfile.mkdtemp(prefix="sensilab-stream-")
    later = []
    for name in ("recordings", "machines"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    for name in names:
        tmp = tempfile.mkdtemp(prefix="sensilab-parts-")
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(parts).write.mode("overwrite").parquet(f"{tmp}/t")
        files = sorted(p for p in os.listdir(f"{tmp}/t") if p.endswith(".parquet"))
        for i, part in enumerate(files):
            target = f"{folder}/{name}-{i}.parquet"
            if keep is None or i < keep:
                shutil.copy(f"{tmp}/t/{part}", target)
            else:
                later.append((f"{tmp}/t/{part}", target))
    return folder, later


def test_streams_over_several_batches_and_a_restart(spark, sf001):
    folder, later = feed_folder(spark, sf001, ["device_events", "washer_docs", "vibration_points"], parts=3, keep=2)
    motion_out, feed_out, window_out = (run_folder(spark, n) for n in ("t_motion", "t_feed", "t_windows"))
    device_streams.phone_motion_ingest(spark, folder, motion_out)
    feed.washer_feed_upsert(spark, folder, feed_out)
    windows.vibration_window_stream(spark, folder, window_out)
    for src, target in later:  # new files arrive while the jobs are stopped
        shutil.copy(src, target)
    motion = device_streams.phone_motion_ingest(spark, folder, motion_out)
    target = feed.washer_feed_upsert(spark, folder, feed_out)
    streamed = windows.vibration_window_stream(spark, folder, window_out)
    batch_motion = devices.motion_table(spark, sf001)
    assert motion.count() == batch_motion.count() and motion.subtract(batch_motion).count() == 0
    docs = spark.read.parquet(f"{sf001}/washer_docs.parquet")
    batch_target = feed.latest_revisions(docs.where(feed.revision_number("_rev").isNotNull()))
    assert target.count() == batch_target.count() and target.subtract(batch_target).count() == 0
    assert spark.read.parquet(f"{feed_out}/changes").select("batch").distinct().count() == 3
    batch_windows = vibration.vibration_count_windows(spark, sf001)
    pts = spark.read.parquet(f"{sf001}/vibration_points.parquet").select("device_id", "seq").distinct()
    per_device = pts.groupBy("device_id").count().collect()
    assert streamed.count() == sum(r["count"] // 3000 for r in per_device) * 3000
    assert streamed.groupBy("device_id", "window_id").agg(F.countDistinct("seq").alias("n")).where("n != 3000").count() == 0
    assert streamed.groupBy("device_id", "seq").count().where("count > 1").count() == 0
    assert batch_windows.count() == streamed.count()


def test_motion_ingest_equals_batch_and_survives_restart(spark, sf001):
    out = run_folder(spark, "test_motion")
    first = device_streams.phone_motion_ingest(spark, sf001, out)
    again = device_streams.phone_motion_ingest(spark, sf001, out)  # restart: nothing new, nothing repeated
    batch = devices.motion_table(spark, sf001)
    assert first.count() == again.count() == batch.count()
    assert again.subtract(batch).count() == 0 and batch.subtract(again).count() == 0
    assert spark.read.json(f"{out}/debug").count() == batch.count()


def test_thermostat_alert_boundary(spark, sf001):
    alerts = device_streams.thermostat_alerts(spark, sf001)
    rows = {r["temp"]: (r["level"], r["message"]) for r in alerts.where(F.col("temp").isin(39.9, 40.0, 40.1)).collect()}
    assert rows[40.0] == ("safe", "Temperature (40) within safe limits")
    assert rows[40.1] == ("critical", "Temperature (40.1) critical")
    assert rows[39.9][0] == "safe"
    assert alerts.count() == alerts.select("event_id").distinct().count()


def test_archive_holds_each_event_once(spark, sf001):
    out = run_folder(spark, "test_archive")
    archived = device_streams.device_event_archive(spark, sf001, out)
    again = device_streams.device_event_archive(spark, sf001, out)
    n = spark.read.parquet(f"{sf001}/device_events.parquet").select("event_id").distinct().count()
    assert archived.count() == again.count() == n
    assert archived.where(F.col("day") != F.to_date(F.col("received"))).count() == 0


def test_feed_upsert_equals_batch(spark, sf001):
    target = feed.washer_feed_upsert(spark, sf001)
    batch = feed.latest_revisions(spark.read.parquet(f"{sf001}/washer_docs.parquet").where(feed.revision_number("_rev").isNotNull()))
    assert target.count() == batch.count()
    assert target.subtract(batch).count() == 0


def test_window_stream_equals_batch_windows(spark, sf001):
    streamed = windows.vibration_window_stream(spark, sf001)
    batch = vibration.vibration_count_windows(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.subtract(batch).count() == 0


class Entries(dict):
    """One state variable of a single device, held in memory."""

    def exists(self):
        return None in self

    def get(self):
        return self[None] if None in self else []

    def update(self, value):
        self[None] = value

    def appendValue(self, value):
        self.setdefault(None, []).append(value)

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self[key]

    def updateValue(self, key, value):
        self[key] = value


def test_window_emitter_across_batches():
    class Handle:
        def getValueState(self, *_):
            return Entries()

        getListState = getMapState = getValueState

    windows_of_four = windows.CountWindows(4)
    windows_of_four.init(Handle())

    def emit(*seqs):
        batch = pd.DataFrame({"seq": seqs, "x": [float(s) for s in seqs], "y": 0.0, "z": 0.0})
        return list(windows_of_four.handleInputRows(("m",), iter([batch]), None))

    def waiting():
        return sorted(int(s) for points, in windows_of_four.waiting.get() for s in np.frombuffer(points, windows.POINT)["seq"])

    assert emit(5, 1, 2) == []
    second, = emit(3, 2, 9, 4, 6)
    assert list(second["seq"]) == list(second["x"]) == [1, 2, 3, 4] and list(second["window_id"]) == [0] * 4
    late, = emit(0, 7)
    assert list(late["seq"]) == [0, 5, 6, 7] and list(late["window_id"]) == [1] * 4 and list(late["pos"]) == [0, 1, 2, 3]
    assert waiting() == [9]
    assert emit(3, 10, 11) == [] and waiting() == [9, 10, 11]
    assert emit(10, 0, 7) == [] and waiting() == [9, 10, 11]
    far, = emit(-1, 5000, 9000, 8, 5000)
    assert list(far["seq"]) == [-1, 8, 9, 10] and waiting() == [11, 5000, 9000]


def test_streams_read_folders_and_empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sensilab-folders-")
    shutil.copy(f"{sf001}/recordings.parquet", f"{folder}/recordings.parquet")
    events = spark.read.parquet(f"{sf001}/device_events.parquet")
    events.repartition(2).write.parquet(f"{folder}/device_events.parquet")
    alerts = device_streams.thermostat_alerts(spark, folder)
    assert alerts.count() == device_streams.thermostat_alerts(spark, sf001).count() > 0
    empty = tempfile.mkdtemp(prefix="sensilab-empty-")
    shutil.copy(f"{sf001}/recordings.parquet", f"{empty}/recordings.parquet")
    events.limit(0).write.parquet(f"{empty}/device_events.parquet")
    for job in (device_streams.thermostat_alerts, device_streams.phone_motion_ingest, device_streams.device_event_archive):
        got = job(spark, empty)
        assert got.count() == 0 and got.columns == job(spark, sf001).columns


def test_motion_ingest_keeps_the_tap_whole_after_a_crash(spark, sf001, monkeypatch):
    out = run_folder(spark, "test_crash")
    insert = device_streams.insert_new

    def insert_then_stop(*args):
        insert(*args)
        raise RuntimeError("stopped after the store was written")

    monkeypatch.setattr(device_streams, "insert_new", insert_then_stop)
    try:
        device_streams.phone_motion_ingest(spark, sf001, out)
    except Exception:
        pass
    monkeypatch.setattr(device_streams, "insert_new", insert)
    again = device_streams.phone_motion_ingest(spark, sf001, out)
    assert again.count() == spark.read.json(f"{out}/debug").count() == devices.motion_table(spark, sf001).count()


@pytest.mark.parametrize("job", [device_streams.thermostat_alerts, device_streams.phone_motion_ingest,
                                 device_streams.device_event_archive, windows.vibration_window_stream])
def test_small_files_share_a_batch(spark, sf001, job):
    folder, _ = feed_folder(spark, sf001, ["device_events", "vibration_points"], parts=3)
    together, apart = (run_folder(spark, "test_batches") for _ in range(2))
    rows = job(spark, folder, together).count()
    assert rows == job(spark, folder, apart, max_files_per_trigger=1).count() > 0
    done = [len([n for n in os.listdir(f"{out.removeprefix('file:')}/checkpoint/commits") if n.isdigit()]) for out in (together, apart)]
    assert done[0] < done[1]
