"""The queue of phone messages: exact release times, limited batches, and restarts without loss or repeats."""

from __future__ import annotations

import datetime
import shutil

from pyspark.sql import functions as F

from sensilab.session import run_folder
from sensilab.sources import queue
from sensilab.streaming import throttle
from tests.conftest import duck
from tests.helpers import assert_same_rows


def batches(spark, out: str) -> list[int]:
    return [r["count"] for r in spark.read.parquet(f"{out}/released").groupBy("batch").count().orderBy("batch").collect()]


def test_release_times_equal_reference_sql(spark, data_root, monkeypatch):
    monkeypatch.setattr(queue, "SEGMENT", 700)
    folder, out = f"{data_root}/odd", run_folder(spark, "test-throttle")
    got = throttle.phone_motion_throttle(spark, folder, out, messages_per_batch=2500)
    want = duck(folder).execute(throttle.PHONE_MOTION_THROTTLE_SQL).fetchall()
    assert_same_rows(got.collect(), want)
    sizes = batches(spark, out)
    assert len(sizes) > 2 and max(sizes) == 2500 and sum(sizes) == len(want)


def test_burst_waits_and_a_restart_goes_on(spark, tmp_path):
    """Invented messages: a burst of 50 within a second, a pause, and more that arrive while the job is stopped."""
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    arrivals = [start + datetime.timedelta(milliseconds=20 * k) for k in range(50)] + [start + datetime.timedelta(seconds=60)] * 3

    def deliver(name: str, first: int, times: list[datetime.datetime]) -> None:
        rows = [(first + k, "phone", f"ph-{k % 4}", "accel", "json", t, t, 1, '{"d":{"ax":1}}') for k, t in enumerate(times)]
        events = spark.createDataFrame(rows + rows[:5], "event_id long, device_type string, device_id string, event_type string, format string, "
                                                        "ts timestamp, received timestamp, recording_id long, payload string")
        events.coalesce(1).write.mode("append").parquet(str(tmp_path / "device_events.parquet"))

    def expected(times: list[datetime.datetime]) -> list[tuple]:
        left: list[datetime.datetime] = []
        for t in times:
            left.append(max(t, left[-1] + datetime.timedelta(milliseconds=100)) if left else t)
        return [(k, left[k].replace(tzinfo=None), sum(x > t for x in left[:k])) for k, t in enumerate(times)]

    def run() -> list[tuple]:
        rows = throttle.phone_motion_throttle(spark, str(tmp_path), out, messages_per_batch=20).orderBy("event_id")
        return [tuple(r) for r in rows.select("event_id", F.col("released").cast("timestamp_ntz"), "waiting").collect()]

    out = run_folder(spark, "test-throttle")
    deliver("first", 0, arrivals)
    assert run() == expected(arrivals)
    assert batches(spark, out) == [20, 20, 13]
    assert run() == expected(arrivals)  # nothing new, nothing repeated
    more = [start + datetime.timedelta(seconds=60, milliseconds=10 * k) for k in range(30)]
    deliver("more", len(arrivals), more)
    assert run() == expected(arrivals + more)
    assert batches(spark, out) == [20, 20, 13, 20, 10]
    # A stop after a batch was written and before it was marked as done: the batch is written again.
    commits = out.removeprefix("file:") + "/checkpoint/commits"
    for name in ("4", ".4.crc"):
        shutil.move(f"{commits}/{name}", str(tmp_path / name))
    assert run() == expected(arrivals + more) and batches(spark, out) == [20, 20, 13, 20, 10]


def test_a_batch_reads_only_the_batch_before(spark, data_root, monkeypatch):
    read = []
    rows = throttle.stored_rows
    monkeypatch.setattr(throttle, "stored_rows", lambda spark, path, schema: read.append(path) or rows(spark, path, schema))
    out = run_folder(spark, "test-throttle")
    throttle.phone_motion_throttle(spark, f"{data_root}/odd", out, messages_per_batch=2500)
    assert read.count(f"{out}/released") == 2 and f"{out}/released/batch=0" in read
