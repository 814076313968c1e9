"""Tables merged from micro-batches keep their rows through snapshots, repeated batches and crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensilab.session import run_folder
from sensilab.streaming import devices, feed
from sensilab.streaming.merged import MergedTable, complete_folders
from tests.conftest import duck
from tests.helpers import assert_same_rows
from tests.test_streams import feed_folder


def highest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_reads_cost_one_snapshot_and_the_changes_since(spark):
    table = MergedTable(run_folder(spark, "test_merged"), "key string, value bigint", "key", highest, every=3)
    assert table.read(spark).count() == 0
    want = {}
    for batch_id in range(8):
        rows = [("a", 100 - batch_id), ("b", batch_id), (None, batch_id), (f"new {batch_id}", 1)]
        for key, value in rows:
            want[key] = max(value, want.get(key, value))
        for _ in range(1 + (batch_id in (2, 4))):  # batches that a restart repeats
            table.write(spark.createDataFrame(rows, table.schema), batch_id)
        assert dict(map(tuple, table.read(spark).collect())) == want
        snapshot, changes = table.parts(spark)
        assert len(snapshot) == (batch_id >= 2) and len(changes) == (batch_id + 1) % 3
    old = table.superseded(spark)
    assert len(old) == 6 + 2 and not {*snapshot, *changes} & set(old)


def test_crash_while_a_snapshot_is_written(spark):
    folder = run_folder(spark, "test_merged_crash")
    table = MergedTable(folder, "key string, value bigint", "key", highest, every=2)
    table.write(spark.createDataFrame([("a", 1), ("b", 5)], table.schema), 0)
    # Half a snapshot: files of a write that never ended.
    spark.createDataFrame([("a", 99)], table.schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/snapshots/last=1/half")
    assert complete_folders(spark, f"{folder}/snapshots/last=*/*") == []
    table.write(spark.createDataFrame([("a", 3)], table.schema), 1)
    assert dict(map(tuple, table.read(spark).collect())) == {"a": 3, "b": 5}
    assert len(table.parts(spark)[0]) == 1 and table.parts(spark)[1] == []


def test_washer_feed_through_snapshots_and_a_restart(spark, sf001, monkeypatch):
    monkeypatch.setattr(feed, "washer_target", lambda out: MergedTable(out, feed.WASHER_SCHEMA, "_id", feed.latest_revisions, every=2))
    folder, later = feed_folder(spark, sf001, ["washer_docs"], parts=5, keep=3)
    out = run_folder(spark, "test_feed_snapshots")
    feed.washer_feed_upsert(spark, folder, out)
    for source, target in later:
        spark.read.parquet(source).coalesce(1).write.parquet(target)
    target = feed.washer_feed_upsert(spark, folder, out)
    docs = spark.read.parquet(f"{sf001}/washer_docs.parquet")
    want = feed.latest_revisions(docs.where(feed.revision_number("_rev").isNotNull()))
    assert_same_rows(target.collect(), want.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_board_equals_reference_sql(spark, data_root, folder):
    tables, _ = feed_folder(spark, f"{data_root}/{folder}", ["device_events"], parts=3)
    got = devices.thermostat_status_board(spark, tables)
    assert_same_rows(got.collect(), duck(f"{data_root}/{folder}").execute(devices.THERMOSTAT_STATUS_BOARD_SQL).fetchall())


def test_status_board_keeps_what_a_message_leaves_out(spark):
    # Messages made up for the test.
    says = [(1, 10, '{"d": {"temp": "21.5", "humidity": 40, "location": {"longitude": 1, "latitude": 2}}}'),
            (2, 30, '{"d": {"temp": null, "location": {"longitude": 9}}}'), (3, 20, '{"d": {"temp": 19, "humidity": "wet", "location": "hall"}}'),
            (4, 20, '{"d": {"temp": 18}}'), (5, 40, '{"d": 7}'), (6, 50, "no JSON"), (7, None, '{"d": {"temp": 99}}')]
    events = spark.createDataFrame(says, "event_id long, s long, payload string").select(
        "event_id", "payload", F.timestamp_seconds("s").alias("ts"), F.lit("thermostat").alias("device_type"),
        F.lit("status").alias("event_type"), F.lit("th-1").alias("device_id"))
    row = devices.latest_states(devices.thermostat_states(events)).select(
        F.unix_seconds("updated"), "temp.temp", "humidity.humidity", "place.longitude", "place.latitude").first()
    assert tuple(row) == (30, 18.0, 40.0, 1.0, 2.0)
