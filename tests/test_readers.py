"""Readers and parsers on small hand-made inputs with odd rows."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from sensilab.plans.activity import read_activity_tree
from sensilab.plans.devices import parse_motion, thermostat_alerts_of
from sensilab.plans.sonar import parse_lines, sonar_rows
from sensilab.sources.files import read_documents, read_json_arrays, write_documents, write_single_file


def test_labelled_tree_keeps_names_lines_and_skips_folders(spark):
    root = tempfile.mkdtemp(prefix="sensilab-tree-")
    os.makedirs(f"{root}/Walk_flat")
    os.makedirs(f"{root}/notes")
    with open(f"{root}/Walk_flat/a b+c.txt", "w") as fh:
        fh.write("1 2 3\n  \n4  6\nx 5 6\n7 8 9\n")
    with open(f"{root}/notes/readme.txt", "w") as fh:
        fh.write("9 9 9\n")
    rows = sorted(tuple(r) for r in read_activity_tree(spark, root).collect())
    assert rows == [("a b+c.txt", 1, "Walk_flat", 1, 2, 3), ("a b+c.txt", 2, "Walk_flat", None, None, None),
                    ("a b+c.txt", 3, "Walk_flat", 4, None, 6), ("a b+c.txt", 4, "Walk_flat", None, 5, 6),
                    ("a b+c.txt", 5, "Walk_flat", 7, 8, 9)]


def test_json_arrays_keep_nulls_and_empty_text(spark):
    root = tempfile.mkdtemp(prefix="sensilab-arrays-")
    for i, chunk in enumerate([[{"time": "t1", "itemname": "a_temperature", "value": ""}, {"time": "t2", "itemname": "b", "value": None}],
                               [{"time": "t3", "itemname": "c", "value": " 1e3"}]]):
        with open(f"{root}/part-{i}.json", "w") as fh:
            json.dump(chunk, fh)
    rows = sorted(tuple(r) for r in read_json_arrays(spark, root, "time string, itemname string, value string").collect())
    assert rows == [("t1", "a_temperature", ""), ("t2", "b", None), ("t3", "c", " 1e3")]


def test_document_copy_refuses_existing_folder(spark):
    df = spark.createDataFrame([("x", "1-a", 5, None)], "_id string, _rev string, ts bigint, temperature bigint")
    target = tempfile.mkdtemp(prefix="sensilab-docs-") + "/copy"
    write_documents(df, target)
    back = read_documents(spark, target).collect()
    assert [tuple(r) for r in back] == [(5,)]
    try:
        write_documents(df, target)
        raise AssertionError("writing into an existing folder must fail")
    except Exception as err:
        assert "already exists" in str(err).lower() or "path" in str(err).lower()


def test_single_file_export(spark):
    target = tempfile.mkdtemp(prefix="sensilab-one-") + "/out"
    write_single_file(spark.range(1000).repartition(7), target, "json", "gzip")
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(files) == 1 and files[0].endswith(".json.gz")
    assert spark.read.json(target).count() == 1000


def test_sonar_lines_are_validated(spark):
    good = ",".join(["0.5000"] * 60)
    lines = [(1, good + ",M"), (2, good + ",r \r"), (3, ",".join(["0.5"] * 59) + ",M"), (4, good.replace("0.5000", "?", 1) + ",R"),
             (5, good + ",X"), (6, " " + good + ",R\r\n")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    reasons = {r["line_id"]: r["reason"] for r in parse_lines(df).collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[6] is None
    assert reasons[3] == "expected 61 fields" and reasons[4] == "a feature is not a finite number" and reasons[5] == "label is not M or R"
    rows = {r["line_id"]: r for r in sonar_rows(df).collect()}
    assert rows[2]["label"] == "R" and rows[2]["label_index"] == 1 and rows[1]["label_index"] == 0 and len(rows[6]["features"]) == 60


def test_motion_and_thermostat_payloads(spark):
    # made-up device messages for the test, including broken ones
    msgs = [(1, '{"d":{"ax":1.5,"ay":"2.5","az":null,"oa":"x","ob":3,"og":4,"id":"p1","ua":"' + "u" * 5000 + '"}}'),
            (2, '{"d":{"ax":1.5,'), (3, '{"d":5}'), (4, '{"d":{"temp":40.0}}'), (5, '{"d":{"temp":"40.1"}}'), (6, '{"d":{}}')]
    df = spark.createDataFrame(msgs, "event_id long, payload string").withColumn("device_id", F.lit("d")).withColumn("ts", F.lit(None).cast("timestamp"))
    m = {r["event_id"]: r for r in parse_motion(df).collect()}
    assert m[1]["_valid"] and (m[1]["X"], m[1]["Y"], m[1]["Z"], m[1]["alpha"], m[1]["beta"]) == (1.5, 2.5, None, None, 3.0)
    assert not m[2]["_valid"] and not m[3]["_valid"] and m[4]["_valid"]
    alerts = {r["event_id"]: r["message"] for r in thermostat_alerts_of(df).collect()}
    assert alerts == {4: "Temperature (40) within safe limits", 5: "Temperature (40.1) critical"}
