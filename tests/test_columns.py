"""Column expressions on odd text."""

from __future__ import annotations

from sensilab.functions.columns import lenient_double, trimmed


def test_only_decimal_text_is_a_number(spark):
    texts = {"1.5": 1.5, " 2\t": 2.0, "1e3": 1000.0, ".5": 0.5, "7d": None, "12.5f": None, "0x1p3": None, "Infinity": None,
             "NaN": None, "": None, "n/a": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_double("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts


def test_all_white_space_is_trimmed(spark):
    assert spark.createDataFrame([("\tAda B\r\n",)], "t string").select(trimmed("t")).first()[0] == "Ada B"
