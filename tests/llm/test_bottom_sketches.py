"""Near copies by sketches against the comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensilab.llm import bottom_sketches, components

ODD = [None, "", " \t\n", "one", "ONE", "one two", "x" * 50_000, "\U0001F600 É é", "a b a b a b"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


def brute_force(texts: list[str | None], percent: int, width: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd rows, chains of texts that drift apart, near copies of one text, and texts with a common passage."""
    made: list[str | None] = [*ODD, *ODD]
    passage = prose(77, 30)
    for seed in range(6):
        words = prose(seed, 90)
        for k in range(8):
            words = [*words]
            for at in random.Random(seed * 100 + k).sample(range(90), 1 + seed // 3):
                words[at] = f"new{k}"
            made.append(" ".join(words))
    for k in range(60):
        words = prose(50, 120)
        for at in random.Random(k).sample(range(120), k % 4):
            words[at] = f"edit{k}"
        made.append(" ".join(words))
    return made + [" ".join(passage + prose(900 + k, 20 + k)) for k in range(40)]


@pytest.mark.parametrize("small", [False, True])
def test_near_copies_equal_brute_force(spark, texts, monkeypatch, small):
    if small:  # long lists and large groups already at these few rows
        for name, value in {"BY_SKETCH": 8, "BY_SET": 8, "PIVOTS": 2, "BROADCAST_ROWS": 5}.items():
            monkeypatch.setattr(bottom_sketches, name, value)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, grp int")
    for percent, width in ((80, 5), (85, 3)):
        rows = sorted(bottom_sketches.near_copies(docs, percent, width).collect())
        assert [(r["n_shingles"], r["component_id"]) for r in rows] == brute_force(texts, percent, width)
        assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows)


def test_texts_with_a_common_line_are_listed_by_rare_values(spark, monkeypatch):
    monkeypatch.setattr(bottom_sketches, "BY_SKETCH", 8)
    line = " ".join(prose(5, 12))
    made = [bottom_sketches.word_runs(f"{line} {' '.join(prose(2000 + k, 150))}", 3) for k in range(120)]
    rows = [(bytes([k]), x[:bottom_sketches.SEARCHED].view(np.int64).tolist()) for k, x in enumerate(made)]
    first = np.unique(np.concatenate([x[:bottom_sketches.LISTED] for x in made]), return_counts=True)[1]
    assert first.max() > 8  # the line is among the first values of many texts
    assert bottom_sketches._lists(spark.createDataFrame(rows, "key binary, retained array<long>"), 85).count() == 0


def test_settled_texts_are_given_once():
    group = pd.DataFrame({"part": 1, "grp": 1, "key": [bytes([k]) for k in range(50)], "large": True, "pivot": [k < 3 for k in range(50)],
                          "settled": [k > 1 for k in range(50)], "body": "made up"})
    found = pd.concat(bottom_sketches._compare(lambda bodies: np.eye(len(bodies), dtype=bool))(iter([group])))
    assert found["key"].tolist() == [b"\0", b"\1", b"\2"] and found["pivot"].tolist() == [b"\0", b"\1", bottom_sketches.SETTLED]
    assert found["near"].isna().all()


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d"), (None, None), (7, None)], "doc_id long, text string")
    rows = [(r["doc_id"], r["component_id"], r["kept"]) for r in bottom_sketches.near_copies(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 4, False), (4, 4, True), (4, 4, True), (None, None, True), (None, None, True), (7, 7, True)], key=str)
    assert bottom_sketches.near_copies(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    one = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 4000).astype(np.uint64))
    for share in (0.95, 0.5):
        other = one[np.random.default_rng(2).random(len(one)) < share]
        bodies = [bottom_sketches.sketch(x) for x in (one, other)]
        assert bottom_sketches.by_sketch(share - 0.2)(bodies)[0, 1] and not bottom_sketches.by_sketch(min(share + 0.25, 1.01))(bodies)[0, 1]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 50)] + [(100, i) for i in range(101, 400)] + [(5, 5), (None, 3)]
    found = {r["member"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 400)}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert components.connected_components(spark.range(3).select(F.col("id").alias("a"), F.lit(None).cast("long").alias("b"))).count() == 0
