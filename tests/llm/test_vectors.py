"""Vector codes and hard negatives against plain searches over all rows, odd rows included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sensilab.llm import hard_negatives, vector_codes
from sensilab.llm.vectors import fixed_point

SCHEMA = "vec_id long, label int, embedding array<float>, code string, place int"


def embeddings(spark, n: int = 300, dims: int = 16):
    """Invented vectors: two thirds random, the rest equal; at the end rows that don't count."""
    rng = np.random.default_rng(5)
    points = np.where(np.arange(n)[:, None] % 3 == 2, 0.25, rng.normal(0, 0.3, (n, dims))).astype(np.float32)
    rows = [(i, int(rng.integers(4)), v.tolist(), "c", 1) for i, v in enumerate(points)]
    odd = [(n, 1, None, "c", 1), (n + 1, 1, [float("nan")] * dims, "c", 1), (n + 2, 1, [None] + [0.5] * (dims - 1), "c", 1),
           (n + 3, 1, [float("inf")] + [0.5] * (dims - 1), "c", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA), rows


def test_search_equals_comparison_with_all_entries():
    rng = np.random.default_rng(1)
    for entries in (rng.integers(-9, 9, (16, 3)), np.zeros((4, 3), np.int64), rng.integers(-999, 999, (50, 3))):
        points = rng.integers(-12, 12, (2000, 3))
        far = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, distance = vector_codes.orchard_search(points, entries)
        assert (best == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_codes_stand_for_the_nearest_entries(spark):
    docs, rows = embeddings(spark)
    coded, books = vector_codes.compress_vectors(docs, "vec_id", "embedding", parts=4, entries=8, rounds=3)
    assert coded.columns == ["vec_id", "label", "place", "code", "error"]
    whole = np.floor(np.array([r[2] for r in rows], np.float64) * 4096).astype(np.int64)
    parts = whole.reshape(len(rows), 4, -1)
    want = parts[:8].transpose(1, 0, 2)
    for _ in range(3):
        near = [((parts[:, k, None] - want[k]) ** 2).sum(axis=2).argmin(axis=1) for k in range(4)]
        want = np.array([[parts[near[k] == e, k].sum(axis=0) // max((near[k] == e).sum(), 1) if (near[k] == e).any() else want[k, e]
                          for e in range(8)] for k in range(4)])
    assert (books == want).all()
    found = {r["vec_id"]: r for r in coded.collect()}
    assert sorted(found) == [r[0] for r in rows]
    for i, vector in enumerate(whole):
        assert ((vector_codes.decode(found[i]["code"], books) - vector) ** 2).sum() == found[i]["error"]
        assert found[i]["error"] == sum(((want[k] - parts[i, k]) ** 2).sum(axis=1).min() for k in range(4))


def test_codes_of_few_short_and_no_vectors(spark):
    few = spark.createDataFrame([(None, None, [0.5] * 5, "c", 1), (3, None, [0.5] * 5, "c", 1), (3, 2, [1.0] * 3, "c", 1)], SCHEMA)
    coded, books = vector_codes.compress_vectors(few, "vec_id", "embedding", parts=2)
    assert books.shape == (2, 3, 3) and [r["error"] for r in coded.collect()] == [0, 0, 0]
    assert vector_codes.compress_vectors(few.limit(0), "vec_id", "embedding")[0].count() == 0


def test_query_adds_errors_up_by_label(spark, tmp_path):
    embeddings(spark)[0].withColumn("label", F.expr("nullif(label, 2)")).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = vector_codes.embedding_codes(spark, str(tmp_path))
    assert [t for _, t in result.dtypes] == ["bigint", "string", "bigint", "bigint", "string"]
    rows = result.collect()
    assert len(rows) == 300 and all(len(r["code"]) == 16 for r in rows)
    assert sum({r["label_error"] for r in rows}) == sum(r["error"] for r in rows)


def test_hilbert_curve_steps_to_a_neighbour_and_fills_the_cube():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    number = hard_negatives.hilbert_number(cells, 3)
    assert sorted(number) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(number)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    docs, rows = embeddings(spark)
    points = np.floor(np.array([r[2] for r in rows], np.float64) * 256)
    labels = np.array([r[1] for r in rows])
    want = []
    for a in range(0, 300, 10):
        scores = points @ points[a]
        order = np.lexsort((np.arange(300), -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            want += [(a, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(fits[:5])]
    docs = docs.union(spark.createDataFrame([(None, 1, [0.25] * 16, "c", 1), (901, None, [0.25] * 16, "c", 1)], SCHEMA))
    for block, group in ((hard_negatives.BLOCK_ROWS, hard_negatives.GROUP), (20, 7)):  # one block; many blocks and groups
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "GROUP", group)
        found = hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives.mine_hard_negatives(docs, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine_hard_negatives(docs.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_all_scores():
    rng = np.random.default_rng(2)
    rows, anchors = rng.integers(-50, 50, (40, 6)), rng.integers(-50, 50, (9, 6))
    low, high = hard_negatives._bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (low <= scores).all() and (scores <= high).all()


def test_whole_numbers_stay_in_range(spark):
    row = fixed_point(spark.createDataFrame([([-0.3, 3e38, 0.25],)], "v array<double>"), "v", 256, multiple=4).first()
    assert row["v"] == [-77, 2**25, 64, 0]
