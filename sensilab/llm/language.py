"""Language identification in two steps: the language family first, then the languages within it.

Texts are described by the frequencies of their letter triples. One-versus-one linear support vector machines vote
for a family, and others, trained on that family alone, vote for the language, so that close relatives are told
apart by what differs between them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.native import packed, small_side, stored
from sensilab.session import table

FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi", "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk", "finnic": "et fi", "turkic": "az kk ky tr tk uz",
    "semitic": "am ar he mt", "indic": "bn gu hi mr ne pa ur", "sinitic": "yue zh",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
LETTER = re.compile(r"[^\W\d_]")
SIZE = 4096
#: A text is read in pieces of this many characters; their counts are added up.
PIECE = 1 << 20


def triples(text: str) -> np.ndarray:
    """Square roots of the frequencies of three consecutive UTF-8 bytes, hashed to ``SIZE`` places; length 1.

    Case is ignored, and everything that isn't a letter counts as one blank."""
    counts = np.zeros(SIZE)
    for start in range(0, len(text), PIECE):
        data = np.frombuffer(f" {text[start:start + PIECE].lower()} ".encode("utf-8", "replace"), np.uint8)
        data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
        data = data[np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32)))]
        hashed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) if len(data) > 2 else data[:0]
        counts += np.bincount((hashed & 0xFFFFFFFF) >> 20, minlength=SIZE)
    return np.sqrt(counts / max(counts.sum(), 1.0))


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine (labels 1 and -1) by dual coordinate descent; the bias is the last weight."""
    x = np.column_stack((x, np.ones(len(x))))
    size, alpha, w = (x * x).sum(axis=1), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / size[i], 0.0), cost)
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                moved, alpha[i] = max(moved, abs(new - alpha[i])), new
        if moved < 1e-3:
            break
    return w


class Voters:
    """One machine for each pair of classes; ``predict`` gives the class and how clear the vote is (0 to 1)."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.classes = sorted(set(names))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.array([self._machine(x, names, *pair) for pair in self.pairs]).reshape(len(self.pairs), SIZE + 1)

    def _machine(self, x: np.ndarray, names: np.ndarray, a: int, b: int) -> np.ndarray:
        rows = np.isin(names, (self.classes[a], self.classes[b]))
        return fit_svm(x[rows], np.where(names[rows] == self.classes[a], 1.0, -1.0))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        chance = 1 / (1 + np.exp(-3 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes = np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += chance[:, k]
            votes[:, b] += 1 - chance[:, k]
        votes /= len(self.classes) - 1
        return votes.argmax(axis=1), votes.max(axis=1)


class LanguageModel:
    """Family voters and, for each family, language voters."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([FAMILY_OF.get(lang.lower().split("-")[0], "other") for lang in langs], object)
        self.families = Voters(x, families)
        self.within = [Voters(x[families == f], langs[families == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.predict(x)
        lang = np.empty(len(x), object)
        for k, voters in enumerate(self.within):
            if (rows := np.flatnonzero(family == k)).size:
                at, clear = voters.predict(x[rows])
                lang[rows] = np.array(voters.classes, object)[at]
                sure[rows] *= clear
        return lang, sure


def learn_languages(docs: DataFrame, per_language: int = 400, fit_rows: int = 40_000) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each value of ``lang``, chosen by a hash, or on equal shares of ``fit_rows`` texts
    if there are too many languages for that. None if no text has a language."""
    known = docs.where("lang is not null and text rlike '[^\\\\s]'")
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    share = min(per_language, fit_rows / max(sizes.count(), 1))
    rates = small_side(sizes.select("lang", (F.lit(share) / F.col("n")).alias("rate")), fit_rows)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.select("text", "lang").join(rates, "lang").where(place < F.col("rate")).select("text", "lang")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [triples(t).astype(np.float32).tobytes() for t in batch["text"]]})

    seen = chosen.mapInPandas(describe, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    if seen.empty:
        return None
    x = np.frombuffer(b"".join(seen["x"]), np.float32).reshape(len(seen), SIZE).astype(np.float64)
    return LanguageModel(x, seen["lang"].to_numpy(object))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, replacing columns of those names. Texts that are
    null or have no letters get ``und`` and 0, and so do all texts without a model."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        rows = np.array([i for i, t in enumerate(texts) if model and t and LETTER.search(t)], int)
        for part in np.array_split(rows, len(rows) // 500 + 1):
            if len(part):
                lang[part], score[part] = model.predict(np.array([triples(texts.iloc[i]) for i in part]))
        return pd.DataFrame({"lang_pred": pd.Series(lang, dtype=object), "score": score})

    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return packed(docs).withColumn("found", predict("row.text")).select(*kept, "found.lang_pred", "found.score")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, table_dir, "documents")
    model = learn_languages(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).drop("text")
