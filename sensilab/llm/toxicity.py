"""Toxicity by a weighted finite-state grammar over clauses.

Words are mapped to symbols (insult, threat, target, negation, report). Three transducers, composed into one, read
the symbols of each clause: the first marks what somebody else is reported to have said, the second what is denied,
the third gives weight to what is left, more if it is aimed at someone. The weights of the clauses of a text go into
a small logistic model. Insulting word stems are learned from labelled texts, in any language."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.native import packed, stored
from sensilab.session import table

#: Common words of each kind in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron stupid trash scum loser pathetic worthless disgusting dumpkopf dummkopf abschaum versager "
              "imbécile crétin connard ordure idiota imbécil estúpido basura",
    "threat": "kill hurt destroy beat töten schlagen verletzen tuer frapper détruire matar golpear destruir",
    "target": "you your he she they him her them du dich ihr euch sie tu toi vous ils elles tú te usted ellos ellas",
    "not": "not no never nobody nicht kein keine nie niemand pas jamais aucun nunca jamás ninguno",
    "says": "said says wrote writes claims claimed called sagte sagt schrieb nannte dit disait écrit dijo dice escribió",
}
TOKEN = re.compile(r"[^\W_]+|[.!?;\n]")
ENDS = frozenset(".!?;\n")
STEM_LENGTHS = range(4, 11)
SYMBOLS = (*WORDS, "cited", "denied", "word")

Arcs = dict[tuple[str, str], tuple[str, str, float]]

#: (state, symbol read): (next state, symbol written, weight). Other symbols are passed on and weigh nothing.
REPORTED: Arcs = {("", "says"): ("told", "word", 0), ("told", "insult"): ("told", "cited", 0),
                  ("told", "threat"): ("told", "cited", 0)}
DENIED: Arcs = {("", "not"): ("3", "word", 0), ("3", "word"): ("2", "word", 0), ("2", "word"): ("1", "word", 0),
                ("1", "word"): ("", "word", 0), **{(s, "insult"): ("", "denied", 0) for s in "321"},
                **{(s, "threat"): ("", "denied", 0) for s in "321"}}
AIMED: Arcs = {("", "insult"): ("hit", "word", 1), ("", "target"): ("aimed", "word", 0), ("", "threat"): ("threat", "word", 0),
               ("threat", "target"): ("hit", "word", 1), ("threat", "insult"): ("hit", "word", 1),
               ("aimed", "insult"): ("aimed", "word", 1.25), ("aimed", "threat"): ("aimed", "word", 1),
               ("hit", "insult"): ("hit", "word", 1), ("hit", "target"): ("aimed", "word", 0.25),
               **{(s, "cited"): (s, "word", 0.5) for s in ("", "threat", "aimed", "hit")},
               **{(s, "denied"): (s, "word", 0.25) for s in ("", "threat", "aimed", "hit")}}


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``; weights add up."""
    arcs: Arcs = {}
    states = [("", "")]
    for a, b in states:
        for symbol in SYMBOLS:
            next_a, middle, w = first.get((a, symbol), (a, symbol, 0))
            next_b, out, v = second.get((b, middle), (b, middle, 0))
            if (next_a, next_b) not in states:
                states.append((next_a, next_b))
            arcs["|".join((a, b)).strip("|"), symbol] = "|".join((next_a, next_b)).strip("|"), out, w + v
    return arcs


class _Symbols(dict):
    """Symbol of each word met so far, and the weight of an insult; words are looked up by their stems once."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.fixed = {w: (kind, 1.0) for kind, words in WORDS.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[str, float]:
        found = self.fixed.get(word)
        for n in STEM_LENGTHS if found is None else ():
            if word[:n] in self.stems:
                found = ("insult", self.stems[word[:n]])
                break
        if len(self) > 500_000:
            self.clear()
        self[word] = found = found or ("word", 0.0)
        return found


def clause_features(stems: dict[str, float]):
    """A function of a text: how much its clauses weigh together, the heaviest one, and weight per clause."""
    grammar, symbols = compose(compose(REPORTED, DENIED), AIMED), _Symbols(stems)

    def features(text: str | None) -> tuple[float, float, float]:
        tokens = TOKEN.findall((text or "").lower())
        marks = [symbols[t] for t in tokens]
        if not any(kind in ("insult", "threat") for kind, _ in marks):
            return 0.0, 0.0, 0.0
        total = heaviest = clause = 0.0
        clauses, state = 1, ""
        for token, (kind, strength) in zip(tokens, marks):
            if token in ENDS:
                total, heaviest, clause, state = total + clause, max(heaviest, clause), 0.0, ""
                clauses += 1
                continue
            state, _, weight = grammar[state, kind]
            clause += weight * (strength if kind == "insult" else 1)
        total += clause
        return math.log1p(total), max(heaviest, clause), total / clauses

    return features


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(TOKEN.findall(text.lower())) for n in STEM_LENGTHS if n <= len(w)}


def _count_stems(among: set[str] | None):
    """Number of texts that hold each stem, by label, summed within a task."""

    def table_of(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"stem": np.array([*counts], object), "n": [*counts.values()]}, columns=["stem", "n"]).astype({"stem": object})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_stems(text) if among is None else _stems(text) & among)
                if len(counts) > 1_000_000:
                    yield table_of(counts)
                    counts = Counter()
        yield table_of(counts)

    return run


def learn_stems(labelled: DataFrame, precision: float = 0.95) -> dict[str, float]:
    """Word stems that mark a text as toxic in a share of ``precision`` or more, with weights up to 1.

    A stem must occur in 0.5 % of the distinct toxic texts, and in three."""
    toxic = labelled.where("toxic = 1 and text is not null").dropDuplicates(["text"]).select("text")
    clean = labelled.where("toxic = 0 and text is not null").select("text")
    n_toxic, n_clean = toxic.count(), clean.count()
    count = lambda texts, among: (texts.mapInPandas(_count_stems(among), "stem string, n long")
                                  .groupBy("stem").agg(F.sum("n").alias("n")))
    often = dict(count(toxic, None).where(F.col("n") >= max(3, n_toxic / 200)).toPandas().to_numpy().tolist())
    rest = dict(count(clean, set(often)).toPandas().to_numpy().tolist()) if often else {}
    lift = {s: (n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (rest.get(s, 0) + 0.5) for s, n in often.items()}
    extended: dict[str, int] = {}  # how often the most frequent stem occurs that is one letter longer
    for stem, n in often.items():
        extended[stem[:-1]] = max(n, extended.get(stem[:-1], 0))
    stems: dict[str, float] = {}
    for stem in sorted(often, key=len):
        precise = often[stem] >= precision * (often[stem] + rest.get(stem, 0))
        if precise and extended.get(stem, 0) < 0.9 * often[stem] and not any(stem[:n] in stems for n in STEM_LENGTHS):
            stems[stem] = min(1.0, math.log(1 + lift[stem]) / 6)
    return stems


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Intercept and weights of a logistic model by Newton's method, with a ridge penalty on the weights."""
    x = np.column_stack((np.ones(len(x)), x))
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_model(docs: DataFrame, labels: DataFrame, fit_on: Column, fit_rows: int = 40_000) -> tuple[dict[str, float], list[float]]:
    """Learn (stems, weights) from at most ``fit_rows`` labelled documents, chosen by a hash among those that
    ``fit_on`` (a condition on doc_id) admits. Without labels of both kinds the word lists alone decide."""
    chosen = (labels.where(fit_on & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    if labelled.select("toxic").distinct().count() < 2:
        return {}, [-2.0, 3.0, 0.0, 0.0]
    stems = learn_stems(labelled)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = clause_features(stems)
        for batch in batches:
            yield pd.DataFrame([(*of(t), y) for t, y in zip(batch["text"], batch["toxic"])],
                               columns=["total", "heaviest", "mean", "toxic"])

    seen = labelled.select("text", "toxic").mapInPandas(
        features, "total double, heaviest double, mean double, toxic int").toPandas().to_numpy()
    return stems, fit_logistic(seen[:, :3], seen[:, 3]).tolist()


def toxicity_scores(docs: DataFrame, model: tuple[dict[str, float], list[float]]) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) added, replacing a column of that name. Texts that are null or empty
    get the score of a text without matches."""
    stems, weights = model

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = clause_features(stems)
        for batch in texts:
            x = np.array([of(t) for t in batch], np.float64).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + x @ np.array(weights[1:]), -500, 500))))

    return docs.withColumn("toxicity", score("text"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fitted(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], list[float]]:
    """The model learned from two thirds of the labelled documents; the rest is left for evaluation."""
    return toxicity_model(docs, labels, ~_held_out())


def remove_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``limit`` or more; columns stay as they are."""
    scored = toxicity_scores(packed(docs).withColumn("text", F.col("row.text")), fitted(docs, labels))
    return scored.where(F.col("toxicity") < limit).select("row.*")


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, with a verdict at 0.7."""
    docs, labels = table(spark, table_dir, "documents"), table(spark, table_dir, "labels")
    return toxicity_scores(docs.select("doc_id", "text"), fitted(docs, labels)).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
