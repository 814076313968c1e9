"""Personal data in text: addresses and numbers found by patterns, and further ones by weak supervision.

Wide patterns propose candidates, such as phone numbers without a country code or e-mail addresses spelled out. Three
labelers vote on each: the strict pattern, a gazetteer of known endings and prefixes, and the words before it.
Expectation-maximisation estimates from their agreement over the whole corpus how reliable each labeler is, without
labelled examples. The resulting soft labels train a naive Bayes classifier of the candidates' shape, which decides.
What the strict patterns find is always kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.native import let
from sensilab.session import table

KINDS = ("email", "ip", "card", "phone")

# Possessive groups keep the matcher from recursing on long runs, and the look-behinds from trying each place inside one.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that a text can hold a match at all.
HINT = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
WIDE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}\s?[(\[{]\s?at\s?[)\]}]\s?[\w-]{1,64}(?:\s?(?:[(\[{]\s?dot\s?[)\]}]|\.)\s?[\w-]{2,64})+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-]|[0-9]{3}-)[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9A-Za-z.-]*[0-9])",
}
WIDE_HINT = {"email": r"(?i)[(\[{]\s?at\s?[)\]}]", "ip": r"(?:[0-9A-Fa-f]{1,4}:){7}", "phone": r"[0-9)][\x20/-]?[0-9]{3,4}[\x20-]?[0-9]{3}"}
#: Known endings of mail domains, first groups of public IPv6 addresses and usual prefixes of phone numbers.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    "phone": r"^\(?(?:0[1-9]|[2-9][0-9]{2}\)?[\x20-]?[2-9])",
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|dirección)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|anruf|téléphone|appelez|teléfono|llame)\b",
}
ROUNDS = 40


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Matches from left to right: (start, end, value, before), in code points; ``before`` is the text up to 40
    characters ahead of the match."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.substring(pair["gap"], -40, 40).alias("before")))).alias("found"))

    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda p: p["value"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda a: a["found"])
    return F.when(text.rlike(hint), found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 above 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of a kind's strict pattern that pass its check; the others are dropped."""
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|(?<=0))"
    valid = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda m: let(_digits(m["value"]), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False)),
        "phone": lambda m: F.length(_digits(m["value"])).between(9, 15),
    }
    return F.filter(matches(text, STRICT[kind], HINT[kind]), valid[kind])


def _candidates(text: Column, kind: str, strict: Column) -> Column:
    """All candidates of a kind with their key: the votes of the labelers and the candidate's shape."""

    def keyed(m: Column, by_pattern: int) -> Column:
        votes = F.concat(F.lit(str(by_pattern)), m["value"].rlike(GAZETTEER[kind]).cast("int").cast("string"),
                         m["before"].rlike(CONTEXT[kind]).cast("int").cast("string"))
        length = F.least(F.length(_digits(m["value"])), F.lit(20)).cast("string")
        marks = F.substring(F.regexp_replace(m["value"], r"[\p{L}0-9\s]+", ""), 1, 3)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.concat_ws(" ", F.lit(kind), votes, length, marks).alias("key"))

    # A candidate that overlaps a strict match is that match again.
    new = F.filter(matches(text, WIDE[kind], WIDE_HINT[kind]), lambda m: ~F.exists(
        strict, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return F.concat(F.transform(strict, lambda m: keyed(m, 1)), F.transform(new, lambda m: keyed(m, 0)))


def _expectation_maximisation(patterns: Column) -> Column:
    """Chance that a candidate with each pattern of votes is personal data: (votes, n, p).

    ``patterns`` has (votes, n). Labelers are taken as independent given the truth. The first guess is that each finds
    most of it and seldom errs; as many imagined candidates as labelers keep the estimates from 0 and 1."""
    labelers = F.sequence(F.lit(1), F.lit(3))

    def likelihood(votes: Column, rates: Column) -> Column:
        return F.aggregate(labelers, F.lit(1.0), lambda a, k: a * F.when(F.substring(votes, k, F.lit(1)) == "1", rates[k - 1])
                           .otherwise(1 - rates[k - 1]))

    def expected(state: Column) -> Column:
        def chance(p: Column) -> Column:
            return let(F.struct((state["share"] * likelihood(p["votes"], state["hit"])).alias("yes"),
                                ((1 - state["share"]) * likelihood(p["votes"], state["error"])).alias("no")),
                       lambda s: s["yes"] / (s["yes"] + s["no"]))
        return F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), chance(p).alias("p")))

    def total(found: Column, value) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda a, x: a + value(x))

    def maximised(found: Column) -> Column:
        yes, everything = total(found, lambda x: x["n"] * x["p"]), total(found, lambda x: x["n"].cast("double"))

        def rates(weight, size: Column, mean: float) -> Column:
            return F.transform(labelers, lambda k: (total(found, lambda x: F.when(
                F.substring(x["votes"], k, F.lit(1)) == "1", weight(x)).otherwise(0.0)) + 3 * mean) / (size + 3))

        return F.struct(((yes + 1) / (everything + 2)).alias("share"),
                        rates(lambda x: x["n"] * x["p"], yes, 0.7).alias("hit"),
                        rates(lambda x: x["n"] * (1 - x["p"]), everything - yes, 0.1).alias("error"))

    start = F.struct(F.lit(0.5).alias("share"), F.array(*[F.lit(0.7)] * 3).alias("hit"), F.array(*[F.lit(0.1)] * 3).alias("error"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, _: let(expected(s), maximised), expected)


def accepted_keys(keys: DataFrame) -> DataFrame:
    """Keys of candidates that are personal data more likely than not, from the (key, n) of the whole corpus.

    Keys combine four kinds, eight patterns of votes, 21 lengths and some punctuation, so there are few."""
    parts = F.split("key", " ")
    split = keys.select("key", "n", parts[0].alias("kind"), parts[1].alias("votes"), F.concat_ws(" ", parts[0], parts[2]).alias("length"),
                        F.concat_ws(" ", parts[0], F.coalesce(F.get(parts, F.lit(3)), F.lit(""))).alias("marks"))
    voted = (split.groupBy("kind", "votes").agg(F.sum("n").alias("n")).groupBy("kind")
             .agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
             .select("kind", F.explode(_expectation_maximisation(F.col("patterns"))).alias("v"))
             .select("kind", "v.votes", "v.p"))
    soft = split.join(voted, ["kind", "votes"])
    yes, no = F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p")))
    prior = soft.groupBy("kind").agg(yes.alias("yes"), no.alias("no"))
    scored = soft.join(prior, "kind").withColumn("odds", F.log(F.col("p") / (1 - F.col("p"))))
    for feature in ("length", "marks"):
        weights = soft.groupBy(feature).agg(yes.alias("with_yes"), no.alias("with_no"))
        scored = scored.join(weights, feature).withColumn("odds", F.col("odds") + F.log(
            (F.col("with_yes") + 1) / (F.col("yes") + 2)) - F.log((F.col("with_no") + 1) / (F.col("no") + 2))).drop("with_yes", "with_no")
    return scored.where("odds > 0").select("key")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data by row of ``docs``: doc_id, and for each kind an array (start, end) of strict matches
    (``email``, ``ip``, ``card``, ``phone``) and one of accepted further candidates (``more_email``, ``more_ip``,
    ``more_phone``). Positions count code points; the end is exclusive. A null text is read as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *[strict_spans(F.col("text"), k).alias(k) for k in KINDS])
    found = strict.select("doc_id", *KINDS, *[_candidates(F.col("text"), k, F.col(k)).alias(f"more_{k}") for k in WIDE])
    keys = (found.select(F.explode(F.concat(*[f"more_{k}" for k in WIDE])).alias("c")).groupBy("c.key").agg(F.count("*").alias("n")))
    accepted = [r["key"] for r in accepted_keys(keys).collect() if r["key"].split(" ")[1][0] == "0"]
    listed = F.array(*[F.lit(k) for k in accepted]).cast("array<string>")
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *[plain(k).alias(k) for k in KINDS], *[plain(F.filter(
        f"more_{k}", lambda c: F.array_contains(listed, c["key"]))).alias(f"more_{k}") for k in WIDE])


def redact(text: Column, spans: Column, mark: str = "***") -> Column:
    """``text`` with each span (start, end) replaced by ``mark``; spans that overlap are replaced together."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        acc["text"].alias("text"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(acc["text"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)).alias("text"),
            s["end"].alias("at"))), lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(table(spark, table_dir, "documents"))

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    strict = F.concat_ws(",", *[listed(k, F.col(k)) for k in KINDS])
    everything = F.concat_ws(",", *[listed(k, F.array_sort(F.concat(k, f"more_{k}")) if k in WIDE else F.col(k)) for k in KINDS])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(strict, 256).alias("base_sha256"), everything.alias("spans"))
