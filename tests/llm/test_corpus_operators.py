"""Corpus operators against brute force, exact laws and held-out accuracy, with odd rows among the input.

All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensilab.llm import (decontamination, fingerprints, html_text, language, mixing, native, near_duplicates, personal_data,
                          sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, copy string"
ODD = [None, "", "   \n ", "!?", "word", "word", "\U0001F600 é", "x" * 50_000]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i], "s", "c")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_exact_and_whole(spark):
    docs = documents(spark, ODD + [prose(i, 5) for i in range(300)])
    docs = docs.union(docs.limit(9))  # repeated rows
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.collect())
    places = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(7)}
    assert all(p == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(docs.repartition(5), 7).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_equal_rows_are_spread_over_shards_and_slots(spark):
    docs = documents(spark, [prose(i, 5) for i in range(300)])
    docs = docs.union(docs.where("doc_id < 100").withColumn("doc_id", F.lit(7).cast("long")).withColumn("text", F.lit("same")))
    rows = sharding.shuffle_into_shards(docs, 4).where("text = 'same'").collect()
    slots = {(r["shard"], r["slot"]) for r in rows}
    assert len(slots) == 100 and all(10 <= sum(s == k for s, _ in slots) <= 40 for k in range(4))
    assert sum((s, k + 1) in slots for s, k in slots) < 50  # 25 by chance


def test_communication_matrix_has_hypergeometric_margins(spark):
    sizes = spark.createDataFrame([(b, 40 + b) for b in range(9)], "bucket int, n long")
    drawn = [{r["bucket"]: r["counts"] for r in sharding.communication_matrix(sizes, 9, 4, seed).collect()} for seed in range(30)]
    for counts in drawn:
        assert all(sum(counts[b]) == 40 + b for b in range(9))
        assert {sum(c[j] for c in counts.values()) for j in range(4)} == {99}
    first = np.array([c[0][0] for c in drawn])  # mean 10, variance 40 * 1/4 * 3/4 * (396 - 40) / 395
    assert abs(first.mean() - 10) < 2 and 2 < first.var() < 16


def test_calculated_permutations_are_uniform(spark):
    drawn = (spark.range(3000).withColumnRenamed("id", "seed").withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(6).cast("long"))))
             .select("seed", "place", sharding.permuted(F.col("place"), F.lit(7).cast("long"), F.col("seed")).alias("to"))
             .toPandas().pivot(index="seed", columns="place", values="to").to_numpy())
    assert (np.sort(drawn, axis=1) == np.arange(7)).all()
    for first, second in ((0, 1), (2, 6)):
        pairs = np.bincount(drawn[:, first] * 7 + drawn[:, second], minlength=49)
        expected = 3000 / 42  # 42 ordered pairs of different places
        assert ((pairs[pairs > 0] - expected) ** 2 / expected).sum() < 80 and (pairs > 0).sum() == 42


def test_a_table_of_several_files_is_dealt_as_it_lies(spark, tmp_path):
    docs = documents(spark, [prose(i, 5) for i in range(500)])
    docs.repartition(6).write.parquet(str(tmp_path / "docs"))
    lying = spark.read.parquet(str(tmp_path / "docs"))
    dealt = sharding.shuffle_into_shards(lying, 3)
    rows = {(r["doc_id"], r["text"], r["shard"], r["slot"]) for r in dealt.collect()}
    assert {(i, t) for i, t, _, _ in rows} == {(i, prose(i, 5)) for i in range(500)}
    assert {(k, s) for _, _, k, s in rows} == {(k, s) for k in range(3) for s in range(167 if k < 2 else 166)}
    assert rows == {(r["doc_id"], r["text"], r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(lying, 3).collect()}
    few = sharding.shuffle_into_shards(lying.where("doc_id < 20"), 3).collect()
    assert sorted((r["shard"], r["slot"]) for r in few) == [(k, s) for k in range(3) for s in range(7 if k < 2 else 6)]


def test_mixing_follows_the_weights(spark):
    docs = documents(spark, ["t"] * 4000, source=["big"] * 3000 + ["small"] * 900 + [None] * 100)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0)], "source string, weight double")
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(counts["big"] - 1000) < 150 and abs(counts["small"] - 1000) < 150 and abs(counts[None] - 2000) < 250
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_are_whole(spark, tmp_path):
    docs = documents(spark, [prose(i, 5) for i in range(60)]).drop("copy")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = mixing.mixed_documents(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy", "rate"]
    rows = mixed.collect()
    assert rows and all(r["text"] == prose(r["doc_id"], 5) for r in rows)


def test_poisson_draws_have_the_right_mean_and_spread(spark):
    for rate in (0.3, 5.0, 2000.0):
        r = spark.range(4000).select(mixing.poisson((F.col("id") + 0.5) / 4000, F.lit(rate)).alias("x")).agg(F.avg("x"), F.variance("x")).first()
        assert r[0] == pytest.approx(rate, rel=0.02) and r[1] == pytest.approx(rate, rel=0.05)


def test_contamination_equals_brute_force(spark):
    items = [prose(100, 30), prose(101, 14), "Short Item here", None, "", "..."]
    texts = ODD + [items[0], prose(1, 50) + " " + items[0].upper() + ". " + prose(2, 500), "a short, item HERE b " + prose(3, 9),
                   items[1][:-1], " ".join(items[0].split()[3:15]), items[0] + " " + items[0]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.contamination(docs.union(docs.where("doc_id = 4")), bench).collect()
    assert len(found) == len(texts) + 1
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found:
        words, hit, names = split(texts[row["doc_id"]]), set(), set()
        for k, item in enumerate(map(split, items)):
            for window in [item[i:i + 13] for i in range(max(1, len(item) - 12))] if item else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(k))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == sum(not r["contaminated"] for r in found if r["doc_id"] != 4) + 1
    clean = decontamination.remove_spans(docs, bench)
    assert decontamination.contamination(clean, bench).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(s, 80) for s in range(8)]
    texts = list(ODD)
    for s, text in enumerate(base):
        for k in range(6):
            words = text.split()
            for at in random.Random(s * 10 + k).sample(range(80), k // 2 + s // 4):
                words[at] = f"new{k}"
            texts.append(" ".join(words))
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\W_]+", (t or "").lower().replace("\U0001F600", "emoji"))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, root = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same = texts[a] is not None and texts[a] == texts[b]
        if same or sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    assert [(got[i]["class_id"], got[i]["n_links"]) for i in range(len(texts))] == list(zip(root, links))
    kept = near_duplicates.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_one_of_repeated_rows_and_of_rows_without_an_id_stays(spark):
    near = prose(3, 80)
    rows = [(1, "twice"), (1, "twice"), (2, "twice"), (None, "no id"), (None, "no id"), (None, near), (None, near + " end"),
            (5, prose(4, 9)), (None, prose(4, 9)), (6, None), (6, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:5]) for r in kept) == sorted(
        [(1, "twice"), (0, "no id"), (0, near[:5]), (5, prose(4, 9)[:5]), (6, ""), (6, "")])


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_toxicity_learns_stems_and_reads_clauses(spark):
    rng = random.Random(5)
    texts = [prose(i, 60) + (f" zorblat{rng.choice('aeiou')} " if i % 4 == 0 else " ") + prose(i + 9999, 20) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = documents(spark, texts + ODD)
    model = toxicity.toxicity_model(docs, labels, F.lit(True))
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400))
    assert all(score[i] < 0.7 for i in range(400, 400 + len(ODD)))
    weigh = toxicity.clause_features({})
    assert weigh("You are an idiot.")[1] > weigh("An idiot.")[1] > weigh("He said an idiot.")[1] > weigh("He is not an idiot.")[1] > 0
    assert weigh("They kill time")[0] > 0 and weigh("the kill switch")[0] == weigh(None)[0] == 0


def test_fingerprints_add_up():
    a, b = prose(1, 40) + "\n" + prose(2, 40), prose(3, 40)
    of = fingerprints.fingerprint
    assert of(a + "\n" + b) == of(b + "\n\n" + a) == fingerprints.combine(of(a), of(b))
    assert fingerprints.combine(of(a + "\n" + b), of(b), -1) == of(a) != of(b) and of(None) == of("")
    assert fingerprints.likeness(of(a), of(a)) == 1 and fingerprints.likeness(of(a), of(b)) < 0.3
    assert 0.5 < fingerprints.likeness(of(a), of(a + "\n" + b)) < 1


def test_blocks_keep_each_row_beside_the_next(spark):
    docs = documents(spark, [str(i) for i in range(50)])
    rows = fingerprints.in_order_blocks(docs, 6).orderBy("block", "guest", "id").collect()
    follows = {a["doc_id"]: b["doc_id"] for a, b in zip(rows, rows[1:]) if a["block"] == b["block"] and not a["guest"]}
    assert follows == {i: (i + 1) % 50 for i in range(50)}


def test_main_text_leaves_the_frame_of_the_page():
    text = [prose(i, 40) for i in range(3)]
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"<div class='content'><h1>Title &amp; more</h1><p>{text[0]}<b>bold</b><br>{text[1]}<p>{text[2]}\n<script>if(a<b)'</p>'</script>"
            f"</div><aside>{text[0]}</aside><div id='comments'><p>{text[1]}</p></div><form><p>{text[2]}</p></form><footer>&copy;</footer>")
    assert html_text.main_text(page) == f"Title & more {text[0]}bold {text[1]} {text[2]}"
    assert [html_text.main_text(t) for t in (None, "", "<p>", "<a href='x'>only link</a>")] == [""] * 4


def test_main_text_keeps_headings_and_short_parts():
    long = " ".join(f"<p>{prose(i, 60)}</p>" for i in range(4))
    body = " ".join(prose(i, 60) for i in range(4))
    for tag in ("article", "main", "div"):
        page = f"<nav>Menu</nav><{tag}><h1>Title</h1><p>Short lead.</p><div class='body'>{long}</div><section><p>End.</p></section></{tag}>"
        assert html_text.main_text(page) == f"Title Short lead. {body} End."


def test_main_text_isnt_lost_for_the_name_of_a_wrapper():
    parts = [prose(i, 60) for i in range(4)]
    article = "<article><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in parts) + "</article>"
    comments = "<div id='comments'><article class='comment'><p>" + prose(9, 40) + "</p></article></div>"
    whole = " ".join(["Title", *parts])
    for name in ("layout has-sidebar", "page sticky-header", "with-comments"):
        page = f"<nav>Menu</nav><div class='{name}'>{article}<div class='sidebar'><p>{prose(8, 30)}</p></div></div>{comments}"
        assert html_text.main_text(page) == whole
    body = "".join(f"<p>{p}</p>" for p in parts)
    assert html_text.main_text(f"<div class='page has-sidebar'><div class='text'>{body}</div></div>{comments}") == " ".join(parts)


def test_main_text_keeps_links_results_and_introductions():
    parts = [prose(i, 60) for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in parts)
    links = "<ul><li><a href='a'>First source</a></li><li><a href='b'>Second source</a></li></ul>"
    results = "<div class='search-results'><p>Nine of ten were found.</p></div>"
    assert html_text.main_text(f"<article>{body}{links}{results}</article>") == " ".join(
        [*parts, "First source", "Second source", "Nine of ten were found."])
    page = f"<div id='page'><div class='intro'>What this is about.</div><div class='text'>{body}</div></div><div>{links}</div>"
    assert html_text.main_text(page) == " ".join(["What this is about.", *parts])


def test_languages_are_told_apart_on_held_out_texts(spark):
    sounds = {"de": "sch ung keit lich ver ein", "en": "th ing tion wh ed ly", "fr": "eau oux que ment ai oi", "es": "cion ado rr ll os ue"}
    rng, texts, langs = random.Random(1), [], []
    for i in range(400):
        langs.append(list(sounds)[i % 4])
        texts.append(" ".join("".join(rng.choices(sounds[langs[-1]].split(), k=3)) for _ in range(12)))
    docs = documents(spark, texts + ODD, lang=langs + [None] * len(ODD))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, language.learn_languages(docs.where("doc_id < 200"))).collect()}
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in range(200, 400)]) > 0.97
    assert [found[400 + k]["lang_pred"] for k in range(4)] == ["und"] * 4 and all(0 <= r["score"] <= 1 for r in found.values())


def test_strict_spans_equal_plain_patterns(spark):
    # Invented addresses and numbers.
    texts = ODD + ["a@b.c_d@e.f x@y @z.w", "1.2.3.4.5.6.7.8 300.1.1.1", "0001.2.3.255 000.0.0.0", "4111 1111 1111 1111- 4111111111111112",
                   "+1 (229) 555-4838 +12 ++49 30 1234567", "5" * 20_000, "1 " * 5000, "a.b" * 5000 + "@x.y", "é\U0001F600 a@b.de 1.2.3.4"]
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}
    for row in personal_data.find_personal_data(documents(spark, texts)).collect():
        for kind, (pattern, valid) in plain.items():
            want = [m.span() for m in re.finditer(pattern, texts[row["doc_id"]] or "") if valid(m[0])]
            assert [tuple(s) for s in row[kind]] == want


def test_weak_labels_add_numbers_in_context(spark):
    # Invented phone numbers and order numbers.
    texts = [f"call me, phone {200 + i}-555-{1000 + i} or +1 {200 + i} 555 {2000 + i}" for i in range(60)] + [f"row 111-000-{1000 + i}" for i in range(20)]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert all(len(r["more_phone"]) == (r["doc_id"] < 60) for r in rows)
    hidden = spark.createDataFrame([("tel 12 and 34",)], "t string").select(personal_data.redact(
        F.col("t"), F.expr("array(named_struct('start', 4, 'end', 6), named_struct('start', 11, 'end', 13))"))).first()[0]
    assert hidden == "tel *** and ***"


def test_every_language_is_learned(spark):
    """Invented languages, each with syllables of its own."""
    rng = random.Random(8)
    syllables = ["".join(rng.choices("bdfgklmnprstvz", k=1) + rng.choices("aeiou", k=1) + rng.choices("bdfgklmnprstvz", k=1)) for _ in range(720)]
    texts, langs = [], []
    for i in range(120 * 8):
        langs.append(f"x{i % 120}")
        texts.append(" ".join("".join(rng.choices(syllables[i % 120 * 6:i % 120 * 6 + 6], k=2)) for _ in range(30)))
    docs = documents(spark, texts, lang=langs)
    rows = language.identify_languages(docs, language.learn_languages(docs.where("doc_id < 720"))).where("doc_id >= 720").collect()
    assert len({r["lang_pred"] for r in rows}) == 120 and np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in rows]) > 0.9


def test_intermediate_tables_are_deleted(spark):
    made = []

    def make():
        made.append(native.stored(spark.range(5), "test-inner"))
        return made[0].where("id > 2")

    assert native.stored_alone(make, "test-outer").count() == 2
    with pytest.raises(Exception):
        spark.read.parquet(native._folders[made[0]])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """Odd rows, copies, a benchmark passage and labelled texts through all stages."""
    texts = ODD + [prose(i, 60) for i in range(40)] + [prose(3, 60), prose(4, 60) + " end", prose(700, 30)]
    documents(spark, texts).union(documents(spark, texts).limit(12)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(700, 30)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(9, 0, 1), (10, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = {}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs = native.stored(stage(spark, docs, str(tmp_path)), name)
        stages[name] = [r["doc_id"] for r in docs.collect()]
    first = {t: i for i, t in reversed([*enumerate(texts)])}
    distinct = {i for t, i in first.items() if t is not None and i != 49}
    assert len(stages["toxicity"]) == len(texts) + 12
    assert {i for i in stages["near_duplicates"] if texts[i] is not None} == distinct
    assert sorted(set(stages["near_duplicates"]) - set(stages["decontamination"])) == [50]
    assert set(stages["mixing"]) <= set(stages["decontamination"]) and sorted(stages["sharding"]) == sorted(stages["mixing"])
    assert {"doc_id", "text", "shard", "slot"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)
