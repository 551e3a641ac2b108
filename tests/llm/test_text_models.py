"""Toxicity, language, URL and mixing decisions on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, language_id, mixing, passage_quality, passages, ranges, toxicity, url_filter
from tests.llm.rows import odd_documents, words


def test_toxicity_is_learned_and_held_out_rows_are_recognised(spark):
    rnd = random.Random(1)
    common = words(rnd, 200)
    rows = []
    for i in range(1800):
        text = [rnd.choice(common) for _ in range(rnd.randint(20, 60))]
        if i % 4 == 0:
            text[rnd.randrange(len(text))] = rnd.choice(["nastyword", "vileword"])  # made-up insults
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.where("doc_id < 1500").select("doc_id", "toxic"))
    got = frame.where("doc_id >= 1500").select("toxic", toxicity.toxicity_score("text", model).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == r["toxic"] for r in got) >= 0.98 * len(got)
    odd = odd_documents(spark)
    scores = [r[0] for r in odd.select(toxicity.toxicity_score("text", model)).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def test_without_labels_nothing_is_toxic(spark):
    odd = odd_documents(spark)
    kept = toxicity.without_toxic(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert kept.count() == odd.count() and kept.columns == odd.columns


def test_languages_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language_id.fit_languages(docs.where("doc_id % 2 = 0"))
    rest = docs.where("doc_id % 2 = 1 AND lang IS NOT NULL").select("lang", language_id.predict_language("text", model).alias("p"))
    right = rest.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = odd_documents(spark, ["123 !?"]).select("text", language_id.predict_language("text", model).alias("p")).collect()
    assert {r["text"] for r in odd if r["p"]["lang"] == "und"} == {None, "", " \n\t ", "123 !?"}


def test_no_language_learned(spark):
    model = language_id.fit_languages(odd_documents(spark).where("false"))
    assert odd_documents(spark).select(language_id.predict_language("text", model)["lang"]).distinct().collect() == [("und",)]


def test_url_rules_and_verdicts(spark):
    urls = {
        1: ("http://Blog.Example.ORG/es/1", "blog.example.org", "/es/1", "example.org/es/", "block"),
        2: (None, "", "", None, None), 3: ("nohost", "", "", None, None),
        4: ("http://example.org/en/12?x://y", "example.org", "/en/12", "example.org/en/1", "block"),
        5: ("http://xexample.org/en/12", "xexample.org", "/en/12", "org/", "allow"),
        6: ("http://a.com/fr", "a.com", "/fr", None, None), 7: ("http://com/fr/#a", "com", "/fr/", "com/fr/", "allow"),
        8: ("http://org", "org", "", None, None)}
    frame = spark.createDataFrame([(i, u[0], "clash") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(frame).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(frame.where("false")).count() == 0


def shared_targets(sizes: dict, weights: list, share: float) -> dict:
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_mix_meets_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 40)), rnd.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit("clash"))
    taken: dict = {}
    for r in mixing.with_copies(docs, mixing.mixing_plan(docs)).select("source", F.col("_size") * F.col("_copies")).collect():
        taken[r[0]] = taken.get(r[0], 0) + r[1]
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = shared_targets(sizes, [3, 1, 2], 1.5)
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)
    assert sorted(mixing.mixed_documents(docs).collect()) == sorted(mixing.mixed_documents(docs).collect())


def test_mix_of_odd_rows(spark):
    odd = odd_documents(spark)
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() > 0
    assert mixing.mixed_documents(odd.where("false")).count() == 0


def test_quality_is_learned_from_spoiled_passages(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(900):
        text = words(rnd, rnd.randint(30, 200))
        if i % 3 == 0:  # one stretch of made-up debris among sound text
            at = rnd.randrange(len(text))
            text[at:at] = [w.upper() + "!!" for w in words(rnd, 30)]
        rows.append((i, " ".join(text), int(i % 3 != 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.fit_quality(frame.select("doc_id", "text"), frame.where("doc_id < 700").select("doc_id", "quality"))
    got = frame.where("doc_id >= 700").select("quality", passage_quality.quality_score("text", model).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == r["quality"] for r in got) >= 0.95 * len(got)
    odd = odd_documents(spark)
    scores = [r[0] for r in odd.select(passage_quality.quality_score("text", model)).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def test_passages_of_a_long_text_are_read_in_blocks(monkeypatch):
    rnd = random.Random(7)
    text = " ".join(words(rnd, 3000)).encode()
    bags = [passage_quality.passage_counts(t) for t in (text, text.upper())]
    model = passage_quality.fit_bags(bags, [1, 0], epochs=3)
    whole = passage_quality.score_text(model, text)
    monkeypatch.setattr(passage_quality, "_BLOCK", 5)
    assert abs(passage_quality.score_text(model, text) - whole) < 1e-3


def test_without_labels_every_text_is_good(spark):
    odd = odd_documents(spark)
    model = passage_quality.fit_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in odd.select(passage_quality.quality_score("text", model)).collect()} == {1.0}


def test_every_language_is_learned_whatever_their_number(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(words(rnd, 3) * 5), f"lang{i:03}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, most_cells_log2=19)
    assert model.log_likelihood.shape == (1 << 12, 70) and len(model.languages) == 70
    got = docs.select("lang", language_id.predict_language("text", model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in got) >= 65


def test_columns_with_names_that_operators_use_are_kept(spark):
    rnd = random.Random(4)
    texts = [" ".join(words(rnd, 70)) for _ in range(4)]
    clashing = ["row", "runs", "doc", "cuts", "_cuts", "_mix", "_size", "_draw", "_copies", "tokens", "_tokens", "to_doc"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts + texts[:2])], "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in clashing})
    for got in (mixing.mixed_documents(docs), passages.without_repeats(docs),
                byte_bpe.tokenized(docs).drop("ids", "decoded")):
        assert got.columns == docs.columns
        rows = got.collect()
        assert len(rows) >= 4 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in clashing)


def test_ranges_look_back_over_short_ones(spark):
    rows = spark.range(40).withColumn("id", F.col("id") * 7)
    got = ranges.led_ranges(rows, ["id"], 3).groupBy("_range").agg(
        F.sort_array(F.collect_list(F.when(F.col("_guest"), F.col("id")))).alias("guests"), F.min(F.when(~F.col("_guest"), F.col("id"))).alias("first"))
    for r in got.where("first IS NOT NULL").collect():
        assert r["guests"] == [i for i in (r["first"] - 21, r["first"] - 14, r["first"] - 7) if i >= 0]


def test_frequent_features_take_little_memory_beside_their_rows():
    found = np.random.default_rng(2).integers(0, 1 << 32, 1 << 22, dtype=np.uint64).astype(np.uint32)
    found[:3000] = np.repeat(found[:1000], 3)
    tracemalloc.start()
    got = toxicity.frequent_features(found, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hashes, counts = np.unique(found, return_counts=True)
    assert got.tolist() == hashes[counts >= 3].tolist() and len(got) >= 1000
    assert peak < found.nbytes / 2
