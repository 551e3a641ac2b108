"""Fingerprint, passage and embedding groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from salesmart.llm import embedding_passes, fingerprints, passages, simhash_trie
from salesmart.operators.components import linked_components
from tests.llm.rows import odd_documents, words


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rnd = random.Random(1)
    base = words(rnd, 300)
    near = [" ".join(base[:i] + words(rnd, 1) + base[i + 1:]) for i in range(0, 300, 12)]
    docs = odd_documents(spark, [" ".join(base), " ".join(base), *near])
    got = simhash_trie.simhash_groups(docs).collect()
    texts = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64) for r in got) == sorted((str(i), f) for i, f in texts)
    keyed = [(i, f) for i, f in texts if i is not None]
    links = [(a, b) for a, f in keyed for b, g in keyed if (f ^ g).bit_count() <= 3]
    want = groups_of({i for i, _ in keyed}, links)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    kept = simhash_trie.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == set(want.values())


def test_crowded_trie_nodes_are_opened_without_losing_links(spark):
    rng = np.random.default_rng(0)
    bit = lambda n: np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ bit(40) ^ bit(40) for _ in range(3)), base[0] ^ bit(200) ^ bit(200)]))
    frame = spark.createDataFrame([(int(f), i) for i, f in enumerate(prints.view(np.int64))], "fingerprint long, id long")
    found = dict(map(tuple, linked_components(simhash_trie.fingerprint_links(frame, 3, node_rows=40)).collect()))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3).tolist()
    want = groups_of(range(len(prints)), near)
    assert {i: found.get(i, i) for i in want} == want


def test_planted_passages_are_found_and_cut(spark):
    rnd = random.Random(2)
    passage = [words(rnd, n) for n in (51, 80, 120, 60)]
    plain = [words(rnd, 100) for _ in range(12)]
    texts = [" ".join(p[:i * 8] + passage[i % 4] + p[i * 8:]) for i, p in enumerate(plain)]
    docs = odd_documents(spark, texts)
    found = [r for r in passages.repeated_passages(docs).collect()]
    first = {i % 4: 8 + i for i in reversed(range(12))}
    assert {(r["doc_id"], r["kept_in"]) for r in found} == {(8 + i, first[i % 4]) for i in range(4, 12)}
    assert all(len(passage[r["doc_id"] % 4]) <= r["n_words"] <= len(passage[r["doc_id"] % 4]) + 4 for r in found)
    cut = passages.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    whole = "\n".join(r["text"] or "" for r in cut.collect())
    assert all(whole.count(" ".join(p[5:-5])) == 1 for p in passage)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == before[r["doc_id"]] for r in cut.collect() if (r["doc_id"] or 0) < 12 and r["doc_id"] is not None)


def test_a_passage_cut_from_later_copies_stays_in_the_first(spark):
    rnd = random.Random(7)
    q, p = words(rnd, 60), words(rnd, 40)
    texts = [" ".join(words(rnd, 90) + part + words(rnd, 90)) for part in (q, q + p, q + p)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    left = [r["text"] for r in passages.without_repeats(docs).orderBy("doc_id").collect()]
    assert [" ".join(q) in t for t in left] == [True, False, False]
    assert [" ".join(p) in t for t in left] == [False, True, False]


def test_only_passages_that_go_on_in_one_document_are_cut(spark):
    rnd = random.Random(8)
    lines = [words(rnd, 30) for _ in range(40)]
    picks = [rnd.sample(range(40), 8) for _ in range(60)]
    texts = [[w for i in pick for w in lines[i]] for pick in picks]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    seen, want = set(), {}
    for i, t in enumerate(texts):
        runs = [tuple(t[a:a + 50]) for a in range(len(t) - 49)]
        want[i] = {a + k for a, r in enumerate(runs) if r in seen for k in range(50)}
        seen.update(runs)
    got = {i: set() for i in want}
    for r in passages.repeated_passages(docs).collect():
        run = set(range(r["first_word"], r["first_word"] + r["n_words"]))
        assert len(run - want[r["doc_id"]]) <= 4  # a paragraph may end in a word that differs
        got[r["doc_id"]] |= run
    assert any(want.values()) and all(want[i] <= got[i] for i in want)


def test_every_exact_copy_among_variants_is_found(spark):
    rnd = random.Random(9)
    base = words(rnd, 60)
    keys = lambda passage: [x.tolist() for x in passages.band_keys(passages.word_hashes(" ".join(passage).encode()))]
    variants = []
    for _ in range(60):  # other words wherever the band values stay the same
        variant = base
        for i in range(60):
            other = variant[:i] + words(rnd, 1) + variant[i + 1:]
            variant = other if keys(other) == keys(base) else variant
        variants.append(variant)
    texts = [" ".join(words(rnd, 40) + variants[i % 60] + words(rnd, 40)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["n_words"] for r in passages.repeated_passages(docs).collect()}
    assert all(found.get(i, 0) >= 60 for i in range(60, 120))


def changed(rnd: random.Random, passage: list[str], n: int) -> list[str]:
    at = set(rnd.sample(range(len(passage)), n))
    return [words(rnd, 1)[0] if i in at else w for i, w in enumerate(passage)]


def test_edited_copies_are_found(spark):
    rnd = random.Random(10)
    originals = [words(rnd, 80) for _ in range(200)]
    letter = words(rnd, 80)
    variants = [changed(rnd, letter, 1) for _ in range(200)]
    first = originals + variants
    # Copies with one changed word, copies with two, and copies of the variants of one letter with another changed word.
    again = [changed(rnd, p, 1 + i % 2) for i, p in enumerate(originals)] + [changed(rnd, p, 1) for p in variants]
    texts = [" ".join(words(rnd, 60) + p + words(rnd, 60)) for p in first + again]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id")
    rows = passages.with_clusters(passages.repeated_passages(docs)).collect()
    long = {r["doc_id"] for r in rows if r["n_words"] >= 50}
    share = lambda ids: sum(i in long for i in ids) / len(ids)
    assert min(share(range(400, 600, 2)), share(range(401, 600, 2)), share(range(600, 800))) >= 0.9
    assert not long & set(range(200))
    assert all(r["n_words"] <= 86 for r in rows)
    cluster = {r["doc_id"]: r["component_id"] for r in rows}
    assert all(cluster[i] == i - 400 for i in long if 400 <= i < 600)
    assert sum(cluster.get(i) == 200 for i in range(600, 800)) >= 180


def letters_and_edited_copies(rnd: random.Random) -> tuple[str, list[str]]:
    """A phrase, and sixty texts around it, each again with every seventh word beside the phrase changed."""
    phrase = words(rnd, 30)
    own = [(words(rnd, 24), words(rnd, 24)) for _ in range(60)]
    changed_at = lambda side: [words(rnd, 1)[0] if i in (6, 13, 20) else w for i, w in enumerate(side)]
    copies = [(changed_at(left[::-1])[::-1], changed_at(right)) for left, right in own]
    return " ".join(phrase), [" ".join(words(rnd, 40) + left + phrase + right + words(rnd, 40)) for left, right in own + copies]


def test_edited_copies_around_a_common_phrase_are_found(spark):
    _, texts = letters_and_edited_copies(random.Random(12))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    found = [(r["doc_id"], r["kept_in"]) for r in passages.repeated_passages(docs).collect()]
    assert sorted(found) == [(60 + i, i) for i in range(60)]


def test_edited_copies_read_in_one_batch_are_cut(spark):
    phrase, texts = letters_and_edited_copies(random.Random(13))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert {i for i, text in left.items() if phrase in text} == set(range(60))


def test_many_near_copies_yield_one_span_per_paragraph(spark):
    rnd = random.Random(14)
    letter, line = words(rnd, 80), words(rnd, 30)
    # Near copies of one letter, every second with a word added or dropped, and texts that share nothing but a line.
    edited = [changed(rnd, letter, 2) for _ in range(150)]
    edited = [p[:40] + words(rnd, 1) * (i % 4 // 2) + p[40 + i % 2:] for i, p in enumerate(edited)]
    texts = [" ".join(words(rnd, 60) + p + words(rnd, 60)) for p in edited + [line] * 150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    spans = passages.edited_spans(docs, 50).collect()
    assert len(spans) <= sum(passages.band_keys(passages.word_hashes(t.encode()))[1].size for t in texts)
    assert {s["doc"] for s in spans} >= set(range(5, 150)) and max(s["doc"] for s in spans) < 150
    assert all(60 - 4 <= s["start"] < s["stop"] <= 60 + 81 + 4 and s["stop"] - s["start"] >= 50 for s in spans)


def test_blocks_are_compared_within_and_between():
    # Two groups of one block each, and one that compares two blocks.
    key, blocks, side = np.array([1] * 4 + [2] * 5 + [3]), np.array([0] * 4 + [1] * 5 + [0]), np.array([0] * 4 + [1, 1, 2, 2, 2] + [0])
    got = [(int(x), int(y)) for a, b in passages._pairs(key, blocks, side) for x, y in zip(a, b, strict=True)]
    assert sorted(got) == [(a, b) for a in range(4) for b in range(a)] + [(a, b) for a in (6, 7, 8) for b in (4, 5)]


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [(i, b.tolist(), i % 3) for i, b in enumerate(base)]
    rows += [(100 + i, (b + rng.normal(size=16) * 0.3).tolist(), i % 3) for i, b in enumerate(base)]
    rows += [(200 + i, base[0].tolist(), 0) for i in range(40)]
    bad = [(300, None, 1), (301, [0.0] * 16, 1), (302, [1.0, None], 1), (303, [float("nan")] * 16, 1), (304, base[0].tolist(), None), (305, [], 1)]
    got = embedding_passes.embedding_groups(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([c for _, _, c in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    ids = [i for i, _, _ in rows]
    root = groups_of(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    want = {(i, int(n), root[i], root[i] == i) for i, n in zip(ids, near.sum(axis=1), strict=True)} | {(i, 0, i, True) for i, _, _ in bad}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_close_pairs_are_found_in_a_dense_label(spark):
    rng = np.random.default_rng(11)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # All vectors lie at a cosine of about 0.8 to each other; every twentieth has a partner at 0.94.
    shared = unit(rng.normal(size=64))
    x = unit(np.sqrt(0.8) * shared + np.sqrt(0.2) * unit(rng.normal(size=(10_000, 64))))
    away = rng.normal(size=(500, 64))
    away = unit(away - (away * x[:500]).sum(axis=1, keepdims=True) * x[:500])
    x = np.concatenate((x, 0.94 * x[:500] + np.sqrt(1 - 0.94**2) * away))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["component_id"] for r in embedding_passes.embedding_groups(frame).collect()}
    assert sum(got[i] == got[10_000 + i] for i in range(500)) >= 480


def test_block_tables_find_every_close_fingerprint(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-2**63, 2**63, 50)
    prints = sorted({int(b) ^ int(m) for b in base for m in (0, 1, 1 << 40, 7, 15, (1 << 62) | 3)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = fingerprints.close_fingerprints(frame, frame).collect()
    want = {(a, b) for a in prints for b in prints if ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_equal_texts_have_equal_fingerprints(spark):
    docs = odd_documents(spark).select("doc_id", "text").where("doc_id IS NOT NULL")
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.term_fingerprints(docs).collect()}
    assert len(got) == 8 and got[0] == got[1] == got[2] == 0 and len(set(got.values())) == 6


def test_next_row_crosses_ranges_and_wraps(spark):
    ids = random.Random(6).sample(range(10**6), 200)
    got = fingerprints.with_next(spark.createDataFrame([(i,) for i in ids], "id long"), "id", ["id"]).collect()
    down = sorted(ids, reverse=True)
    assert {tuple(r) for r in got} == set(zip(down, down[1:] + down[:1], strict=True))
