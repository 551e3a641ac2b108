"""Conversation repair and prefix trie against plain search, on turns made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from salesmart.llm import turn_grammar
from salesmart.llm.ordered_digest import ordered_digests
from salesmart.llm.prefix_trie import prefix_trie
from salesmart.llm.turn_grammar import conversation_repairs, placed_turns, repaired_turns
from tests.llm.conversations_by_hand import cheapest_repair, repair_by_hand, trie_by_hand

TURNS = "conv_id long, turn long, role string, text string, place int"


@pytest.mark.parametrize("block", [1, 3, 8, 50])
def test_cheapest_repair_and_first_audit(monkeypatch, block):
    monkeypatch.setattr(turn_grammar, "BLOCK", block)
    rnd = random.Random(block)
    for _ in range(400):
        code = "".join(rnd.choice("suaUAxoOS") for _ in range(rnd.randint(0, 8)))
        turns = [(c.lower(), "", c == "x", int(c.isupper())) for c in code]
        assert turn_grammar.repair(code) == cheapest_repair(turns)[:2], code


def test_repair_of_a_long_conversation_is_quick():
    cost, audit = turn_grammar.repair("ua" * 3000 + "xx" + "ua" * 3000 + "u")
    assert cost == 3 * 2 + 2 and audit == "K" * 6000 + "DD" + "K" * 6001 + "I"


def made_up_turns():
    rnd = random.Random(3)
    rows = [(c, t, rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rnd.choice(["Yes.", "No!", "and then", " \t\n", "", "Is it?  \r\n", "é 漢字", "a.b"]), 0) for c in range(60) for t in range(rnd.randint(1, 7))]
    rows += [rows[0], rows[5], (7, None, "user", "no number.", 0), (8, 90, "user", "after a gap.", 0), (61, None, "assistant", "alone", 0)]
    return rows


def in_order(rows):
    out = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        out.setdefault(c, []).append((t, role, text))
    return out


def test_repairs_match_plain_search(spark):
    rows = made_up_turns()
    placed = placed_turns(spark.createDataFrame(rows, TURNS))
    repairs = conversation_repairs(placed)
    said = {}
    for r in repaired_turns(placed, repairs).orderBy("conversation", "place").collect():
        said.setdefault(r["conversation"], []).append((r["role"], r["text"]))
    got = {r["conversation"]: (*r[1:-1], tuple(said.get(r["conversation"], []))) for r in repairs.collect()}
    assert got == {c: repair_by_hand(turns) for c, turns in in_order(rows).items()}


def test_repair_of_null_and_missing_rows(spark):
    odd = spark.createDataFrame([(1, 0, None, None, 0), (1, 1, "user", None, 0), (2, None, None, "Hm.", 0)], TURNS)
    got = {r["conversation"]: (r["blank"], r["cost"], r["audit"]) for r in conversation_repairs(placed_turns(odd)).collect()}
    assert got == {1: (2, 6, "DD"), 2: (0, 3, "D")}
    assert conversation_repairs(placed_turns(odd.where("false"))).count() == 0


@pytest.mark.parametrize("subtree_turns", [1, 60, 200_000])
def test_trie_matches_grouped_prefixes(spark, subtree_turns, monkeypatch):
    monkeypatch.setattr("salesmart.llm.prefix_trie._subtrees.__defaults__", (2,))
    rnd = random.Random(4)
    talks = {c: tuple(("user", rnd.choice(["hi", "a b", ""])) for _ in range(rnd.randint(0, 6))) for c in range(150)}
    talks |= {c: talks[3] + (("user", "long way"),) * 40 for c in (200, 201)}  # equal to the last turn, and far below the rest
    turns = [(c, t, role, text or None, 0) for c, path in talks.items() for t, (role, text) in enumerate(path)]
    frame = spark.createDataFrame(turns, TURNS).withColumnRenamed("conv_id", "conversation")
    everyone = spark.createDataFrame([(c,) for c in talks], "conversation long")
    got = [tuple(r) for r in prefix_trie(frame, everyone, subtree_turns).collect()]
    assert sorted(got, key=repr) == sorted(trie_by_hand(talks), key=repr)
    assert prefix_trie(frame.where("false"), everyone.where("false")).count() == 0


def test_digests_follow_the_order(spark):
    rows = [(k, i, None if i == 3 else f"é{i}") for k in (None, "a", "b") for i in (10, 2, 3)]
    got = dict(map(tuple, ordered_digests(spark.createDataFrame(rows, "k string, i int, t string"), "k", "i", "t", "|", "sha").collect()))
    assert got == {k: sha256("é2||é10".encode()).hexdigest() for k in (None, "a", "b")}
