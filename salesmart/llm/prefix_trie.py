"""Prefix trie of conversations, built from the longest ones down by truncation peeling.

A node is a distinct sequence of first turns.  Peeling starts at the greatest depth:
conversations that end there merge with the nodes that survive from below, each merged
node is finished, loses its last turn and is regrouped one level up with what it has
gathered.  So nodes are found and aggregated in one pass from the leaves to the root.

Subtrees are independent, so each is peeled by one task, in memory.  A subtree starts at
the least depth at which its distinct conversations have no more than ``subtree_turns``
turns in all, or are a handful; a popular opening is therefore split at a deeper turn, not
held by one task.  The few levels
above the subtrees are peeled by Spark, one grouping a level, which combines rows before
it shuffles them.  Identical conversations count as one from the start.

A turn is known by the MD5 of its role and text, a node by the MD5 of its turns, so texts
are read once and never shuffled.  A conversation is held as 40 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.mixing import word_count
from salesmart.llm.ordered_digest import ordered_digests
from salesmart.session import materialize

SUBTREE_TURNS = 200_000
HANDFUL = 16

_NODE = ("conversation long, depth long, parent_conversation long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node binary, parent binary, trail array<binary>, words array<long>")
_ARROW = pa.schema([*((n, pa.int64()) for n in ("conversation", "depth", "parent_conversation", "n_convs", "n_children", "n_leaves",
                                                "saved_tokens")), ("ends_sha256", pa.string()), ("node", pa.binary()),
                    ("parent", pa.binary()), ("trail", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])
_ROOT = b""


def _trails(conversations: pa.Array) -> pa.Array:
    """The node at each depth of a conversation, from its turns' digests."""
    out = []
    for digests in conversations:
        node, trail = _ROOT, []
        for d in digests.as_py():
            node = hashlib.md5(node + d).digest()
            trail.append(node)
        out.append(trail)
    return pa.array(out, pa.list_(pa.binary()))


def _distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: how many conversations have it, the least of them and the digest of all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.select("conversation", F.struct("turn", digest.alias("digest"), word_count(text).alias("words")).alias("t"))
    whole = said.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = conversations.join(whole, "conversation", "left")
    held = materialize(whole.select(
        "conversation", F.arrow_udf(_trails, "array<binary>")(F.coalesce("t.digest", F.array().cast("array<binary>"))).alias("trail"),
        F.coalesce("t.words", F.array().cast("array<long>")).alias("words")), "trails")
    end = F.when(F.size("trail") > 0, F.element_at("trail", -1)).otherwise(F.lit(_ROOT))
    ended = held.withColumn("node", end)
    ids = ordered_digests(ended, "node", "conversation", "conversation", ",", "ends_sha256")
    counts = ended.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conversation").alias("conversation"))
    # The least conversation brings the trail, so that only one trail per distinct sequence is shuffled.
    return counts.join(ids, "node").join(held, "conversation")


def _subtrees(distinct: DataFrame, most: int, handful: int = HANDFUL) -> tuple[DataFrame, int]:
    """``distinct`` with the depth at which each one's subtree starts (0: it ends above all subtrees), and the greatest."""
    left, done, depth = distinct, distinct.where("false").withColumn("cut", F.lit(0)), 0
    while True:
        depth += 1
        done = done.unionByName(left.where(F.size("trail") < depth).withColumn("cut", F.lit(0)))
        left = left.where(F.size("trail") >= depth).withColumn("top", F.element_at("trail", depth))
        sizes = left.groupBy("top").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("trail")).alias("turns"))
        crowded = materialize(sizes.where((F.col("rows") > handful) & (F.col("turns") > most)).select("top"), "crowded")
        done = done.unionByName(left.join(crowded, "top", "left_anti").drop("top").withColumn("cut", F.lit(depth)))
        if crowded.isEmpty():
            return done, depth
        left = materialize(left.join(crowded, "top", "left_semi").drop("top"), "shared")


def _peel(rows: list[dict], cut: int) -> list[dict]:
    """The nodes of one subtree whose top lies at depth ``cut``, given its distinct conversations."""
    ending = defaultdict(list)
    for r in rows:
        ending[len(r["trail"])].append(r)
    survivors: dict[bytes, dict] = {}
    below: list[dict] = []
    out: list[dict] = []
    for depth in range(max(ending), cut - 1, -1):
        for r in ending[depth]:
            node = survivors.setdefault(r["trail"][-1], _new(r, depth))
            node["n_convs"] += r["n_convs"]
            node["ends_sha256"] = r["ends_sha256"]
            node["conversation"] = min(node["conversation"], r["conversation"])
        stripped: dict[bytes, dict] = {}
        for node in survivors.values():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["from"]["words"][depth - 1]
            if depth > cut:
                up = stripped.setdefault(node["parent"], _new(node["from"], depth - 1))
                up["conversation"] = min(up["conversation"], node["conversation"])
                up["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    up[total] += node[total]
        for node in below:
            node["parent_conversation"] = survivors[node["parent"]]["conversation"]
        out += below
        below, survivors = list(survivors.values()), stripped
    for top in below:  # what the levels above need to go on
        top["trail"], top["words"] = top["from"]["trail"][:cut - 1], top["from"]["words"][:cut - 1]
    return out + below


def _new(row: dict, depth: int) -> dict:
    trail = row["trail"]
    return {"conversation": row["conversation"], "depth": depth, "parent_conversation": None, "n_convs": 0, "n_children": 0,
            "n_leaves": 0, "saved_tokens": 0, "ends_sha256": None, "node": trail[depth - 1],
            "parent": trail[depth - 2] if depth > 1 else _ROOT, "trail": None, "words": None, "from": row}


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel subtree by subtree; the rows of a subtree follow each other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    ready: list[dict] = []
    for _, subtree in groupby(rows, key=lambda r: r["top"]):
        members = list(subtree)
        ready += _peel(members, members[0]["cut"])
        if len(ready) > 5_000:
            yield pa.RecordBatch.from_pylist(ready, _ARROW)
            ready = []
    yield pa.RecordBatch.from_pylist(ready, _ARROW)


def _merged(level: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level above the subtrees, from conversations that end there and nodes stripped from below."""
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = level.groupBy("node").agg(F.min("conversation").alias("conversation"), F.max("ends_sha256").alias("ends_sha256"),
                                      F.max("trail").alias("trail"), F.max("words").alias("words"), *totals)
    last = F.element_at("words", depth) if depth else F.lit(0)
    return (nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * last)
            .withColumns({"depth": F.lit(depth).cast("long"), "parent": _at("trail", depth - 1)}))


def _at(trail: str, depth: int) -> Column:
    return F.lit(None).cast("binary") if depth < 0 else F.lit(_ROOT) if depth == 0 else F.element_at(trail, depth)


def _stripped(nodes: DataFrame, depth: int) -> DataFrame:
    """Nodes of the level below ``depth``, each as one child of the node it becomes without its last turn."""
    return nodes.select(F.col("parent").alias("node"), "conversation", F.lit(None).cast("string").alias("ends_sha256"),
                        F.slice("trail", 1, depth).alias("trail"), F.slice("words", 1, depth).alias("words"),
                        "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame, subtree_turns: int = SUBTREE_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has conversation (long), turn, role and text; ``conversations`` lists every conversation once, also those
    without turns, which end at the root.  NULL turns come first; a NULL role or text is an empty one; turns with one number
    go by their digest.  Without conversations there are no nodes.

    Returns conversation (the least member), depth, parent_conversation (the parent's least member), n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that need not be processed again in the
    subtree when a shared turn is processed once) and ends_sha256 (digest of the members that end at the node).
    """
    distinct = materialize(_distinct_conversations(turns, conversations), "distinct")
    placed, deepest = _subtrees(distinct, subtree_turns)
    placed = materialize(placed, "placed")
    below = placed.where("cut > 0").withColumn("top", F.expr("element_at(trail, cut)"))
    below = below.select("top", "cut", "conversation", "n_convs", "ends_sha256", "trail", "words")
    peeled = materialize(below.repartition("top").sortWithinPartitions("top").mapInArrow(_peel_subtrees, _NODE), "peeled")

    zero = F.lit(0).cast("long")
    above = placed.where("cut = 0").select("node", "conversation", "ends_sha256", "trail", "words", "n_convs", zero.alias("n_children"),
                                           zero.alias("n_leaves"), zero.alias("saved_tokens"))
    tops = peeled.where("trail IS NOT NULL")
    levels: list[DataFrame] = []
    for depth in range(deepest - 1, -1, -1):
        level = above.where(F.size("trail") == depth).unionByName(_stripped(tops.where(F.col("depth") == depth + 1), depth))
        if levels:
            level = level.unionByName(_stripped(levels[-1], depth))
        levels.append(materialize(_merged(level, depth), "level"))
    out = ["conversation", "depth", "parent_conversation", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = peeled.where("trail IS NULL").select(out)
    parents = levels[0].select("node", "conversation")
    for level in levels[1:]:
        parents = parents.unionByName(level.select("node", "conversation"))
    parents = parents.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"))
    for level in (tops.drop("parent_conversation"), *levels):
        nodes = nodes.unionByName(level.join(parents, "parent", "left").select(out))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
