"""Near-duplicate documents by SimHash fingerprints joined through a binary trie.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
All pairs of fingerprints within a few bits of each other come from a self-join
of their binary trie: two nodes are walked down together, the bits in which
their paths differ are counted, and a pair of nodes is dropped once the count
exceeds its budget.

The budget is spent in two walks.  If two fingerprints differ in at most m bits,
one of their halves differs in at most m // 2.  One walk therefore reads the bits
as they are and the other with the halves swapped, and both allow only m // 2
differences in the first half; together they miss nothing and visit far fewer nodes.

On Spark, the nodes at some depth are the unit of work: every fingerprint is sent
to the node pairs it belongs to, and each pair is walked further down in one task.
Node pairs with too many fingerprints are opened a few levels deeper first, so a
crowded branch is spread over more tasks.  A task returns a link from each row to
its group's smallest row, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import utf8
from salesmart.llm.forest import join_roots
from salesmart.operators.components import linked_components
from salesmart.session import materialize, spark_job

SEED = 42
HALF = 32
NODE_ROWS = 20_000
LEAF_PAIRS = 64
BLOCK_PAIRS = 1 << 20


def shingle_fingerprint(text: bytes | None, words: int) -> int:
    """64-bit fingerprint, as a signed integer: bit i is 1 if over half of the shingle hashes have it set.

    Words are runs of non-space bytes, ASCII capitals lower-cased.  A text with
    fewer words than a shingle is one shingle; a text without words gets zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(tokens))
    spans = zip(starts[:len(starts) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes = np.fromiter((digest(joined[i:j]) for i, j in spans), dtype=np.uint64, count=len(tokens) - k + 1)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, words: int = 3) -> Column:
    """Column with the 64-bit SimHash fingerprint of a text's word shingles, as a long."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((shingle_fingerprint(t, words) for t in utf8(texts)), pa.int64())

    return fingerprint(text)


def _expand(al, ah, bl, bh, same) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of range pairs, in blocks; within one range only those in ascending order."""
    while (big := ((ah - al) * (bh - bl) > BLOCK_PAIRS) & (ah - al > 1)).any():
        mid = (al + ah) // 2
        al, ah = np.concatenate((al, mid[big])), np.concatenate((np.where(big, mid, ah), ah[big]))
        bl, bh, same = (np.concatenate((x, x[big])) for x in (bl, bh, same))
    size = (ah - al) * (bh - bl)
    block = np.cumsum(size) // BLOCK_PAIRS
    for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
        n = size[cut]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat((bh - bl)[cut], n)
        i, j = np.repeat(al[cut], n) + at // width, np.repeat(bl[cut], n) + at % width
        keep = ~np.repeat(same[cut], n) | (i < j)
        yield i[keep], j[keep]


def trie_pairs(a: np.ndarray, b: np.ndarray, same: bool, depth: int, errors: int,
               budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two sorted runs of fingerprints whose first halves differ in at most ``budget`` bits.

    Each run is one trie node at ``depth``; their paths so far differ in
    ``errors`` bits.  A node is a range of rows, and its children are found by
    binary search.  Small node pairs are returned as they are, so some pairs
    may exceed the budget.
    """
    al, ah, bl, bh = (np.array([x]) for x in (0, len(a), 0, len(b)))
    e, s = np.array([errors]), np.array([same])
    for bit in range(63 - depth, -1, -1):
        done = ((ah - al) * (bh - bl) <= LEAF_PAIRS) | (bit < 64 - HALF)
        if done.any():
            yield from _expand(al[done], ah[done], bl[done], bh[done], s[done])
        al, ah, bl, bh, e, s = (x[~done] for x in (al, ah, bl, bh, e, s))
        if not len(al):
            return
        one = np.uint64(1 << bit)
        above = ~np.uint64((1 << (bit + 1)) - 1)
        am = np.clip(np.searchsorted(a, (a[al] & above) | one), al, ah)
        bm = np.clip(np.searchsorted(b, (b[bl] & above) | one), bl, bh)
        no = np.zeros(len(s), dtype=bool)
        children = ((al, am, bl, bm, e, s), (am, ah, bm, bh, e, s), (al, am, bm, bh, e + 1, no), (am, ah, bl, bm, e + 1 + s * budget, no))
        al, ah, bl, bh, e, s = (np.concatenate(x) for x in zip(*children, strict=True))
        live = (ah > al) & (bh > bl) & (e <= budget)
        al, ah, bl, bh, e, s = (x[live] for x in (al, ah, bl, bh, e, s))


def _masks(bits: int, most: int) -> list[int]:
    return [sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)]


def _open_nodes(rows: DataFrame, depth: int, deeper: int, budget: int) -> DataFrame:
    """Send each row to the node pairs at ``deeper`` below the node pair it is in at ``depth``."""
    masks = F.array(*(F.array(*(F.lit(m).cast("long") for m in _masks(deeper - depth, left))) for left in range(budget + 1)))
    moved = F.shiftleft("apart", deeper - depth)
    left = F.greatest(F.lit(budget) - F.bit_count("apart"), F.lit(0))
    path = F.shiftrightunsigned("f", 64 - deeper)
    return (rows.withColumn("more", F.explode(F.element_at(masks, left + 1)))
            .withColumn("apart", moved.bitwiseOR(F.col("more")))
            .withColumn("node", F.least(path, path.bitwiseXOR(F.col("apart"))))
            .select("turned", "node", "apart", (path != F.col("node")).alias("side"), "f", "id"))


def fingerprint_links(prints: DataFrame, max_bits: int = 3, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint`` (long) with its ``id``
    (long).  The links form the same groups as all near pairs would.
    """
    budget = max_bits // 2
    depth = 6
    rows = prints.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("turned"), F.col("fingerprint").alias("f"), "id")
    half = F.shiftleft("f", HALF).bitwiseOR(F.shiftrightunsigned("f", HALF))
    rows = (rows.withColumn("f", F.when(F.col("turned") == 1, half).otherwise(F.col("f")))
            .withColumn("node", F.lit(0).cast("long")).withColumn("apart", F.lit(0).cast("long")))
    key = ["turned", "node", "apart"]
    rows, parts, at = _open_nodes(rows, 0, depth, budget), [], depth
    while True:
        crowded = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_rows).drop("n")
                   if at < HALF - 2 else None)
        if crowded is not None:
            crowded = materialize(crowded, "crowded")
        if crowded is None or crowded.isEmpty():
            parts.append(rows.withColumn("depth", F.lit(at)))
            break
        parts.append(rows.join(crowded, key, "left_anti").withColumn("depth", F.lit(at)))
        rows = materialize(_open_nodes(rows.join(crowded, key, "left_semi"), at, min(at + 6, HALF - 2), budget), "nodes")
        at = min(at + 6, HALF - 2)
    work = parts[0]
    for p in parts[1:]:
        work = work.unionByName(p)

    def walk(group: pa.Table) -> pa.Table:
        f = group["f"].to_numpy().view(np.uint64)
        ids, side = group["id"].to_numpy(), group["side"].to_numpy()
        apart, at = group["apart"][0].as_py(), group["depth"][0].as_py()
        order = np.lexsort((ids, f, side))
        f, ids, cut = f[order], ids[order], int(len(f) - side.sum())
        runs = (f, f, True) if apart == 0 else (f[:cut], f[cut:], False)
        root = np.arange(len(f))
        if len(runs[0]) and len(runs[1]):
            for i, j in trie_pairs(*runs, at, apart.bit_count(), budget):
                j = j if apart == 0 else j + cut
                near = np.bitwise_count(f[i] ^ f[j]) <= max_bits
                root = join_roots(root, i[near], j[near])
        linked = np.flatnonzero(root != np.arange(len(f)))
        return pa.table({"a": ids[root[linked]], "b": ids[linked]})

    return work.groupBy("depth", *key).applyInArrow(walk, "a long, b long")


def simhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    component_id is the smallest key reachable over links of at most ``max_bits``
    differing bits, the row's own included.  Texts that are NULL, empty or blank
    share fingerprint zero and are linked like any other.  ``key`` is a long; rows
    that repeat a key keep their own fingerprint and group, and a row without a key
    gets its group but never names one.
    """
    prints = materialize(docs.select(F.col(key).alias("id"), simhash(text, words).alias("fingerprint")), "prints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "firsts")
    found = linked_components(fingerprint_links(firsts.where(F.col("id").isNotNull()), max_bits))
    classes = materialize(firsts.join(found.withColumnRenamed("node", "id"), "id", "left")
                          .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


@spark_job
def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint, in hexadecimal, and its group of near duplicates."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_per_group(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that name their group: one of each set of near duplicates stays."""
    groups = simhash_groups(docs, key=key)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(materialize(dropped, "dropped"), key, "left_anti")
