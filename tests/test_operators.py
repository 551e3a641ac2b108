"""Distributed order statistics, JDBC range splits, connected components: against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.ordered import count_ranked_ahead, running_total, top_with_ties
from salesmart.sources.jdbc import range_predicates


def test_running_total_matches_a_sequential_scan(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(-5, 50)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, v BIGINT")
    got = {r["id"]: r["cum"] for r in running_total(df, [F.col("v").desc_nulls_last(), F.col("id")], "v", "cum",
                                                     buckets=7).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total, want = 0, {}
    for i, v in order:
        total += v or 0
        want[i] = total
    assert got == want


def test_count_ranked_ahead_and_top_with_ties(spark):
    rows = [(i, v) for i, v in enumerate([5, 9, 9, 1, 7, 9, 3, 3, None, 7])]
    df = spark.createDataFrame(rows, "id BIGINT, v BIGINT")
    ahead = {r["id"]: r["a"] for r in count_ranked_ahead(df, "v", "a", descending=True, buckets=3).collect()}
    for i, v in rows:
        assert ahead[i] == (None if v is None else sum(1 for _, w in rows if w is not None and w > v))
    top = {r["id"]: r["rank"] for r in top_with_ties(df, "v", 4).collect()}
    ref = df.where("v IS NOT NULL").withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    assert top == {r["id"]: r["r"] for r in ref.where("r <= 4").collect()}


def test_range_predicates_select_every_row_once(spark):
    rnd = random.Random(5)
    keys = [rnd.randint(-50, 1000) for _ in range(400)] + [None] * 7 + [-50, 1000, 1000]
    df = spark.createDataFrame([(k,) for k in keys], "SaleId BIGINT")
    lo, hi = -50, 1000
    for parts in (1, 2, 7, 64, 5000):
        preds = range_predicates("SaleId", lo, hi, parts)
        seen = []
        for p in preds:
            seen += [r[0] for r in df.where(p).collect()]
        assert sorted(seen, key=repr) == sorted(keys, key=repr)
    assert range_predicates("SaleId", None, None, 4) == ["SaleId IS NOT NULL", "SaleId IS NULL"]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comp.values() for n in ns}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 300), f"k{rnd.randint(1, 220)}") for _ in range(400)]
    edges += [(i, f"chain{i}") for i in range(400, 460)] + [(i + 1, f"chain{i}") for i in range(400, 460)]
    df = spark.createDataFrame(edges, "node BIGINT, key STRING")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_identity_clusters_match_union_find_on_landed_customers(spark, odd):
    from salesmart.plans.identity import customer_identity_clusters
    from tests.oracle import duck_rows
    _, rows = duck_rows(odd, """
        SELECT DISTINCT CustomerId, nullif(lower(trim(Email)), ''), nullif(lower(trim(Address)), ''),
               nullif(lower(trim(City)), '')
        FROM customers WHERE run_id = 4 AND CustomerId IS NOT NULL""")
    edges = []
    for cid, email, address, city in rows:
        if email is not None:
            edges.append((cid, ("e", email)))
        if address is not None and city is not None:
            edges.append((cid, ("a", address, city)))
    comp = union_find(edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    want = {n: (c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    got = {r["CustomerId"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(spark, odd).collect()}
    assert got == want
