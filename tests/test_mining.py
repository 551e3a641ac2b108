"""Frequent itemsets and sketches against brute force and exact counts."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from salesmart.plans import baskets, reports, sketches
from salesmart.plans.analytics import order_totals
from salesmart.plans.inputs import latest_copy


def test_frequent_itemsets_match_enumeration(spark):
    rnd = random.Random(7)
    # Made-up baskets with a few planted product groups.
    groups = [[1, 2, 3], [2, 4], [5, 6, 7, 8]]
    data = []
    for oid in range(300):
        items = set(rnd.sample(range(1, 30), rnd.randint(1, 4)))
        if rnd.random() < 0.3:
            items |= set(rnd.choice(groups))
        data.append((oid, sorted(items)))
    df = spark.createDataFrame(data, "OrderId BIGINT, items ARRAY<BIGINT>")
    got = {tuple(sorted(r["items"])): r["freq"] for r in baskets.frequent_itemsets(df, 6, len(data)).collect()}
    want = {}
    for _, items in data:
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                want[combo] = want.get(combo, 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 6}


def test_frequent_product_sets_are_closed_under_subsets(spark, small):
    sets = {tuple(r["products"]): r["orders"] for r in baskets.frequent_product_sets(spark, small).collect()}
    for items, n in sets.items():
        assert list(items) == sorted(items) and len(items) >= 2
        for k in range(2, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= n


def test_distinct_estimates_within_five_percent(spark, small):
    exact = {r["ProductId"]: r["customer_count"] for r in reports.product_unique_customers(spark, small).collect()}
    est = {r["ProductId"]: r["customers_estimate"]
           for r in sketches.approx_distinct_customers_per_product(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_distinct_estimates_do_not_hold_a_full_sketch_per_product(spark, small):
    plan = sketches.approx_distinct_customers_per_product(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # sorts its rows beyond a few groups


def test_heavy_products_clean_no_table_but_the_sale_lines(spark, small, tmp_path):
    apart = spark.newSession()
    apart.conf.set("salesmart.lake.dir", str(tmp_path))
    assert sketches.approx_heavy_products(apart, small).count() > 0
    assert {p.name for p in tmp_path.glob("*/clean/run=*/*/*")} == {"order_lines"}


def test_quantiles_within_rank_error(spark, small):
    c = latest_copy(spark, small)
    values = {}
    for r in (order_totals(spark, small, copy=c)
              .where(F.col("order_value").isNotNull() & F.col("OrderDate").isNotNull())
              .select(F.trunc("OrderDate", "month").alias("m"), "order_value").collect()):
        values.setdefault(r["m"], []).append(r["order_value"])
    for r in sketches.approx_order_value_quantiles(spark, small).collect():
        vals = sorted(values[r["order_month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_heavy_products_meet_the_bounds(spark, small):
    lines = latest_copy(spark, small).lines.where(F.col("ProductId").isNotNull())
    n = lines.count()
    exact = {r["ProductId"]: r["count"] for r in lines.groupBy("ProductId").count().collect()}
    got = {r["ProductId"]: r["lines_estimate"] for r in sketches.approx_heavy_products(spark, small).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)
