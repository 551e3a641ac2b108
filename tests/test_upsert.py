"""Keyed Type 1 upsert: the change test, NULL keys, audit stamps and repeat-safety."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators.snapshot import keyed_snapshot
from salesmart.operators.upsert import scd1_merge

T1, T2 = "2024-01-01 05:30:00", "2024-01-02 05:30:00"
SCHEMA = "Id BIGINT, City STRING, Email STRING"


def target(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return scd1_merge(None, df, "Id", ["City", "Email"], T1).drop("_change")


def merged(spark, null_safe=False):
    old = target(spark, [(1, "A", "a"), (2, "A", "a"), (3, "A", None), (4, "A", "a"), (5, "A", "a"),
                         (6, "A", "a"), (None, "A", "a")])
    new = spark.createDataFrame([(1, "A", "a"), (2, "B", "a"), (3, "A", "a"), (4, "A", None), (5, "B", None),
                                 (7, "A", "a"), (None, "A", "a")], SCHEMA)
    out = scd1_merge(old, new, "Id", ["City", "Email"], T2, null_safe=null_safe)
    return [(r["Id"], r["City"], r["Email"], str(r["InsertedDatetime"]), r["UpdatedDatetime"], r["_change"])
            for r in out.collect()]


def test_three_valued_change_test(spark):
    got = sorted(merged(spark), key=repr)
    want = sorted([(1, "A", "a", T1, None, "unchanged"), (2, "B", "a", T1, T2, "updated"),
                   (3, "A", None, T1, None, "unchanged"), (4, "A", "a", T1, None, "unchanged"),
                   (5, "B", None, T1, T2, "updated"), (6, "A", "a", T1, None, "untouched"),
                   (7, "A", "a", T2, None, "inserted"), (None, "A", "a", T1, None, "untouched"),
                   (None, "A", "a", T2, None, "inserted")], key=repr)
    assert got == want


def test_null_safe_change_test_applies_changes_to_and_from_null(spark):
    got = {(r[0], r[5]) for r in merged(spark, null_safe=True)}
    assert (3, "updated") in got and (4, "updated") in got
    row3 = [r for r in merged(spark, null_safe=True) if r[0] == 3][0]
    assert row3[2] == "a" and row3[4] == T2


def test_snapshot_sets_conflicting_keys_aside(spark):
    # Made-up landed rows: a repeat, a key with two different rows, NULL keys.
    rows = spark.createDataFrame([(1, "A", "a"), (1, "A", "a"), (2, "A", "a"), (2, "B", "a"), (None, "X", None),
                                  (None, "X", None), (3, None, None)], SCHEMA)
    snap = keyed_snapshot(rows, "Id")
    assert sorted(map(tuple, snap.rows.collect()), key=repr) == sorted(
        [(1, "A", "a"), (None, "X", None), (3, None, None)], key=repr)
    assert sorted(map(tuple, snap.set_aside().collect())) == [(2, "A", "a"), (2, "B", "a")]


def test_rows_of_few_conflicting_keys_are_found_without_a_shuffle_of_all_rows(spark):
    rows = spark.range(20_000).selectExpr("id % 19999 AS Id", "if(id = 0, 'A', 'B') AS City", "'a' AS Email").localCheckpoint()
    aside = keyed_snapshot(rows, "Id").set_aside()
    assert "BroadcastHashJoin" in aside._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, aside.collect())) == [(0, "A", "a"), (0, "B", "a")]


def test_a_null_beside_a_value_makes_a_key_conflict(spark):
    # Made-up landed rows: columns that are NULL in some rows of a key only, or in all of them.
    rows = spark.createDataFrame([(1, "A", None), (1, "A", "a"), (2, None, "a"), (2, None, "a"), (3, "A", None), (3, None, "a")], SCHEMA)
    snap = keyed_snapshot(rows, "Id")
    assert list(map(tuple, snap.rows.collect())) == [(2, None, "a")]
    assert sorted(map(tuple, snap.set_aside().collect()), key=repr) == sorted(
        [(1, "A", None), (1, "A", "a"), (3, "A", None), (3, None, "a")], key=repr)


def test_landed_rows_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(1, "B", "a"), (None, "X", None)], SCHEMA).write.parquet(f"{tmp_path}/new")
    plan = keyed_snapshot(spark.read.parquet(f"{tmp_path}/new"), "Id").rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2, plan  # rows with a key, and those without


keys = st.integers(min_value=1, max_value=30)
vals = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(keys, st.tuples(vals, vals), min_size=1, max_size=25),
       st.dictionaries(keys, st.tuples(vals, vals), max_size=25))
def test_repeating_a_merge_changes_nothing(spark, first, second):
    t = target(spark, [(k, a, b) for k, (a, b) in first.items()])
    src = spark.createDataFrame([(k, a, b) for k, (a, b) in second.items()], SCHEMA)
    once = scd1_merge(t, src, "Id", ["City", "Email"], T2).drop("_change").cache()
    twice = scd1_merge(once, src, "Id", ["City", "Email"], "2024-01-03 05:30:00")
    changes = {r["_change"] for r in twice.collect()}
    assert "updated" not in changes and "inserted" not in changes
    before = {r["Id"]: str(r["InsertedDatetime"]) for r in t.collect()}
    after = {r["Id"]: str(r["InsertedDatetime"]) for r in once.collect()}
    assert set(before) <= set(after)
    assert all(after[k] == v for k, v in before.items())
    assert once.where(F.col("Id").isNotNull()).groupBy("Id").count().where("count > 1").count() == 0
