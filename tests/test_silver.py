"""Silver replay: resume after a stop, change-count law, and reports from silver."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesmart.plans import silver
from salesmart.plans.sql import load
from salesmart.schemas import ALL_TABLES, ORDERS, silver_schema
from salesmart.session import lake_for


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_resume_after_stop_matches_an_uninterrupted_load(spark, odd):
    root = f"{lake_for(spark, odd)}/test_resume/{uuid.uuid4().hex[:6]}"
    whole = silver.SilverStore(spark, f"{root}/whole")
    silver.load_silver(whole, odd)
    stopped = silver.SilverStore(spark, f"{root}/stopped")
    assert len(silver.load_silver(stopped, odd, max_steps=6)) == 6
    assert {(r["table_name"], r["run_id"]) for r in stopped.log()} == \
        {(t.landed, 1) for t in ALL_TABLES} | {("customers", 2), ("products", 2)}
    rest = silver.load_silver(stopped, odd)
    assert len(rest) == 6 and silver.load_silver(stopped, odd) == []
    for spec in ALL_TABLES:
        assert table_rows(stopped.table(spec)) == table_rows(whole.table(spec))


def test_merge_counts_obey_the_row_law(spark, odd):
    rows = {}
    for r in silver.merge_change_summary(spark, odd).collect():
        rows.setdefault(r["table_name"], []).append(r)
    store = silver.default_store(spark, odd)
    for table, runs in rows.items():
        before = 0
        for r in sorted(runs, key=lambda r: r["run_id"]):
            after = [e for e in store.log() if e["table_name"] == table and e["run_id"] == r["run_id"]][0]["rows"]
            assert before + r["inserted"] == after
            assert r["updated"] + r["unchanged"] + r["untouched"] == before
            before = after


def test_silver_tables_hold_one_row_per_key(spark, odd):
    for spec in ALL_TABLES:
        df = silver._silver_job(spark, odd, spec)
        assert df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count().where("count > 1").count() == 0


def test_incremental_load_carries_on_from_the_stored_watermark(spark, odd):
    root = f"{lake_for(spark, odd)}/test_increment/{uuid.uuid4().hex[:6]}"
    landed = lambda *rows: spark.createDataFrame(rows, "OrderId long, CustomerId long, OrderDate string")
    load = lambda rows, **more: silver.incremental_load(spark, root, rows, ORDERS, "OrderDate", "2024-01-02 14:42:00", **more)
    orders = lambda df: sorted((r["OrderId"], r["CustomerId"], str(r["OrderDate"])) for r in df.collect())
    with pytest.raises(ValueError):
        load(landed((1, 1, "2023-01-01")))
    base = spark.createDataFrame([], silver_schema(ORDERS))
    first = load(landed((1, 10, "2023-01-01"), (2, 20, "2023-03-01"), (3, 30, None)), base=base)
    assert orders(first) == [(1, 10, "2023-01-01"), (2, 20, "2023-03-01")]
    # Order 1 changed and order 4 came late, both before the mark of 2023-03-01; order 2 changed on that day.
    second = load(landed((1, 11, "2023-01-01"), (2, 21, "2023-03-01"), (4, 40, "2023-02-01"), (5, 50, "2023-04-01")))
    assert orders(second) == [(1, 10, "2023-01-01"), (2, 21, "2023-03-01"), (5, 50, "2023-04-01")]
    # Had the mark not moved on, order 6 would be read.
    third = load(landed((6, 60, "2023-03-15"), (7, 70, "2023-04-01")))
    assert orders(third) == [*orders(second), (7, 70, "2023-04-01")]
