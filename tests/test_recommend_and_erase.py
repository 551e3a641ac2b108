"""Recommendations and erasure on rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesmart.plans.erasure import ERASED, PERSONAL, deleted_customers, erase_deleted_customers
from salesmart.plans.inputs import latest_copy
from salesmart.plans.silver import default_store
from salesmart.schemas import CUSTOMERS
from salesmart.session import LAKE_CONF, lake_for


def test_erasure_reaches_every_layer_and_is_repeatable(spark, odd, tmp_path):
    apart = spark.newSession()
    apart.conf.set(LAKE_CONF, str(tmp_path))
    before = {r["CustomerId"] for r in latest_copy(apart, odd, 2).customers.where("Name IS NOT NULL").collect()}
    gone = {r[0] for r in deleted_customers(apart, odd).collect()}
    assert gone and gone & before
    first = sorted(map(str, erase_deleted_customers(apart, odd).collect()))
    store = default_store(apart, odd)
    layers = [store.read_version(CUSTOMERS, run["run_id"]) for run in store.applied(CUSTOMERS)]
    layers += [apart.read.parquet(r["quarantine"]) for r in store.applied(CUSTOMERS)] + [latest_copy(apart, odd, 2).customers]
    for rows in layers:
        assert rows.where(F.col("CustomerId").isin(list(gone)) & F.coalesce(*PERSONAL).isNotNull()).count() == 0
    log = f"{lake_for(apart, odd)}/erasures"
    assert {r[0] for r in apart.read.schema(ERASED).parquet(f"{log}/customers").collect()} == gone
    replaced = apart.read.parquet(f"{log}/replaced").count()
    assert sorted(map(str, erase_deleted_customers(apart, odd).collect())) == first
    assert apart.read.parquet(f"{log}/customers").count() == len(gone) and apart.read.parquet(f"{log}/replaced").count() == replaced
