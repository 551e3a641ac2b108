"""Streaming jobs restart from their checkpoints and state without changing their results."""

from __future__ import annotations

import uuid

from salesmart.plans.sql import load
from salesmart.schemas import SALES
from salesmart.session import LAKE_CONF
from salesmart.streaming import daily_orders, monthly_line_counts
from tests.oracle import assert_same_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restarted_streams_keep_their_results(spark, odd, tmp_path):
    old = spark.conf.get(LAKE_CONF)
    spark.conf.set(LAKE_CONF, str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}"))
    try:
        first = rows(monthly_line_counts.streaming_monthly_line_counts(spark, odd))
        again = monthly_line_counts.streaming_monthly_line_counts(spark, odd)
        assert rows(again) == first
        assert_same_rows(again, odd, load("streaming_monthly_line_counts"))
        days = rows(daily_orders.streaming_daily_orders(spark, odd))
        restarted = daily_orders.streaming_daily_orders(spark, odd)
        assert rows(restarted) == days
        assert_same_rows(restarted, odd, load("streaming_daily_orders"))
    finally:
        spark.conf.set(LAKE_CONF, old)


def test_daily_orders_state_keeps_late_events_aside(spark, odd, tmp_path):
    state = daily_orders.stream_daily_orders(spark, odd, str(tmp_path / "daily"))
    log = state.log()
    assert [r["run_id"] for r in log] == [1, 2, 4]
    assert log[0]["watermark"] is None and all(r["watermark"] is not None for r in log[1:])
    late = state.late_events()
    for r in late.collect():
        mark = [e["watermark"] for e in log if e["run_id"] == r["run_id"]][0]
        assert r["event_time"] < mark


def test_files_streamed_before_their_run_succeeded_count(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from salesmart.plans.silver import silver_sales
    from salesmart.streaming.sales_upsert import stream_sales_upsert
    data = str(tmp_path / "data")
    lines, runs = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("order_lines", "load_runs"))
    early = (F.col("run_id") < 4) | (F.xxhash64("SaleId") % 2 == 0)
    lines.where(early).write.parquet(f"{data}/order_lines.parquet")
    runs.where("run_id < 4").write.parquet(f"{data}/load_runs.parquet")
    stream_sales_upsert(spark, data, str(tmp_path / "stream"))
    lines.where(~early | early.isNull()).write.mode("append").parquet(f"{data}/order_lines.parquet")
    runs.where("run_id = 4").write.mode("append").parquet(f"{data}/load_runs.parquet")
    store = stream_sales_upsert(spark, data, str(tmp_path / "stream"))
    assert rows(store.table(SALES)) == rows(silver_sales(spark, odd))
