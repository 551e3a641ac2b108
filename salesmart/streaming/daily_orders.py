"""New orders per order day from a stream of landed order copies, with an event-time watermark.

An *event* is the first landing of an order: the rows of a non-NULL OrderId in
the earliest run that holds it, timed by the earliest order date parsed from
those rows (orders whose first rows carry no date are dropped).  Each run sees
the watermark left by the runs before it: 30 days before the latest event time
seen so far.  Events older than their run's watermark are late; they go to a
side table with their run instead of the counts.

The keys already seen, the events and the watermark are kept as tables next to
the stream checkpoint, so a restarted job continues with the same state.  Keys
seen are matched with an anti join, so the state scales like any table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_order_date
from salesmart.schemas import ORDERS
from salesmart.session import folder_exists, lake_for, landed_job
from salesmart.streaming.runs import run_batches, run_to_end

STATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("events", T.StringType()),
    T.StructField("max_event_time", T.DateType()), T.StructField("watermark", T.DateType()),
])


class DailyOrderState:
    """Per-run state rows: where the run's events are and the event-time high-water mark."""

    def __init__(self, spark: SparkSession, root: str, delay_days: int):
        self.spark, self.root, self.delay = spark, root.rstrip("/"), delay_days

    def log(self) -> list[dict]:
        path = f"{self.root}/_state"
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(path).collect() if folder_exists(self.spark, path) else []
        return sorted((r.asDict() for r in rows), key=lambda r: r["run_id"])

    def events(self) -> DataFrame | None:
        paths = [r["events"] for r in self.log()]
        return self.spark.read.parquet(*paths) if paths else None

    def apply(self, run: dict, rows: DataFrame) -> None:
        spark, log = self.spark, self.log()
        seen = self.events()
        high = max((r["max_event_time"] for r in log if r["max_event_time"] is not None), default=None)
        mark = None if high is None else high - dt.timedelta(days=self.delay)
        first = rows.where(F.col("OrderId").isNotNull())
        if seen is not None:
            first = first.join(seen.select("OrderId"), "OrderId", "left_anti")
        events = first.groupBy("OrderId").agg(F.min(parse_order_date("OrderDate")).alias("event_time"))
        late = F.lit(False) if mark is None else F.coalesce(F.col("event_time") < F.lit(mark), F.lit(False))
        path = f"{self.root}/events/run={run['run_id']}-{uuid.uuid4().hex[:8]}"
        (events.select("OrderId", "event_time", late.alias("late"), F.lit(run["run_id"]).cast("bigint").alias("run_id"))
         .write.mode("errorifexists").parquet(path))
        stored = spark.read.parquet(path)
        run_high = stored.agg(F.max("event_time")).first()[0]
        new_high = max([d for d in (high, run_high) if d is not None], default=None)
        state = [(int(run["run_id"]), path, new_high, mark)]
        spark.createDataFrame(state, STATE_SCHEMA).write.mode("append").parquet(f"{self.root}/_state")

    def applied(self) -> set[int]:
        return {r["run_id"] for r in self.log()}

    def daily_counts(self) -> DataFrame:
        ev = self.events()
        if ev is None:
            return self.spark.createDataFrame([], "order_day DATE, orders BIGINT")
        return (ev.where(F.col("event_time").isNotNull() & ~F.col("late"))
                .groupBy(F.col("event_time").alias("order_day")).agg(F.count(F.lit(1)).alias("orders")))

    def late_events(self) -> DataFrame | None:
        ev = self.events()
        return None if ev is None else ev.where(F.col("late"))


def stream_daily_orders(spark: SparkSession, data_dir: str, root: str, delay_days: int = 30) -> DailyOrderState:
    """Consume every landed order run not yet processed into the state at ``root``."""
    state = DailyOrderState(spark, f"{root}/state", delay_days)
    handler = run_batches(spark, data_dir, ORDERS, state.applied, state.apply)
    run_to_end(spark, data_dir, ORDERS, handler, f"{root}/_checkpoint")
    return state


@landed_job
def streaming_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time newly landed orders per order day; late ones are kept aside with their run."""
    state = stream_daily_orders(spark, data_dir, f"{lake_for(spark, data_dir)}/streaming/daily_orders")
    return state.daily_counts()
