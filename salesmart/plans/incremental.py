"""Incremental load of orders together with their sale lines.

A full replay reads every landed copy whole.  This load reads, after the first run, only orders
dated on or after the watermark that the run before stored, and only the lines of the orders it
read.  Late orders, orders without a date, and changes to older ones are missed by design: that is
the price of reading little.

Each load writes one folder with both tables and the rows it set aside, and then one line in the load
log, which names the folder and the new watermark.  A load stopped before that line is simply
repeated, and no run is applied twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.operators.concurrent import run_concurrently
from salesmart.operators.snapshot import keyed_snapshot
from salesmart.operators.upsert import CHANGE, scd1_merge
from salesmart.schemas import ORDERS, SALES, TableSpec, silver_schema
from salesmart.session import folder_exists, lake_for, landed_job, materialize
from salesmart.sources.landed import landed_run, run_log

LOG = "run_id BIGINT, folder STRING, watermark DATE"


@dataclass
class IncrementalSales:
    """A folder with the order and sale-line tables and the log of the loads that made them."""

    spark: SparkSession
    root: str

    def last_load(self) -> dict | None:
        """The newest log line: the run it applied, its folder and its watermark."""
        log = f"{self.root}/_loads"
        row = self.spark.read.schema(LOG).parquet(log).orderBy(F.desc("run_id")).first() if folder_exists(self.spark, log) else None
        return None if row is None else row.asDict()

    def table(self, spec: TableSpec) -> DataFrame:
        last = self.last_load()
        if last is None:
            raise ValueError(f"{self.root} holds no load yet")
        return self._read(last, spec)

    def _read(self, load: dict, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(silver_schema(spec)).parquet(f"{self.root}/{load['folder']}/{spec.name}")

    def load(self, run_id: int, stamp_text: str, orders: DataFrame, lines: DataFrame) -> bool:
        """Apply one run's landed orders and lines from the stored watermark on; False if the run was applied before."""
        last = self.last_load()
        if last is not None and last["run_id"] >= run_id:
            return False
        mark = last["watermark"] if last is not None else None
        orders = orders.withColumn("OrderDate", parse_order_date("OrderDate"))
        if mark is not None:
            # Stored, as the orders are merged and also decide which lines are read.
            orders = materialize(orders.where(F.col("OrderDate") >= F.lit(mark)), "orders")
            lines = lines.join(orders.select("OrderId"), "OrderId", "left_semi").select(*SALES.columns)
        folder = f"run={run_id}-{uuid.uuid4().hex[:8]}"

        def merge(spec: TableSpec, rows: DataFrame) -> None:
            snap = keyed_snapshot(rows, spec.key)
            target = None if last is None else self._read(last, spec)
            scd1_merge(target, snap.rows, spec.key, spec.compare, stamp_text).drop(CHANGE).write.parquet(f"{self.root}/{folder}/{spec.name}")
            snap.set_aside().write.parquet(f"{self.root}/{folder}/quarantine/{spec.name}")

        run_concurrently([lambda: merge(ORDERS, orders), lambda: merge(SALES, lines)])
        newest = self._read({"folder": folder}, ORDERS).agg(F.max("OrderDate").alias("watermark"))
        (newest.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(folder).alias("folder"), "watermark")
         .write.mode("append").parquet(f"{self.root}/_loads"))
        return True


def apply_new_runs(store: IncrementalSales, data_dir: str) -> list[int]:
    """Apply every succeeded run after the last one that the store holds, in order; returns their ids."""
    landed = lambda spec, run_id: landed_run(store.spark, data_dir, spec, run_id)
    return [r["run_id"] for r in run_log(store.spark, data_dir) if r["status"] == "succeeded"
            and store.load(r["run_id"], r["stamp_text"], landed(ORDERS, r["run_id"]), landed(SALES, r["run_id"]))]


@landed_job
def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines after loading orders and lines incrementally, each run from the watermark that the one before stored."""
    store = IncrementalSales(spark, f"{lake_for(spark, data_dir)}/incremental_sales")
    apply_new_runs(store, data_dir)
    return store.table(SALES)
