"""Silver tables: replay succeeded load runs as keyed Type 1 upserts.

The silver store keeps, per table, one immutable Parquet folder per applied run
(a *version*), a quarantine folder per run with the rows set aside for
conflicting keys, and a small load log that records every applied
(table, run) with its version and change counts.  The log is written after the
version, so a job stopped at any point restarts by applying exactly the runs
the log does not hold: nothing is applied twice and nothing is skipped.  Old
versions stay readable, which gives the table as of any applied run.

Each merge reads the previous version and writes a new folder, so a job never
overwrites the folder it reads, and each applied run cuts the lineage.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_order_date
from salesmart.operators.snapshot import keyed_snapshot
from salesmart.operators.concurrent import run_concurrently
from salesmart.operators.upsert import CHANGE, scd1_merge
from salesmart.schemas import ALL_TABLES, CUSTOMERS, ORDERS, PRODUCTS, SALES, TableSpec, silver_schema
from salesmart.session import folder_exists, lake_for, landed_job
from salesmart.sources.landed import landed_run, run_log

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("version", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("inserted", T.LongType()), T.StructField("updated", T.LongType()),
    T.StructField("unchanged", T.LongType()), T.StructField("untouched", T.LongType()),
    T.StructField("set_aside", T.LongType()), T.StructField("quarantine", T.StringType()),
    T.StructField("logged_ms", T.LongType()),
])

ACTIONS = ("inserted", "updated", "unchanged", "untouched")


class SilverStore:
    """A folder of silver tables, each with its own load log.

    Every table logs to its own folder, so loads of different tables can run
    as concurrent Spark jobs without sharing an output directory.
    """

    def __init__(self, spark: SparkSession, root: str, null_safe: bool = False):
        self.spark, self.root, self.null_safe = spark, root.rstrip("/"), null_safe
        self._cache: dict[str, list[dict]] = {}
        self._lock = threading.Lock()

    def log_path(self, spec: TableSpec) -> str:
        return f"{self.root}/_load_log/{spec.landed}"

    def applied(self, spec: TableSpec) -> list[dict]:
        """Applied runs of one table, in run order; one row per run, so small by nature.

        A run that was logged again, because its folders were replaced, counts with its newest entry.
        """
        with self._lock:
            if spec.landed not in self._cache:
                path = self.log_path(spec)
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(path).collect() if folder_exists(self.spark, path) else []
                entries = sorted((r.asDict() for r in rows), key=lambda r: (r["run_id"], r["logged_ms"] or 0))
                self._cache[spec.landed] = list({r["run_id"]: r for r in entries}.values())
            return list(self._cache[spec.landed])

    def log(self) -> list[dict]:
        return [e for spec in ALL_TABLES for e in self.applied(spec)]

    def version_entry(self, spec: TableSpec, upto_run: int | None = None) -> dict | None:
        entries = [r for r in self.applied(spec) if upto_run is None or r["run_id"] <= upto_run]
        return entries[-1] if entries else None

    def read_version(self, spec: TableSpec, upto_run: int | None = None,
                     with_change: bool = False) -> DataFrame | None:
        """The stored table after the last applied run (at most ``upto_run``)."""
        entry = self.version_entry(spec, upto_run)
        if entry is None:
            return None
        schema = silver_schema(spec).add(CHANGE, T.StringType())
        df = self.spark.read.schema(schema).parquet(entry["version"])
        return df if with_change else df.drop(CHANGE)

    def table(self, spec: TableSpec, upto_run: int | None = None) -> DataFrame:
        df = self.read_version(spec, upto_run)
        if df is None:
            raise ValueError(f"silver {spec.landed} has no applied run")
        return df

    def record(self, spec: TableSpec, entry: dict) -> None:
        """Append the log row of an applied run; written after the version it names."""
        entry = {**entry, "logged_ms": int(time.time() * 1000)}
        row = tuple(entry[f.name] for f in LOG_SCHEMA.fields)
        self.spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(self.log_path(spec))
        with self._lock:
            others = [r for r in self._cache.get(spec.landed, []) if r["run_id"] != entry["run_id"]]
            self._cache[spec.landed] = sorted([*others, entry], key=lambda r: r["run_id"])

    def quarantine_path(self, spec: TableSpec, run_id: int, attempt: str) -> str:
        return f"{self.root}/_quarantine/{spec.landed}/run={run_id}-{attempt}"


def default_store(spark: SparkSession, data_dir: str, null_safe: bool = False) -> SilverStore:
    name = "silver_null_safe" if null_safe else "silver"
    return SilverStore(spark, f"{lake_for(spark, data_dir)}/{name}", null_safe)


def run_source(spark: SparkSession, data_dir: str, spec: TableSpec, run_id: int,
               rows: DataFrame | None = None):
    """The run's usable source rows and its snapshot (for the set-aside rows)."""
    raw = rows if rows is not None else landed_run(spark, data_dir, spec, run_id)
    snap = keyed_snapshot(raw, spec.key)
    source = snap.rows
    if spec is ORDERS:
        source = source.withColumn("OrderDate", parse_order_date("OrderDate"))
    return source, snap


def apply_run(store: SilverStore, data_dir: str, spec: TableSpec, run: dict,
              rows: DataFrame | None = None) -> dict:
    """Merge one landed run into the table, write the new version and log it.

    ``rows`` are the run's landed rows (without ``run_id``); by default they are
    read from the landed table.  Change counts are observed while the version
    is written, so they cost no extra pass over the data.
    """
    spark = store.spark
    run_id = run["run_id"]
    source, snap = run_source(spark, data_dir, spec, run_id, rows=rows)
    # The run's rows per key feed both the merge and the quarantine: compute them once.
    snap.per_key.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = store.read_version(spec)
        merged = scd1_merge(target, source, spec.key, spec.compare, run["stamp_text"], store.null_safe)
        attempt = uuid.uuid4().hex[:8]
        version = f"{store.root}/{spec.landed}/run={run_id}-{attempt}"
        changes = Observation(f"changes-{attempt}")
        observed = merged.observe(changes, F.count(F.lit(1)).alias("rows"),
                                  *[F.count(F.when(F.col(CHANGE) == a, 1)).alias(a) for a in ACTIONS])
        observed.write.parquet(version)
        quarantine = store.quarantine_path(spec, run_id, attempt)
        aside = Observation(f"aside-{attempt}")
        snap.set_aside().observe(aside, F.count(F.lit(1)).alias("n")).write.parquet(quarantine)
    finally:
        snap.per_key.unpersist()
    counts = changes.get
    entry = {"table_name": spec.landed, "run_id": int(run_id), "version": version,
             "rows": int(counts["rows"]), "set_aside": int(aside.get["n"]), "quarantine": quarantine,
             **{a: int(counts[a]) for a in ACTIONS}}
    store.record(spec, entry)
    return entry


def _succeeded(spark: SparkSession, data_dir: str, upto_run: int | None) -> list[dict]:
    return [r for r in run_log(spark, data_dir)
            if r["status"] == "succeeded" and (upto_run is None or r["run_id"] <= upto_run)]


def _load_table(store: SilverStore, data_dir: str, spec: TableSpec, runs: list[dict]) -> list[dict]:
    done = []
    for run in runs:
        applied = {r["run_id"] for r in store.applied(spec)}
        if run["run_id"] in applied:
            continue
        if applied and max(applied) > run["run_id"]:
            raise RuntimeError(f"{spec.landed}: run {run['run_id']} arrives after run {max(applied)}")
        done.append(apply_run(store, data_dir, spec, run))
    return done


def load_silver(store: SilverStore, data_dir: str, tables: Sequence[TableSpec] = ALL_TABLES,
                upto_run: int | None = None, max_steps: int | None = None) -> list[dict]:
    """Apply every succeeded run not yet applied, in run order per table.

    Tables are independent, so each table's runs go through one thread and
    the tables' Spark jobs run concurrently.  ``upto_run`` stops at a run id.
    ``max_steps`` bounds how many (table, run) merges this call performs, run by
    run and table by table in order, leaving the rest for the next call.
    Returns the log entries written by this call.
    """
    runs = _succeeded(store.spark, data_dir, upto_run)
    if max_steps is None:
        results = run_concurrently([lambda spec=spec: _load_table(store, data_dir, spec, runs) for spec in tables])
        return [e for part in results for e in part]
    done: list[dict] = []
    for run in runs:
        for spec in tables:
            if run["run_id"] in {r["run_id"] for r in store.applied(spec)}:
                continue
            if len(done) >= max_steps:
                return done
            done.append(apply_run(store, data_dir, spec, run))
    return done


# ---------------------------------------------------------------- jobs

def _silver_job(spark: SparkSession, data_dir: str, spec: TableSpec, null_safe: bool = False) -> DataFrame:
    store = default_store(spark, data_dir, null_safe)
    load_silver(store, data_dir, [spec])
    return store.table(spec)


@landed_job
def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers: succeeded runs replayed as keyed Type 1 upserts."""
    return _silver_job(spark, data_dir, CUSTOMERS)


@landed_job
def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products: succeeded runs replayed as keyed Type 1 upserts."""
    return _silver_job(spark, data_dir, PRODUCTS)


@landed_job
def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with parsed dates: succeeded runs replayed as keyed Type 1 upserts."""
    return _silver_job(spark, data_dir, ORDERS)


@landed_job
def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sale lines: succeeded runs replayed as keyed Type 1 upserts."""
    return _silver_job(spark, data_dir, SALES)


@landed_job
def silver_customers_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer replay whose change test treats NULL as a value (changes to/from NULL apply)."""
    return _silver_job(spark, data_dir, CUSTOMERS, null_safe=True)


@landed_job
def silver_customers_as_of_run(spark: SparkSession, data_dir: str, run_id: int = 2) -> DataFrame:
    """The customer table as it stood after ``run_id`` (later runs have no effect)."""
    store = default_store(spark, data_dir)
    load_silver(store, data_dir, [CUSTOMERS], upto_run=run_id)
    return store.table(CUSTOMERS, upto_run=run_id)


@landed_job
def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated, unchanged, untouched and set aside per table and applied run."""
    store = default_store(spark, data_dir)
    load_silver(store, data_dir)
    rows = [Row(table_name=r["table_name"], run_id=r["run_id"], inserted=r["inserted"], updated=r["updated"],
                unchanged=r["unchanged"], untouched=r["untouched"], set_aside=r["set_aside"])
            for r in store.log()]
    schema = "table_name STRING, run_id BIGINT, inserted BIGINT, updated BIGINT, unchanged BIGINT, " \
             "untouched BIGINT, set_aside BIGINT"
    return spark.createDataFrame(rows, schema)


@landed_job
def silver_resume_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 6) -> DataFrame:
    """Stop a fresh silver load after ``stop_after`` merges, restart it, and report the result.

    The restart applies only the runs the load log lacks; a further restart
    applies nothing.
    """
    store = SilverStore(spark, f"{lake_for(spark, data_dir)}/silver_resume/{uuid.uuid4().hex[:10]}")
    load_silver(store, data_dir, max_steps=stop_after)
    load_silver(store, data_dir)
    again = load_silver(store, data_dir)
    if again:
        raise RuntimeError("a finished silver load applied runs again")
    rows = []
    for spec in ALL_TABLES:
        entry = store.version_entry(spec)
        rows.append(Row(table_name=spec.landed, last_run_id=entry["run_id"], rows=entry["rows"]))
    return spark.createDataFrame(rows, "table_name STRING, last_run_id BIGINT, rows BIGINT")


@landed_job
def merge_conflict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a landed run carries with several distinct rows, per table and run (any status)."""
    from salesmart.sources.landed import read_landed
    out = None
    for spec in ALL_TABLES:
        landed = read_landed(spark, data_dir, spec).where(F.col(spec.key).isNotNull())
        per_row = landed.groupBy("run_id", *spec.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (per_row.groupBy("run_id", spec.key)
                   .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("total_rows"))
                   .where(F.col("distinct_rows") >= 2)
                   .select(F.lit(spec.landed).alias("table_name"), "run_id",
                           F.col(spec.key).alias("key_value"), "distinct_rows", "total_rows"))
        out = per_key if out is None else out.unionByName(per_key)
    return out


# ---------------------------------------------------------------- reports from silver

def _publish_gold(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    from salesmart.plans.reports import publish_layer
    return publish_layer(spark, data_dir, "gold", name, df)


@landed_job
def customer_lifetime_value_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lifetime value from the replayed silver tables, as the gold step computes it."""
    from salesmart.plans.reports import customer_lifetime_value_report
    store = default_store(spark, data_dir)
    load_silver(store, data_dir)
    df = customer_lifetime_value_report(store.table(SALES), store.table(ORDERS), store.table(CUSTOMERS),
                                        store.table(PRODUCTS))
    return _publish_gold(spark, data_dir, "customer_lifetime_value", df).orderBy("CustomerId")


@landed_job
def yearly_revenue_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product name and order year from the replayed silver tables."""
    from salesmart.plans.reports import yearly_revenue_report
    store = default_store(spark, data_dir)
    load_silver(store, data_dir, [PRODUCTS, ORDERS, SALES])
    df = yearly_revenue_report(store.table(SALES), store.table(ORDERS), store.table(PRODUCTS))
    return _publish_gold(spark, data_dir, "yearly_revenue", df).orderBy("Name", "Order_Year")


# ---------------------------------------------------------------- incremental load by watermark

INCREMENT_SCHEMA = "load INT, folder STRING, watermark DATE"


def incremental_load(spark: SparkSession, root: str, landed: DataFrame, spec: TableSpec, date_col: str,
                     stamp_text: str, base: DataFrame | None = None) -> DataFrame:
    """Apply only landed rows dated at or after the stored watermark, then store the table and its new mark.

    ``root`` holds the table: one folder per load, and a log that names each load's
    folder and watermark, written last.  A load carries on from the newest logged
    one, so a stopped load is simply repeated.  Only the first load reads ``base``
    and takes the latest ``date_col`` in it as the watermark.  Rows with a NULL or
    earlier date are not read, so late rows and changes to older rows are missed
    by design: that is the cost of an incremental load.
    """
    log = f"{root}/_loads"
    last = (spark.read.schema(INCREMENT_SCHEMA).parquet(log).orderBy(F.desc("load")).first()
            if folder_exists(spark, log) else None)
    if last is not None:
        number, target, mark = last["load"] + 1, spark.read.parquet(f"{root}/{last['folder']}/table"), last["watermark"]
    elif base is not None:
        number, target, mark = 1, base, base.agg(F.max(date_col)).first()[0]
    else:
        raise ValueError(f"{root} holds no earlier load, so the first one needs a base table")
    parsed = parse_order_date(date_col) if spec is ORDERS else F.col(date_col)
    fresh = landed.where(parsed >= F.lit(mark)) if mark is not None else landed.where(parsed.isNotNull())
    source, snap = run_source(spark, "", spec, 0, rows=fresh)
    folder = f"load-{number}-{uuid.uuid4().hex[:10]}"
    merged = scd1_merge(target, source, spec.key, spec.compare, stamp_text).drop(CHANGE)
    merged.write.parquet(f"{root}/{folder}/table")
    snap.set_aside().write.parquet(f"{root}/{folder}/quarantine")
    stored = spark.read.parquet(f"{root}/{folder}/table")
    (stored.agg(F.max(date_col).alias("watermark"))
     .select(F.lit(number).alias("load"), F.lit(folder).alias("folder"), "watermark").write.mode("append").parquet(log))
    return stored


@landed_job
def incremental_orders_watermark(spark: SparkSession, data_dir: str, base_run: int = 2) -> DataFrame:
    """Orders after ``base_run``, then the latest run applied incrementally from the date watermark."""
    store = default_store(spark, data_dir)
    load_silver(store, data_dir, [ORDERS], upto_run=base_run)
    target = store.table(ORDERS, upto_run=base_run)
    log = [r for r in run_log(spark, data_dir) if r["status"] == "succeeded"]
    latest = log[-1]
    landed = landed_run(spark, data_dir, ORDERS, latest["run_id"])
    out = f"{lake_for(spark, data_dir)}/incremental/{ORDERS.landed}/{uuid.uuid4().hex[:10]}"
    return incremental_load(spark, out, landed, ORDERS, "OrderDate", latest["stamp_text"], base=target)


@landed_job
def silver_products_as_of_run(spark: SparkSession, data_dir: str, run_id: int = 2) -> DataFrame:
    """The product table as it stood after ``run_id``: the prices a past report used."""
    store = default_store(spark, data_dir)
    load_silver(store, data_dir, [PRODUCTS], upto_run=run_id)
    return store.table(PRODUCTS, upto_run=run_id)
