"""Readers for the landed copies of the source database and the load-run log.

Each landed table holds one typed row per source row per load run, tagged with
``run_id``.  Filters on ``run_id`` are plain column predicates so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import TableSpec

LOAD_RUNS = "load_runs"
LANDING_LINES = "landing_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the source folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """All landed copies of one source table, every run, with ``run_id``."""
    return read_table(spark, data_dir, spec.landed)


def landed_run(spark: SparkSession, data_dir: str, spec: TableSpec, run_id: int) -> DataFrame:
    """The rows one load run landed for a table, without ``run_id``."""
    return (read_landed(spark, data_dir, spec)
            .where(F.col("run_id") == F.lit(run_id))
            .drop("run_id"))


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAD_RUNS)


def run_log(spark: SparkSession, data_dir: str) -> list[dict]:
    """The load-run log as a small list of dicts, ordered by run_id.

    The log holds one row per load run and does not grow with the data, so it
    is the one table the driver may hold; it steers which runs a replay applies.
    """
    rows = (read_load_runs(spark, data_dir)
            .select("run_id", "status", "started_at",
                    F.date_format(F.col("started_at") + F.expr("INTERVAL 5 HOURS 30 MINUTES"),
                                  "yyyy-MM-dd HH:mm:ss").alias("stamp_text"),
                    F.date_format("started_at", "yyyy-MM-dd").alias("start_day"),
                    "tables_landed")
            .orderBy("run_id")
            .collect())
    return [r.asDict() for r in rows]


def succeeded_runs(spark: SparkSession, data_dir: str) -> list[int]:
    return [r["run_id"] for r in run_log(spark, data_dir) if r["status"] == "succeeded"]


def latest_succeeded_run(spark: SparkSession, data_dir: str) -> int:
    runs = succeeded_runs(spark, data_dir)
    if not runs:
        raise ValueError("the load-run log has no succeeded run")
    return runs[-1]
