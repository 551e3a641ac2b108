"""Streams of landed copies, processed run by run.

A landed table is read as a file stream.  Every micro-batch may hold one or
several load runs (a restart after downtime finds several); the batch handler
applies its runs one at a time in ``run_id`` order, skips runs whose load
failed, and skips runs an earlier attempt already applied, as recorded in the
job's own log.  Together with the stream checkpoint this applies every run
exactly once, however often the job stops and restarts.

A batch only tells which runs are there.  The rows of a run are taken from the landed
table once the run has succeeded, so files that streamed in before count as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import TableSpec
from salesmart.session import is_folder
from salesmart.sources.landed import landed_run, run_log


def landed_stream(spark: SparkSession, data_dir: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    """The landed table ``spec`` of ``data_dir``, one file or a folder of part files, as a file stream."""
    path = f"{data_dir.rstrip('/')}/{spec.landed}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if not is_folder(spark, path):  # a stream reads folders only: take the one file of the folder it is in
        reader, path = reader.option("pathGlobFilter", f"{spec.landed}.parquet"), data_dir
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_batches(spark: SparkSession, data_dir: str, spec: TableSpec, applied: Callable[[], set[int]],
                apply: Callable[[dict, DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that applies each succeeded, unapplied run of a batch in order."""
    log = {r["run_id"]: r for r in run_log(spark, data_dir)}

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = sorted(r["run_id"] for r in batch.select("run_id").distinct().collect())
        done = applied()
        for rid in ids:
            run = log.get(rid)
            if run is None or run["status"] != "succeeded" or rid in done:
                continue
            apply(run, landed_run(spark, data_dir, spec, rid))

    return handle


def run_to_end(spark: SparkSession, data_dir: str, spec: TableSpec, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now, then stop (a scheduled incremental job).

    A file replaced under its old name is not new to the stream, so runs that such
    a file added are then taken from the table itself.
    """
    q = (landed_stream(spark, data_dir, spec).writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    handler(spark.read.parquet(f"{data_dir.rstrip('/')}/{spec.landed}.parquet"), -1)
