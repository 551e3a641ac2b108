"""Sale-line upserts applied from a stream of landed copies, one load run at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.silver import SilverStore, apply_run
from salesmart.schemas import SALES
from salesmart.session import lake_for, landed_job
from salesmart.streaming.runs import run_batches, run_to_end


def stream_sales_upsert(spark: SparkSession, data_dir: str, root: str) -> SilverStore:
    """Apply every landed sale-line run not yet applied to the store at ``root``.

    Each run is merged with the silver rules (Type 1, three-valued change test,
    conflicting keys set aside) and logged with its version; the stream's
    checkpoint sits next to the store, so a restart resumes where it stopped.
    """
    store = SilverStore(spark, f"{root}/store")

    def applied() -> set[int]:
        return {r["run_id"] for r in store.applied(SALES)}

    def apply(run: dict, rows: DataFrame) -> None:
        apply_run(store, data_dir, SALES, run, rows=rows)

    run_to_end(spark, data_dir, SALES, run_batches(spark, data_dir, SALES, applied, apply), f"{root}/_checkpoint")
    return store


@landed_job
def streaming_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sale-line table kept by the streaming upsert."""
    store = stream_sales_upsert(spark, data_dir, f"{lake_for(spark, data_dir)}/streaming/sales_upsert")
    return store.table(SALES)
