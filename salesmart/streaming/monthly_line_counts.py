"""Running counts of distinct sale lines per order month, as landed copies stream in.

A native stateful stream: lines of succeeded runs are deduplicated on
(SaleId, OrderId) in the streaming state, so a line landed again by a later run
counts once; each new line is enriched from a static order table (a
stream-static join) and counted per order month.  The state lives in the
checkpoint, so a restarted job resumes with the lines it has already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans.inputs import latest_copy
from salesmart.sources.tables import publish, read_current
from salesmart.schemas import SALES
from salesmart.session import catalog_db, lake_for, landed_job
from salesmart.sources.landed import succeeded_runs
from salesmart.streaming.runs import landed_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def monthly_line_counts_stream(spark: SparkSession, data_dir: str, orders: DataFrame) -> DataFrame:
    """Streaming aggregate: order_month -> distinct (SaleId, OrderId) lines seen so far."""
    lines = (landed_stream(spark, data_dir, SALES)
             .where(F.col("run_id").isin(succeeded_runs(spark, data_dir)) & F.col("SaleId").isNotNull())
             .select("SaleId", "OrderId")
             .dropDuplicates(["SaleId", "OrderId"]))
    months = (orders.where(F.col("OrderDate").isNotNull())
              .select("OrderId", month_start("OrderDate").alias("order_month")))
    return lines.join(months, "OrderId").groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"))


@landed_job
def streaming_monthly_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running counts of distinct sale lines per order month."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    root = f"{lake_for(spark, data_dir)}/streaming/monthly_line_counts"
    orders = latest_copy(spark, data_dir).orders
    counts = monthly_line_counts_stream(spark, data_dir, orders)
    table_root = f"{root}/table"

    def keep(batch: DataFrame, batch_id: int) -> None:
        publish(spark, batch, f"{catalog_db('streaming', data_dir)}.monthly_line_counts", table_root, keep_list=True)

    q = (counts.writeStream.outputMode("complete").foreachBatch(keep)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    current = read_current(spark, table_root)
    if current is None:
        return spark.createDataFrame([], "order_month DATE, lines BIGINT")
    return current
