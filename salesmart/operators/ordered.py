"""Order-dependent aggregates computed without a single-partition window.

A running total over a whole table is usually written as a window with an
ORDER BY and no PARTITION BY, which funnels every row through one task.  Here
the rows are range-partitioned on the ordering instead: each partition computes
its local running total, the per-partition totals (one row per partition) are
turned into offsets, and a small, bounded lookup adds the offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str,
                  buckets: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over every row up to and including this one.

    ``order`` must be a total order (break ties with a unique column).  The
    number of range buckets defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that totals and offsets see the same buckets: range edges come from a sample.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()), "ranged")
    local_w = (Window.partitionBy("_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(F.coalesce(F.col(value), F.lit(0))).over(local_w))
    # One row per bucket: at most ``n`` rows, so broadcasting it is bounded.
    totals = ranged.groupBy("_bucket").agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_bucket_total"))
    offsets = totals.select(
        "_bucket",
        (F.sum("_bucket_total").over(Window.orderBy("_bucket")) - F.col("_bucket_total")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def count_ranked_ahead(df: DataFrame, value: str, out: str, descending: bool = True,
                       buckets: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` comes strictly before this row's.

    With ``descending`` the rows with larger values come first.  Rows are first
    collapsed to a histogram of distinct values, which the running total walks;
    the histogram joins back on the value.  NULL values get NULL.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc()] if descending else [F.col(value).asc()]
    walked = running_total(hist, order, "_n", "_upto", buckets)
    ahead = walked.select(value, (F.col("_upto") - F.col("_n")).alias(out))
    return df.join(ahead, value, "left")


def top_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` descending is at most ``k``; ties at ``k`` kept.

    The ``k`` best values are found with a distributed top-k (each task keeps
    only ``k`` rows), then every row at or above the k-th value is kept and
    ranked against that short list.  No task sees more than its share.
    """
    best = [r[0] for r in df.where(F.col(value).isNotNull())
            .select(value).orderBy(F.col(value).desc()).limit(k).collect()]
    if not best:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    threshold = best[-1]
    v = F.col(value)
    higher = sum((F.when(v < F.lit(b), 1).otherwise(0) for b in best), F.lit(0))
    return df.where(v >= F.lit(threshold)).withColumn(rank_col, (F.lit(1) + higher).cast("int"))
