"""Approximate answers from mergeable sketches: distinct counts, quantiles, heavy hitters.

Each sketch is a partial aggregate: every task summarises its rows into a
fixed-size sketch and only sketches cross the shuffle, so the cost does not
grow with the number of distinct values or rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans.analytics import order_totals
from salesmart.plans.inputs import known_customer_orders, latest_copy
from salesmart.schemas import SALES
from salesmart.session import landed_job

# HyperLogLog sketches of 2 ** 14 buckets have a standard error of 0.8%: a 5% bound is six of them.
DISTINCT_LG_BUCKETS = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Frequent-items sketch size; its count error is at most 3.5 N / size.
HEAVY_SKETCH_SIZE = 16384


@landed_job
def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known customers per product (a HyperLogLog sketch per product).

    The sketch of a product with few customers is small, and tasks with very many products sort
    them instead of holding every sketch at once.
    """
    c = latest_copy(spark, data_dir)
    known = known_customer_orders(c.orders, c.customers).select("OrderId", "CustomerId")
    per = (c.lines.join(known, "OrderId")
           .groupBy("ProductId").agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerId", DISTINCT_LG_BUCKETS)).alias("_est")))
    return (per.join(c.products.select("ProductId", "Name"), "ProductId")
            .select("ProductId", "Name", F.col("_est").cast("double").alias("customers_estimate")))


@landed_job
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per order month (quantile sketch)."""
    totals = order_totals(spark, data_dir).where(F.col("order_value").isNotNull() & F.col("OrderDate").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (totals.groupBy(month_start("OrderDate").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


@landed_job
def approx_heavy_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, with estimated line counts.

    One pass builds a frequent-items sketch of ProductId next to the line count
    N.  With the sketch's error below 0.00035 N, reporting estimates of at
    least (share - 0.0005) N keeps every product at or above ``share`` and
    none below 0.9 ``share``.
    """
    c = latest_copy(spark, data_dir, tables=[SALES])
    keep = max(1, int(2 / share))
    lines = c.lines.where(F.col("ProductId").isNotNull())
    summary = lines.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(ProductId, {keep}, {HEAVY_SKETCH_SIZE})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= (share - 0.0005) * F.col("n"))
            .select(F.col("t.item").cast("bigint").alias("ProductId"),
                    F.col("t.count").cast("double").alias("lines_estimate")))
