"""Market-basket mining: products bought together.

Baskets are orders: the distinct products of an order's lines.  Pairs are counted
by joining an order's products to each other; sets of any size come from Spark
ML's parallel FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.analytics import basket_items
from salesmart.plans.inputs import latest_copy
from salesmart.session import landed_job, materialize


def baskets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order with a non-empty basket: (OrderId, items array)."""
    return basket_items(lines, orders).groupBy("OrderId").agg(F.collect_list("ProductId").alias("items"))


def frequent_itemsets(basket_df: DataFrame, min_count: int, n: int) -> DataFrame:
    """Itemsets contained in at least ``min_count`` of ``n`` baskets: (items, freq)."""
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items ARRAY<BIGINT>, freq BIGINT")
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); this makes that exactly min_count.
    support = (min_count - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets


@landed_job
def frequent_product_sets(spark: SparkSession, data_dir: str, floor: int = 5, share: float = 0.0005) -> DataFrame:
    """Every set of two or more products in at least max(floor, ceil(share * N)) baskets."""
    c = latest_copy(spark, data_dir)
    b = materialize(baskets(c.lines, c.orders))
    n = b.count()
    min_orders = max(floor, math.ceil(share * n))
    sets = frequent_itemsets(b, min_orders, n)
    return (sets.where(F.size("items") >= 2)
            .select(F.sort_array("items").alias("products"), F.size("items").cast("int").alias("size"),
                    F.col("freq").alias("orders")))


@landed_job
def frequently_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Product pairs in at least ``min_orders`` baskets, with support, confidence and lift.

    Only products that are in enough baskets themselves are paired, and pairs are
    counted within each order; nothing but the number of baskets leaves the executors.
    """
    c = latest_copy(spark, data_dir)
    items = materialize(basket_items(c.lines, c.orders).select("OrderId", "ProductId").distinct(), "items")
    total = F.lit(float(items.select("OrderId").distinct().count()))
    counts = materialize(items.groupBy("ProductId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders), "counts")
    often = materialize(items.join(counts, "ProductId"), "often")
    a = often.select("OrderId", F.col("ProductId").alias("product_a"), F.col("n").alias("n_a"))
    b = often.select("OrderId", F.col("ProductId").alias("product_b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "OrderId").where("product_a < product_b").groupBy("product_a", "product_b", "n_a", "n_b")
             .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_orders))
    return pairs.select("product_a", "product_b", "orders_together",
                        (F.col("orders_together") / total).alias("support"),
                        (F.col("orders_together") / F.col("n_a")).alias("confidence"),
                        ((F.col("orders_together") / F.col("n_a")) / (F.col("n_b") / total)).alias("lift"))
