"""Why revenue changed between two load runs, product by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.inputs import LatestCopy, latest_copy
from salesmart.session import landed_job


def revenue_effects(before: DataFrame, after: DataFrame, prices_before: DataFrame, prices_after: DataFrame) -> DataFrame:
    """Revenue per product before and after, and the four effects that add up to the difference.

    Lines have SaleId (unique where not NULL), ProductId and Quantity; prices have ProductId (unique) and UnitPrice.
    A line is the same on both sides if SaleId and ProductId are.  Unknown prices and quantities count as 0.

    Lines are compared by SaleId and summed per product first; prices, which are the same for all lines of a product,
    then join one row per product, so that a product with a large share of all lines is no burden.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.where(F.col("ProductId").isNotNull()).select("SaleId", "ProductId", F.coalesce("Quantity", F.lit(0)).alias(name),
                                                                  F.lit(True).alias(f"in_{name}"))

    # NULL SaleIds equal nothing: they go around the join.
    known = F.col("SaleId").isNotNull()
    old, new = side(before, "old"), side(after, "new")
    lines = (old.where(known).join(new.where(known), ["SaleId", "ProductId"], "full_outer")
             .unionByName(old.where(~known), allowMissingColumns=True).unionByName(new.where(~known), allowMissingColumns=True))
    kept = F.col("in_old") & F.col("in_new")
    units = lambda condition, column: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
    totals = lines.groupBy("ProductId").agg(
        units(F.col("in_new") & F.col("in_old").isNull(), "new").alias("added"), units(F.col("in_old") & F.col("in_new").isNull(), "old").alias("removed"),
        units(kept, "old").alias("kept_old"), units(kept, "new").alias("kept_new"))
    for prices, name in ((prices_before, "p0"), (prices_after, "p1")):
        totals = totals.join(prices.select("ProductId", F.col("UnitPrice").alias(name)), "ProductId", "left")
    p0, p1 = F.coalesce("p0", F.lit(0)), F.coalesce("p1", F.lit(0))
    c = F.col
    return totals.select(
        "ProductId", ((c("removed") + c("kept_old")) * p0).alias("revenue_before"), (c("added") * p1).alias("added"),
        (-c("removed") * p0).alias("removed"), ((c("kept_new") - c("kept_old")) * p0).alias("quantity_effect"),
        (c("kept_new") * (p1 - p0)).alias("price_effect"), ((c("added") + c("kept_new")) * p1).alias("revenue_after"))


def _without_clashes(copy: LatestCopy, other: LatestCopy, name: str, key: str) -> DataFrame:
    """A table of one copy without the keys that the other run carries with several different rows."""
    return getattr(copy, name).join(other.clashing_keys(name), key, "left_anti")


@landed_job
def revenue_change_bridge(spark: SparkSession, data_dir: str, first_run: int = 2, second_run: int = 4) -> DataFrame:
    """Revenue per product in two runs, split into lines added, lines removed, changed quantities and changed prices."""
    a, b = latest_copy(spark, data_dir, first_run), latest_copy(spark, data_dir, second_run)
    return revenue_effects(_without_clashes(a, b, "lines", "SaleId"), _without_clashes(b, a, "lines", "SaleId"),
                           _without_clashes(a, b, "products", "ProductId"), _without_clashes(b, a, "products", "ProductId"))
