"""Sale lines whose quantity is far out of line for their product, set aside before they swamp the revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.plans.inputs import latest_copy, left_join_on_key
from salesmart.plans.reports import publish_layer
from salesmart.session import landed_job

MOST_TIMES_TYPICAL = 10


def typical_sizes(lines: DataFrame) -> DataFrame:
    """(ProductId, typical_size): the exact lower median of the line sizes of each product.

    A size is the quantity without its sign, and lines without a product or with a
    quantity of NULL or zero do not count.  Lines are first counted per product and
    size, so that a product with a tenth of all lines is ranked by its few different sizes.
    """
    sizes = (lines.where("ProductId IS NOT NULL AND Quantity != 0").groupBy("ProductId", F.abs("Quantity").alias("size"))
             .agg(F.count(F.lit(1)).alias("n")))
    product = Window.partitionBy("ProductId").orderBy("size")
    everyone = product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.select("ProductId", "size", F.sum("n").over(product).alias("upto"), F.sum("n").over(everyone).alias("all"))
    return ranked.where(F.col("upto") * 2 >= F.col("all")).groupBy("ProductId").agg(F.min("size").alias("typical_size"))


@landed_job
def implausible_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale lines of more than ten times their product's typical size, returns included.

    They go to a quarantine table, and all other lines, also those that cannot be
    judged, to a cleaned sale-line table.
    """
    c = latest_copy(spark, data_dir)
    judged = left_join_on_key(c.lines, typical_sizes(c.lines), "ProductId")
    most = F.col("typical_size").cast("decimal(20,0)") * MOST_TIMES_TYPICAL
    reviewed = publish_layer(spark, data_dir, "checks", "quantity_review", judged.withColumn(
        "implausible", F.coalesce((F.col("Quantity") != 0) & (F.abs("Quantity") > most), F.lit(False))))
    publish_layer(spark, data_dir, "silver", "plausible_sales", reviewed.where("NOT implausible").select(c.lines.columns))
    prices = c.products.select("ProductId", "UnitPrice")
    found = reviewed.where("implausible").join(prices, "ProductId", "left")
    return publish_layer(spark, data_dir, "quarantine", "implausible_sales", found.select(
        "SaleId", "OrderId", "ProductId", "Quantity", "typical_size", (F.col("UnitPrice") * F.col("Quantity")).alias("Amount")))
