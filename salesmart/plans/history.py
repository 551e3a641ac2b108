"""Version histories of products and customers, and sales at the prices and places of their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.concurrent import run_concurrently
from salesmart.operators.history import join_as_of, version_history
from salesmart.plans.inputs import latest_copy
from salesmart.plans.reports import publish_layer
from salesmart.schemas import CUSTOMERS, PRODUCTS, TableSpec
from salesmart.session import landed_job
from salesmart.sources.landed import read_landed, read_load_runs


def table_history(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Every version of a table's rows over all succeeded runs, a run's day being its start in UTC."""
    runs = read_load_runs(spark, data_dir).where(F.col("status") == "succeeded").select("run_id", F.to_date("started_at").alias("day"))
    return version_history(read_landed(spark, data_dir, spec), runs, spec.key)


@landed_job
def sales_as_of_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale line with the price and the customer's city, country and flag that held on its order date.

    Stores the histories of products and customers (layer ``history``) and the sales table (layer ``silver``).
    Customers are looked up once per order, before the lines join.  Lines of unknown orders or products are left
    out; an unknown customer leaves the customer columns NULL.
    """
    c = latest_copy(spark, data_dir)
    products, customers = run_concurrently([
        lambda spec=spec: publish_layer(spark, data_dir, "history", spec.name, table_history(spark, data_dir, spec))
        for spec in (PRODUCTS, CUSTOMERS)])
    orders = join_as_of(c.orders.where(F.col("OrderId").isNotNull()), customers, "CustomerId", "OrderDate",
                        ["City", "Country", "Active"], keep_all=True)
    lines = c.lines.where(F.col("ProductId").isNotNull()).join(orders, "OrderId")
    sales = join_as_of(lines, products, "ProductId", "OrderDate", ["UnitPrice"])
    return publish_layer(spark, data_dir, "silver", "sales_as_of_order_date", sales.select(
        "SaleId", "OrderId", "OrderDate", "CustomerId", "City", "Country", "Active", "ProductId", "UnitPrice", "Quantity",
        (F.col("UnitPrice") * F.col("Quantity")).alias("Amount")))
