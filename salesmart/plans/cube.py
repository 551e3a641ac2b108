"""Sales figures for drill-down dashboards: every subtotal of a set of dimensions in one table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import strip_lower
from salesmart.plans.inputs import latest_copy
from salesmart.session import landed_job


def subtotals(facts: DataFrame, dimensions: Sequence[str], member: str, sums: Sequence[str], members: str) -> DataFrame:
    """Sums and distinct members for every subset of the dimensions, the empty one included.

    ``grouped`` lists the dimensions a row is grouped by, so that a NULL value is told from a subtotal.  Rows are first
    summed per subset and member, which makes the distinct count a plain count: no subset, not even the grand total,
    gathers its members in one task.
    """
    subsets = [list(s) for n in range(len(dimensions) + 1) for s in combinations(dimensions, n)]
    names = F.array_compact(F.array(*(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions))).alias("grouped")
    per_member = (facts.groupingSets([[F.col(d) for d in s] + [F.col(member)] for s in subsets], *dimensions, member)
                  .agg(names, *(F.sum(c).alias(c) for c in sums)))
    return (per_member.groupBy("grouped", *dimensions)
            .agg(F.count(F.lit(1)).alias(members), *(F.sum(c).alias(c) for c in sums)))


@landed_job
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, lines and revenue by order year, customer country and product name, with all subtotals.

    Lines are summed per year, customer and product before they meet products and customers, so that a hot product
    or customer reaches those joins as a few rows.
    """
    c = latest_copy(spark, data_dir)
    orders = c.orders.where(F.col("CustomerId").isNotNull()).select("OrderId", "CustomerId", F.year("OrderDate").alias("order_year"))
    sold = (c.lines.where(F.col("ProductId").isNotNull()).join(orders, "OrderId").groupBy("order_year", "CustomerId", "ProductId")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units")))
    products = c.products.select("ProductId", F.col("Name").alias("product_name"), "UnitPrice")
    customers = c.customers.select("CustomerId", strip_lower("Country").alias("country"))
    facts = (sold.join(products, "ProductId")
             .groupBy("order_year", "CustomerId", "product_name")
             .agg(F.sum("lines").alias("lines"), F.sum(F.col("UnitPrice") * F.col("units")).alias("revenue"))
             .join(customers, "CustomerId"))
    return (subtotals(facts, ["order_year", "country", "product_name"], "CustomerId", ["lines", "revenue"], "customers")
            .select("grouped", "order_year", "country", "product_name", "customers", "lines", "revenue"))
