"""Gold reports over the latest clean copy of the sales tables.

Each report joins sale lines to orders first, aggregates to (order attribute,
ProductId) and only then joins products.  The pre-aggregation collapses a hot
product (one product may carry a large share of all lines) to one row per group
before the product join, and the joins to orders and customers are plain equi
joins that adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_year_label
from salesmart.operators.topk import top_per_group
from salesmart.plans.inputs import LatestCopy, known_customer_orders, latest_copy, left_join_on_key
from salesmart.sources.landed import run_log
from salesmart.sources.tables import publish
from salesmart.session import catalog_db, lake_for, landed_job


def run_audit_time(spark: SparkSession, data_dir: str, run_id: int):
    """The audit instant of one run as a TIMESTAMP column (run start + 05:30)."""
    for r in run_log(spark, data_dir):
        if r["run_id"] == run_id:
            return F.to_timestamp(F.lit(r["stamp_text"]))
    raise ValueError(f"run {run_id} is not in the load-run log")


# ---------------------------------------------------------------- composable cores

def top_sold_products_report(lines: DataFrame, orders: DataFrame, products: DataFrame,
                             stamp, counted: str | None = None) -> DataFrame:
    """Per order month, the product name(s) with the most sale lines (ties kept).

    With ``counted``, only lines on which that column is not NULL count.
    """
    counted = F.lit(1) if counted is None else F.col(counted)
    per_product = (lines.join(orders.select("OrderId", month_year_label("OrderDate").alias("Order_MonthYear")),
                              "OrderId")
                   .groupBy("Order_MonthYear", "ProductId").agg(F.count(counted).alias("n")))
    per_name = (per_product.join(products.select("ProductId", "Name"), "ProductId")
                .groupBy("Order_MonthYear", "Name").agg(F.sum("n").alias("total_sales")))
    top = top_per_group(per_name, ["Order_MonthYear"], [F.col("total_sales").desc()])
    return top.select("Order_MonthYear", "Name", "total_sales",
                      stamp.alias("InsertedDatetime"))


def top_products_by_quantity_report(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month, the product name(s) with the most units sold (ties kept)."""
    per_product = (lines.join(orders.select("OrderId", month_year_label("OrderDate").alias("Order_MonthYear")),
                              "OrderId")
                   .groupBy("Order_MonthYear", "ProductId").agg(F.sum("Quantity").alias("q")))
    per_name = (per_product.join(products.select("ProductId", "Name"), "ProductId")
                .groupBy("Order_MonthYear", "Name").agg(F.sum("q").alias("total_quantity")))
    return top_per_group(per_name, ["Order_MonthYear"], [F.col("total_quantity").desc_nulls_last()])


def customer_lifetime_value_report(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """All-time revenue per customer at current prices (inner joins throughout)."""
    per_product = (lines.join(orders.select("OrderId", "CustomerId"), "OrderId")
                   .groupBy("CustomerId", "ProductId").agg(F.sum("Quantity").alias("q")))
    priced = (per_product.join(products.select("ProductId", "UnitPrice"), "ProductId")
              .groupBy("CustomerId").agg(F.sum(F.col("UnitPrice") * F.col("q")).alias("TotalRevenuePerCustomer")))
    return (priced.join(customers.select("CustomerId", "Name"), "CustomerId")
            .select("CustomerId", "Name", "TotalRevenuePerCustomer"))


def yearly_revenue_report(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name and order year at current prices."""
    per_product = (lines.join(orders.select("OrderId", F.year("OrderDate").alias("Order_Year")), "OrderId")
                   .groupBy("Order_Year", "ProductId").agg(F.sum("Quantity").alias("q")))
    return (per_product.join(products.select("ProductId", "Name", "UnitPrice"), "ProductId")
            .groupBy("Name", "Order_Year").agg(F.sum(F.col("UnitPrice") * F.col("q")).alias("total_revenue"))
            .select("Name", F.col("Order_Year").cast("int").alias("Order_Year"), "total_revenue"))


def product_customer_count_report(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Per product, sale lines bought by a known customer (a repeat buyer counts per line)."""
    known = known_customer_orders(orders, customers).select("OrderId")
    per_product = lines.join(known, "OrderId").groupBy("ProductId").agg(F.count(F.lit(1)).alias("customer_count"))
    return (per_product.join(products.select("ProductId", "Name"), "ProductId")
            .select("ProductId", "Name", "customer_count"))


def product_unique_customers_report(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                                    products: DataFrame) -> DataFrame:
    """Per product, the number of distinct known customers who bought it."""
    known = known_customer_orders(orders, customers).select("OrderId", "CustomerId")
    pairs = lines.join(known, "OrderId").select("ProductId", "CustomerId").distinct()
    per_product = pairs.groupBy("ProductId").agg(F.count(F.lit(1)).alias("customer_count"))
    return (per_product.join(products.select("ProductId", "Name"), "ProductId")
            .select("ProductId", "Name", "customer_count"))


def enriched_sales_report(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                          products: DataFrame) -> DataFrame:
    """One curated row per sale line with its order, product, known customer and amount."""
    cust = customers.select("CustomerId", F.col("Name").alias("CustomerName"), "Country")
    prod = products.select("ProductId", F.col("Name").alias("ProductName"), "UnitPrice")
    joined = (lines.join(orders.select("OrderId", "OrderDate", "CustomerId"), "OrderId")
              .join(prod, "ProductId")
              .transform(lambda df: left_join_on_key(df, cust, "CustomerId")))
    return joined.select("SaleId", "OrderId", "OrderDate", "CustomerId", "CustomerName", "Country",
                         "ProductId", "ProductName", "UnitPrice", "Quantity",
                         (F.col("UnitPrice") * F.col("Quantity")).alias("Amount"))


# ---------------------------------------------------------------- jobs over a source folder

def publish_layer(spark: SparkSession, data_dir: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Replace table ``name`` of a layer (a new version under the lake) and return its rows."""
    return publish(spark, df, f"{catalog_db(layer, data_dir)}.{name}", f"{lake_for(spark, data_dir)}/{layer}/{name}")


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return publish_layer(spark, data_dir, "gold", name, df)


@landed_job
def top_sold_products(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """Gold: per month, the best-selling product name(s) by sale lines, newest month first."""
    c = copy or latest_copy(spark, data_dir)
    df = top_sold_products_report(c.lines, c.orders, c.products, run_audit_time(spark, data_dir, c.run_id))
    stored = _publish(spark, data_dir, "top_sold_products", df)
    return stored.orderBy(F.try_to_date(F.col("Order_MonthYear"), "MMM-yyyy").desc_nulls_last(),
                          F.col("total_sales").desc(), "Name")


@landed_job
def customer_lifetime_value(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """Gold: all-time revenue per customer, ordered by CustomerId."""
    c = copy or latest_copy(spark, data_dir)
    df = customer_lifetime_value_report(c.lines, c.orders, c.customers, c.products)
    return _publish(spark, data_dir, "customer_lifetime_value", df).orderBy("CustomerId")


@landed_job
def yearly_revenue(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """Gold: revenue per product name and order year, ordered by both."""
    c = copy or latest_copy(spark, data_dir)
    df = yearly_revenue_report(c.lines, c.orders, c.products)
    return _publish(spark, data_dir, "yearly_revenue", df).orderBy("Name", "Order_Year")


@landed_job
def product_customer_count(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """Gold: per product, lines bought by known customers, highest count first."""
    c = copy or latest_copy(spark, data_dir)
    df = product_customer_count_report(c.lines, c.orders, c.customers, c.products)
    return (_publish(spark, data_dir, "product_customer_count", df)
            .orderBy(F.col("customer_count").desc(), "ProductId"))


@landed_job
def product_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the number of distinct known customers who bought it."""
    c = latest_copy(spark, data_dir)
    return product_unique_customers_report(c.lines, c.orders, c.customers, c.products)


@landed_job
def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, the product name(s) with the most units sold."""
    c = latest_copy(spark, data_dir)
    return top_products_by_quantity_report(c.lines, c.orders, c.products)


@landed_job
def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated sale lines, written to the silver area as ``enriched_sales``."""
    c = latest_copy(spark, data_dir)
    df = enriched_sales_report(c.lines, c.orders, c.customers, c.products)
    return publish_layer(spark, data_dir, "silver", "enriched_sales", df)
