"""Sales analytics over the latest clean copy: revenue splits, customers, products, baskets.

Revenue is always UnitPrice times Quantity at the copy's current price; sums
skip NULL factors and are NULL when nothing was summed.  Because a product has
one price in a clean copy, revenue per (group, product) equals price times the
summed quantity, so most jobs sum quantities per (group, ProductId) before the
product join and never push a hot product's lines through that join one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.text import strip_lower
from salesmart.operators.ordered import count_ranked_ahead, running_total, top_with_ties
from salesmart.operators.topk import top_per_group
from salesmart.plans.inputs import LatestCopy, known_customer_orders, latest_copy, left_join_on_key
from salesmart.plans.reports import customer_lifetime_value_report
from salesmart.session import landed_job, materialize


# ---------------------------------------------------------------- shared shapes

def revenue_per(lines: DataFrame, orders: DataFrame, products: DataFrame, order_cols: dict,
                keep_product: bool = False) -> DataFrame:
    """Revenue per order attributes (``{name: column over orders}``).

    Lines join orders and products inner.  Returns the group columns, ``units``
    (summed quantity), ``revenue`` and, when ``keep_product``, ``ProductId``.
    """
    o = orders.select("OrderId", *[c.alias(n) for n, c in order_cols.items()])
    groups = list(order_cols)
    per_product = (lines.join(o, "OrderId")
                   .groupBy(*groups, "ProductId").agg(F.sum("Quantity").alias("units")))
    priced = (per_product.join(products.select("ProductId", "UnitPrice"), "ProductId")
              .withColumn("revenue", F.col("UnitPrice") * F.col("units")))
    if keep_product:
        return priced.select(*groups, "ProductId", "units", "revenue")
    return (priced.groupBy(*groups)
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def customer_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(CustomerId, revenue) over lines whose order and product are known."""
    return revenue_per(lines, orders, products, {"CustomerId": F.col("CustomerId")})


# ---------------------------------------------------------------- jobs

@landed_job
def monthly_revenue(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """Orders, lines, units and revenue per order month (NULL dates form one group)."""
    c = copy or latest_copy(spark, data_dir)
    lines = c.lines.join(c.products.select("ProductId", "UnitPrice"), "ProductId")
    joined = lines.join(c.orders.select("OrderId", month_start("OrderDate").alias("order_month")), "OrderId")
    return (joined.groupBy("order_month")
            .agg(F.countDistinct("OrderId").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("Quantity").alias("units"),
                 F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("revenue")))


@landed_job
def revenue_share_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of its order month's revenue."""
    c = latest_copy(spark, data_dir)
    per = (revenue_per(c.lines, c.orders.where(F.col("OrderDate").isNotNull()), c.products,
                       {"order_month": month_start("OrderDate")}, keep_product=True)
           .where(F.col("revenue").isNotNull()))
    totals = per.groupBy("order_month").agg(F.sum("revenue").alias("_total"))
    return (per.join(totals, "order_month")
            .select("order_month", "ProductId", "revenue",
                    F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total"))
                    .alias("share")))


@landed_job
def price_change_restatement(spark: SparkSession, data_dir: str, first_run: int | None = None) -> DataFrame:
    """Revenue per order year at the first load's prices and at current prices."""
    from salesmart.sources.landed import succeeded_runs
    cur = latest_copy(spark, data_dir)
    first = latest_copy(spark, data_dir, first_run if first_run is not None else succeeded_runs(spark, data_dir)[0])
    per = (cur.lines.join(cur.orders.select("OrderId", F.year("OrderDate").alias("Order_Year")), "OrderId")
           .groupBy("Order_Year", "ProductId").agg(F.sum("Quantity").alias("q")))
    p1 = first.products.select("ProductId", F.col("UnitPrice").alias("p1"))
    p4 = cur.products.select("ProductId", F.col("UnitPrice").alias("p4"))
    priced = per.join(p1, "ProductId", "left").join(p4, "ProductId", "left")
    out = (priced.groupBy("Order_Year")
           .agg(F.sum(F.col("p1") * F.col("q")).alias("revenue_first"),
                F.sum(F.col("p4") * F.col("q")).alias("revenue_current")))
    return out.select(F.col("Order_Year").cast("int").alias("Order_Year"), "revenue_first", "revenue_current",
                      (F.col("revenue_current") - F.col("revenue_first")).alias("difference"))


@landed_job
def active_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers and revenue split by the customer's Active flag."""
    c = latest_copy(spark, data_dir)
    per_customer = customer_revenue(c.lines, c.orders, c.products)
    return (per_customer.join(c.customers.select("CustomerId", "Active"), "CustomerId")
            .groupBy("Active").agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")))


@landed_job
def dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the latest copy that no latest order references."""
    c = latest_copy(spark, data_dir)
    return (c.customers.where(F.col("CustomerId").isNotNull())
            .join(c.orders_raw.select("CustomerId"), "CustomerId", "left_anti")
            .select("CustomerId", "Name", "Active"))


@landed_job
def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the latest copy that no latest sale line references."""
    c = latest_copy(spark, data_dir)
    return (c.products.where(F.col("ProductId").isNotNull())
            .join(c.lines.select("ProductId"), "ProductId", "left_anti")
            .select("ProductId", "Name", "UnitPrice"))


@landed_job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month, and how many order again N months later."""
    c = latest_copy(spark, data_dir)
    active = (known_customer_orders(c.orders, c.customers)
              .where(F.col("OrderDate").isNotNull())
              .select("CustomerId", month_start("OrderDate").alias("m")).distinct())
    cohorts = active.groupBy("CustomerId").agg(F.min("m").alias("cohort_month"))
    per_month = (active.join(cohorts, "CustomerId")
                 .withColumn("months_since", F.months_between("m", "cohort_month").cast("int"))
                 .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per_month.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def basket_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (OrderId, ProductId) of lines whose order is known, ProductId non-NULL."""
    return (lines.where(F.col("ProductId").isNotNull())
            .join(orders.select("OrderId"), "OrderId", "left_semi")
            .select("OrderId", "ProductId").distinct())


@landed_job
def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders hold one, two, three or more distinct products."""
    c = latest_copy(spark, data_dir)
    sizes = basket_items(c.lines, c.orders).groupBy("OrderId").agg(F.count(F.lit(1)).alias("basket_size"))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


@landed_job
def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with returns: returned lines, units, value and return rate."""
    c = latest_copy(spark, data_dir)
    ret = F.col("Quantity") < 0
    per = (c.lines.groupBy("ProductId")
           .agg(F.count(F.lit(1)).alias("all_lines"),
                F.count(F.when(ret, 1)).alias("return_lines"),
                F.sum(F.when(ret, -F.col("Quantity"))).alias("units_returned")))
    return (per.where(F.col("return_lines") > 0)
            .join(c.products.select("ProductId", "UnitPrice"), "ProductId")
            .select("ProductId", "return_lines", "units_returned",
                    (F.col("units_returned") * F.col("UnitPrice")).alias("value_returned"),
                    (F.col("return_lines") / F.col("all_lines")).alias("return_rate")))


@landed_job
def revenue_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers and revenue per normalised customer country."""
    c = latest_copy(spark, data_dir)
    per_customer = customer_revenue(c.lines, c.orders, c.products)
    return (per_customer.join(c.customers.select("CustomerId", strip_lower("Country").alias("country")),
                              "CustomerId")
            .groupBy("country").agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")))


@landed_job
def revenue_by_manufactured_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold, units and revenue per normalised country of manufacture."""
    c = latest_copy(spark, data_dir)
    per_product = (c.lines.join(c.orders.select("OrderId"), "OrderId", "left_semi")
                   .groupBy("ProductId").agg(F.sum("Quantity").alias("q")))
    prod = c.products.select("ProductId", "UnitPrice", strip_lower("ManufacturedCountry").alias("country"))
    return (per_product.join(prod, "ProductId")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("q").alias("units"),
                 F.sum(F.col("UnitPrice") * F.col("q")).alias("revenue")))


@landed_job
def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest all-time revenue; ties at rank ``k`` kept."""
    c = latest_copy(spark, data_dir)
    clv = (customer_lifetime_value_report(c.lines, c.orders, c.customers, c.products)
           .select("CustomerId", "Name", F.col("TotalRevenuePerCustomer").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    return top_with_ties(clv, "revenue", k).select("CustomerId", "Name", "revenue", "rank")


@landed_job
def order_totals(spark: SparkSession, data_dir: str, copy: LatestCopy | None = None) -> DataFrame:
    """One row per order with joined lines: line count, units and order value."""
    c = copy or latest_copy(spark, data_dir)
    priced = left_join_on_key(c.lines, c.products.select("ProductId", "UnitPrice"), "ProductId")
    per_order = (priced.groupBy("OrderId")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"),
                      F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("order_value")))
    return (per_order.join(c.orders.select("OrderId", "CustomerId", "OrderDate"), "OrderId")
            .select("OrderId", "CustomerId", "OrderDate", "lines", "units", "order_value"))


@landed_job
def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering customer: orders, first and last order date, distinct products."""
    c = latest_copy(spark, data_dir)
    orders = (known_customer_orders(c.orders, c.customers).where(F.col("OrderId").isNotNull())
              .select("OrderId", "CustomerId", "OrderDate"))
    summary = orders.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("orders"),
                                               F.min("OrderDate").alias("first_order"),
                                               F.max("OrderDate").alias("last_order"))
    bought = (c.lines.where(F.col("ProductId").isNotNull()).select("OrderId", "ProductId")
              .join(orders.select("OrderId", "CustomerId"), "OrderId")
              .select("CustomerId", "ProductId").distinct()
              .groupBy("CustomerId").agg(F.count(F.lit(1)).alias("distinct_products")))
    return (summary.join(bought, "CustomerId", "left")
            .select("CustomerId", "orders", "first_order", "last_order",
                    F.coalesce("distinct_products", F.lit(0)).alias("distinct_products")))


@landed_job
def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue next to the previous calendar month's, with relative growth."""
    c = latest_copy(spark, data_dir)
    monthly = (revenue_per(c.lines, c.orders, c.products, {"order_month": month_start("OrderDate")})
               .where(F.col("order_month").isNotNull()).select("order_month", "revenue"))
    prev = monthly.select(F.add_months("order_month", 1).alias("order_month"),
                          F.col("revenue").alias("prev_revenue"))
    return (monthly.join(prev, "order_month", "left")
            .select("order_month", "revenue", "prev_revenue",
                    F.when(F.col("prev_revenue") != 0,
                           (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias("growth")))


@landed_job
def product_revenue_rank_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per order year, the ``k`` products with the highest revenue, ties kept."""
    c = latest_copy(spark, data_dir)
    per = (revenue_per(c.lines, c.orders.where(F.col("OrderDate").isNotNull()), c.products,
                       {"Order_Year": F.year("OrderDate")}, keep_product=True)
           .where(F.col("revenue").isNotNull()))
    top = top_per_group(per, ["Order_Year"], [F.col("revenue").desc()], k, rank_col="rank")
    return (top.join(c.products.select("ProductId", "Name"), "ProductId")
            .select(F.col("Order_Year").cast("int").alias("Order_Year"), "ProductId", "Name", "revenue",
                    F.col("rank").cast("int").alias("rank")))


@landed_job
def product_abc_class(spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """A/B/C class of each product by cumulative share of all-time revenue."""
    c = latest_copy(spark, data_dir)
    per_product = (c.lines.join(c.orders.select("OrderId"), "OrderId", "left_semi")
                   .groupBy("ProductId").agg(F.sum("Quantity").alias("q"))
                   .join(c.products.select("ProductId", "UnitPrice"), "ProductId")
                   .select("ProductId", (F.col("UnitPrice") * F.col("q")).alias("revenue"))
                   .where(F.col("revenue") > 0))
    per_product = materialize(per_product)
    total = per_product.agg(F.sum("revenue")).first()[0]
    if total is None:
        return per_product.select("ProductId", "revenue", F.lit(None).cast("double").alias("cum_share"),
                                  F.lit(None).cast("string").alias("abc"))
    cum = running_total(per_product, [F.col("revenue").desc(), F.col("ProductId").asc()], "revenue", "_cum")
    share = F.col("_cum") / F.lit(total)
    return cum.select("ProductId", "revenue", share.alias("cum_share"),
                      F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C").alias("abc"))


@landed_job
def weight_shipped_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped product weight (positive quantities) per normalised customer country."""
    c = latest_copy(spark, data_dir)
    shipped = c.lines.where(F.col("Quantity") > 0)
    per = (shipped.join(known_customer_orders(c.orders, c.customers).select("OrderId", "CustomerId"), "OrderId")
           .groupBy("CustomerId", "ProductId").agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q")))
    weighed = (per.join(c.products.select("ProductId", "WeightGrams"), "ProductId")
               .groupBy("CustomerId").agg(F.sum("n").alias("n"),
                                          F.sum(F.col("WeightGrams") * F.col("q")).alias("w")))
    return (weighed.join(c.customers.select("CustomerId", strip_lower("Country").alias("country")), "CustomerId")
            .groupBy("country").agg(F.sum("n").alias("lines"), F.sum("w").alias("weight_grams")))


@landed_job
def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 1, 1),
                 levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``levels`` per buying customer."""
    c = latest_copy(spark, data_dir)
    orders = known_customer_orders(c.orders, c.customers).select("OrderId", "CustomerId", "OrderDate")
    joined = (c.lines.join(c.products.select("ProductId", "UnitPrice"), "ProductId")
              .join(orders, "OrderId"))
    per = (joined.groupBy("CustomerId")
           .agg(F.datediff(F.lit(as_of), F.max("OrderDate")).alias("recency_days"),
                F.countDistinct("OrderId").alias("frequency"),
                F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("monetary"))
           .dropna(subset=["recency_days", "frequency", "monetary"]))
    # Used four times below: compute it once and cut the lineage on shared storage.
    per = materialize(per)
    n = per.count()
    # Customers strictly worse: a larger recency, a smaller frequency or monetary value.
    out = count_ranked_ahead(per, "recency_days", "_r", descending=True)
    out = count_ranked_ahead(out, "frequency", "_f", descending=False)
    out = count_ranked_ahead(out, "monetary", "_m", descending=False)
    for worse in ("_r", "_f", "_m"):
        out = out.withColumn(worse, F.least(F.lit(levels), F.lit(1) + F.expr(f"({worse} * {levels}) div {max(n, 1)}"))
                             .cast("int"))
    return out.select("CustomerId", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
                      "monetary", F.col("_r").alias("r_score"), F.col("_f").alias("f_score"),
                      F.col("_m").alias("m_score"))
