"""Gold reports on a hand-built copy covering ties, shared names, orphans, NULL prices and bad dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.plans import reports


@pytest.fixture(scope="module")
def copy(spark):
    # Made-up rows for the test: customers, orders, products and sale lines.
    customers = spark.createDataFrame(
        [(1, True, "Ada", "1 High St, Flat 2", "Leeds", "UK", "ada@example.com"),
         (2, False, "Bo", "2 Low St", "Pune", "IN", None),
         (3, True, "Cy", "3 Mid St", "Lyon", "FR", "cy@example.com")],
        "CustomerId BIGINT, Active BOOLEAN, Name STRING, Address STRING, City STRING, Country STRING, Email STRING")
    orders = spark.createDataFrame(
        [(100, 1, "2023-12-31"), (101, 1, "2024-01-05 00:00:00.0000000"), (102, 2, "2024-01-20"),
         (103, 99, "2024-02-01"), (104, 2, "not-a-date")],
        "OrderId BIGINT, CustomerId BIGINT, OrderDate STRING").withColumn("OrderDate", parse_order_date("OrderDate"))
    products = spark.createDataFrame(
        [(10, "Bolt", "DE", 5, 2), (11, "Bolt", "CN", 6, 3), (12, "Gear", "DE", 200, 10), (13, "Nut", "IN", 2, None),
         (14, "Ring", "FR", 9, 7)],
        "ProductId BIGINT, Name STRING, ManufacturedCountry STRING, WeightGrams BIGINT, UnitPrice BIGINT")
    lines = spark.createDataFrame(
        [(1, 100, 10, 1), (2, 100, 12, 50), (3, 101, 10, 2), (4, 102, 11, 3), (5, 102, 12, 40), (6, 103, 12, 1),
         (7, 104, 13, 4), (8, 999, 10, 1), (9, 101, 77, 1)],
        "SaleId BIGINT, OrderId BIGINT, ProductId BIGINT, Quantity BIGINT")
    return lines, orders, customers, products


def rows(df, n):
    return sorted((tuple(r)[:n] for r in df.collect()), key=repr)


def test_top_sold_products_keeps_ties_and_null_month(spark, copy):
    lines, orders, _, products = copy
    df = reports.top_sold_products_report(lines, orders, products, F.to_timestamp(F.lit("2024-01-01 05:30:00")))
    assert rows(df, 3) == sorted([("Feb-2024", "Gear", 1), ("Jan-2024", "Bolt", 2), ("Dec-2023", "Bolt", 1),
                                  ("Dec-2023", "Gear", 1), (None, "Nut", 1)], key=repr)
    assert {str(r[3]) for r in df.collect()} == {"2024-01-01 05:30:00"}


def test_customer_lifetime_value_drops_unknown_customers_and_products(copy):
    lines, orders, customers, products = copy
    assert rows(reports.customer_lifetime_value_report(lines, orders, customers, products), 3) == \
        [(1, "Ada", 506), (2, "Bo", 409)]


def test_yearly_revenue_merges_names_and_keeps_null_year(copy):
    lines, orders, _, products = copy
    assert rows(reports.yearly_revenue_report(lines, orders, products), 3) == sorted(
        [("Bolt", 2023, 2), ("Bolt", 2024, 13), ("Gear", 2023, 500), ("Gear", 2024, 410), ("Nut", None, None)],
        key=repr)


def test_product_customer_count_counts_lines(copy):
    lines, orders, customers, products = copy
    assert rows(reports.product_customer_count_report(lines, orders, customers, products), 3) == sorted(
        [(10, "Bolt", 2), (12, "Gear", 2), (11, "Bolt", 1), (13, "Nut", 1)], key=repr)


def test_product_unique_customers_counts_customers(copy):
    lines, orders, customers, products = copy
    assert rows(reports.product_unique_customers_report(lines, orders, customers, products), 3) == sorted(
        [(12, "Gear", 2), (10, "Bolt", 1), (11, "Bolt", 1), (13, "Nut", 1)], key=repr)


def test_top_products_by_quantity(copy):
    lines, orders, _, products = copy
    assert rows(reports.top_products_by_quantity_report(lines, orders, products), 3) == sorted(
        [("Feb-2024", "Gear", 1), ("Jan-2024", "Gear", 40), ("Dec-2023", "Gear", 50), (None, "Nut", 4)], key=repr)


def test_enriched_sales_keeps_unknown_customers(copy):
    lines, orders, customers, products = copy
    got = {r["SaleId"]: r for r in reports.enriched_sales_report(lines, orders, customers, products).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[6]["CustomerName"] is None and got[6]["Amount"] == 10
    assert got[7]["Amount"] is None


def test_top_sold_products_plan_uses_group_limit(copy):
    lines, orders, _, products = copy
    df = reports.top_sold_products_report(lines, orders, products, F.current_timestamp())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_stored_reports_are_returned_in_order(spark, odd):
    """Newest month first, best seller first; ids ascending; names and years ascending; highest count first."""
    def month(text):
        return -1 if text is None else dt.datetime.strptime(text, "%b-%Y").toordinal()

    best = [(-month(r["Order_MonthYear"]), -r["total_sales"], r["Name"]) for r in reports.top_sold_products(spark, odd).collect()]
    assert [b[:2] for b in best] == sorted(b[:2] for b in best)
    ids = [r["CustomerId"] for r in reports.customer_lifetime_value(spark, odd).collect()]
    assert ids == sorted(ids)
    names = [((r["Name"] is not None, (r["Name"] or "").encode()), (r["Order_Year"] is not None, r["Order_Year"] or 0)) for r in reports.yearly_revenue(spark, odd).collect()]
    assert names == sorted(names)
    counts = [(-r["customer_count"], r["ProductId"]) for r in reports.product_customer_count(spark, odd).collect()]
    assert counts == sorted(counts) and len(counts) > 1
