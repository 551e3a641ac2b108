"""Incremental sales loads, published layers and reconciliation on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmart.plans.incremental import IncrementalSales
from salesmart.plans.layers import differences, publish_bronze, published_layer_tables
from salesmart.schemas import ALL_TABLES, ORDERS, PRODUCTS, SALES, silver_schema
from salesmart.session import catalog_db, lake_for
from salesmart.sources.landed import read_table
from salesmart.sources.landing_csv import bronze_scan


def orders(spark, *rows):
    return spark.createDataFrame(rows, ORDERS.ddl)


def lines(spark, *rows):
    return spark.createDataFrame(rows, SALES.ddl)


def test_orders_read_decide_which_lines_are_read(spark, tmp_path):
    store = IncrementalSales(spark, str(tmp_path))
    first = orders(spark, (1, 7, "2023-01-05"), (2, 7, "2023-01-10"), (3, 7, None)), lines(spark, (10, 1, 5, 1), (20, 2, 5, 1), (30, 3, 5, 1), (40, 99, 5, 1))
    assert store.load(1, "2023-02-01 05:30:00", *first)
    assert store.last_load()["watermark"] == dt.date(2023, 1, 10) and store.table(SALES).count() == 4
    second = (orders(spark, (1, 7, "2023-01-05"), (2, 7, "2023-01-10"), (3, 7, None), (4, 8, "2023-01-10T09:00"), (5, 8, "2023-01-09"), (6, 8, "2023-03-01")),
              lines(spark, (10, 1, 5, 9), (20, 2, 5, 9), (30, 3, 5, 9), (50, 4, 5, 1), (60, 5, 5, 1), (70, 6, 5, 1), (70, 6, 5, 2), (None, 6, 5, 3)))
    assert store.load(2, "2023-04-01 05:30:00", *second)
    # Order 2 is at the mark, so its line is updated; orders 1, 3 and 5 are missed with their lines; line 70 clashes.
    got = {(r["SaleId"], r["Quantity"], r["UpdatedDatetime"]) for r in store.table(SALES).collect()}
    assert got == {(10, 1, None), (20, 9, "2023-04-01 05:30:00"), (30, 1, None), (40, 1, None), (50, 1, None), (None, 3, None)}
    assert store.last_load()["watermark"] == dt.date(2023, 3, 1)
    assert {r["OrderId"] for r in store.table(ORDERS).collect()} == {1, 2, 3, 4, 6}
    assert not store.load(2, "2023-04-01 05:30:00", *second), "a run is applied once"


def test_without_any_date_everything_is_read_again(spark, tmp_path):
    store = IncrementalSales(spark, str(tmp_path))
    store.load(1, "2023-02-01 05:30:00", orders(spark, (1, 7, "junk")), lines(spark, (10, 1, 5, 1)))
    store.load(2, "2023-03-01 05:30:00", orders(spark, (1, 7, "junk")), lines(spark, (10, 1, 5, 2), (11, 50, 5, 1)))
    assert {(r["SaleId"], r["Quantity"]) for r in store.table(SALES).collect()} == {(10, 2), (11, 1)}


def test_published_names_last_and_sources_keep_apart(spark, tiny, odd):
    want = {folder: sorted(map(str, published_layer_tables(spark, folder).collect())) for folder in (tiny, odd)}
    assert want[tiny] != want[odd] and len(want[tiny]) == 8
    later = spark.newSession()
    for layer in ("bronze", "silver"):
        for spec in ALL_TABLES:
            table = later.table(f"{catalog_db(layer, tiny)}.{spec.name}")
            assert table.columns == (silver_schema(spec).fieldNames() if layer == "silver" else spec.columns)
            assert table.count() >= 0
    assert sorted(map(str, published_layer_tables(spark, tiny).collect())) == want[tiny], "publishing again changes nothing"


def test_published_bronze_equals_the_scan(spark, odd):
    landing = read_table(spark, odd, "landing_lines")
    for spec, name in zip(ALL_TABLES, publish_bronze(spark, odd).values()):
        scan = bronze_scan(landing, spec).drop("file", "line_no")
        assert spark.table(name).exceptAll(scan).count() == 0 and scan.exceptAll(spark.table(name)).count() == 0
        assert spark.table(name).schema.simpleString() == scan.schema.simpleString()


def test_differences_have_one_reason_each(spark):
    silver = spark.createDataFrame([(1, "a", "DE", 1, 5), (2, "b", None, 1, 5), (3, "gone", "DE", 1, 5), (4, "c", "DE", 1, 5), (None, "x", "DE", 1, 5)], PRODUCTS.ddl)
    source = spark.createDataFrame([(1, "a", "DE", 1, 5), (2, "B", "FR", 1, None), (5, "new", "DE", 1, 5), (None, "y", "DE", 1, 5)], PRODUCTS.ddl)
    clashes = spark.createDataFrame([(4,), (6,)], "ProductId BIGINT")
    got = {r["key_value"]: (r["state"], r["stale_columns"]) for r in differences(silver, source, clashes, PRODUCTS).collect()}
    assert got == {2: ("stale", ["Name", "ManufacturedCountry", "UnitPrice"]), 3: ("only_silver", None), 4: ("conflict", None),
                   5: ("only_source", None), 6: ("conflict", None)}


def test_lake_folders_differ_by_source(spark, tiny, odd):
    assert lake_for(spark, tiny) != lake_for(spark, odd)
