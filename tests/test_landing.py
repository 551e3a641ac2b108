"""Landed CSV text: field splitting, typing, malformed records, and the CSV round trip."""

from __future__ import annotations

from salesmart.schemas import CUSTOMERS, ORDERS, SALES
from salesmart.sources.landing_csv import bronze_scan, malformed_records

# Made-up landed lines: quoting, escapes, short and long rows, bad numbers and booleans.
LINES = [
    ("customers/a.csv", 1, '"CustomerId","Active","Name","Address","City","Country","Email"'),
    ("customers/a.csv", 2, '1,"True","Ann \\"Tiny\\" Lo","1 High St, Flat 2","Leeds","UK","a@x.org"'),
    ("customers/a.csv", 3, '2,"yes","Bo","2 Low St","Pune","IN",'),
    ("customers/a.csv", 4, ',"FALSE","Cy","3 Mid St","Lyon","FR","c@x.org"'),
    ("customers/a.csv", 5, '4,"true","Di","unclosed, quote'),
    ("customers/a.csv", 6, '5,"false","Ed","5 St","Oslo","NO","e@x.org","extra"'),
    ("customers/a.csv", 7, '+6,"False",""," ","","",""'),
    ("sales/b.csv", 1, '"sale_id","order_id","product_id","qty"'),
    ("sales/b.csv", 2, '10,20,30,2.5'),
    ("sales/b.csv", 3, '11,abc,31,-4'),
    ("sales/b.csv", 4, '12,21,99999999999999999999,1'),
    ("sales/b.csv", 5, '13,22,32,"7"'),
    ("orders/c.csv", 1, '"OrderId","CustomerId","OrderDate"'),
    ("orders/c.csv", 2, '7,8,"2024-02-30"'),
]


def landing(spark):
    return spark.createDataFrame(LINES, "file STRING, line_no BIGINT, line STRING")


def test_customer_fields_bind_by_position(spark):
    got = {r["line_no"]: r for r in bronze_scan(landing(spark), CUSTOMERS).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7]
    assert got[2]["Name"] == 'Ann "Tiny" Lo' and got[2]["Address"] == "1 High St, Flat 2" and got[2]["Active"]
    assert got[3]["Active"] is None and got[3]["Email"] is None
    assert got[4]["CustomerId"] is None and got[4]["Active"] is False
    assert got[5]["Address"] == "unclosed, quote" and got[5]["City"] is None
    assert got[6]["Email"] == "e@x.org"
    assert got[7]["CustomerId"] == 6 and got[7]["Name"] == "" and got[7]["Address"] == " "


def test_sale_fields_are_strict_integers(spark):
    got = {r["line_no"]: tuple(r)[2:] for r in bronze_scan(landing(spark), SALES).collect()}
    assert got == {2: (10, 20, 30, None), 3: (11, None, 31, -4), 4: (12, 21, None, 1), 5: (13, 22, 32, 7)}


def test_order_date_stays_text(spark):
    assert [tuple(r)[2:] for r in bronze_scan(landing(spark), ORDERS).collect()] == [(7, 8, "2024-02-30")]


def test_malformed_records_give_the_first_reason(spark):
    got = {(r["file"], r["line_no"]): r["reason"] for r in malformed_records(landing(spark)).collect()}
    assert got == {("customers/a.csv", 3): "bad_value", ("customers/a.csv", 4): "no_key",
                   ("customers/a.csv", 5): "too_few_fields", ("customers/a.csv", 6): "too_many_fields",
                   ("sales/b.csv", 2): "bad_value", ("sales/b.csv", 3): "bad_value", ("sales/b.csv", 4): "bad_value"}
