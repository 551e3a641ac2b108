"""Version histories, as-of joins, subtotals and the revenue bridge on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmart.operators.history import join_as_of, version_history
from salesmart.plans.bridge import revenue_effects
from salesmart.plans.cube import subtotals

DAY = dt.date


def test_history_keeps_changes_and_their_days(spark):
    landed = spark.createDataFrame(
        [(1, 5, 1), (1, 5, 1), (1, 5, 2), (1, None, 3), (1, 5, 4),  # to NULL and back; run 2 changed nothing
         (2, 7, 1), (2, 8, 3), (2, 9, 3),                             # two prices in run 3
         (3, 4, 4), (None, 1, 1), (4, 2, 9)],                         # new in run 4; no key; a run that does not count
        "ProductId BIGINT, UnitPrice BIGINT, run_id BIGINT")
    days = spark.createDataFrame([(1, DAY(2023, 1, 1)), (2, DAY(2023, 2, 1)), (3, DAY(2023, 3, 1)), (4, DAY(2023, 4, 1))], "run_id BIGINT, day DATE")
    history = version_history(landed, days, "ProductId")
    got = sorted((tuple(r) for r in history.select("ProductId", "UnitPrice", "run_id", "valid_from", "valid_to").collect()), key=lambda r: (r[0], r[2]))
    assert got == [(1, 5, 1, None, DAY(2023, 3, 1)), (1, None, 3, DAY(2023, 3, 1), DAY(2023, 4, 1)), (1, 5, 4, DAY(2023, 4, 1), None),
                   (2, 7, 1, None, None), (3, 4, 4, None, None)]

    sold = spark.createDataFrame([("before all", 1, DAY(2020, 1, 1)), ("last day", 1, DAY(2023, 2, 28)), ("first day", 1, DAY(2023, 3, 1)),
                                  ("today", 1, DAY(2024, 1, 1)), ("no date", 1, None), ("unknown", 77, DAY(2023, 1, 1)), ("no key", None, None)],
                                 "sale STRING, ProductId BIGINT, day DATE")
    prices = lambda keep: {r["sale"]: r["UnitPrice"] for r in join_as_of(sold, history, "ProductId", "day", ["UnitPrice"], keep).collect()}
    known = {"before all": 5, "last day": 5, "first day": None, "today": 5, "no date": 5}
    assert prices(False) == known
    assert prices(True) == known | {"unknown": None, "no key": None}


def test_runs_of_one_day_leave_the_later_version(spark):
    landed = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (1, 7, 3)], "k BIGINT, v BIGINT, run_id BIGINT")
    days = spark.createDataFrame([(1, DAY(2023, 1, 1)), (2, DAY(2023, 2, 1)), (3, DAY(2023, 2, 1))], "run_id BIGINT, day DATE")
    rows = spark.createDataFrame([(1, DAY(2023, 1, 31)), (1, DAY(2023, 2, 1))], "k BIGINT, day DATE")
    assert sorted(r["v"] for r in join_as_of(rows, version_history(landed, days, "k"), "k", "day", ["v"]).collect()) == [5, 7]


def test_subtotals_tell_null_from_all(spark):
    facts = spark.createDataFrame([("a", None, 1, 10), ("a", "x", 1, 20), ("a", "x", 2, None), (None, "x", 2, 5)],
                                  "p STRING, q STRING, who BIGINT, n BIGINT")
    got = {(tuple(r["grouped"]), r["p"], r["q"]): (r["people"], r["n"]) for r in subtotals(facts, ["p", "q"], "who", ["n"], "people").collect()}
    assert got == {((), None, None): (2, 35), (("p",), "a", None): (2, 30), (("p",), None, None): (1, 5), (("q",), None, None): (1, 10),
                   (("q",), None, "x"): (2, 25), (("p", "q"), "a", None): (1, 10), (("p", "q"), "a", "x"): (2, 20), (("p", "q"), None, "x"): (1, 5)}


def test_revenue_effects_add_up(spark):
    lines = "SaleId BIGINT, ProductId BIGINT, Quantity BIGINT"
    before = spark.createDataFrame([(1, 10, 2), (2, 10, 1), (3, 10, None), (4, 11, 5), (None, 10, 1)], lines)
    after = spark.createDataFrame([(1, 10, 3), (3, 10, 4), (4, 12, 5), (None, 10, 1), (9, None, 3)], lines)
    price = "ProductId BIGINT, UnitPrice BIGINT"
    got = {r[0]: tuple(r)[1:] for r in revenue_effects(before, after, spark.createDataFrame([(10, 100), (11, 7)], price),
                                                       spark.createDataFrame([(10, 90), (12, None)], price)).collect()}
    # 10: kept lines 1 and 3 go from 2 to 7 units; line 2 and the line without an id leave, another without an id comes.
    assert got == {10: (400, 90, -200, 500, -70, 720), 11: (35, 0, -35, 0, 0, 0), 12: (0, 0, 0, 0, 0, 0)}
    assert all(r[0] + sum(r[1:5]) == r[5] for r in got.values())
