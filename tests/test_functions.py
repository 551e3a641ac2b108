"""Scalar helpers: order-date parsing, labels and text normalisation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import month_year_label, parse_order_date
from salesmart.functions.text import digit_shape, strip_lower, strip_lower_or_null

CASES = [
    ("2024-02-03", dt.date(2024, 2, 3)), ("2024-2-3", dt.date(2024, 2, 3)),
    ("2024-02-03T10:11", dt.date(2024, 2, 3)), ("2024-02-03 10:11:12.0000000", dt.date(2024, 2, 3)),
    ("  2024-02-03  ", dt.date(2024, 2, 3)), ("2024-02", dt.date(2024, 2, 1)), ("2024", dt.date(2024, 1, 1)),
    ("03/02/2024", None), ("2024-02-30", None), ("", None), ("   ", None), ("N/A", None), ("not-a-date", None),
    ("2024-13-01", None), ("20240203", None), ("2024-02-03x", None), (None, None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_parse_order_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_order_date("t")).first()[0] == want


def test_labels_and_shapes(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 9), "  MiXed Case  ", "2023-7-1 x")], "d DATE, s STRING, t STRING")
    r = df.select(month_year_label("d"), strip_lower("s"), digit_shape("t"), strip_lower_or_null(F.lit("  "))).first()
    assert tuple(r) == ("Jan-2023", "mixed case", "9999-9-9 x", None)
