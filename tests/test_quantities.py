"""Typical line sizes on hand-worked rows."""

from __future__ import annotations

from salesmart.plans.quantities import typical_sizes


def test_typical_size_is_the_lower_median_without_signs(spark):
    sold = {1: [3, -1, 2, 900], 2: [5, -5, 5], 3: [7], 4: [0, None], None: [4, 4]}
    lines = spark.createDataFrame([(p, q) for p, found in sold.items() for q in found], "ProductId long, Quantity long")
    assert {tuple(r) for r in typical_sizes(lines).collect()} == {(1, 2), (2, 5), (3, 7)}
