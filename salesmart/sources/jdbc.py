"""Parallel reads of a whole database table over JDBC, split into key ranges.

Spark's own ``column/lowerBound/upperBound`` split needs the bounds up front and
parks NULL keys in the first range.  Here the bounds come from one aggregate
query pushed to the database, the ranges are half-open so a row on an edge is
read exactly once, the first and last ranges are open-ended so rows outside the
measured bounds (written meanwhile) are not lost, and NULL keys get a range of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """WHERE clauses that together select every row exactly once.

    ``low``/``high`` are the smallest and largest non-NULL key; ``parts`` the
    number of ranges wanted for the non-NULL keys.
    """
    null_range = f"{column} IS NULL"
    if low is None or high is None:
        return [f"{column} IS NOT NULL", null_range]
    parts = max(1, min(parts, high - low + 1))
    step = (high - low + 1) / parts
    cuts = sorted({low + int(step * i) for i in range(1, parts)})
    if not cuts:
        return [f"{column} IS NOT NULL", null_range]
    preds = [f"{column} < {cuts[0]}"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds + [null_range]


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest key, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, parts: int,
                   properties: dict | None = None) -> DataFrame:
    """Read all rows and columns of ``table`` as ``parts`` key ranges plus one NULL range."""
    props = dict(properties or {})
    low, high = key_bounds(spark, url, table, column, props)
    preds = range_predicates(column, None if low is None else int(low), None if high is None else int(high), parts)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)
