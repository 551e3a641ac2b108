"""Version histories of keyed tables (slowly changing dimension, type 2) and as-of joins.

A source table is copied in full by every load run.  Its history keeps one row per
change: the columns as a run first landed them, and the days on which they held.  A key
that a run no longer holds keeps its last version, as deleted products and customers
still belong to past sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM, VALID_TO = "valid_from", "valid_to"
_BEFORE_ALL = "0001-01-01"


def version_history(landed: DataFrame, run_days: DataFrame, key: str) -> DataFrame:
    """All versions of every non-NULL key, from the landed copies of the runs in ``run_days``.

    ``landed`` holds the copies of all runs, told apart by ``run_id``; ``run_days`` gives each run that
    counts its ``day``, which must not fall from one run to the next.  A key with several different rows in a
    run is left out of that run.  Returns the columns of ``landed`` (``run_id`` is the run that brought the
    version), ``valid_from`` (inclusive, NULL for a key's first version, which also stands for all earlier days)
    and ``valid_to`` (exclusive, NULL for its last).
    """
    rows = landed.where(F.col(key).isNotNull()).join(run_days, "run_id").distinct()
    clashes = rows.groupBy("run_id", key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("run_id", key)
    rows = rows.join(clashes, ["run_id", key], "left_anti")
    by_run = Window.partitionBy(key).orderBy("run_id")
    state = F.struct(*(c for c in landed.columns if c not in (key, "run_id")))
    first = F.row_number().over(by_run) == 1
    changes = (rows.withColumn("_new", first | ~F.lag(state).over(by_run).eqNullSafe(state))
               .withColumn(VALID_FROM, F.when(~first, F.col("day"))).where("_new").drop("_new"))
    return changes.withColumn(VALID_TO, F.lead("day").over(by_run)).drop("day")


def holds_on(date: Column) -> Column:
    """Condition that a version held on ``date``; for a NULL date, that it is the key's first."""
    date = F.coalesce(date, F.to_date(F.lit(_BEFORE_ALL)))
    return ((F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) <= date)) & (F.col(VALID_TO).isNull() | (date < F.col(VALID_TO))))


def join_as_of(rows: DataFrame, history: DataFrame, key: str, date: str, columns: Sequence[str], keep_all: bool = False) -> DataFrame:
    """Add to every row the history's ``columns`` as they held on the row's ``date``.

    Rows without a version are dropped, or get NULLs with ``keep_all``; then rows with a NULL key bypass
    the join, so that a mass of them does not end up in one task.
    """
    versions = history.select(F.col(key).alias("_key"), VALID_FROM, VALID_TO, *(F.col(c).alias(f"_v_{c}") for c in columns))
    match = (F.col(key) == F.col("_key")) & holds_on(F.col(date))
    added = [F.col(f"_v_{c}").alias(c) for c in columns]
    if not keep_all:
        return rows.join(versions, match).select(*rows.columns, *added)
    known = rows.where(F.col(key).isNotNull()).join(versions, match, "left").select(*rows.columns, *added)
    kinds = {f.name: f.dataType for f in history.schema.fields}
    return known.unionByName(rows.where(F.col(key).isNull()).withColumns({c: F.lit(None).cast(kinds[c]) for c in columns}))
