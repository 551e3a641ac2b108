"""Keyed Type 1 upsert (slowly changing dimension, no history) as a DataFrame join.

``scd1_merge`` pairs target and source rows by key with one full outer join and
labels every output row with the action the merge took:

* ``inserted``  - a source row whose key matched nothing (NULL keys never match);
* ``updated``   - a matched row whose compared columns changed; it takes every
  source value, keeps ``InsertedDatetime`` and gets ``UpdatedDatetime``;
* ``unchanged`` - a matched row with no change, kept as stored;
* ``untouched`` - a stored row no source row matched, kept as stored.

Nothing is deleted.  The default change test is the three-valued ``<>``: a
column counts as changed only when both sides are non-NULL and differ, so a
change to or from NULL alone is missed (it is applied along with any other
change).  ``null_safe=True`` treats NULL as a value instead.

NULL-key rows bypass the join entirely (they can only be inserted or left as
they are), which also keeps a mass of NULL keys from landing on one task.  The
source must hold at most one row per non-NULL key; :mod:`salesmart.operators.snapshot`
sets conflicting keys aside first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"
INSERTED_AT = "InsertedDatetime"
UPDATED_AT = "UpdatedDatetime"


def stamp_columns(stamp_text: str) -> tuple[Column, Column]:
    """The audit instant (from 'yyyy-MM-dd HH:mm:ss' text in the session zone) and its text."""
    return F.to_timestamp(F.lit(stamp_text)), F.lit(stamp_text)


def changed(target_cols: Sequence[Column], source_cols: Sequence[Column], null_safe: bool = False) -> Column:
    """True when some compared column differs (three-valued unless ``null_safe``)."""
    if null_safe:
        diffs = [~t.eqNullSafe(s) for t, s in zip(target_cols, source_cols)]
    else:
        diffs = [t != s for t, s in zip(target_cols, source_cols)]
    return F.coalesce(reduce(lambda a, b: a | b, diffs), F.lit(False))


def first_load(source: DataFrame, stamp_text: str) -> DataFrame:
    """Create-the-table case: every source row inserted with the run's stamp."""
    ts, _ = stamp_columns(stamp_text)
    return source.select(*source.columns, ts.alias(INSERTED_AT), F.lit(None).cast("string").alias(UPDATED_AT),
                         F.lit("inserted").alias(CHANGE))


def scd1_merge(target: DataFrame | None, source: DataFrame, key: str, compare: Sequence[str],
               stamp_text: str, null_safe: bool = False) -> DataFrame:
    """Apply ``source`` to ``target`` as a keyed Type 1 upsert; returns rows plus ``_change``.

    ``target`` is None on the first load.  Output columns: the source's business
    columns in order, ``InsertedDatetime``, ``UpdatedDatetime``, ``_change``.
    """
    if target is None:
        return first_load(source, stamp_text)
    ts, text = stamp_columns(stamp_text)
    biz = source.columns
    others = [c for c in biz if c != key]
    t = target.select(*biz, INSERTED_AT, UPDATED_AT)

    t_keyed = t.where(F.col(key).isNotNull()).withColumn("_t", F.lit(True))
    s_keyed = (source.where(F.col(key).isNotNull())
               .select(F.col(key), *[F.col(c).alias(f"_s_{c}") for c in others], F.lit(True).alias("_s")))
    j = t_keyed.join(s_keyed, key, "full_outer")
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    diff = changed([F.col(c) for c in compare], [F.col(f"_s_{c}") for c in compare], null_safe)
    action = (F.when(in_t & in_s & diff, "updated").when(in_t & in_s, "unchanged")
              .when(in_t, "untouched").otherwise("inserted"))
    j = j.withColumn(CHANGE, action)
    take_source = F.col(CHANGE).isin("updated", "inserted")
    merged = j.select(
        F.col(key),
        *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in others],
        F.when(F.col(CHANGE) == "inserted", ts).otherwise(F.col(INSERTED_AT)).alias(INSERTED_AT),
        F.when(F.col(CHANGE) == "updated", text).otherwise(F.col(UPDATED_AT)).alias(UPDATED_AT),
        F.col(CHANGE))

    kept_null = t.where(F.col(key).isNull()).withColumn(CHANGE, F.lit("untouched"))
    new_null = first_load(source.where(F.col(key).isNull()), stamp_text)
    return merged.select(*biz, INSERTED_AT, UPDATED_AT, CHANGE).unionByName(kept_null).unionByName(new_null)
