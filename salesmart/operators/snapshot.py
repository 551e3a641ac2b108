"""Clean keyed snapshots of one landed copy.

A landed copy may repeat rows and may carry one key with several different rows.
A snapshot keeps identical rows once and splits off every non-NULL key that has
more than one distinct row (a conflict no keyed upsert can apply).  NULL-key rows
are kept, deduplicated, since they never match anything.

Plan: one aggregation by key keeps the least and the greatest value of every column.
Where they differ, or only some of the values are NULL, the key has several rows;
elsewhere they are its one row.  The aggregation combines map-side, so a key with
very many copies costs one row per task, and its result is already partitioned by
key for a merge.  Only the rows of conflicting keys, normally a handful, are read
again, when they are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


@dataclass
class Snapshot:
    """``rows``: usable rows; ``conflict_keys``: keys with several distinct rows; ``per_key``: what both are read from."""

    rows: DataFrame
    conflict_keys: DataFrame
    key: str
    landed: DataFrame
    per_key: DataFrame

    def set_aside(self) -> DataFrame:
        """The distinct rows of conflicting keys, kept for a quarantine table.

        The keys are stored first: Spark then knows how few they are and does not shuffle the landed rows to find theirs.
        """
        keys = materialize(self.conflict_keys, "conflicts")
        return self.landed.join(keys, self.key, "left_semi").select(*self.landed.columns).distinct()


def keyed_snapshot(rows: DataFrame, key: str) -> Snapshot:
    """Deduplicate ``rows`` and separate keys that carry several distinct rows."""
    others = [c for c in rows.columns if c != key]
    keyed = rows.where(F.col(key).isNotNull())
    ranges = keyed.groupBy(key).agg(
        *[F.min(c).alias(f"_least_{c}") for c in others], *[F.max(c).alias(c) for c in others],
        *[F.count(c).alias(f"_known_{c}") for c in others], F.count(F.lit(1)).alias("_copies"))
    differs = [F.coalesce(F.col(f"_least_{c}") != F.col(c), F.lit(False)) | ~F.col(f"_known_{c}").isin(F.lit(0), F.col("_copies"))
               for c in others]
    per_key = ranges.select(key, *others, reduce(lambda a, b: a | b, differs, F.lit(False)).alias("_several"))
    # The key is a literal here, so that a merge of keyed rows drops this part and keeps the partitioning of the other.
    nulls = rows.where(F.col(key).isNull()).distinct().withColumn(key, F.lit(None).cast(rows.schema[key].dataType))
    return Snapshot(rows=per_key.where("NOT _several").select(*rows.columns).unionByName(nulls),
                    conflict_keys=per_key.where("_several").select(key), key=key, landed=keyed, per_key=per_key)


def clean_copy(rows: DataFrame, key: str) -> DataFrame:
    """Identical rows once, conflicting non-NULL keys dropped entirely."""
    return keyed_snapshot(rows, key).rows
