"""Rows in order, cut into ranges of similar size, so that looking back needs no window over a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize


def led_ranges(rows: DataFrame, order: list[str], lead: int, leading: Column | None = None) -> DataFrame:
    """``rows`` with their ``_range`` in the given order; each range also gets the ``lead`` rows before it, as ``_guest``.

    Only rows that are ``leading`` are sent on to later ranges.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranged")
    back = Window.partitionBy("_range").orderBy(*(F.desc(c) for c in order))
    ends = ranged if leading is None else ranged.where(leading)
    ends = materialize(ends.withColumn("_back", F.row_number().over(back)).where(F.col("_back") <= lead), "ends")
    places = ends.select("_range", "_back").orderBy(F.desc("_range"), "_back").collect()  # at most ``lead`` per range
    sent, last = [], []
    for to in range(n):
        sent += [(r, b, to) for r, b in last]
        own = []
        while places and places[-1]["_range"] == to:
            own.append(tuple(places.pop()))
        last = [*own[::-1], *last][:lead]
    to = rows.sparkSession.createDataFrame(sent, "_range int, _back int, _to int")
    guests = ends.join(F.broadcast(to), ["_range", "_back"]).withColumn("_range", F.col("_to")).select(*ranged.columns)
    return ranged.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
