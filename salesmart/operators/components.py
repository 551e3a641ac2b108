"""Connected components by repeated contraction of linked nodes.

In every round each node picks the first node of its neighbourhood (itself
included) under some order, links are rewritten between the picked nodes, and
links within one pick vanish.  The first two rounds order nodes by id, which
settles stars at once; most later rounds order them by a fresh hash, which
shrinks any chain by a constant factor per round whatever the order of its ids.
The loop ends when no link is left.

Every round is written as tables in the shared checkpoint folder.  Lineage stays
one round long, and joins read stored tables on both sides, so adaptive execution
can split the rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def _rank(node: str, round_no: int) -> Column:
    c = F.col(node)
    return F.struct(c) if round_no < 2 or round_no % 4 == 0 else F.struct(F.xxhash64(c, F.lit(round_no)), c)


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; component is the smallest node it can reach.

    ``links`` holds undirected links in any direction, repeats allowed.  A link
    to itself keeps a node in the result; links with a NULL end are ignored.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    round_no = 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_rank("b", round_no)).alias("other"))
        own = _rank("a", round_no)
        picks = materialize(first.select(
            F.col("a").alias("node"),
            F.when(F.col("other") < own.cast(first.schema["other"].dataType), F.col("other.b"))
            .otherwise(F.col("a")).alias("pick")), "picks")
        left = picks.select(F.col("node").alias("a"), F.col("pick").alias("pa"))
        right = picks.select(F.col("node").alias("b"), F.col("pick").alias("pb"))
        links = materialize(links.join(left, "a").join(right, "b").where("pa != pb")
                            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
        if labels is None:
            labels = picks.withColumnRenamed("pick", "label")
        else:
            labels = materialize(labels.join(picks.select(F.col("node").alias("label"), "pick"), "label", "left")
                                 .select("node", F.coalesce("pick", "label").alias("label")), "labels")
        round_no += 1
    smallest = materialize(labels.groupBy("label").agg(F.min("node").alias("component")), "roots")
    return labels.join(smallest, "label").select("node", "component")


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``edges`` holds (node, key) rows; nodes that share a key are linked, each to
    the smallest node of the key, so no pairs within a key are spelled out.
    """
    rows = edges.select(F.col(node).alias("a"), F.col(key).alias("key")).where("a IS NOT NULL AND key IS NOT NULL")
    rows = materialize(rows.distinct(), "keyed")
    hubs = materialize(rows.groupBy("key").agg(F.min("a").alias("b")), "hubs")
    found = linked_components(rows.join(hubs, "key"))
    return found.select(F.col("node").alias(node), "component")
