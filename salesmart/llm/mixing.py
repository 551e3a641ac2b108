"""Mixing document sources to target word counts by Pareto order sampling.

Each source gets a target number of words.  A source smaller than its target
first has all its documents taken whole once or twice; what is then missing is
filled by an unequal-probability sample.  A document's inclusion probability
grows with its length, and documents are ranked by a random number's odds divided
by the odds of that probability.  The smallest ranks are taken until the words
that were missing are reached, so every source meets its target to within about
one document.

Nothing orders a whole source in one task.  Ranks are cut into buckets of a few
thousand documents, bucket sums show which bucket holds the cut, and only that
bucket is sorted.  The outcome is one threshold per source, so texts are never
shuffled: every document decides for itself how often it is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import materialize, spark_job

MOST_COPIES = 2
BUCKET_ROWS = 4_000


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sized(docs: DataFrame, text: str, key: str, seed: int) -> DataFrame:
    draw = F.xxhash64(F.col(key), F.col(text), F.lit(seed)).bitwiseAND((1 << 52) - 1)
    return docs.withColumns({"_size": word_count(text), "_draw": (draw + 0.5) / float(1 << 52)})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    The sources, by code point and NULL last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``MOST_COPIES`` times its source;
    what is above goes to the others by weight.  With sources in ascending order
    of (limit / weight), those before the first that stays below its limit are
    full, and that one's level holds for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    rows = rows.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    fill = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * float(share)
                                     - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("w").over(after))
    open_level = F.when(F.col("level") * F.col("w") <= F.col("most"), F.struct(F.col("most") / F.col("w"), "level"))
    level = F.min(open_level).over(everything)["level"]
    return rows.withColumn("target", F.least("most", F.coalesce(level * F.col("w"), "most"))).drop("w", "most", "level")


def _rank(plan: str = "") -> Column:
    """Pareto rank in (0, 1): monotone in random odds / inclusion odds, uniform where inclusion is average.

    ``plan`` is the prefix under which the source's columns of the plan are found.
    """
    part, lift = F.col(f"{plan}part"), F.col(f"{plan}lift")
    within = lambda p: F.least(F.lit(0.999), F.greatest(F.lit(1e-9), p))
    chance, average = within(part * lift * F.sqrt("_size")), within(part)
    odds = (F.col("_draw") / (1 - F.col("_draw"))) / (chance / (1 - chance)) * (average / (1 - average))
    return odds / (1 + odds)


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, source: str = "source",
                text: str = "text", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """One row per source: its size and target in words, whole copies of all documents, and the rank up to which one more is taken."""
    sized = materialize(_sized(docs, text, key, seed).select(F.col(source).alias("source"), "_size", "_draw"), "sized")
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("rows"),
                                        F.sum(F.sqrt("_size") * F.col("_size")).alias("lifted"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    plan = (source_targets(sizes, weights, share)
            .withColumn("whole", F.floor(ratio + 1e-9))
            .withColumn("part", F.greatest(F.lit(0.0), ratio - F.col("whole")))
            .withColumn("lift", F.col("source_size") / F.greatest("lifted", F.lit(1.0)))
            .withColumn("buckets", F.ceil(F.col("rows") / BUCKET_ROWS)))
    plan = materialize(plan.select("source", "source_size", "target", "whole", "part", "lift", "buckets"), "plan")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranked = (sized.join(plan, same(sized, plan)).drop(sized["source"])
              .withColumn("rank", _rank()).withColumn("bucket", F.floor(F.col("rank") * F.col("buckets")))
              .select("source", "bucket", "rank", "_size", (F.col("part") * F.col("source_size")).alias("missing"), "buckets"))
    so_far = Window.partitionBy("source").orderBy("bucket")
    sums = (ranked.groupBy("source", "bucket", "missing", "buckets").agg(F.sum("_size").alias("n"))
            .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
            .where("before < missing AND before + n >= missing"))
    cut = materialize(sums.groupBy("source").agg(F.min(F.struct("bucket", "before", "buckets")).alias("at"))
                      .select(F.col("source").alias("s"), F.col("at.bucket").alias("b"), "at.before",
                              (F.col("at.bucket") / F.col("at.buckets")).alias("edge")), "cut")
    inside = ranked.join(cut, ranked["source"].eqNullSafe(cut["s"]) & (ranked["bucket"] == cut["b"]))
    upto = F.sum("_size").over(Window.partitionBy("s").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("before") + F.col("upto") - F.col("_size") / 2 <= F.col("missing")
    last = (inside.withColumn("upto", upto).groupBy("s")
            .agg(F.coalesce(F.max(F.when(taken, F.col("rank"))), F.min("edge")).alias("last_rank")))
    return materialize(plan.join(last, plan["source"].eqNullSafe(last["s"]), "left").drop("s", "buckets")
                       .withColumn("last_rank", F.coalesce("last_rank", F.lit(-1.0))), "mix")


def with_copies(docs: DataFrame, plan: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                seed: int = 42) -> DataFrame:
    """Documents with their size (``_size``), their source's row of the plan (``_mix``) and how often the mix takes them (``_copies``)."""
    rows = _sized(docs, text, key, seed)
    mix = plan.select(F.struct("*").alias("_mix"))  # one struct, so that no column of the documents can clash
    again = (_rank("_mix.") <= F.col("_mix.last_rank")).cast("int")
    return (rows.join(mix, rows[source].eqNullSafe(mix["_mix.source"]))
            .withColumn("_copies", (F.col("_mix.whole") + again).cast("int")))


@spark_job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, so that each source meets its share of one and a half times all words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return (with_copies(docs, mixing_plan(docs))
            .select("doc_id", F.col("_size").alias("size"), "_mix.source_size", "_mix.target",
                    (F.col("_size") * F.col("_copies")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it.

    Rows that repeat a key and text share one random number, so the mix takes all of
    them equally often.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))  # one struct, so that no column can clash
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return with_copies(rows, mixing_plan(docs)).where("_copies > 0").select("row", copies).select("row.*")
