"""Document fingerprints: SimHash over weighted terms, and a search for close ones in permuted block tables.

Every term (a run of characters other than white space) hashes to 64 bits and
votes on each bit with its weight; long terms, which are rarer, weigh more.  The
votes of two bits share one integer, so 32 sums decide 64 bits, and a text is
reduced where it lies before anything is shuffled.

To find all fingerprints within a radius of r bits, the 64 bits are cut into r + 2
blocks.  Two fingerprints that close agree on at least two blocks, so for every
choice of two blocks there is a table keyed by their bits.  A pair that meets in
several tables is counted in the first only.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import materialize, spark_job

RADIUS = 3
LONGEST_TERM = 15
LANES = (1 << 32) | 1
LOW = (1 << 32) - 1


def term_fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct row of the other columns, with the ``fingerprint`` (long) of its ``text``.

    Rows that agree in all other columns must have equal texts or none: their
    votes are added up.  A NULL, empty or blank text has fingerprint zero.  The
    weights of one text may add up to 2^31, which takes over 140 million characters.
    """
    keys = [c for c in texts.columns if c != text]
    terms = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")).alias("_term"))
    size = F.least(F.length("_term"), F.lit(LONGEST_TERM)).cast("long")
    votes = terms.select(*keys, F.xxhash64("_term").alias("_h"), (size * size).alias("_w"))
    lane = lambda k: F.sum(F.shiftright("_h", k).bitwiseAND(LANES) * F.col("_w")).alias(f"_v{k}")
    sums = votes.groupBy(*keys).agg(F.sum("_w").alias("_w"), *map(lane, range(32)))
    bits = [F.when(v * 2 > F.col("_w"), F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for k, v in enumerate([F.col(f"_v{k}").bitwiseAND(LOW) for k in range(32)]
                                  + [F.shiftrightunsigned(f"_v{k}", 32) for k in range(32)])]
    return sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, fingerprint) for all pairs at most ``radius`` bits apart, equal ones included.

    Both inputs hold distinct fingerprints in a column ``fingerprint``.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    tables = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)))

    def entries(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col("fingerprint").alias(name), F.explode(tables).alias("t"))
        return rows.select(name, "t.i", F.col(name).bitwiseAND(F.col("t.mask")).alias("bits"))

    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    earlier = F.slice(F.array(*(F.lit(m).cast("long") for m in masks)), F.lit(1), F.col("i"))
    return (entries(queries, "query").join(entries(prints, "fingerprint"), ["i", "bits"])
            .where((F.bit_count(apart) <= radius) & F.forall(earlier, lambda m: apart.bitwiseAND(m) != 0))
            .select("query", "fingerprint"))


def with_next(rows: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``key``; the smallest key's next is the largest.

    ``key`` is an integer, unique and not NULL.  Rows are cut into key ranges of
    similar size, and the first row of each range is also sent to the end of the
    range before it, so no window spans more than one range.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0]
    if not cuts:
        return rows.select("*", *(F.col(c).alias(f"next_{c}") for c in carried))
    cuts = sorted(set(cuts))
    bounds = F.array(*(F.lit(c).cast("long") for c in cuts))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    # Binary search for the number of bounds below the key.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.try_element_at(bounds, at + step) < F.col(key), F.lit(False)), at + step).otherwise(at))
    ranged = rows.withColumn("_range", below)
    tops = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.max(key)).collect())  # a row per range
    sent = {top: after for (_, top), (after, _) in zip(tops, tops[1:] + tops[:1])}
    target = F.element_at(F.create_map(*(F.lit(x) for top, after in sent.items() for x in (top, after))), F.col(key))
    guests = rows.where(F.col(key).isin(list(sent))).withColumn("_range", target)
    all_rows = ranged.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc(key))
    return (all_rows.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in carried))
            .where(~F.col("_guest")).drop("_range", "_guest"))


@spark_job
def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from another document.

    The edit replaces the last third of a text by the start of the next document.
    For every fiftieth document id, ``n_close`` counts the other documents whose
    fingerprints lie within the search radius; it is NULL for the rest.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    both = (with_next(docs, "doc_id", ["doc_id", "text"])
            .select("doc_id", "next_doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
            .select("doc_id", "next_doc_id", "n_chars", F.unhex(F.sha2("edited", 256)).alias("sha"),
                    F.explode(F.array(F.struct(F.lit(False).alias("is_edit"), "text"),
                                      F.struct(F.lit(True).alias("is_edit"), F.col("edited").alias("text")))).alias("t"))
            .select("doc_id", "next_doc_id", "n_chars", "sha", "t.is_edit", "t.text"))
    prints = materialize(term_fingerprints(both), "prints")
    own = prints.where("NOT is_edit").drop("is_edit")
    edits = prints.where("is_edit").select("doc_id", F.col("fingerprint").alias("edited_fp"))
    following = own.select(F.col("doc_id").alias("next_doc_id"), F.col("fingerprint").alias("next_fp"))

    counted = materialize(own.groupBy("fingerprint").count(), "counted")
    asked = own.where(F.col("doc_id") % 50 == 0).select("fingerprint").distinct()
    close = (close_fingerprints(asked, counted).join(counted, "fingerprint")
             .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("count") - 1).alias("close")))
    n_close = (own.where(F.col("doc_id") % 50 == 0).select("doc_id", "fingerprint").join(close, "fingerprint")
               .select("doc_id", F.col("close").alias("n_close")))

    text_of = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (own.join(edits, "doc_id").join(following, "next_doc_id").join(n_close, "doc_id", "left")
            .select("doc_id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"),
                    text_of("fingerprint").alias("fingerprint"), text_of("edited_fp").alias("edited_fingerprint"),
                    likeness("fingerprint", "edited_fp").alias("near_edited"),
                    likeness("fingerprint", "next_fp").alias("near_next"), "n_close"))
