"""URL filter: host and path rules, and gradient-boosted trees on lexical features where no rule fits.

The rules label a part of all URLs.  From a bounded sample of those the trees
learn what allowed and blocked addresses look like: lengths, depth, digit ratio,
character entropy, numbers of parameters and how often the host's suffix is
blocked.  They then judge the URLs that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.llm.arrow_text import utf8
from salesmart.session import materialize, spark_job

#: (rule, verdict): a host with all its subdomains, and the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
TRAIN_ROWS = 50_000
TREES, DEPTH = 20, 4
FEATURES = ("n_url", "n_host", "n_path", "depth", "labels", "digits", "entropy", "params", "dashes", "fragment", "suffix_rate")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both are empty if it is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the host and starts the path, or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@F.arrow_udf(DoubleType())
def entropy(texts: pa.Array) -> pa.Array:
    """Bits per byte of each text, from its own byte frequencies."""
    out = np.zeros(len(texts))
    for i, t in enumerate(utf8(texts)):
        if t:
            p = np.bincount(np.frombuffer(t, dtype=np.uint8)) / len(t)
            p = p[p > 0]
            out[i] = -(p * np.log2(p)).sum()
    return pa.array(out)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``, all but the suffix rate, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, chars: (F.length(text) - F.length(F.translate(text, chars, ""))).cast("double")
    return urls.withColumns({
        "n_url": F.length(url).cast("double"), "n_host": F.length("host").cast("double"), "n_path": F.length("path").cast("double"),
        "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), "."),
        "digits": count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)), "entropy": entropy(url),
        "params": count(url, "="), "dashes": count(url, "-_"), "fragment": F.contains(url, F.lit("#")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", key: str = "page_id",
               train_rows: int = TRAIN_ROWS) -> DataFrame:
    """(key, host, path, rule, verdict) of every row; verdict is ``allow`` or ``block``.

    The trees learn from at most ``train_rows`` URLs that a rule covers, those with
    the smallest hash.  If the rules block none or allow none of them, every other
    URL gets the one verdict there is, and ``allow`` if no URL is covered.
    """
    host, path = host_and_path(url)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    sample = (rows.where("ruled IS NOT NULL").select("url", "host", "path", (F.col("ruled.verdict") == "block").cast("double").alias("label"))
              .orderBy(F.xxhash64("url"), "url").limit(train_rows))
    sample = materialize(lexical_features(sample), "labelled")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        method = F.lit("block" if share else "allow")
        judged = rows
    else:
        # At most one row per sampled URL, so the table may be broadcast.
        rates = materialize(sample.groupBy("suffix").agg(((F.sum("label") + share) / (F.count("label") + 1)).alias("suffix_rate")), "rates")
        gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        ready = lambda df: gather.transform(df.join(F.broadcast(rates), "suffix", "left").fillna(share, ["suffix_rate"]))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=42, featuresCol="features", labelCol="label").fit(ready(sample))
        judged = trees.transform(ready(lexical_features(rows)))
        method = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", method).alias("verdict"))


@spark_job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if one does."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
