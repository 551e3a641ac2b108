"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's one- to three-character grams are hashed into a fixed number of bins.
Training counts the bins per language over a bounded sample of labelled rows;
scoring adds up rows of the log-probability matrix for the grams of each text,
in numpy batches, and turns the sums into the probability of the best language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import utf8
from salesmart.session import materialize, spark_job

BINS_LOG2 = 16
ORDERS = 3
ROWS_PER_LANGUAGE = 5_000
MOST_CELLS_LOG2 = 26  # of the table of likelihoods, which every task holds
SLICE_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log P(bin | language) by bin and language, and log P(language)."""

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def gram_bins(text: bytes | None, bins_log2: int = BINS_LOG2) -> np.ndarray:
    """Bins of all character n-grams of the lower-cased text."""
    chars = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le"), dtype=np.uint32) + np.uint32(1)
    parts, h = [], np.zeros(len(chars), dtype=np.uint32)
    for n in range(ORDERS):
        if len(chars) > n:
            h = (h[:len(chars) - n] ^ chars[n:]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            parts.append(h >> np.uint32(32 - bins_log2))
            h = h[:-1]
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  rows_per_language: int = ROWS_PER_LANGUAGE, most_cells_log2: int = MOST_CELLS_LOG2) -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each language, picked by a hash of their key and text.

    The bound keeps the fit the same size on any corpus; language frequencies are
    counted over all rows.  Rows without a text or language teach nothing.  Every
    language is learned: with over a thousand of them the n-grams share fewer bins,
    so that the model has at most about two to the ``most_cells_log2`` likelihoods.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = materialize(rows.groupBy("lang").count(), "languages")
    bins_log2 = max(1, min(BINS_LOG2, most_cells_log2 - max(0, counts.count() - 1).bit_length()))
    draw = F.xxhash64("key", "text").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    sample = rows.join(counts, "lang").where(draw * F.col("count") < rows_per_language)

    def count_bins(group: pa.Table) -> pa.Table:
        total = np.zeros(1 << bins_log2, dtype=np.int64)
        for chunk in group["text"].chunks:
            for t in utf8(chunk):
                total += np.bincount(gram_bins(t, bins_log2), minlength=len(total))
        return pa.table({"lang": [group["lang"][0].as_py()], "n": [group["count"][0].as_py()], "bins": [total.tobytes()]})

    found = (sample.select("lang", "text", "count").groupBy("lang")
             .applyInArrow(count_bins, "lang string, n long, bins binary").orderBy("lang").collect())
    if not found:
        return LanguageModel([], np.zeros((1 << bins_log2, 0), dtype=np.float32), np.zeros(0))
    bins = np.stack([np.frombuffer(r["bins"], dtype=np.int64) for r in found], axis=1) + 0.5
    n = np.array([r["n"] for r in found], dtype=float)
    return LanguageModel([r["lang"] for r in found], np.log(bins / bins.sum(axis=0)).astype(np.float32), np.log(n / n.sum()))


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct column (lang, score): the likeliest language and its probability.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text under a model that learned no language.
    """

    bins_log2 = len(model.log_likelihood).bit_length() - 1

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for t in utf8(texts):
            bins, total = gram_bins(t, bins_log2), model.log_prior.copy()
            for i in range(0, len(bins), SLICE_CHARS):
                total += np.take(model.log_likelihood, bins[i:i + SLICE_CHARS], axis=0).sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            langs.append(model.languages[best])
            scores.append(min(1.0, float(1.0 / np.exp(total - total[best]).sum())))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


@spark_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the documents that name theirs.

    Returns doc_id, held_out (never learned from), lang_pred and score.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language("text", model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
