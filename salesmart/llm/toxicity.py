"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every document is the set of its stems, words, word pairs and pairs with one word
between them, each hashed to 32 bits.  FTRL-proximal keeps a learning rate per
feature and an L1 penalty that leaves most weights at exactly zero, so the model
is a short sorted list of (hash, weight) that every task can hold.

The model is fitted on a bounded sample of labelled rows (``train_rows``); scoring
reads every whole text where it lies, without a shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import mix, utf8
from salesmart.session import spark_job

TRAIN_ROWS = 24_000
STEM_BYTES = 5

# ASCII capitals to lower case, ASCII punctuation and controls to spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending feature hash, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(text: bytes | None) -> np.ndarray:
    """32-bit hashes of the stems, words, pairs and skip-pairs of a text, repeats included."""
    words = (text or b"").translate(_FOLD).split()
    if not words:
        return np.empty(0, dtype=np.uint32)
    h = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    stems = np.fromiter(map(crc32, [w[:STEM_BYTES] for w in words]), dtype=np.uint64, count=len(words))
    parts = (mix(stems, 1), mix(h, 2), mix(h[:-1] * np.uint64(3), h[1:]), mix(h[:-2] * np.uint64(5), h[2:]))
    return np.concatenate(parts).astype(np.uint32)


def frequent_features(found: np.ndarray, least: int) -> np.ndarray:
    """The distinct hashes that ``found`` holds ``least`` times or more, in order; sorted one range at a time to save memory."""
    frequent = []
    for part in range(16):
        h = np.sort(np.concatenate([x[x >> 28 == part] for x in np.array_split(found, len(found) // (1 << 20) + 1)]))
        last = max(0, len(h) - least + 1)
        frequent.append(np.unique(h[:last][h[:last] == h[least - 1:]]))
    return np.concatenate(frequent)


def fit_ftrl(texts: Iterable[bytes | None], labels: Sequence[float], alpha: float = 0.3, beta: float = 1.0,
             l1: float = 2.0, l2: float = 1.0, epochs: int = 3, min_rows: int = 3) -> ToxicityModel:
    """FTRL-proximal over the rows in the given order; features of fewer than ``min_rows`` rows are left out."""
    # The features of all rows lie end to end in one buffer, which takes a fraction of the memory of many small arrays.
    found, ends = array("I"), [0]
    for t in texts:
        found.frombytes(np.unique(text_features(t)).tobytes())
        ends.append(len(found))
    if len(ends) == 1:
        return ToxicityModel(np.empty(0, dtype=np.uint32), np.empty(0), 0.0)
    names = frequent_features(np.frombuffer(found, dtype=np.uint32), min_rows)
    # The places of a row's features take the room of the features: there are never more of them.
    rows, spans = np.frombuffer(found, dtype=np.int32), [0]
    for i, j in pairwise(ends):
        r = np.frombuffer(found[i:j], dtype=np.uint32)
        at = np.searchsorted(names, r)
        at[at == len(names)] = 0
        at = at[names[at] == r] if len(names) else at[:0]
        spans.append(spans[-1] + len(at))
        rows[spans[-2]:spans[-1]] = at
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)  # the last place is the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        za = z[at]
        penalty = np.where(at == len(names), 0.0, l1)
        w = (np.sign(za) * penalty - za) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(za) <= penalty, 0.0, w)

    for _ in range(epochs):
        for (i, j), y in zip(pairwise(spans), labels, strict=True):
            at = np.append(rows[i:j], len(names))
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
    w = weights(np.arange(len(names) + 1))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(names[kept], w[kept], float(w[-1]))


def text_scorer(model: ToxicityModel):
    """A function from a text to its probability of being toxic; an empty text gets the intercept's."""
    # Most features carry no weight: a bitmap of the weighted hashes' low bits rules them out cheaply.
    may = np.zeros(1 << 20, dtype=bool)
    may[model.hashes & 0xFFFFF] = True

    def score(text: bytes | None) -> float:
        f = text_features(text)
        f = np.unique(f[may[f & 0xFFFFF]])
        total = model.bias
        if len(f):
            at = np.minimum(np.searchsorted(model.hashes, f), len(model.hashes) - 1)
            total += model.weights[at[model.hashes[at] == f]].sum()
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most ``train_rows`` labelled documents, those with the smallest hash of their key.

    The bound keeps the fit the same size on any corpus.  The chosen keys are
    small enough to broadcast, so the documents are filtered where they lie, and
    one task learns from the sample in hash order.  Rows with a NULL key or label
    are not used.  Without labelled rows the model calls every text harmless.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("k"), "k", "y").limit(train_rows))
    sample = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
              .repartition(1).sortWithinPartitions(F.xxhash64("k"), "k", "y", "t").select("t", "y"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ys: list[float] = []

        def texts() -> Iterator[bytes | None]:
            for b in batches:
                ys.extend(b.column(1).to_pylist())
                yield from utf8(b.column(0))

        m = fit_ftrl(texts(), ys)
        if ys:
            yield pa.RecordBatch.from_pydict({"hash": np.append(m.hashes.astype(np.int64), -1),
                                              "weight": np.append(m.weights, m.bias)})

    found = sample.mapInArrow(fit, "hash long, weight double").toPandas()
    if found.empty:
        return ToxicityModel(np.empty(0, dtype=np.uint32), np.empty(0), -35.0)
    hashes, weights = found["hash"].to_numpy(), found["weight"].to_numpy()
    return ToxicityModel(hashes[:-1].astype(np.uint32), weights[:-1], float(weights[-1]))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Column with the probability, in [0, 1], that a text is toxic; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_scorer(model), utf8(texts)), pa.float64())

    return score(text)


@spark_job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (its label was never used), score and predicted (1 at
    a score of one half or more).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model, learned from all of ``labels``, does not call toxic."""
    return docs.where(toxicity_score("text", fit_toxicity(docs, labels)) < 0.5)
