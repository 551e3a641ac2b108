"""Document quality by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it spoils it.  So a document is a
bag of passages: each passage is encoded, a gated attention weighs the passages, and the
weighted mean of their encodings gives the score.  Encoder, attention and classifier are
learned together from the labels of whole documents.

A passage is 256 bytes of text.  It is described by how often each pair of neighbouring
characters occurs, with letters and digits reduced to their kind, which shows tables, shouting,
markup and other debris in any language.  The model takes some 40 KB and travels with the
tasks; every text is scored whole where it lies, a block of passages at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import utf8
from salesmart.session import spark_job

TRAIN_ROWS = 12_000
TRAIN_BYTES = 64 << 20
PASSAGE = 256
FEATURES = 256
_BLOCK = 2_048  # passages encoded at a time

# Every byte's kind: small and capital letters, digits, bytes of other letters; the rest stands for itself.
_KIND = np.array([ord("a") if chr(c).islower() and c < 128 else ord("A") if chr(c).isupper() and c < 128
                  else ord("0") if 48 <= c <= 57 else 128 if c >= 128 else c for c in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the encoder, of the two sides of the gated attention, and of the classifier."""

    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray
    bias: np.ndarray


def passage_counts(text: bytes) -> np.ndarray:
    """A row per passage with its hashed pairs of character kinds; one empty passage for an empty text."""
    rows = max(1, -(-len(text) // PASSAGE))
    kinds = _KIND[np.frombuffer(text, dtype=np.uint8)]
    pairs = ((kinds[:-1] * np.uint32(0x9E3779B1) + kinds[1:] * np.uint32(0x85EBCA77)) >> np.uint32(13)) % np.uint32(FEATURES)
    cells = (np.arange(len(pairs)) // PASSAGE) * FEATURES + pairs
    return np.bincount(cells, minlength=rows * FEATURES).reshape(-1, FEATURES)


def _inputs(counts: np.ndarray) -> np.ndarray:
    """Square roots of shares, which keep rare pairs visible."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _attention(m: QualityModel, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unnormalised attention of each passage, and the two sides of its gate."""
    side, gate = np.tanh(encoded @ m.attend), _sigmoid(encoded @ m.gate)
    return (side * gate) @ m.weigh, side, gate


def _shares(attention: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> np.ndarray:
    """Softmax of the attention within each bag."""
    raised = np.exp(attention - np.maximum.reduceat(attention, starts)[bag])
    return raised / np.add.reduceat(raised, starts)[bag]


def fit_bags(bags: Sequence[np.ndarray], labels: Sequence[float], width: int = 24, epochs: int = 12, batch: int = 32,
             rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Learn the model from bags of passage counts and their labels, by Adam on the logistic loss."""
    rnd = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "attend": (width, width), "gate": (width, width),
              "weigh": (width,), "judge": (width,), "bias": (1,)}
    p = {k: (rnd.standard_normal(s) / np.sqrt(s[0]) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    p["encode"] *= 4  # inputs are short vectors
    speed, scale = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    y_all, step = np.asarray(labels, dtype=np.float32), 0
    for epoch in range(epochs):
        order = rnd.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x, y, m = _inputs(np.concatenate([bags[i] for i in chosen])), y_all[chosen], QualityModel(**p)
            sizes = np.array([len(bags[i]) for i in chosen])
            starts, bag = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(len(chosen)), sizes)
            encoded = np.tanh(x @ m.encode + m.encode_bias)
            attention, side, gate = _attention(m, encoded)
            share = _shares(attention, starts, bag)
            pooled = np.add.reduceat(share[:, None] * encoded, starts)
            error = (_sigmoid(pooled @ m.judge + m.bias) - y) / len(chosen)
            # Gradients, from the score back to the passages.
            back = (error[:, None] * m.judge)[bag]
            pull = (encoded * back).sum(axis=1)
            d_attention = share * (pull - np.add.reduceat(share * pull, starts)[bag])
            d_gated = d_attention[:, None] * m.weigh
            d_side, d_gate = d_gated * gate * (1 - side ** 2), d_gated * side * gate * (1 - gate)
            d_encoded = (share[:, None] * back + d_side @ m.attend.T + d_gate @ m.gate.T) * (1 - encoded ** 2)
            grads = {"encode": x.T @ d_encoded, "encode_bias": d_encoded.sum(axis=0), "attend": encoded.T @ d_side,
                     "gate": encoded.T @ d_gate, "weigh": (side * gate).T @ d_attention, "judge": pooled.T @ error,
                     "bias": error.sum(keepdims=True)}
            step += 1
            now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in grads.items():
                speed[k] += 0.1 * (g - speed[k])
                scale[k] += 0.001 * (g * g - scale[k])
                p[k] = (p[k] * (1 - rate * decay) - now * speed[k] / (np.sqrt(scale[k]) + 1e-8)).astype(np.float32)
    return QualityModel(**p)


def score_text(m: QualityModel, text: bytes | None) -> float:
    """Probability that a text is good.  The passages of a long text are read block by block."""
    text, size = text or b"", PASSAGE * _BLOCK
    encoded = np.concatenate([np.tanh(_inputs(passage_counts(text[i:i + size])) @ m.encode + m.encode_bias)
                              for i in range(0, max(len(text), 1), size)])
    attention = _attention(m, encoded)[0]
    share = np.exp(attention - attention.max())
    return float(_sigmoid((share @ encoded / share.sum()) @ m.judge + m.bias[0]))


def _learn(rows: Iterable[tuple[bytes | None, float]], most_bytes: int) -> QualityModel | None:
    """The model from (text, label) rows; texts that no longer fit into ``most_bytes`` are passed over."""
    bags, labels, held = [], [], 0
    for text, label in rows:
        if held + len(text or b"") <= most_bytes:
            held += len(text or b"")
            bags.append(passage_counts(text or b"").astype(np.uint8 if PASSAGE < 256 else np.uint16))
            labels.append(label)
    return fit_bags(bags, labels) if bags else None


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                train_rows: int = TRAIN_ROWS, train_bytes: int = TRAIN_BYTES) -> QualityModel | None:
    """Learn from at most ``train_rows`` labelled documents, those with the smallest hash of their key.

    One task learns; it holds at most ``train_bytes`` of text.  The bounds keep the fit the same size on
    any corpus.  Rows with a NULL key or label are not used.  Returns None without labelled documents.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("k"), "k", "y").limit(train_rows))
    sample = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
              .repartition(1).sortWithinPartitions(F.xxhash64("k"), "k", "y", "t").select("t", "y"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _learn(((t, y) for b in batches for t, y in zip(utf8(b.column(0)), b.column(1).to_pylist())), train_bytes)
        if model is not None:
            weights = [getattr(model, f.name) for f in fields(model)]
            yield pa.RecordBatch.from_pydict({"name": [f.name for f in fields(model)], "shape": [list(w.shape) for w in weights],
                                              "weights": [w.ravel().astype(np.float64) for w in weights]})

    learned = sample.mapInArrow(fit, "name string, shape array<long>, weights array<double>").collect()
    if not learned:
        return None
    return QualityModel(**{r["name"]: np.array(r["weights"], dtype=np.float32).reshape(r["shape"]) for r in learned})


def quality_score(text: Column | str, model: QualityModel | None) -> Column:
    """Column with the probability, in [0, 1], that a text is good; NULL counts as an empty text, and without a model all are 1."""
    if model is None:
        return F.lit(1.0)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(model, t) for t in utf8(texts)], pa.float64())

    return F.arrow_udf(score, "double")(text)


@spark_job
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (its label was never used), score and predicted (1, good, at a score of 0.3 or
    more: a document is dropped only when it is clearly bad).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
