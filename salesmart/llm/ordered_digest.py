"""SHA-256 of the rows of a group joined in order, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import utf8


def ordered_digests(rows: DataFrame, key: str, order: str, piece: str, separator: str, out: str) -> DataFrame:
    """One row per ``key`` with ``out``: the digest of its ``piece`` texts, by ascending ``order``, joined by ``separator``.

    Spark sorts the rows on disk where needed and a task reads them as a stream, so
    a group of any size takes the memory of one batch.  One group is digested by one
    task, as SHA-256 has no parallel form.  A NULL piece counts as empty; rows with a
    NULL key form one group.
    """
    kind = rows.schema[key].dataType
    joint = separator.encode()
    rows = rows.select(key, order, F.coalesce(F.col(piece).cast("string"), F.lit("")).alias("_piece"))
    ordered = rows.repartition(key).sortWithinPartitions(key, order, "_piece").select(key, "_piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done: list[tuple] = []
            for k, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                if sha is None or k != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = k, hashlib.sha256(text)
                else:
                    sha.update(joint)
                    sha.update(text)
            yield _batch(done, batch.schema.field(0).type)
        if sha is not None:
            yield _batch([(current, sha.hexdigest())], batch.schema.field(0).type)

    def _batch(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())],
                                          [key, out])

    return ordered.mapInArrow(digest, f"`{key}` {kind.simpleString()}, `{out}` string")
