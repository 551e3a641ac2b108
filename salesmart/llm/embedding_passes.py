"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to the signs of its projections on a fresh set of
random directions, orders the vectors of a label by the concatenated bits, and
compares every vector with those that follow within a window.  Close vectors agree
on a long run of leading bits in some pass.  Pairs are verified by their exact
cosine, and verified pairs are united across passes.  The mean of a label is taken
away before hashing, though not for the cosine: vectors that all point the same way
would otherwise share most bits.

How many passes are needed depends on how many vectors a label has and how densely
they lie, so it is measured.  A probe is a made copy of a stored vector, turned just
as far as a link allows.  Probes run along in every pass but link nothing.  Passes go
on, with ever wider windows, until nearly all probes meet the group of their origin.

Equal vectors are folded into one row first.  A window sees only a few
neighbours, so links are counted afterwards: within each united group, all
members are compared in blocks of bounded size, one pair of blocks per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from salesmart.llm.forest import join_roots
from salesmart.operators.components import linked_components
from salesmart.session import materialize, spark_job

PASSES = 4  # between two measurements
WINDOW = 256
WIDEST_WINDOW = 8_192  # what a task holds in memory; beyond it only passes are added
PROBES = 2_000
LEAST_RECALL = 0.99
BITS = 62
BLOCK_ROWS = 2_000
STEP_ROWS = 256


def _unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge or tiny components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _even_runs(vectors: pa.Array) -> Iterator[tuple[slice, int]]:
    """Consecutive rows of one vector length, with that length."""
    sizes = np.diff(vectors.offsets.to_numpy())
    ends = [*(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    yield from ((slice(a, b), int(sizes[a])) for a, b in zip([0, *ends], ends) if b > a)


def label_means(distinct: DataFrame) -> DataFrame:
    """(label, dims, mean): the mean direction of the vectors of one label and length."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, vectors = batch.column(0).to_numpy(), batch.column(1)
            for run, dims in _even_runs(vectors):
                names, at = np.unique(label[run], return_inverse=True)
                total = np.zeros((len(names), dims))
                np.add.at(total, at, _unit_rows(vectors[run], dims))
                yield pa.RecordBatch.from_pydict({"label": names, "dims": np.full(len(names), dims, np.int32),
                                                  "n": np.bincount(at), "total": pa.array(list(total), pa.list_(pa.float64()))})

    parts = distinct.select("label", "vector").mapInArrow(sums, "label long, dims int, n long, total array<double>")
    means = (parts.select("label", "dims", "n", F.posexplode("total").alias("at", "part"))
             .groupBy("label", "dims", "at").agg((F.sum("part") / F.sum("n")).alias("part")))
    return means.groupBy("label", "dims").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda s: s["part"]).alias("mean"))


def probes_of(distinct: DataFrame, least_cosine: float, n: int, seed: int) -> DataFrame:
    """``n`` rows of ``distinct``, those with the least hash, turned in a random direction as far as a link allows."""
    cosine = min(1.0, least_cosine + 1e-6)  # stays a link when stored in single precision

    @F.arrow_udf(distinct.schema["vector"].dataType)
    def turned(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        out = []
        for run, dims in _even_runs(vectors):
            for x, i in zip(_unit_rows(vectors[run], dims), ids[run].to_pylist(), strict=True):
                away = np.random.default_rng((seed, i % 2**63)).standard_normal(dims)
                away -= (away @ x) * x
                size = np.linalg.norm(away)
                # A vector of one component has nowhere to turn.
                out.append(cosine * x + np.sqrt(1 - cosine**2) / size * away if dims > 1 else x)
        return pa.array(out, vectors.type)

    some = distinct.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n)
    return some.select("id", "label", turned("vector", "id").alias("vector"))


def pass_links(rows: DataFrame, least_cosine: float, window: int, seed: int, partitions: int) -> DataFrame:
    """Links (a, b, probe) that one pass over ``rows`` (id, label, dims, mean, vector, probe) finds.

    Links between stored vectors are given as a forest.  For a probe, ``a`` is its
    origin and ``b`` a vector of each tree that it would link to.
    """

    @F.arrow_udf("long")
    def order_key(vectors: pa.Array, means: pa.Array) -> pa.Array:
        out = np.empty(len(vectors), dtype=np.int64)
        for rows, dims in _even_runs(vectors):
            axes = np.random.default_rng(seed).standard_normal((dims, BITS))
            for i in range(rows.start, rows.stop, 1_000):
                part = slice(i, min(i + 1_000, rows.stop))
                mean = means[part].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                out[part] = ((_unit_rows(vectors[part], dims) - mean) @ axes > 0) @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))
        return pa.array(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [*before.to_batches(), batch]).combine_chunks()
            before = rows.slice(max(0, len(rows) - window))  # meets the start of the next batch
            vectors = rows["vector"].combine_chunks()
            vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
            ids, label, probe = (rows[c].to_numpy() for c in ("id", "label", "probe"))
            root, met = np.arange(len(rows)), []
            for run, dims in _even_runs(vectors):
                x = _unit_rows(vectors[run], dims)
                for i in range(0, len(x), STEP_ROWS):
                    a, b = np.nonzero(x[i:i + STEP_ROWS] @ x[i:i + STEP_ROWS + window].T >= least_cosine)
                    a, b = a[a < b] + i + run.start, b[a < b] + i + run.start
                    same = label[a] == label[b]
                    a, b = a[same], b[same]
                    real = ~probe[a] & ~probe[b]
                    root = join_roots(root, a[real], b[real])
                    one = probe[a] != probe[b]
                    a, b = a[one], b[one]
                    met.append(np.stack((np.where(probe[a], a, b), np.where(probe[a], b, a))))
            linked = np.flatnonzero(root != np.arange(len(root)))
            made, stored = np.concatenate(met, axis=1) if met else np.empty((2, 0), np.int64)
            made, stored = np.unique(np.stack((made, root[stored])), axis=1)
            yield pa.RecordBatch.from_pydict({"a": ids[np.concatenate((root[linked], made))], "b": ids[np.concatenate((linked, stored))],
                                              "probe": np.repeat([False, True], [len(linked), len(made)])})

    # Equal codes lie in another order in every pass, so that no pair is always parted by the edge of a range.
    order = ["label", "dims", "code", "tie", "id"]
    return (rows.select("label", "dims", order_key("vector", "mean").alias("code"), F.xxhash64("id", F.lit(seed)).alias("tie"), "id", "vector", "probe")
            .repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long, probe boolean"))


def united_groups(distinct: DataFrame, least_cosine: float, least_recall: float = LEAST_RECALL, seed: int = 42) -> DataFrame:
    """(id, component) of the linked rows of ``distinct`` (id, label, vector).

    Passes are added until at least ``least_recall`` of the probes meet the group of their origin.
    """
    stored = distinct.select("id", "label", "vector")
    probes = materialize(probes_of(stored, least_cosine, PROBES, seed), "probes")
    n_probes, n_rows = probes.count(), distinct.count()
    dims = F.size("vector").alias("dims")
    rows = stored.select("*", dims, F.lit(False).alias("probe")).unionByName(probes.select("*", dims, F.lit(True).alias("probe")))
    rows = rows.join(materialize(label_means(stored), "means"), ["label", "dims"])
    most = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, met, window, turn = None, None, WINDOW, 0
    while True:
        partitions = max(1, min(most, n_rows // (8 * window)))  # rows at the edges of small ranges would meet few others
        found = []
        for turn in range(turn + 1, turn + 1 + PASSES):  # one by one, so that the vectors of one pass at a time are on disk
            found.append(materialize(pass_links(rows, least_cosine, window, seed + turn, partitions), "pass"))
        found = reduce(DataFrame.unionByName, found)
        links = found.where("NOT probe").select("a", "b")
        if groups is not None:
            links = links.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
        groups = materialize(linked_components(links).withColumnRenamed("node", "id"), "groups")
        new = found.where("probe").select("a", "b")
        met = materialize((new if met is None else met.unionByName(new)).distinct(), "met")
        side = lambda c: groups.select(F.col("id").alias(c), F.col("component").alias(f"group_{c}"))
        home = (met.join(side("a"), "a", "left").join(side("b"), "b", "left")
                .where(F.coalesce("group_a", "a") == F.coalesce("group_b", "b")).select("a").distinct().count())
        if home >= least_recall * n_probes:
            return groups
        window = min(2 * window, WIDEST_WINDOW)


def count_links(distinct: DataFrame, groups: DataFrame, least_cosine: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, links): for each grouped vector, how many vectors of its group are close, copies and itself included.

    ``distinct`` has (id, vector, copies) and ``groups`` (id, component).
    """
    sizes = materialize(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")), "sizes")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = (distinct.join(groups, "id").join(sizes, "component").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                       "block", "id", "copies", "vector"))

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        vectors = group["vector"].combine_chunks()
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        x = _unit_rows(vectors, len(vectors[0]))
        near = (x @ x.T) >= least_cosine
        np.fill_diagonal(near, True)
        if group["first"][0] != group["second"][0]:
            near &= block[:, None] != block[None, :]
        return pa.table({"id": ids, "links": (near @ copies).astype(np.int64)})

    return (members.groupBy("component", "first", "second").applyInArrow(compare, "id long, links long")
            .groupBy("id").agg(F.sum("links").alias("links")))


def embedding_groups(vectors: DataFrame, least_cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                     label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every vector.

    Only vectors of one label and length are compared.  Vectors that are NULL or
    all zero, hold a NULL or non-finite component, or have no label link with
    nothing and stand alone.  ``key`` is a unique long.
    """
    single = vectors.schema[vector].dataType == ArrayType(FloatType(), vectors.schema[vector].dataType.containsNull)
    given = F.col(vector) if single else F.col(vector).cast("array<double>")  # cosines are taken in double precision either way
    rows = vectors.select(F.col(key).alias("id"), given.alias("vector"), F.col(label).cast("string").alias("name"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("name").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = materialize(rows.withColumn("label", F.when(usable, F.xxhash64("name"))), "vectors")
    good = rows.where("label IS NOT NULL")
    distinct = materialize(good.groupBy("name", "label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct")
    groups = united_groups(distinct, least_cosine)
    links = count_links(distinct, groups, least_cosine)
    found = materialize(distinct.join(groups, "id", "left").join(links, "id", "left").select(
        "name", "vector", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "found")
    linked = good.join(found, ["name", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("label IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


@spark_job
def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of close vectors of the same label and its group of near duplicates."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
