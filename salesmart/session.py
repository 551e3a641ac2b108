"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import ALL_TABLES

LAKE_CONF = "salesmart.lake.dir"

# Settings every job relies on: UTC session clock (audit stamps are UTC instants
# shifted by a fixed offset), adaptive execution for runtime join choice and skew
# splitting, Arrow for the few Python steps, in batches small enough that rows with
# long texts do not fill the memory of a worker, and no shuffle files kept after the
# action that wrote them, so that jobs of many steps need the disk of one.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# What a task reads in jobs over landed tables, whose short rows take some twenty times their compressed size in an
# aggregation.
LANDED_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    "spark.sql.files.maxPartitionBytes": str(32 << 20),
}
# Landed bytes for which a shuffle gets one partition, where the session asks for fewer partitions.
LANDED_PER_PARTITION = 8 << 20

# Row groups of stored steps: a task that writes long texts holds one of them in memory.
STAGE_ROW_GROUP = 16 << 20
# Folders of the steps that this process has stored.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for k, v in DEFAULT_CONF.items():
        spark.conf.set(k, v)


def size_tasks(spark: SparkSession, data_dir: str) -> None:
    """Let the number of tasks grow with the landed tables, so that the share of one task does not.

    Adaptive execution joins partitions that turn out small; it does not split large ones.
    """
    for k, v in LANDED_CONF.items():
        spark.conf.set(k, v)
    landed = spark._jvm.org.apache.hadoop.fs.Path(data_dir.rstrip("/"))
    files = landed.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = [spark._jvm.org.apache.hadoop.fs.Path(landed, f"{spec.landed}.parquet") for spec in ALL_TABLES]
    size = sum(files.getContentSummary(t).getLength() for t in tables if files.exists(t))
    asked = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(asked, size // LANDED_PER_PARTITION)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` as the cluster names it.

    Only when the session names none do jobs fall back to a folder inside the
    lake, which lives on the same shared storage as the tables.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{lake_root(spark)}/_checkpoints"
    return d.rstrip("/")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system its scheme names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing ``path`` is a folder rather than a file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def lake_root(spark: SparkSession) -> str:
    """Root of the stored bronze/silver/gold tables.

    ``salesmart.lake.dir`` wins; otherwise the tables live under the session's
    warehouse folder, which a cluster keeps on shared storage.
    """
    d = spark.conf.get(LAKE_CONF, None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"
    return d.rstrip("/")


def source_tag(data_dir: str) -> str:
    """Stable short name for a source folder, so two sources never share state."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def lake_for(spark: SparkSession, data_dir: str) -> str:
    """The lake folder that holds the tables derived from one source folder."""
    return f"{lake_root(spark)}/{source_tag(data_dir)}"


def spark_job(fn):
    """Mark a function of (spark, data_dir, ...) as a job: apply the job settings first."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_job_conf(spark)
        return fn(spark, *args, **kwargs)

    return run


def landed_job(fn):
    """Mark a function of (spark, data_dir, ...) as a job over landed tables: apply the job settings and size its tasks first."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        apply_job_conf(spark)
        size_tasks(spark, data_dir)
        return fn(spark, data_dir, *args, **kwargs)

    return run


def catalog_db(layer: str, data_dir: str) -> str:
    """Catalog database holding one layer's tables derived from one source folder."""
    return f"{layer}_{source_tag(data_dir)}"


def materialize(df, label: str = "stage"):
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    For a frame that several later steps read: the written table is computed
    once, cuts the lineage, and survives a lost executor.  Each call writes a
    fresh folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.option("parquet.block.size", str(STAGE_ROW_GROUP)).parquet(path)
    stored = spark.read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(*stored) -> None:
    """Remove the folders that ``materialize`` wrote for these frames, which nothing may read any more."""
    for df in stored:
        where = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(df))
        where.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(where, True)
