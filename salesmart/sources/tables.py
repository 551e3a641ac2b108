"""Stored tables: versioned Parquet folders published under catalog names.

Parquet has no atomic in-place rewrite, so a job never overwrites or deletes a
folder.  Each write of a table goes to a fresh folder under the table's root,
and the table's catalog name is then re-declared (as an external table) over
that folder.  Readers of the name see the new rows; the previous folders stay
as they were, for audits and for readers that were already running.  A job
can therefore read a table and replace it in the same run.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import folder_exists


def new_version_path(root: str) -> str:
    """A fresh folder name under ``root`` (time-ordered, unique)."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def catalog_name(name: str) -> str:
    """Turn a table name into a safe ``database.table`` identifier."""
    db, _, table = name.rpartition(".")
    clean = [re.sub(r"[^A-Za-z0-9_]", "_", p) for p in ((db or "default"), table)]
    return ".".join(clean)


def declare_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                     schema: T.StructType | None = None) -> str:
    """(Re)declare ``name`` over the files at ``path``; dropping an external table keeps its files."""
    ident = catalog_name(name)
    db = ident.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.catalog.createTable(ident, path=path, source=fmt, schema=schema)
    return ident


VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.StringType()),
                                 T.StructField("written_ms", T.LongType())])


def record_version(spark: SparkSession, root: str, path: str) -> None:
    """Append ``path`` to the table's version list (one small row per write)."""
    row = (path, int(time.time() * 1000))
    spark.createDataFrame([row], VERSIONS_SCHEMA).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest version folder of the table at ``root``, or None if it was never written."""
    path = f"{root.rstrip('/')}/_versions"
    if not folder_exists(spark, path):
        return None
    row = (spark.read.schema(VERSIONS_SCHEMA).parquet(path)
           .orderBy(F.col("written_ms").desc(), F.col("version").desc()).first())
    return None if row is None else row["version"]


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version(spark, root)
    return None if path is None else spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, root: str, keep_list: bool = False) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and point catalog table ``name`` at it.

    With ``keep_list`` the version is also appended to the table's version list,
    so a later session finds it with :func:`current_version`.
    """
    path = new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    if keep_list:
        record_version(spark, root, path)
    ident = declare_external(spark, name, path, schema=df.schema)
    return spark.table(ident)


def files_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes whenever a file under ``paths`` is added, removed or replaced.

    Spark lists the files (with tasks, where there are many) and reads none of them.
    """
    files = spark.read.format("binaryFile").load(list(paths))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{row[0]}-{(row[1] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def stored_tables(spark: SparkSession, roots: str) -> list[tuple[str, str]]:
    """The tables whose root folder matches the pattern ``roots``, each with its newest completely written folder.

    What a stopped job left behind does not count.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{roots}/*/_SUCCESS")
    newest: dict[str, str] = {}
    for found in where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where) or []:
        folder = found.getPath().getParent()
        root = folder.getParent().toString()
        newest[root] = max(newest.get(root, ""), folder.toString())
    return sorted(newest.items())


def written_once(spark: SparkSession, root: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``root``, computed and written only if no earlier job has done so."""
    if not stored_tables(spark, root):
        rows().write.parquet(new_version_path(root))
    return spark.read.parquet(stored_tables(spark, root)[0][1])


def widened_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """Old columns in their order, then columns only the new frame has."""
    names = {f.name for f in old.fields}
    return T.StructType(list(old.fields) + [f for f in new.fields if f.name not in names])


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed NULLs."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in have
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def overwrite_widening(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the rows of table ``name`` with ``df``, widening the table's schema.

    The stored schema (catalog metadata, not rows) keeps its columns in order;
    columns ``df`` lacks become NULL and columns only ``df`` has are appended.
    """
    old = spark.table(catalog_name(name)).schema
    return publish(spark, align_to(df, widened_schema(old, df.schema)), name, root)
