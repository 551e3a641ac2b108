"""Erasure of the personal data of customers who were deleted at the source.

Upserts keep deleted customers, since their sales still count.  What must go is who they were: names, addresses and
emails, in every stored layer.  Each stored table that still holds such values is written anew without them and takes
the place of the old one; a table without any is left alone, so erasing again changes nothing.

Files are never deleted here.  The folders that a new one replaced still hold the values and are listed in the log, for
the job that removes old folders from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.reports import publish_layer
from salesmart.plans.silver import SilverStore, default_store, load_silver
from salesmart.schemas import CUSTOMERS
from salesmart.session import catalog_db, folder_exists, lake_for, landed_job, materialize
from salesmart.sources.landed import latest_succeeded_run, read_landed, read_load_runs
from salesmart.sources.tables import new_version_path, stored_tables

PERSONAL = ("Name", "Address", "Email")
# Published tables with personal data beside the customer id: layer, table and columns.
PUBLISHED = (("gold", "customer_lifetime_value", ("Name",)), ("silver", "enriched_sales", ("CustomerName",)), ("history", "customers", PERSONAL))
ERASED, REPLACED = "CustomerId BIGINT", "folder STRING"


def deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that some succeeded run landed, but the last one did not."""
    runs = read_load_runs(spark, data_dir).where(F.col("status") == "succeeded").select("run_id")
    landed = read_landed(spark, data_dir, CUSTOMERS).where(F.col("CustomerId").isNotNull()).join(runs, "run_id")
    last = latest_succeeded_run(spark, data_dir)
    return landed.groupBy("CustomerId").agg(F.max("run_id").alias("seen")).where(F.col("seen") < last).select("CustomerId")


def without_personal_data(rows: DataFrame, ids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows, with ``columns`` NULL where CustomerId is among the unique ``ids``."""
    gone = ids.select("CustomerId", F.lit(True).alias("_gone"))
    keyed = rows.where(F.col("CustomerId").isNotNull()).join(gone, "CustomerId", "left")
    cleared = keyed.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in columns}).select(*rows.columns)
    return cleared.unionByName(rows.where(F.col("CustomerId").isNull()))


def holds_personal_data(rows: DataFrame, ids: DataFrame, columns: Sequence[str]) -> bool:
    """Whether some row of ``ids`` still has a value in ``columns``."""
    held = rows.where(F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull())
    return not held.join(ids, "CustomerId", "left_semi").isEmpty()


class Eraser:
    """Erases the same customers from one stored table after the other and remembers the folders it replaced."""

    def __init__(self, spark: SparkSession, data_dir: str, ids: DataFrame):
        self.spark, self.data_dir, self.ids = spark, data_dir, ids
        self.replaced: list[str] = []

    def folder(self, old: str, new: str, columns: Sequence[str] = PERSONAL) -> bool:
        """Write the table at ``old`` to ``new`` without the personal data; False if it holds none."""
        rows = self.spark.read.parquet(old)
        if not holds_personal_data(rows, self.ids, columns):
            return False
        without_personal_data(rows, self.ids, columns).write.parquet(new)
        self.replaced.append(old)
        return True

    def silver(self, store: SilverStore) -> None:
        """All versions of the silver customers and the rows that loads set aside."""
        for entry in store.applied(CUSTOMERS):
            new = {part: new_version_path(f"{store.root}/{CUSTOMERS.landed}/erased-{part}") for part in ("version", "quarantine")}
            moved = {part: path for part, path in new.items() if self.folder(entry[part], path)}
            if moved:
                store.record(CUSTOMERS, {**entry, **moved})

    def clean_copies(self) -> None:
        """The stored clean copies of landed runs."""
        for root, current in stored_tables(self.spark, f"{lake_for(self.spark, self.data_dir)}/clean/*/*/{CUSTOMERS.landed}"):
            self.folder(current, new_version_path(root))

    def published(self) -> None:
        """Reports and histories that carry personal data."""
        for layer, name, columns in PUBLISHED:
            table = f"{catalog_db(layer, self.data_dir)}.{name}"
            if self.spark.catalog.tableExists(table) and holds_personal_data(self.spark.table(table), self.ids, columns):
                rows = self.spark.table(table)
                self.replaced += sorted({f.rsplit("/", 1)[0] for f in rows.inputFiles()})
                publish_layer(self.spark, self.data_dir, layer, name, without_personal_data(rows, self.ids, columns))


@landed_job
def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from every stored layer; returns the whole silver customer table afterwards.

    Ids erased for the first time are appended to ``<lake>/erasures/customers``, replaced folders to
    ``<lake>/erasures/replaced``.
    """
    store = default_store(spark, data_dir)
    load_silver(store, data_dir, [CUSTOMERS])
    ids = materialize(deleted_customers(spark, data_dir), "deleted")
    eraser = Eraser(spark, data_dir, ids)
    eraser.silver(store)
    eraser.clean_copies()
    eraser.published()
    log = f"{lake_for(spark, data_dir)}/erasures"
    new = ids.join(spark.read.schema(ERASED).parquet(f"{log}/customers"), "CustomerId", "left_anti") if folder_exists(spark, f"{log}/customers") else ids
    new = materialize(new, "erased")
    if not new.isEmpty():
        new.write.mode("append").parquet(f"{log}/customers")
    if eraser.replaced:
        spark.createDataFrame([(f,) for f in eraser.replaced], REPLACED).write.mode("append").parquet(f"{log}/replaced")
    return store.table(CUSTOMERS)
