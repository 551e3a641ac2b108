"""Bronze and silver tables under lasting catalog names, and their reconciliation with the source.

Every source folder has databases of its own (``bronze_...`` and ``silver_...``), so tables of different sources
never replace each other.  The names are views: publishing replaces a view in one step, a reader never finds
a name missing, and the files below stay untouched.  In a catalog kept by a metastore they outlive the application.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.concurrent import run_concurrently
from salesmart.plans.inputs import latest_copy
from salesmart.plans.silver import SilverStore, default_store, load_silver
from salesmart.schemas import ALL_TABLES, TableSpec, silver_schema
from salesmart.session import catalog_db, landed_job
from salesmart.sources.landed import LANDING_LINES, table_path
from salesmart.sources.landing_csv import bronze_view_sql


def publish_bronze(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Name the typed records of every landing folder; returns table name -> catalog name."""
    database = catalog_db("bronze", data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    landing = f"parquet.`{table_path(data_dir, LANDING_LINES)}`"
    for spec in ALL_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{spec.name} AS {bronze_view_sql(landing, spec)}")
    return {spec.name: f"{database}.{spec.name}" for spec in ALL_TABLES}


def publish_silver(store: SilverStore, data_dir: str) -> dict[str, str]:
    """Name the current version of every silver table; returns table name -> catalog name."""
    database = catalog_db("silver", data_dir)
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for spec in ALL_TABLES:
        columns = ", ".join(silver_schema(spec).fieldNames())
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{spec.name} AS "
                        f"SELECT {columns} FROM parquet.`{store.version_entry(spec)['version']}`")
    return {spec.name: f"{database}.{spec.name}" for spec in ALL_TABLES}


def describe_table(spark: SparkSession, layer: str, name: str, catalog_name: str) -> DataFrame:
    """One row about a published table, as read by its catalog name: its columns, rows, distinct keys and NULL keys."""
    table = spark.table(catalog_name)
    key = F.col(table.columns[0])
    columns = F.array(*(F.lit(f"{f.name} {f.dataType.simpleString()}") for f in table.schema.fields))
    # Copies of a key are combined before the shuffle; what is left is one row per key.
    per_key = table.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counted = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return per_key.agg(counted(F.sum("n")).alias("rows"), F.count("key").alias("distinct_keys"),
                       counted(F.sum(F.when(F.col("key").isNull(), F.col("n")))).alias("null_keys")
                       ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), columns.alias("column_list"),
                                "rows", "distinct_keys", "null_keys")


@landed_job
def published_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze and silver tables of a source, silver brought up to date first, and describe all eight."""
    store = default_store(spark, data_dir)
    load_silver(store, data_dir)
    layers = {"bronze": publish_bronze(spark, data_dir), "silver": publish_silver(store, data_dir)}
    return reduce(DataFrame.unionByName, [describe_table(spark, layer, name, catalog)
                                          for layer, tables in layers.items() for name, catalog in tables.items()])


def differences(silver: DataFrame, source: DataFrame, clashes: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys on which a silver table and a clean source copy disagree, with a state and the columns that differ.

    ``clashes`` are keys for which the source has several rows; they are not in ``source``.
    """
    key, others = spec.key, [c for c in spec.columns if c != spec.key]
    right = (source.where(F.col(key).isNotNull()).select(key, F.struct(*others).alias("now"))
             .unionByName(clashes.select(key, F.lit(True).alias("clash")), allowMissingColumns=True).withColumn("in_source", F.lit(True)))
    left = silver.where(F.col(key).isNotNull()).select(key, F.struct(*others).alias("held"), F.lit(True).alias("in_silver"))
    stale = F.array_compact(F.array(*(F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in others)))
    state = (F.when(F.col("clash"), "conflict").when(F.col("in_source").isNull(), "only_silver")
             .when(F.col("in_silver").isNull(), "only_source").when(F.size(stale) > 0, "stale"))
    return (left.join(right, key, "full_outer").withColumn("state", state).where(F.col("state").isNotNull())
            .select(F.lit(spec.landed).alias("table_name"), F.col(key).alias("key_value"), "state",
                    F.when(F.col("state") == "stale", stale).alias("stale_columns")))


@landed_job
def silver_source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key whose silver row does not match the latest source copy, and why.

    ``conflict``: the source has several rows for it; ``only_silver``: deleted at the source; ``only_source``: never loaded;
    ``stale``: columns differ, mostly changes to or from NULL, which the upserts do not see.
    """
    store, copy = default_store(spark, data_dir), latest_copy(spark, data_dir)
    load_silver(store, data_dir)
    sides = dict(zip(("customers", "products", "orders", "lines"), ALL_TABLES))
    return reduce(DataFrame.unionByName, [differences(store.table(spec), getattr(copy, name), copy.clashing_keys(name), spec)
                                          for name, spec in sides.items()])
