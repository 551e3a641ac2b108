"""Bronze jobs: typed tables over the landed CSV text, and the records that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import ALL_TABLES, CUSTOMERS, ORDERS, PRODUCTS, SALES, TableSpec
from salesmart.operators.concurrent import run_concurrently
from salesmart.plans.reports import publish_layer
from salesmart.session import landed_job
from salesmart.sources.landed import LANDING_LINES, table_path
from salesmart.sources.landing_csv import bronze_scan, declare_bronze, declare_landing, malformed_records


def _bronze(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    landing = declare_landing(spark, table_path(data_dir, LANDING_LINES))
    return spark.table(declare_bronze(spark, landing, spec))


@landed_job
def bronze_customers_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer records typed under the declared customer schema."""
    return _bronze(spark, data_dir, CUSTOMERS)


@landed_job
def bronze_products_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed product records typed under the declared product schema."""
    return _bronze(spark, data_dir, PRODUCTS)


@landed_job
def bronze_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order records typed under the declared order schema; the date stays text."""
    return _bronze(spark, data_dir, ORDERS)


@landed_job
def bronze_sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sale-line records typed by position under the declared sale schema."""
    return _bronze(spark, data_dir, SALES)


@landed_job
def landing_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records that break their folder's schema, one reason each.

    Faulty records go to a quarantine folder with their reason; the valid
    records of each folder go to a bronze folder of their own.
    """
    landing = spark.table(declare_landing(spark, table_path(data_dir, LANDING_LINES)))
    stored = publish_layer(spark, data_dir, "quarantine", "landing_records", malformed_records(landing))
    run_concurrently([lambda spec=spec: publish_layer(
        spark, data_dir, "bronze", f"{spec.name}_valid",
        bronze_scan(landing, spec).join(stored, ["file", "line_no"], "left_anti")) for spec in ALL_TABLES])
    return stored
