"""Clean inputs for the reports: one landed run of each table, made usable.

Reports read one landed run (the latest succeeded one unless told otherwise),
keep identical rows once and drop every key that the run carries with several
different rows.  A run is cleaned once: the first report that needs it stores the
clean tables in the lake, and every later job reads those, with only the columns it
needs.  The stored tables belong to the state of the landed files, so a replaced file
leads to new ones.  Order dates are parsed once, too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.operators.concurrent import run_concurrently
from salesmart.operators.snapshot import clean_copy, keyed_snapshot
from salesmart.schemas import ALL_TABLES, CUSTOMERS, ORDERS, PRODUCTS, SALES, TableSpec
from salesmart.session import lake_for
from salesmart.sources.landed import landed_run, latest_succeeded_run, table_path
from salesmart.sources.tables import files_state, written_once

PARSED_DATE = "_order_day"


def clean_run(spark: SparkSession, data_dir: str, run_id: int, tables: Sequence[TableSpec] = ALL_TABLES) -> dict[str, DataFrame]:
    """The stored clean copies of the tables of one landed run, by landed name; written if they do not exist yet."""
    state = files_state(spark, [table_path(data_dir, spec.landed) for spec in ALL_TABLES])
    root = f"{lake_for(spark, data_dir)}/clean/run={run_id}/{state}"

    def clean(spec: TableSpec) -> DataFrame:
        rows = clean_copy(landed_run(spark, data_dir, spec, run_id), spec.key)
        return rows.withColumn(PARSED_DATE, parse_order_date("OrderDate")) if spec is ORDERS else rows

    def stored(spec: TableSpec) -> DataFrame:
        return written_once(spark, f"{root}/{spec.landed}", lambda: clean(spec))

    return dict(zip((spec.landed for spec in tables), run_concurrently([lambda s=spec: stored(s) for spec in tables])))


@dataclass
class LatestCopy:
    """Clean copies of the four tables, or only of those named in ``tables``, as one run landed them."""

    spark: SparkSession
    data_dir: str
    run_id: int
    tables: Sequence[TableSpec] = ALL_TABLES

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        return clean_run(self.spark, self.data_dir, self.run_id, self.tables)

    @property
    def lines(self) -> DataFrame:
        return self._tables[SALES.landed]

    @property
    def orders_raw(self) -> DataFrame:
        return self._tables[ORDERS.landed].drop(PARSED_DATE)

    @property
    def orders(self) -> DataFrame:
        """Orders with ``OrderDate`` parsed to DATE."""
        return self._tables[ORDERS.landed].withColumn("OrderDate", F.col(PARSED_DATE)).drop(PARSED_DATE)

    @property
    def customers(self) -> DataFrame:
        return self._tables[CUSTOMERS.landed]

    @property
    def products(self) -> DataFrame:
        return self._tables[PRODUCTS.landed]

    def clashing_keys(self, name: str) -> DataFrame:
        """Keys left out of ``lines``, ``orders``, ``customers`` or ``products`` because the run has several rows for them."""
        spec = {"lines": SALES, "orders": ORDERS, "customers": CUSTOMERS, "products": PRODUCTS}[name]
        return keyed_snapshot(landed_run(self.spark, self.data_dir, spec, self.run_id), spec.key).conflict_keys


def latest_copy(spark: SparkSession, data_dir: str, run_id: int | None = None,
                tables: Sequence[TableSpec] = ALL_TABLES) -> LatestCopy:
    """Clean copies of the given run, by default the latest succeeded one.

    A job that reads few ``tables`` names them, so that the others need not be cleaned for it.
    """
    rid = run_id if run_id is not None else latest_succeeded_run(spark, data_dir)
    return LatestCopy(spark, data_dir, rid, tables)


def known_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose CustomerId is the key of some customer row."""
    return orders.join(customers.select("CustomerId"), "CustomerId", "left_semi")


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where left rows with a NULL key bypass the join.

    A NULL key matches nothing, so those rows only need NULL right-hand columns;
    keeping them out of the shuffle stops a mass of NULL keys from landing on
    one task.
    """
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(*left.columns, *extra)
    return matched.unionByName(unmatched)
