"""salesmart: a sales-data lakehouse job library on Apache Spark.

Landed copies of a sales database (customers, products, orders, order lines)
flow through typed bronze scans, keyed Type 1 upserts into silver tables, and
gold reports.  Every job is a composition of DataFrame operations so that
Catalyst plans it and the cluster scales it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
