"""Customer identity resolution: records that likely are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import strip_lower_or_null
from salesmart.operators.components import connected_components
from salesmart.schemas import CUSTOMERS
from salesmart.session import landed_job
from salesmart.sources.landed import landed_run, latest_succeeded_run


def identity_links(customers: DataFrame) -> DataFrame:
    """(CustomerId, key) links: a normalised email, or a normalised address with its city."""
    email = strip_lower_or_null("Email")
    address = strip_lower_or_null("Address")
    city = strip_lower_or_null("City")
    by_email = customers.select("CustomerId", F.concat(F.lit("e:"), email).alias("key"))
    by_place = customers.select("CustomerId",
                                F.when(address.isNotNull() & city.isNotNull(),
                                       F.to_json(F.array(F.lit("a"), address, city))).alias("key"))
    return by_email.unionByName(by_place).where(F.col("key").isNotNull())


@landed_job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through a shared email or a shared address and city, as clusters."""
    rid = latest_succeeded_run(spark, data_dir)
    customers = landed_run(spark, data_dir, CUSTOMERS, rid).where(F.col("CustomerId").isNotNull()).distinct()
    comp = connected_components(identity_links(customers), node="CustomerId", key="key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("CustomerId", F.col("component").alias("cluster_id"), "cluster_size"))
