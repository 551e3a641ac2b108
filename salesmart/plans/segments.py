"""Customer segments: k-means clusters of recency, frequency and monetary value.

Features come from the RFM job's per-customer values; monetary value is
log-scaled (signed, so net returns stay meaningful) and all three are
standardised so no feature dominates the distance.  Spark ML's k-means runs as
distributed aggregations, one per iteration.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.analytics import rfm_segments
from salesmart.session import landed_job, materialize


def rfm_features(rfm: DataFrame) -> DataFrame:
    signed_log = F.signum("monetary") * F.log1p(F.abs(F.col("monetary")))
    raw = rfm.select("CustomerId", "recency_days", "frequency", "monetary",
                     F.col("recency_days").cast("double").alias("r"),
                     F.log1p(F.col("frequency").cast("double")).alias("f"), signed_log.alias("m"))
    vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(raw)
    return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)


@landed_job
def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """One row per scored customer with its segment number and RFM values."""
    rfm = materialize(rfm_segments(spark, data_dir), "rfm")
    if rfm.isEmpty():
        return rfm.select("CustomerId", F.lit(0).alias("segment"), "recency_days", "frequency", "monetary")
    feats = rfm_features(rfm)
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="segment").fit(feats)
    out = model.transform(feats).select("CustomerId", F.col("segment").cast("int"), "recency_days", "frequency",
                                        "monetary")
    return out
