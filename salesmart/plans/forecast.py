"""Monthly revenue forecast per product name.

History is revenue per product name and order month at current prices, with
months that had no sale counted as zero.  Monthly revenue is dominated by rare
very large orders, so a least-squares line chases those spikes; the forecast
instead carries each name's median month forward (one grouped aggregation),
over all of its history or, if ``window`` is given, its last months.  ``method="trend"`` gives the least-squares
line (Spark's ``regr_slope``/``regr_intercept``) for series without spikes.
``backtest`` holds out the last months, forecasts them from the months before
and reports the absolute errors, which is how the default was chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans.inputs import LatestCopy, latest_copy
from salesmart.session import landed_job, materialize


def monthly_name_revenue(c: LatestCopy) -> DataFrame:
    """(Name, order_month, revenue) with zero-revenue months filled in from each name's first month."""
    per = (c.lines.join(c.orders.where(F.col("OrderDate").isNotNull())
                        .select("OrderId", month_start("OrderDate").alias("order_month")), "OrderId")
           .groupBy("order_month", "ProductId").agg(F.sum("Quantity").alias("q"))
           .join(c.products.select("ProductId", "Name", "UnitPrice"), "ProductId")
           .groupBy("Name", "order_month")
           .agg(F.coalesce(F.sum(F.col("UnitPrice") * F.col("q")), F.lit(0)).alias("revenue")))
    last = per.agg(F.max("order_month")).first()[0]
    if last is None:
        return per
    spans = per.groupBy("Name").agg(F.min("order_month").alias("first"))
    grid = spans.select("Name", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH")))
                        .alias("order_month"))
    return (grid.join(per, ["Name", "order_month"], "left")
            .select("Name", "order_month", F.coalesce("revenue", F.lit(0)).alias("revenue")))


def fit_and_forecast(history: DataFrame, horizon: int = 3, window: int | None = None, method: str = "median") -> DataFrame:
    """Per name, the forecast of the ``horizon`` months after the last month of ``history``."""
    last = history.agg(F.max("order_month")).first()[0]
    if last is None:
        return history.sparkSession.createDataFrame(
            [], "Name STRING, forecast_month DATE, forecast_revenue DOUBLE")
    t = F.months_between("order_month", F.lit(last)).cast("int")
    recent = history.withColumn("t", t)
    if window is not None:
        recent = recent.where(F.col("t") > -window)
    fit = recent.groupBy("Name").agg(F.regr_slope("revenue", "t").alias("slope"),
                                     F.regr_intercept("revenue", "t").alias("intercept"),
                                     F.median("revenue").alias("level"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    out = fit.select("Name", "slope", "intercept", "level", steps)
    if method == "trend":
        line = F.coalesce(F.col("intercept") + F.col("slope") * F.col("k"), F.col("level"))
    elif method == "median":
        line = F.col("level")
    else:
        raise ValueError(f"unknown forecast method {method!r}")
    return out.select("Name", F.add_months(F.lit(last), F.col("k")).alias("forecast_month"),
                      F.greatest(line, F.lit(0.0)).cast("double").alias("forecast_revenue"))


def backtest(history: DataFrame, holdout: int = 3, window: int | None = None, method: str = "median") -> DataFrame:
    """Forecast the last ``holdout`` months from the months before; per name absolute errors."""
    last = history.agg(F.max("order_month")).first()[0]
    cut = F.add_months(F.lit(last), -holdout)
    train = history.where(F.col("order_month") <= cut)
    fc = fit_and_forecast(train, holdout, window, method)
    actual = history.where(F.col("order_month") > cut).withColumnRenamed("order_month", "forecast_month")
    return (fc.join(actual, ["Name", "forecast_month"])
            .select("Name", "forecast_month", "forecast_revenue", "revenue",
                    F.abs(F.col("forecast_revenue") - F.col("revenue")).alias("abs_error")))


@landed_job
def sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 3, window: int | None = None) -> DataFrame:
    """Revenue forecast per product name for the ``horizon`` months after the last order month."""
    return fit_and_forecast(materialize(monthly_name_revenue(latest_copy(spark, data_dir)), "history"), horizon, window, "median")
