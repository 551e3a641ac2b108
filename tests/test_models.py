"""Forecast and segments: exactness on built series, held-out accuracy, nearest-centroid assignment."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from salesmart.plans import forecast, segments
from salesmart.plans.inputs import latest_copy


def test_forecast_methods_on_built_series(spark):
    months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(24)]
    rows = [("line", d, 100.0 + 10 * i) for i, d in enumerate(months)] + [("flat", d, 50.0) for d in months]
    hist = spark.createDataFrame(rows, "Name STRING, order_month DATE, revenue DOUBLE")
    trend = {(r["Name"], r["forecast_month"]): r["forecast_revenue"]
             for r in forecast.fit_and_forecast(hist, 2, 24, "trend").collect()}
    assert np.isclose(trend[("line", dt.date(2024, 1, 1))], 340.0)
    assert np.isclose(trend[("line", dt.date(2024, 2, 1))], 350.0)
    assert np.isclose(trend[("flat", dt.date(2024, 2, 1))], 50.0)
    level = {(r["Name"], r["forecast_month"]): r["forecast_revenue"]
             for r in forecast.fit_and_forecast(hist, 1, 24, "median").collect()}
    assert np.isclose(level[("flat", dt.date(2024, 1, 1))], 50.0)


def test_forecast_beats_a_least_squares_line_on_held_out_months(spark, small):
    hist = forecast.monthly_name_revenue(latest_copy(spark, small)).cache()
    med = forecast.backtest(hist, 3, 24, "median").agg(F.avg("abs_error")).first()[0]
    line = forecast.backtest(hist, 3, 24, "trend").agg(F.avg("abs_error")).first()[0]
    assert med <= line
    out = forecast.sales_forecast(spark, small)
    assert out.where(F.col("forecast_revenue") < 0).count() == 0
    assert out.count() == 3 * hist.select("Name").distinct().count()


def test_segments_assign_nearest_centre(spark, small):
    seg = segments.customer_segments(spark, small).collect()
    feats = segments.rfm_features(spark.createDataFrame(
        [(r["CustomerId"], r["recency_days"], r["frequency"], r["monetary"]) for r in seg],
        "CustomerId BIGINT, recency_days INT, frequency BIGINT, monetary BIGINT")).collect()
    x = np.array([f["features"].toArray() for f in feats])
    label = {r["CustomerId"]: r["segment"] for r in seg}
    y = np.array([label[f["CustomerId"]] for f in feats])
    centres = np.array([x[y == k].mean(axis=0) for k in sorted(set(y))])
    assert len(centres) == 4
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == y).mean() > 0.97
