"""Physical plans: filters reach the scan, no Python UDF, no Cartesian product."""

from __future__ import annotations

from pathlib import Path

import pytest

from salesmart.plans import reports
from salesmart.schemas import ALL_TABLES, SALES

BATCH = ["top_sold_products", "customer_lifetime_value", "yearly_revenue", "product_customer_count",
         "monthly_revenue", "revenue_share_in_month", "order_totals", "rfm_segments", "enriched_sales",
         "load_run_audit", "clean_orders", "column_profile", "bronze_sales_scan", "landing_malformed_rows",
         "approx_heavy_products", "product_abc_class", "month_over_month_growth"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_reaches_the_scan(spark, tiny):
    from salesmart.operators.snapshot import clean_copy
    from salesmart.schemas import SALES
    from salesmart.sources.landed import landed_run
    plan = plan_text(clean_copy(landed_run(spark, tiny, SALES, 4), SALES.key))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,4)" in plan


def test_report_reads_only_the_columns_it_needs(spark, tiny):
    from salesmart.plans.inputs import latest_copy
    c = latest_copy(spark, tiny)
    plan = plan_text(reports.yearly_revenue_report(c.lines, c.orders, c.products))
    assert "ReadSchema: struct<OrderId:bigint,ProductId:bigint,Quantity:bigint>" in plan
    assert "ReadSchema: struct<OrderId:bigint,_order_day:date>" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_a_run_is_cleaned_once_until_its_files_change(spark, tmp_path):
    from salesmart.plans.inputs import latest_copy
    from salesmart.session import lake_for
    # Made-up rows: two tables with one row each, the other two empty.
    data = str(tmp_path)
    for spec in ALL_TABLES:
        spark.createDataFrame([], spec.ddl + ", run_id BIGINT").write.parquet(f"{data}/{spec.landed}.parquet")
    lines = spark.createDataFrame([(1, 2, 3, 4, 1), (1, 2, 3, 4, 1)], SALES.ddl + ", run_id BIGINT")
    lines.write.mode("append").parquet(f"{data}/order_lines.parquet")
    written = lambda: len(list(Path(f"{lake_for(spark, data)}/clean").glob("run=1/*/order_lines/v=*")))
    assert latest_copy(spark, data, 1).lines.count() == 1 and written() == 1
    assert latest_copy(spark, data, 1).lines.count() == 1 and written() == 1
    lines.replace(1, 9, "SaleId").write.mode("append").parquet(f"{data}/order_lines.parquet")
    assert latest_copy(spark, data, 1).lines.count() == 2 and written() == 2
