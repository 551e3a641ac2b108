"""Behaviour that only shows on larger or later inputs: long chains, sampled ranges, part files, replaced files."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart import session
from salesmart.operators.components import linked_components
from salesmart.operators.ordered import running_total
from salesmart.plans.forecast import fit_and_forecast
from salesmart.schemas import SALES
from salesmart.sources.landing_csv import field_value, split_fields
from salesmart.streaming.sales_upsert import stream_sales_upsert


def test_a_long_chain_is_one_component(spark):
    order = [1, *range(120, 1, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = linked_components(links).collect()
    assert len(got) == 120 and {r["component"] for r in got} == {1}


def test_shuffles_get_more_partitions_as_the_landed_tables_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "LANDED_PER_PARTITION", 1000)
    spark.range(100_000).write.parquet(f"{tmp_path}/order_lines.parquet")
    session.landed_job(lambda spark, data_dir: None)(spark, str(tmp_path))
    grown = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    session.landed_job(lambda spark, data_dir: None)(spark, f"{tmp_path}/none")
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) == 8 < 100 < grown


def test_running_total_is_exact_with_an_unused_column(spark):
    rows = spark.range(300_000).select("id", F.lit(1).alias("n"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    totals = running_total(rows.repartition(8), [F.col("id")], "n", "total", buckets=8)
    assert totals.where("total != id + 1").count() == 0 and totals.count() == 300_000


def test_old_months_count_in_a_forecast(spark):
    months = spark.range(40).select(F.lit("a").alias("Name"), F.expr("add_months(DATE'2020-01-01', int(id))").alias("order_month"),
                                    F.when(F.col("id") < 15, 100).otherwise(F.col("id")).alias("revenue"))
    changed = months.withColumn("revenue", F.when(F.col("order_month") < "2021-01-01", 0).otherwise(F.col("revenue")))
    assert fit_and_forecast(months).first()["forecast_revenue"] != fit_and_forecast(changed).first()["forecast_revenue"]


def test_unclosed_quote_ending_in_a_backslash(spark):
    line = '1,true,"Ann","5 St, Flat 2\\'
    fields = spark.createDataFrame([(line,)], "line string").select(F.transform(split_fields(F.col("line")), field_value)).first()[0]
    assert fields == ["1", "true", "Ann", "5 St, Flat 2\\"]


def test_stream_reads_part_files_and_replaced_files(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/{SALES.landed}.parquet")

    def landed(name: str, rows, parts: int) -> str:
        folder = str(tmp_path / name)
        rows.repartition(parts).write.mode("overwrite").parquet(f"{folder}/{SALES.landed}.parquet")
        spark.read.parquet(f"{odd}/load_runs.parquet").write.mode("overwrite").parquet(f"{folder}/load_runs.parquet")
        return folder

    state = lambda source, root: sorted(map(str, stream_sales_upsert(spark, source, str(tmp_path / root)).table(SALES).collect()))
    want = state(odd, "one-file")
    assert state(landed("parts", lines, 5), "parts-state") == want
    early = landed("later", lines.where("run_id < 4"), 1)
    assert state(early, "later-state") != want
    assert state(landed("later", lines, 1), "later-state") == want
