"""Data-quality jobs over the landed copies: audits, profiles, orphans, changes.

These read the landed tables as they are (repeats, NULL keys and all) and say
what is wrong with them, so the curation rules elsewhere can be checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.functions.text import digit_shape, strip_lower
from salesmart.operators.ordered import top_with_ties
from salesmart.operators.snapshot import clean_copy
from salesmart.schemas import ALL_TABLES, CUSTOMERS, ORDERS, PRODUCTS, SALES
from salesmart.plans.reports import publish_layer
from salesmart.session import landed_job
from salesmart.sources.landed import (landed_run, latest_succeeded_run, read_landed, read_load_runs, run_log,
                                      succeeded_runs)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@landed_job
def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys, NULL keys and repeated rows per run and table, checked against the run log."""
    per_table = []
    for spec in ALL_TABLES:
        landed = read_landed(spark, data_dir, spec)
        per_row = landed.groupBy("run_id", *spec.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_table.append(
            per_row.groupBy("run_id")
            .agg(F.sum("_n").alias("rows"), F.countDistinct(spec.key).alias("distinct_keys"),
                 F.coalesce(F.sum(F.when(F.col(spec.key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"))
            .withColumn("table_name", F.lit(spec.landed)))
    found = _union_all(per_table)
    runs = read_load_runs(spark, data_dir)
    listed = runs.select("run_id", F.explode("tables_landed").alias("table_name"), F.lit(True).alias("listed"))
    both = found.join(listed, ["run_id", "table_name"], "full_outer")
    return (both.join(runs.select("run_id", "status"), "run_id", "left")
            .select("run_id", "table_name", "status",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "distinct_keys", "null_keys", "repeated_rows")],
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


@landed_job
def clean_orders(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Latest landed orders split into valid rows and rejected rows with one reason each.

    Valid rows go to the cleaned table once each; rejected rows, with their
    reason, go to a quarantine table.  Returns every distinct row with its copy
    count and reason (NULL when valid).
    """
    rid = run_id if run_id is not None else latest_succeeded_run(spark, data_dir)
    orders = landed_run(spark, data_dir, ORDERS, rid)
    customer_ids = landed_run(spark, data_dir, CUSTOMERS, rid).select("CustomerId").where(
        F.col("CustomerId").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = orders.groupBy(*ORDERS.columns).agg(F.count(F.lit(1)).alias("copies"))
    dup = (rows.where(F.col("OrderId").isNotNull()).groupBy("OrderId").agg(F.count(F.lit(1)).alias("_versions"))
           .where(F.col("_versions") > 1).select("OrderId", F.lit(True).alias("_dup")))
    flagged = rows.join(dup, "OrderId", "left").join(customer_ids, "CustomerId", "left")
    reason = (F.when(F.col("OrderId").isNull(), "null_key")
              .when(F.col("_dup").isNotNull(), "duplicate_key")
              .when(parse_order_date("OrderDate").isNull(), "bad_date")
              .when(F.col("_known").isNull(), "unknown_customer"))
    out = flagged.select(*ORDERS.columns, "copies", reason.alias("reason"))
    stored = publish_layer(spark, data_dir, "checks", "order_review", out)
    publish_layer(spark, data_dir, "silver", "clean_orders",
                  stored.where(F.col("reason").isNull())
                  .select("OrderId", "CustomerId", parse_order_date("OrderDate").alias("OrderDate")))
    publish_layer(spark, data_dir, "quarantine", "orders", stored.where(F.col("reason").isNotNull()))
    return stored.select(*ORDERS.columns, "copies", "reason")


def _latest(spark: SparkSession, data_dir: str):
    rid = latest_succeeded_run(spark, data_dir)
    return {spec.landed: landed_run(spark, data_dir, spec, rid) for spec in ALL_TABLES}


@landed_job
def orphan_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale lines whose order or product the latest copy does not hold."""
    t = _latest(spark, data_dir)
    orders = t["order_headers"].select("OrderId").where(F.col("OrderId").isNotNull()).distinct() \
        .withColumn("_o", F.lit(True))
    products = t["products"].select("ProductId").where(F.col("ProductId").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    lines = (t["order_lines"].select("SaleId", "OrderId", "ProductId").distinct()
             .join(orders, "OrderId", "left").join(products, "ProductId", "left"))
    no_o, no_p = F.col("_o").isNull(), F.col("_p").isNull()
    return (lines.where(no_o | no_p)
            .select("SaleId", "OrderId", "ProductId",
                    F.when(no_o & no_p, "both").when(no_o, "order").otherwise("product").alias("missing")))


@landed_job
def orders_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer reference no customer row holds: latest orders and sale lines using it."""
    t = _latest(spark, data_dir)
    known = t["customers"].select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct()
    unknown = (t["order_headers"].join(known, "CustomerId", "left_anti")
               .select("CustomerId", "OrderId").distinct())
    orders = unknown.groupBy("CustomerId").agg(F.count("OrderId").alias("orders"))
    lines = (unknown.where(F.col("OrderId").isNotNull())
             .join(t["order_lines"].select("OrderId", "SaleId").where(F.col("SaleId").isNotNull()), "OrderId")
             .select("CustomerId", "SaleId").distinct()
             .groupBy("CustomerId").agg(F.count(F.lit(1)).alias("lines")))
    return (orders.join(lines, orders["CustomerId"].eqNullSafe(lines["CustomerId"]), "left")
            .select(orders["CustomerId"], "orders", F.coalesce("lines", F.lit(0)).alias("lines")))


@landed_job
def order_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of landed order-date text (digits as 9) and how many parse to a date."""
    rows = read_landed(spark, data_dir, ORDERS).select("OrderDate")
    return (rows.groupBy(digit_shape("OrderDate").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(parse_order_date("OrderDate")).alias("parsed"),
                 F.countDistinct("OrderDate").alias("distinct_texts")))


@landed_job
def source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that earlier succeeded runs landed but the latest run no longer holds."""
    runs = succeeded_runs(spark, data_dir)
    latest = runs[-1]
    out = []
    for spec in ALL_TABLES:
        landed = read_landed(spark, data_dir, spec).where(F.col("run_id").isin(runs) & F.col(spec.key).isNotNull())
        per_run = landed.groupBy(spec.key, "run_id").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_run.groupBy(spec.key).agg(F.max("run_id").alias("last_run_id"),
                                               F.max_by("n", "run_id").alias("rows_last"))
        out.append(per_key.where(F.col("last_run_id") != latest)
                   .select(F.lit(spec.landed).alias("table_name"), F.col(spec.key).alias("key_value"),
                           "last_run_id", "rows_last"))
    return _union_all(out)


@landed_job
def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders first landed by a run later than one that started after their order date."""
    log = [r for r in run_log(spark, data_dir) if r["status"] == "succeeded"]
    runs = [r["run_id"] for r in log]
    landed = (read_landed(spark, data_dir, ORDERS)
              .where(F.col("run_id").isin(runs) & F.col("OrderId").isNotNull())
              .select("OrderId", "run_id", parse_order_date("OrderDate").alias("d")))
    per_run = landed.groupBy("OrderId", "run_id").agg(F.min("d").alias("d"))
    first = per_run.groupBy("OrderId").agg(F.min("run_id").alias("first_run_id"),
                                           F.min_by("d", "run_id").alias("OrderDate"))
    # Earliest earlier run that started (UTC day) after the order date; the run log is small.
    starts = sorted(((r["started_at"], r["run_id"], r["start_day"]) for r in log))
    start_day = None
    for _, rid, day_text in reversed(starts):
        day = F.to_date(F.lit(day_text))
        hit = (F.lit(rid) < F.col("first_run_id")) & (day > F.col("OrderDate"))
        start_day = F.when(hit, day) if start_day is None else F.when(hit, day).otherwise(start_day)
    if start_day is None:
        return first.limit(0).select("OrderId", "OrderDate", "first_run_id", F.lit(0).alias("days_late"))
    return (first.withColumn("_day", start_day).where(F.col("_day").isNotNull())
            .select("OrderId", "OrderDate", "first_run_id",
                    F.datediff("_day", "OrderDate").cast("int").alias("days_late")))


@landed_job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL, NULL and distinct counts of every column of the latest landed copies."""
    t = _latest(spark, data_dir)
    out = []
    for spec in ALL_TABLES:
        df = t[spec.landed]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in spec.columns:
            aggs += [F.count(c).alias(f"nn_{c}"), F.countDistinct(c).alias(f"d_{c}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', nn_{c}, d_{c}" for c in spec.columns)
        long = wide.selectExpr("_rows", f"stack({len(spec.columns)}, {stack}) AS (column_name, non_null, distinct_values)")
        out.append(long.select(F.lit(spec.landed).alias("table_name"), "column_name", "non_null",
                               (F.col("_rows") - F.col("non_null")).alias("nulls"), "distinct_values"))
    return _union_all(out)


@landed_job
def referential_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, unmatched and NULL references for each foreign key of the latest copy."""
    t = {k: v.distinct() for k, v in _latest(spark, data_dir).items()}
    relations = [("order_lines.OrderId", "order_lines", "OrderId", "order_headers", "OrderId"),
                 ("order_lines.ProductId", "order_lines", "ProductId", "products", "ProductId"),
                 ("order_headers.CustomerId", "order_headers", "CustomerId", "customers", "CustomerId")]
    out = []
    for name, src, col, ref, key in relations:
        keys = t[ref].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct() \
            .withColumn("_hit", F.lit(True))
        flagged = t[src].select(col).join(keys, col, "left")
        out.append(flagged.agg(F.count("_hit").alias("matched"),
                               F.count(F.when(F.col(col).isNotNull() & F.col("_hit").isNull(), 1)).alias("unmatched"),
                               F.count(F.when(F.col(col).isNull(), 1)).alias("null_refs"))
                   .select(F.lit(name).alias("relation"), "matched", "unmatched", "null_refs"))
    return _union_all(out)


@landed_job
def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails (ignoring case and surrounding spaces) used by two or more distinct customers."""
    t = _latest(spark, data_dir)
    pairs = (t["customers"].where(F.col("CustomerId").isNotNull() & F.col("Email").isNotNull())
             .select(strip_lower("Email").alias("email_key"), "CustomerId").distinct())
    return (pairs.groupBy("email_key")
            .agg(F.sort_array(F.collect_list("CustomerId")).alias("customer_ids"),
                 F.count(F.lit(1)).alias("customers"))
            .where(F.col("customers") >= 2))


@landed_job
def customer_changes_between_runs(spark: SparkSession, data_dir: str, old_run: int = 2,
                                  new_run: int = 4) -> DataFrame:
    """Per customer in both runs, the columns whose values changed (NULL-aware, exact text)."""
    def side(rid: int, tag: str) -> DataFrame:
        rows = landed_run(spark, data_dir, CUSTOMERS, rid).where(F.col("CustomerId").isNotNull())
        clean = clean_copy(rows, "CustomerId")
        return clean.select("CustomerId", *[F.col(c).alias(f"{tag}{c}") for c in CUSTOMERS.compare])

    j = side(old_run, "o_").join(side(new_run, "n_"), "CustomerId")
    names = F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in CUSTOMERS.compare])
    return (j.select("CustomerId", F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


@landed_job
def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product price changes between consecutive succeeded load runs."""
    runs = succeeded_runs(spark, data_dir)
    frames = []
    for prev, cur in zip(runs, runs[1:]):
        def price(rid: int, name: str) -> DataFrame:
            rows = landed_run(spark, data_dir, PRODUCTS, rid).where(F.col("ProductId").isNotNull())
            return clean_copy(rows, "ProductId").select("ProductId", F.col("UnitPrice").alias(name))
        j = price(prev, "old_price").join(price(cur, "new_price"), "ProductId")
        frames.append(j.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
                      .select("ProductId", F.lit(cur).cast("bigint").alias("run_id"), "old_price", "new_price"))
    if not frames:
        return spark.createDataFrame([], "ProductId BIGINT, run_id BIGINT, old_price BIGINT, new_price BIGINT")
    return _union_all(frames)


@landed_job
def reference_skew_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent values of the main reference columns, with their share of rows."""
    t = _latest(spark, data_dir)
    out = []
    for name, table, col in (("order_lines.ProductId", "order_lines", "ProductId"),
                             ("order_headers.CustomerId", "order_headers", "CustomerId")):
        df = t[table]
        total = df.count()
        counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
        top = top_with_ties(counts, "rows", k)
        out.append(top.select(F.lit(name).alias("column_name"), F.col(col).alias("value"), "rows",
                              (F.col("rows") / F.lit(total)).alias("share"), "rank"))
    return _union_all(out)


@landed_job
def late_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per succeeded run, sale lines first landed after their order had already landed.

    A line is late when the first succeeded run holding its SaleId comes after
    the first succeeded run holding its OrderId in the order copies.  Reports
    built before the line arrived under-counted its order.
    """
    runs = succeeded_runs(spark, data_dir)
    # A line's order is the smallest OrderId its first run gives it (a run may carry several).
    lines = (read_landed(spark, data_dir, SALES).where(F.col("run_id").isin(runs) & F.col("SaleId").isNotNull())
             .groupBy("SaleId", "run_id").agg(F.min("OrderId").alias("OrderId"))
             .groupBy("SaleId").agg(F.min("run_id").alias("run_id"), F.min_by("OrderId", "run_id").alias("OrderId")))
    orders = (read_landed(spark, data_dir, ORDERS).where(F.col("run_id").isin(runs) & F.col("OrderId").isNotNull())
              .groupBy("OrderId").agg(F.min("run_id").alias("order_run")))
    late = lines.join(orders, "OrderId").where(F.col("order_run") < F.col("run_id"))
    return late.groupBy("run_id").agg(F.count(F.lit(1)).alias("late_lines"),
                                      F.countDistinct("OrderId").alias("orders_affected"))
