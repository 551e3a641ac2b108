"""Bronze scans over landed CSV text, one physical line per record.

The landing area holds CSV files as text lines (``file``, ``line_no``, ``line``).
A bronze table binds each record's fields by position to the declared schema of
its folder, the way an external CSV table with a fixed schema does:

* line 1 of every file is the header and is skipped; its names are ignored;
* a field that starts with a double quote runs to the matching closing quote
  (or to the end of the line), a backslash escaping the next character, and the
  quotes are removed; any other field is the raw text up to the next comma;
* an empty unquoted field is NULL; missing fields are NULL, extra fields dropped;
* integers are an optional sign and ASCII digits within 64 bits, booleans are
  ``true``/``false`` in any case; anything else is NULL; text is kept as is.

Each physical line is one record, so a quoted value broken over two lines gives
two broken records, which :func:`malformed_records` reports.

Splitting uses one regular expression over the line (with possessive
quantifiers, so long quoted values never backtrack) and typing uses built-in
casts, so the whole scan stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import ALL_TABLES, BY_FOLDER, TableSpec

# One field per match on ',' + line: a quoted field (closing quote or line end,
# then anything up to the next comma), or raw text up to the next comma.
FIELD_PATTERN = r',("(?:[^"\\]++|\\.|\\$)*+(?:"|$)[^,]*|[^,]*)'
QUOTED_BODY = r'^"((?:[^"\\]++|\\.|\\$)*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Text value of one raw field: unquoted and unescaped; an empty unquoted field is NULL."""
    quoted = F.regexp_replace(F.regexp_extract(raw, QUOTED_BODY, 1), r"\\(.)", "$1")
    return F.when(raw.startswith('"'), quoted).when(raw != "", raw)


def typed(value: Column, data_type: T.DataType) -> Column:
    """Strict typing of a field value; anything that does not fit becomes NULL."""
    if isinstance(data_type, T.LongType):
        return F.when(value.rlike(INTEGER_TEXT), value.try_cast("bigint"))
    if isinstance(data_type, T.BooleanType):
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return value


def valid_value(value: Column, data_type: T.DataType) -> Column:
    """True when a non-empty value fits its declared type."""
    return typed(value, data_type).isNotNull() if not isinstance(data_type, T.StringType) else F.lit(True)


def records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The records of one landing folder: (file, line_no, values array)."""
    return (lines.where(F.col("file").startswith(f"{spec.folder}/") & (F.col("line_no") > 1))
            .select("file", "line_no", split_fields(F.col("line")).alias("_raw")))


def bronze_scan(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed bronze rows of one landing folder, with their file and line number."""
    recs = records(lines, spec)
    cols = [typed(field_value(F.get(F.col("_raw"), i)), f.dataType).alias(f.name)
            for i, f in enumerate(spec.schema.fields)]
    return recs.select("file", "line_no", *cols)


def bronze_view_sql(landing: str, spec: TableSpec) -> str:
    """The rows of :func:`bronze_scan` over the table ``landing`` as a statement, for a view that the catalog keeps."""
    def value(i: int) -> str:
        raw = f"get(raw, {i})"
        quoted = f"regexp_replace(regexp_extract({raw}, r'{QUOTED_BODY}', 1), r'\\\\(.)', '$1')"
        return f"CASE WHEN startswith({raw}, '\"') THEN {quoted} WHEN {raw} <> '' THEN {raw} END"

    def column(i: int, f: T.StructField) -> str:
        if isinstance(f.dataType, T.LongType):
            return f"CASE WHEN {value(i)} RLIKE r'{INTEGER_TEXT}' THEN try_cast({value(i)} AS BIGINT) END AS {f.name}"
        if isinstance(f.dataType, T.BooleanType):
            return f"CASE lower({value(i)}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {f.name}"
        return f"{value(i)} AS {f.name}"

    columns = ", ".join(column(i, f) for i, f in enumerate(spec.schema.fields))
    return (f"SELECT {columns} FROM (SELECT regexp_extract_all(concat(',', line), r'{FIELD_PATTERN}', 1) AS raw FROM {landing} "
            f"WHERE startswith(file, '{spec.folder}/') AND line_no > 1)")


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records that do not fit their folder's schema, with the first reason that applies."""
    out = None
    for spec in ALL_TABLES:
        recs = records(lines, spec).withColumn("_n", F.size("_raw"))
        n = len(spec.schema.fields)
        values = [field_value(F.get(F.col("_raw"), i)) for i in range(n)]
        bad = [(v.isNotNull() & (v != "") & ~valid_value(v, f.dataType))
               for v, f in zip(values, spec.schema.fields)]
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        reason = (F.when(F.col("_n") < n, "too_few_fields")
                  .when(F.col("_n") > n, "too_many_fields")
                  .when(F.coalesce(values[0], F.lit("")) == "", "no_key")
                  .when(any_bad, "bad_value"))
        part = recs.select("file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def declare_landing(spark: SparkSession, landing_path: str, database: str = "bronze",
                    name: str = "landing_lines") -> str:
    """(Re)declare the landed text as an external table; the files are never touched."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=landing_path, source="parquet")
    return table


def declare_bronze(spark: SparkSession, landing_table: str, spec: TableSpec, database: str = "bronze") -> str:
    """(Re)declare the typed bronze view of one folder over the landing table."""
    view = f"{database}_{spec.name}"
    bronze_scan(spark.table(landing_table), spec).createOrReplaceTempView(view)
    return view


__all__ = ["BY_FOLDER", "bronze_scan", "bronze_view_sql", "declare_bronze", "declare_landing", "malformed_records", "records",
           "split_fields", "field_value", "typed"]
