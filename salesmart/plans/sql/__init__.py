"""DuckDB SQL that states, independently of Spark, what several jobs return.

Each ``NAME.sql`` file holds the statement for the job ``NAME`` over the source
tables registered as views under their own names.  Statements that report on the
latest clean copy use the common table expressions of ``latest_copy.sql``
(``l4`` lines, ``o4`` orders with parsed dates, ``o4raw`` orders with the date
text, ``c4`` customers, ``p4`` products, ``runs`` with audit times); statements over the
silver tables use those of ``silver_customers.sql`` and so on, under these names.  The
loader puts them in front.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PREFIX_MARK = "-- needs: latest_copy"
SILVER_MARK = "-- needs: silver"
SILVER = ("silver_customers", "silver_products", "silver_orders", "silver_sales")

# Jobs whose result is, by design, the same table another statement describes.
SAME_AS = {"streaming_sales_upsert": "silver_sales"}


def names() -> list[str]:
    return sorted([p.stem for p in HERE.glob("*.sql") if p.stem != "latest_copy"] + list(SAME_AS))


def load(name: str) -> str:
    return completed((HERE / f"{SAME_AS.get(name, name)}.sql").read_text())


def completed(body: str) -> str:
    """A statement with the common table expressions that its first line asks for."""
    if body.lstrip().startswith(PREFIX_MARK):
        prefix = (HERE / "latest_copy.sql").read_text().strip()
        return f"WITH {prefix}\nSELECT * FROM (\n{body}\n) AS q"
    if body.lstrip().startswith(SILVER_MARK):
        prefix = ",\n".join(f"{n} AS MATERIALIZED (\n{load(n)}\n)" for n in SILVER)
        return f"WITH {prefix}\nSELECT * FROM (\n{body}\n) AS q"
    return body


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
