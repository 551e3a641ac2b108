"""Descriptions of the four source tables: schema, merge key and compared columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One source table as landed and curated.

    ``landed`` is the name of the table of landed copies, ``folder`` the landing
    folder its CSV files sit in, ``key`` the merge key (first column) and
    ``compare`` the business columns whose change triggers a Type 1 update.
    """

    name: str
    landed: str
    folder: str
    schema: T.StructType
    key: str
    compare: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in self.schema.fields)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = TableSpec(
    name="customers", landed="customers", folder="customers",
    schema=_schema(("CustomerId", T.LongType()), ("Active", T.BooleanType()), ("Name", T.StringType()),
                   ("Address", T.StringType()), ("City", T.StringType()), ("Country", T.StringType()),
                   ("Email", T.StringType())),
    key="CustomerId",
    compare=("Active", "Name", "Address", "City", "Country", "Email"),
)

PRODUCTS = TableSpec(
    name="products", landed="products", folder="products",
    schema=_schema(("ProductId", T.LongType()), ("Name", T.StringType()),
                   ("ManufacturedCountry", T.StringType()), ("WeightGrams", T.LongType()),
                   ("UnitPrice", T.LongType())),
    key="ProductId",
    compare=("Name", "ManufacturedCountry", "WeightGrams", "UnitPrice"),
)

ORDERS = TableSpec(
    name="orders", landed="order_headers", folder="orders",
    schema=_schema(("OrderId", T.LongType()), ("CustomerId", T.LongType()), ("OrderDate", T.StringType())),
    key="OrderId",
    compare=("CustomerId", "OrderDate"),
)

SALES = TableSpec(
    name="sales", landed="order_lines", folder="sales",
    schema=_schema(("SaleId", T.LongType()), ("OrderId", T.LongType()), ("ProductId", T.LongType()),
                   ("Quantity", T.LongType())),
    key="SaleId",
    compare=("OrderId", "ProductId", "Quantity"),
)

ALL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, SALES)
BY_LANDED = {t.landed: t for t in ALL_TABLES}
BY_FOLDER = {t.folder: t for t in ALL_TABLES}

# Silver tables add the two audit columns; silver orders hold the parsed date.
AUDIT_FIELDS = [T.StructField("InsertedDatetime", T.TimestampType(), True),
                T.StructField("UpdatedDatetime", T.StringType(), True)]


def silver_schema(spec: TableSpec) -> T.StructType:
    fields = []
    for f in spec.schema.fields:
        if spec is ORDERS and f.name == "OrderDate":
            fields.append(T.StructField("OrderDate", T.DateType(), True))
        else:
            fields.append(f)
    return T.StructType(fields + AUDIT_FIELDS)
