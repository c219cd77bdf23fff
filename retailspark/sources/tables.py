"""Schemas of the ten raw retail tables and checked Parquet loading.

Every table is one Parquet dataset named after the table inside a base folder
(``<base_dir>/<name>.parquet``).  Loading compares the file schema with the
declared one and fails on a missing column or a type mismatch instead of
silently filling NULLs, then projects the declared columns in declared order.
Catalyst prunes unused columns and pushes filters into the scan afterwards, so
loading the full declared schema costs nothing for narrow queries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas, column order as stored.  Timestamps carry no time zone.
SCHEMAS: dict[str, str] = {
    "accounts": (
        "customer_id bigint, account_number string, customer_type string, "
        "territory_id bigint, modified_ts timestamp_ntz"
    ),
    "contacts": (
        "contact_id bigint, title string, first_name string, middle_name string, "
        "last_name string, email string, phone string, email_promotion int, "
        "modified_ts timestamp_ntz"
    ),
    "account_contacts": "customer_id bigint, contact_id bigint, modified_ts timestamp_ntz",
    "addresses": (
        "address_id bigint, address_line1 string, address_line2 string, city string, "
        "province_id bigint, postal_code string, modified_ts timestamp_ntz"
    ),
    "account_addresses": (
        "customer_id bigint, address_id bigint, address_type string, modified_ts timestamp_ntz"
    ),
    "countries": "country_code string, country_name string, modified_ts timestamp_ntz",
    "provinces": (
        "province_id bigint, province_code string, province_name string, country_code string, "
        "territory_id bigint, only_province_flag boolean, modified_ts timestamp_ntz"
    ),
    "territories": (
        "territory_id bigint, territory_name string, country_code string, "
        "territory_group string, modified_ts timestamp_ntz"
    ),
    "tax_rates": (
        "tax_rate_id bigint, province_id bigint, tax_type int, tax_rate decimal(10,4), "
        "rate_name string, modified_ts timestamp_ntz"
    ),
    "sales_orders": (
        "order_id bigint, revision_number int, customer_id bigint, order_ts timestamp_ntz, "
        "ship_ts timestamp_ntz, status int, online_order boolean, territory_id bigint, "
        "salesperson_id bigint, purchase_order_number string, subtotal decimal(19,4), "
        "tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), "
        "comment string, modified_ts timestamp_ntz"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


# Column types used by the declared schemas.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(19,4)": T.DecimalType(19, 4),
    "decimal(10,4)": T.DecimalType(10, 4),
}


def struct_of(name: str) -> T.StructType:
    """The declared schema of a table as a ``StructType`` (all fields nullable)."""
    fields = []
    for column in SCHEMAS[name].split(", "):
        field_name, type_name = column.split(" ")
        fields.append(T.StructField(field_name, _TYPES[type_name], True))
    return T.StructType(fields)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_checked(spark: SparkSession, path: str, schema: T.StructType, name: str = "") -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema``.

    Raises ``ValueError`` naming the table and column when a declared column is
    missing or stored with another type.  Extra stored columns are ignored.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"table {name or path}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one raw table by name from ``base_dir`` with its declared schema."""
    return read_checked(spark, table_path(base_dir, name), struct_of(name), name)


@dataclass(frozen=True)
class Tables:
    """The ten raw tables as lazy DataFrames.

    A job that builds several reports can add totals of ``sales_orders`` that
    it has worked out already; reports then read those instead of the feed.
    """

    accounts: DataFrame
    contacts: DataFrame
    account_contacts: DataFrame
    addresses: DataFrame
    account_addresses: DataFrame
    countries: DataFrame
    provinces: DataFrame
    territories: DataFrame
    tax_rates: DataFrame
    sales_orders: DataFrame
    customer_totals: DataFrame | None = None
    monthly_totals: DataFrame | None = None

    def replace(self, **frames: DataFrame) -> "Tables":
        """These tables with ``frames`` in place; new orders drop the totals of the old."""
        if "sales_orders" in frames:
            frames = {"customer_totals": None, "monthly_totals": None, **frames}
        return replace(self, **frames)


def load_tables(spark: SparkSession, base_dir: str, names: tuple[str, ...] = TABLE_NAMES) -> Tables:
    """Load the raw tables of ``base_dir``.

    Only ``names`` are read from storage; every other field of the bundle is an
    empty DataFrame with the declared schema, so a query can load just the
    tables it needs without touching the rest.
    """
    frames = {}
    for name in TABLE_NAMES:
        if name in names:
            frames[name] = load_table(spark, base_dir, name)
        else:
            frames[name] = spark.createDataFrame([], struct_of(name))
    return Tables(**frames)
