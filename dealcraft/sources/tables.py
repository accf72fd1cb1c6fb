"""Declared schemas and loading of the five CRM input tables.

Each table is read from ``<data_dir>/<name>.parquet``, checked for its required columns,
and typed by name with the declared schema. A CRM may record no managers or no product
series: those columns are then missing in everything built on the tables. Every line also
gets a stable identity, ``_line``: the file of the table it came from and its row position
in that file. Repeated lines are common in the exports, and several jobs must treat copies
as separate rows (for example when drawing a random city per line or splitting rows into
train and test) without depending on how Spark happened to partition the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

LINE_ID = "_line"


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_SCHEMAS: dict[str, StructType] = {
    "sales_pipeline": _schema(
        ("opportunity_id", StringType()),
        ("sales_agent", StringType()),
        ("product", StringType()),
        ("account", StringType()),
        ("deal_stage", StringType()),
        ("engage_date", StringType()),
        ("close_date", StringType()),
        ("close_value", DoubleType()),
    ),
    "sales_teams": _schema(
        ("sales_agent", StringType()),
        ("manager", StringType()),
        ("regional_office", StringType()),
    ),
    "products": _schema(
        ("product", StringType()),
        ("series", StringType()),
        ("sales_price", DoubleType()),
    ),
    "accounts": _schema(
        ("account", StringType()),
        ("sector", StringType()),
        ("year_established", IntegerType()),
        ("revenue", DoubleType()),
        ("employees", DoubleType()),
        ("office_location", StringType()),
        ("subsidiary_of", StringType()),
    ),
    "name_map": _schema(
        ("kind", StringType()),
        ("source_name", StringType()),
        ("target_name", StringType()),
    ),
}

# Columns that not every CRM records; without them, the master and what follows lack them too.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {"sales_teams": ("manager",), "products": ("series",)}

# Columns without which a table cannot be used at all; the rest may be absent in an
# export and are then read as null.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_pipeline": (
        "opportunity_id",
        "sales_agent",
        "product",
        "account",
        "deal_stage",
        "engage_date",
        "close_date",
        "close_value",
    ),
    "sales_teams": ("sales_agent", "regional_office"),
    "products": ("product", "sales_price"),
    "accounts": ("account", "sector", "revenue", "employees"),
    "name_map": ("kind", "source_name", "target_name"),
}


def require_columns(present: Sequence[str], columns: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column that is not ``present``."""
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def typed(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind columns by name and cast them to the declared types; absent ones become null.

    Columns named in ``keep`` are carried through unchanged after the declared ones.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def schema_of(name: str, columns: Sequence[str]) -> StructType:
    """The declared schema of a table that has ``columns``, without optional ones it lacks."""
    require_columns(columns, REQUIRED_COLUMNS[name], f"table {name}")
    optional = OPTIONAL_COLUMNS.get(name, ())
    return StructType([f for f in CRM_SCHEMAS[name] if f.name in columns or f.name not in optional])


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_line_id: bool = True
) -> DataFrame:
    """Read one CRM table with its declared types, plus the ``_line`` identity struct."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schema_of(name, raw.columns)
    if not with_line_id:
        return typed(raw, schema)
    line = F.struct(
        F.substring_index("_metadata.file_path", f"/{name}.parquet", -1).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return typed(raw.withColumn(LINE_ID, line), schema, keep=(LINE_ID,))


def with_content_identity(lines: DataFrame, name: str) -> DataFrame:
    """Identify lines that have no stored position by a hash of their fields; copies share it."""
    identity = F.struct(F.lit(name).alias("file"), F.xxhash64(*lines.columns).alias("row"))
    return lines.withColumn(LINE_ID, identity)


@dataclass(frozen=True)
class CrmTables:
    """The five raw inputs, typed, each with its ``_line`` identity column."""

    sales_pipeline: DataFrame
    sales_teams: DataFrame
    products: DataFrame
    accounts: DataFrame
    name_map: DataFrame

    def raw(self, name: str) -> DataFrame:
        """The table as stored: declared columns only, no line identity."""
        return getattr(self, name).drop(LINE_ID)


def load_crm_tables(spark: SparkSession, data_dir: str) -> CrmTables:
    """Load all five CRM tables from ``data_dir``."""
    return CrmTables(**{name: read_table(spark, data_dir, name) for name in CRM_SCHEMAS})
