"""Semicolon-separated text exports, as CRM systems deliver them.

Writing: ';' between fields, one header line, a field quoted when it holds ';', a quote
or a line break (quotes doubled), null as an empty field, blanks kept as they are.

Reading: fields are bound to columns by header name, not position, and typed with the
declared schema. A field that is empty or exactly ``NA``, ``N/A``, ``NaN`` or ``null``
is missing; any other text, blanks included, is kept.

A text line has no stored position. Its identity is a hash of its fields instead, which
stays the same however files are cut, ordered or read. Copies of a line share it: they are
equal in everything, so it doesn't matter which of them a job picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcraft.sources.tables import (
    CRM_SCHEMAS,
    CrmTables,
    read_table,
    require_columns,
    schema_of,
    typed,
    with_content_identity,
)

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


#: Fields may hold line breaks, so one task reads a whole file. More lines go to a further file.
LINES_PER_FILE = 500_000


def write_semicolon_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as semicolon-separated text with a header, replacing earlier output."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, compression=compression)
    writer.option("maxRecordsPerFile", LINES_PER_FILE).csv(path)


def read_semicolon_csv(
    spark: SparkSession, path: str, schema: StructType, required=()
) -> DataFrame:
    """Read semicolon-separated text, binding columns by header name and typing them."""
    raw = _read_fields(spark, path)
    require_columns(raw.columns, required, f"text table {path}")
    return typed(raw, schema)


def _read_fields(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, with missing values as null."""
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", True).csv(path)
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(*NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def load_text_exports(spark: SparkSession, text_dir: str, name_map_dir: str | None = None) -> CrmTables:
    """The CRM tables from ``<text_dir>/<name>.csv``, each a file or a folder of files.

    Name maps are kept by hand, not exported: with ``name_map_dir``, that table is read as
    stored there.
    """
    tables = {}
    for name in CRM_SCHEMAS:
        if name == "name_map" and name_map_dir:
            tables[name] = read_table(spark, name_map_dir, name)
            continue
        raw = _read_fields(spark, f"{text_dir.rstrip('/')}/{name}.csv")
        tables[name] = with_content_identity(typed(raw, schema_of(name, raw.columns)), name)
    return CrmTables(**tables)
