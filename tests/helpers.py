"""Helpers for building small CRM tables inside tests."""

from __future__ import annotations

import math

from dealcraft.sources.tables import CRM_SCHEMAS

EMPTY_NAME_MAP: list[tuple] = []


def write_crm_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, schema in CRM_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def canon(value):
    """A comparable text form of a value: floats to 9 significant digits, dates as ISO."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.9g}"
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame in canonical, sorted form."""
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)
