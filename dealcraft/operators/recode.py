"""Display-name recoding through the ``name_map`` table.

``name_map`` holds (kind, source_name, target_name) rows for the kinds ``agent``,
``manager`` and ``product``. A name is replaced by its target once: if A maps to B and B
to C, A becomes B. Names without an entry pass through unchanged, so recoding renames
but does not anonymise. Product sources are normalised product keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_lookup(name_map: DataFrame, kind: str) -> DataFrame:
    """One (source_name, target_name) row per source of ``kind``.

    Entries for one source are copies of each other; taking the smallest target keeps the
    lookup unique and deterministic even if that ever stopped holding.
    """
    return (
        name_map.where(F.col("kind") == kind)
        .groupBy("source_name")
        .agg(F.min("target_name").alias("target_name"))
    )


def recode_column(
    df: DataFrame, column: str, lookup: DataFrame, key: Column | None = None
) -> DataFrame:
    """Replace ``column`` by its mapped target, matching ``key`` (default: the column).

    A left join against the small lookup: Spark broadcasts it when it is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    match = key if key is not None else F.col(column)
    tag = f"__recode_{column}"
    lk = lookup.select(
        F.col("source_name").alias(f"{tag}_src"), F.col("target_name").alias(f"{tag}_dst")
    )
    joined = df.join(lk, match == F.col(f"{tag}_src"), "left")
    return joined.withColumn(
        column, F.coalesce(F.col(f"{tag}_dst"), match)
    ).drop(f"{tag}_src", f"{tag}_dst")
