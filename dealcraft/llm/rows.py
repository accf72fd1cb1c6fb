"""Keeping a caller's columns out of an operator's way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carry(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """The given columns, beside all columns of ``docs`` under the names c0, c1 and so on.

    An operator can then name its own columns freely, whatever the caller's are called.
    """
    own = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(docs.columns)]
    named = [docs[f"`{c}`"].alias(k) if isinstance(c, str) else c.alias(k) for k, c in columns.items()]
    return docs.select(*own, *named)


def restore(docs: DataFrame, carried: DataFrame, **results: Column | str) -> DataFrame:
    """The columns of ``docs`` again, then the results, which replace columns of their name."""
    own = [F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in results]
    named = [F.col(c).alias(k) if isinstance(c, str) else c.alias(k) for k, c in results.items()]
    return carried.select(*own, *named)


def settle(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later expressions read them.

    Spark merges neighbouring projections, which can copy a costly expression into every
    place that reads it, the body of an array function included. It does not merge across a
    generator, so the columns come from one that makes a single row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))
