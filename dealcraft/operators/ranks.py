"""Exact ranks and medians of large groups, without a whole group in one task.

A group is cut by value into ranges with about equally many rows each. Totals per range
give every range the number of items before it; only rows of one range are then sorted
together. The cuts come from a mergeable sketch and only balance the work: any cuts give
the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES = 100


def in_ranges(df: DataFrame, group: str, value: str, size: str) -> DataFrame:
    """Add ``_range``, ``_before`` (the sum of ``size`` over lower ranges of the group) and
    ``_size`` (the sum over the whole group).

    For few groups: one row per group and range is broadcast. Groups and values must not
    be null.
    """
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = df.groupBy(group).agg(
        F.percentile_approx(value, shares, 10 * RANGES).alias("_cuts"), F.sum(size).alias("_size")
    )
    placed = df.join(F.broadcast(cuts), group).withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    )
    lower = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # With the group's size among the keys, both uses of the cuts read the same columns, and
    # Spark works them out once.
    keys = [group, "_size", "_range"]
    totals = placed.groupBy(*keys).agg(F.sum(size).alias("_total"))
    before = totals.select(*keys, F.coalesce(F.sum("_total").over(lower), F.lit(0)).alias("_before"))
    return placed.drop("_cuts").join(F.broadcast(before), keys)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with a struct per column: ``median`` and ``non_null``, the number of values.

    Equal values are counted before they are shuffled. The median of an even number of
    values is the mean of the middle two; that of none is null.
    """
    entries = [F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("_value").isNotNull())
        .groupBy("_column", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    found = _medians(counts)

    def result(c):
        own = F.col("_column") == c
        median, number = (F.max(F.when(own, F.col(x))) for x in ("median", "non_null"))
        return F.struct(median.alias("median"), F.coalesce(number, F.lit(0)).alias("non_null")).alias(c)

    return found.agg(*[result(c) for c in columns])


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """The exact ``median`` of each group's values, for few groups of any size.

    Groups and values must not be null.
    """
    counts = df.groupBy(F.col(group).alias("_column"), F.col(value).cast("double").alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return _medians(counts).select(F.col("_column").alias(group), "median")


def _medians(counts: DataFrame) -> DataFrame:
    """``median`` and ``non_null`` per ``_column``, from the number ``_n`` of each ``_value``."""
    within = Window.partitionBy("_column", "_range").orderBy("_value")
    reached = in_ranges(counts, "_column", "_value", "_n").withColumn(
        "_reached", F.col("_before") + F.sum("_n").over(within)
    )

    def middle(rank):
        return F.min(F.when(F.col("_reached") >= rank, F.col("_value")))

    lower, upper = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    return reached.groupBy("_column").agg(
        (middle(lower) * 0.5 + middle(upper) * 0.5).alias("median"), F.max("_size").alias("non_null")
    )
