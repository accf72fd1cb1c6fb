"""Numeric helpers with the exact semantics the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` places, halves to even, by scaling the double first.

    ``rint(x * 10^d) / 10^d`` matches how NumPy and pandas round stored ratios; Spark's
    ``bround`` works on the decimal expansion and differs on values such as 0.575.
    """
    c = _col(col).cast("double")
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so it is missing everywhere rather than larger than every number."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def is_valid_amount(col: Column | str) -> Column:
    """True for a non-null, non-NaN amount of at least 0 (Spark orders NaN above all numbers)."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def clip(col: Column | str, low: float, high: float) -> Column:
    """Bound a value to [low, high]; null stays null (unlike ``least``/``greatest``)."""
    c = _col(col)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def percent(numerator: Column | str, denominator: Column | str, digits: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded half-even; null when the denominator is 0."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return round_half_even(ratio * F.lit(100.0), digits)


def percent_scaled_first(
    numerator: Column | str, denominator: Column | str, digits: int = 1
) -> Column:
    """``100 * numerator / denominator`` rounded half-even; null when the denominator is 0.

    Scaling before dividing rounds once instead of twice, so on exact counts it can differ
    from :func:`percent` in the last bit; reports state which order they use.
    """
    scaled = F.lit(100.0) * _col(numerator).cast("double")
    return round_half_even(F.try_divide(scaled, _col(denominator).cast("double")), digits)
