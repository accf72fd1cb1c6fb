"""Validation checks on raw deal lines.

Each check is a boolean column over one line, so checks run in a single pass and a line
may fail several. Checks against reference data (unknown agent, product or account) use
left joins with the distinct keys of the dimension, which are small enough to broadcast
under Spark's size threshold and shuffle-joined otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.functions import parse_day_first

KNOWN_STAGES = ("Won", "Lost", "Engaging", "Prospecting")

# Checks that describe the line itself, in report order.
LINE_CHECKS = (
    "null_opportunity_id",
    "unknown_stage",
    "bad_engage_date",
    "bad_close_date",
    "closed_without_value",
    "negative_value",
    "close_before_engage",
)
# Checks against the dimension tables.
REFERENCE_CHECKS = ("unknown_agent", "unknown_product", "unknown_account")


def line_check_columns() -> dict[str, Column]:
    """Boolean column per line check, over the raw deal-line columns."""
    stage, value = F.col("deal_stage"), F.col("close_value")
    engage, close = parse_day_first("engage_date"), parse_day_first("close_date")
    return {
        "null_opportunity_id": F.col("opportunity_id").isNull(),
        "unknown_stage": F.coalesce(~stage.isin(*KNOWN_STAGES), F.lit(True)),
        "bad_engage_date": F.col("engage_date").isNotNull() & engage.isNull(),
        "bad_close_date": F.col("close_date").isNotNull() & close.isNull(),
        "closed_without_value": stage.isin("Won", "Lost") & (value.isNull() | F.isnan(value)),
        "negative_value": F.coalesce(value < 0, F.lit(False)),
        "close_before_engage": F.coalesce(close < engage, F.lit(False)),
    }


def with_reference_checks(
    lines: DataFrame, agents: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``unknown_agent``, ``unknown_product`` and ``unknown_account`` flags.

    ``agents``, ``products`` and ``accounts`` each hold one column ``key`` of known values;
    ``lines`` must have ``display_name`` for the product comparison.
    """
    def known(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("key").isNotNull()).select(F.col("key").alias(name)).distinct()

    out = lines.join(known(agents, "_agent"), F.col("sales_agent") == F.col("_agent"), "left")
    out = out.join(known(products, "_product"), F.col("display_name") == F.col("_product"), "left")
    out = out.join(known(accounts, "_account"), F.col("account") == F.col("_account"), "left")
    return out.withColumns(
        {
            "unknown_agent": F.col("sales_agent").isNotNull() & F.col("_agent").isNull(),
            "unknown_product": F.col("product").isNotNull() & F.col("_product").isNull(),
            "unknown_account": F.col("account").isNotNull() & F.col("_account").isNull(),
        }
    ).drop("_agent", "_product", "_account")


def failed_checks(names) -> Column:
    """Sorted array of the names of the checks (boolean columns) a line fails."""
    flagged = [F.when(F.col(n), F.lit(n)) for n in names]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def line_digest(columns) -> dict[str, Column]:
    """Two 64-bit hashes that stand for the values of a line in comparisons.

    They take far less room than the line. Hashes skip nulls, so where these are counts too.
    """
    nulls = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    return {
        "_digest_1": F.xxhash64(F.lit(1), nulls, *columns),
        "_digest_2": F.xxhash64(F.lit(2), *columns, nulls),
    }


def repeated_lines(lines: DataFrame, columns) -> Column:
    """Number of exact copies after the first, over ``columns`` (nulls and NaN equal)."""
    digests = lines.select(*[d.alias(name) for name, d in line_digest(columns).items()])
    per_version = digests.groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_version.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("n"))
