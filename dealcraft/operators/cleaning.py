"""Row-level cleaning of the deal lines and the account dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.functions import (
    DATE_SHIFT_DAYS,
    fix_sector,
    is_valid_amount,
    keyed_choice,
    shifted_day_first,
    year_month,
)
from dealcraft.sources.tables import LINE_ID

# Deal stages that mean a deal is closed; compared exactly, so 'won' or 'Lost ' do not count.
CLOSED_STAGES = ("Won", "Lost")
WON_STAGE = "Won"
UNKNOWN_ACCOUNT = "Unknown"

# Office cities assigned to customer accounts, drawn uniformly with seed 42.
OFFICE_CITIES = ("Mumbai", "Ahmedabad", "Vadodara", "Surat")
OFFICE_CITY_SEED = 42


def is_closed(stage_col: str = "deal_stage"):
    return F.col(stage_col).isin(*CLOSED_STAGES)


def closed_deals(pipeline: DataFrame, stages: Sequence[str] = CLOSED_STAGES) -> DataFrame:
    """Closed deal lines with a usable value; a missing account becomes 'Unknown'.

    Keeps lines whose stage is exactly one of ``stages`` and whose close value is at
    least 0 (null and NaN values are dropped). Repeated lines stay.
    """
    return pipeline.where(
        F.col("deal_stage").isin(*stages) & is_valid_amount("close_value")
    ).withColumn("account", F.coalesce(F.col("account"), F.lit(UNKNOWN_ACCOUNT)))


def with_deal_dates(df: DataFrame, shift_days: int = DATE_SHIFT_DAYS) -> DataFrame:
    """Parse and shift both deal dates; add duration and close-date parts.

    ``deal_duration_days`` is close minus engage in days, null when either date is
    missing or the deal closed before it was engaged.
    """
    out = df.withColumns(
        {
            "engage_date": shifted_day_first("engage_date", shift_days),
            "close_date": shifted_day_first("close_date", shift_days),
        }
    )
    duration = F.datediff("close_date", "engage_date")
    return out.withColumns(
        {
            "deal_duration_days": F.when(duration >= 0, duration),
            "close_month": F.month("close_date"),
            "close_year": F.year("close_date"),
            "close_quarter": F.quarter("close_date"),
            "close_yearmonth": year_month("close_date"),
        }
    )


def assign_office_city(
    accounts: DataFrame,
    cities: Sequence[str] = OFFICE_CITIES,
    seed: int = OFFICE_CITY_SEED,
) -> DataFrame:
    """Give every account line an office city drawn uniformly from ``cities``.

    The draw hashes the seed with the line's identity (source file and row position), so
    repeated lines draw independently and a rerun on the same files gives the same
    cities on any cluster layout.
    """
    line = F.col(LINE_ID)
    return accounts.withColumn(
        "office_location", keyed_choice(cities, seed, line["file"], line["row"])
    )


def clean_accounts(
    accounts: DataFrame,
    cities: Sequence[str] = OFFICE_CITIES,
    seed: int = OFFICE_CITY_SEED,
) -> DataFrame:
    """Account dimension ready to join: parent column dropped, sector fixed, city drawn."""
    out = accounts.drop("subsidiary_of").withColumn("sector", fix_sector("sector"))
    return assign_office_city(out, cities, seed)


def won_flag(stage_col: str = "deal_stage"):
    """1 for a deal whose stage is exactly 'Won', else 0."""
    return F.when(F.col(stage_col) == WON_STAGE, 1).otherwise(0)
