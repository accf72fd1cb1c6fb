"""How win rates develop per office, and how the master's figures move together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.functions import round_half_even
from dealcraft.plans.marts import load_master
from dealcraft.plans.master_sql import over_master, pct_scaled_sql

COMPARED = (
    "agent_win_rate",
    "close_value",
    "deal_duration_days",
    "discount_rate",
    "employees",
    "is_won",
    "revenue",
    "sales_price",
)


def office_win_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly win rate per office, beside the mean of its three months before."""
    months = (
        load_master(spark, data_dir)
        .where("regional_office is not null and close_yearmonth is not null")
        .groupBy("regional_office", "close_yearmonth")
        .agg(F.count("*").alias("deals"), F.sum("is_won").cast("long").alias("won_deals"))
    )
    percent = F.lit(100.0) * F.col("won_deals") / F.col("deals")
    by_month = Window.partitionBy("regional_office").orderBy("close_yearmonth")
    before = by_month.rowsBetween(-3, -1)
    return months.select(
        "*",
        round_half_even(percent, 1).alias("win_rate_pct"),
        F.when(F.row_number().over(by_month) > 3, F.avg(percent).over(before)).alias("rolling_mean_3"),
    )


def _correlation(a: str, b: str) -> Column:
    """Pearson's coefficient where both columns have values; null if either never varies."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.struct(
        F.lit(a).alias("column_a"),
        F.lit(b).alias("column_b"),
        F.count_if(both).alias("rows"),
        F.when(varies, F.corr(x, y)).alias("correlation"),
    )


def master_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two numeric master columns, in one pass."""
    pairs = [_correlation(a, b) for a, b in combinations(COMPARED, 2)]
    return load_master(spark, data_dir).agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


OFFICE_WIN_RATE_TREND_SQL = over_master(
    f"""
SELECT regional_office, close_yearmonth, deals, won_deals, win_rate_pct,
       CASE WHEN row_number() OVER w > 3
            THEN avg(100.0::DOUBLE * won_deals / deals) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
       END AS rolling_mean_3
FROM (SELECT regional_office, close_yearmonth, count(*) AS deals,
             CAST(sum(is_won) AS BIGINT) AS won_deals,
             {pct_scaled_sql('sum(is_won)', 'count(*)')} AS win_rate_pct
      FROM master WHERE regional_office IS NOT NULL AND close_yearmonth IS NOT NULL
      GROUP BY regional_office, close_yearmonth)
WINDOW w AS (PARTITION BY regional_office ORDER BY close_yearmonth)
"""
)

MASTER_CORRELATIONS_SQL = over_master(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS rows, "
        f"corr({a}, {b}) AS correlation FROM master"
        for a, b in combinations(COMPARED, 2)
    )
)
