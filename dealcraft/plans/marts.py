"""BI tables published from the master: monthly revenue, agents, products, deal detail.

Leaderboards count won and lost deals alike (a lost deal adds 0 revenue and lowers the
mean deal value); the monthly table counts won deals only. Group keys that are null are
left out, so deals of agents without a team or products without a series do not appear
on the leaderboards. Where the CRM records no managers or no series at all, the tables lack
those columns and group by the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import percent, round_half_even
from dealcraft.operators.lineage import cut_lineage
from dealcraft.plans.master import MASTER_COLUMNS, build_master, require_master_columns
from dealcraft.plans.master_sql import over_master, pct_ratio_sql, round_sql
from dealcraft.plans.runs import run_folder
from dealcraft.sources.outputs import read_optional_parquet, write_csv_table
from dealcraft.sources.tables import load_crm_tables

MONTHLY_COLUMNS = (
    "close_yearmonth",
    "total_revenue",
    "number_of_deals",
    "avg_deal_value",
    "gbt_forecast",
)
#: Master columns that the tables read.
MONTHLY_INPUT = ("opportunity_id", "close_yearmonth", "is_won", "close_value")
AGENT_INPUT = ("opportunity_id", "sales_agent", "regional_office", "manager", "is_won", "close_value")
PRODUCT_INPUT = ("opportunity_id", "product", "series", "sales_price", "is_won", "close_value")
DEAL_DETAIL_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "regional_office",
    "product",
    "account",
    "deal_stage",
    "is_won",
    "close_yearmonth",
    "close_month",
    "close_quarter",
    "deal_duration_days",
    "close_value",
    "sales_price",
    "discount_rate",
    "agent_win_rate",
    "manager",
    "series",
    "sector",
    "revenue",
    "employees",
    "office_location",
)


def load_master(spark: SparkSession, data_dir: str, *columns: str, stored: bool = False) -> DataFrame:
    """The master table, or only the named columns of it, from the exports in ``data_dir``."""
    return build_master(load_crm_tables(spark, data_dir), columns=columns or MASTER_COLUMNS, stored=stored)


def won_months(master: DataFrame) -> DataFrame:
    """Won master rows that have a close month."""
    return master.where((F.col("is_won") == 1) & F.col("close_yearmonth").isNotNull())


def build_monthly_revenue(master: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Monthly won revenue, deal count and rounded mean value, sorted by month.

    ``forecast`` is a forecast-results table (``month``, ``gbt_predicted``); when given,
    its prediction is shown beside the months it covers.
    """
    require_master_columns(master)
    monthly = won_months(master).groupBy("close_yearmonth").agg(
        F.sum("close_value").alias("total_revenue"),
        F.count("opportunity_id").alias("number_of_deals"),
        round_half_even(F.avg("close_value"), 0).alias("avg_deal_value"),
    )
    if forecast is None:
        monthly = monthly.withColumn("gbt_forecast", F.lit(None).cast("double"))
    else:
        fc = forecast.select(
            F.col("month").alias("close_yearmonth"),
            F.col("gbt_predicted").cast("double").alias("gbt_forecast"),
        )
        monthly = monthly.join(fc, "close_yearmonth", "left")
    return monthly.select(*MONTHLY_COLUMNS).orderBy("close_yearmonth")


def build_agent_leaderboard(master: DataFrame) -> DataFrame:
    """Per (agent, office, manager): deals, wins, revenue, mean value, win rate."""
    require_master_columns(master)
    keys = [c for c in ("sales_agent", "regional_office", "manager") if c in master.columns]
    grouped = master.dropna(subset=keys).groupBy(*keys).agg(
        F.count("opportunity_id").alias("total_deals"),
        F.sum("is_won").cast("long").alias("won_deals"),
        round_half_even(F.sum("close_value"), 0).alias("total_revenue"),
        round_half_even(F.avg("close_value"), 0).alias("avg_deal_val"),
    )
    return grouped.withColumn(
        "win_rate_pct", percent("won_deals", "total_deals")
    ).orderBy(F.desc("total_revenue"), *keys)


def build_product_leaderboard(master: DataFrame) -> DataFrame:
    """Per (product, series): deals, wins, revenue, list price and win rate.

    The list price is that of the group's row with the smallest opportunity id, which is
    independent of file order (and equal on all rows while product keys are unique).
    """
    require_master_columns(master)
    keys = [c for c in ("product", "series") if c in master.columns]
    grouped = master.dropna(subset=keys).groupBy(*keys).agg(
        F.count("opportunity_id").alias("total_deals"),
        F.sum("is_won").cast("long").alias("won_deals"),
        round_half_even(F.sum("close_value"), 0).alias("total_revenue"),
        F.min_by("sales_price", "opportunity_id").alias("list_price"),
    )
    return grouped.withColumn(
        "win_rate_pct", percent("won_deals", "total_deals")
    ).orderBy(F.desc("total_revenue"), *keys)


def build_deal_detail(master: DataFrame) -> DataFrame:
    """One row per master row; discount and agent win rate shown as percentages."""
    require_master_columns(master)
    return master.withColumns(
        {
            "discount_rate": round_half_even(F.col("discount_rate") * F.lit(100.0), 1),
            "agent_win_rate": round_half_even(F.col("agent_win_rate") * F.lit(100.0), 1),
        }
    ).select(*[c for c in DEAL_DETAIL_COLUMNS if c in master.columns])


def _published(mart: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a BI table as text with a header, replacing an earlier copy, and return it."""
    mart = cut_lineage(mart)  # so that writing and reading it don't compute it twice
    write_csv_table(mart, f"{folder.rstrip('/')}/{name}")
    return mart


def mart_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly won revenue, with the boosted forecast if ``output_dir`` holds one."""
    folder = output_dir or run_folder(spark, "mart_monthly_revenue")
    forecast = read_optional_parquet(spark, f"{folder.rstrip('/')}/forecast_results")
    mart = build_monthly_revenue(load_master(spark, data_dir, *MONTHLY_INPUT), forecast)
    return _published(mart, "mart_monthly_revenue", folder)


def mart_agents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the agent leaderboard, highest revenue first."""
    folder = output_dir or run_folder(spark, "mart_agents")
    return _published(build_agent_leaderboard(load_master(spark, data_dir, *AGENT_INPUT)), "mart_agents", folder)


def mart_products(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the product leaderboard, highest revenue first."""
    folder = output_dir or run_folder(spark, "mart_products")
    mart = build_product_leaderboard(load_master(spark, data_dir, *PRODUCT_INPUT))
    return _published(mart, "mart_products", folder)


def mart_deals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the deal-detail table."""
    folder = output_dir or run_folder(spark, "mart_deals")
    mart = build_deal_detail(load_master(spark, data_dir, stored=True))
    write_csv_table(mart, f"{folder.rstrip('/')}/mart_deals", compressed=True)
    return mart


# Reference SQL (DuckDB) for the BI tables; the deal detail carries a random city and
# has none.

MART_MONTHLY_REVENUE_SQL = over_master(
    f"""
SELECT close_yearmonth, sum(close_value) AS total_revenue,
       count(opportunity_id) AS number_of_deals,
       {round_sql('avg(close_value)')} AS avg_deal_value,
       CAST(NULL AS DOUBLE) AS gbt_forecast
FROM master WHERE is_won = 1 AND close_yearmonth IS NOT NULL
GROUP BY close_yearmonth ORDER BY close_yearmonth
"""
)

MART_AGENTS_SQL = over_master(
    f"""
SELECT sales_agent, regional_office, manager, count(opportunity_id) AS total_deals,
       CAST(sum(is_won) AS BIGINT) AS won_deals,
       {round_sql('sum(close_value)')} AS total_revenue,
       {round_sql('avg(close_value)')} AS avg_deal_val,
       {pct_ratio_sql('sum(is_won)', 'count(opportunity_id)')} AS win_rate_pct
FROM master
WHERE sales_agent IS NOT NULL AND regional_office IS NOT NULL AND manager IS NOT NULL
GROUP BY sales_agent, regional_office, manager
ORDER BY total_revenue DESC
"""
)

MART_PRODUCTS_SQL = over_master(
    f"""
SELECT product, series, count(opportunity_id) AS total_deals,
       CAST(sum(is_won) AS BIGINT) AS won_deals,
       {round_sql('sum(close_value)')} AS total_revenue,
       arg_min(sales_price, opportunity_id) AS list_price,
       {pct_ratio_sql('sum(is_won)', 'count(opportunity_id)')} AS win_rate_pct
FROM master WHERE product IS NOT NULL AND series IS NOT NULL
GROUP BY product, series ORDER BY total_revenue DESC
"""
)
