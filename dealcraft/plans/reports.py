"""Reports over the closed-deal master: KPIs, rollups, rankings, growth and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.functions import percent_scaled_first, round_half_even
from dealcraft.operators.hierarchy import top_parents
from dealcraft.operators.ranks import in_ranges
from dealcraft.plans.deal_lines import closed_deals_query
from dealcraft.plans.forecast import forecast_features_from_master
from dealcraft.plans.marts import build_monthly_revenue, load_master
from dealcraft.plans.master import IMPUTED_COLUMNS, ROW_KEY, build_master, joined_deals
from dealcraft.plans.master_sql import (
    monthly_features_sql,
    over_master,
    pct_scaled_sql,
)
from dealcraft.sources.tables import CrmTables, load_crm_tables

# Approximate aggregates: percentile sketch accuracy (rank error at most n / accuracy)
# and the relative standard deviation of the distinct-count sketch.
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01

def _won():
    return F.col("is_won") == 1


def _won_value():
    return F.when(_won(), F.col("close_value")).otherwise(F.lit(0.0))


def build_headline_kpis(master: DataFrame) -> DataFrame:
    """Deals, wins, losses, win percentage and won revenue over all master rows."""
    return master.agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(_won()).alias("won_deals"),
        F.count_if(F.col("is_won") == 0).alias("lost_deals"),
        round_half_even(F.avg("is_won") * F.lit(100.0), 1).alias("win_pct"),
        F.sum(F.when(_won(), F.col("close_value"))).alias("won_revenue"),
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the closed-deal master."""
    return build_headline_kpis(load_master(spark, data_dir, "is_won", "close_value"))


def engage_cohort_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and median sales cycle of closed deals by the month they were engaged."""
    master = load_master(spark, data_dir, "engage_date", "is_won", "deal_duration_days")
    cohorts = master.where(F.col("engage_date").isNotNull()).groupBy(
        F.date_format("engage_date", "yyyy-MM").alias("engage_yearmonth")
    ).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("is_won").cast("long").alias("won_deals"),
        F.median("deal_duration_days").cast("double").alias("median_duration_days"),
    )
    return cohorts.select(
        "engage_yearmonth",
        "deals",
        "won_deals",
        percent_scaled_first("won_deals", "deals").alias("win_rate_pct"),
        "median_duration_days",
    )


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue, won deals and mean won deal value per calendar quarter."""
    master = load_master(spark, data_dir, "close_year", "close_quarter", "is_won", "close_value")
    quarters = master.where(_won() & F.col("close_year").isNotNull()).groupBy(
        "close_year", "close_quarter"
    ).agg(
        F.sum("close_value").alias("won_revenue"),
        F.count(F.lit(1)).alias("won_deals"),
    )
    return quarters.withColumn(
        "avg_deal_value", F.col("won_revenue") / F.col("won_deals")
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager and office: distinct agents, deals, wins, win rate and won revenue."""
    master = load_master(spark, data_dir, "manager", "regional_office", "sales_agent", "is_won", "close_value")
    teams = master.where(
        F.col("manager").isNotNull() & F.col("regional_office").isNotNull()
    ).groupBy("manager", "regional_office").agg(
        F.count_distinct("sales_agent").alias("agents"),
        F.count(F.lit(1)).alias("deals"),
        F.sum("is_won").cast("long").alias("won_deals"),
        F.sum(_won_value()).alias("won_revenue"),
    )
    return teams.select(
        "manager",
        "regional_office",
        "agents",
        "deals",
        "won_deals",
        percent_scaled_first("won_deals", "deals").alias("win_rate_pct"),
        "won_revenue",
    )


def sector_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, wins, win rate and won revenue per cleaned customer sector."""
    master = load_master(spark, data_dir, "sector", "is_won", "close_value")
    sectors = master.where(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("is_won").cast("long").alias("won_deals"),
        F.sum(_won_value()).alias("won_revenue"),
    )
    return sectors.select(
        "sector",
        "deals",
        "won_deals",
        percent_scaled_first("won_deals", "deals").alias("win_rate_pct"),
        "won_revenue",
    )


def _won_by_account(tables: CrmTables) -> DataFrame:
    """Won revenue and won deals per account, over master rows.

    Deals are summed before they meet the accounts, so one that owns a large share of them
    adds a row per task to the shuffle. A master row stands for each line an account has, so
    sums are multiplied by the number of lines.
    """
    deals = build_master(tables, columns=("account", "is_won", "close_value"), with_accounts=False)
    sums = deals.where(_won()).groupBy("account").agg(
        F.sum("close_value").alias("_revenue"), F.count(F.lit(1)).alias("_deals")
    )
    lines = tables.accounts.groupBy(F.col("account").alias("_listed")).agg(F.count(F.lit(1)).alias("_lines"))
    times = F.coalesce("_lines", F.lit(1))
    return sums.join(lines, F.col("account") == F.col("_listed"), "left").select(
        "account", (F.col("_revenue") * times).alias("won_revenue"), (F.col("_deals") * times).alias("won_deals")
    )


def top_accounts_by_revenue(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` accounts by won revenue (ties by name), excluding the 'Unknown' filler."""
    accounts = _won_by_account(load_crm_tables(spark, data_dir)).where(F.col("account") != "Unknown")
    leaders = accounts.orderBy(F.desc("won_revenue"), "account").limit(top)
    ranked = leaders.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("won_revenue"), "account")).cast("int"),
    )
    return ranked.select("rank", "account", "won_revenue", "won_deals")


def agent_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents ranked by won revenue within each office (ties share a rank)."""
    master = load_master(spark, data_dir, "regional_office", "sales_agent", "is_won", "close_value")
    agents = master.where(
        F.col("sales_agent").isNotNull() & F.col("regional_office").isNotNull()
    ).groupBy("regional_office", "sales_agent").agg(F.sum(_won_value()).alias("won_revenue"))
    falling = agents.withColumns({"_order": -F.col("won_revenue"), "_one": F.lit(1)})
    within = Window.partitionBy("regional_office", "_range").orderBy("_order")
    return in_ranges(falling, "regional_office", "_order", "_one").select(
        "regional_office",
        "sales_agent",
        "won_revenue",
        (F.col("_before") + F.rank().over(within)).cast("int").alias("office_rank"),
    )


def _shift_month(ym, months: int):
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), months), "yyyy-MM")


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue with growth against the previous month and the same month a
    year earlier, comparing calendar months (a month without won deals breaks the chain)."""
    monthly = build_monthly_revenue(load_master(spark, data_dir, "opportunity_id", "close_yearmonth", "is_won", "close_value")).select(
        "close_yearmonth", "total_revenue"
    )
    earlier = monthly.select(
        F.col("close_yearmonth").alias("_ym"), F.col("total_revenue").alias("_rev")
    )

    def growth(cur, prev):
        return round_half_even(
            F.try_divide(F.lit(100.0) * (cur - prev), prev), 1
        )

    prev_m = earlier.withColumnsRenamed({"_ym": "_pm", "_rev": "prev_month_revenue"})
    prev_y = earlier.withColumnsRenamed({"_ym": "_py", "_rev": "prev_year_revenue"})
    out = monthly.join(
        prev_m, _shift_month(F.col("close_yearmonth"), -1) == F.col("_pm"), "left"
    ).join(prev_y, _shift_month(F.col("close_yearmonth"), -12) == F.col("_py"), "left")
    return out.select(
        "close_yearmonth",
        "total_revenue",
        "prev_month_revenue",
        growth(F.col("total_revenue"), F.col("prev_month_revenue")).alias("mom_growth_pct"),
        "prev_year_revenue",
        growth(F.col("total_revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"),
    ).orderBy("close_yearmonth")


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue and deals per product and month, with the product's share of the month."""
    master = load_master(spark, data_dir, "product", "close_yearmonth", "is_won", "close_value")
    per_product = master.where(
        _won() & F.col("close_yearmonth").isNotNull() & F.col("product").isNotNull()
    ).groupBy("product", "close_yearmonth").agg(
        F.sum("close_value").alias("won_revenue"),
        F.count(F.lit(1)).alias("won_deals"),
    )
    month_total = F.sum("won_revenue").over(Window.partitionBy("close_yearmonth"))
    return per_product.withColumn(
        "month_share_pct",
        round_half_even(F.try_divide(F.lit(100.0) * F.col("won_revenue"), month_total), 1),
    )


def distinct_products_and_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product names and close years of the master, one row each."""
    master = load_master(spark, data_dir, "product", "close_year")
    products = master.where(F.col("product").isNotNull()).select(
        F.lit("product").alias("kind"), F.col("product").alias("value")
    )
    years = master.where(F.col("close_year").isNotNull()).select(
        F.lit("year").alias("kind"),
        F.lpad(F.col("close_year").cast("string"), 4, "0").alias("value"),
    )
    return products.unionByName(years).distinct()


def product_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: deals, timed deals, exact median and mean sales-cycle days.

    Uses durations before gap filling, so deals without a valid duration are skipped.
    """
    deals = joined_deals(load_crm_tables(spark, data_dir))
    return deals.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("deal_duration_days").alias("timed_deals"),
        F.median("deal_duration_days").cast("double").alias("median_days"),
        F.avg("deal_duration_days").alias("mean_days"),
    )


def first_seen_values(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Sample check: the first ``count`` distinct agents and close months by opportunity id."""
    master = load_master(spark, data_dir, "opportunity_id", "sales_agent", "close_yearmonth").where(F.col("opportunity_id").isNotNull())
    parts = []
    for column in ("sales_agent", "close_yearmonth"):
        firsts = (
            master.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.min("opportunity_id").alias("_first"))
            .orderBy("_first", "value")
            .limit(count)
        )
        parts.append(
            firsts.select(
                F.lit(column).alias("column_name"),
                F.row_number().over(Window.orderBy("_first", "value")).cast("int").alias("position"),
                "value",
            )
        )
    return parts[0].unionByName(parts[1])


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the five gap-filled columns (rank error at most 1/10000)."""
    deals = joined_deals(load_crm_tables(spark, data_dir))
    aggs = []
    for c in IMPUTED_COLUMNS:
        aggs += [
            F.percentile_approx(F.col(c).cast("double"), 0.5, QUANTILE_ACCURACY).alias(f"{c}__m"),
            F.count(c).alias(f"{c}__n"),
        ]
    stack = ", ".join(f"'{c}', `{c}__m`, `{c}__n`" for c in IMPUTED_COLUMNS)
    return deals.agg(*aggs).selectExpr(
        f"stack({len(IMPUTED_COLUMNS)}, {stack}) as (column_name, approx_median, non_null)"
    ).select(
        "column_name",
        F.col("approx_median").cast("double"),
        F.col("non_null").cast("long"),
    )


def approx_distinct_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deals and a HyperLogLog estimate of distinct accounts per close month."""
    master = load_master(spark, data_dir, "close_yearmonth", "account")
    return master.where(F.col("close_yearmonth").isNotNull()).groupBy("close_yearmonth").agg(
        F.count(F.lit(1)).alias("deals"),
        F.approx_count_distinct("account", DISTINCT_RSD).alias("approx_accounts"),
    )


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of won deal value per product, for price bands."""
    master = load_master(spark, data_dir, "product", "is_won", "close_value")
    q = F.percentile_approx("close_value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_product = master.where(_won() & F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("won_deals"), q.alias("_q")
    )
    return per_product.select(
        "product",
        "won_deals",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def parent_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue rolled up the account ownership chain to each top-level parent.

    Won deals are summed per account before meeting the (account-sized) top mapping, so
    an account holding a large share of deals adds one row per task to the shuffle.
    """
    tables = load_crm_tables(spark, data_dir)
    links = tables.accounts.groupBy(F.col("account").alias("node")).agg(
        F.min("subsidiary_of").alias("parent")
    )
    tops = top_parents(links)
    members = tops.join(_won_by_account(tables), F.col("node") == F.col("account"), "left")
    return members.groupBy(F.col("top").alias("top_account")).agg(
        F.count(F.lit(1)).alias("member_accounts"),
        F.coalesce(F.sum("won_revenue"), F.lit(0.0)).alias("won_revenue"),
        F.coalesce(F.sum("won_deals"), F.lit(0)).cast("long").alias("won_deals"),
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each input table and each stage of cleaning and forecasting."""
    tables = load_crm_tables(spark, data_dir)
    master = build_master(tables).drop(ROW_KEY)
    stages = [
        (name, tables.raw(name), len(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").columns))
        for name in ("sales_pipeline", "sales_teams", "products", "accounts")
    ]
    closed = closed_deals_query(spark, data_dir)
    monthly = forecast_features_from_master(master)
    stages += [
        ("closed_deals", closed, len(closed.columns)),
        ("master", master, len(master.columns)),
        ("won_deals", master.where(_won()), len(master.columns)),
        ("monthly_features", monthly, len(monthly.columns)),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count", F.lit(ncols).cast("int").alias("column_count")
        )
        for name, df, ncols in stages
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the exact reports above.

HEADLINE_KPIS_SQL = over_master(
    """
SELECT count(*) AS deals, count(*) FILTER (WHERE is_won = 1) AS won_deals,
       count(*) FILTER (WHERE is_won = 0) AS lost_deals,
       round_even(avg(is_won) * 100 * 10, 0) / 10 AS win_pct,
       sum(close_value) FILTER (WHERE is_won = 1) AS won_revenue
FROM master
"""
)

ENGAGE_COHORT_WIN_RATES_SQL = over_master(
    f"""
SELECT strftime(engage_date, '%Y-%m') AS engage_yearmonth, count(*) AS deals,
       CAST(sum(is_won) AS BIGINT) AS won_deals,
       {pct_scaled_sql('sum(is_won)', 'count(*)')} AS win_rate_pct,
       CAST(median(deal_duration_days) AS DOUBLE) AS median_duration_days
FROM master WHERE engage_date IS NOT NULL GROUP BY 1
"""
)

QUARTERLY_REVENUE_SQL = over_master(
    """
SELECT close_year, close_quarter, sum(close_value) AS won_revenue, count(*) AS won_deals,
       sum(close_value) / count(*) AS avg_deal_value
FROM master WHERE is_won = 1 AND close_year IS NOT NULL GROUP BY close_year, close_quarter
"""
)

MANAGER_ROLLUP_SQL = over_master(
    f"""
SELECT manager, regional_office, count(DISTINCT sales_agent) AS agents, count(*) AS deals,
       CAST(sum(is_won) AS BIGINT) AS won_deals,
       {pct_scaled_sql('sum(is_won)', 'count(*)')} AS win_rate_pct,
       sum(CASE WHEN is_won = 1 THEN close_value ELSE 0.0 END) AS won_revenue
FROM master WHERE manager IS NOT NULL AND regional_office IS NOT NULL
GROUP BY manager, regional_office
"""
)

SECTOR_WIN_RATES_SQL = over_master(
    f"""
SELECT sector, count(*) AS deals, CAST(sum(is_won) AS BIGINT) AS won_deals,
       {pct_scaled_sql('sum(is_won)', 'count(*)')} AS win_rate_pct,
       sum(CASE WHEN is_won = 1 THEN close_value ELSE 0.0 END) AS won_revenue
FROM master WHERE sector IS NOT NULL GROUP BY sector
"""
)

TOP_ACCOUNTS_BY_REVENUE_SQL = over_master(
    """
SELECT CAST(row_number() OVER (ORDER BY won_revenue DESC, account) AS INTEGER) AS rank,
       account, won_revenue, won_deals
FROM (SELECT account, sum(close_value) AS won_revenue, count(*) AS won_deals FROM master
      WHERE is_won = 1 AND account <> 'Unknown' GROUP BY account)
ORDER BY won_revenue DESC, account LIMIT 20
"""
)

AGENT_REVENUE_RANK_SQL = over_master(
    """
SELECT regional_office, sales_agent, won_revenue,
       CAST(rank() OVER (PARTITION BY regional_office ORDER BY won_revenue DESC) AS INTEGER)
         AS office_rank
FROM (SELECT regional_office, sales_agent,
             sum(CASE WHEN is_won = 1 THEN close_value ELSE 0.0 END) AS won_revenue
      FROM master WHERE sales_agent IS NOT NULL AND regional_office IS NOT NULL
      GROUP BY regional_office, sales_agent)
"""
)

MONTHLY_REVENUE_GROWTH_SQL = over_master(
    """
, months AS (SELECT close_yearmonth, sum(close_value) AS total_revenue FROM master
             WHERE is_won = 1 AND close_yearmonth IS NOT NULL GROUP BY close_yearmonth),
shifted AS (SELECT m.*,
   strftime(CAST(close_yearmonth || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS pm,
   strftime(CAST(close_yearmonth || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m') AS py
   FROM months m)
SELECT s.close_yearmonth, s.total_revenue,
       p.total_revenue AS prev_month_revenue,
       round_even(100.0::DOUBLE * (s.total_revenue - p.total_revenue)
                  / NULLIF(p.total_revenue, 0) * 10, 0) / 10 AS mom_growth_pct,
       y.total_revenue AS prev_year_revenue,
       round_even(100.0::DOUBLE * (s.total_revenue - y.total_revenue)
                  / NULLIF(y.total_revenue, 0) * 10, 0) / 10 AS yoy_growth_pct
FROM shifted s
LEFT JOIN months p ON p.close_yearmonth = s.pm
LEFT JOIN months y ON y.close_yearmonth = s.py
ORDER BY s.close_yearmonth
"""
)

PRODUCT_MONTHLY_REVENUE_SQL = over_master(
    """
SELECT product, close_yearmonth, won_revenue, won_deals,
       round_even(100.0::DOUBLE * won_revenue
                  / NULLIF(sum(won_revenue) OVER (PARTITION BY close_yearmonth), 0) * 10, 0) / 10
         AS month_share_pct
FROM (SELECT product, close_yearmonth, sum(close_value) AS won_revenue, count(*) AS won_deals
      FROM master
      WHERE is_won = 1 AND close_yearmonth IS NOT NULL AND product IS NOT NULL
      GROUP BY product, close_yearmonth)
"""
)

DISTINCT_PRODUCTS_AND_YEARS_SQL = over_master(
    """
SELECT DISTINCT 'product' AS kind, product AS value FROM master WHERE product IS NOT NULL
UNION
SELECT DISTINCT 'year', lpad(CAST(close_year AS VARCHAR), 4, '0') FROM master
WHERE close_year IS NOT NULL
"""
)

PRODUCT_DURATION_STATS_SQL = over_master(
    """
SELECT product, count(*) AS deals, count(deal_duration_days) AS timed_deals,
       CAST(median(deal_duration_days) AS DOUBLE) AS median_days,
       avg(deal_duration_days) AS mean_days
FROM joined WHERE product IS NOT NULL GROUP BY product
"""
)

FIRST_SEEN_VALUES_SQL = over_master(
    """
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first, value)
                         AS INTEGER) AS position, value
FROM (
  SELECT 'sales_agent' AS column_name, sales_agent AS value, min(opportunity_id) AS first
  FROM master WHERE opportunity_id IS NOT NULL AND sales_agent IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'close_yearmonth', close_yearmonth, min(opportunity_id) FROM master
  WHERE opportunity_id IS NOT NULL AND close_yearmonth IS NOT NULL GROUP BY 2)
QUALIFY position <= 4
"""
)

STAGE_PROFILE_SQL = over_master(
    f"""
, {monthly_features_sql()}
SELECT 'sales_pipeline' AS stage, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count
FROM sales_pipeline
UNION ALL SELECT 'sales_teams', count(*), 3 FROM sales_teams
UNION ALL SELECT 'products', count(*), 3 FROM products
UNION ALL SELECT 'accounts', count(*), 7 FROM accounts
UNION ALL SELECT 'closed_deals', count(*), 8 FROM closed
UNION ALL SELECT 'master', count(*), 25 FROM master
UNION ALL SELECT 'won_deals', count(*), 25 FROM master WHERE is_won = 1
UNION ALL SELECT 'monthly_features', count(*), 10 FROM features
"""
)
