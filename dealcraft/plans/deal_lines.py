"""Queries over the raw deal lines and dimension tables, before the master join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.functions import DATE_SHIFT_DAYS, parse_day_first, product_key
from dealcraft.operators.cleaning import assign_office_city, clean_accounts, closed_deals, with_deal_dates
from dealcraft.operators.recode import name_lookup
from dealcraft.plans.master import recoded_products
from dealcraft.plans.master_sql import LOOKUPS_SQL, date_sql, key_sql
from dealcraft.sources.tables import CRM_SCHEMAS, load_crm_tables

PIPELINE_COLUMNS = tuple(f.name for f in CRM_SCHEMAS["sales_pipeline"].fields)


def closed_deals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed deal lines (exactly Won or Lost) with a usable value, account filled."""
    tables = load_crm_tables(spark, data_dir)
    return closed_deals(tables.raw("sales_pipeline")).select(*PIPELINE_COLUMNS)


def current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of each deal: no repeated lines, no open copies of closed deals."""
    return current_lines(load_crm_tables(spark, data_dir).raw("sales_pipeline"))


def current_lines(exported: DataFrame) -> DataFrame:
    """Distinct deal lines, without open ones of deals that have since closed."""
    lines = exported.select(*PIPELINE_COLUMNS).distinct()
    closed = F.coalesce(F.col("deal_stage").isin("Won", "Lost"), F.lit(False))
    ids = exported.where(closed).select("opportunity_id").distinct()  # not the whole lines again
    still_open = lines.where(~closed).join(ids, "opportunity_id", "left_anti")
    return lines.where(closed).unionByName(still_open).select(*PIPELINE_COLUMNS)


CURRENT_DEALS_SQL = """
SELECT DISTINCT * FROM sales_pipeline AS line
WHERE coalesce(deal_stage IN ('Won', 'Lost'), false) OR NOT EXISTS (
  SELECT 1 FROM sales_pipeline AS other
  WHERE other.opportunity_id = line.opportunity_id AND other.deal_stage IN ('Won', 'Lost'))
"""


def deal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal line's parsed, shifted dates, duration, close month and quarter."""
    tables = load_crm_tables(spark, data_dir)
    return with_deal_dates(tables.raw("sales_pipeline")).select(
        "opportunity_id",
        "engage_date",
        "close_date",
        "deal_duration_days",
        "close_yearmonth",
        "close_quarter",
    )


def product_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct product text on deals: its key, display name, catalog match, lines.

    Lines are counted per text first (a partial aggregate), so only one row per distinct
    text meets the name map and the catalog.
    """
    tables = load_crm_tables(spark, data_dir)
    texts = (
        tables.sales_pipeline.where(F.col("product").isNotNull())
        .groupBy(F.col("product").alias("raw_product"))
        .agg(F.count(F.lit(1)).alias("deal_lines"))
        .withColumn("product_key", product_key("raw_product"))
    )
    lookup = name_lookup(tables.name_map, "product").select(
        F.col("source_name").alias("_src"), F.col("target_name").alias("_dst")
    )
    named = texts.join(lookup, F.col("product_key") == F.col("_src"), "left").withColumn(
        "display_name", F.coalesce("_dst", "product_key")
    )
    catalog = recoded_products(tables).where(F.col("product").isNotNull()).select(
        F.col("product").alias("_catalog_name")
    ).distinct()
    matched = named.join(catalog, F.col("display_name") == F.col("_catalog_name"), "left")
    return matched.select(
        "raw_product",
        "product_key",
        "display_name",
        F.col("_catalog_name").isNotNull().alias("matched"),
        F.col("deal_lines").cast("long"),
    )


def recode_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agent and manager names on deals and teams with their recoded names."""
    tables = load_crm_tables(spark, data_dir)
    agents_on_deals = tables.sales_pipeline.select(
        F.lit("agent").alias("role"), F.col("sales_agent").alias("name")
    )
    agents_on_teams = tables.sales_teams.select(
        F.lit("agent").alias("role"), F.col("sales_agent").alias("name")
    )
    managers = tables.sales_teams.select(
        F.lit("manager").alias("role"), F.col("manager").alias("name")
    )
    names = (
        agents_on_deals.unionByName(agents_on_teams)
        .unionByName(managers)
        .where(F.col("name").isNotNull())
        .distinct()
    )
    lookup = (
        tables.name_map.where(F.col("kind").isin("agent", "manager"))
        .groupBy("kind", "source_name")
        .agg(F.min("target_name").alias("target_name"))
    )
    joined = names.join(
        lookup,
        (F.col("role") == F.col("kind")) & (F.col("name") == F.col("source_name")),
        "left",
    )
    return joined.select(
        "role", "name", F.coalesce("target_name", "name").alias("recoded_name")
    )


def account_office_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account line with a seeded, uniformly drawn office city."""
    tables = load_crm_tables(spark, data_dir)
    return assign_office_city(tables.accounts).select("account", "office_location")


def clean_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned account dimension: no parent column, fixed sector, drawn city."""
    tables = load_crm_tables(spark, data_dir)
    return clean_accounts(tables.accounts).select(
        "account", "sector", "year_established", "revenue", "employees", "office_location"
    )


def deal_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per stored deal stage: lines, distinct deals, valued lines, total value."""
    lines = load_crm_tables(spark, data_dir).raw("sales_pipeline")
    value = F.col("close_value")
    valued = value.isNotNull() & ~F.isnan(value)
    return lines.groupBy("deal_stage").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("opportunity_id").alias("distinct_deals"),
        F.count_if(valued).alias("valued_lines"),
        F.sum(F.when(valued, value)).alias("total_value"),
    )


def first_close_dates(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Sample check: the first ``count`` parseable close dates in opportunity id order.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged at the end, so only
    ``n`` rows per task ever leave the scan.
    """
    lines = load_crm_tables(spark, data_dir).raw("sales_pipeline")
    dated = lines.where(F.col("opportunity_id").isNotNull()).withColumn(
        "close_date", F.date_add(parse_day_first("close_date"), DATE_SHIFT_DAYS)
    )
    first = (
        dated.where(F.col("close_date").isNotNull())
        .select("opportunity_id", "close_date")
        .orderBy("opportunity_id", "close_date")
        .limit(count)
    )
    return with_position(first, ["opportunity_id", "close_date"]).select(
        "position", "opportunity_id", "close_date"
    )


def with_position(small: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of an already-limited result 1, 2, ... in ``order``."""
    return small.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


# Reference SQL (DuckDB, tables registered as views under their names), used by the
# tests to check the queries above.

CLOSED_DEALS_SQL = """
SELECT opportunity_id, sales_agent, product, coalesce(account, 'Unknown') AS account,
       deal_stage, engage_date, close_date, close_value
FROM sales_pipeline
WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0 AND NOT isnan(close_value)
"""

DEAL_DATES_SQL = f"""
SELECT opportunity_id, engage_date, close_date,
       CAST(CASE WHEN close_date - engage_date >= 0 THEN close_date - engage_date END AS INTEGER)
         AS deal_duration_days,
       strftime(close_date, '%Y-%m') AS close_yearmonth,
       CAST(quarter(close_date) AS INTEGER) AS close_quarter
FROM (SELECT opportunity_id, {date_sql('engage_date')} AS engage_date,
             {date_sql('close_date')} AS close_date
      FROM sales_pipeline)
"""

PRODUCT_KEY_MATCH_SQL = f"""
WITH {LOOKUPS_SQL},
texts AS (SELECT product AS raw_product, count(*) AS deal_lines FROM sales_pipeline
          WHERE product IS NOT NULL GROUP BY product),
named AS (SELECT t.raw_product, {key_sql('t.raw_product')} AS product_key, t.deal_lines
          FROM texts t),
shown AS (SELECT n.*, coalesce(pm.target_name, n.product_key) AS display_name
          FROM named n LEFT JOIN product_map pm ON n.product_key = pm.source_name),
catalog_names AS (
  SELECT DISTINCT coalesce(pm.target_name, p.pkey) AS name
  FROM (SELECT {key_sql('product')} AS pkey FROM products WHERE product IS NOT NULL) p
  LEFT JOIN product_map pm ON p.pkey = pm.source_name)
SELECT s.raw_product, s.product_key, s.display_name, c.name IS NOT NULL AS matched,
       s.deal_lines
FROM shown s LEFT JOIN catalog_names c ON s.display_name = c.name
"""

RECODE_PEOPLE_SQL = """
WITH names AS (
  SELECT 'agent' AS role, sales_agent AS name FROM sales_pipeline
  UNION SELECT 'agent', sales_agent FROM sales_teams
  UNION SELECT 'manager', manager FROM sales_teams),
lookup AS (SELECT kind, source_name, min(target_name) AS target_name FROM name_map
           GROUP BY kind, source_name)
SELECT n.role, n.name, coalesce(l.target_name, n.name) AS recoded_name
FROM names n LEFT JOIN lookup l ON l.kind = n.role AND l.source_name = n.name
WHERE n.name IS NOT NULL
"""

DEAL_STAGE_COUNTS_SQL = """
SELECT deal_stage, count(*) AS lines, count(DISTINCT opportunity_id) AS distinct_deals,
       count(*) FILTER (WHERE close_value IS NOT NULL AND NOT isnan(close_value)) AS valued_lines,
       sum(close_value) FILTER (WHERE close_value IS NOT NULL AND NOT isnan(close_value))
         AS total_value
FROM sales_pipeline GROUP BY deal_stage
"""

FIRST_CLOSE_DATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY opportunity_id, close_date) AS INTEGER) AS position,
       opportunity_id, close_date
FROM (SELECT opportunity_id, {date_sql('close_date')} AS close_date FROM sales_pipeline
      WHERE opportunity_id IS NOT NULL)
WHERE close_date IS NOT NULL
ORDER BY opportunity_id, close_date
LIMIT 3
"""
