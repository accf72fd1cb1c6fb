"""Data-quality audits of the CRM exports, run before (or beside) cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import product_key
from dealcraft.operators.cleaning import closed_deals
from dealcraft.operators.quality import (
    LINE_CHECKS,
    REFERENCE_CHECKS,
    failed_checks,
    line_check_columns,
    line_digest,
    repeated_lines,
    with_reference_checks,
)
from dealcraft.operators.recode import name_lookup, recode_column
from dealcraft.plans.master import recoded_deal_lines, recoded_products, recoded_teams
from dealcraft.plans.master_sql import DEAL_LINES_SQL, DIMENSIONS_SQL, LOOKUPS_SQL, key_sql
from dealcraft.plans.runs import run_folder
from dealcraft.sources.outputs import write_parquet_table
from dealcraft.sources.tables import CRM_SCHEMAS, CrmTables, load_crm_tables

PIPELINE_COLUMNS = tuple(f.name for f in CRM_SCHEMAS["sales_pipeline"].fields)
QUALITY_CHECKS = (
    "null_opportunity_id",
    "repeated_line",
    "unknown_stage",
    "bad_engage_date",
    "bad_close_date",
    "closed_without_value",
    "negative_value",
    "close_before_engage",
    "unknown_agent",
    "unknown_product",
    "unknown_account",
)


def _display_names(tables: CrmTables, lines: DataFrame) -> DataFrame:
    """Add each line's product display name (normalised key, then recoded)."""
    keyed = lines.withColumn("display_name", product_key("product"))
    return recode_column(keyed, "display_name", name_lookup(tables.name_map, "product"))


def checked_lines(tables: CrmTables) -> DataFrame:
    """Raw deal lines with one boolean column per check (``repeated_line`` excepted)."""
    lines = _display_names(tables, tables.raw("sales_pipeline")).withColumns(line_check_columns())
    agents = tables.sales_teams.select(F.col("sales_agent").alias("key"))
    products = recoded_products(tables).select(F.col("product").alias("key"))
    accounts = tables.accounts.select(F.col("account").alias("key"))
    return with_reference_checks(lines, agents, products, accounts)


def deal_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing each validation check; every check has a row."""
    tables = load_crm_tables(spark, data_dir)
    flags = checked_lines(tables)
    per_check = flags.agg(
        *[F.count_if(F.col(c)).alias(c) for c in LINE_CHECKS + REFERENCE_CHECKS]
    )
    repeats = repeated_lines(tables.raw("sales_pipeline"), PIPELINE_COLUMNS)
    wide = per_check.withColumn("repeated_line", repeats.scalar())
    return wide.unpivot([], list(QUALITY_CHECKS), "check_name", "failing_lines").select(
        "check_name", F.col("failing_lines").cast("long")
    )


def quarantine_split(tables: CrmTables) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with ``reasons``); every line lands in exactly one."""
    lines = tables.raw("sales_pipeline").withColumns(line_check_columns())
    tagged = lines.withColumn("reasons", failed_checks(LINE_CHECKS))
    bad = F.size("reasons") > 0
    valid = tagged.where(~bad).select(*PIPELINE_COLUMNS)
    quarantined = tagged.where(bad).select(*PIPELINE_COLUMNS, "reasons")
    return valid, quarantined


def write_quarantine(spark: SparkSession, tables: CrmTables, output_dir: str) -> tuple[str, str]:
    """Write valid and quarantined lines to two tables; return their paths."""
    valid, quarantined = quarantine_split(tables)
    base = output_dir.rstrip("/")
    write_parquet_table(valid, f"{base}/valid_deal_lines")
    write_parquet_table(quarantined, f"{base}/quarantined_deal_lines")
    return f"{base}/valid_deal_lines", f"{base}/quarantined_deal_lines"


def quarantine_bad_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined deal lines with the checks they fail (valid ones written beside)."""
    tables = load_crm_tables(spark, data_dir)
    _, quarantined = write_quarantine(spark, tables, run_folder(spark, "quarantine_bad_deals"))
    return spark.read.parquet(quarantined)


def duplicate_deal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal ids on two or more lines, with line and distinct-version counts and stages.

    Identical lines are first collapsed with a count (map-side), so a deal repeated many
    times costs one row per task and version before the per-id shuffle. Lines are compared by
    digests, so that tasks hold and send less than whole lines.
    """
    lines = load_crm_tables(spark, data_dir).raw("sales_pipeline")
    digests = line_digest(PIPELINE_COLUMNS)
    versions = (
        lines.where(F.col("opportunity_id").isNotNull())
        .select("opportunity_id", "deal_stage", *[d.alias(name) for name, d in digests.items()])
        .groupBy("opportunity_id", "deal_stage", *digests)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = versions.groupBy("opportunity_id").agg(
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("deal_stage")).alias("stages"),
    )
    return per_id.where(F.col("lines") >= 2).select(
        "opportunity_id", F.col("lines").cast("long"), F.col("versions").cast("long"), "stages"
    )


def _unmatched(lines: DataFrame, key: str, known: DataFrame, null_safe: bool, name: str) -> DataFrame:
    keys = known.select(F.col(key).alias("_known")).distinct()
    cond = F.col(key).eqNullSafe(F.col("_known")) if null_safe else F.col(key) == F.col("_known")
    missing = lines.select(key).join(keys, cond, "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("unmatched_lines"),
        (F.count_distinct(key) + F.max(F.when(F.col(key).isNull(), 1).otherwise(0)))
        .alias("unmatched_keys"),
    ).select(
        F.lit(name).alias("dimension"),
        F.col("unmatched_lines").cast("long"),
        F.coalesce(F.col("unmatched_keys"), F.lit(0)).cast("long").alias("unmatched_keys"),
    )


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed deals whose agent, product or account finds no dimension row."""
    tables = load_crm_tables(spark, data_dir)
    closed = closed_deals(recoded_deal_lines(tables))
    team = _unmatched(closed, "sales_agent", recoded_teams(tables), True, "team")
    product = _unmatched(closed, "product", recoded_products(tables), True, "product")
    account = _unmatched(closed, "account", tables.accounts, False, "account")
    return team.unionByName(product).unionByName(account)


def _conflicts(df: DataFrame, key: str, name: str) -> DataFrame:
    columns = [c for c in df.columns if not c.startswith("_")]
    versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("lines") >= 2).select(
        F.lit(name).alias("table_name"),
        F.col(key).alias("key_value"),
        F.col("lines").cast("long"),
        F.col("versions").cast("long"),
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys on several dimension lines, which would repeat deals in the master."""
    tables = load_crm_tables(spark, data_dir)
    teams = recoded_teams(tables).drop("_line")
    products = recode_column(
        tables.products.withColumn("_key", product_key("product")),
        "product",
        name_lookup(tables.name_map, "product"),
        key=F.col("_key"),
    ).drop("_line", "_key")
    accounts = tables.raw("accounts")
    return (
        _conflicts(teams, "sales_agent", "sales_teams")
        .unionByName(_conflicts(products, "product", "products"))
        .unionByName(_conflicts(accounts, "account", "accounts"))
    )


# Reference SQL (DuckDB) for the exact audits above.

DEAL_QUALITY_REPORT_SQL = f"""
WITH {LOOKUPS_SQL},
{DEAL_LINES_SQL},
{DIMENSIONS_SQL},
flags AS (
  SELECT d.*,
    d.opportunity_id IS NULL AS null_opportunity_id,
    coalesce(d.deal_stage NOT IN ('Won', 'Lost', 'Engaging', 'Prospecting'), true) AS unknown_stage,
    d.engage_text IS NOT NULL AND d.engage_date IS NULL AS bad_engage_date,
    d.close_text IS NOT NULL AND d.close_date IS NULL AS bad_close_date,
    d.deal_stage IN ('Won', 'Lost') AND (d.close_value IS NULL OR isnan(d.close_value))
      AS closed_without_value,
    coalesce(d.close_value < 0, false) AS negative_value,
    coalesce(d.close_date < d.engage_date, false) AS close_before_engage,
    d.raw_agent IS NOT NULL AND d.raw_agent NOT IN
      (SELECT sales_agent FROM sales_teams WHERE sales_agent IS NOT NULL) AS unknown_agent,
    d.raw_product IS NOT NULL AND d.product NOT IN
      (SELECT product FROM catalog WHERE product IS NOT NULL) AS unknown_product,
    d.account IS NOT NULL AND d.account NOT IN (SELECT account FROM accounts) AS unknown_account
  FROM deal_lines d),
repeats AS (
  SELECT coalesce(sum(copies - 1), 0) AS n FROM (
    SELECT count(*) AS copies FROM sales_pipeline
    GROUP BY opportunity_id, sales_agent, product, account, deal_stage, engage_date,
             close_date, close_value))
SELECT check_name, CAST(failing_lines AS BIGINT) AS failing_lines FROM (
  SELECT count(*) FILTER (WHERE null_opportunity_id) AS null_opportunity_id,
         (SELECT n FROM repeats) AS repeated_line,
         count(*) FILTER (WHERE unknown_stage) AS unknown_stage,
         count(*) FILTER (WHERE bad_engage_date) AS bad_engage_date,
         count(*) FILTER (WHERE bad_close_date) AS bad_close_date,
         count(*) FILTER (WHERE closed_without_value) AS closed_without_value,
         count(*) FILTER (WHERE negative_value) AS negative_value,
         count(*) FILTER (WHERE close_before_engage) AS close_before_engage,
         count(*) FILTER (WHERE unknown_agent) AS unknown_agent,
         count(*) FILTER (WHERE unknown_product) AS unknown_product,
         count(*) FILTER (WHERE unknown_account) AS unknown_account
  FROM flags)
UNPIVOT (failing_lines FOR check_name IN (null_opportunity_id, repeated_line, unknown_stage,
  bad_engage_date, bad_close_date, closed_without_value, negative_value, close_before_engage,
  unknown_agent, unknown_product, unknown_account))
"""

DUPLICATE_DEAL_REPORT_SQL = """
SELECT opportunity_id, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT deal_stage) FILTER (WHERE deal_stage IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS stages
FROM (SELECT opportunity_id, deal_stage, count(*) AS copies FROM sales_pipeline
      WHERE opportunity_id IS NOT NULL
      GROUP BY opportunity_id, sales_agent, product, account, deal_stage, engage_date,
               close_date, close_value)
GROUP BY opportunity_id HAVING sum(copies) >= 2
"""

ORPHAN_KEYS_REPORT_SQL = f"""
WITH {LOOKUPS_SQL},
{DEAL_LINES_SQL},
{DIMENSIONS_SQL},
closed AS (SELECT sales_agent, product, coalesce(account, 'Unknown') AS account FROM deal_lines
           WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0 AND NOT isnan(close_value)),
team_miss AS (SELECT sales_agent AS k FROM closed c WHERE NOT EXISTS
              (SELECT 1 FROM teams t WHERE t.sales_agent IS NOT DISTINCT FROM c.sales_agent)),
product_miss AS (SELECT product AS k FROM closed c WHERE NOT EXISTS
                 (SELECT 1 FROM catalog p WHERE p.product IS NOT DISTINCT FROM c.product)),
account_miss AS (SELECT account AS k FROM closed c WHERE NOT EXISTS
                 (SELECT 1 FROM accounts a WHERE a.account = c.account))
SELECT 'team' AS dimension, count(*) AS unmatched_lines,
       count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS unmatched_keys
FROM team_miss
UNION ALL SELECT 'product', count(*),
       count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) FROM product_miss
UNION ALL SELECT 'account', count(*),
       count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) FROM account_miss
"""

DIMENSION_KEY_CONFLICTS_SQL = f"""
WITH {LOOKUPS_SQL},
teams AS (
  SELECT coalesce(am.target_name, t.sales_agent) AS sales_agent,
         coalesce(mm.target_name, t.manager) AS manager, t.regional_office
  FROM sales_teams t
  LEFT JOIN agent_map am ON t.sales_agent = am.source_name
  LEFT JOIN manager_map mm ON t.manager = mm.source_name),
prods AS (
  SELECT coalesce(pm.target_name, p.pkey) AS product, p.series, p.sales_price
  FROM (SELECT *, {key_sql('product')} AS pkey FROM products) p
  LEFT JOIN product_map pm ON p.pkey = pm.source_name),
tv AS (SELECT sales_agent AS k, count(*) AS copies FROM teams
       GROUP BY sales_agent, manager, regional_office),
pv AS (SELECT product AS k, count(*) AS copies FROM prods GROUP BY product, series, sales_price),
av AS (SELECT account AS k, count(*) AS copies FROM accounts
       GROUP BY account, sector, year_established, revenue, employees, office_location,
                subsidiary_of)
SELECT 'sales_teams' AS table_name, k AS key_value, CAST(sum(copies) AS BIGINT) AS lines,
       count(*) AS versions FROM tv GROUP BY k HAVING sum(copies) >= 2
UNION ALL
SELECT 'products', k, CAST(sum(copies) AS BIGINT), count(*) FROM pv GROUP BY k
HAVING sum(copies) >= 2
UNION ALL
SELECT 'accounts', k, CAST(sum(copies) AS BIGINT), count(*) FROM av GROUP BY k
HAVING sum(copies) >= 2
"""
