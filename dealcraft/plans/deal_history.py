"""What happened to deals over time: how long they stay open, how many are open, and odd values.

All tables start from the current state of each deal, so that repeated lines and outdated open
copies don't count, and name products as the master does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.functions import is_valid_amount, product_key, year_month
from dealcraft.operators.cleaning import with_deal_dates
from dealcraft.operators.ranks import group_medians
from dealcraft.operators.recode import name_lookup, recode_column
from dealcraft.plans.deal_lines import CURRENT_DEALS_SQL, current_lines
from dealcraft.plans.master_sql import LOOKUPS_SQL, date_sql, key_sql
from dealcraft.sources.tables import load_crm_tables

CLOSED, OPEN = ("Won", "Lost"), "Engaging"
#: How many times the typical value, or what part of it, makes a deal unusual.
UNUSUAL_FACTOR = 10


def named_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals, with the display name of their product."""
    tables = load_crm_tables(spark, data_dir)
    lines = current_lines(tables.raw("sales_pipeline")).withColumn("product_key", product_key("product"))
    return recode_column(lines, "product", name_lookup(tables.name_map, "product"), key=F.col("product_key"))


def time_to_close_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and length in days: deals still at risk, closed ones, and shares since the start.

    Open deals count until the latest date of the export, instead of being left out, which
    would make deals look faster than they are (the Kaplan-Meier estimate).
    """
    deals = with_deal_dates(named_deals(spark, data_dir))
    latest = deals.agg(F.greatest(F.max("engage_date"), F.max("close_date"))).scalar()
    stage = F.col("deal_stage")
    days = F.when(stage.isin(*CLOSED), F.col("deal_duration_days")).when(
        stage == OPEN, F.datediff(latest, "engage_date")
    )
    lasting = deals.where("product is not null").select("product", "deal_stage", days.cast("int").alias("days"))
    # From here on there is one row per product and number of days.
    ended = lasting.where("days >= 0").groupBy("product", "days").agg(
        F.count("*").alias("n"), F.count_if(stage == "Won").alias("won"), F.count_if(stage == "Lost").alias("lost")
    )
    longer = Window.partitionBy("product").orderBy(F.desc("days"))
    at_risk = ended.withColumn("at_risk", F.sum("n").over(longer)).where("won + lost > 0")
    so_far = Window.partitionBy("product").orderBy("days")
    left = 1 - (F.col("won") + F.col("lost")) / F.col("at_risk")
    curve = at_risk.withColumn("open_share", F.product(left).over(so_far)).withColumn(
        "before", F.lag("open_share", 1, 1.0).over(so_far)
    )

    def share(closed: str):
        return F.sum(F.col(closed) / F.col("at_risk") * F.col("before")).over(so_far).alias(f"{closed}_share")

    return curve.select("product", "days", "at_risk", "won", "lost", "open_share", share("won"), share("lost"))


def month_end_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: deals engaged, won and lost, and those open at its end."""
    deals = with_deal_dates(named_deals(spark, data_dir)).where("product is not null and engage_date is not null")
    stage = F.col("deal_stage")
    closed = stage.isin(*CLOSED) & F.col("deal_duration_days").isNotNull()
    engaged = F.struct(year_month("engage_date").alias("month"), F.lit(OPEN).alias("event"))
    ended = F.struct(year_month("close_date").alias("month"), stage.alias("event"))
    events = deals.where(closed | (stage == OPEN)).select(
        "product", F.inline(F.when(closed, F.array(engaged, ended)).otherwise(F.array(engaged)))
    )
    event = F.col("event")
    months = events.groupBy("product", "month").agg(
        F.count_if(event == OPEN).alias("engaged"),
        F.count_if(event == "Won").alias("won"),
        F.count_if(event == "Lost").alias("lost"),
    )
    so_far = Window.partitionBy("product").orderBy("month")
    change = F.col("engaged") - F.col("won") - F.col("lost")
    return months.withColumn("open_deals", F.sum(change).over(so_far))


def unusual_deal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals worth ten times their product's median, or a tenth of it, or beyond."""
    won = named_deals(spark, data_dir).where(
        F.col("product").isNotNull() & (F.col("deal_stage") == "Won") & is_valid_amount("close_value")
    )
    typical = group_medians(won, "product", "close_value").withColumnRenamed("median", "typical_value")
    value, usual = F.col("close_value"), F.col("typical_value")
    unusual = (usual > 0) & ((value >= UNUSUAL_FACTOR * usual) | (UNUSUAL_FACTOR * value <= usual))
    return won.join(F.broadcast(typical), "product").where(unusual).select(  # one row per product
        "opportunity_id", "product", "close_value", "typical_value", (value / usual).alias("ratio")
    )


# Reference SQL (DuckDB) for the tables above.

_DEALS = f"""WITH {LOOKUPS_SQL}, now AS ({CURRENT_DEALS_SQL}),
deals AS (
  SELECT opportunity_id, deal_stage, close_value, coalesce(target_name, {key_sql('product')}) AS product,
         {date_sql('engage_date')} AS engaged, {date_sql('close_date')} AS closed
  FROM now LEFT JOIN product_map ON {key_sql('product')} = source_name)
"""

TIME_TO_CLOSE_CURVES_SQL = _DEALS + """,
lasting AS (
  SELECT product, deal_stage, CASE WHEN deal_stage IN ('Won', 'Lost') THEN closed - engaged
    ELSE (SELECT greatest(max(engaged), max(closed)) FROM deals) - engaged END AS days
  FROM deals WHERE product IS NOT NULL AND deal_stage IN ('Won', 'Lost', 'Engaging')),
steps AS (
  SELECT e.product, e.days, count(*) FILTER (l.days >= e.days) AS at_risk,
         count(*) FILTER (l.days = e.days AND l.deal_stage = 'Won') AS won,
         count(*) FILTER (l.days = e.days AND l.deal_stage = 'Lost') AS lost
  FROM (SELECT DISTINCT product, days FROM lasting WHERE days >= 0 AND deal_stage <> 'Engaging') e
  JOIN lasting l ON l.product = e.product GROUP BY ALL),
shares AS (SELECT *, product(1 - (won + lost) / at_risk) OVER (PARTITION BY product ORDER BY days) AS open_share FROM steps),
former AS (SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY product ORDER BY days) AS before FROM shares)
SELECT product, CAST(days AS INTEGER) AS days, at_risk, won, lost, open_share,
       sum(won / at_risk * before) OVER (PARTITION BY product ORDER BY days) AS won_share,
       sum(lost / at_risk * before) OVER (PARTITION BY product ORDER BY days) AS lost_share
FROM former
"""

MONTH_END_OPEN_DEALS_SQL = _DEALS + """,
counted AS (
  SELECT product, deal_stage, strftime(engaged, '%Y-%m') AS first_month,
         CASE WHEN deal_stage <> 'Engaging' THEN strftime(closed, '%Y-%m') END AS last_month
  FROM deals WHERE product IS NOT NULL AND engaged IS NOT NULL
    AND (deal_stage = 'Engaging' OR deal_stage IN ('Won', 'Lost') AND closed >= engaged)),
months AS (SELECT product, first_month AS month FROM counted
           UNION SELECT product, last_month FROM counted WHERE last_month IS NOT NULL)
SELECT m.product, m.month, count(*) FILTER (first_month = month) AS engaged,
       count(*) FILTER (last_month = month AND deal_stage = 'Won') AS won,
       count(*) FILTER (last_month = month AND deal_stage = 'Lost') AS lost,
       count(*) FILTER (first_month <= month AND (last_month IS NULL OR last_month > month)) AS open_deals
FROM months m JOIN counted c ON c.product = m.product GROUP BY m.product, m.month
"""

UNUSUAL_DEAL_VALUES_SQL = _DEALS + """,
won AS (SELECT *, median(close_value) OVER (PARTITION BY product) AS typical_value FROM deals
        WHERE product IS NOT NULL AND deal_stage = 'Won' AND close_value >= 0 AND NOT isnan(close_value))
SELECT opportunity_id, product, close_value, typical_value, close_value / typical_value AS ratio
FROM won WHERE typical_value > 0 AND (close_value >= 10 * typical_value OR 10 * close_value <= typical_value)
"""
