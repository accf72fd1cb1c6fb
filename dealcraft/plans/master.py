"""The closed-deal master table.

From the five CRM exports to one row per closed deal line (and per matching dimension
line), in this order, because the order is part of the result:

1. parse day-first dates and move them ``date_shift_days`` later;
2. recode agent and manager names and product keys through ``name_map``;
3. keep closed deals with a usable value, filling a missing account with 'Unknown';
4. clean accounts (sector text, office city) and drop the parent column;
5. left-join teams, products and accounts; a deal without an agent or a product matches
   dimension lines without one;
6. derive duration, close-date parts, discount rate, the won flag and each agent's win
   rate over master rows;
7. fill gaps in five columns with their exact medians over master rows;
8. convert amounts from USD to rupees and round them.

The discount is taken before prices are filled, so a deal of an unknown product has
discount 0 and then the median price. Medians are weighted by master row.

Every master row also carries ``_row_key``: the identities of the deal line and of the
dimension lines it joined. It is unique per row even when lines repeat, and lets later
jobs draw reproducible per-row splits without depending on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import (
    DATE_SHIFT_DAYS,
    clip,
    nan_to_null,
    product_key,
    round_half_even,
)
from dealcraft.operators.cleaning import (
    CLOSED_STAGES,
    OFFICE_CITIES,
    OFFICE_CITY_SEED,
    clean_accounts,
    closed_deals,
    with_deal_dates,
    won_flag,
)
from dealcraft.operators.lineage import broadcast_if_small, broadcast_lines, cut_lineage, stored_copy
from dealcraft.operators.ranks import exact_medians
from dealcraft.operators.recode import name_lookup, recode_column
from dealcraft.plans.master_sql import over_master
from dealcraft.sources.tables import LINE_ID, CrmTables, load_crm_tables

# US dollars to Indian rupees, the rate all amounts in the master are converted with.
USD_TO_INR = 83.0

# Columns whose gaps are filled with their exact median over master rows.
IMPUTED_COLUMNS = ("deal_duration_days", "revenue", "employees", "sales_price", "discount_rate")

MASTER_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
    "manager",
    "regional_office",
    "series",
    "sales_price",
    "sector",
    "year_established",
    "revenue",
    "employees",
    "office_location",
    "deal_duration_days",
    "close_month",
    "close_year",
    "close_quarter",
    "close_yearmonth",
    "discount_rate",
    "is_won",
    "agent_win_rate",
)

ROW_KEY = "_row_key"


@dataclass(frozen=True)
class MasterSettings:
    """Knobs of the cleaning job; the defaults are the production settings."""

    date_shift_days: int = DATE_SHIFT_DAYS
    usd_to_inr: float = USD_TO_INR
    closed_stages: tuple[str, ...] = CLOSED_STAGES
    office_cities: tuple[str, ...] = OFFICE_CITIES
    office_city_seed: int = OFFICE_CITY_SEED


DEFAULT_SETTINGS = MasterSettings()


def recoded_deal_lines(tables: CrmTables, settings: MasterSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All deal lines with dates parsed and shifted, agents recoded and products renamed.

    ``product_key`` keeps the normalised key; ``product`` is its display name.
    """
    agents = name_lookup(tables.name_map, "agent")
    products = name_lookup(tables.name_map, "product")
    lines = tables.sales_pipeline.withColumn("product_key", product_key("product"))
    lines = recode_column(lines, "sales_agent", agents)
    lines = recode_column(lines, "product", products, key=F.col("product_key"))
    return with_deal_dates(lines, settings.date_shift_days)


def recoded_teams(tables: CrmTables) -> DataFrame:
    """Sales teams with agent and manager names recoded."""
    teams = recode_column(tables.sales_teams, "sales_agent", name_lookup(tables.name_map, "agent"))
    if "manager" not in teams.columns:
        return teams
    return recode_column(teams, "manager", name_lookup(tables.name_map, "manager"))


def recoded_products(tables: CrmTables) -> DataFrame:
    """Product catalog keyed by display name (normalised key, then recoded)."""
    catalog = tables.products.withColumn("product_key", product_key("product"))
    catalog = recode_column(
        catalog, "product", name_lookup(tables.name_map, "product"), key=F.col("product_key")
    )
    return catalog.withColumn("sales_price", nan_to_null("sales_price"))


def cleaned_accounts(tables: CrmTables, settings: MasterSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Account dimension after cleaning, with amounts' NaN read as missing."""
    accounts = clean_accounts(tables.accounts, settings.office_cities, settings.office_city_seed)
    return accounts.withColumns(
        {"revenue": nan_to_null("revenue"), "employees": nan_to_null("employees")}
    )


def _single_lines(dimension: DataFrame, key: str) -> DataFrame:
    """One line per key, with the smallest value of each other column."""
    return dimension.groupBy(key).agg(*[F.min(c).alias(c) for c in dimension.columns if c != key])


def joined_deals(
    tables: CrmTables,
    settings: MasterSettings = DEFAULT_SETTINGS,
    with_accounts: bool = True,
    repeat: bool = True,
) -> DataFrame:
    """Closed deals joined to their dimensions, with derived features, before gap filling.

    Amounts are still in USD. Columns are those of the master plus ``_row_key``. Without
    accounts, their columns are null and a deal isn't repeated for each line of its account.
    Unless they ``repeat``, deals join one line of each dimension at most.
    """
    deals = closed_deals(recoded_deal_lines(tables, settings), settings.closed_stages)

    teams = recoded_teams(tables).withColumnsRenamed({"sales_agent": "_team_agent", LINE_ID: "_team_line"})
    catalog = recoded_products(tables).drop("product_key").withColumnsRenamed(
        {"product": "_catalog_product", LINE_ID: "_product_line"}
    )
    accounts = cleaned_accounts(tables, settings).select(
        F.col("account").alias("_account_key"),
        "sector",
        "year_established",
        "revenue",
        "employees",
        "office_location",
        F.col(LINE_ID).alias("_account_line"),
    )

    if not repeat:
        teams, catalog = _single_lines(teams, "_team_agent"), _single_lines(catalog, "_catalog_product")
        accounts = _single_lines(accounts, "_account_key")

    # Deals outnumber the lines of any dimension by far, so they stay where they are.
    teams = broadcast_lines(teams, tables.sales_teams)
    catalog = broadcast_lines(catalog, tables.products)
    if with_accounts:
        accounts = broadcast_lines(accounts, tables.accounts)

    joined = deals.join(teams, F.col("sales_agent").eqNullSafe(F.col("_team_agent")), "left").join(
        catalog, F.col("product").eqNullSafe(F.col("_catalog_product")), "left"
    )
    if with_accounts:
        joined = joined.join(accounts, F.col("account") == F.col("_account_key"), "left")
    else:
        joined = joined.withColumns({f.name: F.lit(None).cast(f.dataType) for f in accounts.schema})

    price = F.col("sales_price")
    discount = F.when(price > 0, (price - F.col("close_value")) / price).otherwise(F.lit(0.0))
    joined = joined.withColumns(
        {
            "deal_duration_days": F.col("deal_duration_days").cast("double"),
            "discount_rate": clip(discount, 0.0, 1.0),
            "is_won": won_flag(),
            ROW_KEY: F.struct(
                F.col(LINE_ID).alias("deal"),
                F.col("_team_line").alias("team"),
                F.col("_product_line").alias("product"),
                F.col("_account_line").alias("account"),
            ),
        }
    )
    return joined.select(*[c for c in MASTER_COLUMNS if c in joined.columns], ROW_KEY)


def agent_win_rates(deals: DataFrame) -> DataFrame:
    """Per non-null agent: master rows, wins and the win rate rounded to 2 places.

    A grouped aggregate (partial sums before the shuffle, so a dominant agent costs one
    small row per task) rather than a window over all deals of an agent.
    """
    stats = (
        deals.where(F.col("sales_agent").isNotNull())
        .groupBy("sales_agent")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("is_won").cast("long").alias("won_deals"))
    )
    return stats.withColumn(
        "agent_win_rate",
        round_half_even(F.col("won_deals").cast("double") / F.col("deals"), 2),
    )


def column_medians(deals: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """One row per column: its exact median over non-null values and the non-null count."""
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(c)["median"].alias("median"), F.col(c)["non_null"].alias("non_null"))
        for c in columns
    ]
    return exact_medians(deals, columns).select(F.inline(F.array(*rows)))


def build_master(
    tables: CrmTables,
    settings: MasterSettings = DEFAULT_SETTINGS,
    columns: tuple[str, ...] = MASTER_COLUMNS,
    with_accounts: bool = True,
    stored: bool = False,
) -> DataFrame:
    """The master table (its columns in order) plus ``_row_key``.

    A report names the ``columns`` it reads, so that medians and agent win rates are worked
    out only where they are needed. ``with_accounts`` is that of :func:`joined_deals`.

    The joined deals feed three branches (agent win rates, medians and the output). They
    stay a lazy plan rather than a stored copy, so a report that needs two columns scans
    two columns; each branch is pruned to what it uses. Jobs that need every column save
    the finished master once (see :mod:`dealcraft.plans.jobs`).

    Jobs that pass over the master several times have its deals ``stored`` first, so that the
    exports are parsed and joined once for all branches and passes.
    """
    deals = joined_deals(tables, settings, with_accounts)
    if stored:
        read = {*columns, ROW_KEY} | ({"sales_agent", "is_won"} if "agent_win_rate" in columns else set())
        deals = stored_copy(deals.select(*[c for c in deals.columns if c in read]))

    # One row per agent: computed first, then broadcast if its size allows, so the deals
    # are never shuffled by agent (one agent may own a large share of them).
    filled = deals
    if "agent_win_rate" in columns:
        rates = broadcast_if_small(agent_win_rates(deals).select("sales_agent", "agent_win_rate"))
        filled = deals.join(rates, "sales_agent", "left")

    # Exact medians as a single scalar subquery holding a struct: evaluated once, inlined as
    # a constant, with no join against the deals.
    gaps = [c for c in IMPUTED_COLUMNS if c in columns]
    if gaps:
        medians = exact_medians(deals, gaps).select(F.struct(*[F.col(c)["median"].alias(c) for c in gaps]))
        if stored:
            medians = cut_lineage(medians)
        filled = filled.withColumn("_medians", medians.scalar()).withColumns(
            {c: F.coalesce(F.col(c), F.col("_medians").getField(c)) for c in gaps}
        ).drop("_medians")

    rate = F.lit(settings.usd_to_inr)
    amounts = [c for c in ("close_value", "sales_price", "revenue") if c in filled.columns]
    converted = filled.withColumns({c: F.rint(F.col(c) * rate) for c in amounts})
    return converted.select(*[c for c in MASTER_COLUMNS if c in columns and c in converted.columns], ROW_KEY)


def column_medians_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the five gap-filled columns over master rows, in USD, before filling."""
    return column_medians(joined_deals(load_crm_tables(spark, data_dir)))


def agent_win_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's master rows, wins and win rate, as put on every master row."""
    return agent_win_rates(joined_deals(load_crm_tables(spark, data_dir)))


def require_master_columns(master: DataFrame, columns=("is_won",)) -> None:
    """Stop a downstream stage early when the master lacks a column it needs."""
    missing = [c for c in columns if c not in master.columns]
    if missing:
        raise ValueError(
            f"master table is missing {', '.join(missing)}; run the cleaning job first"
        )


# Reference SQL (DuckDB) for the queries above, built on the SQL statement of the master.

COLUMN_MEDIANS_SQL = over_master(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS median, "
        f"count({c}) AS non_null FROM joined"
        for c in IMPUTED_COLUMNS
    )
)

AGENT_WIN_RATES_SQL = over_master(
    """
SELECT sales_agent, count(*) AS deals, CAST(sum(is_won) AS BIGINT) AS won_deals,
       round_even(CAST(sum(is_won) AS DOUBLE) / count(*) * 100, 0) / 100 AS agent_win_rate
FROM joined WHERE sales_agent IS NOT NULL GROUP BY sales_agent
"""
)
