"""Deal lines whose agent, product or account isn't in the CRM: suggest or apply the listed name.

Names are compared like product keys, without case and blanks. A misspelt name is matched by
one edit: a character inserted, deleted or replaced, or two neighbours swapped. Two such names
always share a text that is left when each loses at most one character, so Spark finds them
by an equality join on those texts and never compares all names with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import product_key
from dealcraft.operators.lineage import broadcast_if_small
from dealcraft.plans.audits import checked_lines
from dealcraft.plans.deal_lines import PIPELINE_COLUMNS
from dealcraft.plans.master_sql import key_sql
from dealcraft.sources.tables import CrmTables, load_crm_tables

#: The dimension table that lists the names of each deal column.
LISTED_IN = {"sales_agent": "sales_teams", "product": "products", "account": "accounts"}


def _listed(tables: CrmTables, column: str) -> DataFrame:
    """Distinct names of a dimension, as listed and as compared."""
    names = getattr(tables, LISTED_IN[column]).select(F.col(column).alias("listed")).dropna().distinct()
    return names.withColumn("listed_key", product_key("listed"))


def key_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed agents and accounts that an unlisted name equals but for case and blanks."""
    tables = load_crm_tables(spark, data_dir)
    parts = []
    for dimension, column in (("team", "sales_agent"), ("account", "account")):
        listed = _listed(tables, column)
        used = tables.sales_pipeline.groupBy(F.col(column).alias("key_value")).agg(F.count("*").alias("deal_lines"))
        unknown = used.dropna(subset="key_value").join(listed, F.col("key_value") == F.col("listed"), "left_anti")
        alike = unknown.join(listed, product_key("key_value") == F.col("listed_key"))
        parts.append(
            alike.select(F.lit(dimension).alias("dimension"), "key_value", F.col("listed").alias("suggested_key"), "deal_lines")
        )
    return parts[0].unionByName(parts[1])


def _shortened(name: str) -> Column:
    """The name itself, and without each one of its characters."""
    text = F.col(name)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def _one_edit(a: str, b: str) -> Column:
    """Whether two different names are one edit apart."""
    x, y = F.col(a), F.col(b)
    places = F.when(F.length(x) > 1, F.sequence(F.lit(1), F.length(x) - 1)).otherwise(F.array().cast("array<int>"))
    swapped = F.exists(
        places,
        lambda i: F.concat(
            F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.lit(1)), F.substring(x, i, F.lit(1)),
            F.substring(x, i + 2, F.length(x)),
        )
        == y,
    )
    return (F.levenshtein(x, y) == 1) | ((F.length(x) == F.length(y)) & swapped)


def corrections(unknown: DataFrame, listed: DataFrame) -> DataFrame:
    """``name`` and the only ``listed`` name that is nearest to it, within one edit.

    ``unknown`` has a column ``name``; names with several nearest listed ones are left out.
    """
    names = unknown.dropna().distinct().withColumn("key", product_key("name"))
    met = names.withColumn("text", F.explode(_shortened("key"))).join(
        listed.withColumn("text", F.explode(_shortened("listed_key"))), "text"
    )
    edits = F.when(F.col("key") == F.col("listed_key"), 0).when(_one_edit("key", "listed_key"), 1)
    near = met.select("name", "key", "listed", "listed_key").distinct().withColumn("edits", edits).dropna(subset="edits")
    nearest = near.groupBy("name", "edits").agg(F.count("*").alias("n"), F.min("listed").alias("listed"))
    best = nearest.groupBy("name").agg(F.min_by(F.struct("n", "listed"), "edits").alias("best"))
    return best.where("best.n = 1").select("name", "best.listed")


def correct_deal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deal lines, with unlisted agents, products and accounts corrected where that is clear.

    ``corrected`` lists the columns that changed.
    """
    tables = load_crm_tables(spark, data_dir)
    checked = checked_lines(tables)
    lines = tables.raw("sales_pipeline")
    changed = []
    for column in LISTED_IN:
        unknown = checked.where(f"unknown_{column.removeprefix('sales_')}").select(F.col(column).alias("name"))
        found = corrections(unknown, _listed(tables, column)).select(
            F.col("name").alias(f"_{column}"), F.col("listed").alias(f"_{column}_listed")
        )
        # Few names need a correction, while one agent or product may have most of the lines.
        lines = lines.join(broadcast_if_small(found), F.col(column) == F.col(f"_{column}"), "left")
        changed.append(F.when(F.col(f"_{column}_listed").isNotNull(), F.lit(column)))
    names = {c: F.coalesce(f"_{c}_listed", c) for c in LISTED_IN}
    corrected = F.array_sort(F.array_compact(F.array(*changed)))
    return lines.withColumns({"corrected": corrected, **names}).select(*PIPELINE_COLUMNS, "corrected")


# Reference SQL (DuckDB) for the suggestions.

KEY_REPAIR_SUGGESTIONS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{dimension}' AS dimension, key_value, listed AS suggested_key, deal_lines
FROM (SELECT {column} AS key_value, count(*) AS deal_lines FROM sales_pipeline GROUP BY {column})
JOIN (SELECT DISTINCT {column} AS listed FROM {table}) ON {key_sql('key_value')} = {key_sql('listed')}
WHERE key_value NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)"""
    for dimension, column, table in (("team", "sales_agent", "sales_teams"), ("account", "account", "accounts"))
)
