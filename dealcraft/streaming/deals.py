"""Streaming versions of the deal-line jobs.

* ``monthly_revenue_stream`` and ``agent_leaderboard_stream`` keep running aggregates in
  the state store (one row per month or agent) and publish the whole, small result table
  after each micro-batch, replacing the previous copy. A re-run batch rewrites the same
  table, so the output stays exact across restarts; late lines with old dates update
  their month whenever they arrive.
* ``closed_deals_stream`` cleans each line on its own and appends it to a Parquet table;
  the file sink's commit log makes every micro-batch land exactly once.
* ``deal_dedup_stream`` keeps the ids it has seen in the state store and appends only the
  first line of each id. That state grows with the number of distinct ids; a RocksDB
  state store keeps it on local disk instead of executor memory on large streams.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealcraft.functions import is_valid_amount, product_key, shifted_day_first, year_month
from dealcraft.operators.cleaning import CLOSED_STAGES, closed_deals, with_deal_dates, won_flag
from dealcraft.operators.recode import name_lookup, recode_column
from dealcraft.plans.master_sql import DEAL_LINES_SQL, LOOKUPS_SQL, date_sql
from dealcraft.plans.runs import run_folder
from dealcraft.sources.outputs import path_exists, write_parquet_table
from dealcraft.sources.tables import (
    CRM_SCHEMAS,
    REQUIRED_COLUMNS,
    read_table,
    require_columns,
    typed,
)

PIPELINE_SCHEMA = CRM_SCHEMAS["sales_pipeline"]
USD_TO_INR = 83.0


def read_deal_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deal lines as a stream, from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(PIPELINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if not _is_dir(spark, path):
        # A single file: the stream source treats a plain path as its base folder, so
        # name the file through a one-file glob and let its folder be the base.
        path = f"{path[:-1]}[{path[-1]}]"
    try:
        arrived = spark.read.parquet(path).columns
    except AnalysisException:  # no file has arrived yet
        arrived = PIPELINE_SCHEMA.names
    require_columns(arrived, REQUIRED_COLUMNS["sales_pipeline"], "deal stream")
    return typed(reader.parquet(path), PIPELINE_SCHEMA)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _rupees(col: str = "close_value"):
    return F.rint(F.col(col) * F.lit(USD_TO_INR))


def monthly_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running won revenue (in rupees, rounded per line), lines and deals per close month."""
    close = shifted_day_first("close_date")
    won = lines.where(
        (F.col("deal_stage") == "Won") & is_valid_amount("close_value") & close.isNotNull()
    )
    return won.groupBy(year_month(close).alias("close_yearmonth")).agg(
        F.sum(_rupees()).alias("won_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count("opportunity_id").alias("deals"),
    )


def agent_leaderboard_updates(lines: DataFrame) -> DataFrame:
    """Running closed lines, won lines and won revenue per exact agent text."""
    closed = lines.where(
        F.col("deal_stage").isin(*CLOSED_STAGES)
        & is_valid_amount("close_value")
        & F.col("sales_agent").isNotNull()
    )
    won = F.col("deal_stage") == "Won"
    return closed.groupBy("sales_agent").agg(
        F.count(F.lit(1)).alias("closed_lines"),
        F.count_if(won).alias("won_lines"),
        F.sum(F.when(won, _rupees()).otherwise(F.lit(0.0))).alias("won_revenue"),
    )


def cleaned_closed_lines(lines: DataFrame, name_map: DataFrame) -> DataFrame:
    """Closed lines cleaned one by one: recoded agent, product display name, parsed and
    shifted dates, duration, close month, value in rupees and the won flag."""
    closed = closed_deals(lines)
    closed = recode_column(closed, "sales_agent", name_lookup(name_map, "agent"))
    closed = closed.withColumn("_key", product_key("product"))
    closed = recode_column(closed, "product", name_lookup(name_map, "product"), key=F.col("_key"))
    dated = with_deal_dates(closed)
    return dated.select(
        "opportunity_id",
        "sales_agent",
        "product",
        "account",
        "deal_stage",
        "engage_date",
        "close_date",
        "deal_duration_days",
        "close_yearmonth",
        _rupees().alias("close_value"),
        won_flag().alias("is_won"),
    )


def first_line_per_deal(lines: DataFrame) -> DataFrame:
    """The first arriving line of every non-null deal id."""
    return lines.where(F.col("opportunity_id").isNotNull()).dropDuplicates(["opportunity_id"])


def _publish_whole(output: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_parquet_table(batch, output)

    return publish


def monthly_revenue_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the monthly won-revenue stream, publishing the full table per batch."""
    return _complete_query(monthly_revenue_updates(lines), output, checkpoint, available_now)


def agent_leaderboard_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running agent leaderboard, publishing the full table per batch."""
    return _complete_query(agent_leaderboard_updates(lines), output, checkpoint, available_now)


def _complete_query(agg: DataFrame, output: str, checkpoint: str, available_now: bool):
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_publish_whole(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _append_query(df: DataFrame, output: str, checkpoint: str, available_now: bool):
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def closed_deals_stream(
    lines: DataFrame, name_map: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending cleaned closed lines to the Parquet table at ``output``."""
    return _append_query(cleaned_closed_lines(lines, name_map), output, checkpoint, available_now)


def deal_dedup_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending the first line of each deal id to the Parquet table at ``output``."""
    return _append_query(first_line_per_deal(lines), output, checkpoint, available_now)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has arrived."""
    query.awaitTermination()


def _result(spark: SparkSession, output: str, schema: str) -> DataFrame:
    if path_exists(spark, output):
        return spark.read.parquet(output)
    return spark.createDataFrame([], schema)


def _pipeline_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/sales_pipeline.parquet"


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue kept current by a stream over the deal lines."""
    run = run_folder(spark, "streaming_monthly_revenue")
    lines = read_deal_stream(spark, _pipeline_source(data_dir))
    run_until_caught_up(monthly_revenue_stream(lines, f"{run}/result", f"{run}/checkpoint"))
    return _result(
        spark, f"{run}/result", "close_yearmonth string, won_revenue double, lines long, deals long"
    )


def streaming_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-agent closed lines, won lines and won revenue from the deal stream."""
    run = run_folder(spark, "streaming_agent_leaderboard")
    lines = read_deal_stream(spark, _pipeline_source(data_dir))
    run_until_caught_up(agent_leaderboard_stream(lines, f"{run}/result", f"{run}/checkpoint"))
    return _result(
        spark,
        f"{run}/result",
        "sales_agent string, closed_lines long, won_lines long, won_revenue double",
    )


def streaming_closed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned closed deal lines appended by a stream over the deal lines."""
    run = run_folder(spark, "streaming_closed_deals")
    lines = read_deal_stream(spark, _pipeline_source(data_dir))
    name_map = read_table(spark, data_dir, "name_map", with_line_id=False)
    run_until_caught_up(closed_deals_stream(lines, name_map, f"{run}/result", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/result")


def streaming_deal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each deal id from the stream of deal lines."""
    run = run_folder(spark, "streaming_deal_dedup")
    lines = read_deal_stream(spark, _pipeline_source(data_dir))
    run_until_caught_up(deal_dedup_stream(lines, f"{run}/result", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/result")


# Reference SQL (DuckDB) for the final state of the streaming tables.

STREAMING_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(cd, '%Y-%m') AS close_yearmonth,
       sum(round_even(close_value * 83.0, 0)) AS won_revenue, count(*) AS lines,
       count(opportunity_id) AS deals
FROM (SELECT *, {date_sql('close_date')} AS cd FROM sales_pipeline)
WHERE deal_stage = 'Won' AND close_value >= 0 AND NOT isnan(close_value) AND cd IS NOT NULL
GROUP BY 1
"""

STREAMING_AGENT_LEADERBOARD_SQL = """
SELECT sales_agent, count(*) AS closed_lines,
       count(*) FILTER (WHERE deal_stage = 'Won') AS won_lines,
       sum(CASE WHEN deal_stage = 'Won' THEN round_even(close_value * 83.0, 0) ELSE 0.0 END)
         AS won_revenue
FROM sales_pipeline
WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0 AND NOT isnan(close_value)
  AND sales_agent IS NOT NULL
GROUP BY sales_agent
"""

STREAMING_CLOSED_DEALS_SQL = f"""
WITH {LOOKUPS_SQL},
{DEAL_LINES_SQL}
SELECT opportunity_id, sales_agent, product, coalesce(account, 'Unknown') AS account,
       deal_stage, engage_date, close_date,
       CAST(CASE WHEN close_date - engage_date >= 0 THEN close_date - engage_date END AS INTEGER)
         AS deal_duration_days,
       strftime(close_date, '%Y-%m') AS close_yearmonth,
       round_even(close_value * 83.0, 0) AS close_value,
       CASE WHEN deal_stage = 'Won' THEN 1 ELSE 0 END AS is_won
FROM deal_lines
WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0 AND NOT isnan(close_value)
"""
