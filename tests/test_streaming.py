"""Streaming jobs survive a stop and restart without losing or repeating lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealcraft.plans.deal_lines import PIPELINE_COLUMNS
from dealcraft.sources.tables import load_crm_tables
from dealcraft.streaming.deals import (
    agent_leaderboard_updates,
    deal_dedup_stream,
    monthly_revenue_stream,
    monthly_revenue_updates,
    read_deal_stream,
)
from tests.helpers import rows_of


def _split_into_files(spark, data_root, folder, parts=6):
    lines = load_crm_tables(spark, f"{data_root}/sf0.001").raw("sales_pipeline")
    pieces = lines.randomSplit([1.0] * parts, seed=3)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(f"{folder}/incoming")
    return lines


def test_monthly_revenue_survives_restart(spark, data_root, scratch):
    lines = _split_into_files(spark, data_root, scratch)
    source = f"{scratch}/incoming"
    out, ckpt = f"{scratch}/monthly", f"{scratch}/ckpt"
    # First run: only two files per batch and stop after the first batches.
    q = monthly_revenue_stream(read_deal_stream(spark, source, 2), out, ckpt, available_now=False)
    q.processAllAvailable()
    q.stop()
    # Restart from the same checkpoint and catch up.
    q = monthly_revenue_stream(read_deal_stream(spark, source, 2), out, ckpt)
    q.awaitTermination()
    expected = monthly_revenue_updates(lines)
    assert rows_of(spark.read.parquet(out)) == rows_of(expected)


def test_dedup_emits_each_id_once_across_restarts(spark, data_root, scratch):
    lines = _split_into_files(spark, data_root, scratch)
    source = f"{scratch}/incoming"
    out, ckpt = f"{scratch}/dedup", f"{scratch}/ckpt"
    q = deal_dedup_stream(read_deal_stream(spark, source, 1), out, ckpt, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = deal_dedup_stream(read_deal_stream(spark, source, 1), out, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(out)
    ids = lines.where(F.col("opportunity_id").isNotNull()).select("opportunity_id").distinct()
    assert got.count() == ids.count()
    assert got.select("opportunity_id").distinct().count() == got.count()
    assert list(got.columns) == list(PIPELINE_COLUMNS)


def test_leaderboard_matches_batch(spark, data_root):
    lines = load_crm_tables(spark, f"{data_root}/sf0.001").raw("sales_pipeline")
    totals = agent_leaderboard_updates(lines)
    assert totals.agg(F.sum("closed_lines")).first()[0] == lines.where(
        F.col("deal_stage").isin("Won", "Lost")
        & (F.col("close_value") >= 0)
        & ~F.isnan("close_value")
        & F.col("sales_agent").isNotNull()
    ).count()
