"""Structured Streaming jobs over arriving deal lines.

Deal exports arrive as Parquet files in a folder. Each job reads the folder as a stream,
keeps its progress (and any aggregation or de-duplication state) in a checkpoint folder,
and writes a result table, so a restarted job resumes where it stopped without losing or
double-counting lines.
"""

from dealcraft.streaming.deals import (
    agent_leaderboard_stream,
    closed_deals_stream,
    deal_dedup_stream,
    monthly_revenue_stream,
    read_deal_stream,
    run_until_caught_up,
)

__all__ = [
    "agent_leaderboard_stream",
    "closed_deals_stream",
    "deal_dedup_stream",
    "monthly_revenue_stream",
    "read_deal_stream",
    "run_until_caught_up",
]
