"""Cutting long lineages in iterative jobs.

Iterative plans (repeated self-joins) grow a longer lineage every round; recomputing it
after a lost executor gets slower each time. ``checkpoint()`` writes the data to the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and restarts the lineage
from there. Without a configured folder that is impossible, and an error says so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly) in the shared checkpoint folder."""
    if checkpoint_dir(df.sparkSession) is None:
        raise ValueError("spark.checkpoint.dir is not set; this job needs a shared folder")
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Save ``df`` once as Parquet in the shared checkpoint folder and read it from there.

    For large tables that several jobs read. A checkpoint holds every column of every row
    uncompressed and is always read whole; this copy is far smaller, and each job reads only
    the columns it needs. The order of rows isn't kept.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder is None:
        raise ValueError("spark.checkpoint.dir is not set; this job needs a shared folder")
    path = f"{folder.rstrip('/')}/dealcraft-copies/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Largest number of rows a computed table may have to be broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a computed table and broadcast it only if its row count is within bound.

    The table is checkpointed (so the count and the later join read the same stored rows
    instead of recomputing them) and counted; under ``max_rows`` it gets a broadcast hint,
    otherwise it joins by shuffle, where adaptive execution splits skewed keys.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def broadcast_lines(df: DataFrame, lines: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if the stored ``lines`` that it has one row each of are within bound.

    The planner overrates a table that is itself joined, and would shuffle the large side.
    """
    return F.broadcast(df) if lines.count() <= max_rows else df
