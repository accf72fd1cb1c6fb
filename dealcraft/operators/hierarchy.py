"""Top-level parents in a company ownership forest, by pointer jumping.

Every account points to its parent (or to itself when it has none or the parent is not
listed), so the links form a functional graph: each chain ends in a cycle, and a true
root is a cycle of length one. The top of an account is the smallest name on the cycle
its chain reaches.

Pointer jumping doubles the distance followed in each round with one self-join, so
``ceil(log2(n)) + 1`` rounds cover chains and cycles of any length ``n``. Alongside the
pointer, each account tracks the smallest name seen over the span it covers; after the
last round that span includes the whole cycle. Every round is a distributed join of the
account table with itself, and the lineage is cut every few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.operators.lineage import cut_lineage

_ROUNDS_PER_CHECKPOINT = 4


def top_parents(links: DataFrame) -> DataFrame:
    """Map each node to its top.

    ``links`` has one row per node: ``node`` (never null) and ``parent`` (null, unknown
    or the node itself for a root). Returns ``node``, ``top``.
    """
    nodes = links.select("node").distinct()
    known = nodes.select(F.col("node").alias("_known"))
    step = (
        links.join(known, F.col("parent") == F.col("_known"), "left")
        .select(
            "node",
            F.when(F.col("_known").isNotNull(), F.col("parent"))
            .otherwise(F.col("node"))
            .alias("jump"),
        )
    )
    # ``low`` is the smallest node among node, f(node), ..., f^(2^k - 1)(node).
    state = step.withColumn("low", F.col("node"))
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for i in range(rounds):
        ahead = state.select(
            F.col("node").alias("_at"),
            F.col("jump").alias("_jump2"),
            F.col("low").alias("_low2"),
        )
        state = state.join(ahead, F.col("jump") == F.col("_at"), "inner").select(
            "node",
            F.col("_jump2").alias("jump"),
            F.least(F.col("low"), F.col("_low2")).alias("low"),
        )
        if (i + 1) % _ROUNDS_PER_CHECKPOINT == 0:
            state = cut_lineage(state)
    # ``jump`` now lies on the node's cycle and the cycle node's ``low`` spans the cycle.
    cycle_low = state.select(F.col("node").alias("_at"), F.col("low").alias("top"))
    return state.join(cycle_low, F.col("jump") == F.col("_at"), "inner").select("node", "top")
