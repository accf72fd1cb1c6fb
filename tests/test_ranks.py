"""Exact medians and ranks of large groups, against NumPy and plain sorting."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.operators.ranks import exact_medians, in_ranges
from dealcraft.plans.reports import headline_kpis


def test_medians_of_odd_even_and_missing_values(spark):
    rng = random.Random(5)
    odd = [rng.choice([1.0, 1.0, 7.5, rng.uniform(-5, 900)]) for _ in range(1501)]
    rows = [(x, int(x) if i else None, None) for i, x in enumerate(odd)]
    df = spark.createDataFrame(rows, "odd double, even int, none double")
    got = exact_medians(df, ["odd", "even", "none"]).first()
    assert tuple(got.odd) == (statistics.median(odd), 1501)
    assert tuple(got.even) == (statistics.median(int(x) for x in odd[1:]), 1500)
    assert tuple(got.none) == (None, 0)
    assert tuple(exact_medians(df.where("false"), ["odd"]).first().odd) == (None, 0)


def test_ranks_within_ranges_add_up(spark):
    rng = random.Random(6)
    values = {g: [round(rng.expovariate(0.01)) for _ in range(800)] for g in "ab"}
    df = spark.createDataFrame([(g, v, 1) for g, vs in values.items() for v in vs], "g string, v int, one int")
    within = Window.partitionBy("g", "_range").orderBy("v")
    ranked = in_ranges(df, "g", "v", "one").withColumn("rank", F.col("_before") + F.rank().over(within))
    rows = ranked.collect()
    assert len(rows) == 1600
    assert max(r["_range"] for r in rows) > 50
    assert all(r["rank"] == 1 + sum(v < r.v for v in values[r.g]) for r in rows)


def test_headline_figures_need_no_medians_or_agent_rates(spark, data_root):
    plan = headline_kpis(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan and "agent_win_rate" not in plan
