"""Operators on small, hand-worked inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealcraft.operators.lineage import stored_copy
from dealcraft.operators.recode import name_lookup, recode_column
from dealcraft.operators.timeseries import (
    chronological_split,
    monthly_rollup,
    standardize_long,
    with_lag_features,
)
from dealcraft.plans.classify import category_codes_from_master, class_weights_of
from dealcraft.plans.master import joined_deals
from dealcraft.sources.tables import load_crm_tables
from tests.helpers import write_crm_tables


def test_recode_applies_the_map_once(spark):
    name_map = spark.createDataFrame(
        [("agent", "A", "B"), ("agent", "B", "C")], "kind string, source_name string, target_name string"
    )
    df = spark.createDataFrame([("A",), ("B",), ("Z",), (None,)], "sales_agent string")
    out = recode_column(df, "sales_agent", name_lookup(name_map, "agent"))
    assert sorted(out.collect(), key=lambda r: (r[0] is None, r[0])) == [
        ("B",), ("C",), ("Z",), (None,)
    ]


def test_null_agent_matches_null_team_line_and_duplicates_fan_out(spark):
    deals = spark.createDataFrame([("d1", None), ("d2", "A")], "id string, sales_agent string")
    teams = spark.createDataFrame(
        [(None, "M0"), ("A", "M1"), ("A", "M2")], "team_agent string, manager string"
    )
    joined = deals.join(teams, F.col("sales_agent").eqNullSafe(F.col("team_agent")), "left")
    got = sorted((r["id"], r["manager"]) for r in joined.collect())
    assert got == [("d1", "M0"), ("d2", "M1"), ("d2", "M2")]


def _months(spark):
    rows = [
        ("2025-01", 10.0), ("2025-02", 20.0), ("2025-03", 30.0), ("2025-05", 40.0),
        ("2025-06", 50.0), ("2025-07", 60.0), ("2025-08", 70.0),
    ]
    return spark.createDataFrame(rows, "close_yearmonth string, total_revenue double").withColumns(
        {"num_deals": F.lit(1).cast("long"), "avg_deal_value": F.lit(1.0), "avg_duration": F.lit(1.0)}
    )


def test_lags_count_rows_and_need_three(spark):
    feats = with_lag_features(_months(spark)).orderBy("close_yearmonth").collect()
    assert len(feats) == 4
    may = feats[0]
    assert may["close_yearmonth"] == "2025-05"
    assert (may["time_index"], may["lag_1"], may["lag_2"], may["lag_3"]) == (4, 30.0, 20.0, 10.0)
    assert may["rolling_mean_3"] == 20.0
    split = chronological_split(with_lag_features(_months(spark)))
    assert [r["close_yearmonth"] for r in split.where("split = 'test'").collect()] == ["2025-08"]


def test_monthly_rollup_counts_won_rows_with_a_month(spark):
    master = spark.createDataFrame(
        [("a", 1, "2025-01", 10.0, 5.0), ("b", 1, "2025-01", 20.0, 7.0),
         ("c", 0, "2025-01", 0.0, 1.0), ("d", 1, None, 9.0, 1.0), (None, 1, "2025-02", 4.0, 2.0)],
        "opportunity_id string, is_won int, close_yearmonth string, close_value double, "
        "deal_duration_days double",
    )
    got = {r["close_yearmonth"]: r for r in monthly_rollup(master).collect()}
    assert set(got) == {"2025-01", "2025-02"}
    assert (got["2025-01"]["total_revenue"], got["2025-01"]["num_deals"]) == (30.0, 2)
    assert got["2025-02"]["num_deals"] == 0
    assert got["2025-01"]["avg_duration"] == 6.0


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame(
        [("m1", "train", 1.0), ("m2", "train", 2.0), ("m3", "train", 3.0), ("m4", "test", 2.0)],
        "close_yearmonth string, split string, x double",
    )
    got = {r["close_yearmonth"]: r["scaled_value"] for r in standardize_long(df, ["x"]).collect()}
    assert got["m1"] == pytest.approx(-1.2247, abs=1e-4)
    assert got["m2"] == pytest.approx(0.0)
    assert got["m3"] == pytest.approx(1.2247, abs=1e-4)
    assert got["m4"] == pytest.approx(0.0)


def test_category_codes_sort_binary_with_unknown(spark):
    master = spark.createDataFrame(
        [("b", "East", "S"), (None, "East", "S"), ("a", "East", "S")],
        "product string, regional_office string, series string",
    )
    codes = {
        r["value"]: r["code"]
        for r in category_codes_from_master(master).where("column_name = 'product'").collect()
    }
    assert codes == {"Unknown": 0, "a": 1, "b": 2}


def test_class_weights(spark):
    train = spark.createDataFrame([(1,), (1,), (1,), (0,)], "is_won int")
    got = {r["is_won"]: r for r in class_weights_of(train).collect()}
    assert got[1]["balanced_weight"] == pytest.approx(2 / 3)
    assert got[0]["balanced_weight"] == pytest.approx(2.0)
    assert got[1]["positive_weight"] == pytest.approx(1 / 3)
    assert got[0]["positive_weight"] == 1.0
    with pytest.raises(ValueError):
        class_weights_of(spark.createDataFrame([(1,)], "is_won int"))


def _labelled(spark, n=5000, copies=300):
    base = spark.range(n).select(
        F.struct(F.col("id").alias("line")).alias("_row_key"),
        (F.col("id") % 3 == 0).cast("int").alias("is_won"),
    )
    # Many rows that are otherwise identical, each still its own line.
    twins = spark.range(n, n + copies).select(
        F.struct(F.col("id").alias("line")).alias("_row_key"), F.lit(1).alias("is_won")
    )
    return base.unionByName(twins)


def test_score_histogram_bins_each_class_over_its_own_range(spark):
    from dealcraft.plans.classify import score_histogram

    pairs = [(0, 0.1), (0, 0.4), (0, 0.6), (1, 0.7), (1, 0.7), (0, 0.35)]
    df = spark.createDataFrame(pairs, "is_won int, score double")
    rows = {(r["is_won"], r["bin"]): r for r in score_histogram(df, "is_won", "score").collect()}
    assert len(rows) == 40
    lost = [rows[(0, b)]["rows"] for b in range(1, 21)]
    assert sum(lost) == 4 and lost[0] == 1 and lost[19] == 1
    # 0.35 lies on the computed edge between bins 10 and 11 of [0.1, 0.6]; it is counted
    # once, in the bin whose [lower, upper) holds it.
    holders = [b for b in range(1, 21) if rows[(0, b)]["lower"] <= 0.35 < rows[(0, b)]["upper"]]
    assert len(holders) == 1 and lost[holders[0] - 1] == 1
    assert (rows[(1, 1)]["lower"], rows[(1, 20)]["upper"]) == (
        pytest.approx(0.2), pytest.approx(1.2),
    )
    assert sum(rows[(1, b)]["rows"] for b in range(1, 21)) == 2
    assert rows[(1, 11)]["rows"] == 2


def test_deals_are_not_shuffled_to_meet_their_dimensions(spark, scratch):
    deal = ("d1", "Ann", "Pro", "Acme", "Won", "01/02/2016", "03/02/2016", 5.0)
    team = ("Ann", "Bo", "East")
    tables = load_crm_tables(spark, write_crm_tables(spark, scratch, {"sales_pipeline": [deal], "sales_teams": [team]}))
    plan = joined_deals(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=broadcast)") == 3


def test_stored_copy_keeps_rows_and_nested_nulls(spark):
    rows = spark.sql("SELECT named_struct('a', id, 'b', IF(id = 1, NULL, struct(id))) AS k, IF(id = 2, NULL, 'x') AS v FROM range(4)")
    stored = stored_copy(rows)
    assert stored.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
