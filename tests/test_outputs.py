"""Tables that jobs write: found afterwards, replaced by a second run, text unchanged."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from dealcraft.operators.series_boosting import backtest_series
from dealcraft.plans import marts
from dealcraft.plans.classify import CLASSIFIER_INPUT
from dealcraft.sources.outputs import read_csv_table, write_csv_table
from tests.helpers import write_crm_tables


def test_csv_keeps_white_space_around_names(spark, scratch):
    names = [(1, "\tAnn Lee "), (2, "  Bo"), (3, 'say "hi" '), (4, None)]
    table = spark.createDataFrame(names, "line int, name string")
    write_csv_table(table, f"{scratch}/names")
    read = read_csv_table(spark, f"{scratch}/names", table.schema)
    assert {tuple(r) for r in read.collect()} == set(names)


def test_monthly_mart_shows_a_forecast_only_where_one_exists(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    assert marts.mart_monthly_revenue(spark, data, scratch).where("gbt_forecast is not null").count() == 0
    months = marts.mart_monthly_revenue(spark, data, scratch).select(F.col("close_yearmonth").alias("month")).limit(1)
    forecast = months.withColumn("gbt_predicted", F.lit(5.0))
    forecast.write.parquet(f"{scratch}/forecast_results")
    mart = marts.mart_monthly_revenue(spark, data, scratch)
    assert [r.gbt_forecast for r in mart.where("gbt_forecast is not null").collect()] == [5.0]
    assert read_csv_table(spark, f"{scratch}/mart_monthly_revenue", mart.schema).count() == mart.count()


def test_short_series_are_skipped_beside_healthy_ones(spark):
    rows = [("A", f"2020-{m:02d}", "train" if m < 10 else "test", float(m), float(m)) for m in range(1, 13)]
    rows += [("B", "2020-01", "test", 1.0, 1.0)]
    rows += [("C", "2020-01", "train", 1.0, 7.0), ("C", "2020-02", "test", 2.0, 9.0)]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["office", "month", "split", "x", "y"]))
    run = backtest_series("office", "month", "y", ("x",), rounds=3)
    out = table.groupBy("office").applyInPandas(run, "office string, month string, actual double, predicted double")
    counts = {r.office: r["count"] for r in out.groupBy("office").count().collect()}
    assert counts == {"A": 3, "C": 1}
    assert out.where("office = 'C'").first().predicted == 7.0


def test_stored_deals_give_the_same_master_without_the_exports(spark, scratch):
    deals = [
        ("d1", "Ann", "Pro", "Acme", "Won", "01/02/2016", "03/02/2016", 5.0),
        ("d1", "Ann", "Pro", "Acme", "Won", "01/02/2016", "03/02/2016", 5.0),
        ("d2", None, "Max", None, "Lost", None, "09/02/2016", 0.0),
        ("d3", "Bo", None, "Acme", "Won", "01/02/2016", "08/02/2016", 7.0),
    ]
    tables = {"sales_pipeline": deals, "sales_teams": [("Ann", "Cy", "East")], "products": [("Pro", "P", 9.0)]}
    data = write_crm_tables(spark, f"{scratch}/exports", tables)
    planned = marts.load_master(spark, data, *CLASSIFIER_INPUT)
    stored = marts.load_master(spark, data, *CLASSIFIER_INPUT, stored=True)
    assert stored.columns == planned.columns and stored.count() == planned.count() == 4
    assert planned.exceptAll(stored).count() == 0
    assert not [f for f in stored.inputFiles() if f"{scratch}/exports" in f]
