"""Forecasting and classification models: exact linear fit, backtest shape, saved
models scoring like the trained ones, and the staged refresh resuming after a stop."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcraft.plans import classify, forecast
from dealcraft.plans.classify import (
    DEFAULT_CLASSIFIER,
    LABEL,
    classifier_rows,
    classify_from_master,
    saved_for_scoring,
    score_deals,
    split_rows,
)
from dealcraft.plans.forecast import (
    DEFAULT_FORECAST,
    fit_linear,
    per_office_forecast_from_master,
    run_backtest,
    split_features_from_master,
)
from dealcraft.plans.marts import load_master

SMALL_FORECAST = replace(DEFAULT_FORECAST, forest_trees=10, boost_rounds=10)
SMALL_CLASSIFIER = replace(DEFAULT_CLASSIFIER, forest_trees=10, boost_rounds=10)


@pytest.fixture(scope="module")
def master(spark, data_root):
    return load_master(spark, f"{data_root}/sf0.001").cache()


def test_linear_fit_is_the_minimum_norm_least_squares(spark):
    rng = np.random.default_rng(1)
    n = 30
    lags = rng.normal(100, 20, size=(n, 3))
    cols = {
        "time_index": np.arange(n, dtype=float),
        "lag_1": lags[:, 0], "lag_2": lags[:, 1], "lag_3": lags[:, 2],
        "rolling_mean_3": lags.mean(axis=1),
        "num_deals": rng.integers(5, 50, n).astype(float),
        "avg_deal_value": rng.normal(10, 2, n),
        "avg_duration": rng.normal(30, 5, n),
    }
    y = 3 * cols["lag_1"] - cols["rolling_mean_3"] + 0.5 * cols["num_deals"] + rng.normal(0, 1, n)
    names = list(cols)
    x = np.column_stack([cols[c] for c in names])
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names) + ", total_revenue double")
    fit = fit_linear(df)
    got = np.array([r["p"] for r in df.select(fit.prediction().alias("p")).collect()])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    beta, *_ = np.linalg.lstsq(z, y - y.mean(), rcond=None)
    want = y.mean() + z @ beta
    assert np.allclose(got, want, rtol=1e-7, atol=1e-6)


def test_backtest_predicts_each_test_month(spark, master):
    split = split_features_from_master(master)
    n = split.count()
    backtest = run_backtest(split, SMALL_FORECAST)
    rows = backtest.results.collect()
    assert len(rows) == n - math.floor(0.75 * n)
    for r in rows:
        for c in ("lr_predicted", "rf_predicted", "gbt_predicted"):
            assert math.isfinite(r[c]) and r[c] == round(r[c])
    importances = backtest.boosted.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1.0) or importances.sum() == 0


def test_per_office_forecast_covers_each_offices_test_months(spark, master):
    split = split_features_from_master(master, DEFAULT_FORECAST, ("regional_office",))
    expected = split.where("split = 'test'").groupBy("regional_office").count()
    usable = split.groupBy("regional_office").count().where("count >= 2").select("regional_office")
    eligible = expected.join(usable, "regional_office")
    got = per_office_forecast_from_master(master, SMALL_FORECAST)
    assert sorted(got.groupBy("regional_office").count().collect()) == sorted(eligible.collect())
    assert got.where(F.isnan("predicted") | F.col("predicted").isNull()).count() == 0


def test_classifier_hold_out_and_saved_model(spark, master, scratch):
    results = classify_from_master(spark, master, scratch, SMALL_CLASSIFIER)
    rows = classifier_rows(master)
    m = rows.count()
    assert results.count() == math.ceil(0.2 * m)
    assert results.where((F.col("gbt_win_prob") < 0) | (F.col("gbt_win_prob") > 1)).count() == 0
    scored = score_deals(master, *saved_for_scoring(spark, scratch))
    assert scored.count() == m
    assert scored.where((F.col("win_prob") < 0) | (F.col("win_prob") > 1)).count() == 0
    # The reloaded model reproduces the hold-out probabilities of the trained one.
    held = results.fillna("none", "opportunity_id").groupBy("opportunity_id", "actual", "gbt_win_prob").count()
    again = (
        scored.fillna("none", "opportunity_id").withColumn("gbt_win_prob", F.rint(F.col("win_prob") * 100) / 100)
        .groupBy("opportunity_id", F.col(LABEL).alias("actual"), "gbt_win_prob")
        .count()
    )
    assert held.join(again, ["opportunity_id", "actual", "gbt_win_prob"], "left_anti").count() == 0


def test_deals_of_new_products_get_a_score(spark, master):
    codes = classify.category_codes_from_master(master)
    known = codes.where("not (column_name = 'product' and code > 2)")
    rows = classifier_rows(master, classify.with_newer_values(known, master))
    assert rows.count() == classifier_rows(master).count()
    assert rows.agg(F.max("product_code")).first()[0] == 3


def test_an_interrupted_save_is_not_used(spark, master, scratch):
    assert classify.saved_for_scoring(spark, scratch) is None
    classify.train_for_scoring(master, scratch, SMALL_CLASSIFIER)
    model, codes = classify.saved_for_scoring(spark, scratch)
    with pytest.raises(AttributeError):  # stands for a save that stops before the codes are written
        classify.save_for_scoring(model, None, scratch)
    assert classify.saved_for_scoring(spark, scratch)[0].uid == model.uid
    assert classify.saved_for_scoring(spark, scratch)[1].count() == codes.count()


def test_predictions_beside_actual_months(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = forecast.actual_vs_predicted(spark, data, SMALL_FORECAST).collect()
    months = {r.close_yearmonth: r.total_revenue for r in forecast.forecast_features(spark, data).collect()}
    assert {(r.close_yearmonth, r.model): r.actual for r in rows} == {
        (m, model): v for m, v in months.items() for model in ("linear", "forest", "boosted")
    }
    assert all((r.predicted is None) == (r.split == "train") for r in rows)
    assert all(r.actual_crore == r.actual / 1e7 for r in rows)
    residuals = {(r.month, r.model): r for r in forecast.forecast_residuals(spark, data, SMALL_FORECAST).collect()}
    for r in rows:
        if r.split == "test":
            found = residuals.pop((r.close_yearmonth, r.model))
            assert found.error == r.actual - r.predicted
            assert found.error_pct == pytest.approx(100 * found.error / r.actual, abs=0.051)
    assert not residuals


def test_backtest_needs_a_training_month(spark):
    names = ("close_yearmonth string", "split string", "total_revenue double", *(f"{c} double" for c in forecast.FORECAST_FEATURES))
    values = [1.0] * len(forecast.FORECAST_FEATURES)
    months = spark.createDataFrame([("2025-01", "train", 5.0, *values), ("2025-02", "test", 6.0, *values)], ", ".join(names))
    (row,) = run_backtest(months, SMALL_FORECAST).results.collect()
    assert (row.month, row.lr_predicted, row.rf_predicted, row.gbt_predicted) == ("2025-02", 5.0, 5.0, 5.0)
    with pytest.raises(ValueError, match="two usable months"):
        run_backtest(months.where("split = 'test'"), SMALL_FORECAST)


def test_scoring_trains_only_without_a_saved_model(spark, data_root, scratch, monkeypatch):
    data = f"{data_root}/sf0.001"
    first = classify.batch_score_deals(spark, data, scratch, SMALL_CLASSIFIER).collect()
    monkeypatch.setattr(classify, "train_for_scoring", None)
    again = classify.batch_score_deals(spark, data, scratch, SMALL_CLASSIFIER).collect()
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) > 0


def test_linear_forecast_keeps_its_months(spark, data_root):
    plan = forecast.linear_revenue_forecast(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    assert "InMemoryRelation" in plan.toString()  # the master isn't built again for the result
