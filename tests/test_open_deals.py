"""Open deals, the refresh of a saved deal table and the months ahead."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from dealcraft.plans.classify import DEFAULT_CLASSIFIER
from dealcraft.plans.deal_lines import current_deals
from dealcraft.plans.forecast import (
    DEFAULT_FORECAST,
    KNOWN_AHEAD,
    continued,
    fit_linear,
    forecast_features,
    future_revenue_forecast,
)
from dealcraft.plans.marts import load_master

SMALL = replace(DEFAULT_CLASSIFIER, boost_rounds=5)


def test_each_forecast_feeds_the_next_one(spark, data_root):
    seen = []
    assert continued(lambda x: seen.append(x) or 10.0 * len(seen), [1.0, 2.0, 3.0], 7, 3) == [10.0, 20.0, 30.0]
    assert seen == [[8, 3.0, 2.0, 1.0, 2.0], [9, 10.0, 3.0, 2.0, 5.0], [10, 20.0, 10.0, 3.0, 11.0]]

    data = f"{data_root}/sf0.001"
    rows = future_revenue_forecast(spark, data, replace(DEFAULT_FORECAST, forest_trees=5, boost_rounds=5)).collect()
    features = forecast_features(spark, data).toPandas().sort_values("close_yearmonth")
    year, month = map(int, features.close_yearmonth.iloc[-1].split("-"))
    ahead = [divmod(year * 12 + month - 1 + n, 12) for n in range(1, 13)]
    assert [r.month for r in rows] == [f"{y}-{m + 1:02}" for y, m in ahead]
    revenue = features.total_revenue
    assert all(revenue.min() - 1 <= r.rf_predicted <= revenue.max() + 1 for r in rows)
    fit = fit_linear(spark.createDataFrame(features), KNOWN_AHEAD)
    lags = revenue.tolist()[:-4:-1]
    assert rows[0].lr_predicted == pytest.approx(fit.predict([features.time_index.max() + 1, *lags, sum(lags) / 3]), abs=1)


def test_closed_lines_are_compared_whole_only_once(spark, data_root):
    plan = current_deals(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    whole = [line for line in plan.splitlines() if "Aggregate [" in line and line.count("close_value#")]
    assert len(whole) == 2  # those of closed and of open lines
