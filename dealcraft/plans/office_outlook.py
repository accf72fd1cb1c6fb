"""Forecasts per regional office that add up to the forecast of the company.

Every office and the company as a whole are forecast by themselves, each by its own boosted
trees, so their forecasts disagree: the offices together bring more or less than the company.
The published forecasts are the nearest ones that add up. With ``k`` offices that are ``g``
short of the company, each office gains ``g / (k + 1)`` and the company loses as much, which
changes the forecasts least (by the sum of squares).

Series are trained side by side, one group each. A group holds one row per month, however
many deals there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.operators.lineage import cut_lineage
from dealcraft.operators.series_boosting import fit_boosted
from dealcraft.operators.timeseries import FORECAST_TARGET, MONTH, monthly_rollup, with_lag_features
from dealcraft.plans.forecast import (
    DEFAULT_FORECAST,
    HORIZON,
    KNOWN_AHEAD,
    OFFICE,
    SERIES_INPUT,
    ForecastSettings,
    continued,
)
from dealcraft.plans.marts import load_master


def revenue_series(master: DataFrame) -> DataFrame:
    """Monthly won revenue of each office, and of the company (whose office is null).

    All series have the months of the company, with 0 where an office won nothing. Deals
    without an office belong to the office 'Unknown'. The other monthly figures are the
    company's, so that the same months are usable in every series.
    """
    company = cut_lineage(monthly_rollup(master))
    months = [r[0] for r in company.select(MONTH).collect()]  # one per calendar month
    named = master.withColumn(OFFICE, F.coalesce(OFFICE, F.lit("Unknown")))
    by_office = cut_lineage(monthly_rollup(named, (OFFICE,)))
    every_month = F.explode(F.lit(months).cast("array<string>"))
    offices = (
        by_office.select(OFFICE)
        .distinct()
        .select(OFFICE, every_month.alias(MONTH))
        .join(by_office.select(OFFICE, MONTH, FORECAST_TARGET), [OFFICE, MONTH], "left")
        .fillna(0.0, [FORECAST_TARGET])
    )
    whole = company.select(F.lit(None).cast("string").alias(OFFICE), MONTH, FORECAST_TARGET)
    return offices.unionByName(whole).join(company.drop(FORECAST_TARGET), MONTH)


def forecast_each(series: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST, months: int = HORIZON) -> DataFrame:
    """Office, month and ``base``: each series continued by a model of its own."""
    usable = cut_lineage(with_lag_features(series, (OFFICE,)).select(OFFICE, MONTH, FORECAST_TARGET, *KNOWN_AHEAD))
    if usable.isEmpty():
        raise ValueError("a revenue forecast needs a usable month")

    def ahead(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(MONTH)
        features, revenue = rows[list(KNOWN_AHEAD)].to_numpy(float), rows[FORECAST_TARGET].to_numpy(float)
        last = rows.iloc[-1]
        recent = [last.lag_2, last.lag_1, last[FORECAST_TARGET]]

        predict = fit_boosted(
            features,
            revenue,
            rounds=settings.boost_rounds,
            learning_rate=settings.boost_rate,
            max_depth=settings.boost_depth,
            row_share=settings.boost_row_share,
            column_share=settings.boost_feature_share,
            seed=settings.seed,
        )
        base = continued(lambda values: predict(np.array([values], float))[0], recent, last.time_index, months)
        following = pd.period_range(pd.Period(last[MONTH], "M") + 1, periods=months).strftime("%Y-%m")
        return pd.DataFrame({OFFICE: last[OFFICE], "month": following, "base": base})

    return usable.groupBy(OFFICE).applyInPandas(ahead, f"{OFFICE} string, month string, base double")


def reconciled(forecasts: DataFrame) -> DataFrame:
    """The forecasts of ``forecast_each``, beside the nearest ones that add up."""
    same_month = Window.partitionBy("month")
    is_office = F.col(OFFICE).isNotNull()
    company = F.sum(F.when(~is_office, F.col("base"))).over(same_month)
    offices = F.sum(F.when(is_office, F.col("base"))).over(same_month)
    change = (company - offices) / (F.count(OFFICE).over(same_month) + 1)
    return (
        forecasts.select("*", company.alias("company_base"), change.alias("change"))
        .where(is_office)
        .select(
            OFFICE,
            "month",
            F.col("base").alias("office_base"),
            (F.col("base") + F.col("change")).alias("office_forecast"),
            "company_base",
            (F.col("company_base") - F.col("change")).alias("company_forecast"),
        )
    )


def reconciled_office_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Won revenue of the next twelve months per office; offices add up to the company."""
    master = load_master(spark, data_dir, *SERIES_INPUT)
    return reconciled(forecast_each(revenue_series(master), settings))
