"""Office forecasts that add up to the company's."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from dealcraft.operators.timeseries import monthly_rollup
from dealcraft.plans.forecast import DEFAULT_FORECAST, SERIES_INPUT, forecast_features_from_master
from dealcraft.plans.marts import load_master
from dealcraft.plans.office_outlook import forecast_each, reconciled, reconciled_office_forecast, revenue_series

MASTER = (
    "opportunity_id string, regional_office string, close_yearmonth string, is_won int, "
    "close_value double, deal_duration_days int"
)


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark):
    base = {"2025-01": {"A": 10.0, "B": -4.0, "C": 7.0, None: 25.0}, "2025-02": {"A": 3.0, "B": 3.0, "C": 3.0, None: 9.0}}
    rows = [(office, month, x) for month, values in base.items() for office, x in values.items()]
    got = reconciled(spark.createDataFrame(rows, "regional_office string, month string, base double")).collect()
    assert len(got) == 6
    adds_up = np.array([1.0, 1.0, 1.0, -1.0])
    for month, values in base.items():
        start = np.array([values["A"], values["B"], values["C"], values[None]])
        nearest = start - adds_up * (adds_up @ start) / (adds_up @ adds_up)
        for r in (r for r in got if r.month == month):
            assert (r.office_base, r.company_base) == (values[r.regional_office], values[None])
            assert r.office_forecast == pytest.approx(nearest["ABC".index(r.regional_office)])
            assert r.company_forecast == pytest.approx(nearest[3])


def test_series_share_the_months_of_the_company(spark):
    deals = [("1", "A", "2025-01", 1, 5.0, 3), ("2", None, "2025-03", 1, 7.0, 3), ("3", "A", "2025-03", 1, 1.0, None)]
    deals += [("4", "B", "2025-02", 0, 0.0, 3), ("5", "B", None, 1, 2.0, 3)]
    series = revenue_series(spark.createDataFrame(deals, MASTER)).collect()
    revenue = {(r.regional_office, r.close_yearmonth): r.total_revenue for r in series}
    assert len(series) == len(revenue) and revenue == {
        ("A", "2025-01"): 5, ("A", "2025-03"): 1, ("Unknown", "2025-01"): 0, ("Unknown", "2025-03"): 7,
        (None, "2025-01"): 5, (None, "2025-03"): 8,
    }
    with pytest.raises(ValueError, match="usable month"):
        forecast_each(revenue_series(spark.createDataFrame(deals, MASTER)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_office_gets_the_next_twelve_months(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    rows = reconciled_office_forecast(spark, data, replace(DEFAULT_FORECAST, boost_rounds=10)).toPandas()
    master = load_master(spark, data, *SERIES_INPUT).fillna("Unknown", ["regional_office"])
    offices = {r[0] for r in monthly_rollup(master, ("regional_office",)).select("regional_office").distinct().collect()}
    assert set(rows.regional_office) == offices and len(rows) == 12 * len(offices)
    last = forecast_features_from_master(master).agg({"close_yearmonth": "max"}).first()[0]
    assert rows.month.min() > last and rows.month.nunique() == 12 and np.isfinite(rows.select_dtypes(float)).all(axis=None)
    for _, month in rows.groupby("month"):
        assert month.company_forecast.nunique() == month.company_base.nunique() == 1
        assert month.office_forecast.sum() == pytest.approx(month.company_forecast.iloc[0])
