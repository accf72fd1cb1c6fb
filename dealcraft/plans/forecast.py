"""Monthly won-revenue forecasting: features, splits, models and backtests.

The series is the master's won revenue per close month, with a time index, three lags
and a trailing three-month mean. The first 75% of usable months train; every later
month is predicted from its true lags (a backtest: no future month is forecast).

Models, all with the production settings:

* linear least squares with an intercept on z-scored features; when the fit is not
  unique (the trailing mean is the mean of the lags) the minimum-norm solution. The
  normal equations are summed by Spark in one pass (a 9 x 9 system, whatever the number
  of rows) and solved with a pseudo-inverse;
* MLlib random forest: 200 trees, depth up to 30 (MLlib's limit; unbounded in effect for
  monthly data), all features at every split;
* MLlib gradient-boosted trees: 200 rounds of depth-3 trees at rate 0.1, with 80% of
  rows and 80% of features sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dealcraft.functions import round_half_even
from dealcraft.operators.metrics import regression_metrics
from dealcraft.operators import series_boosting
from dealcraft.operators.timeseries import (
    FORECAST_FEATURES,
    FORECAST_TARGET,
    MONTH,
    chronological_split,
    monthly_rollup,
    standardize_long,
    with_lag_features,
)
from dealcraft.plans.marts import load_master
from dealcraft.plans.master import require_master_columns
from dealcraft.plans.master_sql import monthly_features_sql, over_master
from dealcraft.plans.runs import run_folder
from dealcraft.plans.training import fit_all
from dealcraft.sources.outputs import write_parquet_table

FEATURE_COLUMNS = (
    MONTH,
    "total_revenue",
    "num_deals",
    "avg_deal_value",
    "avg_duration",
    "time_index",
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean_3",
)
#: Master columns that the monthly series are built from.
SERIES_INPUT = (
    "opportunity_id",
    "regional_office",
    "close_yearmonth",
    "is_won",
    "close_value",
    "deal_duration_days",
)
TRAIN_SHARE = 0.75
SEED = 42


@dataclass(frozen=True)
class ForecastSettings:
    """Model settings of the revenue backtest."""

    train_share: float = TRAIN_SHARE
    forest_trees: int = 200
    forest_max_depth: int = 30
    boost_rounds: int = 200
    boost_rate: float = 0.1
    boost_depth: int = 3
    boost_row_share: float = 0.8
    boost_feature_share: float = 0.8
    seed: int = SEED


DEFAULT_FORECAST = ForecastSettings()


def forecast_features_from_master(master: DataFrame, series_keys=()) -> DataFrame:
    """Usable months of the won-revenue series (all features present)."""
    require_master_columns(master)
    monthly = monthly_rollup(master, series_keys)
    return with_lag_features(monthly, series_keys).select(*series_keys, *FEATURE_COLUMNS)


def split_features_from_master(
    master: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST, series_keys=()
) -> DataFrame:
    """Usable months with their 'train' / 'test' split."""
    features = forecast_features_from_master(master, series_keys)
    return chronological_split(features, series_keys, settings.train_share)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won-revenue series with time index, lags and trailing mean."""
    return forecast_features_from_master(load_master(spark, data_dir, *SERIES_INPUT))


def forecast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 75/25 train/test split of the usable months."""
    return split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT)).select(
        MONTH, "time_index", "split"
    )


def forecast_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month and number of months of each split."""
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT))
    return split.groupBy("split").agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    )


def scaled_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features z-scored with the training months' mean and population deviation."""
    return standardize_long(split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT)))


def office_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast features computed separately for every regional office."""
    return forecast_features_from_master(load_master(spark, data_dir, *SERIES_INPUT), ("regional_office",))


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of last month's revenue and of the trailing mean as forecasts."""
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT))
    test = split.where(F.col("split") == "test")
    stand_ins = test.select(
        F.col(FORECAST_TARGET).alias("actual"), "lag_1", "rolling_mean_3"
    ).unpivot(["actual"], ["lag_1", "rolling_mean_3"], "model", "predicted")
    return regression_metrics(stand_ins, ["model"]).select(
        "model", F.col("n").alias("test_months"), "mae", "rmse", "r2"
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted least-squares model on z-scored features."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """The prediction as a Spark expression over the raw feature columns."""
        out = F.lit(self.intercept)
        for c, m, s, b in zip(self.features, self.means, self.scales, self.coefficients):
            out = out + F.lit(b) * ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
        return out

    def predict(self, values: Sequence[float]) -> float:
        """The prediction for one row of feature values."""
        scaled = (b * (v - m) / s for v, m, s, b in zip(values, self.means, self.scales, self.coefficients, strict=True))
        return self.intercept + sum(scaled)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling and coefficients as a one-row-per-feature Parquet table."""
        rows = [
            (f, m, s, b, self.intercept)
            for f, m, s, b in zip(self.features, self.means, self.scales, self.coefficients)
        ]
        schema = "feature string, mean double, scale double, coefficient double, intercept double"
        write_parquet_table(spark.createDataFrame(rows, schema).coalesce(1), path)


def fit_linear(
    train: DataFrame, features=FORECAST_FEATURES, target: str = FORECAST_TARGET, rcond: float = 1e-10
) -> LinearFit:
    """Least squares with intercept; the minimum-norm solution on z-scored features.

    Two aggregate passes over ``train``: means and population deviations, then the
    centred cross-products Z'Z and Z'y. Only those (d x d) sums reach the driver.
    """
    feats = list(features)
    first = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(target).alias("y_mean"),
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(feats)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(feats)],
    ).first()
    if not first["n"]:
        raise ValueError("a linear forecast needs a training month, so two usable months")
    means = [float(first[f"m_{i}"]) for i in range(len(feats))]
    scales = [
        1.0 if not first[f"s_{i}"] else float(first[f"s_{i}"]) for i in range(len(feats))
    ]
    z = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(feats, means, scales)]
    yc = F.col(target).cast("double") - F.lit(float(first["y_mean"]))
    products = []
    for i in range(len(feats)):
        products.append(F.sum(z[i] * yc).alias(f"b_{i}"))
        for j in range(i, len(feats)):
            products.append(F.sum(z[i] * z[j]).alias(f"g_{i}_{j}"))
    second = train.agg(*products).first()
    d = len(feats)
    gram = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            gram[i, j] = gram[j, i] = float(second[f"g_{i}_{j}"])
    rhs = np.array([float(second[f"b_{i}"]) for i in range(d)])
    beta = np.linalg.pinv(gram, rcond=rcond, hermitian=True) @ rhs
    return LinearFit(
        tuple(feats), tuple(means), tuple(scales), tuple(float(b) for b in beta),
        float(first["y_mean"]),
    )


def linear_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares forecast of the test months, unrounded."""
    # One row per month, kept in memory: the fit passes over it twice, the result once more.
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT)).persist()
    fit = fit_linear(split.where(F.col("split") == "train"))
    return split.where(F.col("split") == "test").select(
        MONTH, F.col(FORECAST_TARGET).alias("actual"), fit.prediction().alias("predicted")
    )


@dataclass
class Backtest:
    """Hold-out predictions of the three models, and the fitted models."""

    results: DataFrame
    linear: LinearFit
    forest: object
    boosted: object


def _forest(settings: ForecastSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_max_depth,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )


def _boosted(settings: ForecastSettings) -> GBTRegressor:
    return GBTRegressor(
        maxIter=settings.boost_rounds,
        stepSize=settings.boost_rate,
        maxDepth=settings.boost_depth,
        subsamplingRate=settings.boost_row_share,
        featureSubsetStrategy=str(settings.boost_feature_share),
        seed=settings.seed,
    )


def run_backtest(split: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST) -> Backtest:
    """Train the three regressors on the 'train' months and predict the 'test' months.

    The monthly table is one row per month, so it is kept in memory for the several
    passes the three fits make over it.
    """
    split = split.persist()
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("the revenue backtest needs a training month, so two usable months")
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    train_vec = assembler.transform(train).select("features", F.col(FORECAST_TARGET).alias("label"))
    train_vec = train_vec.persist()
    linear = fit_linear(train)
    forest, boosted = fit_all([(_forest(settings), train_vec), (_boosted(settings), train_vec)])
    train_vec.unpersist()

    test = assembler.transform(split.where(F.col("split") == "test"))
    scored = forest.setPredictionCol("_rf").transform(test).withColumn("_rf", within_range("_rf", train))
    scored = boosted.setPredictionCol("_gbt").transform(scored)
    results = scored.select(
        F.col(MONTH).alias("month"),
        F.col(FORECAST_TARGET).cast("double").alias("actual"),
        round_half_even(linear.prediction(), 0).alias("lr_predicted"),
        round_half_even("_rf", 0).alias("rf_predicted"),
        round_half_even("_gbt", 0).alias("gbt_predicted"),
    )
    return Backtest(results, linear, forest, boosted)


def within_range(prediction: str, train: DataFrame) -> Column:
    """A forest's prediction, kept within the revenue of the training months.

    With few months, some trees draw no month at all and predict 0.
    """
    low, high = train.agg(F.min(FORECAST_TARGET), F.max(FORECAST_TARGET)).first()
    return F.least(F.greatest(prediction, F.lit(float(low))), F.lit(float(high)))


def save_backtest(spark: SparkSession, backtest: Backtest, output_dir: str) -> str:
    """Save the three models and the scaling, write the results; return the results path."""
    base = output_dir.rstrip("/")
    backtest.linear.save(spark, f"{base}/models/forecast_linear")
    backtest.forest.write().overwrite().save(f"{base}/models/forecast_forest")
    backtest.boosted.write().overwrite().save(f"{base}/models/forecast_boosted")
    results_path = f"{base}/forecast_results"
    write_parquet_table(backtest.results.coalesce(1), results_path)
    return results_path


def forecast_from_master(
    spark: SparkSession,
    master: DataFrame,
    output_dir: str,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """The forecasting job: backtest, save models and results, return the saved results."""
    require_master_columns(master)
    backtest = run_backtest(split_features_from_master(master, settings), settings)
    return spark.read.parquet(save_backtest(spark, backtest, output_dir))


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the three revenue forecasters, saved under a fresh run folder."""
    master = load_master(spark, data_dir, *SERIES_INPUT)
    return forecast_from_master(spark, master, run_folder(spark, "revenue_forecast_backtest"))


MODEL_NAMES = {"lr_predicted": "linear", "rf_predicted": "forest", "gbt_predicted": "boosted"}


def _long_predictions(results: DataFrame) -> DataFrame:
    long = results.unpivot(["month", "actual"], list(MODEL_NAMES), "_col", "predicted")
    mapping = F.create_map(*[F.lit(x) for kv in MODEL_NAMES.items() for x in kv])
    return long.withColumn("model", mapping[F.col("_col")]).drop("_col")


def forecast_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of the three forecasters on the hold-out months."""
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT))
    results = run_backtest(split).results
    return regression_metrics(_long_predictions(results), ["model"]).select(
        "model", "mae", "rmse", "r2"
    )


def forecast_residuals(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Signed and percentage error of each forecast per test month; positive if it was too low."""
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT), settings)
    error = F.col("actual") - F.col("predicted")
    return _long_predictions(run_backtest(split, settings).results).select(
        "month",
        "model",
        "actual",
        "predicted",
        error.alias("error"),
        round_half_even(F.when(F.col("actual") != 0, 100 * error / F.col("actual")), 1).alias("error_pct"),
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Every usable month's actual revenue beside each model's hold-out prediction."""
    split = split_features_from_master(load_master(spark, data_dir, *SERIES_INPUT), settings)
    predictions = _long_predictions(run_backtest(split, settings).results).select(
        F.col("month").alias(MONTH), "model", "predicted"
    )
    models = split.select(
        MONTH,
        "split",
        F.col(FORECAST_TARGET).cast("double").alias("actual"),
        F.explode(F.array(*[F.lit(m) for m in MODEL_NAMES.values()])).alias("model"),
    )
    crore = F.lit(1.0e7)
    return models.join(predictions, [MONTH, "model"], "left").select(
        MONTH,
        "model",
        "split",
        "actual",
        "predicted",
        (F.col("actual") / crore).alias("actual_crore"),
        (F.col("predicted") / crore).alias("predicted_crore"),
    )


#: Features whose future values follow from earlier revenue.
KNOWN_AHEAD = ("time_index", "lag_1", "lag_2", "lag_3", "rolling_mean_3")
HORIZON = 12


def continued(predict: Callable[[list[float]], float], recent: Sequence[float], time_index: int, months: int) -> list[float]:
    """Forecasts month by month: each one is then taken as observed for the next."""
    revenue = list(recent)
    for step in range(1, months + 1):
        lags = revenue[:-4:-1]
        revenue.append(predict([time_index + step, *lags, sum(lags) / 3]))
    return revenue[len(recent) :]


def forecast_ahead(features: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST, months: int = HORIZON) -> DataFrame:
    """Won revenue of the calendar months after the last one, by models trained on all usable months."""
    features = features.select(MONTH, FORECAST_TARGET, *KNOWN_AHEAD).persist()  # one row per month
    last = features.orderBy(F.desc(MONTH)).first()
    if last is None:
        raise ValueError("a revenue forecast needs a usable month")
    assembler = VectorAssembler(inputCols=list(KNOWN_AHEAD), outputCol="features")
    vectors = assembler.transform(features).select("features", F.col(FORECAST_TARGET).alias("label"))
    linear = fit_linear(features, KNOWN_AHEAD)
    forest, boosted = fit_all([(_forest(settings), vectors), (_boosted(settings), vectors)])
    low, high = features.agg(F.min(FORECAST_TARGET), F.max(FORECAST_TARGET)).first()
    features.unpersist()

    recent = [last["lag_2"], last["lag_1"], last[FORECAST_TARGET]]
    predictors = (
        linear.predict,
        lambda values: min(max(forest.predict(Vectors.dense(values)), low), high),
        lambda values: boosted.predict(Vectors.dense(values)),
    )
    ahead = [continued(predict, recent, last["time_index"], months) for predict in predictors]
    rows = [(last[MONTH], n + 1, *map(float, values)) for n, values in enumerate(zip(*ahead, strict=True))]
    table = features.sparkSession.createDataFrame(rows, "last string, horizon int, lr double, rf double, gbt double")
    month = F.date_format(F.add_months(F.to_date(F.concat("last", F.lit("-01"))), F.col("horizon")), "yyyy-MM")
    return table.select(
        month.alias("month"), "horizon", *[round_half_even(m, 0).alias(f"{m}_predicted") for m in ("lr", "rf", "gbt")]
    )


def future_revenue_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Won revenue of the twelve months after the last observed one, by three models."""
    return forecast_ahead(forecast_features_from_master(load_master(spark, data_dir, *SERIES_INPUT)), settings)


def boosted_forecast_importances(split: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST):
    """(feature, importance) pairs of the boosted forecaster trained on the 'train' months."""
    backtest = run_backtest(split, settings)
    values = backtest.boosted.featureImportances.toArray()
    return list(zip(FORECAST_FEATURES, (float(v) for v in values)))


OFFICE = "regional_office"
_OFFICE_OUT = StructType(
    [
        StructField(OFFICE, StringType()),
        StructField(MONTH, StringType()),
        StructField("actual", DoubleType()),
        StructField("predicted", DoubleType()),
    ]
)


def per_office_forecast_from_master(
    master: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Boosted backtest per office; each office's rows form one group, trained in parallel."""
    split = split_features_from_master(master, settings, (OFFICE,))
    rows = split.select(OFFICE, MONTH, "split", FORECAST_TARGET, *FORECAST_FEATURES)
    # Ship the small learner with the function, so executors need no installed package.
    cloudpickle.register_pickle_by_value(series_boosting)
    fit = series_boosting.backtest_series(
        OFFICE,
        MONTH,
        FORECAST_TARGET,
        FORECAST_FEATURES,
        rounds=settings.boost_rounds,
        learning_rate=settings.boost_rate,
        max_depth=settings.boost_depth,
        row_share=settings.boost_row_share,
        column_share=settings.boost_feature_share,
        seed=settings.seed,
    )
    return rows.groupBy(OFFICE).applyInPandas(fit, schema=_OFFICE_OUT)


def per_office_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted monthly revenue backtest for every regional office separately."""
    return per_office_forecast_from_master(load_master(spark, data_dir, *SERIES_INPUT))


# Reference SQL (DuckDB) for the exact forecast tables above.

_FEATURE_LIST = ", ".join(FEATURE_COLUMNS)

FORECAST_FEATURES_SQL = over_master(f", {monthly_features_sql()} SELECT {_FEATURE_LIST} FROM features")

FORECAST_SPLIT_SQL = over_master(
    f", {monthly_features_sql()} SELECT close_yearmonth, time_index, split FROM split"
)

FORECAST_SPLIT_BOUNDS_SQL = over_master(
    f""", {monthly_features_sql()}
SELECT split, min(close_yearmonth) AS first_month, max(close_yearmonth) AS last_month,
       count(*) AS months
FROM split GROUP BY split
"""
)

SCALED_FORECAST_FEATURES_SQL = over_master(
    f""", {monthly_features_sql()},
long AS (
  UNPIVOT (SELECT close_yearmonth, split,
                  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FORECAST_FEATURES)}
           FROM split)
  ON {", ".join(FORECAST_FEATURES)} INTO NAME feature VALUE value),
stats AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM long
          WHERE split = 'train' GROUP BY feature)
SELECT l.close_yearmonth, l.split, l.feature,
       (l.value - s.mean) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS scaled_value
FROM long l LEFT JOIN stats s ON l.feature = s.feature
"""
)

OFFICE_MONTHLY_FEATURES_SQL = over_master(
    f", {monthly_features_sql('regional_office')} SELECT regional_office, {_FEATURE_LIST} FROM features"
)

NAIVE_FORECAST_METRICS_SQL = over_master(
    f""", {monthly_features_sql()},
preds AS (
  SELECT 'lag_1' AS model, total_revenue AS actual, lag_1 AS predicted FROM split
  WHERE split = 'test'
  UNION ALL
  SELECT 'rolling_mean_3', total_revenue, rolling_mean_3 FROM split WHERE split = 'test'),
scored AS (SELECT *, predicted - actual AS err,
                  actual - avg(actual) OVER (PARTITION BY model) AS dev FROM preds)
SELECT model, count(*) AS test_months, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum(dev * dev) = 0 THEN CASE WHEN sum(err * err) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(err * err) / sum(dev * dev) END AS r2
FROM scored GROUP BY model
"""
)
