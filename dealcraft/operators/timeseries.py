"""Monthly revenue series and their lag features, for one series or many at once.

``series_keys`` partition the windows, so many series (per office, per product) are
computed in parallel; with no keys there is a single series, which by this point is one
row per month. Lags count rows, not calendar months: a month without won deals is
skipped, not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FORECAST_FEATURES = (
    "time_index",
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean_3",
    "num_deals",
    "avg_deal_value",
    "avg_duration",
)
FORECAST_TARGET = "total_revenue"
MONTH = "close_yearmonth"


def monthly_rollup(master: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Per series and close month of won deals: revenue, deals, mean value and duration."""
    won = master.where((F.col("is_won") == 1) & F.col(MONTH).isNotNull())
    for key in series_keys:
        won = won.where(F.col(key).isNotNull())
    return won.groupBy(*series_keys, MONTH).agg(
        F.sum("close_value").alias("total_revenue"),
        F.count("opportunity_id").alias("num_deals"),
        F.avg("close_value").alias("avg_deal_value"),
        F.avg("deal_duration_days").alias("avg_duration"),
    )


def with_lag_features(monthly: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add time index, three lags and the trailing three-row mean; keep complete rows.

    The trailing mean needs all three previous rows (Spark would otherwise average a
    partial frame), so every series starts at time index 4.
    """
    order = Window.partitionBy(*series_keys).orderBy(MONTH)
    previous3 = order.rowsBetween(-3, -1)
    revenue = F.col(FORECAST_TARGET)
    out = monthly.withColumns(
        {
            "time_index": F.row_number().over(order).cast("int"),
            "lag_1": F.lag(revenue, 1).over(order),
            "lag_2": F.lag(revenue, 2).over(order),
            "lag_3": F.lag(revenue, 3).over(order),
            "rolling_mean_3": F.when(
                F.count(revenue).over(previous3) == 3, F.avg(revenue).over(previous3)
            ),
        }
    )
    complete = F.lit(True)
    for c in FORECAST_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete & revenue.isNotNull())


def chronological_split(
    features: DataFrame, series_keys: Sequence[str] = (), train_share: float = 0.75
) -> DataFrame:
    """Mark the first ``floor(train_share * n)`` rows of each series 'train', the rest 'test'."""
    order = Window.partitionBy(*series_keys).orderBy(MONTH)
    whole = Window.partitionBy(*series_keys)
    position = F.row_number().over(order)
    cut = F.floor(F.count(F.lit(1)).over(whole) * F.lit(train_share))
    return features.withColumn(
        "split", F.when(position <= cut, F.lit("train")).otherwise(F.lit("test"))
    )


def standardize_long(
    split_features: DataFrame, features: Sequence[str] = FORECAST_FEATURES
) -> DataFrame:
    """Z-score each feature with the training rows' mean and population deviation.

    Returns one row per (month, feature). A deviation of 0 is treated as 1, and test rows
    use the training statistics.
    """
    long = split_features.select(
        MONTH, "split", *[F.col(c).cast("double").alias(c) for c in features]
    ).unpivot([MONTH, "split"], list(features), "feature", "value")
    stats = long.where(F.col("split") == "train").groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd")
    )
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return long.join(stats, "feature", "left").select(
        MONTH, "split", "feature", ((F.col("value") - F.col("_mean")) / sd).alias("scaled_value")
    )
