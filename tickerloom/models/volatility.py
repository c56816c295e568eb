"""Forecast each ticker's volatility from its returns over the trailing week, month, quarter and full history.

The model is a heterogeneous autoregression (Corsi, 2009) on a log scale. The features are mean absolute returns,
dampened above 5%, which are far less sensitive to an unadjusted split than a standard deviation is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expm1,
    greatest,
    isnotnull,
    lead,
    lit,
    log1p,
    row_number,
    stddev_samp,
    when,
)

from tickerloom.analytics.series import (
    history,
    closes_with_returns,
    with_trailing_means,
)
from tickerloom.functions.numbers import log_dampen
from tickerloom.models.training import fit_and_save
from tickerloom.session import checkpoint

HORIZON = 20

_LOOKBACK_WINDOWS = {
    "week": ("move", 5),
    "month": ("move", 20),
    "quarter": ("move", 60),
    "ever": ("move", None),
}
# Values are divided by this unit before log1p, so a stock with a constant price maps to 0.
_LOG_SCALE_UNIT = 0.002
_TYPICAL_RETURN = 0.05


def _to_log_scale(value: Column) -> Column:
    return log1p(value / _LOG_SCALE_UNIT)


def build_volatility_dataset(closes: DataFrame) -> DataFrame:
    """Build the features (`inputs`) for each ticker and day with at least `HORIZON` returns of history.

    `actual` is the standard deviation of the next `HORIZON` returns and `known_on` is the date of the last one;
    both are null until the full horizon is available.
    """
    dampened_return = log_dampen(F.abs("daily_return"), _TYPICAL_RETURN)
    features = array(*(_to_log_scale(col(name)) for name in _LOOKBACK_WINDOWS))
    known_on = lead("date", HORIZON).over(history())
    actual = stddev_samp("daily_return").over(history().rowsBetween(1, HORIZON))
    dataset = with_trailing_means(
        closes_with_returns(closes).withColumn("move", dampened_return),
        _LOOKBACK_WINDOWS,
    ).select(
        "ticker",
        "date",
        features.alias("inputs"),
        known_on.alias("known_on"),
        when(known_on.isNotNull(), actual).alias("actual"),
        row_number().over(history()).alias("seen"),
    )
    return dataset.filter(col("seen") >= HORIZON).drop("seen")


def train_volatility_model(
    dataset: DataFrame, cutoff: dt.date, model_path: str
) -> None:
    """Train on the rows whose label was known before `cutoff`, and save the model."""
    train_df = dataset.filter(col("known_on") < cutoff).select(
        array_to_vector("inputs").alias("features"),
        _to_log_scale(col("actual")).alias("label"),
    )
    fit_and_save(
        LinearRegression(solver="normal", regParam=1e-6),
        train_df,
        len(_LOOKBACK_WINDOWS),
        model_path,
    )


def forecast_volatility(dataset: DataFrame, model_path: str) -> DataFrame:
    """Score `dataset` with the saved model and return `predicted` and `actual` volatility."""
    scored = LinearRegressionModel.load(model_path).transform(
        dataset.withColumn("features", array_to_vector("inputs"))
    )
    predicted = expm1(greatest("prediction", lit(0.0))) * _LOG_SCALE_UNIT
    return scored.select("ticker", "date", "actual", predicted.alias("predicted"))


def volatility_forecast(
    closes: DataFrame, cutoff: dt.date, model_path: str
) -> DataFrame:
    """Run a backtest: train on labels known before `cutoff` and forecast the labelled rows from `cutoff` onward."""
    dataset = checkpoint(build_volatility_dataset(closes).filter(isnotnull("known_on")))
    train_volatility_model(dataset, cutoff, model_path)
    return forecast_volatility(dataset.filter(col("date") >= cutoff), model_path)
