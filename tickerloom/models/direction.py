"""Predict whether a ticker's next close will be higher from its returns, insider filings and news.

Forecasts are made at the end of each UTC day using only information public by then. To avoid look-ahead bias,
insider trades count from their filing date, not their transaction date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lead,
    signum,
    unix_date,
    zeroifnull,
)

from tickerloom.analytics.series import (
    history,
    closes_with_returns,
    with_trailing_means,
)
from tickerloom.functions.numbers import log_dampen
from tickerloom.models.training import fit_and_save
from tickerloom.session import checkpoint

FEATURE_COLUMNS = [
    "last_move",
    "week_drift",
    "month_drift",
    "month_unrest",
    "up_share",
    "flat_share",
    "week_insider_buying",
    "month_insider_buying",
    "fresh_tone",
    "week_tone",
]

# Returns beyond this magnitude, such as those from unadjusted splits, are log-scaled in the features.
_TYPICAL_RETURN = 0.02


def _compute_price_features(closes: DataFrame) -> DataFrame:
    scaled_return = log_dampen(col("daily_return"), _TYPICAL_RETURN)
    label_cols = {
        "rose": lead("close").over(history()) > col("close"),
        "known_on": lead("date").over(history()),
    }
    return_cols = {
        "last_move": scaled_return,
        "size": F.abs(scaled_return),
        "up": (scaled_return > 0).cast("int"),
        "flat": (scaled_return == 0).cast("int"),
    }
    mean_specs = {
        "week_drift": ("last_move", 5),
        "month_drift": ("last_move", 20),
        "month_unrest": ("size", 20),
        "up_share": ("up", None),
        "flat_share": ("flat", 20),
    }
    returns = closes_with_returns(closes.withColumns(label_cols)).withColumns(
        return_cols
    )
    return with_trailing_means(returns, mean_specs).select(
        "stock_id", "ticker", "date", *label_cols, "last_move", *mean_specs
    )


def build_direction_dataset(
    closes: DataFrame, trades: DataFrame, daily_news: DataFrame
) -> DataFrame:
    """Build the `FEATURE_COLUMNS` and the `rose` label for every ticker and date with a return.

    `rose` indicates whether the next close was higher and `known_on` is its date; both are null if there is no next
    close. `daily_news` is the output of `analytics.sentiment.daily_sentiment`.
    """
    filings = (
        trades.filter(isnotnull("filing_date") & (col("transaction_price") > 0))
        .groupBy("stock_id", col("filing_date").alias("date"))
        .agg(
            F.sum(signum("change")).alias("net_buys"), count("change").alias("filings")
        )
    )
    sentiment = daily_news.select(
        "stock_id", "date", "stories", (col("sentiment") * col("stories")).alias("tone")
    )

    def smoothed_mean(value_col: str, count_col: str, days: int) -> Column:
        """Return the per-event mean of `value_col` over the trailing `days`, shrunk toward 0 for small counts."""
        window = (
            Window.partitionBy("stock_id")
            .orderBy(unix_date("date"))
            .rangeBetween(1 - days, 0)
        )
        return zeroifnull(
            F.sum(value_col).over(window) / (F.sum(count_col).over(window) + 1)
        )

    event_features = {
        "week_insider_buying": smoothed_mean("net_buys", "filings", 7),
        "month_insider_buying": smoothed_mean("net_buys", "filings", 30),
        "fresh_tone": smoothed_mean("tone", "stories", 1),
        "week_tone": smoothed_mean("tone", "stories", 7),
    }
    return (
        _compute_price_features(closes)
        .unionByName(filings, allowMissingColumns=True)
        .unionByName(sentiment, allowMissingColumns=True)
        .withColumns(event_features)
        .filter(isnotnull("ticker"))
        .select("ticker", "date", "rose", "known_on", *FEATURE_COLUMNS)
    )


def _with_features(dataset: DataFrame) -> DataFrame:
    return dataset.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))


def train_direction_model(dataset: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled rows and save the model."""
    examples = _with_features(dataset.filter(isnotnull("rose"))).withColumn(
        "label", col("rose").cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-5
    )
    fit_and_save(
        estimator,
        examples.select("features", "label"),
        len(FEATURE_COLUMNS),
        model_path,
    )


def predict_direction(dataset: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's probability of a higher next close per row, with the predicted and actual direction."""
    scored = LogisticRegressionModel.load(model_path).transform(_with_features(dataset))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "ticker",
        "date",
        probability.alias("probability_up"),
        (probability > 0.5).alias("predicted_up"),
        col("rose").alias("actual_up"),
    )


def next_day_direction(
    closes: DataFrame,
    trades: DataFrame,
    daily_news: DataFrame,
    cutoff: dt.date,
    model_path: str,
) -> DataFrame:
    """Train on labels known before `cutoff` and predict every date on or after it.

    Each ticker's latest date is a live forecast, with a null `actual_up`.
    """
    dataset = checkpoint(build_direction_dataset(closes, trades, daily_news))
    train_direction_model(dataset.filter(col("known_on") < cutoff), model_path)
    return predict_direction(dataset.filter(col("date") >= cutoff), model_path)
