"""Model queries over a data directory. Trained models are saved to `model_path`, by default a new scratch directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import series
from tickerloom.analytics.sentiment import daily_sentiment
from tickerloom.defaults import DIRECTION_CUTOFF, VOLATILITY_CUTOFF
from tickerloom.feeds.stories import scan_mentions
from tickerloom.models import (
    anomalies,
    clusters,
    direction,
    factors,
    headlines,
    similarity,
    volatility,
)
from tickerloom.models.vectors import return_vectors
from tickerloom.session import scratch_path
from tickerloom.sources import read_tables


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_closes(*read_tables(spark, data_dir, "stock_prices", "stocks"))


def headline_sentiment_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict sentiment from titles for unscored articles and a 20% holdout of the scored ones."""
    sentiments, news = read_tables(spark, data_dir, "sentiments", "news")
    return headlines.headline_sentiment_model(
        sentiments, news, model_path or scratch_path(spark, "model")
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = VOLATILITY_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return predicted and actual volatility over the next 20 returns for each day from `cutoff` onward."""
    return volatility.volatility_forecast(
        _closes(spark, data_dir), cutoff, model_path or scratch_path(spark, "model")
    )


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DIRECTION_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability of a higher next close for each ticker and day from `cutoff` onward."""
    transactions, responses, stocks = read_tables(
        spark, data_dir, "insider_transactions", "news_responses", "stocks"
    )
    return direction.next_day_direction(
        _closes(spark, data_dir),
        series.deduplicate_trades(transactions),
        daily_sentiment(scan_mentions(responses), stocks),
        cutoff,
        model_path or scratch_path(spark, "model"),
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by mean return, volatility and fraction of up days."""
    return clusters.ticker_clusters(_closes(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the top three common return factors."""
    return factors.return_factors(return_vectors(_closes(spark, data_dir)))


def correlated_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs, such as two share classes or two spellings of a symbol."""
    return similarity.correlated_ticker_pairs(return_vectors(_closes(spark, data_dir)))


def unusual_insider_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each insider trade for anomalies in size, price, timing and filing delay."""
    transactions, stocks = read_tables(
        spark, data_dir, "insider_transactions", "stocks"
    )
    return anomalies.unusual_insider_trades(
        series.deduplicate_trades(transactions), _closes(spark, data_dir), stocks
    )
