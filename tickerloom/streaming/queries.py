"""Queries that replay a data directory's archived feeds through each streaming job, using a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import scratch_path
from tickerloom.sources import Feeds, read_table, working_copy
from tickerloom.streaming.insiders import LargeTradeAlerts
from tickerloom.streaming.job import StreamJob
from tickerloom.streaming.news import NewsIngest, NewsWithPrices, WeeklySentiment
from tickerloom.streaming.outages import FeedOutages
from tickerloom.streaming.prices import MovingAverage, PriceIngest, TrendSignals
from tickerloom.streaming.replay import replay
from tickerloom.streaming.state import PARTITIONS_SETTING


def _run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    # The state won't grow after the replay and each partition costs a commit per batch, so use at most one per core.
    job.state_partitions = min(
        int(job.spark.conf.get(PARTITIONS_SETTING)),
        job.spark.sparkContext.defaultParallelism,
    )
    return replay(job, Feeds(job.spark, data_dir), scratch_path(job.spark, "inbox"))


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each daily bar for symbols on the watchlist."""
    return _run_replay(
        PriceIngest(
            spark, scratch_path(spark, "bars"), read_table(spark, data_dir, "watchlist")
        ),
        data_dir,
    )


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and the mean of its last seven closes."""
    return _run_replay(MovingAverage(spark, scratch_path(spark, "averages")), data_dir)


def stream_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 7- and 30-close moving averages, with the trend at its latest and previous close."""
    return _run_replay(TrendSignals(spark, scratch_path(spark, "signals")), data_dir)


def stream_large_insider_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per insider trade of $250,000 or more."""
    return _run_replay(LargeTradeAlerts(spark, scratch_path(spark, "alerts")), data_dir)


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles and sentiments that the news stream appends to a copy of the store."""
    store = working_copy(spark, data_dir, "stocks", "news", "sentiments")
    return _run_replay(
        NewsIngest(store, read_table(spark, data_dir, "watchlist")), data_dir
    )


def stream_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's news sentiment over seven-day sliding windows of publication dates."""
    return _run_replay(
        WeeklySentiment(spark, scratch_path(spark, "sentiment")), data_dir
    )


def stream_news_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story joined to the next close of every symbol it mentions."""
    return _run_replay(NewsWithPrices(spark, scratch_path(spark, "matches")), data_dir)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage intervals for each feed and symbol."""
    return _run_replay(FeedOutages(spark, scratch_path(spark, "outages")), data_dir)
