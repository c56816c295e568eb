"""Streaming jobs for the news feed. Responses must arrive in `response_id` order, as the first record per URL is kept."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    date_sub,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickerloom.feeds.news import (
    deduplicate_articles_by_url,
    scan_news_feed,
    filter_new_articles,
)
from tickerloom.feeds.prices import get_valid_closes
from tickerloom.feeds.responses import (
    get_accepted_records,
    get_rejected_records,
    filter_by_watchlist,
    checkpoint_entries,
)
from tickerloom.feeds.stories import extract_story_deliveries, extract_story_mentions
from tickerloom.operators.dimension import with_ticker
from tickerloom.operators.numbering import NumberedRows, number_rows
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.plans.appends import append_articles
from tickerloom.plans.tidy import merge_small_batches
from tickerloom.plans.watchlist import register_tickers
from tickerloom.session import checkpoint_with_counts
from tickerloom.sources import Store
from tickerloom.sources.table import BATCH_COLUMN, Table
from tickerloom.streaming.job import ResultTable, RunningQueries, StreamJob
from tickerloom.streaming.state import deduplicate_by_key, track_max_per_slot

_WINDOWS_SCHEMA = "symbol STRING, window_start DATE, stories BIGINT, score_sum DOUBLE"
_MATCHES_SCHEMA = "url STRING, symbol STRING, published_day DATE, nearness INT, version BIGINT, close DOUBLE"
# Closes after the publication day are ranked by these columns, descending. `nearness` is the negated day offset, and
# `version` is the ID of the batch that emitted the close. A close is emitted only if it supersedes that day's earlier ones.
_CLOSE_PRECEDENCE = ["nearness", "version"]
# State store cost depends far more on row count than on size, so this many days of a symbol's closes share one row.
_PERIOD_DAYS = 32


def _deduplicate_stories(responses: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        extract_story_deliveries(responses),
        ["url"],
        ["response_id", "pos", "published_day", "entities"],
    )


class NewsIngest(StreamJob):
    """Appends each new article for a watchlist symbol to a store, with one linked sentiment row.

    Other jobs may write to the store between batches, so URLs are deduplicated against the store instead of streaming
    state. Each batch reopens the store and reads only the pages that could contain its URLs.
    """

    feeds = ("news_responses",)

    _NAME = "news_stream"

    def __init__(self, store: Store, watchlist: DataFrame):
        super().__init__(store.spark, f"{store.root}/{self._NAME}")
        self._store_root = store.root
        self._watched = register_tickers(store, watchlist).symbols

    @property
    def store(self) -> Store:
        return Store(self.spark, self._store_root)

    def prepare(self, responses: DataFrame) -> DataFrame:
        return scan_news_feed(filter_by_watchlist(responses, self._watched))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        store = self.store

        def select_articles() -> tuple[NumberedRows, DataFrame]:
            entries = checkpoint_entries(changes)
            articles = get_accepted_records(entries)
            deduplicated = deduplicate_articles_by_url(articles, ["response_id", "pos"])
            new_articles = filter_new_articles(
                deduplicated, store.news_urls(articles)
            ).join(self._watched, "symbol")
            return number_rows(new_articles), get_rejected_records(entries)

        append_articles(store, select_articles, f"{self._NAME}-{batch_id}")
        for table in (store.table("sentiments"), store.quarantine):
            merge_small_batches(table, prefix=f"{self._NAME}-")

    def read(self) -> DataFrame:
        """Return the articles this job has appended since `sentiments` was last rewritten, with ticker and sentiment."""
        store = self.store
        job_sentiments = store.scan("sentiments").filter(
            col(BATCH_COLUMN).startswith(f"{self._NAME}-")
        )
        articles = with_ticker(
            store.read("news").join(job_sentiments, "news_id"), store.read("stocks")
        )
        return articles.select("news_id", "ticker", "url", "title", "sentiment")


def _aggregate_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "window_start").agg(
        *(F.sum(name).alias(name) for name in ("stories", "score_sum"))
    )


class WeeklySentiment(StreamJob):
    """Maintains each symbol's story count and mean score over sliding windows of publication days.

    Stories are deduplicated in streaming state, and each batch appends partial window aggregates for its new stories.
    """

    feeds = ("news_responses",)

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self.result = ResultTable(
            Table(spark, f"{folder}/windows", _WINDOWS_SCHEMA), _aggregate_windows
        )
        self._window_days = window_days
        self.fixed_settings = {"window_days": window_days}

    def prepare(self, responses: DataFrame) -> DataFrame:
        return _deduplicate_stories(responses)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        window_starts = explode(
            sequence(date_sub("published_day", self._window_days - 1), "published_day")
        )
        scores = (
            extract_story_mentions(changes)
            .filter(isnotnull("score"))
            .withColumnRenamed("score", "score_sum")
        )
        self.result.add(
            _aggregate_windows(
                scores.withColumns({"window_start": window_starts, "stories": lit(1)})
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        avg_sentiment = (col("score_sum") / col("stories")).alias("avg_sentiment")
        return self.result.read().select(
            "symbol", "window_start", "stories", avg_sentiment
        )


def _period_of(epoch_day: Column) -> Column:
    return floor(epoch_day / _PERIOD_DAYS)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return top_n_per_key(
        matches, ["url", "symbol"], [desc(name) for name in _CLOSE_PRECEDENCE]
    )


class NewsWithPrices(StreamJob):
    """Joins the news and price streams, matching each story and symbol to the first close after the publication day.

    One query emits the mentions in each new story. Another emits new or corrected closes, with one row per symbol and
    period of about a month. A third runs a stateful stream-stream join, so either side may arrive first.
    The join key is salted: stories for a symbol and period are split into `lanes` buckets, with closes replicated to each.
    """

    feeds = ("news_responses", "price_bars")

    def __init__(
        self, spark: SparkSession, folder: str, max_days: int = 5, lanes: int = 4
    ):
        super().__init__(spark, folder)
        self.result = ResultTable(
            Table(spark, f"{folder}/matches", _MATCHES_SCHEMA), _select_best_matches
        )
        self._max_days, self._lanes = max_days, lanes
        self.fixed_settings = {
            "max_days": max_days,
            "lanes": lanes,
            "period_days": _PERIOD_DAYS,
        }

    def start(
        self, responses: DataFrame, bars: DataFrame, **trigger: Any
    ) -> RunningQueries:
        symbols = explode(array_distinct("entities.symbol")).alias("symbol")
        mentions = (
            _deduplicate_stories(responses)
            .select("url", "published_day", symbols)
            .dropna()
        )
        day = unix_date("date")
        bucketed = get_valid_closes(bars).withColumns(
            {"period": _period_of(day), "slot": pmod(day, lit(_PERIOD_DAYS))}
        )
        latest = track_max_per_slot(
            bucketed,
            ["symbol", "period"],
            "slot",
            _PERIOD_DAYS,
            ["fetched_at", "ts", "close"],
        )
        closes = latest.select("symbol", "period", col("maxima.close").alias("closes"))

        upstream_queries, staged = zip(
            self._relay("mentions", mentions, trigger),
            self._relay("closes", closes, trigger),
        )
        if trigger.get("availableNow", not trigger):
            RunningQueries(list(upstream_queries)).wait()
        return RunningQueries(
            [
                *upstream_queries,
                self._start_query(
                    "main", self.prepare(*staged), self.apply, trigger, "append"
                ),
            ]
        )

    def prepare(self, mentions: DataFrame, closes: DataFrame) -> DataFrame:
        salt = pmod(xxhash64("url"), lit(self._lanes))
        all_salts = lit(list(range(self._lanes)))
        day = unix_date("published_day")
        periods = explode(
            sequence(_period_of(day + 1), _period_of(day + self._max_days))
        )
        salted_mentions = (
            mentions.drop("version")
            .withColumn("lane", salt.cast("int"))
            .withColumn("period", periods)
        )
        joined = salted_mentions.join(
            closes.withColumn("lane", explode(all_salts)), ["symbol", "period", "lane"]
        )
        candidates = joined.withColumn(
            "nearness", explode(lit(list(range(-self._max_days, 0))))
        )
        close = get(
            "closes", (day - col("nearness") - col("period") * _PERIOD_DAYS).cast("int")
        )
        return candidates.select(
            "url", "symbol", "published_day", *_CLOSE_PRECEDENCE, close.alias("close")
        ).dropna()

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.result.add(_select_best_matches(changes), batch_id)

    def read(self) -> DataFrame:
        close_date = date_sub("published_day", "nearness").alias("close_date")
        return self.result.read().select(
            "url", "symbol", "published_day", close_date, "close"
        )

    def _relay(
        self, name: str, changes: DataFrame, trigger: dict[str, Any]
    ) -> tuple[StreamingQuery, DataFrame]:
        """Append updates to a staging table and stream it back, since stream-stream joins need append-only inputs."""
        table = Table(
            self.spark,
            f"{self.folder}/{name}",
            ", ".join([*map(" ".join, changes.dtypes), "version bigint"]),
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            checkpointed_df, (row_count,) = checkpoint_with_counts(batch_df, lit(True))
            if row_count:
                table.append(
                    checkpointed_df.withColumn("version", lit(batch_id)), str(batch_id)
                )

        table.files.make_folder(table.path)
        staged_stream = self.spark.readStream.schema(table.schema).parquet(
            table.path, recursiveFileLookup=True
        )
        return self._start_query(name, changes, append_batch, trigger), staged_stream
