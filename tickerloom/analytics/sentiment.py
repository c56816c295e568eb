"""News coverage and sentiment analyses. `mentions` and `deliveries` come from `feeds.stories`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tickerloom.functions.numbers import is_finite
from tickerloom.functions.text import url_host
from tickerloom.operators.dimension import (
    filter_known_stocks,
    aggregate_by_ticker,
    resolve_stock_ids,
    with_ticker,
)
from tickerloom.operators.timeline import as_of_join
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import materialize

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def provider_score() -> Column:
    """Return the sentiment if it is finite and non-zero, otherwise null. The loader stores 0 for unscored articles."""
    sentiment = col("sentiment")
    return when(is_finite(sentiment) & (sentiment != 0), sentiment)


def unscored_article_bias(sentiments: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each ticker's mean sentiment with and without the placeholder zeros of unscored articles."""
    return aggregate_by_ticker(
        sentiments.filter(is_finite(col("sentiment"))),
        stocks,
        articles=count("*"),
        unscored=count_if(col("sentiment") == 0),
        reported_mean=avg("sentiment"),
        scored_mean=avg(provider_score()),
    )


def publisher_sentiment(
    sentiments: DataFrame, news: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the article count, ticker count and mean sentiment of scored articles per publisher host."""
    hosts = news.select(
        "news_id", coalesce(url_host(col("url")), lit("unknown")).alias("host")
    )
    host_stock_totals = (
        sentiments.join(hosts, "news_id")
        .withColumn("score", provider_score())
        .groupBy("host", "stock_id")
        .agg(
            count("*").alias("articles"),
            count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    return (
        filter_known_stocks(host_stock_totals, stocks)
        .groupBy("host")
        .agg(
            F.sum("articles").alias("articles"),
            count("*").alias("tickers"),
            F.sum("scored").alias("scored"),
            try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
        )
    )


def extreme_headlines(
    sentiments: DataFrame, news: DataFrame, stocks: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most positive and most negative articles per ticker. Text is joined only after ranking."""
    sentiment = col("sentiment")
    scored_articles = (
        sentiments.filter(is_finite(sentiment))
        .groupBy("stock_id", "news_id")
        .agg(min_by(sentiment, "sentiment_id").alias("sentiment"))
        .filter(sentiment != 0)
        .join(news, "news_id", "left_semi")
        .withColumn("side", when(sentiment > 0, "positive").otherwise("negative"))
    )
    ranked = top_n_per_key(
        scored_articles,
        ["stock_id", "side"],
        [F.abs(sentiment).desc(), "news_id"],
        top_n,
        "place",
    )
    headlines = with_ticker(ranked, stocks).join(news, "news_id")
    return headlines.select(
        "ticker", "side", "place", "news_id", "title", "url", "sentiment"
    )


def stories_lost_to_other_tickers(
    deliveries: DataFrame, sentiments: DataFrame, news: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Count feed URLs that a symbol cannot load because they are stored under another ticker, per symbol and ticker."""
    news_stock_pairs = sentiments.select("news_id", "stock_id").distinct()
    url_stock_pairs = (
        news_stock_pairs.join(news, "news_id").select("url", "stock_id").distinct()
    )
    attributions = materialize(
        with_ticker(url_stock_pairs.dropna(), stocks).select("url", "ticker")
    )
    unmatched_deliveries = (
        deliveries.select("url", "symbol")
        .distinct()
        .join(
            attributions.withColumnRenamed("ticker", "symbol"),
            ["url", "symbol"],
            "left_anti",
        )
    )
    attributed_elsewhere = unmatched_deliveries.join(
        attributions.withColumnRenamed("ticker", "credited_ticker"), "url"
    )
    return attributed_elsewhere.groupBy("symbol", "credited_ticker").agg(
        count("*").alias("stories")
    )


def mention_sentiment(mentions: DataFrame) -> DataFrame:
    """Aggregate counts and sentiment per symbol over all stories that mention it, not only those attributed to it."""
    return (
        mentions.withColumn("symbols", count("*").over(Window.partitionBy("url")))
        .groupBy("symbol")
        .agg(
            count("*").alias("stories"),
            count_if(col("symbols") > 1).alias("shared_stories"),
            count("score").alias("scored_stories"),
            avg("score").alias("avg_sentiment"),
        )
    )


def daily_sentiment(mentions: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the number of scored `stories` and their mean `sentiment` per known stock and publication date."""
    daily_stats = (
        mentions.filter(isnotnull("published_day") & isnotnull("score"))
        .groupBy("symbol", col("published_day").alias("date"))
        .agg(count("*").alias("stories"), avg("score").alias("sentiment"))
    )
    return resolve_stock_ids(daily_stats, stocks).withColumnRenamed("symbol", "ticker")


def sentiment_vs_next_return(
    mentions: DataFrame, closes: DataFrame, stocks: DataFrame, max_days: int = 7
) -> DataFrame:
    """Join each day's news sentiment to the return from the last close on or before that day to the next close."""
    joined = as_of_join(
        daily_sentiment(mentions, stocks),
        closes.drop("ticker"),
        "stock_id",
        "before",
        "after",
    )
    within_tolerance = (datediff("date", "before.date") <= max_days) & (
        datediff("after.date", "date") <= max_days
    )
    next_return = when(within_tolerance, col("after.close") / col("before.close") - 1)
    return joined.select(
        "ticker", "date", "stories", "sentiment", next_return.alias("next_return")
    )


def approx_distinct_stories(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct URLs per fetch day, per trailing week and to date, using daily HyperLogLog sketches."""
    daily_sketches = deliveries.groupBy(
        col("fetched_at").cast("date").alias("fetch_day")
    ).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(xxhash64("url"), _HLL_LG_CONFIG_K).alias("sketch"),
    )

    def estimate_distinct_urls(start_offset_days: int) -> Column:
        window = Window.orderBy(unix_date("fetch_day")).rangeBetween(
            start_offset_days, 0
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "fetch_day",
        "deliveries",
        estimate_distinct_urls(0).alias("urls_day"),
        estimate_distinct_urls(-6).alias("urls_7d"),
        estimate_distinct_urls(Window.unboundedPreceding).alias("urls_to_date"),
    )
