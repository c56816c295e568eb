"""Market-wide analytics. `closes` comes from `series.daily_closes`.

Only tables with one row per date are broadcast or sorted in a single partition here, because their size does not
depend on the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    max_by,
    min_by,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickerloom.analytics.series import STOCK_KEYS, closes_with_returns
from tickerloom.functions.numbers import is_finite
from tickerloom.operators.dimension import left_join_to_stocks
from tickerloom.operators.numbering import descending_ranks
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import checkpoint
from tickerloom.sources.schemas import DIVIDEND_COLUMNS, FILING_COLUMNS


def top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` gainers and losers, ranked by absolute return with ties broken by ticker."""
    daily_return = col("daily_return")
    movers = (
        closes_with_returns(closes)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gain").otherwise("loss"))
    )
    ranked_movers = top_n_per_key(
        movers, ["date", "side"], [F.abs(daily_return).desc(), "ticker"], top_n, "place"
    )
    return ranked_movers.select(
        "date", "side", "place", "ticker", "close", "daily_return"
    )


def market_index(closes: DataFrame) -> DataFrame:
    """Compute an equal-weighted index (base 100), with daily counts of advancing, declining and unchanged tickers."""
    daily_return = col("daily_return")
    daily_stats = (
        closes_with_returns(closes)
        .groupBy("date")
        .agg(
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            count_if(daily_return == 0).alias("unchanged"),
            avg(daily_return).alias("mean_return"),
        )
    )
    running_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_stats.withColumn(
        "index_level", 100 * product(1 + col("mean_return")).over(running_window)
    )


def market_beta(closes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each ticker's returns on equal-weighted market returns to get beta, alpha and correlation."""
    stock_returns = checkpoint(
        closes_with_returns(closes).select(
            *STOCK_KEYS, "date", col("daily_return").alias("own")
        )
    )
    market_returns = stock_returns.groupBy("date").agg(avg("own").alias("market"))
    # Floating-point error can give a constant series a nonzero variance, so return null when min equals max.
    variances = [
        when(F.min(name) < F.max(name), var_pop(name)).alias(f"{name}_variance")
        for name in ("own", "market")
    ]
    moments = (
        stock_returns.join(broadcast(market_returns), "date")
        .groupBy(*STOCK_KEYS)
        .agg(
            count("*").alias("return_days"),
            avg("own").alias("own_mean"),
            avg("market").alias("market_mean"),
            covar_pop("own", "market").alias("covariance"),
            *variances,
        )
    )
    covariance = when(isnull("own_variance"), 0.0).otherwise(col("covariance"))
    beta = try_divide(covariance, "market_variance")
    return moments.filter(col("return_days") >= min_returns).select(
        "ticker",
        "return_days",
        beta.alias("beta"),
        (col("own_mean") - beta * col("market_mean")).alias("alpha"),
        try_divide(
            covariance, sqrt(col("own_variance") * col("market_variance"))
        ).alias("correlation"),
    )


def ticker_scorecard(
    closes: DataFrame,
    dividends: DataFrame,
    transactions: DataFrame,
    sentiments: DataFrame,
    stocks: DataFrame,
) -> DataFrame:
    """Compute and rank each stock's price growth, dividends, net insider buying and share of positive sentiment.

    Dividends and filings are deduplicated first, since they may have been loaded more than once.
    """

    def sum_deduplicated(
        facts: DataFrame, dedup_columns: list[str], value_column: str, alias: str
    ) -> DataFrame:
        return (
            facts.select("stock_id", *dedup_columns)
            .distinct()
            .groupBy("stock_id")
            .agg(F.sum(value_column).alias(alias))
        )

    price_growth = (max_by("close", "date") / min_by("close", "date")).alias(
        "price_growth"
    )
    sentiment = col("sentiment")
    positive_share = (count_if(sentiment > 0) / count("*")).alias("positive_share")
    metrics = left_join_to_stocks(
        stocks,
        closes.groupBy("stock_id").agg(price_growth),
        sum_deduplicated(dividends, DIVIDEND_COLUMNS, "dividend", "dividend_cents"),
        sum_deduplicated(transactions, FILING_COLUMNS, "change", "net_shares"),
        sentiments.filter(is_finite(sentiment) & (sentiment != 0))
        .groupBy("stock_id")
        .agg(positive_share),
    )
    metrics = checkpoint(metrics.fillna(0, ["dividend_cents", "net_shares"]))
    rank_columns = {
        "growth_rank": "price_growth",
        "dividend_rank": "dividend_cents",
        "insider_rank": "net_shares",
        "sentiment_rank": "positive_share",
    }
    return left_join_to_stocks(
        metrics, descending_ranks(metrics, "stock_id", rank_columns)
    ).drop("stock_id")
