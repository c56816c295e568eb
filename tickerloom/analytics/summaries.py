"""Per-ticker metrics and chart data for the report.

Input rows are not deduplicated. Fact tables are aggregated before being joined to the `stocks` dimension.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct, when

from tickerloom.functions.dates import key_to_date
from tickerloom.functions.numbers import finite, is_finite, to_dollars
from tickerloom.operators.dimension import (
    left_join_to_stocks,
    aggregate_by_ticker,
    with_ticker,
)
from tickerloom.operators.hot_groups import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    with_neighbours,
)

# Window size, in rows, of the trend chart's moving average.
TREND_WINDOW_ROWS = 7


def closing_price_stats(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the average, minimum and maximum finite close per ticker with prices. Only the average is rounded."""
    close = finite(col("close"))
    return aggregate_by_ticker(
        prices,
        stocks,
        avg_closing_price=F.round(avg(close), 2),
        min_price=F.min(close),
        max_price=F.max(close),
    )


def total_dividends(dividends: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return total dividends in dollars for every stock, with 0 for stocks that paid none."""
    dividend_cents = dividends.groupBy("stock_id").agg(
        F.sum(col("dividend").cast("double")).alias("cents")
    )
    return left_join_to_stocks(stocks, dividend_cents).select(
        "ticker", to_dollars(col("cents")).alias("total_dividends")
    )


def insider_transaction_counts(transactions: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count stored insider transactions per ticker, omitting tickers that have none."""
    return aggregate_by_ticker(transactions, stocks, total_transactions=count("*"))


def average_sentiment(sentiments: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return mean sentiment per ticker to two decimal places, including unscored articles (stored as 0)."""
    return aggregate_by_ticker(
        sentiments, stocks, avg_sentiment=F.round(avg(finite(col("sentiment"))), 2)
    )


def aggregate_close_metrics(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the columns of both `closing_price_stats` and `price_extremes` in a single scan."""
    close = col("close")
    close_metrics = aggregate_by_ticker(
        prices,
        stocks,
        avg_closing_price=F.round(avg(finite(close)), 2),
        lowest=F.min(when(is_finite(close), struct(close, "date"))),
        highest=F.min(
            when(is_finite(close), struct((-close).alias("negated"), "date"))
        ),
    )
    return close_metrics.select(
        "ticker",
        "avg_closing_price",
        col("lowest.close").alias("min_price"),
        col("lowest.date").alias("min_date"),
        (-col("highest.negated")).alias("max_price"),
        col("highest.date").alias("max_date"),
    )


def select_price_extremes(close_metrics: DataFrame) -> DataFrame:
    """Select the price extremes from `aggregate_close_metrics` output for tickers that have a finite close."""
    return close_metrics.filter(isnotnull("min_price")).drop("avg_closing_price")


def price_extremes(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the minimum and maximum finite close per ticker, with the earliest date on which each occurred."""
    return select_price_extremes(
        aggregate_close_metrics(prices.filter(is_finite(col("close"))), stocks)
    )


def bar_series(*summaries: DataFrame) -> DataFrame:
    """Union the first metric of each summary into long-format bar chart data: `metric`, `ticker` and `value`."""

    def to_long_format(summary: DataFrame) -> DataFrame:
        metric = summary.columns[1]
        return summary.select(
            lit(metric).alias("metric"),
            "ticker",
            col(metric).cast("double").alias("value"),
        )

    return reduce(DataFrame.union, map(to_long_format, summaries))


def priced_tickers(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the tickers that have at least one stored price."""
    return stocks.join(
        prices.select("stock_id").distinct(), "stock_id", "left_semi"
    ).select("ticker")


def closing_price_series(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return all stored closes unmodified, sorted by ticker, date and `price_id`."""
    sort_cols = ["ticker", "date", "price_id"]
    return with_ticker(prices, stocks).select(*sort_cols, "close").orderBy(*sort_cols)


def chart_points(prices: DataFrame) -> DataFrame:
    """Parse date keys, drop rows with invalid dates and set non-finite closes to null. Duplicate dates are kept."""
    date = key_to_date(col("date")).alias("date")
    close = finite(col("close")).alias("close")
    return prices.select("price_id", "stock_id", date, close).filter(isnotnull("date"))


def moving_average(
    column: Column | str, window: WindowSpec, window_size: int
) -> Column:
    """Return the trailing mean, including the current row; null unless the frame has `window_size` non-null values."""
    frame = window.rowsBetween(1 - window_size, 0)
    return when(
        count(column).over(frame) == window_size,
        F.sum(column).over(frame) / window_size,
    )


def trend_series(
    prices: DataFrame,
    stocks: DataFrame,
    window_size: int = TREND_WINDOW_ROWS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each ticker's closes with a moving average over `window_size` rows ordered by date and `price_id`."""

    def compute_trend(
        group_prices: DataFrame, block_rows: int | None = None
    ) -> DataFrame:
        with_average = with_neighbours(
            chart_points(group_prices),
            ["stock_id"],
            ["date", "price_id"],
            window_size - 1,
            lambda window: {"moving_avg": moving_average("close", window, window_size)},
            block_rows,
        )
        return with_ticker(with_average, stocks).select(
            "price_id", "ticker", "date", "close", "moving_avg"
        )

    compute_trend_in_blocks = partial(compute_trend, block_rows=max_group_rows)
    return transform_by_group_size(
        prices, "stock_id", compute_trend, compute_trend_in_blocks, max_group_rows
    )
