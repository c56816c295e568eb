"""Predefined queries over a data directory that contains both the store's tables and the saved feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import (
    audits,
    dividends,
    insiders,
    market,
    momentum,
    network,
    panel,
    prices,
    sentiment,
    series,
    splits,
    summaries,
)
from tickerloom.defaults import AS_OF
from tickerloom.feeds.stories import (
    deduplicate_stories,
    scan_mentions,
    extract_story_deliveries,
)
from tickerloom.session import scratch_path
from tickerloom.sources import Store, read_table, read_tables
from tickerloom.sources.table import Table, new_batch_name

TICKER_OVERVIEW = """
WITH priced AS (SELECT stock_id, count(*) AS price_rows FROM stock_prices GROUP BY stock_id),
paid AS (SELECT stock_id, sum(dividend) AS dividend_cents FROM dividends GROUP BY stock_id),
filed AS (SELECT stock_id, count(*) AS insider_rows FROM insider_transactions GROUP BY stock_id),
covered AS (
    SELECT stock_id, count(*) AS articles, max(news_id) AS latest_id
    FROM (SELECT DISTINCT stock_id, news_id FROM sentiments) AS links
    JOIN news USING (news_id)
    GROUP BY stock_id
),
titled AS (SELECT stock_id, articles, title FROM covered JOIN news ON news_id = latest_id)
SELECT ticker,
       coalesce(price_rows, 0) AS price_rows,
       coalesce(dividend_cents, 0) AS dividend_cents,
       coalesce(insider_rows, 0) AS insider_rows,
       coalesce(articles, 0) AS articles,
       title AS latest_title
FROM stocks
LEFT JOIN priced USING (stock_id)
LEFT JOIN paid USING (stock_id)
LEFT JOIN filed USING (stock_id)
LEFT JOIN titled USING (stock_id)
"""

PRICE_SCREEN = """
WITH ranges AS (
    SELECT stock_id, count(*) AS closes, min(close) AS low, max(close) AS high,
           max_by(close, struct(date, -price_id)) AS last_close
    FROM stock_prices
    WHERE date BETWEEN :first_day AND :last_day AND close > 0 AND close < double('inf')
    GROUP BY stock_id
)
SELECT ticker, closes, low, high, last_close, 1 - last_close / high AS below_high
FROM ranges JOIN stocks USING (stock_id)
WHERE last_close >= high * (1 - :within)
"""


def _read_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stocks")


def _read_closes(spark: SparkSession, data_dir: str, *other_prices: str) -> DataFrame:
    return series.daily_closes(
        *read_tables(spark, data_dir, "stock_prices", "stocks"), *other_prices
    )


def _read_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_daily_payouts(read_table(spark, data_dir, "dividends"))


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.deduplicate_trades(
        read_table(spark, data_dir, "insider_transactions")
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_story_deliveries(read_table(spark, data_dir, "news_responses"))


def closing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum close per ticker."""
    return summaries.closing_price_stats(
        *read_tables(spark, data_dir, "stock_prices", "stocks")
    )


def total_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total dividends per stock, in dollars."""
    return summaries.total_dividends(
        *read_tables(spark, data_dir, "dividends", "stocks")
    )


def insider_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored insider transactions per ticker."""
    return summaries.insider_transaction_counts(
        *read_tables(spark, data_dir, "insider_transactions", "stocks")
    )


def average_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean article sentiment per ticker."""
    return summaries.average_sentiment(
        *read_tables(spark, data_dir, "sentiments", "stocks")
    )


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dates on which each ticker reached its minimum and maximum close."""
    return summaries.price_extremes(
        *read_tables(spark, data_dir, "stock_prices", "stocks")
    )


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for all four per-ticker bar charts."""
    chart_queries = (
        closing_price_stats,
        total_dividends,
        insider_transaction_counts,
        average_sentiment,
    )
    return summaries.bar_series(*(query(spark, data_dir) for query in chart_queries))


def priced_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that have price data to chart."""
    return summaries.priced_tickers(
        *read_tables(spark, data_dir, "stock_prices", "stocks")
    )


def closing_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored closes sorted by ticker and date, for export."""
    return summaries.closing_price_series(
        *read_tables(spark, data_dir, "stock_prices", "stocks")
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its seven-row moving average, for the trend chart."""
    return summaries.trend_series(
        *read_tables(spark, data_dir, "stock_prices", "stocks")
    )


def sql_ticker_overview(
    spark: SparkSession, data_dir: str, query: str = TICKER_OVERVIEW
) -> DataFrame:
    """Run a SQL query against the store. The default query summarises each table per ticker."""
    return Store(spark, data_dir).sql_query(query)


def stocks_near_high(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, within: float = 0.05
) -> DataFrame:
    """Find tickers whose last close is at most the fraction `within` below the 52-week high, via parameterised SQL."""
    first_day, last_day = (
        int(f"{day:%Y%m%d}") for day in (as_of - dt.timedelta(weeks=52), as_of)
    )
    parameters = {"first_day": first_day, "last_day": last_day, "within": within}
    return Store(spark, data_dir).sql_query(PRICE_SCREEN, parameters)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows, duplicates and invalid values in the store, per rule."""
    table_names = (
        "stocks",
        "stock_prices",
        "dividends",
        "insider_transactions",
        "news",
        "sentiments",
    )
    return audits.store_integrity_audit(*read_tables(spark, data_dir, *table_names))


def reload_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dividend totals and insider transaction counts with and without the duplicates from reloads."""
    return audits.reload_inflation(
        *read_tables(spark, data_dir, "dividends", "insider_transactions", "stocks")
    )


def priced_ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length and freshness of each stored price history."""
    return audits.priced_ticker_freshness(
        *read_tables(spark, data_dir, "stock_prices", "stocks", "watchlist")
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the price histories that need a backfill."""
    return audits.price_gaps(*read_tables(spark, data_dir, "stock_prices", "stocks"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns."""
    return prices.daily_returns(_read_closes(spark, data_dir))


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into monthly OHLC bars."""
    return prices.monthly_ohlc(_read_closes(spark, data_dir, "open", "high", "low"))


def calendar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every calendar day, forward-filling weekends and gaps."""
    return prices.calendar_closes(_read_closes(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 7- and 30-period moving averages of the close."""
    return prices.moving_average_crossovers(_read_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling window of 20 returns."""
    return prices.rolling_volatility(_read_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest peak-to-trough decline per ticker."""
    return prices.max_drawdown(_read_closes(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per ticker."""
    return prices.price_trend_fit(_read_closes(spark, data_dir))


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans of 7 and 30 closes."""
    return prices.exponential_moving_average(_read_closes(spark, data_dir))


def trend_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversals between uptrends and downtrends, using a 20% threshold."""
    return prices.trend_reversals(_read_closes(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for detected stock splits."""
    bars = _read_closes(spark, data_dir, "open", "high", "low")
    return splits.split_adjusted_prices(
        bars, *read_tables(spark, data_dir, "price_bars", "stocks")
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns and turnover of five portfolios ranked by split-adjusted six-month momentum."""
    return momentum.momentum_backtest(
        momentum.adjust_for_integer_splits(_read_closes(spark, data_dir))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(_read_closes(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted market index and daily market breadth."""
    return market.market_index(_read_closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market."""
    return market.market_beta(_read_closes(spark, data_dir))


def ticker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocks on growth, dividends, insider buying and news sentiment."""
    tables = read_tables(
        spark, data_dir, "dividends", "insider_transactions", "sentiments", "stocks"
    )
    return market.ticker_scorecard(_read_closes(spark, data_dir), *tables)


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month dividends divided by the latest close."""
    return dividends.dividend_yield(
        _read_closes(spark, data_dir), _read_payouts(spark, data_dir)
    )


def dividend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual dividends and the number of consecutive years of growth."""
    return dividends.dividend_growth(
        _read_payouts(spark, data_dir), _read_stocks(spark, data_dir)
    )


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and total-return indexes per ticker."""
    return dividends.total_return(
        _read_closes(spark, data_dir), _read_payouts(spark, data_dir)
    )


def dividend_calendar(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each dividend payer's payment frequency, its next expected dividend and whether that is overdue."""
    return dividends.dividend_calendar(
        _read_payouts(spark, data_dir), _read_stocks(spark, data_dir), as_of
    )


def ex_dividend_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price drop on ex-dividend dates with the dividend paid, per ticker and overall."""
    return dividends.ex_dividend_price_drop(
        _read_closes(spark, data_dir), _read_payouts(spark, data_dir)
    )


def insider_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate insider buying and selling by ticker, by month and by both, with a grand total."""
    return insiders.insider_flow_rollup(
        _read_trades(spark, data_dir), _read_stocks(spark, data_dir)
    )


def insider_filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise insider filing delays per ticker."""
    return insiders.insider_filing_delays(
        _read_trades(spark, data_dir), _read_stocks(spark, data_dir)
    )


def insider_trades_vs_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare insider trade prices with the close as of the trade date."""
    return insiders.insider_trades_vs_close(
        _read_trades(spark, data_dir),
        _read_closes(spark, data_dir),
        _read_stocks(spark, data_dir),
    )


def insider_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over 1, 5 and 20 closes after insider trades were disclosed."""
    return insiders.insider_forward_returns(
        _read_trades(spark, data_dir), _read_closes(spark, data_dir)
    )


def insider_buying_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of insider purchases at most a week apart."""
    return insiders.insider_buying_bursts(
        _read_trades(spark, data_dir), _read_stocks(spark, data_dir)
    )


def insider_trades_before_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report insider trading activity in the 30 days before each dividend."""
    trades = _read_trades(spark, data_dir)
    payouts = _read_payouts(spark, data_dir)
    return insiders.insider_trades_before_dividends(
        trades, payouts, _read_stocks(spark, data_dir)
    )


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of insider trade values."""
    return insiders.approx_trade_value_quantiles(
        _read_trades(spark, data_dir), _read_stocks(spark, data_dir)
    )


def unscored_article_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much unscored articles bias the reported sentiment towards zero."""
    return sentiment.unscored_article_bias(
        *read_tables(spark, data_dir, "sentiments", "stocks")
    )


def publisher_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count, ticker count and mean sentiment per publisher."""
    return sentiment.publisher_sentiment(
        *read_tables(spark, data_dir, "sentiments", "news", "stocks")
    )


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative headlines per ticker."""
    return sentiment.extreme_headlines(
        *read_tables(spark, data_dir, "sentiments", "news", "stocks")
    )


def stories_lost_to_other_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stories in each symbol's feed that were attributed to other tickers instead."""
    tables = read_tables(spark, data_dir, "sentiments", "news", "stocks")
    return sentiment.stories_lost_to_other_tickers(
        _read_deliveries(spark, data_dir), *tables
    )


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per symbol, counting each story for every symbol it mentions."""
    return sentiment.mention_sentiment(
        scan_mentions(read_table(spark, data_dir, "news_responses"))
    )


def sentiment_vs_next_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily news sentiment to the next close-to-close return."""
    mentions = scan_mentions(read_table(spark, data_dir, "news_responses"))
    return sentiment.sentiment_vs_next_return(
        mentions, _read_closes(spark, data_dir), _read_stocks(spark, data_dir)
    )


def daily_ticker_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the month-partitioned `panel` table with prices, dividends, filings and news per ticker and trading day.

    The table is written under `output_dir`, which defaults to a new shared scratch directory. The store is only read.
    """
    mentions = scan_mentions(read_table(spark, data_dir, "news_responses"))
    sentiment_df = sentiment.daily_sentiment(mentions, _read_stocks(spark, data_dir))
    panel_df = panel.daily_ticker_panel(
        _read_closes(spark, data_dir),
        _read_payouts(spark, data_dir),
        _read_trades(spark, data_dir),
        sentiment_df,
    )
    table_path = f"{output_dir or scratch_path(spark, 'panel')}/panel"
    table = Table(
        spark,
        table_path,
        panel.PANEL_SCHEMA,
        date_key="year(date) * 10000 + month(date) * 100 + day(date)",
    )
    table.replace(panel_df, new_batch_name("panel"))
    return table.read()


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles delivered by the news feed."""
    return sentiment.approx_distinct_stories(_read_deliveries(spark, data_dir))


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols mentioned together in at least two stories."""
    return network.co_mention_pairs(
        deduplicate_stories(_read_deliveries(spark, data_dir))
    )


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer groups of symbols in the news co-mention graph."""
    return network.co_mention_groups(
        deduplicate_stories(_read_deliveries(spark, data_dir))
    )


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's PageRank in the news co-mention graph."""
    return network.co_mention_rank(
        deduplicate_stories(_read_deliveries(spark, data_dir))
    )
