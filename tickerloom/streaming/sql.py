"""DuckDB reference queries that compute each streaming job's final table from the full feeds, for parity tests.

The news ingest query omits `news_id` because the generated keys depend on batch boundaries.
"""

from tickerloom.feeds.sql import (
    ALL_RESPONSES,
    IS_VALID_RESPONSE,
    INSIDER_RECORDS,
    STORY_MENTIONS,
    VALID_ARTICLES,
)
from tickerloom.plans.sql import CLEAN_BARS

STREAM_PRICE_INGEST_SQL = f"""
WITH {CLEAN_BARS}
SELECT symbol, date, fetched_at, open, close, high, low FROM clean_bars SEMI JOIN watchlist USING (symbol)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, ts DESC,
    close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
"""

STREAM_MOVING_AVERAGE_SQL = """
WITH latest AS (
    SELECT symbol, ts::DATE AS day, last(close ORDER BY fetched_at, ts, close) AS last_word
    FROM price_bars WHERE ts IS NOT NULL AND isfinite(close) GROUP BY symbol, day
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day DESC) <= 7)
SELECT symbol, max(day) AS last_date, arg_max(last_word, day) AS last_close,
    if(count(*) = 7, avg(last_word), NULL) AS moving_avg
FROM latest GROUP BY symbol
"""

STREAM_TREND_SIGNALS_SQL = """
WITH days AS (
    SELECT symbol, ts::DATE AS last_date, last(close ORDER BY fetched_at, ts, close) AS last_close
    FROM price_bars WHERE ts IS NOT NULL AND isfinite(close) GROUP BY symbol, last_date),
averages AS (
    SELECT *, if(count(*) OVER short = 7, avg(last_close) OVER short, NULL) AS short_avg,
        if(count(*) OVER long = 30, avg(last_close) OVER long, NULL) AS long_avg
    FROM days
    WINDOW short AS (PARTITION BY symbol ORDER BY last_date ROWS 6 PRECEDING),
        long AS (PARTITION BY symbol ORDER BY last_date ROWS 29 PRECEDING)),
sides AS (
    SELECT *, CASE WHEN abs(short_avg - long_avg) <= abs(long_avg) * 1e-9 THEN 'level'
        WHEN short_avg > long_avg THEN 'up' WHEN short_avg < long_avg THEN 'down' END AS trend
    FROM averages)
SELECT *, lag(trend) OVER (PARTITION BY symbol ORDER BY last_date) AS previous_trend
FROM sides QUALIFY last_date = max(last_date) OVER (PARTITION BY symbol)
"""

STREAM_LARGE_INSIDER_TRADES_SQL = f"""
WITH {INSIDER_RECORDS}
SELECT DISTINCT symbol, strptime(printf('%08d', filing_date), '%Y%m%d')::DATE AS filing_date,
    strptime(printf('%08d', transaction_date), '%Y%m%d')::DATE AS transaction_date, transaction_price, change,
    abs(change::HUGEINT) * transaction_price / 100 AS dollars
FROM insider_records WHERE outcome = 'ok' AND abs(change::HUGEINT) * transaction_price >= 25000000
"""

STREAM_NEWS_INGEST_SQL = f"""
WITH {VALID_ARTICLES}
SELECT symbol AS ticker, url, title, sentiment
FROM valid_articles SEMI JOIN watchlist USING (symbol) ANTI JOIN news USING (url)
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY response_id, pos) = 1
"""

STREAM_WEEKLY_SENTIMENT_SQL = f"""
WITH {STORY_MENTIONS}
SELECT symbol, published_day - days_back::INT AS window_start, count(*) AS stories, avg(score) AS avg_sentiment
FROM (SELECT *, unnest(range(7)) AS days_back FROM mentions)
WHERE score IS NOT NULL AND published_day IS NOT NULL GROUP BY ALL
"""

STREAM_NEWS_WITH_PRICES_SQL = f"""
WITH {STORY_MENTIONS}
SELECT url, symbol, published_day, ts::DATE AS close_date, close
FROM mentions JOIN price_bars USING (symbol) WHERE isfinite(close) AND ts::DATE - published_day BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY url, symbol ORDER BY close_date, fetched_at DESC, ts DESC, close DESC) = 1
"""

STREAM_FEED_OUTAGES_SQL = f"""
WITH {ALL_RESPONSES},
failures AS (
    SELECT feed, symbol, fetched_at,
        if(fetched_at <= lag(fetched_at) OVER (PARTITION BY feed, symbol ORDER BY fetched_at)
            + INTERVAL 36 HOUR, 0, 1) AS opens
    FROM all_responses WHERE NOT {IS_VALID_RESPONSE})
SELECT feed, symbol, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures
FROM (SELECT *, sum(opens) OVER (PARTITION BY feed, symbol ORDER BY fetched_at) AS outage FROM failures)
GROUP BY feed, symbol, outage
"""
