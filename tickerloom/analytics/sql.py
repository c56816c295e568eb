"""DuckDB SQL equivalents of the Spark analytics, over views named after the tables. Tests compare the results.

The queries deliberately use naive approaches (range joins, pairwise self-joins and recursive CTEs) so that they share
no optimisations with the Spark code.
"""

from tickerloom.defaults import AS_OF
from tickerloom.feeds.sql import ALL_PRICES_FINITE, STORY_MENTIONS


def _parse_date_key(key: str) -> str:
    return f"CASE WHEN {key} BETWEEN 10000101 AND 99991231 THEN try_strptime({key}::VARCHAR, '%Y%m%d')::DATE END"


def _round_two_places(value: str) -> str:
    """Return SQL that rounds a double half-up to two decimal places, based on its string representation."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


_CLOSES = f"""
closes AS (
    SELECT ticker, {_parse_date_key("p.date")} AS date, open, close, high, low
    FROM stock_prices p JOIN stocks USING (stock_id)
    WHERE isfinite(close) AND close > 0 AND {_parse_date_key("p.date")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_id, p.date ORDER BY price_id) = 1)"""

_HISTORY_WINDOW = "history AS (PARTITION BY ticker ORDER BY date)"

RETURNS = f"""{_CLOSES},
returns AS (
    SELECT ticker, date, close, close / lag(close) OVER history - 1 AS daily_return
    FROM closes WINDOW {_HISTORY_WINDOW} QUALIFY daily_return IS NOT NULL)"""

_NUMBERED_CLOSES = f"""{_CLOSES},
numbered AS (SELECT ticker, date, close, row_number() OVER history AS n FROM closes WINDOW {_HISTORY_WINDOW})"""

_PAYOUTS = f"""
payouts AS (
    SELECT DISTINCT ticker, {_parse_date_key("d.date")} AS date, dividend
    FROM dividends d JOIN stocks USING (stock_id) WHERE dividend > 0 AND {_parse_date_key("d.date")} IS NOT NULL)"""

TRADES = f"""
trades AS (
    SELECT min(transaction_id) AS transaction_id, ticker, {_parse_date_key("transaction_date")} AS traded,
        {_parse_date_key("filing_date")} AS filed, transaction_price, change
    FROM insider_transactions JOIN stocks USING (stock_id) WHERE traded IS NOT NULL
    GROUP BY ticker, filing_date, transaction_date, transaction_price, share, change)"""

_SHARE_FLOWS = """coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS shares_bought,
    coalesce(sum(-change) FILTER (change < 0), 0)::BIGINT AS shares_sold"""

_CO_MENTION_EDGES = f"""{STORY_MENTIONS},
links AS (
    SELECT a.symbol AS a, b.symbol AS b, count(*) AS weight
    FROM mentions a JOIN mentions b ON a.url = b.url AND a.symbol <> b.symbol GROUP BY ALL)"""

CLOSING_PRICE_STATS_SQL = f"""
SELECT ticker, {_round_two_places("avg(close) FILTER (isfinite(close))")} AS avg_closing_price,
    min(close) FILTER (isfinite(close)) AS min_price, max(close) FILTER (isfinite(close)) AS max_price
FROM stock_prices JOIN stocks USING (stock_id) GROUP BY ticker
"""

TOTAL_DIVIDENDS_SQL = """
SELECT ticker, coalesce(sum(dividend), 0)::DOUBLE / 100 AS total_dividends
FROM stocks LEFT JOIN dividends USING (stock_id) GROUP BY ticker
"""

INSIDER_TRANSACTION_COUNTS_SQL = """
SELECT ticker, count(*) AS total_transactions FROM insider_transactions JOIN stocks USING (stock_id) GROUP BY ticker
"""

AVERAGE_SENTIMENT_SQL = f"""
SELECT ticker, {_round_two_places("avg(sentiment) FILTER (isfinite(sentiment))")} AS avg_sentiment
FROM sentiments JOIN stocks USING (stock_id) GROUP BY ticker
"""

PRICE_EXTREMES_SQL = """
SELECT ticker, min(close) AS min_price, first(date ORDER BY close, date NULLS FIRST) AS min_date,
    max(close) AS max_price, first(date ORDER BY close DESC, date NULLS FIRST) AS max_date
FROM stock_prices JOIN stocks USING (stock_id) WHERE isfinite(close) GROUP BY ticker
"""

BAR_SERIES_SQL = f"""
SELECT 'avg_closing_price' AS metric, ticker, avg_closing_price AS value FROM ({CLOSING_PRICE_STATS_SQL})
UNION ALL SELECT 'total_dividends', ticker, total_dividends FROM ({TOTAL_DIVIDENDS_SQL})
UNION ALL SELECT 'total_transactions', ticker, total_transactions FROM ({INSIDER_TRANSACTION_COUNTS_SQL})
UNION ALL SELECT 'avg_sentiment', ticker, avg_sentiment FROM ({AVERAGE_SENTIMENT_SQL})
"""

PRICED_TICKERS_SQL = (
    "SELECT DISTINCT ticker FROM stock_prices JOIN stocks USING (stock_id)"
)

CLOSING_PRICE_SERIES_SQL = """
SELECT ticker, date, price_id, close FROM stock_prices JOIN stocks USING (stock_id)
ORDER BY ticker, date NULLS FIRST, price_id
"""

TREND_SERIES_SQL = f"""
SELECT *, CASE WHEN count(close) OVER seven = 7 THEN avg(close) OVER seven END AS moving_avg
FROM (
    SELECT price_id, ticker, {_parse_date_key("p.date")} AS date, if(isfinite(close), close, NULL) AS close
    FROM stock_prices p JOIN stocks USING (stock_id))
WHERE date IS NOT NULL
WINDOW seven AS (PARTITION BY ticker ORDER BY date, price_id ROWS 6 PRECEDING)
"""

TICKER_OVERVIEW_SQL = """
SELECT ticker,
    (SELECT count(*) FROM stock_prices f WHERE f.stock_id = s.stock_id) AS price_rows,
    (SELECT coalesce(sum(dividend), 0)::BIGINT FROM dividends f WHERE f.stock_id = s.stock_id) AS dividend_cents,
    (SELECT count(*) FROM insider_transactions f WHERE f.stock_id = s.stock_id) AS insider_rows,
    (SELECT count(DISTINCT news_id) FROM sentiments f JOIN news USING (news_id)
        WHERE f.stock_id = s.stock_id) AS articles,
    (SELECT title FROM sentiments f JOIN news USING (news_id) WHERE f.stock_id = s.stock_id
     ORDER BY news_id DESC LIMIT 1) AS latest_title
FROM stocks s
"""

_UNKNOWN_STOCK_COUNT = "count(*) FILTER (stock_id IS NULL OR stock_id NOT IN (SELECT stock_id FROM stocks))"
_BAD_DATE_COUNT = f"count(*) FILTER ({_parse_date_key('date')} IS NULL)"
_INTEGRITY_RULES = {
    "stock_prices": {
        "unknown_stock": _UNKNOWN_STOCK_COUNT,
        "bad_date": _BAD_DATE_COUNT,
        "repeated_day": "count(stock_id || '/' || date) - count(DISTINCT stock_id || '/' || date)",
        "missing_close": "count(*) FILTER (close IS NULL OR NOT isfinite(close))",
        "bad_range": f"""count(*) FILTER (
            {ALL_PRICES_FINITE} AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high))""",
    },
    "dividends": {"unknown_stock": _UNKNOWN_STOCK_COUNT, "bad_date": _BAD_DATE_COUNT},
    "insider_transactions": {
        "unknown_stock": _UNKNOWN_STOCK_COUNT,
        "bad_date": f"count(*) FILTER ({_parse_date_key('filing_date')} IS NULL OR {_parse_date_key('transaction_date')} IS NULL)",
        "filed_before_trade": f"count(*) FILTER ({_parse_date_key('filing_date')} < {_parse_date_key('transaction_date')})",
    },
    "news": {
        "repeated_url": "count(url) - count(DISTINCT url)",
        "no_sentiment": "count(*) FILTER (news_id NOT IN (SELECT news_id FROM sentiments WHERE news_id IS NOT NULL))",
    },
    "sentiments": {
        "unknown_stock": _UNKNOWN_STOCK_COUNT,
        "unknown_news": "count(*) FILTER (news_id IS NULL OR news_id NOT IN (SELECT news_id FROM news))",
        "repeated_news": "count(news_id) - count(DISTINCT news_id)",
    },
}

STORE_INTEGRITY_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, {count_expr} AS violations, count(*) AS table_rows FROM {table}"
    for table, rules in _INTEGRITY_RULES.items()
    for rule, count_expr in rules.items()
)

_DISTINCT_FACTS = """
once_paid AS (SELECT DISTINCT * EXCLUDE (dividend_id) FROM dividends),
once_filed AS (SELECT DISTINCT * EXCLUDE (transaction_id) FROM insider_transactions)"""

RELOAD_INFLATION_SQL = f"""
WITH {_DISTINCT_FACTS}
SELECT ticker,
    (SELECT coalesce(sum(dividend), 0)::BIGINT FROM dividends f WHERE f.stock_id = s.stock_id) AS reported_cents,
    (SELECT coalesce(sum(dividend), 0)::BIGINT FROM once_paid f WHERE f.stock_id = s.stock_id) AS distinct_cents,
    (SELECT count(*) FROM insider_transactions f WHERE f.stock_id = s.stock_id) AS reported_trades,
    (SELECT count(*) FROM once_filed f WHERE f.stock_id = s.stock_id) AS distinct_trades
FROM stocks s
"""

PRICED_TICKER_FRESHNESS_SQL = f"""
SELECT ticker, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS priced_days,
    (max(max(day)) OVER () - max(day))::INT AS days_behind, ticker IN (SELECT symbol FROM watchlist) AS watched
FROM (SELECT ticker, {_parse_date_key("date")} AS day FROM stock_prices JOIN stocks USING (stock_id)) GROUP BY ticker
"""

PRICE_GAPS_SQL = f"""
WITH priced AS (
    SELECT DISTINCT ticker, {_parse_date_key("date")} AS day FROM stock_prices JOIN stocks USING (stock_id) WHERE day IS NOT NULL),
calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM priced)),
missing AS (
    SELECT ticker, day, n - row_number() OVER (PARTITION BY ticker ORDER BY day) AS run
    FROM (SELECT ticker, min(day) AS first_day, max(day) AS last_day FROM priced GROUP BY ticker)
    JOIN calendar ON day BETWEEN first_day AND last_day
    ANTI JOIN priced USING (ticker, day))
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY ticker, run
"""

DAILY_RETURNS_SQL = f"""
WITH {_CLOSES}
SELECT ticker, date, close, lag(close) OVER history AS prev_close, (date - lag(date) OVER history)::INT AS gap_days,
    close / lag(close) OVER history - 1 AS daily_return
FROM closes WINDOW {_HISTORY_WINDOW}
"""

MONTHLY_OHLC_SQL = f"""
WITH {_CLOSES}
SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS trading_days,
    first(open ORDER BY date) FILTER (isfinite(open) AND open > 0) AS open,
    max(high) FILTER (isfinite(high) AND high > 0) AS high, min(low) FILTER (isfinite(low) AND low > 0) AS low,
    last(close ORDER BY date) AS close
FROM closes GROUP BY ticker, month_start
"""

CALENDAR_CLOSES_SQL = f"""
WITH {_CLOSES},
days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY ticker)
SELECT d.ticker, day AS date, close, (day - c.date)::INT AS age_days,
    CASE WHEN count(*) OVER week = 7 THEN avg(close) OVER week END AS avg_7d
FROM days d ASOF JOIN closes c ON d.ticker = c.ticker AND day >= c.date
WINDOW week AS (PARTITION BY d.ticker ORDER BY day ROWS 6 PRECEDING)
"""

MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {_CLOSES},
averages AS (
    SELECT ticker, date, avg(close) OVER (history ROWS 6 PRECEDING) AS short_avg,
        avg(close) OVER (history ROWS 29 PRECEDING) AS long_avg
    FROM closes WINDOW {_HISTORY_WINDOW} QUALIFY row_number() OVER history >= 30)
SELECT ticker, date, if(short_avg > long_avg, 'up', 'down') AS direction, short_avg, long_avg
FROM averages WHERE abs(short_avg - long_avg) > 1e-9 * long_avg
WINDOW {_HISTORY_WINDOW} QUALIFY direction <> lag(direction) OVER history
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {RETURNS}
SELECT ticker, date, stddev_samp(daily_return) OVER (history ROWS 19 PRECEDING) * sqrt(252) AS volatility
FROM returns WINDOW {_HISTORY_WINDOW} QUALIFY row_number() OVER history >= 20
"""

MAX_DRAWDOWN_SQL = f"""
WITH {_CLOSES},
falls AS (SELECT ticker, date, max(close) OVER history AS peak, 1 - close / peak AS fall FROM closes WINDOW {_HISTORY_WINDOW}),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1)
SELECT w.ticker, fall AS max_drawdown,
    min(c.date) FILTER (fall > 0 AND close = peak) AS peak_date, if(fall > 0, w.date, NULL) AS trough_date,
    min(c.date) FILTER (fall > 0 AND close >= peak AND c.date > w.date) AS recovery_date
FROM worst w JOIN closes c USING (ticker) GROUP BY w.ticker, fall, w.date
"""

PRICE_TREND_FIT_SQL = f"""
WITH {_CLOSES}
SELECT ticker, count(*) AS closes, if(min(close) = max(close), 0, regr_slope(close, x)) AS slope,
    if(min(close) = max(close), min(close), regr_intercept(close, x)) AS intercept,
    if(min(close) = max(close), NULL, regr_r2(close, x)) AS r_squared
FROM (SELECT ticker, close, date - min(date) OVER (PARTITION BY ticker) AS x FROM closes)
GROUP BY ticker HAVING count(*) >= 2
"""

EXPONENTIAL_MOVING_AVERAGE_SQL = f"""
WITH RECURSIVE {_NUMBERED_CLOSES},
walk AS (
    SELECT ticker, n, date, close AS ema_7, close AS ema_30 FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.n, c.date, ema_7 + 2 / 8 * (close - ema_7), ema_30 + 2 / 31 * (close - ema_30)
    FROM walk w JOIN numbered c ON c.ticker = w.ticker AND c.n = w.n + 1)
SELECT ticker, date, ema_7, ema_30 FROM walk
"""

TREND_REVERSALS_SQL = f"""
WITH RECURSIVE {_NUMBERED_CLOSES},
walk AS (
    SELECT ticker, n, date, close, false AS turned, true AS rising, date AS mark_date, close AS mark,
        date AS extreme_date, close AS extreme_close
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT ticker, n, date, close, turns, rising <> turns,
        if(turns OR extends, date, mark_date), if(turns OR extends, close, mark), mark_date, mark
    FROM (
        SELECT c.*, rising, mark_date, mark, if(rising, c.close > mark, c.close < mark) AS extends,
            if(rising, c.close <= 0.8::DOUBLE * mark, c.close >= 1.2::DOUBLE * mark) AS turns
        FROM walk w JOIN numbered c ON c.ticker = w.ticker AND c.n = w.n + 1))
SELECT ticker, date, if(rising, 'up', 'down') AS direction, close, extreme_date, extreme_close FROM walk WHERE turned
"""

TOP_MOVERS_SQL = f"""
WITH {RETURNS}
SELECT date, if(daily_return > 0, 'gain', 'loss') AS side,
    (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
    ticker, close, daily_return
FROM returns WHERE daily_return <> 0 QUALIFY place <= 10
"""

MARKET_INDEX_SQL = f"""
WITH {RETURNS}
SELECT date, count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
    count(*) FILTER (daily_return = 0) AS unchanged, avg(daily_return) AS mean_return,
    100 * product(1 + avg(daily_return)) OVER (ORDER BY date) AS index_level
FROM returns GROUP BY date
"""

MARKET_BETA_SQL = f"""
WITH {RETURNS}
SELECT ticker, count(*) AS return_days,
    CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS beta,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x FROM returns)
GROUP BY ticker HAVING count(*) >= 30
"""

TICKER_SCORECARD_SQL = f"""
WITH {_CLOSES}, {_DISTINCT_FACTS},
figures AS (
    SELECT ticker,
        (SELECT arg_max(close, date) / arg_min(close, date) FROM closes c WHERE c.ticker = s.ticker) AS price_growth,
        (SELECT coalesce(sum(dividend), 0)::BIGINT FROM once_paid f WHERE f.stock_id = s.stock_id) AS dividend_cents,
        (SELECT coalesce(sum(change), 0)::BIGINT FROM once_filed f WHERE f.stock_id = s.stock_id) AS net_shares,
        (SELECT count(*) FILTER (sentiment > 0) / nullif(count(*), 0) FROM sentiments f
         WHERE f.stock_id = s.stock_id AND isfinite(sentiment) AND sentiment <> 0) AS positive_share
    FROM stocks s)
SELECT *, if(price_growth IS NULL, NULL, rank() OVER (ORDER BY price_growth DESC NULLS LAST)) AS growth_rank,
    rank() OVER (ORDER BY dividend_cents DESC) AS dividend_rank, rank() OVER (ORDER BY net_shares DESC) AS insider_rank,
    if(positive_share IS NULL, NULL, rank() OVER (ORDER BY positive_share DESC NULLS LAST)) AS sentiment_rank
FROM figures
"""

DIVIDEND_YIELD_SQL = f"""
WITH {_CLOSES}, {_PAYOUTS}
SELECT l.ticker, last_date, last_close, count(dividend) AS payouts,
    coalesce(sum(dividend), 0)::BIGINT AS trailing_cents,
    trailing_cents / 100 / last_close AS dividend_yield
FROM (SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM closes GROUP BY ticker) l
LEFT JOIN payouts p ON p.ticker = l.ticker AND p.date BETWEEN last_date - 364 AND last_date
GROUP BY l.ticker, last_date, last_close
"""

DIVIDEND_GROWTH_SQL = f"""
WITH {_PAYOUTS},
years AS (
    SELECT ticker, unnest(generate_series(year(min(date)), year(max(date)))) AS pay_year FROM payouts GROUP BY ticker),
paid AS (
    SELECT y.ticker, pay_year, coalesce(sum(dividend), 0)::BIGINT AS cents,
        lag(cents) OVER (PARTITION BY y.ticker ORDER BY pay_year) AS earlier
    FROM years y LEFT JOIN payouts p ON p.ticker = y.ticker AND year(date) = pay_year GROUP BY y.ticker, pay_year),
runs AS (SELECT *, sum(if(cents > earlier, 0, 1)) OVER (PARTITION BY ticker ORDER BY pay_year) AS run FROM paid)
SELECT ticker, pay_year::INT AS pay_year, cents, cents / nullif(earlier, 0) - 1 AS growth,
    (row_number() OVER (PARTITION BY ticker, run ORDER BY pay_year) - 1)::INT AS rising_years
FROM runs
"""

TOTAL_RETURN_SQL = f"""
WITH {_CLOSES}, {_PAYOUTS},
steps AS (
    SELECT ticker, date, close, lag(date) OVER history AS since, lag(close) OVER history AS prev_close
    FROM closes WINDOW {_HISTORY_WINDOW}),
paid AS (
    SELECT s.*, coalesce(sum(dividend), 0)::BIGINT AS cents
    FROM steps s LEFT JOIN payouts p ON p.ticker = s.ticker AND p.date > since AND p.date <= s.date GROUP BY ALL)
SELECT ticker, date, cents, 100 * close / first(close) OVER history AS price_index,
    100 * product(coalesce((close + cents / 100) / prev_close, 1)) OVER history AS total_index
FROM paid WINDOW {_HISTORY_WINDOW}
"""

DIVIDEND_CALENDAR_SQL = f"""
WITH {_PAYOUTS},
spaced AS (
    SELECT ticker, date, sum(dividend)::BIGINT AS cents, date - lag(date) OVER history AS days
    FROM payouts WHERE date <= DATE '{AS_OF}' GROUP BY ticker, date WINDOW {_HISTORY_WINDOW}
    QUALIFY days IS NOT NULL AND row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 4)
SELECT ticker, max(date) AS last_date, arg_max(cents, date) AS last_cents, floor(median(days))::INT AS cadence_days,
    last_date + cadence_days AS expected_date, DATE '{AS_OF}' - last_date > 1.5 * cadence_days AS overdue
FROM spaced GROUP BY ticker
"""

EX_DIVIDEND_PRICE_DROP_SQL = f"""
WITH {_CLOSES}, {_PAYOUTS},
moves AS (
    SELECT c.ticker, c.date, b.close AS before, c.close / b.close - 1 AS move,
        (SELECT sum(dividend) FROM payouts p WHERE p.ticker = c.ticker AND p.date = c.date) AS cents
    FROM closes c ASOF JOIN closes b ON b.ticker = c.ticker AND b.date < c.date WHERE c.date - b.date <= 4),
market AS (SELECT date, median(round_even(move * 1e4, 0)) / 1e4 AS usual FROM moves WHERE cents IS NULL GROUP BY date),
drops AS (SELECT *, usual - move AS fall FROM moves JOIN market USING (date)),
ex_days AS (
    SELECT ticker, fall, cents / 100 / before AS paid, 1 / (spread ** 2 + (0.01 / before) ** 2) AS weight
    FROM drops JOIN (SELECT ticker, 1.4826 * median(abs(fall)) AS spread FROM drops GROUP BY ticker) USING (ticker)
    WHERE cents IS NOT NULL)
SELECT ticker, count(*) AS ex_days, avg(paid) AS mean_yield, avg(fall) AS mean_drop,
    sum(weight * paid * fall) / sum(weight * paid ** 2) AS drop_ratio,
    1 / sqrt(sum(weight * paid ** 2)) AS standard_error,
    CASE WHEN standard_error >= 0.5 THEN 'unclear'
        WHEN drop_ratio > 2 * standard_error AND drop_ratio >= 1 - 2 * standard_error THEN 'raw'
        WHEN drop_ratio <= 2 * standard_error AND drop_ratio < 1 - 2 * standard_error THEN 'adjusted'
        ELSE 'unclear' END AS prices
FROM ex_days GROUP BY ROLLUP (ticker) HAVING count(*) > 0
"""

INSIDER_FLOW_ROLLUP_SQL = f"""
WITH {TRADES}
SELECT ['ticker_month', 'ticker', 'month', 'all'][grouping(ticker, month_start) + 1] AS grain, ticker, month_start,
    count(*) AS trades, {_SHARE_FLOWS},
    coalesce(sum(change::HUGEINT * transaction_price) FILTER (change > 0), 0) / 100 AS dollars_bought,
    coalesce(sum(-change::HUGEINT * transaction_price) FILTER (change < 0), 0) / 100 AS dollars_sold
FROM (SELECT *, date_trunc('month', traded)::DATE AS month_start FROM trades) GROUP BY CUBE (ticker, month_start)
"""

INSIDER_FILING_DELAYS_SQL = f"""
WITH {TRADES}
SELECT ticker, count(*) FILTER (days >= 0) AS filings, count(*) FILTER (days < 0) AS filed_early,
    count(*) FILTER (len([d FOR d IN range(1, days + 1) IF isodow(traded + d::INT) <= 5]) > 2) AS filed_late,
    median(days::DOUBLE) FILTER (days >= 0) AS median_days, (max(days) FILTER (days >= 0))::INT AS max_days
FROM (SELECT *, filed - traded AS days FROM trades WHERE filed IS NOT NULL) GROUP BY ticker
"""

INSIDER_TRADES_VS_CLOSE_SQL = f"""
WITH {_CLOSES}, {TRADES}
SELECT transaction_id, t.ticker, traded AS transaction_date, date AS close_date, close,
    transaction_price / 100 / close AS price_ratio
FROM trades t ASOF LEFT JOIN closes c ON t.ticker = c.ticker AND traded >= date WHERE transaction_price > 0
"""

INSIDER_FORWARD_RETURNS_SQL = f"""
WITH {_NUMBERED_CLOSES}, {TRADES},
entries AS (
    SELECT t.ticker, if(change > 0, 'buy', 'sell') AS side, n, close, unnest([1, 5, 20]) AS horizon
    FROM trades t ASOF JOIN numbered c ON t.ticker = c.ticker AND filed < date WHERE change <> 0 AND date - filed <= 7)
SELECT e.ticker, side, horizon, count(*) AS trades, count(*) FILTER (x.close / e.close - 1 > 0) AS rises,
    avg(x.close / e.close - 1) AS mean_return
FROM entries e JOIN numbered x ON x.ticker = e.ticker AND x.n = e.n + horizon GROUP BY ALL
"""

INSIDER_BUYING_BURSTS_SQL = f"""
WITH {TRADES},
marked AS (
    SELECT *, if(traded - lag(traded) OVER (PARTITION BY ticker ORDER BY traded) <= 7, 0, 1) AS opens
    FROM trades WHERE change > 0 AND transaction_price > 0)
SELECT ticker, min(traded) AS first_date, max(traded) AS last_date, count(*) AS purchases,
    sum(change)::BIGINT AS shares,
    sum(change::HUGEINT * transaction_price) / 100 AS dollars
FROM (SELECT *, sum(opens) OVER (PARTITION BY ticker ORDER BY traded) AS burst FROM marked)
GROUP BY ticker, burst HAVING count(*) >= 3
"""

INSIDER_TRADES_BEFORE_DIVIDENDS_SQL = f"""
WITH {_PAYOUTS}, {TRADES}
SELECT p.ticker, date, cents, count(transaction_id) AS trades, {_SHARE_FLOWS}
FROM (SELECT ticker, date, sum(dividend)::BIGINT AS cents FROM payouts GROUP BY ALL) p
LEFT JOIN trades t ON t.ticker = p.ticker AND date - traded BETWEEN 1 AND 30 GROUP BY ALL
"""

UNSCORED_ARTICLE_BIAS_SQL = """
SELECT ticker, count(*) AS articles, count(*) FILTER (sentiment = 0) AS unscored, avg(sentiment) AS reported_mean,
    avg(nullif(sentiment, 0)) AS scored_mean
FROM sentiments JOIN stocks USING (stock_id) WHERE isfinite(sentiment) GROUP BY ticker
"""

PUBLISHER_SENTIMENT_SQL = """
WITH hosted AS (
    SELECT ticker, if(isfinite(sentiment) AND sentiment <> 0, sentiment, NULL) AS score,
        translate(regexp_split_to_array(substr(url, nullif(strpos(url, '://'), 0) + 3), '[/:?#]')[1],
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
    FROM sentiments JOIN stocks USING (stock_id) JOIN news USING (news_id))
SELECT coalesce(nullif(if(starts_with(site, 'www.'), substr(site, 5), site), ''), 'unknown') AS host,
    count(*) AS articles, count(DISTINCT ticker) AS tickers, count(score) AS scored, avg(score) AS avg_sentiment
FROM hosted GROUP BY host
"""

EXTREME_HEADLINES_SQL = """
WITH scored AS (
    SELECT ticker, news_id, title, url, sentiment
    FROM sentiments JOIN stocks USING (stock_id) JOIN news USING (news_id) WHERE isfinite(sentiment)
    QUALIFY row_number() OVER (PARTITION BY stock_id, news_id ORDER BY sentiment_id) = 1)
SELECT ticker, if(sentiment > 0, 'positive', 'negative') AS side,
    (row_number() OVER (PARTITION BY ticker, side ORDER BY abs(sentiment) DESC, news_id))::INT AS place,
    news_id, title, url, sentiment
FROM scored WHERE sentiment <> 0 QUALIFY place <= 3
"""

STORIES_LOST_TO_OTHER_TICKERS_SQL = f"""
WITH {STORY_MENTIONS},
credits AS (SELECT url, ticker FROM sentiments JOIN stocks USING (stock_id) JOIN news USING (news_id))
SELECT symbol, ticker AS credited_ticker, count(DISTINCT url) AS stories
FROM deliveries d JOIN credits USING (url)
WHERE NOT EXISTS (SELECT 1 FROM credits own WHERE own.url = d.url AND own.ticker = d.symbol) GROUP BY ALL
"""

MENTION_SENTIMENT_SQL = f"""
WITH {STORY_MENTIONS}
SELECT symbol, count(*) AS stories,
    count(*) FILTER (url IN (SELECT url FROM mentions GROUP BY url HAVING count(*) > 1)) AS shared_stories,
    count(score) AS scored_stories, avg(score) AS avg_sentiment
FROM mentions GROUP BY symbol
"""

SENTIMENT_VS_NEXT_RETURN_SQL = f"""
WITH {STORY_MENTIONS}, {_CLOSES},
daily AS (
    SELECT ticker, published_day AS date, count(*) AS stories, avg(score) AS sentiment
    FROM mentions JOIN stocks ON ticker = symbol WHERE score IS NOT NULL AND published_day IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT arg_min(close, c.date) FROM closes c WHERE c.ticker = d.ticker AND c.date - d.date BETWEEN 1 AND 7)
    / (SELECT arg_max(close, c.date) FROM closes c WHERE c.ticker = d.ticker AND d.date - c.date BETWEEN 0 AND 7)
    - 1 AS next_return
FROM daily d
"""

CO_MENTION_PAIRS_SQL = f"""
WITH {_CO_MENTION_EDGES}
SELECT a AS symbol_a, b AS symbol_b, weight AS shared_stories, weight / (x.n + y.n - weight) AS overlap
FROM links
JOIN (SELECT symbol, count(*) AS n FROM mentions GROUP BY ALL) x ON x.symbol = a
JOIN (SELECT symbol, count(*) AS n FROM mentions GROUP BY ALL) y ON y.symbol = b
WHERE a < b AND weight >= 2
"""

CO_MENTION_GROUPS_SQL = f"""
WITH RECURSIVE {_CO_MENTION_EDGES},
reach AS (
    SELECT DISTINCT symbol, symbol AS other FROM mentions
    UNION SELECT symbol, b FROM reach JOIN links ON a = other AND weight >= 3)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

CO_MENTION_RANK_SQL = f"""
WITH RECURSIVE {_CO_MENTION_EDGES},
nodes AS (
    SELECT a AS symbol, count(*) AS neighbours, sum(weight) AS total, count(*) OVER () AS n FROM links GROUP BY a),
walk AS (
    SELECT 0 AS step, symbol, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15::DOUBLE / n + 0.85 * sum(score * weight / total)
    FROM walk JOIN nodes USING (symbol) JOIN links ON a = symbol WHERE step < 20 GROUP BY step, b, n)
SELECT symbol, neighbours, score FROM walk JOIN nodes USING (symbol) WHERE step = 20
"""

STOCKS_NEAR_HIGH_SQL = f"""
SELECT ticker, count(*) AS closes, min(close) AS low, max(close) AS high,
    first(close ORDER BY date DESC, price_id) AS last_close, 1 - last_close / max(close) AS below_high
FROM (SELECT price_id, stock_id, date, close FROM stock_prices) JOIN stocks USING (stock_id)
WHERE isfinite(close) AND close > 0
    AND date BETWEEN strftime(DATE '{AS_OF}' - 364, '%Y%m%d')::INT AND {AS_OF:%Y%m%d}
GROUP BY ticker HAVING last_close >= max(close) * (1 - 0.05::DOUBLE)
"""

DAILY_TICKER_PANEL_SQL = f"""
WITH {STORY_MENTIONS}, {_CLOSES}, {_PAYOUTS}, {TRADES},
days AS (
    SELECT ticker, date, close, close / lag(close) OVER history - 1 AS daily_return,
        coalesce(lag(date) OVER history + 1, date) AS since
    FROM closes WINDOW {_HISTORY_WINDOW}),
events AS (
    SELECT ticker, date AS day, dividend, NULL::BIGINT AS filing, NULL::BIGINT AS change, NULL::DOUBLE AS score
    FROM payouts
    UNION ALL SELECT ticker, filed, NULL, 1, change, NULL FROM trades
    UNION ALL SELECT symbol, published_day, NULL, NULL, NULL, score FROM mentions)
SELECT d.ticker, date, close, daily_return, coalesce(sum(dividend), 0)::BIGINT AS dividend_cents,
    count(filing) AS filings, coalesce(sum(change), 0)::BIGINT AS net_shares, count(score) AS stories,
    avg(score) AS sentiment
FROM days d LEFT JOIN events e ON e.ticker = d.ticker AND day BETWEEN since AND date
GROUP BY d.ticker, date, close, daily_return
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH {_CLOSES},
moves AS (
    SELECT *, greatest(close, previous) / least(close, previous) AS jump, floor(jump + 0.5) AS k
    FROM (SELECT ticker, date, close, lag(close) OVER history AS previous FROM closes WINDOW {_HISTORY_WINDOW})),
splits AS (
    SELECT ticker, date, if(close < previous, 1 / k, k) AS step FROM moves
    WHERE least(close, previous) >= 0.1::DOUBLE AND k BETWEEN 2 AND 20 AND abs(jump - k) <= 0.1::DOUBLE * k),
month_ends AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, max(date) AS day, arg_max(close, date) AS close
    FROM closes GROUP BY ALL),
months AS (
    SELECT ticker, month,
        close * coalesce((SELECT product(step) FROM splits s WHERE s.ticker = m.ticker AND s.date > m.day), 1) AS close
    FROM month_ends m),
held AS (
    SELECT a.ticker, (a.month + INTERVAL 1 MONTH)::DATE AS month_start, coalesce(c.close / a.close - 1, 0) AS gain,
        (1 + 5 * (row_number() OVER (PARTITION BY a.month ORDER BY round(a.close / b.close, 9), a.ticker) - 1)
            // count(*) OVER (PARTITION BY a.month))::INT AS portfolio
    FROM months a JOIN months b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 6 MONTH
    LEFT JOIN months c ON c.ticker = a.ticker AND c.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < (SELECT max(month) FROM months))
SELECT *, product(1 + mean_return) OVER (PARTITION BY portfolio ORDER BY month_start) AS growth
FROM (
    SELECT h.month_start, h.portfolio, count(*) AS members, count(*) FILTER (e.ticker IS NULL) AS entrants,
        avg(h.gain) AS mean_return
    FROM held h LEFT JOIN held e
        ON e.ticker = h.ticker AND e.portfolio = h.portfolio AND e.month_start = h.month_start - INTERVAL 1 MONTH
    GROUP BY ALL)
"""
