"""DuckDB reference queries for the jobs' outputs, over views named after the tables. Tests compare the two.

Bulk loads assign keys in a nondeterministic order, so their queries omit the key column.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from tickerloom.analytics import sql as analytics
from tickerloom.feeds.sql import (
    ALL_PRICES_FINITE,
    BAR_DATE_KEY,
    DIVIDEND_RECORDS,
    IN_PERIOD,
    INSIDER_RECORDS,
    PAGED_ARTICLES,
    checked_dividends,
    checked_filings,
    records,
)
from tickerloom.sources.schemas import STORE_COLUMNS

WATCHED = "watched AS (SELECT symbol, min(symbol_rank) AS symbol_rank FROM watchlist GROUP BY symbol)"

CLEAN_BARS = f"""
clean_bars AS (
    SELECT symbol, fetched_at, ts, {BAR_DATE_KEY} AS date, if(isnan(open), NULL, open) AS open,
        if(isnan(close), NULL, close) AS close, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low
    FROM price_bars)"""

STORED_DAYS = (
    "SELECT ticker AS symbol, date FROM stock_prices JOIN stocks USING (stock_id)"
)


def _selected_bars_cte(name: str, stored_days_sql: str = STORED_DAYS) -> str:
    return f"""
{name} AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol
        ORDER BY ts, open NULLS FIRST, close NULLS FIRST, high NULLS FIRST, low NULLS FIRST))::INT AS seq
    FROM (
        SELECT * FROM clean_bars QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol)
            AND bool_and(ts IS NOT NULL) OVER (PARTITION BY symbol, fetched_at))
    JOIN watched USING (symbol) ANTI JOIN ({stored_days_sql}) USING (symbol, date)
    WHERE {IN_PERIOD} QUALIFY seq <= 6)"""


def _selected_records_cte(feed: str, quota: int) -> str:
    return f"""
taken_{feed} AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY pos))::INT AS seq
    FROM {feed}_records JOIN watched USING (symbol)
    WHERE outcome = 'ok' AND NOT after_error
        AND response_id IN (SELECT last(response_id ORDER BY fetched_at, response_id)
            FROM {feed}_responses GROUP BY symbol)
    QUALIFY seq <= {quota})"""


def _selected_articles_cte(
    name: str, stored_urls_sql: str = "SELECT url FROM news"
) -> str:
    """Build CTEs that recursively select articles per symbol in rank order, skipping urls already selected."""
    return f"""
{name}_offers AS (
    SELECT row_number() OVER (ORDER BY symbol_rank) AS turn, symbol, symbol_rank,
        list({{'url': url, 'title': title, 'sentiment': sentiment}} ORDER BY page, pos) AS offered
    FROM (
        SELECT * FROM paged_articles JOIN watched USING (symbol)
        SEMI JOIN (SELECT symbol, max(fetched_at) AS fetched_at FROM news_responses GROUP BY ALL)
            USING (symbol, fetched_at)
        ANTI JOIN ({stored_urls_sql}) USING (url)
        QUALIFY url IS NULL OR row_number() OVER (PARTITION BY symbol, url ORDER BY page, pos) = 1)
    GROUP BY symbol, symbol_rank),
{name}_turns AS (
    SELECT turn, symbol, symbol_rank, []::VARCHAR[] AS gone, offered[:6] AS took FROM {name}_offers WHERE turn = 1
    UNION ALL
    SELECT turn, symbol, symbol_rank, gone, [a FOR a IN offered IF a.url IS NULL OR NOT list_contains(gone, a.url)][:6]
    FROM (
        SELECT o.*, list_concat(t.gone, [a.url FOR a IN t.took]) AS gone
        FROM {name}_turns t JOIN {name}_offers o ON o.turn = t.turn + 1)),
{name} AS (
    SELECT symbol, symbol_rank, generate_subscripts(took, 1)::INT AS seq, unnest(took, recursive := true)
    FROM {name}_turns)"""


def _new_key_sql(key: str, *tables: str, quota: int = 6) -> str:
    max_keys = ", ".join(f"(SELECT max({key}) FROM {table})" for table in tables)
    symbol_offset = (
        "(SELECT count(*) FROM watched w WHERE w.symbol_rank < taken.symbol_rank)"
    )
    return f"greatest({max_keys}, 0) + {symbol_offset} * {quota} + seq AS {key}"


_FEEDS = f"""{WATCHED}, {CLEAN_BARS}, {DIVIDEND_RECORDS}, {INSIDER_RECORDS}, {PAGED_ARTICLES},
{_selected_records_cte("dividend", 6)}, {_selected_records_cte("insider", 6)}"""

REGULAR_LOAD = f"{_FEEDS}, {_selected_bars_cte('taken_bars')}, {_selected_articles_cte('taken_articles')}"

REGISTER_TICKERS_SQL = f"""
WITH {WATCHED}
SELECT ticker, stock_id, stock_id AS old_stock_id, NULL::BIGINT AS new_order FROM stocks
UNION ALL
SELECT symbol, {_new_key_sql("stock_id", "stocks", quota=1)}, NULL, row_number() OVER (ORDER BY symbol_rank)
FROM (SELECT *, 1 AS seq FROM watched WHERE symbol NOT IN (SELECT ticker FROM stocks)) taken
"""

INGEST_PRICES_SQL = f"""
WITH {WATCHED}, {CLEAN_BARS}, {_selected_bars_cte("taken")}
SELECT symbol AS ticker, seq, {_new_key_sql("price_id", "stock_prices")}, date, open, close, high, low FROM taken
"""

INGEST_DIVIDENDS_SQL = f"""
WITH {WATCHED}, {DIVIDEND_RECORDS}, {_selected_records_cte("dividend", 10)}
SELECT symbol AS ticker, seq, {_new_key_sql("dividend_id", "dividends", quota=10)}, date, dividend
FROM taken_dividend taken
"""

INGEST_INSIDER_TRANSACTIONS_SQL = f"""
WITH {WATCHED}, {INSIDER_RECORDS}, {_selected_records_cte("insider", 6)}
SELECT symbol AS ticker, seq, {_new_key_sql("transaction_id", "insider_transactions")},
    filing_date, transaction_date, transaction_price, share, change
FROM taken_insider taken
"""

INGEST_NEWS_SQL = f"""
WITH RECURSIVE {WATCHED}, {PAGED_ARTICLES}, {_selected_articles_cte("taken")}
SELECT symbol AS ticker, seq, {_new_key_sql("news_id", "news", "sentiments")}, {_new_key_sql("sentiment_id", "sentiments")},
    url, title, sentiment
FROM taken
"""

INGEST_ALL_SQL = f"WITH RECURSIVE {REGULAR_LOAD}" + "UNION ALL".join(
    f"""
SELECT symbol, '{feed}' AS feed,
    (SELECT count(*) FROM {table} JOIN stocks USING (stock_id) WHERE ticker = w.symbol) AS rows_before,
    (SELECT count(*) FROM {cte} t WHERE t.symbol = w.symbol) AS rows_loaded
FROM watched w
"""
    for feed, table, cte in [
        ("prices", "stock_prices", "taken_bars"),
        ("dividends", "dividends", "taken_dividend"),
        ("insider", "insider_transactions", "taken_insider"),
        ("news", "sentiments", "taken_articles"),
    ]
)

_ADDED_BY_RUN = " UNION ALL ".join(
    f"SELECT {run} AS run, '{table}' AS table_name, count(*) AS rows_added FROM {from_clause}"
    for run in (1, 2, 3)
    for table, from_clause in {
        "stocks": f"watched WHERE {run} = 1",
        "stock_prices": f"bars_{run}",
        "dividends": "taken_dividend",
        "insider_transactions": "taken_insider",
        "news": f"articles_{run}",
        "sentiments": f"articles_{run}",
    }.items()
)

INGEST_RERUNS_SQL = f"""
WITH RECURSIVE {_FEEDS},
{_selected_bars_cte("bars_1", "SELECT NULL::VARCHAR AS symbol, NULL::INT AS date")},
{_selected_bars_cte("bars_2", "SELECT symbol, date FROM bars_1")},
{_selected_bars_cte("bars_3", "SELECT symbol, date FROM bars_1 UNION SELECT symbol, date FROM bars_2")},
{_selected_articles_cte("articles_1", "SELECT NULL::VARCHAR AS url")},
{_selected_articles_cte("articles_2", "SELECT url FROM articles_1")},
{_selected_articles_cte("articles_3", "SELECT url FROM articles_1 UNION SELECT url FROM articles_2")}
SELECT *, (sum(rows_added) OVER (PARTITION BY table_name ORDER BY run))::BIGINT AS rows_total FROM ({_ADDED_BY_RUN})
"""

BACKFILL_NEWS_SQL = f"""
WITH {WATCHED}, {PAGED_ARTICLES}
SELECT symbol AS ticker, url, title, sentiment
FROM paged_articles JOIN watched USING (symbol) ANTI JOIN news USING (url)
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY fetched_at, symbol_rank, page, pos) = 1
"""

MERGE_DIVIDENDS_SQL = f"""
WITH {DIVIDEND_RECORDS}
SELECT symbol AS ticker, date, dividend FROM dividend_records SEMI JOIN watchlist USING (symbol) WHERE outcome = 'ok'
EXCEPT SELECT ticker, date, dividend FROM dividends JOIN stocks USING (stock_id)
"""

MERGE_INSIDER_TRANSACTIONS_SQL = f"""
WITH {INSIDER_RECORDS}
SELECT symbol AS ticker, filing_date, transaction_date, transaction_price, share, change
FROM insider_records SEMI JOIN watchlist USING (symbol) WHERE outcome = 'ok'
EXCEPT
SELECT ticker, filing_date, transaction_date, transaction_price, share, change
FROM insider_transactions JOIN stocks USING (stock_id)
"""

UPSERT_PRICE_REVISIONS_SQL = f"""
WITH {CLEAN_BARS},
newest AS (
    SELECT * FROM clean_bars JOIN stocks ON ticker = symbol WHERE ts IS NOT NULL AND {ALL_PRICES_FINITE}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, ts DESC, close DESC, open DESC, high DESC, low DESC) = 1),
oldest AS (SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY price_id) = 1)
SELECT ticker, date, if(price_id IS NULL, 'insert', 'update') AS action, price_id AS old_price_id, o.close AS old_close,
    n.open, n.close, n.high, n.low
FROM newest n LEFT JOIN oldest o USING (stock_id, date)
WHERE (n.open = o.open AND n.close = o.close AND n.high = o.high AND n.low = o.low) IS NOT true
"""

# Tables that reference a stock: (table, primary key, natural key columns other than the stock).
_STOCK_FACTS = [
    ("stock_prices", "price_id", "date"),
    ("dividends", "dividend_id", "date, dividend"),
    (
        "insider_transactions",
        "transaction_id",
        "filing_date, transaction_date, transaction_price, share, change",
    ),
    ("sentiments", "sentiment_id", "news_id"),
]

COMPACT_STORE_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, ticker, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, max(kept) AS last_id
FROM (
    SELECT ticker, count(*) AS copies, min({key}) AS kept
    FROM {table} JOIN stocks USING (stock_id) GROUP BY ticker, {natural_key})
GROUP BY ticker
""" for table, key, natural_key in _STOCK_FACTS[:3])


def _null_safe_equals_sql(columns: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


ARCHIVE_UNWATCHED_STOCKS_SQL = """
WITH retired AS (SELECT * FROM stocks WHERE ticker NOT IN (SELECT symbol FROM watchlist))
SELECT 'news' AS table_name, news_id AS row_id, NULL::VARCHAR AS ticker, bool_or(ticker IS NULL) AS still_in_store
FROM news JOIN sentiments USING (news_id) LEFT JOIN retired USING (stock_id)
GROUP BY news_id HAVING count(retired.ticker) > 0
""" + "".join(
    f"UNION ALL SELECT '{table}', {key}, retired.ticker, false FROM {table} JOIN retired USING (stock_id)\n"
    for table, key, _ in [("stocks", "stock_id", ""), *_STOCK_FACTS]
)

MERGE_MISTYPED_TICKERS_SQL = f"""
WITH spelt AS (SELECT *, translate(trim(ticker, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS plain FROM stocks),
grouped AS (SELECT *, first(ticker) OVER (PARTITION BY plain ORDER BY ticker <> plain, stock_id) AS survivor FROM spelt)
""" + "UNION ALL".join(
    f"""(
WITH facts AS (SELECT * FROM {table} JOIN grouped USING (stock_id)),
fates AS (
    SELECT ticker, survivor, ticker <> survivor AND EXISTS (
        FROM facts o WHERE o.survivor = f.survivor AND {_null_safe_equals_sql(natural_key, "o", "f")}
            AND (o.ticker = o.survivor OR o.{key} < f.{key})) AS repeats
    FROM facts f)
SELECT ticker, '{table}' AS table_name, survivor,
    (SELECT count(*) FROM fates f WHERE f.ticker = g.ticker AND f.ticker <> f.survivor AND NOT repeats) AS rows_moved,
    (SELECT count(*) FROM fates f WHERE f.ticker = g.ticker AND repeats) AS rows_set_aside,
    (SELECT count(*) FROM fates f WHERE f.survivor = g.ticker AND NOT repeats) AS rows_after
FROM grouped g)
""" for table, key, natural_key in _STOCK_FACTS
)

_MERGED_ROWS = ", ".join(
    f"""
    (SELECT count(*) FROM {cte} t WHERE t.symbol = m.ticker) + (
        SELECT count(*) FROM {table} f JOIN stocks s USING (stock_id) WHERE s.ticker = m.ticker
            AND NOT EXISTS (FROM {cte} t WHERE t.symbol = s.ticker AND {_null_safe_equals_sql(natural_key, "t", "f")})) AS {label}_rows"""
    for (table, _, natural_key), (label, cte) in zip(
        _STOCK_FACTS,
        [
            ("price", "taken_bars"),
            ("dividend", "taken_dividend"),
            ("insider", "taken_insider"),
        ],
    )
)

MERGE_STORES_SQL = f"""
WITH RECURSIVE {_FEEDS},
{_selected_bars_cte("taken_bars", "SELECT NULL::VARCHAR AS symbol, NULL::INT AS date")},
{_selected_articles_cte("taken_articles", "SELECT NULL::VARCHAR AS url")},
credited AS (
    SELECT symbol, url FROM taken_articles
    UNION ALL
    SELECT ticker, url FROM sentiments JOIN stocks s USING (stock_id) JOIN news n USING (news_id)
    WHERE NOT EXISTS (FROM taken_articles t WHERE t.symbol = s.ticker AND t.url = n.url))
SELECT ticker, {_MERGED_ROWS},
    (SELECT count(*) FROM credited WHERE symbol = m.ticker) AS sentiment_rows,
    (SELECT count(DISTINCT url) FROM credited WHERE symbol = m.ticker) AS urls,
    (SELECT min(url) FROM credited WHERE symbol = m.ticker) AS first_url
FROM (SELECT ticker FROM stocks UNION SELECT symbol FROM watched) m
"""

LOAD_THEN_SUMMARISE_SQL = f"""
WITH RECURSIVE {REGULAR_LOAD},
all_stocks AS (SELECT ticker FROM stocks UNION SELECT symbol FROM watched),
all_prices AS (
    SELECT ticker, close FROM stock_prices JOIN stocks USING (stock_id) UNION ALL SELECT symbol, close FROM taken_bars),
all_dividends AS (
    SELECT ticker, dividend FROM dividends JOIN stocks USING (stock_id)
    UNION ALL SELECT symbol, dividend FROM taken_dividend),
all_filings AS (
    SELECT ticker FROM insider_transactions JOIN stocks USING (stock_id) UNION ALL SELECT symbol FROM taken_insider),
all_sentiments AS (
    SELECT ticker, sentiment FROM sentiments JOIN stocks USING (stock_id)
    UNION ALL SELECT symbol, sentiment FROM taken_articles)
SELECT * FROM (
    WITH stocks AS (SELECT ticker AS stock_id, ticker FROM all_stocks),
        stock_prices AS (SELECT ticker AS stock_id, close FROM all_prices),
        dividends AS (SELECT ticker AS stock_id, dividend FROM all_dividends),
        insider_transactions AS (SELECT ticker AS stock_id FROM all_filings),
        sentiments AS (SELECT ticker AS stock_id, sentiment FROM all_sentiments)
    SELECT * FROM all_stocks
    LEFT JOIN ({analytics.CLOSING_PRICE_STATS_SQL}) USING (ticker)
    LEFT JOIN ({analytics.TOTAL_DIVIDENDS_SQL}) USING (ticker)
    LEFT JOIN ({analytics.INSIDER_TRANSACTION_COUNTS_SQL}) USING (ticker)
    LEFT JOIN ({analytics.AVERAGE_SENTIMENT_SQL}) USING (ticker))
"""

TREND_AVERAGES_SQL = f"""
SELECT price_id, ticker, date, close, moving_avg AS avg_7,
    CASE WHEN count(close) OVER middle = 50 THEN avg(close) OVER middle END AS avg_50,
    CASE WHEN count(close) OVER long = 200 THEN avg(close) OVER long END AS avg_200
FROM ({analytics.TREND_SERIES_SQL})
WINDOW middle AS (PARTITION BY ticker ORDER BY date, price_id ROWS 49 PRECEDING),
    long AS (PARTITION BY ticker ORDER BY date, price_id ROWS 199 PRECEDING)
"""

REFRESH_TREND_TABLE_SQL = f"""
WITH {WATCHED}, {CLEAN_BARS}, {_selected_bars_cte("taken")}
SELECT ticker, date, close, CASE WHEN count(close) OVER week = 7 THEN avg(close) OVER week END AS moving_avg
FROM (
    SELECT ticker, date, close, 0 AS seq, price_id FROM ({analytics.TREND_SERIES_SQL})
    UNION ALL SELECT symbol, ts::DATE, if(isfinite(close), close, NULL), seq, NULL FROM taken)
WINDOW week AS (PARTITION BY ticker ORDER BY date, seq, price_id ROWS 6 PRECEDING)
"""

# Normalizes every string value in a record's JSON. Fields other than dates and amounts don't affect the result.
_REPAIRED_RECORD = r"""regexp_replace(regexp_replace(regexp_replace(r::VARCHAR,
    ':"(\d\d)/(\d\d)/(\d{4})"', ':"\3-\1-\2"', 'g'),
    ':"(\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d"', ':"\1"', 'g'),
    ':"(\d+),(\d\d?)"', ':"\1.\2"', 'g')::JSON"""


def _repair_feed_sql(
    feed: str,
    validate: Callable[[str], str],
    raw_sql: str,
    table: str,
    day: str,
    cents: str,
) -> str:
    rejected = (
        f"SELECT response_id, pos FROM ({validate(raw_sql)}) WHERE outcome <> 'ok'"
    )
    repaired = f"SELECT * REPLACE ({_REPAIRED_RECORD} AS r) FROM ({raw_sql}) SEMI JOIN ({rejected}) USING (response_id, pos)"
    value_columns = STORE_COLUMNS[table][2:]
    match_condition = " AND ".join(
        f"t.{name} IS NOT DISTINCT FROM m.{name}" for name in value_columns
    )
    return f"""
SELECT '{feed}' AS feed, response_id, pos, symbol, fate,
    if(fate = 'loaded', {day}, NULL) AS date, if(fate = 'loaded', {cents}, NULL) AS cents
FROM (
    SELECT *, CASE WHEN outcome <> 'ok' THEN 'unusable'
        WHEN symbol NOT IN (SELECT symbol FROM watchlist) THEN 'not_watched'
        WHEN EXISTS (FROM {table} t JOIN stocks USING (stock_id) WHERE ticker = m.symbol AND {match_condition})
            THEN 'stored'
        WHEN row_number() OVER (PARTITION BY outcome, symbol, {", ".join(value_columns)} ORDER BY response_id, pos) > 1
            THEN 'repeat' ELSE 'loaded' END AS fate
    FROM ({validate(repaired)}) m)"""


_SENT_DIVIDENDS = records("dividend_responses", "historical")
_SENT_FILINGS = records("insider_responses", "data")

REPAIR_REJECTED_RECORDS_SQL = f"""
{_repair_feed_sql("dividends", checked_dividends, _SENT_DIVIDENDS, "dividends", "date", "dividend")}
UNION ALL
{_repair_feed_sql("insider", checked_filings, _SENT_FILINGS, "insider_transactions", "transaction_date", "transaction_price")}
"""

# Newly loaded articles have unique urls, so the sort order doesn't depend on which keys they are assigned.
MERGE_DUPLICATE_ARTICLES_SQL = f"""
WITH loaded AS MATERIALIZED (SELECT *, (1::BIGINT << 62) + row_number() OVER () AS id FROM ({BACKFILL_NEWS_SQL})),
articles AS (FROM news UNION ALL SELECT id, url, title FROM loaded),
scores AS (
    SELECT sentiment_id, news_id, stock_id::VARCHAR AS stock, sentiment FROM sentiments
    UNION ALL SELECT id, id, coalesce(stock_id::VARCHAR, 'new ' || ticker), sentiment
    FROM loaded LEFT JOIN stocks USING (ticker)),
members AS (
    SELECT news_id, url, title,
        translate(host, '{ascii_uppercase}', '{ascii_lowercase}') || rest[len(host) + 1:] AS address
    FROM (
        SELECT *, rtrim(split_part(regexp_replace(trim(url, ' '), '^https?://', ''), '#', 1), '/') AS rest,
            split_part(split_part(rest, '/', 1), '?', 1) AS host
        FROM articles WHERE regexp_matches(url, '^ *https?://'))
    QUALIFY count(*) OVER (PARTITION BY address) > 1),
linked AS (
    SELECT address, sentiment, row_number() OVER (PARTITION BY address, stock ORDER BY url, news_id, sentiment_id) AS n
    FROM scores JOIN members USING (news_id))
SELECT address, url, title, count(*) OVER (PARTITION BY address) AS articles,
    (SELECT count(*) FROM linked l WHERE l.address = m.address) AS sentiments_before,
    (SELECT count(*) FROM linked l WHERE l.address = m.address AND n = 1) AS sentiments_after,
    (SELECT avg(l.sentiment) FROM linked l WHERE l.address = m.address AND n = 1 AND isfinite(l.sentiment)) AS sentiment
FROM members m QUALIFY row_number() OVER (PARTITION BY address ORDER BY url, news_id) = 1
"""
