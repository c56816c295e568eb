"""The feed queries restated in DuckDB SQL over views named after the tables. Tests compare the two.

The helpers return common table expressions, which the other packages' statements reuse.
"""

from string import ascii_lowercase, ascii_uppercase

from tickerloom.defaults import AS_OF

IS_VALID_RESPONSE = "coalesce(status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
IN_PERIOD = f"ts::DATE BETWEEN DATE '{AS_OF}' - INTERVAL 6 MONTH AND DATE '{AS_OF}'"
BAR_DATE_KEY = "strftime(ts, '%Y%m%d')::INT"
ALL_PRICES_FINITE = "coalesce(isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low), false)"

_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def records(table: str, array: str) -> str:
    """Every element `r` of the good responses in `table`, with its position."""
    return f"""
        SELECT response_id, symbol, fetched_at, page, (generate_subscripts(items, 1) - 1)::INT AS pos,
            unnest(items) AS r
        FROM (SELECT *, CASE WHEN {IS_VALID_RESPONSE} THEN json_extract(body, '$.{array}[*]') END AS items FROM {table})"""


def _date_key(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match(r->>'{field}', '\d{{4}}-\d\d?-\d\d?') AND (r->>'{field}') NOT LIKE '0000%'
        THEN strftime(try_strptime(r->>'{field}', '%Y-%m-%d'), '%Y%m%d')::INT END"""


def _cents(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trunc(try_cast({text} AS DOUBLE) * 100) AS BIGINT) END"""


def _share_count(field: str) -> str:
    return f"""CASE WHEN json_type(r, '$.{field}') IS NULL THEN 0
        WHEN json_type(r, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN try_cast(r->>'{field}' AS BIGINT) END"""


_AFTER_ERROR = """coalesce(bool_or(starts_with(outcome, 'bad_')) OVER (
    PARTITION BY response_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS after_error"""


def checked_dividends(source: str) -> str:
    """The records `r` of `source` with their values and outcome."""
    return f"""
        SELECT response_id, pos, symbol, {_date_key("date")} AS date, {_cents("r->>'dividend'")} AS dividend,
            CASE WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'bad_record'
                 WHEN coalesce(r->>'date', '') = '' THEN 'missing_date'
                 WHEN (r->>'dividend') IS NULL THEN 'missing_amount'
                 WHEN date IS NULL THEN 'bad_date'
                 WHEN dividend IS NULL THEN 'bad_amount' ELSE 'ok' END AS outcome
        FROM ({source})"""


def checked_filings(source: str) -> str:
    """The records `r` of `source` with their values and outcome."""
    return f"""
        SELECT response_id, pos, symbol,
            {_date_key("filingDate")} AS filing_date, {_date_key("transactionDate")} AS transaction_date,
            CASE WHEN json_type(r, '$.transactionPrice') IS NULL THEN 0
                 ELSE {_cents("r->>'transactionPrice'")} END AS transaction_price,
            {_share_count("share")} AS share, {_share_count("change")} AS change,
            CASE WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'bad_record'
                 WHEN coalesce(r->>'filingDate', '') = '' OR coalesce(r->>'transactionDate', '') = ''
                     THEN 'missing_date'
                 WHEN filing_date IS NULL OR transaction_date IS NULL THEN 'bad_date'
                 WHEN transaction_price IS NULL THEN 'bad_price' ELSE 'ok' END AS outcome
        FROM ({source})"""


DIVIDEND_RECORDS = f"""
dividend_records AS (
    SELECT *, {_AFTER_ERROR} FROM ({checked_dividends(records("dividend_responses", "historical"))}))"""

INSIDER_RECORDS = f"""
insider_records AS (SELECT *, {_AFTER_ERROR} FROM ({checked_filings(records("insider_responses", "data"))}))"""

NEWS_RECORDS = f"news_records AS ({records('news_responses', 'data')})"

VALID_ARTICLES = f"""{NEWS_RECORDS},
entity_figures AS (
    SELECT response_id, pos,
        bool_or(json_type(e) IS DISTINCT FROM 'OBJECT'
            OR json_type(e, '$.symbol') NOT IN ('VARCHAR', 'NULL')
            OR json_type(e, '$.sentiment_score') NOT IN ({_NUMBER_TYPES}, 'NULL')
            OR (kept AND json_type(e, '$.sentiment_score') = 'NULL')) AS faulty,
        count(score) FILTER (kept) AS scores, avg(score) FILTER (kept) AS sentiment
    FROM (
        SELECT *, coalesce((e->>'symbol') = symbol, true) AS kept, try_cast(e->>'sentiment_score' AS DOUBLE) AS score
        FROM (SELECT response_id, pos, symbol, unnest(json_extract(r, '$.entities[*]')) AS e FROM news_records))
    GROUP BY ALL),
valid_articles AS (
    SELECT response_id, pos, symbol, fetched_at, page,
        CASE WHEN json_type(r, '$.url') IS NULL THEN 'No URL' ELSE r->>'url' END AS url,
        CASE WHEN json_type(r, '$.title') IS NULL THEN 'No Title' ELSE r->>'title' END AS title,
        coalesce(scores, 0)::INT AS scores, coalesce(sentiment, 0) AS sentiment
    FROM news_records LEFT JOIN entity_figures USING (response_id, pos)
    WHERE json_type(r) = 'OBJECT' AND coalesce(r->>'language', 'en') = 'en' AND faulty IS NOT true
        AND coalesce(json_type(r, '$.url'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(r, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(r, '$.entities'), 'ARRAY') = 'ARRAY')"""

PAGED_ARTICLES = f"""{VALID_ARTICLES},
read_pages AS (
    SELECT response_id
    FROM (SELECT symbol, fetched_at, page, min(response_id) AS response_id FROM news_responses
        WHERE page >= 1 GROUP BY ALL)
    WHERE response_id IN (SELECT response_id FROM news_records)
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY page) = page),
paged_articles AS (SELECT * FROM valid_articles JOIN read_pages USING (response_id))"""

STORY_MENTIONS = rf"""{NEWS_RECORDS},
deliveries AS (SELECT *, r->>'url' AS url FROM news_records WHERE json_type(r, '$.url') = 'VARCHAR'),
stories AS (
    SELECT url, r, CASE WHEN regexp_full_match(r->>'published_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?Z')
        THEN try_strptime(left(r->>'published_at', 19), '%Y-%m-%dT%H:%M:%S')::DATE END AS published_day
    FROM deliveries QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id, pos) = 1),
mentions AS (
    SELECT url, published_day, e->>'symbol' AS symbol,
        avg(CASE WHEN json_type(e, '$.sentiment_score') IN ({_NUMBER_TYPES})
            THEN (e->>'sentiment_score')::DOUBLE END) AS score
    FROM (SELECT url, published_day, unnest(json_extract(r, '$.entities[*]')) AS e FROM stories)
    WHERE json_type(e, '$.symbol') = 'VARCHAR' GROUP BY ALL)"""

ALL_RESPONSES = """
all_responses AS (
    SELECT 'dividends' AS feed, '$.historical' AS path, * FROM dividend_responses
    UNION ALL SELECT 'insider', '$.data', * FROM insider_responses
    UNION ALL SELECT 'news', '$.data', * FROM news_responses)"""

DIVIDEND_FEED_RECORDS_SQL = f"""
WITH {DIVIDEND_RECORDS}
SELECT response_id, pos, symbol, outcome,
    if(outcome = 'ok', date, NULL) AS date, if(outcome = 'ok', dividend, NULL) AS dividend, after_error
FROM dividend_records
"""

INSIDER_FEED_RECORDS_SQL = f"""
WITH {INSIDER_RECORDS}
SELECT response_id, pos, symbol, outcome,
    if(outcome = 'ok', filing_date, NULL) AS filing_date,
    if(outcome = 'ok', transaction_date, NULL) AS transaction_date,
    if(outcome = 'ok', transaction_price, NULL) AS transaction_price,
    if(outcome = 'ok', share, NULL) AS share, if(outcome = 'ok', change, NULL) AS change, after_error
FROM insider_records
"""

NEWS_FEED_ARTICLES_SQL = f"""
WITH {PAGED_ARTICLES}
SELECT response_id, pos, symbol, page, url, title, scores, sentiment FROM paged_articles
"""

PRICE_FEED_OUTCOMES_SQL = f"""
WITH classed AS (
    SELECT symbol, ts::DATE AS day,
        CASE WHEN symbol NOT IN (SELECT symbol FROM watchlist) THEN 'not_watched'
             WHEN ts IS NULL THEN 'no_ts'
             WHEN NOT {IN_PERIOD} THEN 'out_of_period'
             WHEN NOT {ALL_PRICES_FINITE} THEN 'missing_price'
             WHEN open <= 0 OR close <= 0 OR high <= 0 OR low <= 0 THEN 'not_positive'
             WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
             WHEN ticker IS NOT NULL THEN 'already_stored' ELSE 'new' END AS outcome
    FROM price_bars
    LEFT JOIN (SELECT DISTINCT ticker, date FROM stock_prices JOIN stocks USING (stock_id))
        ON ticker = symbol AND date = {BAR_DATE_KEY})
SELECT symbol, outcome, count(*) AS bars, count(DISTINCT day) AS distinct_days FROM classed GROUP BY ALL
"""

PRICE_VERSION_HISTORY_SQL = """
WITH sent AS (
    SELECT symbol, ts::DATE AS date, fetched_at, close FROM price_bars WHERE ts IS NOT NULL AND isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY ts DESC, close DESC) = 1),
changes AS (
    SELECT * FROM sent QUALIFY close IS DISTINCT FROM lag(close) OVER (PARTITION BY symbol, date ORDER BY fetched_at))
SELECT symbol, date, (row_number() OVER day)::INT AS version, close,
    fetched_at AS valid_from, lead(fetched_at) OVER day AS valid_to
FROM changes WINDOW day AS (PARTITION BY symbol, date ORDER BY fetched_at)
"""

FEED_HEALTH_SQL = f"""
WITH {ALL_RESPONSES},
classed AS (
    SELECT *, coalesce(status < 400, false) AS answered,
        CASE WHEN {IS_VALID_RESPONSE} THEN coalesce(json_array_length(body, path), 0) END AS n
    FROM all_responses)
SELECT feed, fetched_at::DATE AS fetch_day, count(*) AS responses,
    count(*) FILTER (NOT answered) AS http_failed, count(*) FILTER (answered AND n IS NULL) AS malformed,
    count(*) FILTER (n = 0) AS without_records, count(*) FILTER (n > 0) AS with_records,
    coalesce(sum(n), 0)::BIGINT AS records, count(DISTINCT symbol) AS symbols
FROM classed GROUP BY ALL
"""

FEED_FIELD_PROFILE_SQL = f"""
WITH objects AS (
    SELECT feed, r, count(*) OVER (PARTITION BY feed) AS total FROM (
        SELECT 'dividends' AS feed, r FROM ({records("dividend_responses", "historical")})
        UNION ALL SELECT 'insider', r FROM ({records("insider_responses", "data")})
        UNION ALL SELECT 'news', r FROM ({records("news_responses", "data")}))
    WHERE json_type(r) = 'OBJECT'),
cells AS (
    SELECT feed, total, field_name, json_type(r, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(json_keys(r)) AS field_name FROM objects))
SELECT feed, field_name, max(total) - count(*) AS absent_count,
    count(*) FILTER (kind = 'NULL') AS null_count, count(*) FILTER (kind = 'VARCHAR') AS string_count,
    count(*) FILTER (kind IN ({_NUMBER_TYPES})) AS number_count, count(*) FILTER (kind = 'BOOLEAN') AS boolean_count,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested_count
FROM cells GROUP BY ALL
"""

CENT_TRUNCATION_AUDIT_SQL = f"""
WITH sent AS (
    SELECT 'dividends' AS feed, symbol, r->>'dividend' AS amount FROM ({records("dividend_responses", "historical")})
    UNION ALL SELECT 'insider', symbol, r->>'transactionPrice' FROM ({records("insider_responses", "data")})),
converted AS (
    SELECT feed, symbol, {_cents("amount")} AS loaded, round(try_cast(amount AS DECIMAL(34, 16)) * 100) AS written
    FROM sent)
SELECT feed, symbol, count(*) AS amounts, count(*) FILTER (loaded <> written) AS differing,
    sum(loaded)::BIGINT AS loader_cents, sum(written)::BIGINT AS true_cents
FROM converted WHERE loaded IS NOT NULL GROUP BY ALL
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH {ALL_RESPONSES},
good AS (SELECT feed, symbol, fetched_at FROM all_responses WHERE {IS_VALID_RESPONSE}),
covered AS (
    SELECT symbol, (SELECT count(*) FROM watchlist w WHERE w.symbol = s.symbol) AS listings,
        (SELECT max(fetched_at) FROM price_bars b WHERE b.symbol = s.symbol AND ts IS NOT NULL) AS last_prices_at,
        (SELECT max(fetched_at) FROM good g WHERE g.symbol = s.symbol AND feed = 'dividends') AS last_dividends_at,
        (SELECT max(fetched_at) FROM good g WHERE g.symbol = s.symbol AND feed = 'insider') AS last_insider_at,
        (SELECT max(fetched_at) FROM good g WHERE g.symbol = s.symbol AND feed = 'news') AS last_news_at,
        (SELECT min(symbol_rank) FROM watchlist w WHERE w.symbol = s.symbol) AS place,
        translate(trim(symbol, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS plain
    FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM price_bars UNION SELECT symbol FROM all_responses) s)
SELECT * EXCLUDE (place, plain), (
    SELECT nullif(o.symbol, c.symbol) FROM covered o
    WHERE o.plain = c.plain AND o.plain IN (SELECT plain FROM covered WHERE listings > 0)
    ORDER BY o.symbol <> o.plain,
        coalesce(o.last_prices_at, o.last_dividends_at, o.last_insider_at, o.last_news_at) IS NULL,
        o.place NULLS LAST, o.symbol
    LIMIT 1) AS spelling_of
FROM covered c
"""

PRICE_LOAD_BACKLOG_SQL = f"""
WITH RECURSIVE newest AS (
    SELECT symbol, ts, {BAR_DATE_KEY} AS date, bool_or(ts IS NULL) OVER (PARTITION BY symbol, fetched_at) AS voided
    FROM price_bars QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol)),
missing AS (
    SELECT symbol, count(DISTINCT date) AS days, min(ts)::DATE AS oldest_missing, list(date ORDER BY ts) AS dates
    FROM newest
    ANTI JOIN (SELECT ticker AS symbol, date FROM stock_prices JOIN stocks USING (stock_id)) USING (symbol, date)
    WHERE {IN_PERIOD} GROUP BY symbol),
loads AS (
    SELECT symbol, dates FROM missing
    UNION ALL SELECT symbol, [d FOR d IN dates IF d > dates[6]] FROM loads WHERE dates[-1] > dates[6])
SELECT symbol, symbol IN (SELECT symbol FROM newest n WHERE n.voided) AS voided, coalesce(days, 0) AS missing_days,
    oldest_missing, if(symbol IN (SELECT symbol FROM newest n WHERE n.voided) AND days > 0, NULL,
        (SELECT count(*) FROM loads l WHERE l.symbol = w.symbol)) AS loads_needed
FROM (SELECT DISTINCT symbol FROM watchlist) w LEFT JOIN missing USING (symbol)
"""
