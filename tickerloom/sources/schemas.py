"""Declared schemas. The library never infers a schema from files."""

# Store tables. Each table's first column is its primary key. Dates are yyyyMMdd integers; `dividend` and
# `transaction_price` are in cents, and the four daily prices are in dollars.
STORE_SCHEMAS = {
    "stocks": "stock_id BIGINT, ticker STRING",
    "stock_prices": "price_id BIGINT, stock_id BIGINT, date INT, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE",
    "dividends": "dividend_id BIGINT, stock_id BIGINT, date INT, dividend BIGINT",
    "insider_transactions": (
        "transaction_id BIGINT, stock_id BIGINT, filing_date INT, transaction_date INT, "
        "transaction_price BIGINT, share BIGINT, change BIGINT"
    ),
    "news": "news_id BIGINT, url STRING, title STRING",
    "sentiments": "sentiment_id BIGINT, news_id BIGINT, stock_id BIGINT, sentiment DOUBLE",
}

STORE_COLUMNS = {
    name: [field.split()[0] for field in schema.split(",")]
    for name, schema in STORE_SCHEMAS.items()
}
STORE_KEYS = {name: columns[0] for name, columns in STORE_COLUMNS.items()}

PRICE_COLUMNS = ["open", "close", "high", "low"]
DIVIDEND_COLUMNS = ["date", "dividend"]
FILING_COLUMNS = [
    "filing_date",
    "transaction_date",
    "transaction_price",
    "share",
    "change",
]

# One row per saved HTTP response of a JSON feed. `fetched_at` is the start time of the collector run, in UTC.
RESPONSE_SCHEMA = "response_id BIGINT, symbol STRING, fetched_at TIMESTAMP_NTZ, page INT, status INT, body STRING"

FEED_SCHEMAS = {
    "watchlist": "symbol_rank BIGINT, symbol STRING",
    "price_bars": (
        "symbol STRING, fetched_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, "
        "open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, volume BIGINT"
    ),
    "dividend_responses": RESPONSE_SCHEMA,
    "insider_responses": RESPONSE_SCHEMA,
    "news_responses": RESPONSE_SCHEMA,
}

# The time zone of each symbol's exchange. Only present in feed directories whose bars have UTC timestamps.
ZONES = "exchange_zones"
ZONES_SCHEMA = "symbol STRING, zone STRING"

# Rejected records and the reason for each. `source` is a feed or a store table; `raw` is the rejected text or row.
QUARANTINE_SCHEMA = (
    "batch STRING, source STRING, symbol STRING, fetched_at TIMESTAMP_NTZ, "
    "response_id BIGINT, pos INT, reason STRING, raw STRING"
)
