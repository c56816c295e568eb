"""The regular load: ingest up to a quota of records per watchlist symbol from the latest fetch of each feed.

Loads are idempotent per `load_id`: to resume an interrupted load, rerun it with the same id and only the missing
writes are performed. A new id starts a new load, which ingests the next prices and articles and appends the same
dividends and filings again. A `quota` of None means no limit.

New surrogate keys are assigned in watchlist order, then in feed order within each symbol.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from tickerloom.defaults import DEFAULT_QUOTA, DIVIDEND_QUOTA
from tickerloom.feeds.dividends import scan_dividend_feed
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.feeds.news import (
    deduplicate_articles_by_url,
    apply_pagination,
    scan_news_feed,
)
from tickerloom.feeds.prices import (
    filter_new_price_bars,
    get_latest_fetches,
    project_ohlc,
    get_stored_days,
    in_trailing_period,
)
from tickerloom.feeds.responses import (
    REJECT_COLUMNS,
    get_accepted_records,
    get_latest_responses,
    get_rejected_records,
    filter_by_watchlist,
    reject_after_first_error,
    checkpoint_entries,
)
from tickerloom.operators.claims import allocate_in_order
from tickerloom.operators.incremental import find_existing_keys
from tickerloom.operators.numbering import ROW_NO, NumberedRows, number_rows
from tickerloom.operators.top_rows import MAX_EARLY_LIMIT, top_n_per_key
from tickerloom.plans.appends import append_articles, append_facts
from tickerloom.plans.tally import record_load_counts
from tickerloom.plans.watchlist import RegisteredWatchlist, register_tickers
from tickerloom.session import checkpoint, materialize, run_concurrently
from tickerloom.sources import Feeds, Store
from tickerloom.sources.schemas import PRICE_COLUMNS
from tickerloom.sources.table import new_batch_name

_FEED_ORDER = ["page", "pos"]
# If a quota is too large for Spark to apply before the shuffle, apply it per salt bucket first to limit skew.
_SALT_BUCKETS = 256


def _check_quota(quota: int | None) -> None:
    if quota is not None and quota < 0:
        raise ValueError(f"A quota cannot be negative: {quota}")


def _number_by_quota_slot(
    df: DataFrame, watchlist: RegisteredWatchlist, quota: int
) -> NumberedRows:
    """Number rows by `turn` and `seq`. Reserving `quota` numbers per symbol may leave gaps but avoids a sort."""
    return NumberedRows(
        df.withColumn(ROW_NO, (col("turn") - 1) * quota + col("seq")),
        watchlist.size * quota,
    )


def first_n_per_symbol(
    records: DataFrame,
    order_by: Sequence[str],
    watchlist: RegisteredWatchlist,
    quota: int | None,
) -> NumberedRows:
    """Return each symbol's first `quota` records, numbered in load order. Requires `turn`, the watchlist position."""
    _check_quota(quota)
    if quota is None:
        return number_rows(records, ["turn", *order_by])
    if quota > MAX_EARLY_LIMIT:
        records = top_n_per_key(
            records,
            ["turn", pmod(F.hash(*order_by), lit(_SALT_BUCKETS))],
            order_by,
            quota,
        )
    return _number_by_quota_slot(
        top_n_per_key(records, ["turn"], order_by, quota, "seq"), watchlist, quota
    )


def apply_news_quota(
    articles: DataFrame, watchlist: RegisteredWatchlist, quota: int | None
) -> NumberedRows:
    """Allocate each symbol its first `quota` articles, in `turn` order, skipping URLs that are already allocated."""
    _check_quota(quota)
    if quota is None:
        return number_rows(
            deduplicate_articles_by_url(articles, ["turn", *_FEED_ORDER]),
            ["turn", *_FEED_ORDER],
        )
    candidates = materialize(
        deduplicate_articles_by_url(articles, _FEED_ORDER, within=["turn"])
    )
    return _number_by_quota_slot(
        checkpoint(
            allocate_in_order(candidates, "turn", "url", _FEED_ORDER, quota, "seq")
        ),
        watchlist,
        quota,
    )


def ingest_prices(
    store: Store,
    bars: DataFrame,
    watchlist: RegisteredWatchlist,
    load_id: str,
    as_of: dt.date,
    quota: int | None = DEFAULT_QUOTA,
) -> None:
    """Append each symbol's oldest missing bars in the trailing period, so successive loads advance through history.

    A bar with a null timestamp invalidates the entire fetch for its symbol.
    """

    def select_rows() -> tuple[NumberedRows, DataFrame]:
        fetches, stored_days = run_concurrently(
            store.spark,
            lambda: materialize(
                get_latest_fetches(bars).join(watchlist.symbols, "symbol")
            ),
            lambda: materialize(get_stored_days(store.scan("stock_prices"), as_of)),
        )
        recent_bars = project_ohlc(bars.filter(in_trailing_period(as_of)))
        new_bars = filter_new_price_bars(
            recent_bars.join(fetches.filter("NOT voided"), ["symbol", "fetched_at"]),
            stored_days,
        )
        rejects = fetches.filter("voided").select(
            "symbol", "fetched_at", lit("voided_by_null_ts").alias("reason")
        )
        return (
            first_n_per_symbol(new_bars, ["ts", *PRICE_COLUMNS], watchlist, quota),
            rejects,
        )

    append_facts(store, "prices", select_rows, load_id)


def _ingest_records(
    store: Store,
    feed: str,
    scan: Callable[[DataFrame], DataFrame],
    responses: DataFrame,
    watchlist: RegisteredWatchlist,
    load_id: str,
    quota: int | None,
    on_error: str,
) -> None:
    if on_error not in ("stop", "skip"):
        raise ValueError(f"on_error must be 'stop' or 'skip', not {on_error!r}")

    def select_rows() -> tuple[NumberedRows, DataFrame]:
        entries = scan(
            filter_by_watchlist(get_latest_responses(responses), watchlist.symbols)
        )
        entries = checkpoint_entries(
            reject_after_first_error(entries) if on_error == "stop" else entries
        )
        records = get_accepted_records(entries).join(watchlist.symbols, "symbol")
        return first_n_per_symbol(
            records, ["pos"], watchlist, quota
        ), get_rejected_records(entries)

    append_facts(store, feed, select_rows, load_id)


def ingest_dividends(
    store: Store,
    responses: DataFrame,
    watchlist: RegisteredWatchlist,
    load_id: str,
    quota: int | None = DIVIDEND_QUOTA,
    on_error: str = "stop",
) -> None:
    """Append the first valid records of each symbol's latest response, without deduplicating against stored rows.

    With `on_error="stop"`, an invalid record also rejects the rest of its response; "skip" drops only that record.
    """
    _ingest_records(
        store,
        "dividends",
        scan_dividend_feed,
        responses,
        watchlist,
        load_id,
        quota,
        on_error,
    )


def ingest_insider_transactions(
    store: Store,
    responses: DataFrame,
    watchlist: RegisteredWatchlist,
    load_id: str,
    quota: int | None = DEFAULT_QUOTA,
    on_error: str = "stop",
) -> None:
    """Append the first valid filings of each symbol's latest response, using the same rules as `ingest_dividends`."""
    _ingest_records(
        store,
        "insider",
        scan_insider_feed,
        responses,
        watchlist,
        load_id,
        quota,
        on_error,
    )


def ingest_news(
    store: Store,
    responses: DataFrame,
    watchlist: RegisteredWatchlist,
    load_id: str,
    quota: int | None = DEFAULT_QUOTA,
    language: str = "en",
) -> None:
    """Append each symbol's first new articles with their sentiment.

    Articles are deduplicated by URL, so a shared article goes to the first watchlist symbol with quota remaining.
    """

    def select_rows() -> tuple[NumberedRows, DataFrame]:
        latest_fetches = responses.groupBy("symbol").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        fetches = materialize(filter_by_watchlist(latest_fetches, watchlist.symbols))
        pages = responses.join(fetches, ["symbol", "fetched_at"], "left_semi")
        parsed = materialize(scan_news_feed(pages, language))
        candidates = get_accepted_records(parsed)
        entries, existing_urls = run_concurrently(
            store.spark,
            lambda: apply_pagination(parsed),
            lambda: materialize(
                find_existing_keys(candidates, store.news_urls(candidates), ["url"])
            ),
        )
        articles = get_accepted_records(entries)
        selected = apply_news_quota(
            articles.join(existing_urls, "url", "left_anti").join(
                watchlist.symbols, "symbol"
            ),
            watchlist,
            quota,
        )
        duplicates = (
            articles.filter(isnotnull("url"))
            .join(
                existing_urls.union(selected.rows.select("url").dropna()),
                "url",
                "left_semi",
            )
            .join(selected.rows, ["response_id", "pos"], "left_anti")
            .withColumns({"reason": lit("duplicate_url"), "raw": col("url")})
        )
        return selected, get_rejected_records(entries).unionByName(
            duplicates.select(*REJECT_COLUMNS)
        )

    append_articles(store, select_rows, load_id)


def load_feeds(store: Store, load_id: str, **loaders: Callable[[], None]) -> None:
    """Run the given feed loaders concurrently, recording each feed's row counts as soon as its load finishes."""

    def load_and_record_counts(feed: str) -> None:
        loaders[feed]()
        record_load_counts(store, feed, load_id)

    run_concurrently(
        store.spark, *(partial(load_and_record_counts, feed) for feed in loaders)
    )


def ingest_all(
    store: Store,
    feeds: Feeds,
    watchlist: DataFrame,
    as_of: dt.date,
    quota: int | None = DEFAULT_QUOTA,
    load_id: str | None = None,
) -> str:
    """Set up the store, register the watchlist and load all four feeds concurrently. Returns the load id.

    If a feed is unreadable, the other feeds still finish before its error is raised.
    """
    _check_quota(quota)
    load_id = load_id or new_batch_name("load")
    store.create_tables()
    registered = register_tickers(store, watchlist)
    load_feeds(
        store,
        load_id,
        news=lambda: ingest_news(
            store, feeds.read("news_responses"), registered, load_id, quota
        ),
        prices=lambda: ingest_prices(
            store, feeds.read("price_bars"), registered, load_id, as_of, quota
        ),
        dividends=lambda: ingest_dividends(
            store, feeds.read("dividend_responses"), registered, load_id, quota
        ),
        insider=lambda: ingest_insider_transactions(
            store, feeds.read("insider_responses"), registered, load_id, quota
        ),
    )
    return load_id
