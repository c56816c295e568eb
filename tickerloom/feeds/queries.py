"""Predefined queries over the saved feeds in a data directory.

Queries that quarantine rows or save a table write to `output_dir`, which defaults to a new shared scratch directory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tickerloom.defaults import AS_OF, DEFAULT_QUOTA
from tickerloom.feeds import coverage, prices, quality
from tickerloom.feeds.dividends import scan_dividend_feed
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.feeds.news import scan_news_pages
from tickerloom.feeds.responses import (
    RESPONSE_TABLES,
    get_accepted_records,
    get_rejected_records,
    checkpoint_entries,
    with_after_error,
)
from tickerloom.session import scratch_path
from tickerloom.sources import Store, read_table, read_tables
from tickerloom.sources.schemas import DIVIDEND_COLUMNS, FILING_COLUMNS
from tickerloom.sources.table import new_batch_name

_PRICE_VERSIONS_SCHEMA = "symbol STRING, date DATE, version INT, close DOUBLE, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


def _get_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, output_dir or scratch_path(spark, "feeds"))


def _responses(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = RESPONSE_TABLES
) -> dict[str, DataFrame]:
    return {feed: read_table(spark, data_dir, RESPONSE_TABLES[feed]) for feed in feeds}


def _read_price_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the bars, the watchlist, the stored prices with their month partition column, and the stocks."""
    store = Store(spark, data_dir)
    return [
        *read_tables(spark, data_dir, "price_bars", "watchlist"),
        store.scan("stock_prices"),
        store.read("stocks"),
    ]


def _report_record_outcomes(
    entries: DataFrame, feed: str, values: list[str], output: Store
) -> DataFrame:
    entries = checkpoint_entries(entries)
    output.set_aside(get_rejected_records(entries), feed, new_batch_name("scan"))
    records = with_after_error(entries.filter(isnotnull("pos")))
    return records.select(
        "response_id", "pos", "symbol", "outcome", *values, "after_error"
    )


def dividend_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all saved dividend records with their typed values and validation outcome."""
    entries = scan_dividend_feed(read_table(spark, data_dir, "dividend_responses"))
    return _report_record_outcomes(
        entries, "dividends", DIVIDEND_COLUMNS, _get_output_store(spark, output_dir)
    )


def insider_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all saved insider filings with their typed values and validation outcome."""
    entries = scan_insider_feed(read_table(spark, data_dir, "insider_responses"))
    return _report_record_outcomes(
        entries, "insider", FILING_COLUMNS, _get_output_store(spark, output_dir)
    )


def news_feed_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the accepted English articles from all saved news fetches, with the requested symbol's sentiment."""
    entries = scan_news_pages(read_table(spark, data_dir, "news_responses"))
    _get_output_store(spark, output_dir).set_aside(
        get_rejected_records(entries), "news", new_batch_name("scan")
    )
    return get_accepted_records(entries).select(
        "response_id", "pos", "symbol", "page", "url", "title", "scores", "sentiment"
    )


def price_feed_outcomes(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each symbol's new, already stored and rejected bars, and quarantine the invalid ones."""
    bars, watchlist, stored_prices, stocks = _read_price_tables(spark, data_dir)
    _get_output_store(spark, output_dir).set_aside(
        quality.get_invalid_bar_rejects(bars, watchlist, as_of),
        "prices",
        new_batch_name("scan"),
    )
    return quality.count_price_feed_outcomes(
        bars, watchlist, stored_prices, stocks, as_of
    )


def price_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the `price_versions` table: every version of each close with its validity interval."""
    table = _get_output_store(spark, output_dir).table(
        "price_versions", _PRICE_VERSIONS_SCHEMA
    )
    table.replace(
        prices.build_price_version_history(read_table(spark, data_dir, "price_bars")),
        new_batch_name("history"),
    )
    return table.read()


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of failed, malformed, empty and non-empty responses per JSON feed."""
    return quality.summarize_feed_health(_responses(spark, data_dir))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each feed to detect schema drift."""
    return quality.profile_feed_fields(_responses(spark, data_dir))


def cent_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision lost by truncating amounts to whole cents, per feed and symbol."""
    return quality.audit_cent_truncation(
        _responses(spark, data_dir, quality.AMOUNT_FIELDS)
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage to find symbols that are duplicated, misspelled, missing feed data, or collected but unlisted."""
    watchlist, bars = read_tables(spark, data_dir, "watchlist", "price_bars")
    return coverage.watchlist_coverage(watchlist, bars, _responses(spark, data_dir))


def price_load_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Report how far the regular load lags behind the price feed, to help decide when to backfill."""
    return coverage.price_load_backlog(
        *_read_price_tables(spark, data_dir), as_of, quota
    )
