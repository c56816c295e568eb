"""Coverage and backlog reports that reconcile the watchlist, the collected feeds and the store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickerloom.feeds.prices import (
    filter_new_price_bars,
    get_latest_fetches,
    get_stored_days,
    in_trailing_period,
)
from tickerloom.feeds.responses import union_feeds, open_responses
from tickerloom.functions.dates import bar_date_key, key_to_date
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.dimension import resolve_stock_ids
from tickerloom.session import materialize


def watchlist_coverage(
    watchlist: DataFrame, bars: DataFrame, responses: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each listed or collected symbol with its watchlist entry count and last successful fetch time per feed.

    A fetch is successful if it returned a timestamped bar or a valid response. Symbols that differ from a listed one
    only in case or surrounding spaces are treated as its variants. `spelling_of` holds the canonical symbol: the
    trimmed upper-case form, falling back to one with a successful fetch, then to the first on the watchlist.
    """
    fetched_at = col("fetched_at")
    price_fetches = bars.select(
        "symbol",
        lit("prices").alias("feed"),
        when(isnotnull("ts"), fetched_at).alias("delivered"),
    )
    response_fetches = union_feeds(responses, open_responses).select(
        "symbol", "feed", when(isnull("failure"), fetched_at)
    )
    last_success_aggs = {
        f"last_{feed}_at": F.max(when(col("feed") == feed, col("delivered")))
        for feed in ("prices", *responses)
    }
    symbol = col("symbol")
    rank = F.min("symbol_rank")
    sort_key = struct(
        symbol != normalize_ticker(symbol),
        count("delivered") == 0,
        rank.isNull(),
        rank,
        symbol,
    )
    ticker_window = Window.partitionBy(normalize_ticker(symbol))
    canonical_symbol = when(
        F.sum("listings").over(ticker_window) > 0,
        F.min("doubts").over(ticker_window)["symbol"],
    )
    return (
        price_fetches.union(response_fetches)
        .unionByName(watchlist, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            count("symbol_rank").alias("listings"),
            sort_key.alias("doubts"),
            *(expr.alias(name) for name, expr in last_success_aggs.items()),
        )
        .withColumn("meant", canonical_symbol)
        .select(
            "symbol",
            "listings",
            *last_success_aggs,
            nullif("meant", symbol).alias("spelling_of"),
        )
    )


def _count_required_loads(daily_bar_counts: Column, quota: int) -> Column:
    """Count the loads needed to ingest the missing days, oldest first.

    Duplicate bars count against the quota, but one bar is enough to store a day.
    """

    def accumulate_day(acc: Column, bar_count: Column) -> Column:
        quota_exhausted = acc["room"] <= 0
        remaining_quota = (
            when(quota_exhausted, quota).otherwise(acc["room"]) - bar_count
        )
        return struct(
            (acc["loads"] + quota_exhausted.cast("long")).alias("loads"),
            remaining_quota.alias("room"),
        )

    zero = lit(0).cast("long")
    return aggregate(
        daily_bar_counts,
        struct(zero.alias("loads"), zero.alias("room")),
        accumulate_day,
    )["loads"]


def price_load_backlog(
    bars: DataFrame,
    watchlist: DataFrame,
    prices: DataFrame,
    stocks: DataFrame,
    as_of: dt.date,
    quota: int,
) -> DataFrame:
    """Count the unloaded days in each watchlist symbol's latest fetch and the regular loads needed to ingest them.

    Both counts are 0 for a symbol that is up to date or has no fetch. `loads_needed` is null if the missing days
    belong to a voided fetch, because regular loads skip those fetches entirely.
    """
    watchlist_symbols = watchlist.select("symbol").distinct()
    latest_fetches = materialize(
        resolve_stock_ids(
            watchlist_symbols.join(get_latest_fetches(bars), "symbol", "left"),
            stocks,
            "left",
        )
    )
    daily_counts = (
        bars.filter(in_trailing_period(as_of))
        .join(latest_fetches, ["symbol", "fetched_at"])
        .groupBy("symbol", "stock_id", bar_date_key(col("ts")).alias("date"))
        .agg(count("*").alias("bars"))
    )
    backlog = (
        filter_new_price_bars(daily_counts, get_stored_days(prices, as_of))
        .groupBy("symbol")
        .agg(
            count("*").alias("missing_days"),
            key_to_date(F.min("date")).alias("oldest_missing"),
            _count_required_loads(
                sort_array(collect_list(struct("date", "bars")))["bars"], quota
            ).alias("loads"),
        )
    )
    return latest_fetches.join(backlog, "symbol", "left").select(
        "symbol",
        coalesce("voided", lit(False)).alias("voided"),
        zeroifnull("missing_days").alias("missing_days"),
        "oldest_missing",
        when(isnull("loads"), 0)
        .when(~col("voided"), col("loads"))
        .alias("loads_needed"),
    )
