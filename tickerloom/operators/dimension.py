"""Joins between fact tables and the `stocks` dimension.

`stocks` grows with the market, so these joins have no hints: Spark uses a broadcast join while its files are below
the session's threshold and a shuffle join otherwise. Where possible, callers aggregate their facts first to avoid
skew on `stock_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def with_ticker(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add `ticker`, dropping facts whose `stock_id` is null or unknown."""
    return facts.join(stocks, "stock_id")


def aggregate_by_ticker(
    facts: DataFrame, stocks: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates for each `ticker` that has facts."""
    per_stock = facts.groupBy("stock_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_ticker(per_stock, stocks).select("ticker", *aggregates)


def filter_known_stocks(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the facts whose `stock_id` is in `stocks`."""
    return facts.join(stocks, "stock_id", "left_semi")


def left_join_to_stocks(stocks: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join each per-stock table onto `stocks`, leaving nulls where a stock has no match."""
    for table in tables:
        stocks = stocks.join(table, "stock_id", "left")
    return stocks


def resolve_stock_ids(
    feed: DataFrame, stocks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `stock_id` by an exact match of the feed's `symbol` to a ticker."""
    return feed.join(
        stocks.select(col("ticker").alias("symbol"), "stock_id"), "symbol", how
    )
