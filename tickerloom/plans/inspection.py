"""Audit queries that report store contents and load results from the stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from tickerloom.analytics.summaries import closing_price_stats
from tickerloom.feeds.responses import filter_by_watchlist
from tickerloom.functions.numbers import finite, total
from tickerloom.operators.dimension import left_join_to_stocks, aggregate_by_ticker
from tickerloom.plans.appends import FEED_TABLES
from tickerloom.plans.tally import read_load_counts
from tickerloom.session import checkpoint, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.schemas import STORE_KEYS, STORE_SCHEMAS

# The column summed as each fact table's control total, used to detect changed values.
_CONTROL_COLUMNS = {
    "stock_prices": "close",
    "dividends": "dividend",
    "insider_transactions": "transaction_price",
    "sentiments": "sentiment",
}


def control_totals(store: Store) -> DataFrame:
    """Snapshot each table's row count, distinct key count and sum of finite values, read as plain Parquet."""

    def compute_totals(name: str) -> DataFrame:
        column = _CONTROL_COLUMNS.get(name)
        control_sum = total(finite(col(column).cast("double"))) if column else lit(None)
        return store.spark.read.parquet(store.table(name).path).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(STORE_KEYS[name]).alias("distinct_ids"),
            control_sum.cast("double").alias("total"),
        )

    table_totals = run_concurrently(
        store.spark, *(partial(compute_totals, name) for name in STORE_SCHEMAS)
    )
    return checkpoint(reduce(DataFrame.union, table_totals))


def describe_store(store: Store) -> DataFrame:
    """List every column in the Parquet schemas of the six tables, with row counts and non-null counts."""

    def profile_table(name: str) -> DataFrame:
        df = store.spark.read.parquet(store.table(name).path, recursiveFileLookup=True)
        column_stats = [
            struct(
                lit(name),
                lit(column),
                lit(ordinal),
                lit(data_type),
                count("*"),
                count(column),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    profiles = run_concurrently(
        store.spark, *(partial(profile_table, name) for name in STORE_SCHEMAS)
    )
    combined = reduce(DataFrame.union, profiles)
    return combined.toDF(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "filled_count"
    )


def price_stats(store: Store) -> DataFrame:
    """Snapshot each ticker's `price_rows` count and the closing price statistics used in the report."""
    prices = store.read("stock_prices")
    stocks = store.read("stocks")
    counts = aggregate_by_ticker(prices, stocks, price_rows=count("*"))
    return checkpoint(counts.join(closing_price_stats(prices, stocks), "ticker"))


def _watched_stocks(store: Store, watchlist: DataFrame) -> DataFrame:
    return filter_by_watchlist(
        store.read("stocks").withColumnRenamed("ticker", "symbol"), watchlist
    )


def load_counts(store: Store, watchlist: DataFrame, load_id: str) -> DataFrame:
    """Return a completed load's prior and added row counts per watchlist symbol and feed, including zeros.

    Uses the counts recorded during the load, so no fact table is scanned.
    """
    feed_counts = (
        read_load_counts(store, feed, load_id).withColumn("feed", lit(feed))
        for feed in FEED_TABLES
    )
    counts = reduce(DataFrame.union, feed_counts)
    return (
        _watched_stocks(store, watchlist)
        .withColumn("feed", explode(lit(list(FEED_TABLES))))
        .join(counts, ["stock_id", "feed"], "left")
        .select("symbol", "feed", "rows_before", "rows_loaded")
        .fillna(0)
    )


def reject_counts(store: Store, load_id: str) -> DataFrame:
    """Count a load's quarantined rows and affected symbols per feed and reason."""
    rejects = store.quarantined(load_id, FEED_TABLES).groupBy(
        col("source").alias("feed"), "reason"
    )
    return rejects.agg(
        count("*").alias("rejects"), count_distinct("symbol").alias("symbols")
    )


def additions_since(baseline: Store, store: Store, watchlist: DataFrame) -> DataFrame:
    """Summarise the rows added to `store` since the `baseline` copy, per watchlist ticker.

    New rows are identified by key alone, so the result also reveals duplicate writes and partially linked rows.
    """

    def read_new_rows(table: str) -> DataFrame:
        key = col(STORE_KEYS[table])
        high_water_mark = baseline.read(table).agg(F.max(key)).scalar()
        return store.read(table).filter(coalesce(key > high_water_mark, lit(True)))

    row_count = count("*")
    new_articles = read_new_rows("news").select(
        "news_id", col("news_id").alias("article")
    )
    dividends = read_new_rows("dividends").groupBy("stock_id")
    sentiments = (
        read_new_rows("sentiments")
        .join(new_articles, "news_id", "left")
        .groupBy("stock_id")
    )
    metrics = left_join_to_stocks(
        _watched_stocks(store, watchlist).withColumnRenamed("symbol", "ticker"),
        read_new_rows("stock_prices")
        .groupBy("stock_id")
        .agg(row_count.alias("prices_added")),
        dividends.agg(
            row_count.alias("dividends_added"),
            total("dividend").alias("dividend_cents"),
        ),
        read_new_rows("insider_transactions")
        .groupBy("stock_id")
        .agg(row_count.alias("insider_added")),
        sentiments.agg(
            row_count.alias("sentiments_added"),
            count_distinct("article").alias("articles_added"),
        ),
    )
    return metrics.drop("stock_id").fillna(0)
