"""Data quality audits for the store: constraint violations, duplicate loads, price freshness and date gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tickerloom.analytics.series import history
from tickerloom.feeds.prices import has_all_prices, is_out_of_range
from tickerloom.functions.dates import key_to_date
from tickerloom.functions.numbers import finite, total
from tickerloom.operators.day_sets import build_day_bitmaps, explode_day_bitmaps
from tickerloom.operators.dimension import left_join_to_stocks, with_ticker
from tickerloom.session import checkpoint
from tickerloom.sources.schemas import DIVIDEND_COLUMNS, FILING_COLUMNS


def _count_violations(
    table: str, group_counts: DataFrame, **rules: Column | str
) -> DataFrame:
    """Sum a table's per-group violation counts into one row per rule.

    Each rule evaluates to a group's violation count. The `rows` column of `group_counts` holds the group size.
    """
    totals = group_counts.agg(
        total("rows").alias("table_rows"),
        *(total(rule).alias(name) for name, rule in rules.items()),
    )
    rule_counts = totals.unpivot("table_rows", list(rules), "rule_name", "violations")
    return rule_counts.select(
        lit(table).alias("table_name"), "rule_name", "violations", "table_rows"
    )


def _violation_count_columns(**conditions: Column) -> list[Column]:
    return [
        count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    ]


def _count_fact_violations(
    table: str, group_counts: DataFrame, stocks: DataFrame, **rules: Column | str
) -> DataFrame:
    orphan_count = when(isnull("ticker"), col("rows"))
    return _count_violations(
        table,
        group_counts.join(stocks, "stock_id", "left"),
        unknown_stock=orphan_count,
        **rules,
    )


def store_integrity_audit(
    stocks: DataFrame,
    prices: DataFrame,
    dividends: DataFrame,
    transactions: DataFrame,
    news: DataFrame,
    sentiments: DataFrame,
) -> DataFrame:
    """Count the rows that violate each of the store's unenforced constraints, including zero counts."""
    row_count = col("rows")
    date, filing_date, transaction_date = (
        key_to_date(col(name)) for name in ("date", "filing_date", "transaction_date")
    )
    price_violations = {
        "bad_date": date.isNull(),
        "missing_close": finite(col("close")).isNull(),
        "bad_range": has_all_prices() & is_out_of_range(),
    }
    filing_violations = {
        "bad_date": filing_date.isNull() | transaction_date.isNull(),
        "filed_before_trade": filing_date < transaction_date,
    }

    def audit_fact_table(
        table: str, facts: DataFrame, **conditions: Column
    ) -> DataFrame:
        group_counts = facts.groupBy("stock_id").agg(
            *_violation_count_columns(**conditions)
        )
        return _count_fact_violations(
            table, group_counts, stocks, **{name: name for name in conditions}
        )

    sentiment_counts = sentiments.groupBy("news_id").agg(*_violation_count_columns())
    url_counts = (
        news.join(sentiment_counts, "news_id", "left")
        .groupBy("url")
        .agg(*_violation_count_columns(no_sentiment=row_count.isNull()))
    )
    audit_results = [
        _count_fact_violations(
            "stock_prices",
            build_day_bitmaps(prices, *_violation_count_columns(**price_violations)),
            stocks,
            repeated_day=when(isnotnull("stock_id"), row_count - bit_count("days")),
            **{name: name for name in price_violations},
        ),
        audit_fact_table("dividends", dividends, bad_date=date.isNull()),
        audit_fact_table("insider_transactions", transactions, **filing_violations),
        _count_violations(
            "news",
            url_counts,
            repeated_url=when(isnotnull("url"), row_count - 1),
            no_sentiment="no_sentiment",
        ),
        audit_fact_table("sentiments", sentiments),
        _count_violations(
            "sentiments",
            sentiment_counts.join(
                news.select("news_id", lit(True).alias("found")), "news_id", "left"
            ),
            unknown_news=when(isnull("found"), row_count),
            repeated_news=when(isnotnull("news_id"), row_count - 1),
        ),
    ]
    return reduce(DataFrame.union, audit_results)


def reload_inflation(
    dividends: DataFrame, transactions: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return each stock's dividend total and insider trade count before and after deduplicating reloaded rows."""
    dividend_totals = (
        dividends.groupBy("stock_id", *DIVIDEND_COLUMNS)
        .count()
        .groupBy("stock_id")
        .agg(
            F.sum(col("dividend") * col("count")).alias("reported_cents"),
            F.sum("dividend").alias("distinct_cents"),
        )
    )
    trade_counts = (
        transactions.groupBy("stock_id", *FILING_COLUMNS)
        .count()
        .groupBy("stock_id")
        .agg(
            F.sum("count").alias("reported_trades"), count("*").alias("distinct_trades")
        )
    )
    return (
        left_join_to_stocks(stocks, dividend_totals, trade_counts)
        .drop("stock_id")
        .fillna(0)
    )


def priced_ticker_freshness(
    prices: DataFrame, stocks: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the date range of each ticker that has prices, and its lag in days behind the most up-to-date ticker."""
    date = col("date")
    cleaned_dates = prices.select(
        "stock_id", when(key_to_date(date).isNotNull(), date).alias("date")
    )
    date_ranges = (
        build_day_bitmaps(
            cleaned_dates, F.min(date).alias("first"), F.max(date).alias("last")
        )
        .groupBy("stock_id")
        .agg(
            key_to_date(F.min("first")).alias("first_date"),
            key_to_date(F.max("last")).alias("last_date"),
            total(bit_count("days")).alias("priced_days"),
        )
    )
    date_ranges = checkpoint(with_ticker(date_ranges, stocks))
    latest_date = date_ranges.select(F.max("last_date")).scalar()
    watched_tickers = watchlist.select(
        col("symbol").alias("ticker"), lit(True).alias("watched")
    ).distinct()
    return date_ranges.join(watched_tickers, "ticker", "left").select(
        "ticker",
        "first_date",
        "last_date",
        "priced_days",
        datediff(latest_date, "last_date").alias("days_behind"),
        isnotnull("watched").alias("watched"),
    )


def price_gaps(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing trading days within each stock's price history.

    A trading day is a date on which at least one stock has a price row. The trading calendar has one row per date,
    so it is small enough for a single-partition window and a broadcast join.
    """
    day_bitmaps = checkpoint(with_ticker(build_day_bitmaps(prices), stocks))
    date_window = Window.orderBy("date")
    calendar = (
        explode_day_bitmaps(
            day_bitmaps.groupBy("word").agg(bit_or("days").alias("days"))
        )
        .withColumn("day", key_to_date(col("date")))
        .dropna()
        .select(
            "date",
            row_number().over(date_window).alias("day_no"),
            lag("day").over(date_window).alias("day_before"),
            lead("day").over(date_window).alias("day_after"),
        )
    )
    gap_columns = {
        "gap_start": lag("day_after").over(history()),
        "gap_end": col("day_before"),
        "missing_days": col("day_no") - lag("day_no").over(history()) - 1,
    }
    stock_days = explode_day_bitmaps(day_bitmaps.repartition("stock_id")).join(
        broadcast(calendar), "date"
    )
    return (
        stock_days.withColumns(gap_columns)
        .filter(col("missing_days") > 0)
        .select("ticker", *gap_columns)
    )
