"""Cleaned views of the store, used as input to most analyses.

The store keeps data as loaded, including duplicate days, invalid dates and invalid prices. These views drop those rows.
`daily_closes` returns one row per stock and date, so downstream window partitions by stock are bounded by the number
of dates, regardless of the stock's raw row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
)

from tickerloom.functions.dates import key_to_date
from tickerloom.functions.numbers import is_positive
from tickerloom.operators.dimension import with_ticker
from tickerloom.operators.hot_groups import MAX_GROUP_ROWS, transform_by_group_size
from tickerloom.sources.schemas import FILING_COLUMNS

STOCK_KEYS = ["stock_id", "ticker"]


def history() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stock_id").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window from a stock's first date through the current row."""
    return history().rowsBetween(Window.unboundedPreceding, 0)


def daily_closes(
    prices: DataFrame,
    stocks: DataFrame,
    *other_prices: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the first stored row with a finite, positive close for each known stock and valid date.

    Deduplication takes one shuffle and sort by stock, which downstream per-stock windows and aggregations reuse.
    Only skewed stocks that exceed `max_group_rows` are pre-aggregated to one row per date.
    """
    price_columns = ["close", *other_prices]

    def deduplicate_by_date(df: DataFrame) -> DataFrame:
        first_values = (
            min_by(name, "price_id").alias(name)
            for name in ("price_id", *price_columns)
        )
        return df.groupBy("stock_id", "date").agg(*first_values)

    valid_prices = prices.filter(is_positive(col("close"))).select(
        "stock_id", "date", "price_id", *price_columns
    )
    preaggregated = transform_by_group_size(
        valid_prices, "stock_id", lambda df: df, deduplicate_by_date, max_group_rows
    )
    prev_date = lag("date").over(
        Window.partitionBy("stock_id").orderBy("date", "price_id")
    )
    # Invalid dates become null and sort first, so they match their null lag and are dropped with the duplicates.
    deduplicated = (
        preaggregated.withColumn("date", key_to_date(col("date")))
        .withColumn("repeated", col("date").eqNullSafe(prev_date))
        .filter("NOT repeated")
    )
    return with_ticker(deduplicated.select("stock_id", "date", *price_columns), stocks)


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `prev_close` and `daily_return`, regardless of gaps between dates. Both are null on a stock's first day."""
    lagged = closes.withColumn("prev_close", lag("close").over(history()))
    return lagged.withColumn("daily_return", col("close") / col("prev_close") - 1)


def closes_with_returns(closes: DataFrame) -> DataFrame:
    """Add daily returns and drop rows that have no previous close."""
    return with_returns(closes).filter(isnotnull("prev_close"))


def with_trailing_means(
    df: DataFrame, mean_specs: Mapping[str, tuple[str, int | None]]
) -> DataFrame:
    """Add per-stock trailing means, given as output name -> (column, window size in rows or None for cumulative).

    Each mean uses a difference of running sums, so its cost is independent of the window size. This is accurate
    for non-null columns of bounded magnitude, such as model features.
    """
    sums = {
        f"_sum_{column}": F.sum(column).over(cumulative_window())
        for column, _ in mean_specs.values()
    }

    def compute_mean(column: str, window_size: int | None) -> Column:
        running_sum = col(f"_sum_{column}")
        row_count = col("_seen")
        if window_size is None:
            return running_sum / row_count
        return (running_sum - lag(running_sum, window_size, 0).over(history())) / least(
            row_count, lit(window_size)
        )

    sums_df = df.withColumns({**sums, "_seen": row_number().over(history())})
    return sums_df.withColumns(
        {name: compute_mean(*spec) for name, spec in mean_specs.items()}
    ).drop(*sums, "_seen")


def aggregate_daily_payouts(dividends: DataFrame) -> DataFrame:
    """Return the count (`payouts`) and sum (`cents`) of distinct positive dividends per stock and valid date."""
    return (
        dividends.filter(col("dividend") > 0)
        .select("stock_id", key_to_date(col("date")).alias("date"), "dividend")
        .filter(isnotnull("date"))
        .distinct()
        .groupBy("stock_id", "date")
        .agg(count("*").alias("payouts"), F.sum("dividend").alias("cents"))
    )


def deduplicate_trades(transactions: DataFrame) -> DataFrame:
    """Deduplicate insider transactions, keeping the lowest ID. Parse dates and drop rows with an invalid trade date."""
    return (
        transactions.groupBy("stock_id", *FILING_COLUMNS)
        .agg(F.min("transaction_id").alias("transaction_id"))
        .withColumns(
            {
                name: key_to_date(col(name))
                for name in ("filing_date", "transaction_date")
            }
        )
        .filter(isnotnull("transaction_date"))
    )


def trade_value_cents() -> Column:
    """Return the trade value in cents, as a double because the product can overflow a 64-bit integer."""
    return F.abs(col("change").cast("double")) * col("transaction_price")
