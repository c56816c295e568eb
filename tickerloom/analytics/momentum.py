"""Momentum strategy backtest on split-adjusted closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    product,
    when,
    year,
    zeroifnull,
)

from tickerloom.analytics.series import STOCK_KEYS, with_returns
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import checkpoint

# A price jump counts as a split if it is within tolerance of an integer ratio up to 20 and both closes are >= $0.10.
MAX_SPLIT_RATIO = 20
SPLIT_TOLERANCE = 0.1
MIN_SPLIT_PRICE = 0.1


def adjust_for_integer_splits(closes: DataFrame) -> DataFrame:
    """Back-adjust each ticker's daily closes, treating every jump by a near-integer ratio as a split."""
    close = col("close")
    prev_close = col("prev_close")
    price_ratio = greatest(close, prev_close) / least(close, prev_close)
    split_ratio = floor(least(price_ratio, lit(MAX_SPLIT_RATIO + 1)) + 0.5)
    is_near_integer = split_ratio.between(2, MAX_SPLIT_RATIO) & (
        F.abs(price_ratio - split_ratio) <= SPLIT_TOLERANCE * split_ratio
    )
    is_split = is_near_integer & (least(close, prev_close) >= MIN_SPLIT_PRICE)
    split_factor = when(
        is_split, when(close < prev_close, 1 / split_ratio).otherwise(split_ratio)
    )
    later_dates_window = (
        Window.partitionBy("stock_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_close = close * coalesce(
        product(split_factor).over(later_dates_window), lit(1.0)
    )
    return with_returns(closes).select(
        *STOCK_KEYS, "date", adjusted_close.alias("close")
    )


def momentum_backtest(
    closes: DataFrame, lookback_months: int = 6, num_portfolios: int = 5
) -> DataFrame:
    """Compute member and entrant counts, mean return and cumulative growth per holding month and portfolio.

    At each month end, tickers with a close in both that month and the month `lookback_months` earlier are ranked
    by growth over that period, with ties broken by ticker. They are split into equal-sized portfolios, from losers
    (first) to winners (last). A member with no close in the holding month returns 0. Dividends and costs are ignored.

    All months are ranked in one distributed sort. Only tables with one row per month are broadcast.
    """
    month = col("month")
    close = col("close")
    month_window = Window.partitionBy("stock_id").orderBy("month")
    lookback_close, next_close = (
        F.max(close).over(month_window.rangeBetween(offset, offset))
        for offset in (-lookback_months, 1)
    )
    monthly_signals = checkpoint(
        closes.groupBy(
            *STOCK_KEYS, (year("date") * 12 + F.month("date") - 1).alias("month")
        )
        .agg(max_by("close", "date").alias("close"))
        .withColumns(
            {
                "signal": F.round(close / lookback_close, 9),
                "held_return": zeroifnull(next_close / close - 1),
            }
        )
    )
    candidates = monthly_signals.filter(
        isnotnull("signal") & (month < monthly_signals.agg(F.max(month)).scalar())
    )
    ranked_candidates = number_rows(candidates, ["month", "signal", "ticker"]).rows
    month_stats = ranked_candidates.groupBy("month").agg(
        F.min(ROW_NO).alias("first"), count("*").alias("tickers")
    )
    in_same_portfolio = col("portfolio").eqNullSafe(
        F.max("portfolio").over(month_window.rangeBetween(-1, -1))
    )
    running_window = Window.partitionBy("portfolio").orderBy("month_start")
    return (
        ranked_candidates.join(broadcast(month_stats), "month")
        .withColumn(
            "portfolio",
            expr(f"int(1 + {num_portfolios} * ({ROW_NO} - first) div tickers)"),
        )
        .withColumn("stayed", in_same_portfolio)
        .groupBy(
            expr(
                "make_date(int((month + 1) div 12), (month + 1) % 12 + 1, 1) AS month_start"
            ),
            "portfolio",
        )
        .agg(
            count("*").alias("members"),
            count_if(~col("stayed")).alias("entrants"),
            avg("held_return").alias("mean_return"),
        )
        .withColumn("growth", product(1 + col("mean_return")).over(running_window))
    )
