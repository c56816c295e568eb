"""Dividend analytics. `closes` and `payouts` come from `series.daily_closes` and `series.aggregate_daily_payouts`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    first,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    median,
    posexplode,
    product,
    rint,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.analytics.series import (
    STOCK_KEYS,
    history,
    cumulative_window,
    with_returns,
)
from tickerloom.functions.numbers import total
from tickerloom.operators.dimension import with_ticker
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import checkpoint

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def dividend_yield(
    closes: DataFrame, payouts: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute each ticker's trailing dividend yield over the `lookback_days` ending at its latest close."""
    latest_closes = closes.groupBy(*STOCK_KEYS).agg(
        F.max("date").alias("last_date"), max_by("close", "date").alias("last_close")
    )
    in_lookback = datediff("last_date", "date").between(0, lookback_days - 1)
    return (
        latest_closes.join(payouts, "stock_id", "left")
        .groupBy(*STOCK_KEYS, "last_date", "last_close")
        .agg(
            total(when(in_lookback, col("payouts"))).alias("payouts"),
            total(when(in_lookback, col("cents"))).alias("trailing_cents"),
        )
        .withColumn("dividend_yield", col("trailing_cents") / 100 / col("last_close"))
        .drop("stock_id")
    )


def dividend_growth(payouts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute annual dividends, year-over-year growth and growth streaks per ticker, filling gap years with zero."""
    year_window = Window.partitionBy("stock_id").orderBy("pay_year")
    year = col("pay_year")
    cents = col("cents")
    prev_cents = col("cents_before")
    annual_payouts = payouts.groupBy("stock_id", F.year("date").alias("pay_year")).agg(
        F.sum("cents").alias("cents")
    )
    all_years = (
        annual_payouts.withColumn(
            "until", coalesce(lead(year).over(year_window) - 1, year)
        )
        .select(
            "stock_id",
            "cents",
            posexplode(sequence(year, "until")).alias("years_later", "pay_year"),
        )
        .withColumn("cents", when(col("years_later") == 0, cents).otherwise(0))
        .withColumn("cents_before", lag(cents).over(year_window))
    )
    last_year_without_increase = F.max(
        when(prev_cents.isNull() | (cents <= prev_cents), year)
    ).over(year_window)
    annual_growth = all_years.withColumns(
        {
            "growth": try_divide(cents, prev_cents) - 1,
            "rising_years": year - last_year_without_increase,
        }
    )
    return with_ticker(annual_growth, stocks).select(
        "ticker", "pay_year", "cents", "growth", "rising_years"
    )


def total_return(closes: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute daily price and total return indices, with a base of 100 at each ticker's first close.

    Each payout is reinvested at the first close on or after its date. Payouts up to the base date are ignored.
    """
    close = col("close")
    cumulative_cents = col("paid_to_date")
    payouts_first_window = Window.partitionBy("stock_id").orderBy(
        "date", close.asc_nulls_first()
    )
    closes_with_payouts = (
        closes.unionByName(payouts.drop("payouts"), allowMissingColumns=True)
        .withColumn(
            "paid_to_date",
            F.sum(zeroifnull("cents")).over(
                payouts_first_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(close.isNotNull())
        .withColumn(
            "cents",
            zeroifnull(cumulative_cents - lag(cumulative_cents).over(history())),
        )
    )
    price_index = 100 * close / first(close).over(cumulative_window())
    shares_held = product(1 + col("cents") / 100 / close).over(cumulative_window())
    return closes_with_payouts.select(
        "ticker",
        "date",
        "cents",
        price_index.alias("price_index"),
        (price_index * shares_held).alias("total_index"),
    )


def dividend_calendar(
    payouts: DataFrame, stocks: DataFrame, as_of: dt.date, num_intervals: int = 4
) -> DataFrame:
    """Estimate each repeat payer's next dividend date from the median of its last `num_intervals` payout intervals.

    A payer is `overdue` if `as_of` is more than half an interval past that date, which means it has stopped paying
    or its feed is stale.
    """
    cadence = col("cadence_days")
    expected_date = col("expected_date")
    past_payouts = payouts.filter(col("date") <= as_of)
    payout_intervals = past_payouts.withColumn(
        "interval", datediff("date", lag("date").over(history()))
    ).dropna()
    payers = (
        top_n_per_key(payout_intervals, ["stock_id"], [desc("date")], num_intervals)
        .groupBy("stock_id")
        .agg(
            F.max("date").alias("last_date"),
            max_by("cents", "date").alias("last_cents"),
            floor(median("interval")).cast("int").alias("cadence_days"),
        )
    )
    is_overdue = (datediff(lit(as_of), expected_date) * 2 > cadence).alias("overdue")
    schedule = with_ticker(payers, stocks).withColumn(
        "expected_date", date_add("last_date", cadence)
    )
    return schedule.select(
        "ticker", "last_date", "last_cents", cadence, expected_date, is_overdue
    )


def ex_dividend_price_drop(
    closes: DataFrame, payouts: DataFrame, max_gap_days: int = 4
) -> DataFrame:
    """Estimate the ex-dividend price drop as a fraction of the dividend, per ticker and pooled (null ticker).

    Each drop is measured against the median return of stocks with no payout that day, and is included only if the
    previous close is at most `max_gap_days` old. `drop_ratio` is the regression slope of drops on yields, weighted
    by the inverse of each stock's estimated variance. It is 1 for raw prices and 0 for prices that the provider has
    adjusted for dividends. A single ticker rarely has enough payouts for a reliable estimate, so `prices` is
    'unclear' unless the margin of two standard errors is below 1 and excludes exactly one of the two cases.
    """
    daily_return = col("daily_return")
    price_drop = col("drop")
    payout_yield = col("cents") / 100 / col("prev_close")
    within_max_gap = datediff("date", lag("date").over(history())) <= max_gap_days
    returns = with_returns(closes).withColumn("recent", within_max_gap).filter("recent")
    returns = checkpoint(returns.join(payouts, ["stock_id", "date"], "left"))
    # Rounding to basis points keeps the exact median's state small. With one row per date, this is safe to broadcast.
    market_returns = (
        returns.filter(isnull("cents"))
        .groupBy("date")
        .agg((median(rint(daily_return * 1e4)) / 1e4).alias("market"))
    )
    robust_stddev = _MAD_SCALE_FACTOR * median(F.abs(price_drop)).over(
        Window.partitionBy("stock_id")
    )
    weight = col("weight")
    drop_ratio = col("drop_ratio")
    std_error = col("standard_error")
    could_be_raw = drop_ratio + 2 * std_error >= 1
    could_be_adjusted = drop_ratio - 2 * std_error <= 0
    price_basis = (
        when(could_be_raw == could_be_adjusted, "unclear")
        .when(could_be_raw, "raw")
        .otherwise("adjusted")
    )
    return (
        returns.join(broadcast(market_returns), "date")
        .withColumn("drop", col("market") - daily_return)
        .withColumn("weight", 1 / (robust_stddev**2 + (0.01 / col("prev_close")) ** 2))
        .filter(isnotnull("cents"))
        .rollup("ticker")
        .agg(
            count("*").alias("ex_days"),
            avg(payout_yield).alias("mean_yield"),
            avg(price_drop).alias("mean_drop"),
            try_divide(
                F.sum(weight * payout_yield * price_drop),
                F.sum(weight * payout_yield**2),
            ).alias("drop_ratio"),
            (F.sum(weight * payout_yield**2) ** -0.5).alias("standard_error"),
        )
        .withColumn("prices", when(std_error < 0.5, price_basis).otherwise("unclear"))
    )
