"""Per-ticker price history analytics. `closes` comes from `series.daily_closes`."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tickerloom.analytics.series import (
    STOCK_KEYS,
    history,
    cumulative_window,
    closes_with_returns,
    with_returns,
)
from tickerloom.functions.numbers import is_positive

TRADING_DAYS_PER_YEAR = 252

# Averages within this relative tolerance are treated as equal, to ignore floating-point noise.
_EQUALITY_TOLERANCE = 1e-9
_EMA_BLOCK_DAYS = 128


def daily_returns(closes: DataFrame) -> DataFrame:
    """Return each close with the previous close, the gap in days and the unadjusted return."""
    gap_days = datediff("date", lag("date").over(history())).alias("gap_days")
    return with_returns(closes).select(
        "ticker", "date", "close", "prev_close", gap_days, "daily_return"
    )


def monthly_ohlc(bars: DataFrame) -> DataFrame:
    """Resample daily OHLC bars to monthly bars, ignoring invalid open, high and low prices."""
    valid_prices = {
        name: when(is_positive(col(name)), col(name))
        for name in ("open", "high", "low")
    }
    return (
        bars.withColumns(valid_prices)
        .groupBy(*STOCK_KEYS, trunc("date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("trading_days"),
            min_by("open", when(isnotnull("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
        )
        .drop("stock_id")
    )


def calendar_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes to every calendar day, adding each close's age and a seven-calendar-day moving average.

    A seven-day window covers at most seven closes, so the previous six are added as lag columns before exploding
    to calendar days. This avoids a second sort.
    """
    window_days = 7
    close_date = col("traded")
    date = col("date")
    lag_columns = {
        f"{name}_{offset}": lag(name, offset).over(history())
        for name in ("date", "close")
        for offset in range(1, window_days)
    }
    fill_end_date = coalesce(date_sub(lead("date").over(history()), 1), date)
    filled_closes = (
        closes.withColumns({**lag_columns, "until": fill_end_date})
        .withColumnRenamed("date", "traded")
        .withColumn("date", explode(sequence(close_date, "until")))
    )

    def count_days_since(start_date: Column | str) -> Column:
        """Count the days in the window on or after `start_date`, or the full window if it is null."""
        return least(datediff(date, start_date) + 1, lit(window_days))

    covered_days = count_days_since(close_date)
    weighted_sum = col("close") * covered_days
    for offset in range(1, window_days):
        days_since_lag = count_days_since(f"date_{offset}")
        weighted_sum += when(covered_days == window_days, 0.0).otherwise(
            col(f"close_{offset}") * (days_since_lag - covered_days)
        )
        covered_days = days_since_lag
    age_days = datediff(date, close_date).alias("age_days")
    return filled_closes.select(
        "ticker",
        "date",
        "close",
        age_days,
        (weighted_sum / window_days).alias("avg_7d"),
    )


def moving_average_crossovers(
    closes: DataFrame, short_periods: int = 7, long_periods: int = 30
) -> DataFrame:
    """Find the dates on which the short moving average crosses the long one, skipping days when they are equal."""
    short_avg = col("short_avg")
    long_avg = col("long_avg")
    window_columns = {
        "short_avg": F.sum("close").over(history().rowsBetween(1 - short_periods, 0))
        / short_periods,
        "long_avg": F.sum("close").over(history().rowsBetween(1 - long_periods, 0))
        / long_periods,
        "seen": row_number().over(history()),
    }
    return (
        closes.withColumns(window_columns)
        .filter(
            (col("seen") >= max(short_periods, long_periods))
            & (F.abs(short_avg - long_avg) > long_avg * _EQUALITY_TOLERANCE)
        )
        .withColumn("direction", when(short_avg > long_avg, "up").otherwise("down"))
        .withColumn("side_before", lag("direction").over(history()))
        .filter(col("direction") != col("side_before"))
        .select("ticker", "date", "direction", "short_avg", "long_avg")
    )


def rolling_volatility(closes: DataFrame, periods: int = 20) -> DataFrame:
    """Compute the annualised sample standard deviation of the last `periods` returns, for full windows only."""
    rolling_stddev = stddev_samp("daily_return").over(
        history().rowsBetween(1 - periods, 0)
    )
    return (
        closes_with_returns(closes)
        .withColumns(
            {
                "volatility": rolling_stddev * sqrt(TRADING_DAYS_PER_YEAR),
                "seen": row_number().over(history()),
            }
        )
        .filter(col("seen") >= periods)
        .select("ticker", "date", "volatility")
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close")
    date = col("date")
    worst_drawdown = col("worst")
    earliest_date_tiebreaker = (-unix_date(date)).alias("tie_break")
    running_peak = F.max(struct(close, earliest_date_tiebreaker, date)).over(
        cumulative_window()
    )
    drawdown = struct(
        (1 - close / col("peak.close")).alias("depth"),
        earliest_date_tiebreaker,
        date,
        "peak",
    )
    has_drawdown = worst_drawdown["depth"] > 0
    has_recovered = (
        has_drawdown
        & (date > worst_drawdown["date"])
        & (close >= worst_drawdown["peak"]["close"])
    )
    return (
        closes.withColumn("peak", running_peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("stock_id")))
        .groupBy(*STOCK_KEYS)
        .agg(
            F.max(worst_drawdown["depth"]).alias("max_drawdown"),
            F.min(when(has_drawdown, worst_drawdown["peak"]["date"])).alias(
                "peak_date"
            ),
            F.min(when(has_drawdown, worst_drawdown["date"])).alias("trough_date"),
            F.min(when(has_recovered, date)).alias("recovery_date"),
        )
        .drop("stock_id")
    )


def price_trend_fit(closes: DataFrame) -> DataFrame:
    """Fit a least-squares line per ticker, regressing the close in dollars on calendar days since its first close."""
    epoch_day = unix_date("date")
    close_variance = var_pop("close")
    covariance = col("covariance")
    moments = closes.groupBy(*STOCK_KEYS).agg(
        count("*").alias("closes"),
        covar_pop(epoch_day, "close").alias("covariance"),
        var_pop(epoch_day).alias("day_variance"),
        when(F.min("close") < F.max("close"), close_variance).alias("close_variance"),
        (avg(epoch_day) - F.min(epoch_day)).alias("mean_day"),
        avg("close").alias("mean_close"),
        F.min("close").alias("lowest_close"),
    )
    is_constant = isnull("close_variance")
    slope = try_divide(covariance, "day_variance")
    intercept = col("mean_close") - slope * col("mean_day")
    return moments.filter(col("closes") >= 2).select(
        "ticker",
        "closes",
        when(is_constant, 0.0).otherwise(slope).alias("slope"),
        when(is_constant, col("lowest_close")).otherwise(intercept).alias("intercept"),
        try_divide(slope * covariance, "close_variance").alias("r_squared"),
    )


def exponential_moving_average(
    closes: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute `ema_<n>` for each span n, seeded with the first close and using a smoothing factor of 2/(n+1).

    The recurrence unrolls to a running sum of closes whose weights shrink by a fixed `decay` per trading day. The
    scale factors would overflow on a long history, so they are reset for each block of days, and the totals of
    earlier blocks are decayed and carried forward.
    """
    if min(spans) < 2:
        raise ValueError("A span must be at least 2 days.")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    row_index = col("index")
    block_position = col("index") % _EMA_BLOCK_DAYS + 1
    block_window = (
        Window.partitionBy("stock_id", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = history().rowsBetween(Window.unboundedPreceding, -1)

    def compute_block_ema(decay: float) -> Column:
        weighted_close = when(row_index == 0, 1.0).otherwise(1 - decay) * col("close")
        return F.sum(weighted_close * F.pow(decay, -block_position)).over(
            block_window
        ) * F.pow(decay, block_position)

    def add_carry(name: str, decay: float) -> Column:
        block_totals = collect_list(
            when(block_position == _EMA_BLOCK_DAYS, col(name))
        ).over(preceding_window)
        carry = aggregate(
            block_totals,
            lit(0.0),
            lambda acc, block_total: acc * decay**_EMA_BLOCK_DAYS + block_total,
        )
        return (col(name) + carry * F.pow(decay, block_position)).alias(name)

    return (
        closes.withColumn("index", row_number().over(history()) - 1)
        .withColumn("block", floor(row_index / _EMA_BLOCK_DAYS))
        .withColumns({name: compute_block_ema(decay) for name, decay in decays.items()})
        .select(
            "ticker",
            "date",
            *(add_carry(name, decay) for name, decay in decays.items()),
        )
    )


def trend_reversals(
    closes: DataFrame, down_ratio: float = 0.8, up_ratio: float = 1.2
) -> DataFrame:
    """Find the dates on which each ticker's price trend reverses.

    Each ticker starts in an 'up' trend, which reverses at `down_ratio` times its highest close; a 'down' trend
    reverses at `up_ratio` times its lowest. Each reversal depends on the previous one, so a ticker's closes are
    processed sequentially in date order.
    """

    def build_state(is_uptrend: Column, extreme: Column, reversals: Column) -> Column:
        return struct(
            is_uptrend.alias("rising"),
            extreme.alias("extreme"),
            reversals.alias("turns"),
        )

    def update_state(state: Column, bar: Column) -> Column:
        is_uptrend = state["rising"]
        extreme = state["extreme"]
        reversals = state["turns"]
        close = bar["close"]
        extreme_close = extreme["close"]
        is_reversal = when(is_uptrend, close <= extreme_close * down_ratio).otherwise(
            close >= extreme_close * up_ratio
        )
        is_new_extreme = when(is_uptrend, close > extreme_close).otherwise(
            close < extreme_close
        )
        return (
            when(
                is_reversal,
                build_state(
                    ~is_uptrend, bar, array_append(reversals, array(bar, extreme))
                ),
            )
            .when(is_new_extreme, build_state(is_uptrend, bar, reversals))
            .otherwise(state)
        )

    empty_reversals = array().cast("array<array<struct<date:date, close:double>>>")
    reversals = aggregate(
        "days", build_state(lit(True), col("days")[0], empty_reversals), update_state
    )["turns"]
    reversal_bar = col("turn")[0]
    extreme = col("turn")[1]
    return (
        closes.groupBy(*STOCK_KEYS)
        .agg(sort_array(collect_list(struct("date", "close"))).alias("days"))
        .select("ticker", posexplode(reversals).alias("number", "turn"))
        .select(
            "ticker",
            reversal_bar["date"].alias("date"),
            when(col("number") % 2 == 0, "down").otherwise("up").alias("direction"),
            reversal_bar["close"].alias("close"),
            extreme["date"].alias("extreme_date"),
            extreme["close"].alias("extreme_close"),
        )
    )
