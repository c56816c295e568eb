"""Streaming jobs for the price feed."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    date_from_unix_date,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from tickerloom.analytics.summaries import TREND_WINDOW_ROWS
from tickerloom.feeds.prices import (
    BAR_PRECEDENCE,
    bar_to_json,
    get_valid_closes,
    project_ohlc,
    get_provider_time_column,
)
from tickerloom.feeds.responses import filter_by_watchlist
from tickerloom.functions.dates import to_micros
from tickerloom.plans.tidy import merge_small_batches
from tickerloom.session import checkpoint_with_counts, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.table import Table
from tickerloom.streaming.job import ResultTable, StreamJob, latest_per_key
from tickerloom.streaming.state import compact_state_per_key, track_max_per_key

_BARS_SCHEMA = (
    "symbol STRING, date INT, fetched_at TIMESTAMP_NTZ, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, "
    "batch_id BIGINT"
)
_AVERAGES_SCHEMA = "symbol STRING, last_date DATE, last_close DOUBLE, moving_avg DOUBLE, batch_id BIGINT"
_SIGNALS_SCHEMA = (
    "symbol STRING, last_date DATE, last_close DOUBLE, short_avg DOUBLE, long_avg DOUBLE, trend STRING, "
    "previous_trend STRING, batch_id BIGINT"
)
# Tolerance, relative to the long average, within which the two averages are considered equal.
_LEVEL_TOLERANCE = 1e-9


class PriceIngest(StreamJob):
    """Upserts the latest version of each daily bar for symbols on the watchlist.

    Duplicate fetches and stale late arrivals write nothing. Bars with no timestamp, or with a UTC timestamp but no
    time zone, are quarantined once in their raw form.
    """

    feeds = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        super().__init__(spark, folder)
        self.store = Store(spark, folder)
        self.result = ResultTable(
            Table(spark, f"{folder}/bars", _BARS_SCHEMA),
            latest_per_key("symbol", "date"),
        )
        self._watchlist = watchlist

    def prepare(self, bars: DataFrame) -> DataFrame:
        undated = when(
            isnull("ts"),
            struct(
                "fetched_at", bar_to_json(get_provider_time_column(bars)).alias("raw")
            ),
        )
        watchlist_bars = filter_by_watchlist(bars, self._watchlist).withColumn(
            "undated", undated
        )
        return track_max_per_key(
            project_ohlc(watchlist_bars), ["symbol", "date", "undated"], BAR_PRECEDENCE
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        has_ts = isnotnull("ts")
        changes, (valid_count, reject_count) = checkpoint_with_counts(
            changes, has_ts, ~has_ts
        )

        def quarantine() -> None:
            reason = when(
                isnull(get_json_object("undated.raw", "$.ts")), "no_ts"
            ).otherwise("no_zone")
            rejects = changes.filter(~has_ts).select(
                "symbol", "undated.*", reason.alias("reason")
            )
            self.store.set_aside(rejects, "prices", str(batch_id))
            merge_small_batches(self.store.quarantine)

        writes = [
            (partial(self.result.write, changes.filter(has_ts), batch_id), valid_count),
            (quarantine, reject_count),
        ]
        run_concurrently(
            self.spark, *(write for write, row_count in writes if row_count)
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("batch_id")


def _keep_latest_closes(
    days: int, symbols: np.ndarray, closes: np.recarray
) -> tuple[np.ndarray, np.recarray]:
    """Return the latest version of each symbol's last `days` daily closes, newest first."""
    order = np.lexsort(
        (closes.close, closes.ts, closes.fetched_at, closes.day, symbols)
    )[::-1]
    is_latest_version = np.append(
        True, (np.diff(symbols[order]) != 0) | (np.diff(closes.day[order]) != 0)
    )
    order = order[is_latest_version]
    in_window = np.ones(len(order), bool)
    in_window[days:] = symbols[order[days:]] != symbols[order[:-days]]
    return symbols[order[in_window]], closes[order[in_window]]


class MovingAverage(StreamJob):
    """Maintains each symbol's latest close and the moving average of its most recent closes.

    Closes can be corrected but never deleted, so a day that leaves the window cannot re-enter it. The state therefore
    holds only the current window, regardless of history length. Only symbols whose metrics change are written.
    """

    feeds = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str, days: int = TREND_WINDOW_ROWS):
        if days < 1:
            raise ValueError("An average needs at least one day.")
        super().__init__(spark, folder)
        self.result = ResultTable(
            Table(spark, f"{folder}/averages", _AVERAGES_SCHEMA),
            latest_per_key("symbol"),
        )
        self._days = days
        self.fixed_settings = {"days": days}

    def prepare(self, bars: DataFrame) -> DataFrame:
        time_cols = (to_micros(col(name)).alias(name) for name in ("fetched_at", "ts"))
        closes = (
            get_valid_closes(bars)
            .select("symbol", unix_date("date").alias("day"), *time_cols, "close")
            .dropna()
        )
        recent_closes = compact_state_per_key(
            closes, "symbol", partial(_keep_latest_closes, self._days)
        )
        metrics = recent_closes.withColumns(
            {name: self._figures(col(name)) for name in ("before", "after")}
        )
        return metrics.filter("before != after").select("symbol", "after.*")

    def read(self) -> DataFrame:
        return self.result.read().drop("batch_id")

    def _figures(self, recent_closes: Column) -> Column:
        latest = get(recent_closes, 0)
        close_sum = aggregate(recent_closes["close"], lit(0.0), lambda acc, x: acc + x)
        return struct(
            date_from_unix_date(latest["day"]).alias("last_date"),
            latest["close"].alias("last_close"),
            when(array_size(recent_closes) == self._days, close_sum / self._days).alias(
                "moving_avg"
            ),
        )


def _mean_close(recent_closes: Column, days: int, lag: int) -> Column:
    """Return the mean of the `days` closes ending `lag` closes before the latest, or null if there are too few."""
    closes = F.slice(recent_closes["close"], lag + 1, days)
    return when(
        array_size(closes) == days,
        aggregate(closes, lit(0.0), lambda acc, x: acc + x) / days,
    )


class TrendSignals(MovingAverage):
    """Maintains each symbol's short and long moving averages and whether the short one is above or below the long one.

    `trend` is 'up', 'down' or 'level', and null until there are `long_days` closes. If it differs from
    `previous_trend` (the trend at the previous close), the averages have just met or crossed. Both are recomputed from
    the closes in state, so late or corrected data can trigger or retract a signal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        short_days: int = TREND_WINDOW_ROWS,
        long_days: int = 30,
    ):
        if not 1 <= short_days < long_days:
            raise ValueError(
                "The short average needs at least one day, and fewer than the long one."
            )
        super().__init__(spark, folder, long_days + 1)
        self.result = ResultTable(
            Table(spark, f"{folder}/signals", _SIGNALS_SCHEMA), latest_per_key("symbol")
        )
        self._lengths = short_days, long_days
        self.fixed_settings = {"short_days": short_days, "long_days": long_days}

    def _figures(self, recent_closes: Column) -> Column:
        def classify_trend(short_avg: Column, long_avg: Column) -> Column:
            is_equal = F.abs(short_avg - long_avg) <= F.abs(long_avg) * _LEVEL_TOLERANCE
            return (
                when(is_equal, "level")
                .when(short_avg > long_avg, "up")
                .when(short_avg < long_avg, "down")
            )

        latest = get(recent_closes, 0)
        current_avgs, previous_avgs = (
            [_mean_close(recent_closes, days, lag) for days in self._lengths]
            for lag in (0, 1)
        )
        return struct(
            date_from_unix_date(latest["day"]).alias("last_date"),
            latest["close"].alias("last_close"),
            current_avgs[0].alias("short_avg"),
            current_avgs[1].alias("long_avg"),
            classify_trend(*current_avgs).alias("trend"),
            classify_trend(*previous_avgs).alias("previous_trend"),
        )
