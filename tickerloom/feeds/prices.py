"""Transformations for the price feed: daily bars that the provider resends, and may revise, with every fetch."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    nanvl,
    struct,
    to_json,
    when,
)

from tickerloom.functions.dates import bar_date_key, filter_date_range
from tickerloom.functions.numbers import is_finite
from tickerloom.operators.day_sets import build_day_bitmaps, with_membership
from tickerloom.operators.hot_groups import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    with_neighbours,
)
from tickerloom.sources.schemas import PRICE_COLUMNS

# Lookback period for price loads.
HISTORY_MONTHS = 6

# Sort key for deduplicating bars of the same day: the greatest is the provider's latest version.
BAR_PRECEDENCE = ["fetched_at", "ts", "close", "open", "high", "low"]

# Per-symbol skew threshold. It is high because a symbol's bars are spread across days, and a task only has to fit one.
MAX_SYMBOL_BARS = 500_000


def in_trailing_period(as_of: dt.date, months: int = HISTORY_MONTHS) -> Column:
    """Return whether a bar's date falls in the trailing `months` ending on `as_of`, inclusive of both ends."""
    return col("ts").cast("date").between(add_months(lit(as_of), -months), lit(as_of))


def get_latest_fetches(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest `fetched_at`, flagged as `voided` if that fetch has a bar without a timestamp."""
    latest_fetched_at = F.max("fetched_at")
    is_voided = latest_fetched_at.eqNullSafe(
        F.max(when(isnull("ts"), col("fetched_at")))
    )
    return bars.groupBy("symbol").agg(
        latest_fetched_at.alias("fetched_at"), is_voided.alias("voided")
    )


def get_stored_days(
    prices: DataFrame, as_of: dt.date, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Build day bitmaps of the prices in the trailing period. Pass the store's `scan` to prune month partitions."""
    start_key = bar_date_key(add_months(lit(as_of), -months))
    end_key = bar_date_key(lit(as_of))
    return build_day_bitmaps(filter_date_range(prices, start_key, end_key))


def filter_new_price_bars(bars: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Keep bars whose stock and day are not in the `get_stored_days` bitmaps. Stored days are never overwritten."""
    return (
        with_membership(bars, stored_days, "stored").filter("NOT stored").drop("stored")
    )


def project_ohlc(bars: DataFrame) -> DataFrame:
    """Convert bars to the store's format: add the local day as a `date` key, null out NaN prices and drop volume."""
    price_cols = {name: nanvl(name, lit(None)) for name in PRICE_COLUMNS}
    return bars.withColumns({"date": bar_date_key(col("ts")), **price_cols}).drop(
        "volume"
    )


def has_all_prices() -> Column:
    """Return whether open, close, high and low are all finite. The result is never null."""
    return coalesce(
        reduce(and_, (is_finite(col(name)) for name in PRICE_COLUMNS)), lit(False)
    )


def is_out_of_range() -> Column:
    """Return whether the open or the close is outside the low-high range."""
    return (least("open", "close") < col("low")) | (
        greatest("open", "close") > col("high")
    )


def bar_to_json(time_col: str = "ts") -> Column:
    """Serialize a bar to JSON, using `time_col` as its `ts`."""
    return to_json(
        struct(col(time_col).alias("ts"), *PRICE_COLUMNS, "volume"),
        {"ignoreNullFields": "false"},
    )


def to_quarantine_rows(bars: DataFrame, reason: Column) -> DataFrame:
    """Convert bars to quarantine rows."""
    return bars.select(
        "symbol", "fetched_at", reason.alias("reason"), bar_to_json().alias("raw")
    )


def get_provider_time_column(bars: DataFrame) -> str:
    """Return the name of the provider's original timestamp column. Unlike local time, it is monotonic."""
    return "utc_ts" if "utc_ts" in bars.columns else "ts"


def get_undated_bar_rejects(bars: DataFrame) -> DataFrame:
    """Return quarantine rows for bars with no timestamp, or with a UTC timestamp but no local time zone."""
    undated_bars = bars.filter(isnull("ts")).withColumn(
        "ts", col(get_provider_time_column(bars))
    )
    return to_quarantine_rows(
        undated_bars, when(isnull("ts"), "no_ts").otherwise("no_zone")
    )


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return bars that have a timestamp and a finite close, with their calendar day as `date`."""
    valid_bars = bars.filter(isnotnull("ts") & is_finite(col("close")))
    return valid_bars.select(
        "symbol", col("ts").cast("date").alias("date"), "fetched_at", "ts", "close"
    )


def get_latest_closes(closes: DataFrame) -> DataFrame:
    """Return the latest close per symbol and day from the output of `get_valid_closes`."""
    latest = F.max(struct("fetched_at", "ts", "close")).alias("newest")
    return (
        closes.groupBy("symbol", "date")
        .agg(latest)
        .select("symbol", "date", "newest.*")
    )


def _build_close_versions(
    closes: DataFrame, block_rows: int | None = None
) -> DataFrame:
    partition_keys = ["symbol", "date"]
    apply_fetch_window = partial(
        with_neighbours,
        keys=partition_keys,
        order_by=["fetched_at"],
        reach=1,
        block_rows=block_rows,
    )
    closes_per_fetch = closes.groupBy(*partition_keys, "fetched_at").agg(
        F.max(struct("ts", "close"))["close"].alias("close")
    )
    lagged_closes = apply_fetch_window(
        closes_per_fetch, columns=lambda window: {"previous": lag("close").over(window)}
    )
    changes = lagged_closes.filter(~col("close").eqNullSafe(col("previous")))
    versions = apply_fetch_window(
        changes,
        columns=lambda window: {"valid_to": lead("fetched_at").over(window)},
        place="version",
    )
    return versions.select(
        *partition_keys,
        "version",
        "close",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def build_price_version_history(
    bars: DataFrame, max_group_rows: int = MAX_SYMBOL_BARS
) -> DataFrame:
    """Build an SCD Type 2 history of daily closes. Each version is valid from its first fetch to the next version's."""
    return transform_by_group_size(
        get_valid_closes(bars),
        "symbol",
        ordinary=lambda closes: _build_close_versions(
            closes.repartition("symbol", "date")
        ),
        oversized=lambda closes: _build_close_versions(
            closes, min(max_group_rows, MAX_GROUP_ROWS)
        ),
        max_rows=max_group_rows,
    )
