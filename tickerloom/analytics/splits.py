"""Stock split detection and adjustment for stored prices, which are kept as first loaded."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    median,
    product,
    signum,
    struct,
    try_element_at,
    when,
)

from tickerloom.analytics.series import history
from tickerloom.feeds.prices import get_valid_closes, get_latest_closes
from tickerloom.functions.numbers import is_positive
from tickerloom.operators.dimension import resolve_stock_ids
from tickerloom.sources.schemas import PRICE_COLUMNS

# Common split ratios, in new shares per old share; a reverse split is the reciprocal.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100)

# Number of closes on each side used to confirm a jump, and of overlapping days required to confirm a restatement.
_CONFIRMATION_DAYS = 3
# Minimum jump size, as a multiple of the stock's median daily move or the one-cent tick, whichever is larger.
_MIN_JUMP_TYPICAL_MOVES = 10
# Allowed deviation from the split ratio, in median daily moves, because the market also moves on the split date.
_TOLERANCE_TYPICAL_MOVES = 6
# Relative tolerance for prices on the same share basis, which can still differ due to e.g. dividend adjustments.
_BASIS_TOLERANCE = 0.03


def _nearest_split_ratio(log_drop: Column) -> Column:
    """Return the split ratio that best matches a price drop by a factor of `exp(log_drop)`."""
    magnitude = F.abs(log_drop)
    ratio = lit(float(SPLIT_RATIOS[-1]))
    for lower, upper in reversed(list(zip(SPLIT_RATIOS, SPLIT_RATIOS[1:]))):
        ratio = when(magnitude < log(lower * upper) / 2, float(lower)).otherwise(ratio)
    return F.pow(ratio, signum(log_drop))


def _with_price_jumps(bars: DataFrame) -> DataFrame:
    """Add `split_ratio` on dates where the close has a sustained level shift consistent with a split."""
    close = col("close")
    prev_close = lag("close").over(history())
    level_before = avg(F.log(close)).over(
        history().rowsBetween(-_CONFIRMATION_DAYS, -1)
    )
    level_after = avg(F.log(close)).over(
        history().rowsBetween(0, _CONFIRMATION_DAYS - 1)
    )
    jump_metrics = {
        "drop": F.log(prev_close / close),
        "level_drop": when(
            lead(close).over(history()).isNotNull(), level_before - level_after
        ),
        "tick": 0.01 / least(prev_close, close),
    }

    log_drop = col("drop")
    magnitude = F.abs("drop")
    median_move = col("usual_move")
    ratio = col("ratio")
    median_move_expr = median(magnitude).over(Window.partitionBy("stock_id"))
    is_split = (
        (magnitude >= _MIN_JUMP_TYPICAL_MOVES * greatest(median_move, "tick"))
        & (
            F.abs(log_drop - F.log(ratio))
            <= least(
                _TOLERANCE_TYPICAL_MOVES * median_move + _BASIS_TOLERANCE, magnitude / 4
            )
        )
        & (F.abs(col("level_drop") - F.log(ratio)) <= magnitude / 4)
    )
    return (
        bars.withColumns(jump_metrics)
        .withColumns(
            {"usual_move": median_move_expr, "ratio": _nearest_split_ratio(log_drop)}
        )
        .select(*bars.columns, when(is_split, ratio).alias("split_ratio"))
    )


def _with_latest_quotes(
    bars: DataFrame, price_bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Add `quote`, the day's close from the symbol's latest fetch. Earlier fetches may use an outdated share basis.

    Each symbol's quotes are joined as a single date-to-close map, so the bars stay partitioned by stock.
    """
    daily_quotes = collect_list(struct("date", "close", "fetched_at"))
    quotes = (
        get_latest_closes(get_valid_closes(price_bars).filter(col("close") > 0))
        .groupBy("symbol")
        .agg(daily_quotes.alias("days"), F.max("fetched_at").alias("newest"))
        .withColumn(
            "days", F.filter("days", lambda quote: quote["fetched_at"] == col("newest"))
        )
        .select("symbol", map_from_arrays("days.date", "days.close").alias("quotes"))
    )
    joined = bars.join(resolve_stock_ids(quotes, stocks), "stock_id", "left")
    return joined.select(
        *bars.columns, try_element_at("quotes", col("date")).alias("quote")
    )


def _later_days_window() -> WindowSpec:
    return (
        Window.partitionBy("stock_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _later_split_ratio_product() -> Column:
    return coalesce(product("split_ratio").over(_later_days_window()), lit(1.0))


def _with_split_factors(bars: DataFrame) -> DataFrame:
    """Add `restated_ratio`, the split ratio between jump-adjusted closes and quotes, and the combined `split_factor`."""
    by_stock = Window.partitionBy("stock_id")
    jump_factor = col("later_jumps")
    log_gap = col("gap")
    ratio = col("restated_ratio")
    latest_log_gaps = when(
        col("later_quotes") < _CONFIRMATION_DAYS,
        F.log(col("close") / jump_factor / col("quote")),
    )
    return (
        bars.withColumn("later_jumps", _later_split_ratio_product())
        .withColumn("later_quotes", count("quote").over(_later_days_window()))
        .withColumn("gap", latest_log_gaps)
        .withColumn(
            "gap",
            when(
                count(log_gap).over(by_stock) == _CONFIRMATION_DAYS,
                median(log_gap).over(by_stock),
            ),
        )
        .withColumn("restated_ratio", _nearest_split_ratio(log_gap))
        .withColumn(
            "restated_ratio",
            when(
                (log_gap != 0) & (F.abs(log_gap - F.log(ratio)) <= _BASIS_TOLERANCE),
                ratio,
            ),
        )
        .withColumn("split_factor", jump_factor * coalesce(ratio, lit(1.0)))
    )


def split_adjusted_prices(
    bars: DataFrame, price_bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Adjust each daily bar for all later splits, so that the whole history is on the current share basis.

    `bars` are daily closes with open, high and low. Splits are detected in two ways:

    * A split within the stored history appears as a sustained jump in the close by a common split ratio, far larger
      than the stock's median move. `split_ratio` is set on the first post-split day. Bad ticks that revert,
      one-cent moves in penny stocks and jumps on the last day are ignored.
    * A split after the stored history makes the provider restate past prices. If its latest fetch differs from the
      most recent overlapping days by a common split ratio, that is the ticker's `restated_ratio`.

    `split_factor` is the product of all later split ratios; the `adjusted_` columns are stored prices divided by it.
    """

    def adjust_price(column: str) -> Column:
        return when(is_positive(col(column)), col(column) / col("split_factor")).alias(
            f"adjusted_{column}"
        )

    bars_with_factors = _with_split_factors(
        _with_latest_quotes(_with_price_jumps(bars), price_bars, stocks)
    )
    return bars_with_factors.select(
        "ticker",
        "date",
        "close",
        "split_ratio",
        "restated_ratio",
        "split_factor",
        *map(adjust_price, PRICE_COLUMNS),
    )
