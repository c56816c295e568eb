"""Detect anomalous insider trades by scoring their deviation from a per-stock baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    greatest,
    lead,
    lit,
    log,
    log1p,
    percentile,
    rint,
    signum,
    sqrt,
    struct,
    weekday,
    when,
)

from tickerloom.analytics.insiders import with_market_close
from tickerloom.analytics.series import history
from tickerloom.session import checkpoint

# Floor on each feature's robust standard deviation. Quartiles are computed at a resolution of 1/50 of this value.
MIN_SPREADS = {"size": 0.25, "price": 0.02, "timing": 0.02, "delay": 0.5}
# Trades scoring at or above this threshold are flagged for review.
ANOMALY_THRESHOLD = 5.0

_MIN_TRADES_PER_STOCK = 12
_MAX_CLOSE_AGE_DAYS = 7
_FOLLOWING_CLOSES = 5
_WEEKEND_SCORE = 2.0
_NORMAL_INTERQUARTILE_RANGE = 1.349


def _compute_trade_features(
    trades: DataFrame, closes: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compute four log-scaled features per trade. A feature is null if its inputs are missing."""
    change = F.col("change")
    trade_date = F.col("transaction_date")
    prices = closes.withColumn(
        "later_close", lead("close", _FOLLOWING_CLOSES).over(history())
    )
    close = when(
        datediff(trade_date, "market.date") <= _MAX_CLOSE_AGE_DAYS,
        F.col("market.close"),
    )
    price_ratio = when(
        F.col("transaction_price") > 0, F.col("transaction_price") / 100 / close
    )
    delay_days = datediff("filing_date", trade_date)
    return with_market_close(trades.drop("share"), prices, stocks).select(
        "transaction_id",
        "ticker",
        trade_date,
        change,
        price_ratio.alias("price_ratio"),
        delay_days.alias("delay_days"),
        log(F.abs(change.cast("double"))).alias("size"),
        log(price_ratio).alias("price"),
        (signum(change) * log(F.col("market.later_close") / close)).alias("timing"),
        (signum(delay_days) * log1p(F.abs(delay_days))).alias("delay"),
    )


def _quartiles(feature: str) -> Column:
    """Compute exact quartiles of the binned feature. Binning keeps aggregation state small at any trade volume."""
    bin_width = MIN_SPREADS[feature] / 50
    return percentile(rint(F.col(feature) / bin_width) * bin_width, [0.25, 0.5, 0.75])


def unusual_insider_trades(
    trades: DataFrame, closes: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return each distinct trade with per-feature anomaly scores, a combined score and the main reason.

    * size: far more shares than the stock's insiders usually trade;
    * price: far above or below the market close as of the trade date;
    * timing: an unusually large move in the insider's favour over the next five closes, or dated on a weekend;
    * delay: filed far later than usual, or before the trade.

    Feature scores are robust z-scores relative to the stock's median. Stocks with few trades fall back to the
    market-wide baseline. A missing feature scores 0, a weekend trade scores at least 2 for timing, and a filing
    dated before its trade scores 5 for delay. Scores have no upper bound.
    """
    features = checkpoint(_compute_trade_features(trades, closes, stocks))
    market_quartiles = features.agg(
        *(_quartiles(name).alias(name) for name in MIN_SPREADS)
    ).first()
    ticker_quartiles = features.groupBy("ticker").agg(
        *(
            when(count(name) >= _MIN_TRADES_PER_STOCK, _quartiles(name)).alias(
                f"usual_{name}"
            )
            for name in MIN_SPREADS
        )
    )

    def robust_z_score(feature: str) -> Column:
        quartiles = coalesce(f"usual_{feature}", lit(market_quartiles[feature]))
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_INTERQUARTILE_RANGE,
            lit(MIN_SPREADS[feature]),
        )
        return (F.col(feature) - quartiles[1]) / spread

    raw_scores = {
        "size": robust_z_score("size"),
        "price": F.abs(robust_z_score("price")),
        "timing": greatest(
            robust_z_score("timing"),
            when(weekday("transaction_date") >= 5, _WEEKEND_SCORE),
        ),
        "delay": when(F.col("delay_days") < 0, ANOMALY_THRESHOLD).otherwise(
            robust_z_score("delay")
        ),
    }
    score_cols = {name: F.col(f"{name}_score") for name in raw_scores}
    score = sqrt(sum(col * col for col in score_cols.values()))
    top_feature = greatest(
        *(
            struct(col.alias("score"), lit(name).alias("name"))
            for name, col in score_cols.items()
        )
    )
    return (
        features.join(checkpoint(ticker_quartiles), "ticker")
        .withColumns(
            {
                f"{name}_score": greatest(value, lit(0.0))
                for name, value in raw_scores.items()
            }
        )
        .select(
            *(name for name in features.columns if name not in MIN_SPREADS),
            *score_cols.values(),
            score.alias("score"),
            when(score > 0, top_feature["name"]).alias("main_reason"),
            (score >= ANOMALY_THRESHOLD).alias("flagged"),
        )
    )
