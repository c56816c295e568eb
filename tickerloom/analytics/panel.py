"""Point-in-time panel with one row per ticker and trading day, using only data available by the end of that day."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide, when

from tickerloom.analytics.series import with_returns
from tickerloom.functions.numbers import total

PANEL_SCHEMA = (
    "ticker STRING, date DATE, close DOUBLE, daily_return DOUBLE, "
    "dividend_cents BIGINT, filings BIGINT, net_shares BIGINT, stories BIGINT, sentiment DOUBLE"
)


def daily_ticker_panel(
    closes: DataFrame, payouts: DataFrame, trades: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Combine each daily close and return with the dividends, filings and scored stories since the previous close.

    `sentiment` comes from `daily_sentiment`. Insider trades use the filing date rather than the transaction date to
    avoid look-ahead bias. Events before a ticker's first close or after its last are dropped.

    Each source is aggregated to one row per stock and day, then aligned with a union and one sort to avoid joins.
    """
    trades_by_filing_date = trades.groupBy("stock_id", col("filing_date").alias("date"))
    sources = [
        with_returns(closes).drop("prev_close"),
        payouts.select("stock_id", "date", col("cents").alias("dividend_cents")),
        trades_by_filing_date.agg(
            count("*").alias("filings"), F.sum("change").alias("net_shares")
        ),
        sentiment.select(
            "stock_id",
            "date",
            "stories",
            (col("sentiment") * col("stories")).alias("score_sum"),
        ),
    ]
    min_close_date = F.min(when(isnotnull("close"), col("date")))
    stock_window = Window.partitionBy("stock_id")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .withColumns(
            {
                "first_day": min_close_date.over(stock_window),
                "row_day": min_close_date.over(stock_window.orderBy(desc("date"))),
            }
        )
        .filter(col("date").between(col("first_day"), col("row_day")))
        .groupBy("stock_id", col("row_day").alias("date"))
        .agg(
            *(F.max(name).alias(name) for name in ("ticker", "close", "daily_return")),
            *(
                total(name).alias(name)
                for name in ("dividend_cents", "filings", "net_shares", "stories")
            ),
            try_divide(F.sum("score_sum"), F.sum("stories")).alias("sentiment"),
        )
        .select(*(field.split()[0] for field in PANEL_SCHEMA.split(",")))
    )
