"""Insider trading analytics. `trades`, `closes` and `payouts` are the cleaned views built by `series`.

Trades can be heavily skewed towards one stock, so they are aggregated by day before any per-stock sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    grouping_id,
    isnotnull,
    lead,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tickerloom.analytics.series import history, trade_value_cents
from tickerloom.functions.dates import weekdays_between
from tickerloom.functions.numbers import total
from tickerloom.operators.dimension import (
    filter_known_stocks,
    aggregate_by_ticker,
    with_ticker,
)
from tickerloom.operators.timeline import as_of_join, with_sessions
from tickerloom.session import checkpoint

# Insiders must file a trade within this many weekdays.
FILING_DEADLINE_DAYS = 2


def _share_flow_aggregates() -> list[Column]:
    share_change = col("change")
    return [
        count("*").alias("trades"),
        total(when(share_change > 0, share_change)).alias("shares_bought"),
        total(when(share_change < 0, -share_change)).alias("shares_sold"),
    ]


def insider_flow_rollup(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Sum shares and dollars bought and sold by ticker and month, with subtotals for each and a grand total."""
    share_change = col("change")
    monthly_flows = trades.groupBy(
        "stock_id", trunc("transaction_date", "month").alias("month_start")
    ).agg(
        *_share_flow_aggregates(),
        total(when(share_change > 0, trade_value_cents())).alias("cents_bought"),
        total(when(share_change < 0, trade_value_cents())).alias("cents_sold"),
    )
    grain = lit(["ticker_month", "ticker", "month", "all"])[grouping_id().cast("int")]
    aggregates = {
        **{name: F.sum(name) for name in ("trades", "shares_bought", "shares_sold")},
        "dollars_bought": F.sum("cents_bought") / 100,
        "dollars_sold": F.sum("cents_sold") / 100,
    }
    # A cube over empty input has no grand total row, so add a placeholder that does not affect the sums.
    placeholder_row = trades.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("trades")
    )
    return (
        with_ticker(monthly_flows, stocks)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .cube("ticker", "month_start")
        .agg(
            grain.alias("grain"),
            *(zeroifnull(expr).alias(name) for name, expr in aggregates.items()),
        )
        .filter((col("trades") > 0) | (col("grain") == "all"))
        .select("grain", "ticker", "month_start", *aggregates)
    )


def insider_filing_delays(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Summarise filing delays per ticker. Filings dated before their trade count only towards `filed_early`.

    The median is exact. Its state is a count per distinct delay, so it stays small for any number of trades.
    """
    transaction_date = col("transaction_date")
    filing_date = col("filing_date")
    delay_days = when(
        filing_date >= transaction_date, datediff(filing_date, transaction_date)
    )
    return aggregate_by_ticker(
        trades.filter(filing_date.isNotNull()),
        stocks,
        filings=count(delay_days),
        filed_early=count_if(filing_date < transaction_date),
        filed_late=count_if(
            weekdays_between(transaction_date, filing_date) > FILING_DEADLINE_DAYS
        ),
        median_days=percentile(delay_days, 0.5),
        max_days=F.max(delay_days),
    )


def with_market_close(
    trades: DataFrame, closes: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Enrich trades of known stocks with `ticker` and `market`, the latest `closes` row as of the trade date."""
    trades = checkpoint(trades)
    trade_dates = trades.select(
        "stock_id", col("transaction_date").alias("date")
    ).distinct()
    as_of_closes = with_ticker(
        as_of_join(trade_dates, closes.drop("ticker"), "stock_id", latest="market"),
        stocks,
    )
    return trades.join(
        as_of_closes.withColumnRenamed("date", "transaction_date"),
        ["stock_id", "transaction_date"],
    )


def insider_trades_vs_close(
    trades: DataFrame, closes: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compare each priced trade with the latest close as of its trade date, with no staleness limit."""
    priced_trades = trades.filter(col("transaction_price") > 0).select(
        "transaction_id", "stock_id", "transaction_date", "transaction_price"
    )
    return with_market_close(priced_trades, closes, stocks).select(
        "transaction_id",
        "ticker",
        "transaction_date",
        col("market.date").alias("close_date"),
        "market.close",
        (col("transaction_price") / 100 / col("market.close")).alias("price_ratio"),
    )


def insider_forward_returns(
    trades: DataFrame,
    closes: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    max_entry_days: int = 7,
) -> DataFrame:
    """Run an event study of forward returns from the first close after a filing. `horizons` are row offsets."""
    share_change = col("change")
    filing_count = col("filed")
    forward_return = col("forward")
    filings = (
        trades.filter((share_change != 0) & isnotnull("filing_date"))
        .withColumns(
            {
                "date": col("filing_date"),
                "side": when(share_change > 0, "buy").otherwise("sell"),
            }
        )
        .groupBy("stock_id", "date", "side")
        .agg(count("*").alias("filed"))
    )
    horizon_returns = (
        lead("close", horizon).over(history()) / col("close") - 1
        for horizon in horizons
    )
    entry_points = closes.select(
        "stock_id", "ticker", "date", array(*horizon_returns).alias("ahead")
    )
    return (
        as_of_join(filings, entry_points, "stock_id", following="entry")
        .filter(datediff("entry.date", "date") <= max_entry_days)
        .select(
            "stock_id",
            "entry.ticker",
            "side",
            filing_count,
            posexplode("entry.ahead").alias("index", "forward"),
        )
        .filter(forward_return.isNotNull())
        .groupBy(
            "stock_id",
            "ticker",
            "side",
            lit(list(horizons))[col("index")].alias("horizon"),
        )
        .agg(
            F.sum(filing_count).alias("trades"),
            total(when(forward_return > 0, filing_count)).alias("rises"),
            (F.sum(forward_return * filing_count) / F.sum(filing_count)).alias(
                "mean_return"
            ),
        )
        .drop("stock_id")
    )


def insider_buying_bursts(
    trades: DataFrame, stocks: DataFrame, max_gap_days: int = 7, min_purchases: int = 3
) -> DataFrame:
    """Sessionize priced purchases into bursts, with at most `max_gap_days` between consecutive purchases."""
    daily_purchases = (
        trades.filter((col("change") > 0) & (col("transaction_price") > 0))
        .groupBy("stock_id", col("transaction_date").alias("date"))
        .agg(
            count("*").alias("purchases"),
            F.sum("change").alias("shares"),
            F.sum(trade_value_cents()).alias("cents"),
        )
    )
    aggregates = {
        "first_date": F.min("date"),
        "last_date": F.max("date"),
        "purchases": F.sum("purchases"),
        "shares": F.sum("shares"),
        "dollars": F.sum("cents") / 100,
    }
    bursts = (
        with_sessions(daily_purchases, ["stock_id"], "date", "date", max_gap_days)
        .groupBy("stock_id", "session")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(col("purchases") >= min_purchases)
    )
    return with_ticker(bursts, stocks).select("ticker", *aggregates)


def insider_trades_before_dividends(
    trades: DataFrame, payouts: DataFrame, stocks: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Sum insider trades in the `lookback_days` before each dividend, using a sliding window to avoid a range join."""
    flow_columns = ["trades", "shares_bought", "shares_sold"]
    daily_flows = trades.groupBy("stock_id", col("transaction_date").alias("date")).agg(
        *_share_flow_aggregates()
    )
    lookback_window = (
        Window.partitionBy("stock_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    payouts_with_flows = (
        payouts.unionByName(daily_flows, allowMissingColumns=True)
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(lookback_window))
                for name in flow_columns
            }
        )
        .filter(isnotnull("cents"))
    )
    return with_ticker(payouts_with_flows, stocks).select(
        "ticker", "date", "cents", *flow_columns
    )


def approx_trade_value_quantiles(
    trades: DataFrame, stocks: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 trade values in dollars, per month and overall, with rank error up to 1/`accuracy`."""
    priced_trades = trades.filter((col("transaction_price") > 0) & (col("change") != 0))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("dollars", list(quantiles.values()), accuracy)
    return (
        filter_known_stocks(priced_trades, stocks)
        .select(
            trunc("transaction_date", "month").alias("month"),
            (trade_value_cents() / 100).alias("dollars"),
        )
        .rollup("month")
        .agg(count("*").alias("trades"), estimates.alias("estimates"))
        .select(
            coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
            "trades",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
