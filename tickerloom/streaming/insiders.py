"""Streaming jobs for the insider feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.analytics.series import trade_value_cents
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.functions.dates import key_to_date
from tickerloom.sources.table import Table
from tickerloom.streaming.job import ResultTable, StreamJob
from tickerloom.streaming.state import deduplicate_by_key

LARGE_TRADE_CENTS = 25_000_000

_TRADE_KEY = [
    "symbol",
    "filing_date",
    "transaction_date",
    "transaction_price",
    "change",
]
_ALERTS_SCHEMA = "symbol STRING, filing_date DATE, transaction_date DATE, transaction_price BIGINT, change BIGINT, dollars DOUBLE"


class LargeTradeAlerts(StreamJob):
    """Appends exactly one alert per large insider trade, regardless of duplicate or late deliveries."""

    feeds = ("insider_responses",)

    def __init__(
        self, spark: SparkSession, folder: str, min_cents: int = LARGE_TRADE_CENTS
    ):
        super().__init__(spark, folder)
        self.result = ResultTable(Table(spark, f"{folder}/alerts", _ALERTS_SCHEMA))
        self._min_cents = min_cents

    def prepare(self, responses: DataFrame) -> DataFrame:
        new_trades = deduplicate_by_key(
            scan_insider_feed(responses).filter(trade_value_cents() >= self._min_cents),
            _TRADE_KEY,
        )
        date_cols = {
            name: key_to_date(col(name), first_year=1)
            for name in ("filing_date", "transaction_date")
        }
        return new_trades.withColumns(
            {**date_cols, "dollars": trade_value_cents() / 100}
        )

    def read(self) -> DataFrame:
        return self.result.read()
