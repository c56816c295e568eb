"""A persisted per-ticker price summary that is updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerloom.functions.numbers import is_finite
from tickerloom.operators.dimension import with_ticker
from tickerloom.sources import Store
from tickerloom.sources.table import Table

_SCHEMA = "ticker STRING, closes_before BIGINT, closes BIGINT, close_sum DOUBLE, min_price DOUBLE, max_price DOUBLE"


def _summarise(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    per_stock = (
        prices.filter(is_finite(col("close")))
        .groupBy("stock_id")
        .agg(
            lit(0).alias("closes_before"),
            count("*").alias("closes"),
            F.sum("close").alias("close_sum"),
            F.min("close").alias("min_price"),
            F.max("close").alias("max_price"),
        )
    )
    return with_ticker(per_stock, stocks).drop("stock_id")


class PriceSummary:
    """Count, sum, min and max of each ticker's finite closes. These aggregates merge without rescanning old prices."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def refresh(self, new_prices: DataFrame, stocks: DataFrame, load_id: str) -> None:
        """Merge one load's `stock_prices` rows into the summary. A redelivered load is ignored."""
        existing = self._table.read().withColumn("closes_before", col("closes"))
        merged = (
            existing.unionByName(_summarise(new_prices, stocks))
            .groupBy("ticker")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("closes_before", "closes", "close_sum")
                ),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
            )
        )
        self._table.replace(merged, load_id)

    def catch_up(self, store: Store) -> None:
        """Merge in the prices appended to `store` since the last call.

        Min and max are not reversible, so the summary is fully rebuilt if the prices were revised or compacted.
        """
        position = store.position("stock_prices")
        stocks = store.read("stocks")
        last_id = store.last_written_id("stock_prices")
        self._table.finish_rewrite()
        prefix = f"rewrite-{position.rewrites}-up-to-"
        last_batch = "".join(self._table.batches())
        prices = store.read("stock_prices").filter(col("price_id") <= last_id)
        if last_batch.startswith(prefix):
            self.refresh(
                prices.filter(col("price_id") > int(last_batch.removeprefix(prefix))),
                stocks,
                f"{prefix}{last_id}",
            )
        else:
            self._table.replace(_summarise(prices, stocks), f"{prefix}{last_id}")

    def read(self) -> DataFrame:
        """Return the current summary. `closes_before` counts a ticker's closes before the latest load."""
        average = (col("close_sum") / col("closes")).alias("avg_close")
        return self._table.read().select(
            "ticker", "closes_before", "closes", average, "min_price", "max_price"
        )
