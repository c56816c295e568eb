"""Registration of watchlist symbols in the store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from tickerloom.operators.dimension import resolve_stock_ids
from tickerloom.operators.numbering import ROW_NO, NumberedRows, number_rows
from tickerloom.session import broadcast_if_small, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.table import new_batch_name


class RegisteredWatchlist(NamedTuple):
    """A registered watchlist: each distinct `symbol` with its `stock_id` and list position (`turn`, 1 to `size`)."""

    symbols: DataFrame
    size: int


def register_tickers(store: Store, watchlist: DataFrame) -> RegisteredWatchlist:
    """Append the watchlist's new symbols to `stocks`, in list order. Existing IDs never change.

    Symbols are deduplicated, keeping the first occurrence.
    """
    symbols = watchlist.groupBy("symbol").agg(F.min("symbol_rank").alias("symbol_rank"))
    numbered, last_id = run_concurrently(
        store.spark,
        lambda: number_rows(
            resolve_stock_ids(symbols, store.read("stocks"), "left"), ["symbol_rank"]
        ),
        lambda: store.last_id("stocks"),
    )
    new_stocks = numbered.rows.filter(isnull("stock_id")).withColumnRenamed(
        "symbol", "ticker"
    )
    if not new_stocks.isEmpty():
        store.append_rows(
            "stocks",
            NumberedRows(new_stocks, numbered.total),
            new_batch_name("register"),
        )
    stock_id = coalesce("stock_id", col(ROW_NO) + last_id)
    registered_df = numbered.rows.select(
        "symbol", stock_id.alias("stock_id"), col(ROW_NO).alias("turn")
    )
    return RegisteredWatchlist(
        broadcast_if_small(registered_df, numbered.total), numbered.total
    )
