"""Helpers for running a load on a working copy of a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.dimension import with_ticker
from tickerloom.plans.watchlist import RegisteredWatchlist, register_tickers
from tickerloom.session import run_concurrently, scratch_path
from tickerloom.sources import Store, read_table

DRY_RUN = "dry-run"


def create_dry_run_store(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Store, RegisteredWatchlist]:
    """Create a working copy of `stocks` and the given tables, and register the watchlist from `data_dir` in it."""
    source = Store(spark, data_dir)
    store = Store(spark, scratch_path(spark, "store"))
    copy_table = partial(store.import_table, source)

    def register_watchlist() -> RegisteredWatchlist:
        run_concurrently(
            spark,
            partial(copy_table, "stocks"),
            partial(store.import_keys, source, ["stocks", *tables]),
        )
        return register_tickers(store, read_table(spark, data_dir, "watchlist"))

    watchlist, *_ = run_concurrently(
        spark, register_watchlist, *(partial(copy_table, name) for name in tables)
    )
    return store, watchlist


def read_appended_rows(store: Store, table: str) -> DataFrame:
    """Return the rows that a dry run appended to a table, with their ticker."""
    return with_ticker(store.table(table).read_batch(DRY_RUN), store.read("stocks"))
