"""Per-stock row counts, maintained incrementally so that reporting on a load doesn't rescan existing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tickerloom.plans.appends import FEED_TABLES
from tickerloom.sources import Store
from tickerloom.sources.schemas import STORE_KEYS
from tickerloom.sources.table import Table

# `last_id` and `rewrites` identify the state of the fact table that was counted.
_SCHEMA = (
    "stock_id BIGINT, rows BIGINT, rows_loaded BIGINT, last_id BIGINT, rewrites BIGINT"
)


def _row_counts_table(store: Store, feed: str) -> Table:
    return store.table(f"{FEED_TABLES[feed]}_tally", _SCHEMA)


def record_load_counts(store: Store, feed: str, load_id: str) -> None:
    """Record each stock's row count right after a load has appended a feed, once per load.

    Only rows with keys above the previous high-water mark are counted, whichever job added them; the rest are
    skipped using Parquet statistics. A full scan is needed only on the first run and after a table rewrite.
    """
    name = FEED_TABLES[feed]
    counts_table = _row_counts_table(store, feed)
    if counts_table.has(load_id):
        return
    position = store.position(name)
    previous = counts_table.read().first() if counts_table.exists() else None
    uncounted = store.read(name)
    counts = store.table(name).read_batch(load_id).selectExpr("stock_id", "0L", "1L")
    if previous and previous.rewrites == position.rewrites:
        uncounted = uncounted.filter(col(STORE_KEYS[name]) > previous.last_id)
        counts = counts.union(counts_table.read().selectExpr("stock_id", "rows", "0L"))
    totals = (
        counts.union(uncounted.selectExpr("stock_id", "1L", "0L"))
        .toDF("stock_id", "rows", "rows_loaded")
        .groupBy("stock_id")
        .agg(F.sum("rows").alias("rows"), F.sum("rows_loaded").alias("rows_loaded"))
        .withColumns(
            {"last_id": lit(position.last_id), "rewrites": lit(position.rewrites)}
        )
    )
    counts_table.replace(totals, load_id)


def read_load_counts(store: Store, feed: str, load_id: str) -> DataFrame:
    """Return a load's `rows_before` and `rows_loaded` per `stock_id`, regardless of later changes to the table."""
    counts_table = _row_counts_table(store, feed)
    if not counts_table.has(load_id):
        raise LookupError(f"Load {load_id} has not finished {FEED_TABLES[feed]}.")
    rows_before = greatest(col("rows") - col("rows_loaded"), lit(0))
    return counts_table.read_batch(load_id).select(
        "stock_id", rows_before.alias("rows_before"), "rows_loaded"
    )
