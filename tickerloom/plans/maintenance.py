"""Jobs that rewrite stored tables. Each new version is fully written before it replaces the old one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from tickerloom.feeds.prices import BAR_PRECEDENCE, has_all_prices, project_ohlc
from tickerloom.functions.dates import (
    MONTH_COLUMN,
    bar_date_key,
    filter_date_range,
    to_month_partition,
)
from tickerloom.operators.dimension import filter_known_stocks, resolve_stock_ids
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import broadcast_if_small, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.schemas import (
    DIVIDEND_COLUMNS,
    FILING_COLUMNS,
    PRICE_COLUMNS,
    STORE_COLUMNS,
    STORE_KEYS,
)
from tickerloom.sources.table import Superseded, new_batch_name

# The natural key of each fact table, used for deduplication.
FACT_IDENTITY = {
    "stock_prices": ["stock_id", "date"],
    "dividends": ["stock_id", *DIVIDEND_COLUMNS],
    "insider_transactions": ["stock_id", *FILING_COLUMNS],
}

_COMPACTION = "compaction-of-"


def to_quarantine_rows(
    df: DataFrame, reason: Column, columns: Sequence[str] = ()
) -> DataFrame:
    """Convert stored rows to quarantine records, serializing `columns` (all by default) as JSON."""
    raw = to_json(struct(*(columns or df.columns)), {"ignoreNullFields": "false"})
    return df.select(reason.alias("reason"), raw.alias("raw"))


def deduplicate_facts(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate by natural key, keeping the row with the lowest surrogate key. Nulls compare equal."""
    key = STORE_KEYS[table]
    natural_key = FACT_IDENTITY[table]
    value_cols = [
        name for name in STORE_COLUMNS[table] if name != key and name not in natural_key
    ]
    return df.groupBy(*natural_key).agg(
        F.min(key).alias(key), *(min_by(name, key).alias(name) for name in value_cols)
    )


def _find_price_revisions(
    bars: DataFrame, prices: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the latest complete bar per stock and day where `prices` has no row or its lowest-key row differs."""
    complete_bars = resolve_stock_ids(
        project_ohlc(bars.filter(isnotnull("ts") & has_all_prices())), stocks
    )
    latest_bars = top_n_per_key(
        complete_bars, ["stock_id", "date"], [desc(name) for name in BAR_PRECEDENCE]
    )
    existing_prices = deduplicate_facts(prices, "stock_prices").select(
        "stock_id",
        "date",
        col("price_id").alias("old_price_id"),
        struct(*PRICE_COLUMNS).alias("old"),
    )
    return (
        latest_bars.join(existing_prices, ["stock_id", "date"], "left")
        .filter(~col("old").eqNullSafe(struct(*PRICE_COLUMNS)))
        .select(
            "stock_id",
            "date",
            *PRICE_COLUMNS,
            "old_price_id",
            col("old.close").alias("old_close"),
        )
    )


def upsert_price_revisions(store: Store, bars: DataFrame) -> DataFrame:
    """Upsert the provider's latest complete bars into `stock_prices`. Regular loads never apply revisions.

    Missing days are inserted. For an existing day, the row with the lowest key is updated and keeps its key. Only
    the affected month partitions are rewritten. Returns one row per change with its current `price_id`, `date` and
    `action`, plus `old_price_id` and `old_close` for updates.
    """
    store.finish_rewrites()
    prices = store.scan("stock_prices")
    columns = STORE_COLUMNS["stock_prices"]
    bounds_df = bars.agg(bar_date_key(F.min("ts")), bar_date_key(F.max("ts")))
    date_bounds, last_id = run_concurrently(
        store.spark, bounds_df.first, lambda: store.last_id("stock_prices")
    )
    prices_in_range = filter_date_range(
        prices, *(lit(day).cast("int") for day in date_bounds)
    )
    revisions = number_rows(
        _find_price_revisions(bars, prices_in_range, store.read("stocks"))
    )
    changes = revisions.rows.withColumn(
        "price_id", coalesce("old_price_id", col(ROW_NO) + last_id)
    )
    if revisions.total:
        months = [
            month
            for (month,) in changes.select(to_month_partition(col("date")))
            .distinct()
            .collect()
        ]
        changed_ids = broadcast_if_small(changes.select("price_id"), revisions.total)
        unchanged = prices.filter(col(MONTH_COLUMN).isin(months)).join(
            changed_ids, "price_id", "left_anti"
        )
        revised = unchanged.select(columns).union(changes.select(columns))
        superseded = Superseded(store.table("stock_prices").batches(), months)
        store.rewrite(
            "stock_prices",
            revised,
            new_batch_name("revisions"),
            superseded,
            last_id + revisions.total,
        )
    action = when(isnull("old_price_id"), "insert").otherwise("update")
    return changes.select(
        "price_id", "date", action.alias("action"), "old_price_id", "old_close"
    )


def _cluster_rows(df: DataFrame, table: str) -> DataFrame:
    """Rebalance an unpartitioned table by stock into evenly sized files, sorted by year first for data skipping."""
    stock_col, date_col, *_ = FACT_IDENTITY[table]
    return df.hint("rebalance", col(stock_col)).sortWithinPartitions(
        floor(col(date_col) / 10_000), stock_col, date_col
    )


def _compact_table(store: Store, name: str) -> None:
    """Compact one table. The batch name is derived from the table version, so retries are idempotent."""
    table = store.table(name)
    df = store.read(name)
    stocks = store.read("stocks")
    if all(batch.startswith(_COMPACTION) for batch in table.batches()):
        return
    batch = _COMPACTION + table.version()
    orphans = df.join(stocks, "stock_id", "left_anti")
    store.set_aside(
        to_quarantine_rows(orphans, lit("unknown_stock"), df.columns), name, batch
    )
    valid_df = filter_known_stocks(deduplicate_facts(df, name), stocks)
    store.rewrite(
        name,
        valid_df if name == "stock_prices" else _cluster_rows(valid_df, name),
        batch,
    )


def compact_store(store: Store) -> None:
    """Deduplicate prices, dividends and filings, and quarantine orphaned rows.

    Retained rows are unchanged, and the keys of dropped rows are never reused. Tables with no writes since their
    last compaction are skipped.
    """
    store.finish_rewrites()
    run_concurrently(
        store.spark, *(partial(_compact_table, store, name) for name in FACT_IDENTITY)
    )
