"""Dry runs that execute a job on a working copy of a data directory's store and read back its output.

Use them to preview a load or maintenance job before running it against the real store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tickerloom.defaults import AS_OF, REPORT_TIME
from tickerloom.feeds.dividends import scan_dividend_feed
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.feeds.responses import RESPONSE_TABLES, get_rejected_records
from tickerloom.functions.numbers import finite
from tickerloom.operators.dimension import left_join_to_stocks, with_ticker
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.plans import (
    articles,
    ingest,
    inspection,
    maintenance,
    reorganise,
    repair,
    report,
)
from tickerloom.plans.dry_run import DRY_RUN, read_appended_rows, create_dry_run_store
from tickerloom.plans.trend_table import TrendTable
from tickerloom.session import run_concurrently, scratch_path
from tickerloom.sources import Feeds, Store, read_table, read_tables, working_copy
from tickerloom.sources.schemas import (
    DIVIDEND_COLUMNS,
    FILING_COLUMNS,
    PRICE_COLUMNS,
    STORE_KEYS,
)


def _appended_articles(store: Store) -> DataFrame:
    return read_appended_rows(store, "sentiments").join(
        store.table("news").read_batch(DRY_RUN), "news_id"
    )


def _number_in_load_order(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """Add a per-ticker row number, `seq`. The quota bounds the size of each window partition."""
    return rows.select(
        "ticker",
        row_number().over(Window.partitionBy("stock_id").orderBy(key)).alias("seq"),
        key,
        *values,
    )


def _create_loaded_store(spark: SparkSession, data_dir: str, as_of: dt.date) -> Store:
    store = working_copy(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    ingest.ingest_all(store, feeds, feeds.read("watchlist"), as_of, load_id=DRY_RUN)
    return store


def register_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `stocks` after merging in the watchlist, with each ticker's previous id or, if new, insertion order."""
    store, _ = create_dry_run_store(spark, data_dir)
    original_stocks = read_table(spark, data_dir, "stocks").withColumnRenamed(
        "stock_id", "old_stock_id"
    )
    stocks = store.read("stocks").join(original_stocks, "ticker", "left")
    is_new = isnull("old_stock_id")
    numbered = number_rows(stocks, [is_new.desc(), "stock_id"]).rows
    return numbered.select(
        *stocks.columns, when(is_new, col(ROW_NO)).alias("new_order")
    )


def ingest_prices(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the price bars that the next regular load would append."""
    store, watchlist = create_dry_run_store(spark, data_dir, "stock_prices")
    ingest.ingest_prices(
        store, read_table(spark, data_dir, "price_bars"), watchlist, DRY_RUN, as_of
    )
    return _number_in_load_order(
        read_appended_rows(store, "stock_prices"), "price_id", "date", *PRICE_COLUMNS
    )


def ingest_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the dividend feed would append."""
    store, watchlist = create_dry_run_store(spark, data_dir, "dividends")
    ingest.ingest_dividends(
        store, read_table(spark, data_dir, "dividend_responses"), watchlist, DRY_RUN
    )
    return _number_in_load_order(
        read_appended_rows(store, "dividends"), "dividend_id", *DIVIDEND_COLUMNS
    )


def ingest_insider_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that the next regular load would append."""
    store, watchlist = create_dry_run_store(spark, data_dir, "insider_transactions")
    ingest.ingest_insider_transactions(
        store, read_table(spark, data_dir, "insider_responses"), watchlist, DRY_RUN
    )
    return _number_in_load_order(
        read_appended_rows(store, "insider_transactions"),
        "transaction_id",
        *FILING_COLUMNS,
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that the next regular load would append, with their sentiment."""
    store, watchlist = create_dry_run_store(spark, data_dir, "news", "sentiments")
    ingest.ingest_news(
        store, read_table(spark, data_dir, "news_responses"), watchlist, DRY_RUN
    )
    return _number_in_load_order(
        _appended_articles(store),
        "news_id",
        "sentiment_id",
        "url",
        "title",
        "sentiment",
    )


def ingest_all(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Count the rows that the next regular load would add, per watchlist symbol and feed."""
    store = _create_loaded_store(spark, data_dir, as_of)
    return inspection.load_counts(
        store, read_table(spark, data_dir, "watchlist"), DRY_RUN
    )


def load_rejects(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Count the rows that the next regular load would reject, and the affected symbols, per feed and reason."""
    return inspection.reject_counts(
        _create_loaded_store(spark, data_dir, as_of), DRY_RUN
    )


def ingest_reruns(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, runs: int = 3
) -> DataFrame:
    """Load the same feeds repeatedly into a new store and return added and total row counts per run and table."""
    store = Store(spark, scratch_path(spark, "store"))
    feeds = Feeds(spark, data_dir)
    last_ids: dict[str, list[int]] = {table: [0] for table in STORE_KEYS}
    for _ in range(runs):
        ingest.ingest_all(store, feeds, feeds.read("watchlist"), as_of)
        for table, ids in last_ids.items():
            ids.append(store.last_id(table))

    def count_rows_per_run(table: str) -> DataFrame:
        totals = [
            count_if(col(STORE_KEYS[table]) <= last_id) for last_id in last_ids[table]
        ]
        run_stats = [
            struct(lit(run), lit(table), totals[run] - totals[run - 1], totals[run])
            for run in range(1, runs + 1)
        ]
        return (
            store.read(table)
            .agg(array(*run_stats).alias("steps"))
            .select(inline("steps"))
        )

    return reduce(DataFrame.union, map(count_rows_per_run, STORE_KEYS)).toDF(
        "run", "table_name", "rows_added", "rows_total"
    )


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid dividends and filings, replay them, and return each record's outcome."""
    store, watchlist = create_dry_run_store(
        spark, data_dir, "dividends", "insider_transactions"
    )

    def quarantine_rejects(feed: str, scan: Callable[[DataFrame], DataFrame]) -> None:
        store.set_aside(
            get_rejected_records(
                scan(read_table(spark, data_dir, RESPONSE_TABLES[feed]))
            ),
            feed,
            "scan",
        )

    scans = {"dividends": scan_dividend_feed, "insider": scan_insider_feed}
    run_concurrently(
        spark,
        *(partial(quarantine_rejects, feed, scan) for feed, scan in scans.items()),
    )
    return repair.repair_rejected_records(store, watchlist, DRY_RUN)


def trend_averages(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (7, 50, 200)
) -> DataFrame:
    """Return each stored close with short, medium and long moving averages. A bucketed table avoids a shuffle."""
    table = TrendTable(spark, scratch_path(spark, "trend"))
    table.write(
        *read_tables(spark, data_dir, "stock_prices", "stocks"),
        longest_average=max(lengths),
    )
    return table.averages({f"avg_{rows}": rows for rows in lengths})


def refresh_trend_table(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the trend table, refresh it with the next regular load's bars, and return the trend series."""
    store, watchlist = create_dry_run_store(spark, data_dir, "stock_prices")
    table = TrendTable(spark, f"{store.root}/trend")
    table.refresh(store)
    ingest.ingest_prices(
        store, read_table(spark, data_dir, "price_bars"), watchlist, DRY_RUN, as_of
    )
    table.refresh(store)
    return table.trend_series()


def upsert_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that upserting the provider's latest prices would insert or update."""
    store = working_copy(spark, data_dir, "stocks", "stock_prices")
    changes = maintenance.upsert_price_revisions(
        store, read_table(spark, data_dir, "price_bars")
    )
    recent_prices = store.read("stock_prices").filter(
        col("date") >= changes.agg(F.min("date")).scalar()
    )
    changed_prices = with_ticker(
        recent_prices.join(changes.drop("date"), "price_id"), store.read("stocks")
    )
    return changed_prices.select(
        "ticker", "date", "action", "old_price_id", "old_close", *PRICE_COLUMNS
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after compaction and the highest remaining key, per table and ticker."""
    original = Store(spark, data_dir)
    store = working_copy(spark, data_dir, "stocks", *maintenance.FACT_IDENTITY)
    maintenance.compact_store(store)

    def union_before_and_after(table: str) -> DataFrame:
        compacted = store.read(table).select(
            "stock_id", col(STORE_KEYS[table]).alias("kept_id")
        )
        combined = (
            original.read(table)
            .select("stock_id")
            .unionByName(compacted, allowMissingColumns=True)
        )
        return combined.withColumn("table_name", lit(table))

    counts = (
        reduce(DataFrame.union, map(union_before_and_after, maintenance.FACT_IDENTITY))
        .groupBy("table_name", "stock_id")
        .agg(
            count_if(isnull("kept_id")).alias("rows_before"),
            F.count("kept_id").alias("rows_after"),
            F.max("kept_id").alias("last_id"),
        )
    )
    return with_ticker(counts, store.read("stocks")).select(
        "table_name", "ticker", "rows_before", "rows_after", "last_id"
    )


def maintain_store(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return control totals for all tables, read as plain Parquet, after each stage: load, revise and compact."""
    store = _create_loaded_store(spark, data_dir, as_of)
    totals = {"load": inspection.control_totals(store)}
    maintenance.upsert_price_revisions(store, read_table(spark, data_dir, "price_bars"))
    totals["revise"] = inspection.control_totals(store)
    maintenance.compact_store(store)
    totals["compact"] = inspection.control_totals(store)
    return reduce(
        DataFrame.union,
        (rows.select(lit(stage).alias("stage"), "*") for stage, rows in totals.items()),
    )


def archive_unwatched_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows archived for stocks no longer on the watchlist, flagging those that also remain in the store."""
    store = working_copy(spark, data_dir)
    archive = Store(spark, scratch_path(spark, "archive"))
    reorganise.archive_unwatched_stocks(
        store, archive, read_table(spark, data_dir, "watchlist")
    )

    def read_keys(source: Store, table: str) -> DataFrame:
        stock_id = lit(None).cast("bigint") if table == "news" else col("stock_id")
        return (
            source.read(table)
            .select(lit(table), STORE_KEYS[table], stock_id)
            .toDF("table_name", "row_id", "stock_id")
        )

    archived, stored = (
        reduce(DataFrame.union, (read_keys(source, table) for table in STORE_KEYS))
        for source in (archive, store)
    )
    return (
        archived.join(archive.read("stocks"), "stock_id", "left")
        .join(
            stored.select("table_name", "row_id", lit(True).alias("found")),
            ["table_name", "row_id"],
            "left",
        )
        .select(
            "table_name", "row_id", "ticker", isnotnull("found").alias("still_in_store")
        )
    )


def merge_mistyped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical stock and the moved, quarantined and remaining row counts per ticker and fact table."""
    original = Store(spark, data_dir)
    store = working_copy(spark, data_dir, "stocks", *reorganise.STOCK_FACTS)
    reorganise.merge_mistyped_tickers(store)

    def classify_rows(table: str) -> DataFrame:
        key, merged = STORE_KEYS[table], store.read(table)
        unmatched = original.read(table).join(
            store.read("stocks"), "stock_id", "left_anti"
        )
        outcomes = unmatched.join(
            merged.select(key, lit("moved").alias("fate")), key, "left"
        ).fillna("set_aside", "fate")
        combined = outcomes.select("stock_id", "fate").union(
            merged.select("stock_id", lit("after"))
        )
        return combined.withColumn("table_name", lit(table))

    metrics = {
        f"rows_{outcome}": count_if(col("fate") == outcome)
        for outcome in ("moved", "set_aside", "after")
    }
    grouped = reduce(
        DataFrame.union, map(classify_rows, reorganise.STOCK_FACTS)
    ).groupBy("stock_id", "table_name")
    return (
        reorganise.resolve_canonical_tickers(original.read("stocks"))
        .withColumn("table_name", explode(lit(list(reorganise.STOCK_FACTS))))
        .join(
            grouped.agg(*(count.alias(name) for name, count in metrics.items())),
            ["stock_id", "table_name"],
            "left",
        )
        .select("ticker", "table_name", "survivor", *metrics)
        .fillna(0)
    )


def merge_stores(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Merge the store in `data_dir` into a new store loaded only from the feeds, and return per-ticker statistics."""
    store = Store(spark, scratch_path(spark, "store"))
    feeds = Feeds(spark, data_dir)
    ingest.ingest_all(store, feeds, feeds.read("watchlist"), as_of)
    reorganise.merge_stores(Store(spark, data_dir), store)
    labels = dict(
        zip(
            reorganise.STOCK_FACTS,
            ("price_rows", "dividend_rows", "insider_rows", "sentiment_rows"),
        )
    )
    counts = (
        store.read(table).groupBy("stock_id").agg(F.count("*").alias(label))
        for table, label in labels.items()
    )
    articles = (
        store.read("sentiments")
        .select("stock_id", "news_id")
        .distinct()
        .join(store.read("news"), "news_id")
    )
    url_stats = articles.groupBy("stock_id").agg(
        count_distinct("url").alias("urls"), F.min("url").alias("first_url")
    )
    return (
        left_join_to_stocks(store.read("stocks"), *counts, url_stats)
        .drop("stock_id")
        .fillna(0)
    )


def summary_report(
    spark: SparkSession, data_dir: str, generated_at: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Write the text report and return its numbered lines."""
    return report.summary_report(
        Store(spark, data_dir), scratch_path(spark, "analysis"), generated_at
    ).read_report()


def load_then_summarise(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    generated_at: dt.datetime = REPORT_TIME,
) -> DataFrame:
    """Load all feeds, write the report, and return its metrics as one row per stock."""
    metrics = report.summarise(_create_loaded_store(spark, data_dir, as_of))
    report.write_report(
        report.report_lines(metrics, generated_at), scratch_path(spark, "report")
    )
    return (
        metrics.closing_prices.join(metrics.dividends, "ticker", "right")
        .join(metrics.insider_transactions, "ticker", "left")
        .join(metrics.sentiment, "ticker", "left")
    )
