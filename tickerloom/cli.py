"""Load saved market-data feeds into a Parquet store, maintain it and analyse it."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.analytics import queries as analytics_queries
from tickerloom.defaults import DEFAULT_QUOTA
from tickerloom.feeds import queries as feed_queries
from tickerloom.models import queries as model_queries
from tickerloom.plans import (
    articles,
    backfill,
    ingest,
    inspection,
    maintenance,
    reorganise,
    repair,
    report,
)
from tickerloom.plans import queries as dry_runs
from tickerloom.plans.price_summary import PriceSummary
from tickerloom.plans.trend_table import TrendTable
from tickerloom.plans.watchlist import register_tickers
from tickerloom.session import build_session, scratch_scope
from tickerloom.sources import Feeds, Store
from tickerloom.sources.table import new_batch_name
from tickerloom.streaming import queries as replays
from tickerloom.streaming.insiders import LargeTradeAlerts
from tickerloom.streaming.job import StreamJob
from tickerloom.streaming.news import NewsIngest, NewsWithPrices, WeeklySentiment
from tickerloom.streaming.outages import FeedOutages
from tickerloom.streaming.prices import MovingAverage, PriceIngest, TrendSignals

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (analytics_queries, feed_queries, model_queries, dry_runs, replays)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming job factories. Each takes the job's directory and the inbox, which also contains the watchlist.
STREAM_JOBS: dict[str, Callable[[str, Feeds], StreamJob]] = {
    "prices": lambda job_dir, inbox: PriceIngest(
        inbox.spark, job_dir, inbox.read("watchlist")
    ),
    "news": lambda job_dir, inbox: NewsIngest(
        Store(inbox.spark, job_dir), inbox.read("watchlist")
    ),
    "moving-average": lambda job_dir, inbox: MovingAverage(inbox.spark, job_dir),
    "trend-signals": lambda job_dir, inbox: TrendSignals(inbox.spark, job_dir),
    "large-trades": lambda job_dir, inbox: LargeTradeAlerts(inbox.spark, job_dir),
    "weekly-sentiment": lambda job_dir, inbox: WeeklySentiment(inbox.spark, job_dir),
    "news-with-prices": lambda job_dir, inbox: NewsWithPrices(inbox.spark, job_dir),
    "outages": lambda job_dir, inbox: FeedOutages(inbox.spark, job_dir),
}


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _start_load(args: argparse.Namespace) -> str:
    load_id = args.load_id or new_batch_name(args.command)
    print(f"If this stops early, run it again with --load-id {load_id}")
    return load_id


def _show_load_summary(store: Store, watchlist: DataFrame, load_id: str) -> None:
    counts_by_feed = inspection.load_counts(store, watchlist, load_id).groupBy("feed")
    counts_by_feed.agg(F.sum("rows_loaded").alias("rows_loaded")).orderBy("feed").show()
    inspection.reject_counts(store, load_id).orderBy("feed", "reason").show(100)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    feeds = Feeds(spark, args.feeds, args.utc_bars)
    watchlist = feeds.read("watchlist")
    load_id = _start_load(args)
    ingest.ingest_all(store, feeds, watchlist, args.as_of, args.quota, load_id)
    _show_load_summary(store, watchlist, load_id)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    feeds = Feeds(spark, args.feeds, args.utc_bars)
    watchlist = feeds.read("watchlist")
    load_id = _start_load(args)
    store.create_tables()
    watched_stocks = register_tickers(store, watchlist)
    ingest.load_feeds(
        store,
        load_id,
        prices=lambda: backfill.backfill_prices(
            store, feeds.read("price_bars"), watched_stocks, load_id, args.as_of
        ),
        news=lambda: backfill.backfill_news(
            store, feeds.read("news_responses"), watched_stocks, load_id
        ),
        dividends=lambda: backfill.merge_dividends(
            store, feeds.read("dividend_responses"), watched_stocks, load_id
        ),
        insider=lambda: backfill.merge_insider_transactions(
            store, feeds.read("insider_responses"), watched_stocks, load_id
        ),
    )
    _show_load_summary(store, watchlist, load_id)


def _revise(spark: SparkSession, args: argparse.Namespace) -> None:
    bars = Feeds(spark, args.feeds, args.utc_bars).read("price_bars")
    changes = maintenance.upsert_price_revisions(Store(spark, args.store), bars)
    changes.groupBy("action").count().show()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    watched_stocks = register_tickers(store, Feeds(spark, args.feeds).read("watchlist"))
    outcomes = repair.repair_rejected_records(
        store, watched_stocks, new_batch_name("repair")
    )
    outcomes.groupBy("feed", "fate").count().orderBy("feed", "fate").show()


def _fold_articles(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(articles.merge_duplicate_articles(Store(spark, args.store)), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    counts_before = {
        table_name: store.read(table_name).count()
        for table_name in maintenance.FACT_IDENTITY
    }
    maintenance.compact_store(store)
    for table_name, count_before in counts_before.items():
        print(
            f"{table_name}: {store.read(table_name).count()} of {count_before} rows kept"
        )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive = Store(spark, args.archive)
    watchlist = Feeds(spark, args.feeds).read("watchlist")
    reorganise.archive_unwatched_stocks(Store(spark, args.store), archive, watchlist)
    inspection.control_totals(archive).show()


def _fold_tickers(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    reorganise.merge_mistyped_tickers(store)
    inspection.control_totals(store).show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    reorganise.merge_stores(Store(spark, args.source), store, _start_load(args))
    inspection.control_totals(store).show()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    published = report.run_analysis(
        Store(spark, args.store), args.output, args.generated_at
    )
    for name in ("report", *report.CHART_SCHEMAS):
        print(published.path(name))


def _price_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    summary = PriceSummary(spark, f"{args.store}/price_summary")
    summary.catch_up(Store(spark, args.store))
    _write_or_show(summary.read(), args)


def _trend_table(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{args.table}: {TrendTable(spark, args.table).refresh(Store(spark, args.store), args.buckets)}"
    )


def _trends(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        TrendTable(spark, args.table).averages(
            {f"avg_{size}": size for size in args.rows}
        ),
        args,
    )


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(inspection.describe_store(Store(spark, args.store)), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        Store(spark, args.store).sql_query(args.text, dict(args.param)), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    inbox = Feeds(spark, args.inbox, args.utc_bars)
    job = STREAM_JOBS[args.job](args.folder, inbox)
    job.state_partitions = args.state_partitions
    streams = [inbox.stream(feed, args.max_batch_bytes) for feed in job.feeds]
    job.start(*streams, **({"processingTime": args.every} if args.every else {})).wait()
    if args.consolidate and job.result:
        job.result.consolidate()
    _write_or_show(job.read(), args)


def _quota(text: str) -> int | None:
    if text != "all" and not text.isdecimal():
        raise argparse.ArgumentTypeError("must be a whole number from 0, or 'all'")
    return None if text == "all" else int(text)


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    store_args, feed_args, bar_args, load_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store_args.add_argument("store", help="folder of the six tables")
    feed_args.add_argument("feeds", help="folder of the watchlist and the saved feeds")
    bar_args.add_argument(
        "--utc-bars",
        action="store_true",
        help="bars are in UTC; use the folder's exchange_zones",
    )
    load_args.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="last day of prices",
    )
    load_args.add_argument("--load-id", help="id of an interrupted load to finish")
    output_args.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=30, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _load,
        "take a quota of records from each newest fetch",
        store_args,
        feed_args,
        bar_args,
        load_args,
    )
    load.add_argument(
        "--quota",
        type=_quota,
        default=DEFAULT_QUOTA,
        help="records per symbol and feed, or 'all'",
    )
    add_command(
        "backfill",
        _backfill,
        "add everything that the store lacks",
        store_args,
        feed_args,
        bar_args,
        load_args,
    )
    add_command(
        "revise",
        _revise,
        "correct stored prices from the provider's newest bars",
        store_args,
        feed_args,
        bar_args,
    )
    add_command(
        "repair",
        _repair,
        "load quarantined records whose dates or amounts can be mended",
        store_args,
        feed_args,
    )
    add_command(
        "fold-articles",
        _fold_articles,
        "merge articles whose urls name the same page",
        store_args,
        output_args,
    )
    add_command(
        "compact",
        _compact,
        "drop repeated rows and move orphans to the quarantine",
        store_args,
    )
    archive = add_command(
        "archive",
        _archive,
        "move stocks that have left the watchlist to an archive",
        store_args,
        feed_args,
    )
    archive.add_argument("archive", help="folder of the archive's six tables")
    add_command(
        "fold-tickers",
        _fold_tickers,
        "merge stocks that differ only in case or outer spaces",
        store_args,
    )
    merge = add_command(
        "merge", _merge, "add what another store holds and this one lacks", store_args
    )
    merge.add_argument("source", help="folder of the other store, which is only read")
    merge.add_argument("--load-id", help="id of an interrupted merge to finish")
    analyse = add_command(
        "analyse", _analyse, "publish the report and the chart data", store_args
    )
    analyse.add_argument("output", help="folder to publish to")
    analyse.add_argument(
        "--generated-at", type=dt.datetime.fromisoformat, default=dt.datetime.now()
    )
    add_command(
        "price-summary",
        _price_summary,
        "update the saved price summary from new loads",
        store_args,
        output_args,
    )
    add_command(
        "describe",
        _describe,
        "list the columns of the store and how full they are",
        store_args,
        output_args,
    )
    trend_table = add_command(
        "trend-table",
        _trend_table,
        "lay out the closes for trends, or add the new ones",
        store_args,
    )
    trend_table.add_argument("table", help="folder of the bucketed table")
    trend_table.add_argument(
        "--buckets",
        type=int,
        help="by default as before, at first the shuffle partitions",
    )
    trends = add_command(
        "trends", _trends, "compute moving averages from a trend table", output_args
    )
    trends.add_argument("table", help="folder that trend-table has written")
    trends.add_argument("rows", type=int, nargs="+", help="lengths of the averages")
    sql = add_command(
        "sql", _sql, "run a SQL query over the store", store_args, output_args
    )
    sql.add_argument("text")
    sql.add_argument(
        "--param",
        type=_parameter,
        action="append",
        default=[],
        help="NAME=VALUE for :NAME, as JSON or plain text",
    )
    query = add_command("query", _query, "run a ready-made query", output_args)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "data", help="folder of the tables and feeds that the query reads"
    )
    stream = add_command(
        "stream", _stream, "start or resume a streaming job", bar_args, output_args
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of arriving files per feed"
    )
    stream.add_argument(
        "folder", help="where the job keeps its tables; for 'news', the store"
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="upper limit on the files of one batch"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state, fixed at the first start",
    )
    stream.add_argument(
        "--consolidate",
        action="store_true",
        help="then leave only current rows in its table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            args.run(build_session(args.master), args)
    except (OSError, AnalysisException) as error:
        raise SystemExit(f"tickerloom: {error}") from error
