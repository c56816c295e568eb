import datetime as dt
from math import nan

import pytest

from tests.support import (
    FETCHED_AT,
    Stopped,
    article,
    assert_rows_equal,
    make_bar,
    measure_io_bytes,
    create_df,
    key,
    make_response,
    collect_rows,
    stop_before_commit,
    weekdays,
    write_data_dir,
    write_rows,
)
from tickerloom.feeds.queries import price_load_backlog
from tickerloom.plans import ingest, inspection, maintenance
from tickerloom.plans.tally import read_load_counts, record_load_counts
from tickerloom.plans.watchlist import register_tickers
from tickerloom.sources import Feeds, Store
from tickerloom.sources.schemas import STORE_SCHEMAS

AS_OF = FETCHED_AT.date()
DAYS = weekdays(dt.date(2025, 6, 2), 8)
FILING = {
    "filingDate": "2025-06-04",
    "transactionDate": "2025-06-02",
    "transactionPrice": 2,
    "change": 5,
}

FEEDS = {
    "watchlist": [(1, "A"), (2, "SILENT")],
    "price_bars": [make_bar("A", day, 10.0) for day in DAYS[:3]]
    + [make_bar("SILENT", None, 1.0)],
    "dividend_responses": [
        make_response(1, "A", [{"date": "2025-05-02", "dividend": 0.25}, {}])
    ],
    "insider_responses": [
        make_response(1, "A", [FILING]),
        make_response(2, "SILENT", None, status=None),
    ],
    "news_responses": [
        make_response(
            1, "A", [article(url, ("A", 0.5)) for url in (None, "u1", "u1", "u2")]
        )
    ],
}


def set_up_market(spark, tmp_path, **tables):
    """Write the tables to one directory and return its store, feeds and registered watchlist."""
    data_dir = write_data_dir(tmp_path, **tables)
    store = Store(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    return store, feeds, register_tickers(store, feeds.read("watchlist"))


def get_attributed_urls(store):
    articles_df = (
        store.read("news")
        .join(store.read("sentiments"), "news_id")
        .join(store.read("stocks"), "stock_id")
    )
    return [
        row[1:]
        for row in sorted(collect_rows(articles_df.select("news_id", "ticker", "url")))
    ]


def collect_store_rows(store):
    return {name: sorted(collect_rows(store.read(name))) for name in STORE_SCHEMAS}


def test_register_tickers_matches_exactly_preserves_order_and_is_idempotent(
    spark, tmp_path
):
    watchlist_rows = [(9, "b"), (-5, "B "), (3, "B"), (7, "Z"), (1, "b")]
    store, feeds, watchlist = set_up_market(
        spark, tmp_path, stocks=[(4, "B"), (2, "OLD")], watchlist=watchlist_rows
    )
    stocks = sorted(collect_rows(store.read("stocks")))
    assert [ticker for _, ticker in stocks] == ["OLD", "B", "B ", "b", "Z"]
    assert_rows_equal(watchlist.symbols.select("stock_id", "symbol"), stocks[1:])
    assert_rows_equal(
        register_tickers(store, feeds.read("watchlist")).symbols,
        collect_rows(watchlist.symbols),
    )
    assert sorted(collect_rows(store.read("stocks"))) == stocks


def test_prices_load_incrementally_from_latest_fetch_without_updating_existing_rows(
    spark, tmp_path
):
    earlier_fetch_time = FETCHED_AT - dt.timedelta(1)
    bars = [make_bar("A", day, nan if day == DAYS[1] else 10.0) for day in DAYS]
    bars += [
        make_bar("A", dt.date(2024, 12, 29), 1.0),
        make_bar("A", dt.date(2025, 1, 6), 1.0, earlier_fetch_time),
        make_bar("A", None, 1.0, earlier_fetch_time),
    ]
    bars += [make_bar("VOID", DAYS[0], 1.0), make_bar("VOID", None, 1.0)]
    existing_row = (7, 1, key(DAYS[0]), None, 99.0, None, None)
    tables = {
        "stocks": [(1, "A")],
        "stock_prices": [existing_row],
        "watchlist": [(1, "A"), (2, "VOID")],
        "price_bars": bars,
    }
    store, feeds, watchlist = set_up_market(spark, tmp_path, **tables)
    for load_id, expected_days in (("1", DAYS[1:7]), ("2", DAYS[7:]), ("3", [])):
        ingest.ingest_prices(store, feeds.read("price_bars"), watchlist, load_id, AS_OF)
        batch_df = (
            store.table("stock_prices")
            .read_batch(load_id)
            .select("stock_id", "date", "close")
        )
        assert_rows_equal(
            batch_df,
            [(1, key(day), None if day == DAYS[1] else 10.0) for day in expected_days],
        )
    assert min(collect_rows(store.read("stock_prices"))) == existing_row


def test_backlog_matches_actual_number_of_loads(spark, tmp_path):
    bars = [
        make_bar("A", day, 1.0)
        for day, copies in zip(DAYS, (3, 1, 2, 2, 1))
        for _ in range(copies)
    ]
    bars += [make_bar("VOID", DAYS[0], 1.0), make_bar("VOID", None, 1.0)]
    store, feeds, watchlist = set_up_market(
        spark, tmp_path, watchlist=enumerate(["A", "VOID", "SILENT"]), price_bars=bars
    )
    assert_rows_equal(
        price_load_backlog(spark, store.root, quota=2),
        [
            ("A", False, 5, DAYS[0], 4),
            ("VOID", True, 1, DAYS[0], None),
            ("SILENT", False, 0, None, 0),
        ],
    )
    for load_id, expected_day_count in enumerate((1, 3, 4, 5)):
        ingest.ingest_prices(
            store, feeds.read("price_bars"), watchlist, str(load_id), AS_OF, quota=2
        )
        assert (
            len(set(collect_rows(store.read("stock_prices").select("date"))))
            == expected_day_count
        )


@pytest.mark.parametrize(
    ("quota", "on_error", "cents"),
    [
        (2, "stop", [100, 200]),
        (None, "stop", [100, 200, 300]),
        (9, "skip", [100, 200, 300, 400]),
        (5_000, "skip", [100, 200, 300, 400]),
        (0, "stop", []),
    ],
)
def test_dividend_quota_and_error_policy(spark, tmp_path, quota, on_error, cents):
    records = [
        {"date": "2025-05-02", "dividend": amount}
        for amount in (1, None, 2, 3, "n/a", 4)
    ]
    store, feeds, watchlist = set_up_market(
        spark,
        tmp_path,
        watchlist=[(1, "A")],
        dividend_responses=[make_response(1, "A", records)],
    )
    ingest.ingest_dividends(
        store, feeds.read("dividend_responses"), watchlist, "load", quota, on_error
    )
    assert [row[-1] for row in sorted(collect_rows(store.read("dividends")))] == cents


def test_negative_quota_raises_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        ingest.ingest_all(
            Store(spark, str(tmp_path)),
            None,
            create_df(spark, "watchlist", []),
            AS_OF,
            quota=-1,
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("quota", "owners"), [(2, "AABBCC"), (None, "AAABBC"), (0, "")]
)
def test_shared_article_is_attributed_to_first_symbol_with_remaining_quota(
    spark, tmp_path, quota, owners
):
    urls_by_symbol = {"A": "u1 u2 u3", "B": "u1 u3 u4 u5", "C": "u4 u3 u5 u6"}
    pages = [
        make_response(9 - n, symbol, [article(url) for url in urls.split()])
        for n, (symbol, urls) in enumerate(urls_by_symbol.items())
    ]
    store, feeds, watchlist = set_up_market(
        spark, tmp_path, watchlist=list(enumerate(urls_by_symbol)), news_responses=pages
    )
    ingest.ingest_news(store, feeds.read("news_responses"), watchlist, "load", quota)
    assert get_attributed_urls(store) == [
        (symbol, f"u{n}") for n, symbol in enumerate(owners, start=1)
    ]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return Feeds(spark, write_data_dir(tmp_path_factory.mktemp("feeds"), **FEEDS))


def load(spark, store_dir, feeds, load_id):
    store = Store(spark, str(store_dir))
    ingest.ingest_all(
        store, feeds, feeds.read("watchlist"), AS_OF, quota=2, load_id=load_id
    )
    return store


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, feeds):
    return load(spark, tmp_path_factory.mktemp("store"), feeds, "first")


def test_load_reports_inserted_and_rejected_counts(loaded, feeds):
    inserted_counts = {"prices": 2, "dividends": 1, "insider": 1, "news": 2}
    assert_rows_equal(
        inspection.load_counts(loaded, feeds.read("watchlist"), "first"),
        [
            row
            for feed, count in inserted_counts.items()
            for row in (("A", feed, 0, count), ("SILENT", feed, 0, 0))
        ],
    )
    reject_reasons = {
        "prices": "voided_by_null_ts",
        "dividends": "missing_date",
        "insider": "http_failed",
        "news": "duplicate_url",
    }
    assert_rows_equal(
        inspection.reject_counts(loaded, "first"),
        [(*reason, 1, 1) for reason in reject_reasons.items()],
    )


def test_inspection_reports_additions_since_snapshot_and_column_stats(
    spark, loaded, feeds, empty_market
):
    additions_df = inspection.additions_since(
        Store(spark, empty_market), loaded, feeds.read("watchlist")
    )
    assert_rows_equal(
        additions_df, [("A", 2, 1, 25, 1, 2, 2), ("SILENT", 0, 0, 0, 0, 0, 0)]
    )
    news_columns_df = (
        inspection.describe_store(loaded)
        .filter("table_name = 'news'")
        .drop("table_name")
    )
    assert_rows_equal(
        news_columns_df,
        [
            ("news_id", 1, "bigint", 2, 2),
            ("url", 2, "string", 2, 1),
            ("title", 3, "string", 2, 2),
        ],
    )


def test_second_load_is_incremental_for_prices_and_news_but_reappends_other_feeds(
    spark, tmp_path, loaded, feeds
):
    before = collect_store_rows(loaded)
    store = load(spark, loaded.copy_to(str(tmp_path)).root, feeds, "second")
    after = collect_store_rows(store)
    assert [len(rows) for rows in after.values()] == [2, 3, 2, 2, 4, 4]
    assert get_attributed_urls(store) == [
        ("A", None),
        ("A", "u1"),
        ("A", None),
        ("A", "u2"),
    ]
    for name, rows in after.items():
        assert rows[: len(before[name])] == before[name]
        assert len({row[0] for row in rows}) == len(rows)


def test_load_recovers_from_repeated_interruptions_and_is_idempotent(
    spark, tmp_path, loaded, feeds
):
    for uncommitted_tables in (
        ("quarantine", "insider_transactions"),
        ("news",),
        ("sentiments",),
    ):
        with stop_before_commit(*uncommitted_tables), pytest.raises(Stopped):
            load(spark, tmp_path, feeds, "first")
    interrupted_store = Store(spark, str(tmp_path))
    assert (
        interrupted_store.read("news").count(),
        interrupted_store.read("sentiments").count(),
    ) == (2, 0)

    recovered_store = load(spark, tmp_path, feeds, "first")
    assert collect_store_rows(recovered_store) == collect_store_rows(loaded)
    assert_rows_equal(
        recovered_store.quarantine.read(), collect_rows(loaded.quarantine.read())
    )
    files_before = sorted(tmp_path.rglob("*"))
    load(spark, tmp_path, feeds, "first")
    assert sorted(tmp_path.rglob("*")) == files_before


def test_next_load_backfills_sentiments_missing_after_interrupted_load(spark, tmp_path):
    store, feeds, watchlist = set_up_market(spark, tmp_path, **FEEDS)
    with stop_before_commit("sentiments"), pytest.raises(Stopped):
        ingest.ingest_news(
            store, feeds.read("news_responses"), watchlist, "abandoned", quota=2
        )
    ingest.ingest_news(store, feeds.read("news_responses"), watchlist, "next", quota=2)
    assert get_attributed_urls(store) == [
        ("A", None),
        ("A", "u1"),
        ("A", None),
        ("A", "u2"),
    ]


def test_unreadable_feed_does_not_block_other_feeds(spark, tmp_path):
    for name in FEEDS.keys() - {"news_responses"}:
        write_rows(tmp_path / "feeds" / f"{name}.parquet", name, FEEDS[name])
    with pytest.raises(FileNotFoundError, match="news_responses"):
        load(spark, tmp_path / "store", Feeds(spark, str(tmp_path / "feeds")), "first")
    assert [
        len(rows)
        for rows in collect_store_rows(Store(spark, str(tmp_path / "store"))).values()
    ] == [2, 2, 1, 1, 0, 0]


def test_load_counts_update_incrementally_and_recompute_after_rewrite(spark, tmp_path):
    store, feeds, watchlist = set_up_market(spark, tmp_path, stocks=[(1, "A")], **FEEDS)
    history_df = spark.range(1, 400_001, numPartitions=1).selectExpr(
        "id dividend_id", "hash(id) % 200 stock_id"
    )
    store.rewrite("dividends", history_df, "history", last_id=400_000)
    initial_count = history_df.filter("stock_id = 1").count()

    def load_and_measure_count_io(load_id: str) -> int:
        ingest.ingest_dividends(
            store, feeds.read("dividend_responses"), watchlist, load_id
        )
        return measure_io_bytes(
            spark, lambda: record_load_counts(store, "dividends", load_id)
        )[0]

    full_scan_bytes = load_and_measure_count_io("first")
    ingest.ingest_dividends(
        store, feeds.read("dividend_responses"), watchlist, "not tallied"
    )
    assert load_and_measure_count_io("second") < full_scan_bytes / 5
    maintenance.compact_store(store)
    load_and_measure_count_io("third")
    for load_id, count_before in {
        "first": initial_count,
        "second": initial_count + 2,
        "third": 2,
    }.items():
        assert_rows_equal(
            read_load_counts(store, "dividends", load_id).filter("stock_id = 1"),
            [(1, count_before, 1)],
        )
    with pytest.raises(LookupError):
        read_load_counts(store, "dividends", "not tallied")


def make_utc_bar(symbol: str, timestamp: str | None, close: float) -> tuple:
    return (
        symbol,
        FETCHED_AT,
        timestamp and dt.datetime.fromisoformat(timestamp),
        *[close] * 4,
        100,
    )


def test_batch_load_reads_exchange_time_zones_from_feed_directory(spark, tmp_path):
    bars = [make_utc_bar("A", "2025-06-01 15:00", 1.0)]
    store, _, watchlist = set_up_market(
        spark, tmp_path, watchlist=[(1, "A")], price_bars=bars
    )
    (tmp_path / "exchange_zones.csv").write_text("symbol,zone\nA,Asia/Tokyo\n")
    ingest.ingest_prices(
        store,
        Feeds(spark, store.root, utc_bars=True).read("price_bars"),
        watchlist,
        "load",
        AS_OF,
    )
    assert_rows_equal(store.read("stock_prices").select("date"), [(20250602,)])
