"""Tests for streaming jobs with late data, duplicate input and failures between writes."""

import datetime as dt
import gc
import random
from hashlib import md5

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FETCHED_AT,
    Stopped,
    article,
    assert_matches_sql,
    assert_query_matches_sql,
    assert_rows_equal,
    make_bar,
    measure_io_bytes,
    get_data_file_mtimes,
    create_df,
    key,
    make_response,
    collect_rows,
    stop_before_commit,
    weekdays,
    write_data_dir,
    write_rows,
)
from tickerloom.plans.ingest import ingest_news
from tickerloom.plans.watchlist import register_tickers
from tickerloom.sources import Feeds, Store
from tickerloom.sources.feed_files import stream_feed
from tickerloom.streaming.insiders import LargeTradeAlerts
from tickerloom.streaming.news import NewsIngest, NewsWithPrices, WeeklySentiment
from tickerloom.streaming.outages import FeedOutages
from tickerloom.streaming.prices import MovingAverage, PriceIngest, TrendSignals
from tickerloom.streaming.queries import stream_trend_signals
from tickerloom.streaming.replay import replay
from tickerloom.streaming.sql import (
    STREAM_FEED_OUTAGES_SQL,
    STREAM_MOVING_AVERAGE_SQL,
    STREAM_NEWS_WITH_PRICES_SQL,
    STREAM_TREND_SIGNALS_SQL,
)
from tickerloom.streaming.state import compact_state_per_key, state_settings

DAYS = weekdays(dt.date(2025, 6, 2), 5)
EARLIER = FETCHED_AT - dt.timedelta(1)
LATER = FETCHED_AT + dt.timedelta(1)


def make_story(url: str | None, day: dt.date, *entities: tuple) -> dict:
    return article(url, *entities, published_at=f"{day}T12:00:00Z")


@pytest.fixture
def stream(spark, tmp_path):
    """Return a runner that restarts a streaming job for each input batch.

    On the last batch, the runner injects a failure before the commit to `failing_table`, then resumes the job.
    """

    def run(make_job, *batches: dict, failing_table: str):
        def resume():
            job = make_job(str(tmp_path / "job"))
            for feed in job.feeds:
                (tmp_path / feed).mkdir(exist_ok=True)
            job.start(
                *(stream_feed(spark, feed, str(tmp_path / feed)) for feed in job.feeds)
            ).wait()
            return job

        for batch_number, batch in enumerate(batches, start=1):
            for feed, rows in batch.items():
                write_rows(tmp_path / feed / f"{batch_number}.parquet", feed, rows)
            if batch_number < len(batches):
                resume()
        with stop_before_commit(failing_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            resume()
        return resume()

    return run


def generate_delivery(symbol_ids: range) -> dict[str, list]:
    """Generate one unique symbol per ID, each with a price bar, an article, a large trade and a failed request."""
    symbols = {
        symbol_id: md5(str(symbol_id).encode()).hexdigest() for symbol_id in symbol_ids
    }
    trade = {
        "filingDate": f"{DAYS[1]}",
        "transactionDate": f"{DAYS[0]}",
        "transactionPrice": 250,
        "change": 1_000,
    }
    return {
        "price_bars": [
            make_bar(symbol, DAYS[1], 1.0 + n) for n, symbol in symbols.items()
        ],
        "news_responses": [
            make_response(n, symbol, [make_story(symbol, DAYS[0], (symbol, 0.5))])
            for n, symbol in symbols.items()
        ],
        "insider_responses": [
            make_response(n, symbol, [trade]) for n, symbol in symbols.items()
        ],
        "dividend_responses": [
            make_response(n, symbol, None, status=500) for n, symbol in symbols.items()
        ],
    }


@pytest.mark.parametrize(
    "kind",
    [
        PriceIngest,
        MovingAverage,
        LargeTradeAlerts,
        WeeklySentiment,
        NewsWithPrices,
        FeedOutages,
    ],
)
def test_batch_io_is_independent_of_history_size_and_duplicates_write_no_data(
    spark, configure, tmp_path, kind
):
    configure("spark.sql.shuffle.partitions", 2)
    watchlist = create_df(
        spark,
        "watchlist",
        enumerate(row[0] for row in generate_delivery(range(5_200))["price_bars"]),
    )
    job = kind(spark, str(tmp_path / "job"), *[watchlist] * (kind is PriceIngest))
    for feed in job.feeds:
        (tmp_path / feed).mkdir()
    streams = [stream_feed(spark, feed, str(tmp_path / feed)) for feed in job.feeds]
    running_job = job.start(*streams, processingTime="50 milliseconds")

    def process_batch(
        file_name: str, symbol_ids: range, feeds: tuple = job.feeds
    ) -> None:
        for feed in feeds:
            write_rows(tmp_path / "arriving", feed, generate_delivery(symbol_ids)[feed])
            (tmp_path / "arriving").rename(tmp_path / feed / file_name)
            for query in running_job.queries:
                query.processAllAvailable()

    try:
        process_batch("history", range(500))
        small_history_io = measure_io_bytes(
            spark, lambda: process_batch("early", range(500, 600))
        )
        process_batch("more history", range(600, 5_100))
        large_history_io = measure_io_bytes(
            spark, lambda: process_batch("late", range(5_100, 5_200))
        )
        mtimes = get_data_file_mtimes(job.folder)
        # Resend only successful responses, since a repeated failed request counts as a new failure.
        process_batch(
            "repeat",
            range(5_100, 5_200),
            tuple(feed for feed in job.feeds if feed != "dividend_responses"),
        )
    finally:
        running_job.stop()
    assert (
        large_history_io[0] < 1.25 * small_history_io[0]
        and large_history_io[1] < 1.25 * small_history_io[1]
    )
    assert get_data_file_mtimes(job.folder) == mtimes
    assert job.read().select("symbol").distinct().count() == 5_200


def test_small_batches_are_compacted_and_consolidated_table_reads_as_plain_parquet(
    spark, stream, monkeypatch
):
    monkeypatch.setattr("tickerloom.plans.tidy.MAX_BATCHES", 2)
    fetch_times = [FETCHED_AT + dt.timedelta(hours=hours) for hours in range(4)]
    batches = [
        [make_bar("A", day, float(n), ts) for day in (DAYS[n], DAYS[4], None)]
        for n, ts in enumerate(fetch_times)
    ]
    job = stream(
        lambda job_dir: PriceIngest(
            spark, job_dir, create_df(spark, "watchlist", [(1, "A")])
        ),
        *({"price_bars": bars} for bars in batches),
        failing_table="bars",
    )
    assert (
        max(len(table.batches()) for table in (job.result.table, job.store.quarantine))
        <= 2
    )
    assert_rows_equal(
        job.store.quarantine.read().select("fetched_at"), zip(fetch_times)
    )
    job.result.consolidate()
    arrow_table = pq.read_table(job.result.table.path, columns=["date", "close"])
    assert_rows_equal(
        collect_rows(arrow_table), zip(map(key, DAYS), [0.0, 1.0, 2.0, 3.0, 3.0])
    )


def test_batch_retried_after_write_is_counted_once(spark, tmp_path, monkeypatch):
    job = WeeklySentiment(spark, str(tmp_path / "job"), window_days=1)
    input_dir = tmp_path / "inbox"

    def process_batch(batch_number: int, *urls: str) -> None:
        articles = [make_story(url, DAYS[0], ("A", 1.0)) for url in urls]
        write_rows(
            input_dir / f"{batch_number}.parquet",
            "news_responses",
            [make_response(batch_number, "A", articles)],
        )
        job.start(stream_feed(spark, "news_responses", str(input_dir))).wait()

    def apply_then_fail(changes, batch_id: int) -> None:
        WeeklySentiment.apply(job, changes, batch_id)
        raise Stopped

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patcher.setattr(job, "apply", apply_then_fail)
        process_batch(1, "u1")
    process_batch(2, "u1", "u2")
    assert_rows_equal(job.read(), [("A", DAYS[0], 2, 1.0)])


def test_hot_key_is_preaggregated_before_shuffle_and_uses_one_state_row(
    spark, tmp_path
):
    rng = random.Random(1)
    days = weekdays(dt.date(2025, 1, 1), 100)
    bars = [
        make_bar(
            "HOT", rng.choice(days), rng.random(), FETCHED_AT + dt.timedelta(seconds=n)
        )
        for n in range(30_000)
    ]
    data_dir = write_data_dir(tmp_path / "feeds", price_bars=bars)
    write_rows(tmp_path / "inbox" / "1.parquet", "price_bars", bars)
    job = MovingAverage(spark, str(tmp_path / "job"))
    running_job = job.start(stream_feed(spark, "price_bars", str(tmp_path / "inbox")))
    running_job.wait()
    plan = running_job.queries[0]._jsq.explainInternal(False)
    assert plan.index("WithState") < plan.index("Exchange") < plan.index("MapInArrow")
    assert running_job.queries[0].lastProgress.stateOperators[0].numRowsUpdated == 1
    assert_matches_sql(job.read(), data_dir, STREAM_MOVING_AVERAGE_SQL)


def test_worker_releases_dataframes_for_changed_and_unchanged_keys(spark, tmp_path):
    num_keys = 3_400
    num_changed_keys = 1_200
    log_path = tmp_path / "frames"

    def filter_rows_and_log_dataframe_count(row_keys, rows):
        if len(rows) > 1:
            return row_keys, rows
        if rows.id[0] % 200 == 199:
            with log_path.open("a") as log_file:
                print(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                    file=log_file,
                )
        return row_keys[rows.id < num_changed_keys], rows[rows.id < num_changed_keys]

    input_dir = str(tmp_path / "inbox")
    change_counts = []
    spark.range(num_keys, numPartitions=1).selectExpr(
        "lpad(id, 4, '0') AS name", "id"
    ).write.parquet(input_dir)
    stream_df = spark.readStream.schema("name STRING, id BIGINT").parquet(input_dir)
    writer = compact_state_per_key(
        stream_df, "name", filter_rows_and_log_dataframe_count
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda changes, _: change_counts.append(changes.count())
    )
    with state_settings(spark, str(tmp_path), partitions=1):
        query = writer.start(
            outputMode="update", checkpointLocation=str(tmp_path / "progress")
        )
    query.awaitTermination()
    assert change_counts == [num_changed_keys]
    assert max(map(int, log_path.read_text().split())) < 2_100


def test_outages_are_independent_of_arrival_order_and_session_time_zone(
    spark, configure, tmp_path
):
    configure("spark.sql.session.timeZone", "America/New_York")
    rng = random.Random(2)
    dst_transition = dt.datetime(2025, 3, 9, 2, 30, 0, 1)
    fetch_times = (
        dst_transition + dt.timedelta(hours=12 * rng.randint(-40, 40))
        for _ in range(90)
    )
    failures = [
        make_response(n, rng.choice(["A", "A:B", ""]), None, status=None, at=ts)
        for n, ts in enumerate(fetch_times)
    ]
    data_dir = write_data_dir(tmp_path / "feeds", news_responses=failures)
    result = replay(
        FeedOutages(spark, str(tmp_path / "job")),
        Feeds(spark, data_dir),
        str(tmp_path / "inbox"),
        4,
    )
    assert_matches_sql(result, data_dir, STREAM_FEED_OUTAGES_SQL)


def test_news_stream_continues_after_batch_load(spark, tmp_path):
    data_dir = write_data_dir(tmp_path)
    watchlist = create_df(spark, "watchlist", [(1, "A")])
    first_microbatch_df, batch_load_df, second_microbatch_df = (
        create_df(
            spark,
            "news_responses",
            [make_response(n, "A", [article(f"u{n}"), article(f"u{n + 1}")])],
        )
        for n in range(3)
    )
    job = NewsIngest(Store(spark, data_dir), watchlist)
    job.apply(job.prepare(first_microbatch_df), 0)
    store = Store(spark, data_dir)
    ingest_news(store, batch_load_df, register_tickers(store, watchlist), "load")
    job.apply(job.prepare(second_microbatch_df), 1)
    assert_rows_equal(job.read().select("url"), [("u0",), ("u1",), ("u3",)])
    assert (
        job.store.read("news").join(job.store.read("sentiments"), "news_id").count()
        == 4
    )


def test_late_stale_fetch_does_not_overwrite_newer_bar(spark, stream):
    job = stream(
        lambda job_dir: PriceIngest(
            spark, job_dir, create_df(spark, "watchlist", [(1, "A"), (2, "A")])
        ),
        {
            "price_bars": [
                make_bar("A", DAYS[0], 2.0),
                make_bar("A", DAYS[1], 2.0),
                make_bar("B", DAYS[0], 1.0),
            ]
        },
        {
            "price_bars": [
                make_bar("A", DAYS[0], 9.0, EARLIER),
                make_bar("A", DAYS[1], None, LATER),
                make_bar("A", None, 1.0),
            ]
        },
        failing_table="bars",
    )
    assert_rows_equal(
        job.read().select("symbol", "date", "close"),
        [("A", key(DAYS[0]), 2.0), ("A", key(DAYS[1]), None)],
    )
    assert_rows_equal(
        job.store.quarantine.read().select("symbol", "reason"), [("A", "no_ts")]
    )


def test_moving_average_includes_corrections_and_late_data(spark, stream):
    job = stream(
        lambda job_dir: MovingAverage(spark, job_dir, days=3),
        {
            "price_bars": [make_bar("A", DAYS[n], float(n)) for n in (0, 1, 2, 4)]
            + [make_bar("SHORT", DAYS[0], 1.0)]
        },
        {
            "price_bars": [
                make_bar("A", DAYS[3], 3.0, EARLIER),
                make_bar("A", DAYS[2], 99.0, EARLIER),
                make_bar("A", DAYS[4], 7.0, LATER),
            ]
        },
        failing_table="averages",
    )
    assert_rows_equal(
        job.read(), [("A", DAYS[4], 7.0, 4.0), ("SHORT", DAYS[0], 1.0, None)]
    )


def test_large_trade_alerts_are_deduplicated(spark, stream):
    def make_filing(change: int, shares_held: int = 0) -> dict:
        dates = {"filingDate": f"{DAYS[1]}", "transactionDate": f"{DAYS[0]}"}
        return {
            **dates,
            "transactionPrice": "250",
            "share": shares_held,
            "change": change,
        }

    job = stream(
        lambda job_dir: LargeTradeAlerts(spark, job_dir),
        {
            "insider_responses": [
                make_response(
                    1, "A", [make_filing(-1000), make_filing(-1000), make_filing(999)]
                )
            ]
        },
        {
            "insider_responses": [
                make_response(
                    2, "A", [None, make_filing(-1000, shares_held=5), make_filing(1000)]
                )
            ]
        },
        failing_table="alerts",
    )
    assert_rows_equal(
        job.read(),
        [
            ("A", DAYS[1], DAYS[0], 25_000, change, 250_000.0)
            for change in (-1000, 1000)
        ],
    )


def test_news_ingest_writes_articles_and_sentiments_exactly_once(
    spark, stream, tmp_path
):
    write_data_dir(tmp_path / "job", news=[(7, "old", "Stored")])
    job = stream(
        lambda job_dir: NewsIngest(
            Store(spark, job_dir), create_df(spark, "watchlist", [(1, "B"), (2, "A")])
        ),
        {
            "news_responses": [
                make_response(
                    1,
                    "A",
                    [article("old"), article("u1", ("A", 0.5)), article(None)],
                    page=9,
                )
            ]
        },
        {
            "news_responses": [
                make_response(
                    2, "B", [article("u1"), article("u2", ("B", 1.0)), article(None)]
                )
            ]
        },
        failing_table="sentiments",
    )
    expected = [("A", "u1", 0.5), ("A", None, 0.0), ("B", "u2", 1.0), ("B", None, 0.0)]
    assert_rows_equal(
        job.read().where("news_id > 7").select("ticker", "url", "sentiment"), expected
    )
    assert (job.store.read("news").count(), job.store.read("sentiments").count()) == (
        5,
        4,
    )


def test_sentiment_windows_count_late_article_once(spark, stream):
    job = stream(
        lambda job_dir: WeeklySentiment(spark, job_dir, window_days=2),
        {
            "news_responses": [
                make_response(
                    1,
                    "A",
                    [
                        make_story("u1", DAYS[2], ("A", 1.0)),
                        article("undated", ("A", 1.0)),
                    ],
                )
            ]
        },
        {
            "news_responses": [
                make_response(
                    2,
                    "A",
                    [
                        make_story(url, DAYS[1], ("A", 0.5), ("A", -0.5))
                        for url in ("u1", "u2", "undated")
                    ],
                )
            ]
        },
        failing_table="windows",
    )
    assert_rows_equal(
        job.read(),
        [("A", DAYS[0], 1, 0.0), ("A", DAYS[1], 2, 0.5), ("A", DAYS[2], 1, 1.0)],
    )


def test_news_price_join_is_independent_of_arrival_order(spark, stream):
    job = stream(
        lambda job_dir: NewsWithPrices(spark, job_dir),
        {
            "news_responses": [
                make_response(
                    1, "A", [make_story("u1", DAYS[0], ("A", None), ("NEVER", 1.0))]
                )
            ],
            "price_bars": [
                make_bar("A", DAYS[0], 1.0),
                make_bar("A", DAYS[3], 4.0),
                make_bar("B", DAYS[2], 8.0),
            ],
        },
        {"price_bars": [make_bar("A", DAYS[1], 2.0, EARLIER)]},
        {
            "news_responses": [
                make_response(
                    2,
                    "B",
                    [
                        make_story("u2", DAYS[0], ("B", 0.1)),
                        make_story("u1", DAYS[0], ("B", 0.1)),
                    ],
                )
            ],
            "price_bars": [make_bar("A", DAYS[1], 1.5)],
        },
        failing_table="matches",
    )
    assert_rows_equal(
        job.read(),
        [("u1", "A", DAYS[0], DAYS[1], 1.5), ("u2", "B", DAYS[0], DAYS[2], 8.0)],
    )


def test_news_price_join_compacts_state_and_matches_across_time_buckets(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 2)
    days = [dt.date(1969, 11, 1) + dt.timedelta(n) for n in range(130)]
    bars = [
        make_bar(symbol, day, float(n))
        for symbol, step in (("A", 1), ("B", 7))
        for n, day in enumerate(days[::step])
    ]
    news = [
        make_response(
            1, "A", [make_story(f"u{day}", day, ("A", 0.1), ("B", 0.1)) for day in days]
        )
    ]
    feeds = {"news_responses": news, "price_bars": bars}
    for feed, rows in feeds.items():
        write_rows(tmp_path / feed / "1.parquet", feed, rows)
    job = NewsWithPrices(spark, str(tmp_path / "job"))
    running_job = job.start(
        *(stream_feed(spark, feed, str(tmp_path / feed)) for feed in job.feeds)
    )
    running_job.wait()
    num_mentions = 2 * len(days)
    assert running_job.queries[-1].lastProgress.stateOperators[
        0
    ].numRowsUpdated < num_mentions + len(bars)
    assert_matches_sql(
        job.read(),
        write_data_dir(tmp_path / "feeds", **feeds),
        STREAM_NEWS_WITH_PRICES_SQL,
    )


def test_late_failure_merges_adjacent_outages(spark, stream):
    fetch_times = [FETCHED_AT + dt.timedelta(hours=hours) for hours in (0, 36, 72)]
    next_outage_start = fetch_times[2] + dt.timedelta(hours=36, microseconds=1)
    failures = [
        make_response(n, "A", None, status=None, at=ts)
        for n, ts in enumerate([*fetch_times, next_outage_start])
    ]
    job = stream(
        lambda job_dir: FeedOutages(spark, job_dir),
        {
            "news_responses": [failures[0], failures[2], failures[3]],
            "insider_responses": [failures[1]],
        },
        {"news_responses": [failures[1], make_response(9, "A", [], at=fetch_times[1])]},
        failing_table="outages",
    )
    expected = [
        ("news", "A", fetch_times[0], fetch_times[2], 3),
        ("news", "A", next_outage_start, next_outage_start, 1),
        ("insider", "A", fetch_times[1], fetch_times[1], 1),
    ]
    assert_rows_equal(job.read(), expected)


@pytest.mark.parametrize(
    ("market", "instalments"),
    [("odd_market", 1), ("odd_market", 5), ("empty_market", 2)],
)
def test_replay_result_is_independent_of_batch_count(
    spark, request, tmp_path, market, instalments
):
    data_dir = request.getfixturevalue(market)
    job = NewsWithPrices(spark, str(tmp_path / "job"))
    result = replay(job, Feeds(spark, data_dir), str(tmp_path / "inbox"), instalments)
    assert_matches_sql(result, data_dir, STREAM_NEWS_WITH_PRICES_SQL)


def test_trend_signals_update_on_late_data_and_reject_changed_window_sizes(
    spark, configure, stream, tmp_path
):
    configure("spark.sql.shuffle.partitions", 2)
    closes = {
        "CORRECTED": [9.0, 6.0, 3.0, 12.0],
        "FLAT": [0.1] * 4,
        "YOUNG": [5.0, None],
    }
    initial_bars = [
        make_bar(symbol, day, close)
        for symbol, history in closes.items()
        for day, close in zip(DAYS, history)
    ]
    initial_bars += [
        make_bar("GAP", DAYS[i], close) for i, close in ((0, 3.0), (1, 6.0), (3, 9.0))
    ]
    late_bars = [
        make_bar("CORRECTED", DAYS[3], 3.0, LATER),
        make_bar("GAP", DAYS[2], 3.0, EARLIER),
    ]
    late_bars.append(make_bar("FLAT", DAYS[3], 7.0, EARLIER))
    job = stream(
        lambda job_dir: TrendSignals(spark, job_dir, short_days=1, long_days=3),
        {"price_bars": initial_bars},
        {"price_bars": late_bars},
        failing_table="signals",
    )
    initial_signals = job.result.table.read_batch("0").select(
        "symbol", "trend", "previous_trend"
    )
    assert {("CORRECTED", "up", "down"), ("GAP", "up", None)} <= set(
        collect_rows(initial_signals)
    )
    expected = [
        ("CORRECTED", DAYS[3], 3.0, 3.0, 4.0, "down", "down"),
        ("GAP", DAYS[3], 9.0, 9.0, 6.0, "up", "down"),
        ("FLAT", DAYS[3], 0.1, 0.1, 0.1, "level", "level"),
        ("YOUNG", DAYS[0], 5.0, 5.0, None, None, None),
    ]
    assert_rows_equal(job.read(), expected)
    for incompatible_job in (
        TrendSignals(spark, job.folder, short_days=1, long_days=4),
        MovingAverage(spark, job.folder),
    ):
        with pytest.raises(ValueError, match="take a new folder"):
            incompatible_job.start(
                stream_feed(spark, "price_bars", str(tmp_path / "price_bars"))
            )


def test_trend_signals_match_sql_windows_over_full_history(
    spark, small_market, odd_market, empty_market
):
    markets = [small_market, odd_market, empty_market]
    assert_query_matches_sql(
        spark, stream_trend_signals, STREAM_TREND_SIGNALS_SQL, markets
    )
