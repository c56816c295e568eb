"""Test that archiving, ticker merges and store merges recover when interrupted between writes and rerun."""

import json
from collections.abc import Callable

import pytest

from tests.support import (
    Stopped,
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    stop_before_commit,
    write_data_dir,
)
from tickerloom.plans import reorganise
from tickerloom.sources import Store


def run_with_interruptions(
    job: Callable[[], object], data_dir, *tables_to_interrupt: str
) -> None:
    for table in tables_to_interrupt:
        with stop_before_commit(table), pytest.raises(Stopped):
            job()
    job()
    mtimes_before_rerun = get_data_file_mtimes(data_dir)
    job()
    assert get_data_file_mtimes(data_dir) == mtimes_before_rerun


def quarantined_keys(store: Store) -> list[tuple]:
    quarantined_rows = collect_rows(
        store.quarantine.read().select("source", "reason", "raw")
    )
    return [
        (source, reason, next(iter(json.loads(raw).values())))
        for source, reason, raw in quarantined_rows
    ]


def test_archiving_moves_unwatched_stock_and_its_unshared_rows(
    spark, tmp_path, monkeypatch
):
    news = [
        (1, "own", "t"),
        (2, "shared", "t"),
        (3, "with an orphan", "t"),
        (4, "uncited", "t"),
    ]
    sentiments = [
        (1, 1, 9, 0.1),
        (2, 2, 9, 0.2),
        (3, 3, 9, 0.3),
        (4, 2, 1, 0.4),
        (5, 3, None, 0.5),
    ]
    dividends = [(1, 1, None, 5), (2, 7, None, 5), (3, 9, None, 5), (4, 9, None, 5)]
    data_dir = write_data_dir(
        tmp_path / "store",
        stocks=[(1, "A"), (9, "a")],
        news=news,
        sentiments=sentiments,
        dividends=dividends,
    )
    original_rewrite = reorganise._rewrite

    def run_archive() -> None:
        stores = Store(spark, data_dir), Store(spark, str(tmp_path / "archive"))
        reorganise.archive_unwatched_stocks(
            *stores, create_df(spark, "watchlist", [(1, "A"), (2, "A")])
        )

    def rewrite_or_fail_on_dividends(store: Store, name: str, *args) -> None:
        if name == "dividends":
            raise Stopped(name)
        original_rewrite(store, name, *args)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(reorganise, "_rewrite", rewrite_or_fail_on_dividends)
        run_archive()
    run_with_interruptions(run_archive, tmp_path)

    store = Store(spark, data_dir)
    archive_store = Store(spark, str(tmp_path / "archive"))
    for name, retained_rows, archived_rows in [
        ("stocks", [(1, "A")], [(9, "a")]),
        ("news", news[1:], news[:3]),
        ("sentiments", sentiments[3:], sentiments[:3]),
        ("dividends", dividends[:2], dividends[2:]),
    ]:
        assert_rows_equal(store.read(name), retained_rows)
        assert_rows_equal(archive_store.read(name), archived_rows)
    assert (store.last_id("stocks"), store.last_id("dividends")) == (9, 4)


def test_ticker_merge_keeps_canonical_rows_and_deduplicates_merged_rows(
    spark, tmp_path
):
    stocks = [
        (1, "abc"),
        (2, " ABC"),
        (3, "ABC"),
        (4, "de"),
        (5, "De"),
        (6, "é"),
        (7, "É"),
    ]
    dividends = [(1, 1, None, 5), (2, 3, None, 5), (3, 3, None, 5)]
    dividends += [(4, 2, 1, 6), (5, 1, 1, 6), (6, 5, 1, 6), (7, 99, 1, 6)]
    data_dir = write_data_dir(tmp_path, stocks=stocks, dividends=dividends)
    run_with_interruptions(
        lambda: reorganise.merge_mistyped_tickers(Store(spark, data_dir)),
        data_dir,
        "dividends",
        "stocks",
    )

    store = Store(spark, data_dir)
    assert_rows_equal(store.read("stocks"), [(3, "ABC"), (4, "de"), (6, "é"), (7, "É")])
    assert_rows_equal(
        store.read("dividends").select("dividend_id", "stock_id"),
        [(2, 3), (3, 3), (4, 3), (6, 4), (7, 99)],
    )
    assert_rows_equal(
        quarantined_keys(store),
        [("dividends", "repeats_merged_stock", key) for key in (1, 5)],
    )


def test_store_merge_remaps_foreign_keys_and_skips_existing_rows(spark, tmp_path):
    source_dir = write_data_dir(
        tmp_path / "source",
        stocks=[(1, "B"), (2, "A")],
        news=[(1, None, "no url"), (2, "held", "other title"), (3, "new", "t")],
        sentiments=[
            (1, 2, 2, 0.9),
            (2, 2, 1, 0.2),
            (3, 1, 2, 0.3),
            (4, 3, 1, 0.4),
            (5, 8, 1, 0.5),
        ],
        dividends=[(1, 2, None, 5), (2, 1, None, 5), (3, 1, None, 5), (4, 7, None, 5)],
    )
    target_dir = write_data_dir(
        tmp_path / "target",
        stocks=[(1, "A")],
        news=[(1, "held", "t"), (2, None, "own")],
        sentiments=[(1, 1, 1, 0.1)],
        dividends=[(1, 1, None, 5)],
    )
    run_with_interruptions(
        lambda: reorganise.merge_stores(
            Store(spark, source_dir), Store(spark, target_dir), "merge"
        ),
        tmp_path,
        "sentiments",
    )

    store = Store(spark, target_dir)
    assert_rows_equal(
        store.sql_query(
            "SELECT ticker, url, sentiment FROM sentiments NATURAL JOIN stocks NATURAL JOIN news"
        ),
        [("A", "held", 0.1), ("B", "held", 0.2), ("A", None, 0.3), ("B", "new", 0.4)],
    )
    assert_rows_equal(
        store.sql_query(
            "SELECT dividend_id, ticker FROM dividends NATURAL JOIN stocks"
        ),
        enumerate("ABB", 1),
    )
    assert store.read("news").count() == 4
    assert_rows_equal(
        quarantined_keys(store),
        [("dividends", "unknown_stock", 4), ("sentiments", "unknown_news", 5)],
    )
    assert not get_data_file_mtimes(source_dir)
