"""Tests for bulk loads, price revisions, compaction and the materialized price summary."""

import datetime as dt
import json
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FETCHED_AT,
    Stopped,
    assert_rows_equal,
    make_bar,
    get_data_file_mtimes,
    create_df,
    key,
    make_response,
    collect_rows,
    stop_before_commit,
    write_data_dir,
)
from tickerloom.operators.numbering import number_rows
from tickerloom.plans import maintenance, queries
from tickerloom.plans.price_summary import PriceSummary
from tickerloom.plans.watchlist import register_tickers
from tickerloom.sources import Store

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2025, 6, day) for day in (2, 3, 4))
EARLIER = FETCHED_AT - dt.timedelta(days=1)


def make_price_row(
    price_id: int, stock_id: int | None, day: dt.date, close: float | None
) -> tuple:
    return price_id, stock_id, key(day), close, close, close, close


def test_price_upsert_preserves_ids_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path
):
    existing_rows = [
        make_price_row(1, 1, MONDAY, None),
        make_price_row(2, 1, MONDAY, 7.0),
        make_price_row(3, 1, TUESDAY, 5.0),
        make_price_row(4, None, MONDAY, 1.0),
    ]
    store = Store(
        spark, write_data_dir(tmp_path, stocks=[(1, "A")], stock_prices=existing_rows)
    )
    incoming_bars = [make_bar("A", day, 5.0) for day in (MONDAY, TUESDAY, WEDNESDAY)]
    bars_df = create_df(
        spark,
        "price_bars",
        [
            *incoming_bars,
            make_bar("A", MONDAY, 9.0, EARLIER),
            make_bar("A", MONDAY, nan, hour=9),
            make_bar("B", MONDAY, 1.0),
        ],
    )

    with stop_before_commit("stock_prices"), pytest.raises(Stopped):
        maintenance.upsert_price_revisions(store, bars_df)
    assert_rows_equal(store.read("stock_prices"), existing_rows)

    changes_df = maintenance.upsert_price_revisions(store, bars_df)
    assert_rows_equal(
        changes_df.select("action", "old_price_id"), [("update", 1), ("insert", None)]
    )
    *retained_rows, inserted_row = sorted(collect_rows(store.read("stock_prices")))
    assert retained_rows == [make_price_row(1, 1, MONDAY, 5.0), *existing_rows[1:]]
    assert inserted_row == make_price_row(inserted_row[0], 1, WEDNESDAY, 5.0)
    assert 4 < inserted_row[0] <= store.last_id("stock_prices")

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert maintenance.upsert_price_revisions(store, bars_df).isEmpty()
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_upserting_one_bar_rewrites_only_its_month_partition(spark, tmp_path):
    existing_rows = [
        make_price_row(month, 1, dt.date(2025, month, 3), 1.0) for month in range(1, 7)
    ]
    store = Store(
        spark, write_data_dir(tmp_path, stocks=[(1, "A")], stock_prices=existing_rows)
    ).copy_to(f"{tmp_path}/own")
    table = store.table("stock_prices")
    mtimes_before = get_data_file_mtimes(table.path)
    incoming_bars = [
        make_bar("A", dt.date(2025, month, 3), 2.0 if month == 3 else 1.0)
        for month in range(1, 7)
    ]
    maintenance.upsert_price_revisions(
        store, create_df(spark, "price_bars", incoming_bars)
    )
    assert {
        Path(path).parent.name
        for path, _ in mtimes_before.items() ^ get_data_file_mtimes(table.path).items()
    } == {"month=202503"}
    assert sorted(pq.read_table(table.path)["close"].to_pylist()) == [1.0] * 5 + [2.0]


def test_plain_parquet_reader_sees_current_rows_after_each_job(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stocks=[(1, "A")],
        stock_prices=[
            make_price_row(1, 1, MONDAY, 1.0),
            make_price_row(2, 1, MONDAY, 16.0),
            make_price_row(3, 2, MONDAY, 32.0),
        ],
        dividends=[(1, 1, 20250502, 25)],
        watchlist=[(1, "A"), (2, "NEW")],
        price_bars=[make_bar("A", MONDAY, 2.0), make_bar("A", TUESDAY, 4.0)],
        dividend_responses=[
            make_response(1, "A", [{"date": "2025-05-02", "dividend": 0.25}])
        ],
    )
    stats_by_stage = {
        "load": (4, 53.0, 2),
        "revise": (4, 54.0, 2),
        "compact": (2, 6.0, 1),
    }
    unchanged_stats = [
        ("stocks", 2, None),
        ("news", 0, None),
        ("sentiments", 0, 0.0),
        ("insider_transactions", 0, 0.0),
    ]
    expected = [
        (stage, table, row_count, row_count, total)
        for stage, (price_count, close_sum, dividend_count) in stats_by_stage.items()
        for table, row_count, total in [
            ("stock_prices", price_count, close_sum),
            ("dividends", dividend_count, 25.0 * dividend_count),
            *unchanged_stats,
        ]
    ]
    assert_rows_equal(queries.maintain_store(spark, data_dir), expected)


def test_compaction_quarantines_orphans_recovers_from_interruption_and_never_reuses_ids(
    spark, tmp_path
):
    prices = [
        make_price_row(2, 1, MONDAY, None),
        make_price_row(5, 1, MONDAY, 7.0),
        make_price_row(6, 8, MONDAY, 1.0),
    ]
    dividends = [
        (1, 1, None, None),
        (2, 1, None, None),
        (3, 1, None, 0),
        (9, None, None, 0),
    ]
    data_dir = write_data_dir(
        tmp_path, stocks=[(1, "A")], stock_prices=prices, dividends=dividends
    )
    with stop_before_commit("dividends"), pytest.raises(Stopped):
        maintenance.compact_store(Store(spark, data_dir))
    store = Store(spark, data_dir)
    assert_rows_equal(store.read("dividends"), dividends)

    maintenance.compact_store(store)
    assert_rows_equal(store.read("stock_prices"), prices[:1])
    assert_rows_equal(store.read("dividends"), dividends[::2])
    quarantined_rows = collect_rows(store.quarantine.read().select("reason", "raw"))
    assert_rows_equal(
        [(reason, *json.loads(raw).values()) for reason, raw in quarantined_rows],
        [("unknown_stock", *prices[2]), ("unknown_stock", *dividends[3])],
    )
    files_before = sorted(tmp_path.rglob("*"))
    maintenance.compact_store(store)
    assert sorted(tmp_path.rglob("*")) == files_before
    store.append_rows(
        "dividends", number_rows(create_df(spark, "dividends", dividends[:1])), "later"
    )
    assert_rows_equal(
        store.table("dividends").read_batch("later").select("dividend_id"), [(10,)]
    )


def test_compacted_files_are_clustered_by_stock_and_year(
    spark, like_a_cluster, odd_market, tmp_path
):
    store = Store(spark, odd_market).copy_to(str(tmp_path))
    maintenance.compact_store(store)
    part_files = Path(store.table("dividends").path).rglob("part-*")
    rows_per_file = [
        collect_rows(pq.read_table(path, columns=["stock_id", "date"]).drop_null())
        for path in part_files
    ]
    stock_ids = [
        stock_id
        for rows in rows_per_file
        for stock_id in {stock_id for stock_id, _ in rows}
    ]
    assert len(rows_per_file) > 1 and len(stock_ids) == len(set(stock_ids))
    assert all(
        rows == sorted(rows, key=lambda row: (row[1] // 10_000, *row))
        for rows in rows_per_file
    )


def test_price_summary_merges_each_load_exactly_once(spark, tmp_path):
    stocks_df = create_df(spark, "stocks", [(1, "A"), (2, "B"), (3, "C")])
    first_batch = [
        make_price_row(1, 1, MONDAY, 2.0),
        make_price_row(2, 1, MONDAY, nan),
        make_price_row(3, 2, MONDAY, 5.0),
        make_price_row(4, 9, MONDAY, 1.0),
    ]
    second_batch = [
        make_price_row(5, 1, TUESDAY, -1.0),
        make_price_row(6, 1, TUESDAY, 8.0),
        make_price_row(7, 3, TUESDAY, 4.0),
    ]
    path = str(tmp_path / "summary")
    for load_id, rows in (
        ("1", first_batch),
        ("2", second_batch),
        ("2", second_batch),
        ("1", first_batch),
    ):
        PriceSummary(spark, path).refresh(
            create_df(spark, "stock_prices", rows), stocks_df, load_id
        )
    assert_rows_equal(
        PriceSummary(spark, path).read(),
        [
            ("A", 1, 3, 3.0, -1.0, 8.0),
            ("B", 1, 1, 5.0, 5.0, 5.0),
            ("C", 0, 1, 4.0, 4.0, 4.0),
        ],
    )


def test_price_summary_updates_after_appends_and_recomputes_after_rewrite(
    spark, tmp_path
):
    store = Store(
        spark,
        write_data_dir(
            tmp_path,
            stocks=[(1, "A")],
            stock_prices=[make_price_row(1, 1, MONDAY, 2.0)],
        ),
    )
    summary = PriceSummary(spark, str(tmp_path / "summary"))
    summary.catch_up(store)
    store.append_rows(
        "stock_prices",
        number_rows(
            create_df(spark, "stock_prices", [make_price_row(0, 1, MONDAY, 8.0)])
        ),
        "load",
    )
    for _ in range(2):
        summary.catch_up(store)
        assert_rows_equal(summary.read(), [("A", 1, 2, 5.0, 2.0, 8.0)])
    maintenance.compact_store(store)
    summary.catch_up(store)
    assert_rows_equal(summary.read(), [("A", 0, 1, 2.0, 2.0, 2.0)])
