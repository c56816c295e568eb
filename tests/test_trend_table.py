"""Tests that a trend table's moving averages stay consistent with the store after appends, rewrites and failures."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from tests.support import (
    Stopped,
    assert_rows_equal,
    get_all_mtimes,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    stop_before_commit,
    write_data_dir,
)
from tickerloom.operators.numbering import ROW_NO, NumberedRows
from tickerloom.plans import trend_table
from tickerloom.plans.trend_table import TrendTable
from tickerloom.sources import Store
from tickerloom.sources.files import Files

STOCKS = [(1, "HOT"), (2, "WARM"), (3, "CALM"), (4, "NEW")]
WINDOW_ROWS = 5


def make_price_row(
    price_id: int, stock_id: int | None, day: int, close: float | None
) -> tuple:
    return price_id, stock_id, 20250100 + day, None, close, None, None


def append(store: Store, batch_id: str, rows: list[tuple]) -> None:
    """Simulate a load by appending (stock_id, day of January, close) rows to `stock_prices`."""
    prices_df = create_df(
        store.spark,
        "stock_prices",
        [make_price_row(i, *row) for i, row in enumerate(rows, 1)],
    )
    store.append_rows(
        "stock_prices",
        NumberedRows(prices_df.withColumnRenamed("price_id", ROW_NO), len(rows)),
        batch_id,
    )


def assert_matches_store(table: TrendTable, store: Store) -> None:
    tickers = dict(collect_rows(store.read("stocks")))
    closes = defaultdict(list)
    expected = []
    prices_df = store.read("stock_prices").select(
        "date", "price_id", "stock_id", "close"
    )
    for date, price_id, stock_id, close in sorted(collect_rows(prices_df)):
        if stock_id in tickers and date <= 20250131:
            closes[stock_id].append(close)
            window = [
                value for value in closes[stock_id][-WINDOW_ROWS:] if value is not None
            ]
            expected.append(
                (
                    price_id,
                    tickers[stock_id],
                    sum(window) / WINDOW_ROWS if len(window) == WINDOW_ROWS else None,
                )
            )
    assert_rows_equal(
        table.trend_series(WINDOW_ROWS).select("price_id", "ticker", "moving_avg"),
        expected,
    )


def set_up_trend_table(
    spark, data_dir, prices: list[tuple]
) -> tuple[TrendTable, Store]:
    price_rows = [make_price_row(i, *row) for i, row in enumerate(prices, 1)]
    store = Store(
        spark, write_data_dir(data_dir, stocks=STOCKS, stock_prices=price_rows)
    )
    table = TrendTable(spark, str(data_dir / "trend"))
    assert (
        table.refresh(store, buckets=4, longest_average=WINDOW_ROWS, block_rows=30)
        == "built"
    )
    return table, store


def test_refresh_adds_late_data_to_hot_key_blocks_without_rewriting_files(
    spark, tmp_path, capsys
):
    rng = random.Random(1)
    # HOT's January 15 rows fill entire blocks. WARM's first block has two rows, so its second gets a partial lookback.
    stock_days = (
        [(1, rng.randint(3, 28)) for _ in range(107)]
        + [(1, 15)] * 70
        + [(2, 5 + n // 2) for n in range(40)]
    )
    table, store = set_up_trend_table(
        spark,
        tmp_path,
        [(*stock_day, rng.random()) for stock_day in [*stock_days, (3, 9), (3, 10)]],
    )
    initial_mtimes = get_data_file_mtimes(tmp_path / "trend")
    for batch_id, new_days in (("all", range(1, 33)), ("some", (1, 5, 6, 15, 31))):
        rows = [
            (stock_id, day, rng.random())
            for stock_id in (1, 2, 3, 4, 99, None)
            for day in new_days
        ]
        append(store, batch_id, [*rows, (1, 20, None)])
        assert table.refresh(store) == "extended"
        assert_matches_store(table, store)
    assert table.refresh(store) == "current"
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path / "trend").items()
    table.trend_series(WINDOW_ROWS).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_refresh_rebuilds_when_incremental_update_would_be_incorrect_or_slow(
    spark, tmp_path, monkeypatch
):
    table, store = set_up_trend_table(
        spark, tmp_path, [(3, day, float(day)) for day in range(1, 9)]
    )
    append(store, "turns-hot", [(3, 1 + n % 31, float(n)) for n in range(90)])
    assert table.refresh(store) == "built"
    store.rewrite("stocks", create_df(spark, "stocks", [(3, "RENAMED")]), "renamed")
    assert table.refresh(store) == "built"
    monkeypatch.setattr(trend_table, "MAX_ADDITIONS", 0)
    append(store, "one-too-many", [(3, 4, 1.0)])
    assert table.refresh(store) == "built"
    assert_matches_store(table, store)
    assert len(list((tmp_path / "trend.history").iterdir())) == 3
    with pytest.raises(FileNotFoundError, match="no trend table"):
        TrendTable(spark, store.root).refresh(store)


def test_interrupted_load_or_refresh_causes_no_data_loss_or_duplicates(spark, tmp_path):
    table, store = set_up_trend_table(spark, tmp_path, [])
    rows = [(1, day, float(day)) for day in range(1, 9)]
    with pytest.raises(Stopped), stop_before_commit("stock_prices"):
        append(store, "load", rows)
    assert table.refresh(store) == "current"
    append(store, "load", rows)
    with pytest.raises(Stopped), mock.patch.object(Files, "move", side_effect=Stopped):
        table.refresh(store)
    assert table.refresh(store) == "extended"
    assert_matches_store(table, store)


def test_rebuild_interrupted_between_renames_stays_readable_and_preserves_settings(
    spark, tmp_path
):
    table, store = set_up_trend_table(
        spark, tmp_path, [(3, day, float(day)) for day in range(1, 9)]
    )
    store.rewrite("stocks", create_df(spark, "stocks", [(3, "RENAMED")]), "renamed")
    original_move = Files.move

    def move_or_fail(files: Files, source: str, target: str) -> None:
        if target == table.path:
            raise Stopped
        original_move(files, source, target)

    with pytest.raises(Stopped), mock.patch.object(Files, "move", move_or_fail):
        table.refresh(store)
    mtimes_after_failure = get_all_mtimes(tmp_path)
    assert_matches_store(table, store)
    assert (
        get_all_mtimes(tmp_path) == mtimes_after_failure
        and not (tmp_path / "trend").exists()
    )
    assert table.refresh(store) == "current"
    assert_matches_store(table, store)
    with pytest.raises(ValueError, match=f"1 to {WINDOW_ROWS} rows"):
        table.trend_series(WINDOW_ROWS + 1)
