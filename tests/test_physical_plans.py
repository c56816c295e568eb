"""Regression tests for physical plan properties that only matter at scale and that no other test covers."""

import datetime as dt
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, key, write_data_dir
from tickerloom.analytics import queries as analytics
from tickerloom.analytics.sql import TREND_SERIES_SQL
from tickerloom.feeds import queries as feeds
from tickerloom.feeds.dividends import scan_dividend_feed
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.feeds.news import scan_news_feed
from tickerloom.feeds.prices import get_stored_days
from tickerloom.feeds.responses import get_latest_responses
from tickerloom.operators.day_sets import explode_day_bitmaps
from tickerloom.plans.trend_table import TrendTable
from tickerloom.session import checkpoint
from tickerloom.sources import Store, read_table


@pytest.fixture
def plan_of(configure, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    configure("spark.sql.maxMetadataStringLength", 10_000)
    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (analytics.closing_price_stats, 2),
        (analytics.total_dividends, 2),
        (analytics.price_extremes, 2),
        (analytics.trend_series, 2),
        (analytics.daily_returns, 2),
        (analytics.monthly_ohlc, 2),
        (analytics.price_trend_fit, 2),
        (analytics.trend_reversals, 2),
        (analytics.calendar_closes, 2),
        (analytics.moving_average_crossovers, 2),
        (analytics.rolling_volatility, 2),
        (analytics.max_drawdown, 2),
        (analytics.exponential_moving_average, 2),
        (analytics.mention_sentiment, 2),
    ],
)
def test_operators_reuse_partitioning_when_stocks_is_too_large_to_broadcast(
    spark, like_a_cluster, small_market, plan_of, query, shuffles
):
    plan = plan_of(query(spark, small_market))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.insider_trades_before_dividends,
        analytics.insider_forward_returns,
        analytics.sentiment_vs_next_return,
        analytics.total_return,
    ],
)
def test_temporal_matching_avoids_range_joins(spark, small_market, plan_of, query):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", plan_of(query(spark, small_market))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_market, plan_of):
    plan = plan_of(analytics.daily_returns(spark, small_market))
    assert (
        "ReadSchema: struct<price_id:bigint,stock_id:bigint,date:int,close:double>"
        in plan
    )
    assert "GreaterThan(close,0.0)" in plan


@pytest.mark.parametrize(
    "query",
    [analytics.top_movers, analytics.extreme_headlines, analytics.mention_sentiment],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_market, plan_of, query
):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, small_market)))


def test_get_latest_responses_excludes_body_from_sort(spark, small_market, plan_of):
    plan = plan_of(
        get_latest_responses(read_table(spark, small_market, "insider_responses"))
    )
    assert "body" not in plan[plan.index("Sort") :]


@pytest.mark.parametrize(
    "scan", [scan_dividend_feed, scan_insider_feed, scan_news_feed]
)
def test_feed_validation_parses_json_once_without_shuffling(
    spark, small_market, plan_of, scan
):
    plan = plan_of(scan(read_table(spark, small_market, "news_responses")))
    assert (plan.count("parseJson"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (feeds.feed_health, 3),
        (feeds.cent_truncation_audit, 2),
        (analytics.mention_sentiment, 1),
    ],
)
def test_filters_do_not_reparse_response_bodies(
    spark, small_market, plan_of, query, tables
):
    assert plan_of(query(spark, small_market)).count("parseJson") == tables


@pytest.mark.parametrize(
    "query", [feeds.dividend_feed_records, feeds.insider_feed_records]
)
def test_accepted_records_are_checkpointed_without_raw_text(
    spark, small_market, monkeypatch, query
):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr("tickerloom.feeds.responses.checkpoint", checkpoint_spy)
    query(spark, small_market)
    accepted_df = checkpoints[0].filter("outcome = 'ok'")
    assert accepted_df.filter("raw IS NULL").count() == accepted_df.count() > 0


def test_load_prunes_partitions_outside_its_seven_month_range(spark, tmp_path, plan_of):
    days = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(600)]
    data_dir = write_data_dir(
        tmp_path,
        stock_prices=[(n, 1, key(day), *[1.0] * 4) for n, day in enumerate(days)],
    )
    store = Store(spark, data_dir).copy_to(f"{data_dir}/own", ["stock_prices"])
    stored_days = get_stored_days(store.scan("stock_prices"), dt.date(2025, 6, 30))
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 202412[^]]*month#\d+ <= 202506",
        plan_of(stored_days),
    )
    # Corrupt the files in all other month partitions so that reading any of them fails.
    for part in Path(store.root).rglob("part-*"):
        if not "month=202412" <= part.parent.name <= "month=202506":
            part.write_bytes(b"unreadable")
    assert explode_day_bitmaps(stored_days).count() == 183


def test_trend_table_avoids_shuffle_and_splits_hot_key_across_buckets(
    spark, like_a_cluster, tmp_path, plan_of
):
    prices = [
        (
            n,
            1 if n % 3 == 0 else n % 40,
            20250101 + n * 7 % 33,
            None,
            n % 11 / 2 if n % 97 else None,
            None,
            None,
        )
        for n in range(3_000)
    ]
    data_dir = write_data_dir(
        tmp_path, stocks=[(n, f"S{n}") for n in range(39)], stock_prices=prices
    )
    tables = [read_table(spark, data_dir, name) for name in ("stock_prices", "stocks")]
    written_table = TrendTable(spark, f"{data_dir}/trend").write(
        *tables, buckets=8, longest_average=7, block_rows=60
    )
    unregistered_table = TrendTable(
        spark, str(shutil.copytree(tmp_path / "trend", tmp_path / "it's elsewhere"))
    )
    for table in (written_table, unregistered_table):
        assert "Exchange" not in plan_of(
            table.trend_series()
        ) and "Bucketed: true" in plan_of(table.trend_series())
        assert_matches_sql(table.trend_series(), data_dir, TREND_SERIES_SQL)
    hot_key_counts = [
        pq.read_table(part)["stock_id"].to_pylist().count(1)
        for part in (tmp_path / "trend").glob("part-*")
    ]
    assert len(hot_key_counts) == 8 and max(hot_key_counts) < 0.4 * sum(hot_key_counts)
    with pytest.raises(ValueError, match="1 to 7"):
        written_table.trend_series(8)
    with pytest.raises(FileExistsError):
        written_table.write(*tables)
