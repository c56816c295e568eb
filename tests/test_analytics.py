"""Tests for analytics that cannot be expressed in SQL and edge cases not covered by the market fixtures."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    FETCHED_AT,
    assert_matches_sql,
    assert_rows_equal,
    make_bar,
    create_closes_df,
    run_duckdb_query,
    create_df,
    key,
    collect_rows,
    weekdays,
    write_data_dir,
)
from tickerloom.analytics import network, prices, queries, sql
from tickerloom.analytics.dividends import ex_dividend_price_drop
from tickerloom.analytics.market import market_beta
from tickerloom.analytics.momentum import momentum_backtest
from tickerloom.analytics.series import with_trailing_means
from tickerloom.analytics.splits import split_adjusted_prices
from tickerloom.feeds.sql import STORY_MENTIONS
from tickerloom.feeds.stories import (
    STORY_SCHEMA,
    deduplicate_stories,
    extract_story_deliveries,
)
from tickerloom.sources import read_table


def random_walk(
    seed: int, num_days: int, move: float = 0.01, start_price: float = 100.0
) -> np.ndarray:
    return start_price * np.exp(
        np.cumsum(np.random.default_rng(seed).normal(0, move, num_days))
    )


def test_ema_is_numerically_stable_over_forty_years(spark):
    closes = random_walk(1, 10_000, move=0.2)
    ema_pdf = (
        prices.exponential_moving_average(
            create_closes_df(spark, {"A": closes}), (2, 200)
        )
        .toPandas()
        .sort_values("date")
    )
    for span in (2, 200):
        np.testing.assert_allclose(
            ema_pdf[f"ema_{span}"],
            pd.Series(closes).ewm(span=span, adjust=False).mean(),
            rtol=1e-11,
        )


def test_trailing_means_match_pandas_rolling_and_expanding_means(spark):
    closes = random_walk(2, 50)
    means_df = with_trailing_means(
        create_closes_df(spark, {"A": closes, "B": [1]}),
        {"five": ("close", 5), "ever": ("close", None)},
    )
    result_pdf = means_df.where("ticker = 'A'").toPandas().sort_values("date")
    np.testing.assert_allclose(
        result_pdf["five"], pd.Series(closes).rolling(5, min_periods=1).mean()
    )
    np.testing.assert_allclose(result_pdf["ever"], pd.Series(closes).expanding().mean())


def test_max_drawdown_breaks_peak_and_trough_ties_by_earliest_date(spark):
    days = weekdays(dt.date(2024, 1, 1), 8)
    closes_df = create_closes_df(
        spark, {"TIES": [4, 8, 8, 4, 6, 4, 8, 4], "RISES": [1, 1, 2], "SUNK": [2, 1]}
    )
    assert_rows_equal(
        prices.max_drawdown(closes_df),
        [
            ("TIES", 0.5, days[1], days[3], days[6]),
            ("RISES", 0.0, None, None, None),
            ("SUNK", 0.5, days[0], days[1], None),
        ],
    )


def test_trend_reversal_triggers_exactly_at_threshold(spark):
    days = weekdays(dt.date(2024, 1, 1), 7)
    assert_rows_equal(
        prices.trend_reversals(
            create_closes_df(spark, {"A": [100, 100, 81, 80, 50, 59, 60], "B": [5]})
        ),
        [
            ("A", days[3], "down", 80.0, days[0], 100.0),
            ("A", days[6], "up", 60.0, days[4], 50.0),
        ],
    )


def test_beta_is_null_when_market_variance_is_zero(spark):
    assert_rows_equal(
        market_beta(create_closes_df(spark, {"A": [0.1] * 31, "SHORT": [3] * 30})),
        [("A", 30, None, None, None)],
    )


def test_detects_splits_and_ignores_other_price_jumps(spark):
    days = weekdays(dt.date(2024, 1, 1), 60)
    true_closes = random_walk(3, 60)
    is_after_jump = np.arange(60) >= 30
    closes_by_ticker = {
        "TWICE": true_closes
        * np.where(is_after_jump, 1, 4)
        * np.where(np.arange(60) >= 45, 1, 1.5),
        "REVERSE": true_closes * np.where(is_after_jump, 1, 0.1),
        "RESTATED": true_closes * 2,
        "BAD_TICK": true_closes * np.where(np.arange(60) == 30, 0.5, 1),
        "CRASH": true_closes * np.where(is_after_jump, 0.58, 1),
        "PENNY": np.where(is_after_jump, 0.01, 0.02),
    }
    earlier_fetched_at = FETCHED_AT - dt.timedelta(9)
    quotes = [
        make_bar(ticker, day, close)
        for ticker in ("TWICE", "RESTATED")
        for day, close in zip(days[20:], true_closes[20:])
    ]
    quotes += [
        make_bar("RESTATED", day, close * 2, earlier_fetched_at)
        for day, close in zip(days, true_closes)
    ]
    bars_df = create_closes_df(spark, closes_by_ticker)
    bars_df = bars_df.withColumns(
        dict.fromkeys(["open", "high", "low"], bars_df["close"])
    )
    stocks_df = create_df(spark, "stocks", enumerate(closes_by_ticker, start=1))
    adjusted_df = split_adjusted_prices(
        bars_df, create_df(spark, "price_bars", quotes), stocks_df
    )
    result_pdf = adjusted_df.toPandas().sort_values(["ticker", "date"])

    splits_pdf = result_pdf.dropna(subset="split_ratio")[
        ["ticker", "date", "split_ratio"]
    ]
    assert_rows_equal(
        list(splits_pdf.itertuples(index=False)),
        [
            ("REVERSE", days[30], 0.1),
            ("TWICE", days[30], 4.0),
            ("TWICE", days[45], 1.5),
        ],
    )
    assert result_pdf.groupby("ticker")["restated_ratio"].max().dropna().to_dict() == {
        "RESTATED": 2.0
    }
    for ticker, ticker_pdf in result_pdf.groupby("ticker"):
        np.testing.assert_allclose(
            ticker_pdf["adjusted_close"],
            (
                true_closes
                if ticker in ("TWICE", "REVERSE", "RESTATED")
                else closes_by_ticker[ticker]
            ),
        )
    np.testing.assert_allclose(
        result_pdf["adjusted_low"] * result_pdf["split_factor"], result_pdf["close"]
    )


def test_transient_price_anomaly_does_not_adjust_earlier_prices(spark):
    days = np.arange(60)
    closes_by_ticker = {
        f"G{n}": random_walk(3, 60) * np.where((days >= 30) & (days < 30 + n), 0.5, 1)
        for n in range(1, 7)
    }
    bars_df = create_closes_df(spark, closes_by_ticker).withColumns(
        dict.fromkeys(["open", "high", "low"], col("close"))
    )
    stocks_df = create_df(spark, "stocks", enumerate(closes_by_ticker, start=1))
    adjusted_df = split_adjusted_prices(
        bars_df, create_df(spark, "price_bars", []), stocks_df
    )
    assert_rows_equal(
        adjusted_df.where("date < '2024-02-01'").select("split_factor").distinct(),
        [(1.0,)],
    )


def test_split_adjustment_preserves_all_daily_closes_on_dirty_data(spark, odd_market):
    unadjusted_df = queries.split_adjusted_prices(spark, odd_market).selectExpr(
        "ticker", "date", "adjusted_close * split_factor AS close"
    )
    assert_matches_sql(
        unadjusted_df,
        odd_market,
        f"SELECT ticker, date, close FROM ({sql.DAILY_RETURNS_SQL})",
    )


@pytest.mark.parametrize(("share_lost", "basis"), [(1, "raw"), (0, "adjusted")])
def test_ex_dividend_drop_distinguishes_raw_from_adjusted_prices(
    spark, share_lost, basis
):
    rng = np.random.default_rng(9)
    days = weekdays(dt.date(2024, 1, 1), 100)
    market_returns = rng.normal(0, 0.01, 100)
    closes_by_ticker = {}
    dividends = []
    market_returns[20:30] = 0.03
    for stock in range(1, 151):
        returns, ex_days = market_returns + rng.normal(
            0, rng.uniform(0.005, 0.04), 100
        ), [20 + stock % 10, 70 + stock % 10]
        returns[ex_days] -= 0.008 * share_lost
        closes = closes_by_ticker[f"S{stock}"] = 100 * np.cumprod(1 + returns)
        dividends += [
            (stock, days[day], round(0.8 * closes[day - 1])) for day in ex_days
        ]
    dividends_df = create_df(
        spark, "stock_id BIGINT, date DATE, cents BIGINT", dividends
    )
    result_pdf = ex_dividend_price_drop(
        create_closes_df(spark, closes_by_ticker), dividends_df
    ).toPandas()
    (pooled,) = result_pdf[result_pdf["ticker"].isna()].itertuples()
    assert (pooled.prices, pooled.ex_days) == (basis, 300)
    assert abs(pooled.drop_ratio - share_lost) < 2 * pooled.standard_error < 0.3
    assert (result_pdf["prices"] == "unclear").mean() > 0.9


def test_momentum_backtest_matches_iterative_reference(spark):
    rng = random.Random(5)
    months = [dt.date(2024 + month // 12, month % 12 + 1, 1) for month in range(16)]
    closes = {
        stock_month: float(rng.randint(1, 4))
        for stock_month in product(range(13), range(16))
        if rng.random() < 0.85
    }
    rows = [
        (
            stock,
            months[month].replace(day=day),
            close if day == 20 else 9.0,
            f"S{stock}",
        )
        for (stock, month), close in closes.items()
        for day in (3, 20)
    ]
    expected, holdings, growth = [], {}, dict.fromkeys(range(1, 6), 1.0)
    for month in range(7, 16):
        stocks = [
            stock
            for stock in range(13)
            if {(stock, month - 1), (stock, month - 7)} <= closes.keys()
        ]
        stocks.sort(
            key=lambda stock: (
                round(closes[stock, month - 1] / closes[stock, month - 7], 9),
                f"S{stock}",
            )
        )
        previous_holdings, holdings = holdings, {
            stock: 1 + 5 * rank // len(stocks) for rank, stock in enumerate(stocks)
        }
        for portfolio in set(holdings.values()):
            entry_prices = {
                stock: closes[stock, month - 1]
                for stock in stocks
                if holdings[stock] == portfolio
            }
            mean_return = float(
                np.mean(
                    [
                        closes.get((stock, month), price) / price - 1
                        for stock, price in entry_prices.items()
                    ]
                )
            )
            growth[portfolio] *= 1 + mean_return
            num_entrants = sum(
                previous_holdings.get(stock) != portfolio for stock in entry_prices
            )
            expected.append(
                (
                    months[month],
                    portfolio,
                    len(entry_prices),
                    num_entrants,
                    mean_return,
                    growth[portfolio],
                )
            )
    result_df = momentum_backtest(
        create_df(
            spark, "stock_id BIGINT, date DATE, close DOUBLE, ticker STRING", rows
        )
    )
    assert_rows_equal(result_df, expected)


def test_momentum_backtest_does_not_count_split_as_loss(spark, tmp_path):
    days = weekdays(dt.date(2024, 1, 1), 175)
    price_rows = [
        (n, 1, key(day), None, 100.0 if n < 163 else 50.0, None, None)
        for n, day in enumerate(days)
    ]
    data_dir = write_data_dir(tmp_path, stocks=[(1, "A")], stock_prices=price_rows)
    assert_rows_equal(
        queries.momentum_backtest(spark, data_dir),
        [(dt.date(2024, 8, 1), 1, 1, 1, 0.0, 1.0)],
    )


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_trade_value_quantile_rank_error_is_within_half_a_percent(
    spark, request, market
):
    data_dir = request.getfixturevalue(market)
    reference_sql = f"""
        WITH {sql.TRADES}
        SELECT period, list(dollars ORDER BY dollars) FROM (
            SELECT unnest([strftime(traded, '%Y-%m'), 'all']) AS period,
                abs(change)::DOUBLE * transaction_price / 100 AS dollars
            FROM trades WHERE transaction_price > 0 AND change <> 0)
        GROUP BY period"""
    values_by_period = dict(collect_rows(run_duckdb_query(data_dir, reference_sql)))
    estimates = collect_rows(queries.approx_trade_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(values)) for period, values in values_by_period.items()
    )
    for period, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                values_by_period[period][min_rank - 1]
                <= estimate
                <= values_by_period[period][max_rank - 1]
            )


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_distinct_story_estimates_are_within_five_percent(spark, request, market):
    data_dir = request.getfixturevalue(market)
    urls_by_day = dict(
        collect_rows(
            run_duckdb_query(
                data_dir,
                f"WITH {STORY_MENTIONS} SELECT fetched_at::DATE, list(url) FROM deliveries GROUP BY 1",
            )
        )
    )
    estimates = collect_rows(queries.approx_distinct_stories(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(urls)) for day, urls in urls_by_day.items()
    )
    for day, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, math.inf), counts, strict=True):
            exact_count = len(
                {
                    url
                    for fetch_day, urls in urls_by_day.items()
                    if 0 <= (day - fetch_day).days < window_days
                    for url in urls
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.fixture(scope="module")
def rosters():
    """Return symbol lists for synthetic stories: many short lists and a few long ones, some duplicated."""
    rng = random.Random(4)
    symbols = [f"S{n:02d}" for n in range(60)]
    symbol_lists = [
        sorted(rng.sample(symbols, size))
        for size in [1, 2, 2, 3] * 20 + [8, 12, 12, 20, 35]
    ]
    return [
        *symbol_lists,
        symbol_lists[-2],
        symbol_lists[-3],
        ["ALONE"],
        [f"W{n}" for n in range(9)],
    ]


@pytest.fixture(scope="module")
def members(spark, rosters):
    stories = [
        (f"u{n}", None, [(symbol, None) for symbol in [*symbols, symbols[0], None]])
        for n, symbols in enumerate(rosters)
    ]
    return network.roster_members(spark.createDataFrame(stories, STORY_SCHEMA))


@pytest.mark.parametrize("min_stories", [1, 2, 3, 4])
def test_shared_story_counts_match_brute_force(members, rosters, min_stories):
    pair_counts = Counter(
        pair for symbols in rosters for pair in combinations(symbols, 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_stories
    ]
    assert_rows_equal(
        network.count_shared_stories(members, min_stories, short_roster=3), expected
    )


def test_neighbour_counts_match_brute_force(members, rosters):
    pairs = {pair for symbols in rosters for pair in combinations(symbols, 2)}
    assert_rows_equal(
        network.count_neighbours(members, short_roster=3),
        Counter(s for pair in pairs for s in pair).items(),
    )


def find_connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("min_stories", [2, 3, 4])
def test_spanning_edges_preserve_connected_components(members, rosters, min_stories):
    pair_counts = Counter(
        pair for symbols in rosters for pair in combinations(symbols, 2)
    )
    edges = collect_rows(
        network.build_spanning_edges(members, min_stories, short_roster=3)
    )
    assert find_connected_components(edges) == find_connected_components(
        pair for pair, count in pair_counts.items() if count >= min_stories
    )


def test_edge_count_is_linear_for_large_overlapping_symbol_lists(spark):
    entities_expr = "transform(sequence(id, id + 19999), n -> named_struct('symbol', format_string('S%05d', n)))"
    stories_df = spark.range(3).selectExpr(f"{entities_expr} AS entities")
    members_df = network.roster_members(stories_df)
    assert network.build_spanning_edges(members_df, 3).count() == 19_998
    group_sizes_df = (
        network.co_mention_groups(stories_df)
        .groupBy("group_size")
        .agg(F.count("*"), F.min("group_symbol"))
    )
    assert_rows_equal(group_sizes_df, [(19_998, 19_998, "S00002"), (1, 4, "S00000")])
    degree_counts_df = (
        network.count_neighbours(members_df).groupBy("neighbours").count()
    )
    assert_rows_equal(degree_counts_df, [(20_001, 19_998), (20_000, 2), (19_999, 2)])


def test_story_mentioning_all_symbols_avoids_pair_explosion(spark):
    all_entities = [(f"S{n}", None) for n in range(50_000)]
    stories_df = spark.createDataFrame(
        [("wrap-up", None, all_entities), ("pair", None, all_entities[:2])],
        STORY_SCHEMA,
    )
    assert_rows_equal(network.co_mention_pairs(stories_df), [("S0", "S1", 2, 1.0)])


def test_salting_hot_symbols_preserves_centrality(spark, odd_market):
    stories_df = deduplicate_stories(
        extract_story_deliveries(read_table(spark, odd_market, "news_responses"))
    )
    assert_matches_sql(
        network.co_mention_rank(stories_df, max_rosters=3),
        odd_market,
        sql.CO_MENTION_RANK_SQL,
    )
