"""Test the models against held-out data, exact linear algebra results and synthetic signals."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, dayofmonth, expr, when

from tests.support import (
    assert_matches_sql,
    create_closes_df,
    run_duckdb_query,
    create_df,
    key,
    collect_rows,
    weekdays,
)
from tickerloom.analytics import series
from tickerloom.analytics.sql import RETURNS, TRADES
from tickerloom.functions.numbers import is_finite
from tickerloom.models import queries
from tickerloom.models.anomalies import unusual_insider_trades
from tickerloom.models.direction import next_day_direction
from tickerloom.models.factors import return_factors
from tickerloom.models.headlines import headline_sentiment_model
from tickerloom.models.similarity import choose_banding, correlated_ticker_pairs
from tickerloom.models.vectors import return_vectors
from tickerloom.models.volatility import volatility_forecast
from tickerloom.session import run_concurrently
from tickerloom.sources import read_tables

START = dt.date(2024, 1, 1)


def prices_from_returns(daily_returns: np.ndarray) -> np.ndarray:
    return 100 * np.cumprod(np.concatenate([[1], 1 + daily_returns]))


def unit_vectors(data_dir: str) -> pd.DataFrame:
    returns = (
        run_duckdb_query(data_dir, f"WITH {RETURNS} FROM returns")
        .to_pandas()
        .pivot(index="ticker", columns="date", values="daily_return")
    )
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def test_headline_model_beats_mean_baseline_without_label_leakage(
    spark, small_market, tmp_path
):
    sentiments, news = read_tables(spark, small_market, "sentiments", "news")
    flipped_df = sentiments.withColumn(
        "sentiment", expr("IF(news_id % 5 = 0, -sentiment, sentiment)")
    )
    result, flipped_result = (
        headline_sentiment_model(scores, news, str(tmp_path / name))
        .toPandas()
        .set_index("sentiment_id")
        .sort_index()
        for name, scores in (("true", sentiments), ("flipped", flipped_df))
    )
    titled_news_sql = (
        "FROM sentiments JOIN news USING (news_id) WHERE title NOT IN ('', 'No Title')"
    )
    rows = (
        run_duckdb_query(small_market, titled_news_sql)
        .to_pandas()
        .set_index("sentiment_id")
        .sort_index()
    )
    train_mask = (rows["sentiment"].fillna(0) != 0) & (rows["news_id"] % 5 != 0)
    assert result.index.equals(rows.index[~train_mask])
    assert (result["actual"].isna() == (result["kind"] == "unscored")).all()
    assert result["predicted"].between(-1, 1).all()
    assert (result.groupby(rows["title"])["predicted"].nunique() == 1).all()
    held_out = result.dropna()
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((held_out["actual"] - prediction) ** 2))
        for prediction in (held_out["predicted"], rows["sentiment"][train_mask].mean())
    )
    assert model_rmse <= 0.65 * baseline_rmse
    np.testing.assert_allclose(
        flipped_result["predicted"], result["predicted"], atol=1e-9
    )


def test_volatility_forecast_beats_mean_baseline_without_lookahead(
    spark, small_market, tmp_path
):
    cutoff = dt.date(2025, 1, 1)
    perturbation_start = dt.date(2025, 2, 14)
    closes = series.daily_closes(
        *read_tables(spark, small_market, "stock_prices", "stocks")
    )
    perturbed_closes = closes.withColumn(
        "close",
        col("close")
        * when(col("date") >= perturbation_start, dayofmonth("date")).otherwise(1),
    )
    result, perturbed_result = (
        volatility_forecast(prices, cutoff, str(tmp_path / name))
        .toPandas()
        .sort_values(["ticker", "date"], ignore_index=True)
        for name, prices in (("true", closes), ("tampered", perturbed_closes))
    )
    labels = run_duckdb_query(
        small_market,
        f"""WITH {RETURNS}
        SELECT ticker, date, lead(date, 20) OVER w AS known_on,
            stddev_samp(daily_return) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS actual
        FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY row_number() OVER w >= 20 AND known_on IS NOT NULL ORDER BY ticker, date""",
    ).to_pandas()
    np.testing.assert_allclose(
        result["actual"], labels["actual"][labels["date"] >= cutoff], atol=1e-12
    )
    assert (np.isfinite(result["predicted"]) & (result["predicted"] >= 0)).all()
    baseline = labels["actual"][labels["known_on"] < cutoff].mean()
    assert (result["predicted"] - result["actual"]).abs().mean() <= 0.9 * (
        baseline - result["actual"]
    ).abs().mean()
    unperturbed_mask = result["date"] < perturbation_start
    np.testing.assert_allclose(
        perturbed_result["predicted"][unperturbed_mask],
        result["predicted"][unperturbed_mask],
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("lead_days", "accuracy_range"), [(1, (0.85, 1.0)), (0, (0.4, 0.6))]
)
def test_direction_model_learns_from_news_without_lookahead(
    spark, tmp_path, lead_days, accuracy_range
):
    # Each synthetic story encodes the sign of the return `lead_days` later. Same-day news is too late to use.
    returns = np.random.default_rng(5).normal(0, 0.01, (12, 200))
    days = [START + dt.timedelta(n) for n in range(201)]
    closes = [
        (stock, day, close, f"S{stock}")
        for stock, stock_returns in enumerate(returns)
        for day, close in zip(days, prices_from_returns(stock_returns))
    ]
    stories = [
        (
            stock,
            day - dt.timedelta(lead_days),
            1,
            np.sign(daily_return),
        )
        for stock, stock_returns in enumerate(returns)
        for day, daily_return in zip(days[1:], stock_returns)
    ]
    result = next_day_direction(
        create_df(
            spark, "stock_id BIGINT, date DATE, close DOUBLE, ticker STRING", closes
        ),
        series.deduplicate_trades(
            create_df(
                spark, "insider_transactions", [(1, 1, 20240110, 20240108, 900, 5, 5)]
            )
        ),
        create_df(
            spark,
            "stock_id BIGINT, date DATE, stories BIGINT, sentiment DOUBLE",
            stories,
        ),
        days[150],
        str(tmp_path / "model"),
    ).toPandas()
    assert len(result) == 12 * 51
    assert (result["actual_up"].isna() == (result["date"] == days[-1])).all()
    labelled = result.dropna()
    assert (
        accuracy_range[0]
        <= (labelled["predicted_up"] == labelled["actual_up"]).mean()
        <= accuracy_range[1]
    )


@pytest.mark.parametrize("market", ["small_market", "large_market"])
def test_clusters_are_compact_and_assign_tickers_to_nearest_centroid(
    spark, request, market
):
    data_dir = request.getfixturevalue(market)
    clusters = queries.ticker_clusters(spark, data_dir)
    features_sql = f"""WITH {RETURNS}
        SELECT ticker, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
            avg((daily_return > 0)::INT) AS up_share
        FROM returns GROUP BY ticker HAVING count(*) >= 30"""
    assert_matches_sql(clusters.drop("cluster"), data_dir, features_sql)
    result = clusters.toPandas()
    points = result[["mean_return", "volatility", "up_share"]].transform(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(result["cluster"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids["volatility"].is_monotonic_increasing
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result["cluster"]].sum()
        <= 0.55 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("market", "basis_cells"),
    [("small_market", 10**6), ("small_market", 25_000), ("odd_market", 10**6)],
)
def test_factors_match_exact_svd(spark, request, market, basis_cells):
    data_dir = request.getfixturevalue(market)
    matrix = unit_vectors(data_dir)
    loadings = matrix.to_numpy() @ np.linalg.svd(matrix, full_matrices=False).Vh[:3].T
    loadings *= np.sign(loadings.sum(axis=0))
    vectors = return_vectors(
        series.daily_closes(*read_tables(spark, data_dir, "stock_prices", "stocks"))
    )
    result = return_factors(vectors.repartition(3), basis_cells=basis_cells).toPandas()
    np.testing.assert_allclose(
        result.pivot(index="ticker", columns="factor", values="loading").loc[
            matrix.index
        ],
        loadings,
        atol=1e-5,
    )
    np.testing.assert_allclose(
        result.groupby("factor")["variance_share"].max(), (loadings**2).mean(axis=0)
    )


def test_iterative_solver_separates_factors_with_close_singular_values(spark):
    rng = np.random.default_rng(8)
    singular_values = np.array([5, 4.999, 4.998, 4.997, *np.linspace(1, 0.1, 36)])
    matrix = (
        np.linalg.qr(rng.normal(size=(60, 40))).Q
        * singular_values
        @ np.linalg.qr(rng.normal(size=(40, 40))).Q
    )
    vectors = spark.createDataFrame(
        pa.table(
            {
                "ticker": [f"T{n:02d}" for n in range(60)],
                "days": [list(range(40))] * 60,
                "values": list(matrix),
            }
        )
    )
    loadings = matrix @ np.linalg.svd(matrix).Vh[:3].T
    result = return_factors(vectors.coalesce(2), basis_cells=1).toPandas()
    actual = result.pivot(index="ticker", columns="factor", values="loading")
    np.testing.assert_allclose(
        actual, loadings * np.sign(loadings.sum(axis=0)), atol=1e-5
    )


def test_correlated_pairs_report_exact_cosine_similarity(spark, large_market):
    matrix = unit_vectors(large_market)
    similarities = (matrix @ matrix.T).rename_axis(index="a", columns="b").stack()
    expected = {
        (a, b): value
        for (a, b), value in similarities[similarities >= 0.8].items()
        if a.encode() < b.encode()
    }
    actual = collect_rows(queries.correlated_ticker_pairs(spark, large_market))
    assert len({pair[:2] for pair in actual}) == len(actual) >= 0.9 * len(expected) > 0
    for a, b, similarity in actual:
        assert similarity == pytest.approx(expected[a, b])


@pytest.mark.parametrize(("tile_tickers", "signs"), [(100, 16), (12, 20)])
def test_lsh_finds_near_threshold_pairs_with_wide_bands_and_tiled_buckets(
    spark, tile_tickers, signs
):
    noise = np.random.default_rng(6).normal(size=(250, 200))
    basis = np.linalg.qr(noise - noise.mean(axis=0)).Q.T * 0.1
    histories = {}
    for pair in range(100):
        similarity = 0.805 if pair < 80 else 0.795
        histories[f"{pair}a"] = prices_from_returns(basis[pair])
        histories[f"{pair}b"] = prices_from_returns(
            similarity * basis[pair] + np.sqrt(1 - similarity**2) * basis[100 + pair]
        )
    duplicates = {
        f"clone{i}": prices_from_returns(basis[-1] - basis[-2]) for i in range(25)
    }
    banding = choose_banding(len(histories | duplicates), 0.8, 0.01, tile_tickers)
    assert banding.outer_signs + banding.inner_signs == signs
    vectors = return_vectors(
        create_closes_df(spark, histories | duplicates)
    ).repartition(3)
    actual = {
        pair[:2]
        for pair in collect_rows(
            correlated_ticker_pairs(vectors, tile_tickers=tile_tickers)
        )
    }
    pairs = actual ^ set(combinations(sorted(duplicates), 2))
    assert pairs <= {(f"{pair}a", f"{pair}b") for pair in range(80)}
    assert len(pairs) >= 76


@pytest.mark.parametrize("homes", [1, 4, 5])
def test_many_correlated_tickers_do_not_shuffle_a_vector_per_pair(
    spark, like_a_cluster, homes
):
    rng = np.random.default_rng(9)
    tickers = [f"T{i:03d}" for i in range(600)]
    matrix = (rng.normal(size=200) + rng.normal(size=(600, 200)) * 0.2) * (
        rng.random((600, 200)) < 0.99
    )
    matrix[1::2] *= -1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    columns = {
        "ticker": tickers,
        "days": list(map(np.flatnonzero, matrix)),
        "values": [row[row != 0] for row in matrix],
    }
    kwargs = {"home_cells": matrix.size // homes} if homes > 1 else {}
    pairs = correlated_ticker_pairs(
        spark.createDataFrame(pa.table(columns)).coalesce(2), **kwargs
    )
    actual = sorted(pairs.collect())
    similarities = np.triu(matrix @ matrix.T, 1)
    assert [pair[:2] for pair in actual] == [
        (tickers[a], tickers[b]) for a, b in np.argwhere(similarities >= 0.8)
    ]
    np.testing.assert_allclose(
        [pair[2] for pair in actual], similarities[similarities >= 0.8]
    )
    assert (
        0
        < get_shuffle_write_bytes(pairs._jdf.queryExecution().executedPlan())
        < len(actual) * matrix[0].nbytes / 10
    )


def get_shuffle_write_bytes(plan) -> int:
    """Return the total shuffle bytes written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_write_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_write_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        get_shuffle_write_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_lsh_bands_widen_with_ticker_count_but_few_are_shuffled():
    bandings = [
        choose_banding(ticker_count, 0.8, 0.01)
        for ticker_count in (0, 10**4, 10**5, 10**7)
    ]
    widths = [banding.outer_signs for banding in bandings]
    assert widths == sorted(set(widths))
    assert bandings[2].outer_bands < 40


def test_injected_trade_anomalies_are_flagged_with_correct_reason(spark):
    rng = np.random.default_rng(7)
    days = weekdays(START, 120)
    closes = prices_from_returns(rng.normal(0, 0.003, 119)) * np.where(
        np.arange(120) > 110, 1.4, 1
    )

    def make_trade(
        trade_id: int,
        day: int,
        shares: int = 1000,
        price_ratio: float = 1.0,
        delay: int = 2,
        stock_id: int = 1,
    ) -> tuple:
        return (
            trade_id,
            stock_id,
            key(days[day] + dt.timedelta(delay)),
            key(days[day]),
            int(closes[day] * 100 * price_ratio),
            5,
            shares,
        )

    normal_trades = [
        make_trade(n, n, int(rng.uniform(500, 2000)), delay=int(rng.integers(1, 4)))
        for n in range(100)
    ]
    anomalies = {
        "size": make_trade(200, 10, shares=5_000_000),
        "price": make_trade(201, 20, price_ratio=0.5),
        "delay": make_trade(202, 30, delay=300),
        "timing": make_trade(203, 109),
    }
    cold_start_trade = make_trade(204, 40, shares=-5_000_000, stock_id=2)
    transactions = create_df(
        spark,
        "insider_transactions",
        [
            *normal_trades,
            *anomalies.values(),
            cold_start_trade,
            (300, *normal_trades[0][1:]),
        ],
    )
    stocks = create_df(spark, "stocks", [(1, "A"), (2, "UNPRICED")])
    scored = unusual_insider_trades(
        series.deduplicate_trades(transactions),
        create_closes_df(spark, {"A": closes}),
        stocks,
    ).toPandas()
    flagged = scored[scored["flagged"]].set_index("transaction_id")["main_reason"]
    assert len(scored) == 105
    assert flagged.to_dict() == {
        **{row[0]: reason for reason, row in anomalies.items()},
        204: "size",
    }


def test_anomaly_score_increases_with_price_deviation_from_close(spark):
    days = weekdays(START, 30)
    multipliers = [1] * 26 + [2, 10, 100, 10_000]
    rows = [
        (n, 1, key(day), key(day), 10_000 * multiplier, 5, 100)
        for n, (day, multiplier) in enumerate(zip(days, multipliers))
    ]
    trades = series.deduplicate_trades(create_df(spark, "insider_transactions", rows))
    stocks = create_df(spark, "stocks", [(1, "A")])
    scored_df = unusual_insider_trades(
        trades, create_closes_df(spark, {"A": [100] * 30}), stocks
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(scored_df.select("transaction_id", "score"))
        )
    ][-5:]
    assert scores == sorted(set(scores))


def test_every_trade_gets_a_finite_score_on_dirty_data(spark, odd_market):
    scored_df = queries.unusual_insider_trades(spark, odd_market).where(
        (col("score") >= 0) & is_finite(col("score"))
    )
    assert_matches_sql(
        scored_df.select("transaction_id", "ticker"),
        odd_market,
        f"WITH {TRADES} SELECT transaction_id, ticker FROM trades",
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.headline_sentiment_model, "predicted"),
        (queries.volatility_forecast, "predicted"),
        (queries.next_day_direction, "probability_up"),
        (queries.ticker_clusters, "cluster"),
        (queries.return_factors, "loading"),
    ],
)
def test_models_handle_dirty_and_empty_data(
    spark, odd_market, empty_market, query, column
):
    dirty_result, empty_result = run_concurrently(
        spark,
        lambda: query(spark, odd_market).toPandas(),
        lambda: query(spark, empty_market).toPandas(),
    )
    assert len(dirty_result) > 0 == len(empty_result)
    assert np.isfinite(dirty_result[column]).all()
