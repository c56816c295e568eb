"""Cluster tickers by their return and risk profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from tickerloom.analytics.series import STOCK_KEYS, closes_with_returns
from tickerloom.session import checkpoint

PROFILE_FEATURES = ["mean_return", "volatility", "up_share"]


def ticker_profiles(closes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the mean, sample standard deviation and positive fraction of each ticker's daily returns.

    Tickers with fewer than `min_returns` returns are excluded.
    """
    daily_return = col("daily_return")
    profiles = (
        closes_with_returns(closes)
        .groupBy(*STOCK_KEYS)
        .agg(
            F.count("*").alias("returns"),
            avg(daily_return).alias("mean_return"),
            stddev_samp(daily_return).alias("volatility"),
            (count_if(daily_return > 0) / F.count("*")).alias("up_share"),
        )
    )
    return profiles.filter(col("returns") >= min_returns).select(
        "ticker", *PROFILE_FEATURES
    )


def ticker_clusters(closes: DataFrame, n_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Assign each profile a k-means `cluster` using standardised features, numbered by ascending volatility."""
    profiles = checkpoint(ticker_profiles(closes))
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in PROFILE_FEATURES
    ]
    count, means, stddevs = profiles.agg(
        F.count("*"), array(*map(avg, PROFILE_FEATURES)), array(*stddev_exprs)
    ).first()
    if not count:
        return profiles.withColumn("cluster", lit(0))
    scaled_cols = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(PROFILE_FEATURES, means, stddevs, strict=True)
    ]
    dataset = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=5e-3).fit(dataset)
    volatilities = [
        centroid[PROFILE_FEATURES.index("volatility")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_volatility = sorted(
        range(len(volatilities)), key=volatilities.__getitem__
    )
    cluster = array_position(lit(clusters_by_volatility), col("prediction")) - 1
    return model.transform(dataset).select(
        "ticker", *PROFILE_FEATURES, cluster.cast("int").alias("cluster")
    )
