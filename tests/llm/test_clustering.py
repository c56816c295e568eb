from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal
from tickerloom.llm import queries
from tickerloom.llm.clustering import assign_vectors, cluster_vectors
from tickerloom.llm.pivot_bounds import (
    choose_pivots,
    lower_bounds,
    nearest_centroids,
    pivot_distances,
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans(
    rows, dimensions: int, n_clusters: int, n_iter: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(
        key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    points = np.array([point for _, point in valid_rows])
    centroids = points[:n_clusters].copy()
    for _ in range(n_iter):
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].sum(
                axis=0
            ) // np.count_nonzero(labels == cluster_id)
    distances = pairwise_squared_distances(points, centroids)
    members = zip(
        (vec_id for vec_id, _ in valid_rows),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )
    return list(members), centroids.tolist()


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ).coalesce(3)


@settings(deadline=None, max_examples=300)
@given(
    seed=st.integers(0, 2**32),
    dimensions=st.sampled_from([1, 2, 3, 16]),
    spread=st.sampled_from([2, 50, 10**8]),
    shift=st.sampled_from([0, 2 * 10**8]),
    n_pivots=st.integers(1, 6),
)
def test_lower_bounds_hold_and_preserve_nearest_centroid_even_when_tight(
    seed, dimensions, spread, shift, n_pivots
):
    rng = np.random.default_rng(seed)
    points, centroids, candidates = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (60, 9, 9)
    )
    pivots = choose_pivots(
        np.concatenate([candidates + shift, centroids[:2]]), n_pivots
    )
    cached_dists = pivot_distances(points, pivots)
    exact_dists = pairwise_squared_distances(points, centroids)
    assert (lower_bounds(cached_dists, centroids, pivots).T <= exact_dists).all()
    nearest = nearest_centroids(points, cached_dists, centroids, pivots)
    assert (nearest.clusters == exact_dists.argmin(axis=1)).all() and (
        nearest.distances == exact_dists.min(axis=1)
    ).all()


def test_lower_bounds_prune_most_distance_computations_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 6)) @ rng.integers(-3, 4, (6, 64))
    points = centroids[rng.integers(40, size=2_000)] + rng.integers(
        -40, 40, (2_000, 64)
    )
    pivots = choose_pivots(points[:40], 8)
    assert (
        nearest_centroids(
            points, pivot_distances(points, pivots), centroids, pivots
        ).measured
        < 0.1 * 40 * 2_000
    )


@pytest.mark.parametrize(
    ("clusters", "rounds", "pivots"), [(6, 3, 4), (6, 0, 1), (500, 2, 8)]
)
def test_clustering_matches_reference_kmeans_on_edge_case_vectors(
    spark, like_a_cluster, clusters, rounds, pivots
):
    rng = np.random.default_rng(3)
    rows = [
        (vec_id, (rng.integers(-4, 4, 2) / 300 * (vec_id % 3 > 0)).tolist())
        for vec_id in range(90)
    ]
    rows += [
        (None, [1.0, -1.0]),
        (100, [-0.001, 5e5]),
        (101, [0.5, 0.5]),
        (101, [0.5, 0.5]),
        (101, [0.25, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += enumerate(invalid_vectors, start=200)
    members, centroids = reference_kmeans(rows, 2, clusters, rounds, seed=7)

    result = cluster_vectors(
        create_embeddings_df(spark, rows), 2, clusters, rounds, seed=7, pivots=pivots
    )
    assert_rows_equal(result.members, members)
    distances = [
        [distance for _, label, distance in members if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected = [
        (cluster_id, centroids[cluster_id], len(dists), sum(dists))
        for cluster_id, dists in enumerate(distances)
    ]
    assert_rows_equal(result.centroids, expected)


def test_centroids_round_down_and_out_of_range_vectors_are_unassigned(spark):
    rows = [(1, [-1 / 256]), (2, [-2 / 256]), (3, [1e30])]
    result = cluster_vectors(
        create_embeddings_df(spark, rows), dimensions=1, clusters=1, rounds=1, seed=0
    )
    assert_rows_equal(result.members, [(1, 0, 1), (2, 0, 0), (3, None, None)])
    assert_rows_equal(result.centroids, [(0, [-2], 2, 1)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    for df in cluster_vectors(
        create_embeddings_df(spark, rows), dimensions=2, clusters=3, rounds=2, seed=0
    ):
        assert_rows_equal(df, [])


def test_embedding_clusters_query_matches_reference_kmeans(spark, small_market):
    members, centroids = reference_kmeans(
        read_table_rows(small_market, "embeddings", "vec_id", "embedding"),
        64,
        40,
        5,
        seed=2,
    )
    inertias = [
        sum(distance for _, label, distance in members if label == cluster_id)
        for cluster_id in range(40)
    ]
    expected = [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            digest(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, cluster_id, distance in members
    ]
    assert_rows_equal(queries.embedding_clusters(spark, small_market), expected)


def test_assigns_new_vectors_to_nearest_saved_centroid(spark, capsys):
    rng = np.random.default_rng(5)
    cluster_ids = [2, 3, 7, 11, 12]
    centroids = rng.integers(-3, 4, (5, 2))
    points = rng.integers(-5, 6, (120, 2))
    centroids_df = spark.createDataFrame(
        list(zip(cluster_ids, centroids.tolist()))[::-1],
        "cluster int, centroid array<long>",
    )
    vectors_df = create_embeddings_df(
        spark,
        [
            *enumerate((points / 256).tolist()),
            (500, None),
            (501, [1.0]),
            (None, [1e30, 0.0]),
        ],
    )
    distances = pairwise_squared_distances(points, centroids)
    expected = [
        (vec_id, cluster_ids[row.argmin()], int(row.min()))
        for vec_id, row in enumerate(distances)
    ] + [(None, None, None)]
    assert_rows_equal(
        assigned_df := assign_vectors(vectors_df, centroids_df, 2), expected
    )
    assigned_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(
        assign_vectors(vectors_df, centroids_df.limit(0), 2),
        [(vec_id, None, None) for vec_id, *_ in expected],
    )
    assert_rows_equal(assign_vectors(vectors_df.limit(0), centroids_df, 2), [])
    with pytest.raises(ValueError, match="3 components"):
        assign_vectors(vectors_df, centroids_df, 3)
