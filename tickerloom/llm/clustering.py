"""Lloyd's k-means on embeddings, in integers, so that every run on any cluster gives the very same result.

Each vector is stored once with its distances to a few fixed pivots. A round is one scan of that table: tasks assign
their vectors through the bounds of `pivot_bounds` and pass on only a sum per cluster, however large a cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    transform,
    try_sum,
    when,
)

from tickerloom.functions.numbers import is_finite
from tickerloom.llm.expressions import nested_literal, create_literal_table
from tickerloom.llm.pivot_bounds import (
    Nearest,
    choose_pivots,
    nearest_centroids,
    pivot_distances,
)
from tickerloom.session import checkpoint

PIVOTS = 8

# Up to this squared length, a point's components fit 32 bits and its squared distance to any centroid fits 64.
_MAX_SQUARED_LENGTH = 2.0e18
# Pairs of a point and a centroid that a task bounds at once.
_BLOCK_PAIRS = 1 << 17


class Clustering(NamedTuple):
    """`members`: vec_id, cluster and squared distance. `centroids`: cluster, centroid, size and inertia."""

    members: DataFrame
    centroids: DataFrame


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as vec_id and `point`, which is null if the vector is too long for exact distances."""
    embedding = col("embedding").cast("array<double>")
    usable = (F.size(embedding) == dimensions) & forall(embedding, is_finite)
    squared_length = (
        aggregate(embedding, lit(0.0), lambda so_far, x: so_far + x * x) * scale**2
    )
    point = transform(embedding, lambda x: floor(x * scale).cast("int"))
    return vectors.filter(usable).select(
        "vec_id", when(squared_length <= _MAX_SQUARED_LENGTH, point).alias("point")
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "to_pivots",
                _to_list_array(pivot_distances(_to_matrix(batch["point"]), pivots)),
            )

    return points.mapInArrow(
        measure, f"{points.schema.toDDL()}, to_pivots array<float>"
    )


def _iter_assignments(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, Nearest]]:
    """Block by block, the ids, the points and where they belong."""
    block_rows = _BLOCK_PAIRS // max(len(centroids), 1) + 1
    for block in (
        batch[at : at + block_rows]
        for batch in batches
        for at in range(0, len(batch), block_rows)
    ):
        points = _to_matrix(block["point"]).astype(np.int64)
        yield block["vec_id"], points, nearest_centroids(
            points, _to_matrix(block["to_pivots"]), centroids, pivots
        )


def _update_centroids(
    stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """The floor of the mean of each centroid's points. A centroid without any stays where it is."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, nearest in _iter_assignments(batches, centroids, pivots):
            np.add.at(sums, nearest.clusters, points)
            np.add.at(sizes, nearest.clusters, 1)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict(
            {"cluster": used, "size": sizes[used], "sums": _to_list_array(sums[used])}
        )

    totals = (
        stored.mapInArrow(add_up, "cluster long, size long, sums array<long>")
        .select("cluster", "size", posexplode("sums").alias("dimension", "sum"))
        .groupBy("cluster", "dimension")
        .agg(F.sum(col("sum").cast("decimal(28)")), F.sum("size"))
    )
    moved = centroids.copy()
    for cluster, dimension, total, size in totals.collect():
        moved[cluster, dimension] = int(total) // size
    return moved


def _assign_clusters(
    stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest in _iter_assignments(batches, centroids, pivots):
            yield pa.record_batch(
                [ids, nearest.clusters, nearest.distances],
                ["vec_id", "cluster", "distance"],
            )

    id_type = stored.schema["vec_id"].dataType.simpleString()
    return stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    seed: int,
    scale: int = 256,
    pivots: int = PIVOTS,
) -> Clustering:
    """Cluster the vectors (vec_id, embedding) that have `dimensions` finite components, each taken as floor(scale x).

    Centroids start as the vectors with the lowest SHA-256 of `<seed>:<vec_id>`, in that order; with fewer vectors
    than `clusters` there are as many as vectors, and an empty table gives empty results. After `rounds` moves, the
    vectors are assigned once more. Ties go to the lower cluster. `pivots` changes only the work, not the result.

    Null embeddings, and those of another length or with a null or non-finite component, are left out. Repeated rows
    count each. A null id is kept, and is the last choice for a start. A vector whose scaled length exceeds 1.4e9
    has no 64-bit distance: it moves no centroid and is returned with a null cluster. An inertia beyond 64 bits is
    null too. Other columns are ignored.
    """
    if min(dimensions, clusters, pivots) < 1 or rounds < 0:
        raise ValueError(
            "Dimensions, clusters and pivots must be at least 1, and rounds at least 0."
        )
    usable = checkpoint(_quantize_vectors(vectors, dimensions, scale))
    points = usable.filter(isnotnull("point"))
    draw = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    starts = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([start.point for start in starts], np.int64).reshape(
        -1, dimensions
    )
    fixed = choose_pivots(centroids, pivots) if starts else centroids
    stored = checkpoint(_with_pivot_distances(points, fixed))
    for _ in range(rounds):
        centroids, before = _update_centroids(stored, centroids, fixed), centroids
        if np.array_equal(centroids, before):
            break

    members = checkpoint(_assign_clusters(stored, centroids, fixed))
    places = [
        {"cluster": number, "centroid": centroid}
        for number, centroid in enumerate(centroids.tolist())
    ]
    totals = members.groupBy("cluster").agg(
        count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    described = (
        create_literal_table(
            vectors.sparkSession, places, "cluster int, centroid array<long>"
        )
        .join(totals, "cluster", "left")
        .withColumns(
            {
                name: when(isnull("size"), 0).otherwise(col(name))
                for name in ("size", "inertia")
            }
        )
    )
    too_long = usable.filter(isnull("point")).select("vec_id")
    return Clustering(
        members.unionByName(too_long, allowMissingColumns=True), checkpoint(described)
    )


def assign_vectors(
    vectors: DataFrame,
    centroids: DataFrame,
    dimensions: int,
    scale: int = 256,
    pivots: int = PIVOTS,
) -> DataFrame:
    """Place further vectors among the `centroids` of a clustering, or some of them: vec_id, cluster and distance.

    The centroids stay where they are, so the result is what `cluster_vectors` gives in its last step, under its
    rules for odd vectors, and nothing is shuffled. `scale` must be that of the clustering. Without any centroid,
    every usable vector gets a null cluster.
    """
    known = sorted(centroids.select("cluster", "centroid").dropna().collect())
    if any(len(row.centroid) != dimensions for row in known):
        raise ValueError(f"Every centroid must have {dimensions} components.")
    matrix = np.array([row.centroid for row in known], np.int64).reshape(-1, dimensions)
    fixed = choose_pivots(matrix, pivots) if known else matrix
    usable = _quantize_vectors(vectors, dimensions, scale)
    has_cluster = isnotnull("point") & lit(bool(known))
    numbers = nested_literal([row.cluster for row in known], "array<int>")
    members = _assign_clusters(
        _with_pivot_distances(usable.filter(has_cluster), fixed), matrix, fixed
    )
    others = usable.filter(~has_cluster).select("vec_id")
    return members.withColumn("cluster", numbers[col("cluster")]).unionByName(
        others, allowMissingColumns=True
    )
