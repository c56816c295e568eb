"""Find highly correlated tickers with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Each vector is hashed to a signature of random-projection sign bits (Charikar, 2002); the probability that two tickers
match on a bit depends on their cosine similarity. Banding has two levels. Only a few *outer* bands are shuffled, each
with just enough bits for its buckets to fit in a task. Within a bucket, many wide *inner* bands are evaluated without
a shuffle. A pair is a candidate if it matches on a band at both levels and on most of the remaining bits, and only
candidates are compared exactly. Candidate pairs far outnumber tickers, so vectors are never joined onto pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.models.vectors import Block, map_blocks
from tickerloom.operators.tiled_join import tile_count
from tickerloom.session import checkpoint, materialize

TICKERS_PER_TILE = 4_000
# Matrix cells (tickers x days) that a task holds in memory for the exact comparison.
CELLS_PER_PARTITION = 8_000_000

_SIGNATURE_BITS = 512
_INNER_BAND_BITS = 14
_INNER_MISS_RATE = 0.2
_PAIR_BATCH_SIZE = 256
# Unrelated stocks still move with the market, so somewhat more than half of their signature bits match.
_CHANCE_AGREEMENT = 0.6


class Banding(NamedTuple):
    """LSH parameters: band count and bits per band at each level, and a candidate pair's maximum Hamming distance."""

    outer_bands: int
    outer_signs: int
    inner_bands: int
    inner_signs: int
    max_differing: int


def choose_banding(
    num_tickers: int,
    min_similarity: float,
    miss_rate: float,
    tile_tickers: int = TICKERS_PER_TILE,
) -> Banding:
    """Choose LSH parameters that miss pairs at the threshold at about `miss_rate`, for any number of tickers."""
    mismatch_prob = math.acos(min_similarity) / math.pi
    std_error = math.sqrt(mismatch_prob * (1 - mismatch_prob) / _SIGNATURE_BITS)
    match_prob = 1 - mismatch_prob - std_error

    def count_required_bands(collision_prob: float, max_miss_rate: float) -> int:
        return (
            math.ceil(math.log(max_miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    outer_bits = math.ceil(
        math.log(tile_tickers / max(num_tickers, tile_tickers), _CHANCE_AGREEMENT)
    )
    return Banding(
        count_required_bands(
            match_prob**outer_bits * (1 - _INNER_MISS_RATE), miss_rate
        ),
        outer_bits,
        count_required_bands(match_prob**_INNER_BAND_BITS, _INNER_MISS_RATE),
        _INNER_BAND_BITS,
        math.ceil((mismatch_prob + 4 * std_error) * _SIGNATURE_BITS),
    )


def _compute_signatures(vectors: DataFrame, banding: Banding, seed: int) -> DataFrame:
    """Compute each ticker's bit-packed signature (`signs`) and its bucket in every outer band."""
    num_bits = _SIGNATURE_BITS
    rng = np.random.default_rng(seed)
    bands = np.array(
        [
            rng.choice(_SIGNATURE_BITS, banding.outer_signs, replace=False)
            for _ in range(banding.outer_bands)
        ]
    )

    def hash_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        # Seed the projection weights by day so that all tasks generate the same ones without a shared calendar.
        weights: dict[int, np.ndarray] = {}
        for tickers, days, matrix in blocks:
            for day in set(days.tolist()) - weights.keys():
                weights[day] = np.random.default_rng(
                    [seed, day % 2**32]
                ).standard_normal(num_bits)
            bits = matrix @ np.array([weights[day] for day in days.tolist()]) > 0
            buckets = np.tile(np.arange(len(bands)), (len(tickers), 1))
            for positions in bands.T:
                buckets = buckets * 2 + bits[:, positions]
            packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pa.record_batch(
                {"ticker": tickers, "buckets": list(buckets), "signs": packed}
            )

    return checkpoint(
        map_blocks(
            vectors, hash_blocks, "ticker STRING, buckets ARRAY<BIGINT>, signs BINARY"
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, banding: Banding, tile_tickers: int, seed: int
) -> DataFrame:
    """Find candidate pairs per bucket using the inner bands. Oversized buckets are searched two slices at a time."""
    num_bands = banding.inner_bands
    band_bits = banding.inner_signs
    max_distance = banding.max_differing

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        packed = np.frombuffer(b"".join(tile["signs"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        bits = np.unpackbits(packed, axis=1)
        words = packed.view(np.uint64)
        rng, pair_ids = np.random.default_rng(
            [seed, tile["bucket"][0].as_py()]
        ), np.empty(0, np.int64)
        for _ in range(num_bands):
            keys = bits[:, rng.choice(bits.shape[1], band_bits, replace=False)] @ (
                1 << np.arange(band_bits)
            )
            order = np.argsort(keys, kind="stable")
            pair_counts = np.searchsorted(
                keys[order], keys[order], "right"
            ) - np.arange(1, len(keys) + 1)
            left_idx = np.repeat(np.arange(len(keys)), pair_counts)
            a = order[left_idx]
            b = order[
                left_idx + np.cumsum(pair_counts)[left_idx] - np.arange(len(left_idx))
            ]
            is_candidate = (
                np.bitwise_count(words[a] ^ words[b]).sum(axis=1) <= max_distance
            )
            pair_ids = np.union1d(pair_ids, (a * len(tile) + b)[is_candidate])
        return pa.table(
            [
                tile["ticker"].take(indices)
                for indices in np.divmod(pair_ids, len(tile))
            ],
            ["ticker_a", "ticker_b"],
        )

    bucketed = signatures.select(explode("buckets").alias("bucket"), "ticker", "signs")
    slice_counts = bucketed.groupBy("bucket").agg(
        tile_count(count("*"), tile_tickers).alias("slices")
    )
    own_slice = pmod(F.hash("ticker"), "slices")
    other_slice = col("other")
    return (
        bucketed.join(
            materialize(slice_counts.filter(col("slices") > 2)), "bucket", "left"
        )
        .fillna({"slices": 1})
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            "bucket",
            "ticker",
            "signs",
            least(own_slice, other_slice).alias("low"),
            greatest(own_slice, other_slice).alias("high"),
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(search_tile, "ticker_a STRING, ticker_b STRING")
    )


def _colocate_vectors(
    pairs: DataFrame, vectors: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash-partition the vectors and append replicas that list the local tickers (`hosts`) to compare against.

    A vector is replicated to a partition at most once, however many pairs it has there. To balance the replicas,
    partitions form a ring and each pair is compared in the partition at most half the ring behind the other.
    """

    def get_partition_id(ticker: Column | str) -> Column:
        return pmod(xxhash64(ticker), lit(num_partitions)).cast("int")

    a, b = col("ticker_a"), col("ticker_b")
    a_is_host = (
        2 * pmod(get_partition_id(b) - get_partition_id(a), lit(num_partitions))
        <= num_partitions
    )
    replica_targets = (
        pairs.select(
            when(a_is_host, b).otherwise(a).alias("ticker"),
            when(a_is_host, a).otherwise(b).alias("host"),
        )
        .repartition("ticker")
        .distinct()
        .groupBy("ticker", get_partition_id("host").alias("home"))
        .agg(collect_list("host").alias("hosts"))
    )
    replicas = replica_targets.join(vectors.hint("merge"), "ticker")
    all_vectors = vectors.withColumn("home", get_partition_id("ticker")).unionByName(
        replicas, allowMissingColumns=True
    )
    return all_vectors.repartitionById(num_partitions, "home").sortWithinPartitions(
        isnotnull("hosts")
    )


def _verify_pairs(
    pairs: DataFrame, vectors: DataFrame, num_partitions: int, min_similarity: float
) -> DataFrame:
    """Return the distinct `pairs` whose exact `similarity` is at least `min_similarity`."""
    batch_size = _PAIR_BATCH_SIZE

    def align_to_calendar(
        calendar: np.ndarray, days: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        _, target_idx, source_idx = np.intersect1d(
            calendar, days, assume_unique=True, return_indices=True
        )
        aligned = np.zeros((len(matrix), len(calendar)))
        aligned[:, target_idx] = matrix[:, source_idx]
        return aligned

    def merge_blocks(blocks: list[Block]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        tickers = pa.concat_arrays([block[0] for block in blocks])
        calendar = np.unique(np.concatenate([block[1] for block in blocks]))
        merged = np.empty((len(tickers), len(calendar)))
        end = len(tickers)
        while blocks:
            _, days, matrix = blocks.pop()
            merged[end - len(matrix) : end] = align_to_calendar(calendar, days, matrix)
            end -= len(matrix)
        return (
            pa.table({"host": tickers, "row": np.arange(len(tickers))}),
            calendar,
            merged,
        )

    def compute_similarities(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        local_blocks: list[Block] = []
        for labels, days, matrix in blocks:
            tickers, host_tickers = labels.flatten()
            if num_local := host_tickers.null_count:
                local_blocks.append(
                    (tickers.take(np.arange(num_local)), days, matrix[:num_local])
                )
            if num_local == len(tickers):
                continue
            if local_blocks:
                local_index, calendar, local_matrix = merge_blocks(local_blocks)
            candidates = pa.table(
                {
                    "guest": host_tickers.value_parent_indices(),
                    "host": host_tickers.flatten(),
                }
            )
            matched = candidates.join(
                local_index, "host", join_type="inner", use_threads=False
            )
            replica_rows = matched["guest"].to_numpy()
            local_rows = matched["row"].to_numpy()
            matrix = align_to_calendar(calendar, days, matrix)
            similarities = np.empty(len(matched))
            for start in range(0, len(matched), batch_size):
                batch = slice(start, start + batch_size)
                similarities[batch] = np.einsum(
                    "ij,ij->i",
                    matrix[replica_rows[batch]],
                    local_matrix[local_rows[batch]],
                )
            scored = pa.table(
                {
                    "guest": tickers.take(replica_rows),
                    "host": matched["host"],
                    "similarity": similarities,
                }
            )
            yield from scored.filter(similarities >= min_similarity).to_batches()

    a = least("guest", "host").alias("ticker_a")
    b = greatest("guest", "host").alias("ticker_b")
    colocated = _colocate_vectors(pairs, vectors, num_partitions).select(
        struct("ticker", "hosts").alias("who"), "days", "values"
    )
    similar_pairs = map_blocks(
        colocated,
        compute_similarities,
        "guest STRING, host STRING, similarity DOUBLE",
        label="who",
    )
    return similar_pairs.select(a, b, "similarity")


def correlated_ticker_pairs(
    vectors: DataFrame,
    min_similarity: float = 0.8,
    miss_rate: float = 0.01,
    seed: int = 1,
    tile_tickers: int = TICKERS_PER_TILE,
    home_cells: int = CELLS_PER_PARTITION,
) -> DataFrame:
    """Find ticker pairs whose return vectors have a dot product of at least `min_similarity`.

    Similarities are exact. The false negative rate is about `miss_rate` at the threshold and far lower above it.
    """
    num_tickers = vectors.count()
    num_days = vectors.select(explode("days")).distinct().count()
    banding = choose_banding(num_tickers, min_similarity, miss_rate, tile_tickers)
    pairs = _find_candidate_pairs(
        _compute_signatures(vectors, banding, seed), banding, tile_tickers, seed
    )
    return _verify_pairs(
        pairs,
        vectors,
        max(math.ceil(num_tickers * num_days / home_cells), 1),
        min_similarity,
    )
