"""Bin-pack document pieces into training sequences by pairing large pieces and placing the rest by best fit.

A piece is large if it exceeds a third of the capacity, so a sequence holds at most two. Repeatedly pairing the
longest large piece with the longest one that fits alongside it maximises the number of pairs. The remaining pieces
are placed best-fit decreasing: longest first, each into the smallest gap that fits.

Pieces of equal length are interchangeable, so the plan is built from a length histogram, one run of sequences at a
time. Spark then assigns pieces to the planned slots. The result is identical to a single pass over all pieces, with
no wasted space at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import broadcast_if_small, checkpoint

_PLACEMENT_COLUMNS = [
    "stretch",
    "first_row",
    "last_row",
    "first_sequence",
    "each",
    "first_offset",
]


class PlacementRun(NamedTuple):
    """A run of consecutive `sequences` from `first_sequence`, with `each` pieces of `length` starting at `offset`."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def _pair_large_pieces(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield the lengths of the one or two large pieces that start a sequence, and the number of such sequences."""
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest = lengths[-1]
        num_candidates = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (remaining[longest] == 1)
        )
        pairing = (
            (longest, lengths[num_candidates - 1]) if num_candidates else (longest,)
        )
        num_sequences = min(
            remaining[length] // pairing.count(length) for length in pairing
        )
        yield pairing, num_sequences
        for length in pairing:
            remaining[length] -= num_sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan placements from the piece count per length. Ties between equal gaps go to the earliest sequence.

    Each length adds at most three ranges of equally filled sequences, and filling a gap more than halves it. The plan
    therefore has O(capacity * log(capacity)) runs, regardless of the number of pieces.
    """
    runs: list[PlacementRun] = []
    gaps: list[tuple[int, int, int]] = []
    next_sequence = 0
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    for pairing, num_sequences in _pair_large_pieces(large_counts, capacity):
        for i, length in enumerate(dict.fromkeys(pairing)):
            runs.append(
                PlacementRun(
                    length,
                    next_sequence,
                    num_sequences,
                    pairing.count(length),
                    sum(pairing[:i]),
                )
            )
        insort(gaps, (capacity - sum(pairing), next_sequence, num_sequences))
        next_sequence += num_sequences

    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            if (best_fit_index := bisect_left(gaps, (length,))) < len(gaps):
                gap, first_sequence, num_sequences = gaps.pop(best_fit_index)
            else:
                gap = capacity
                first_sequence = next_sequence
                num_sequences = max(remaining // (capacity // length), 1)
                next_sequence += num_sequences
            pieces_per_sequence = min(gap // length, remaining)
            num_filled = min(remaining // pieces_per_sequence, num_sequences)
            runs.append(
                PlacementRun(
                    length,
                    first_sequence,
                    num_filled,
                    pieces_per_sequence,
                    capacity - gap,
                )
            )
            insort(
                gaps, (gap - pieces_per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    gaps, (gap, first_sequence + num_filled, num_sequences - num_filled)
                )
            remaining -= num_filled * pieces_per_sequence
    return runs


def _build_placement_table(
    spark: SparkSession, runs: list[PlacementRun], bucket_size: int
) -> DataFrame:
    """Build a lookup table of the row number range for each run, with pieces numbered longest first.

    Each run is listed under every row number bucket (`stretch`) it overlaps, turning the range join into an equi-join.
    """
    placements, first_row = [], 1
    for run in sorted(runs, key=lambda run: -run.length):
        last_row = first_row + run.sequences * run.each - 1
        for bucket in range(first_row // bucket_size, last_row // bucket_size + 1):
            placements.append(
                (bucket, first_row, last_row, run.first_sequence, run.each, run.offset)
            )
        first_row = last_row + 1
    columns = {
        name: pa.array([placement[i] for placement in placements], pa.int64())
        for i, name in enumerate(_PLACEMENT_COLUMNS)
    }
    return broadcast_if_small(spark.createDataFrame(pa.table(columns)), len(placements))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a zero-based `sequence_id` and a contiguous `offset` within it.

    Pieces of equal length are ordered by doc_id (nulls first) and piece, so the result is independent of partitioning.
    Duplicate rows are placed separately, and empty input returns no rows. Existing `sequence_id` and `offset` columns
    are overwritten; other columns pass through. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    checkpointed_df = checkpoint(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    length = col("row.length")
    counts = dict(
        checkpointed_df.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    runs = plan_packing(counts, capacity)
    numbered = number_rows(checkpointed_df, [length.desc(), "row.doc_id", "row.piece"])
    bucket_size = numbered.total // (len(runs) + 1) + 1
    return (
        numbered.rows.withColumn("stretch", expr(f"{ROW_NO} div {bucket_size}"))
        .join(_build_placement_table(pieces.sparkSession, runs, bucket_size), "stretch")
        .filter(col(ROW_NO).between(col("first_row"), col("last_row")))
        .selectExpr(
            "row.*",
            f"first_sequence + ({ROW_NO} - first_row) div each AS sequence_id",
            f"first_offset + ({ROW_NO} - first_row) % each * row.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, length, token `ids` and `pieces` metadata.

    Piece offsets mark the boundaries that attention must not cross. Sequences are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
