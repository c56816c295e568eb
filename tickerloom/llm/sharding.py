"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and each shard's virtual nodes are hashed onto a ring. In ring order, each key is assigned to the first node
clockwise whose shard has spare capacity. Adjacent keys therefore tend to share a shard, so the assignment reduces to
a short list of contiguous runs that can be computed from the row count of each ring cell.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tickerloom.llm.expressions import create_literal_table
from tickerloom.operators.numbering import ROW_NO, number_rows

RING_CELLS = 1 << 16
VIRTUAL_NODES = 256


def build_hash_ring(
    n_shards: int, virtual_nodes: int, seed: int
) -> list[tuple[float, int]]:
    """Return (position, shard) for all virtual nodes in ring order. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, node: int) -> float:
        digest = hashlib.blake2b(
            f"{seed}:{shard}:{node}".encode(), digest_size=6
        ).digest()
        return RING_CELLS * int.from_bytes(digest, "big") / (1 << 48)

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard. Without slack, the capacities sum to exactly `n_rows`."""
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _plan_runs(
    cell_counts: Mapping[int, int],
    nodes: list[tuple[float, int]],
    capacities: list[int],
) -> list[dict]:
    """Return inclusive row number ranges (`first`, `last`), each with its `shard` and `first_slot` in that shard."""
    loads = [0] * len(capacities)
    runs = []
    next_row = 1
    available_nodes = list(nodes)
    for cell, remaining in sorted(cell_counts.items()):
        while remaining:
            node_index = bisect.bisect_left(available_nodes, (cell,)) % len(
                available_nodes
            )
            shard = available_nodes[node_index][1]
            n_assigned = min(remaining, capacities[shard] - loads[shard])
            if not n_assigned:
                del available_nodes[node_index]
                continue
            if not runs or runs[-1]["shard"] != shard:
                runs.append(
                    {"first": next_row, "shard": shard, "first_slot": loads[shard]}
                )
            loads[shard], next_row, remaining = (
                loads[shard] + n_assigned,
                next_row + n_assigned,
                remaining - n_assigned,
            )
            runs[-1]["last"] = next_row - 1
    return runs


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a zero-based `slot` that numbers each shard's rows in pseudo-random order.

    Each shard is capped at 1 + `slack` times the mean row count, rounded up; without slack, counts differ by at most
    one. More slack means fewer keys overflow, so fewer rows are reassigned when rows or shards are added.
    Reassignment is lowest when the total number of virtual nodes is far below the number of ring cells. Empty input
    produces no rows.

    The result is independent of the input partitioning. Null keys are hashed like any other. Rows with the same key
    get distinct slots and overflow individually, so a hot key skews neither shards nor tasks. Existing `shard` and
    `slot` columns are overwritten.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and the slack cannot be negative."
        )
    df = df.select(xxhash64(lit(seed), key).alias("point"), struct("*").alias("row"))
    sort_keys = {
        "cell": pmod("point", lit(RING_CELLS)),
        "point": col("point"),
        "content": xxhash64(col("row").cast("string")),
    }
    # Add a tiebreaker so the sort can split duplicate rows. Pre-sorting keeps it deterministic across task retries.
    presorted = df.withColumns(sort_keys).sortWithinPartitions(*sort_keys)
    numbered, n_rows = number_rows(
        presorted.withColumn("copy", monotonically_increasing_id()),
        [*sort_keys, "copy"],
    )
    cell_counts = dict(numbered.groupBy("cell").count().collect())
    runs = _plan_runs(
        cell_counts,
        build_hash_ring(n_shards, virtual_nodes, seed),
        compute_shard_capacities(n_rows, n_shards, slack),
    )

    # The run count is bounded by virtual nodes plus shards. Binning row numbers turns the range join into an equi-join.
    bin_size = n_rows // max(len(runs), 1) + 1
    plan = create_literal_table(
        df.sparkSession, runs, "first long, last long, shard int, first_slot long"
    )
    plan = plan.withColumn(
        "stretch", expr(f"explode(sequence(first div {bin_size}, last div {bin_size}))")
    )
    return (
        numbered.withColumn("stretch", expr(f"{ROW_NO} div {bin_size}"))
        .join(broadcast(plan), "stretch")
        .filter(col(ROW_NO).between(col("first"), col("last")))
        .select(
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col("first_slot") + col(ROW_NO) - col("first"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N/` with consecutive slots per file.

    Each shard is split into ranges of `rows_per_file` rows so that multiple tasks can write it in parallel.
    """
    file_index = floor(col("slot") / rows_per_file)
    ordered = df.repartition("shard", file_index).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
