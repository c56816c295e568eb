"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tickerloom.session import checkpoint

LINKS_PER_MERGE = 1_000_000


def _find_local_leaders(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Map each `node` in a block of edges to its `leader`, the lowest-hashing node of its component in that block."""

    def label_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block)
        endpoints = pa.concat_arrays(
            [*table["node"].chunks, *table["other"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [table["node_hash"].to_numpy(), table["other_hash"].to_numpy()]
        )
        order = np.argsort(hashes)
        pairs = np.argsort(order)[codes].reshape(2, -1)
        roots = np.arange(len(order))
        while pairs.size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            pairs = roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        nodes = endpoints.dictionary.take(order)
        return pa.record_batch(
            [nodes, nodes.take(roots), hashes[order][roots]],
            ["node", "leader", "leader_hash"],
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield label_block(block)
                block = []
        if block:
            yield label_block(block)

    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return hashed.mapInArrow(
        label_partition, f"node {node_type}, leader {node_type}, leader_hash long"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("other", "other_leader"), "other")
        .filter(col("leader") != col("other_leader"))
        .select(
            least("leader", "other_leader").alias("node"),
            greatest("leader", "other_leader").alias("other"),
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_block: int = LINKS_PER_MERGE
) -> DataFrame:
    """Label each `node` in a two-column edge list with an arbitrary representative (`leader`) of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is mapped to a nearby node with a low
    hash, edges are rewritten between the leaders, and the smaller graph is contracted again with a new hash seed until
    the remaining edges fit in one block of `edges_per_block`. The number of iterations is logarithmic in the graph's
    size, even for a path graph.
    """
    edges = checkpoint(edges.toDF("node", "other"))
    leader_mappings: list[DataFrame] = []
    while edges.count() > edges_per_block:
        local_leaders = _find_local_leaders(
            edges, len(leader_mappings), edges_per_block
        )
        min_leader = F.min(struct("leader_hash", "leader"))["leader"]
        leader_mappings.append(
            checkpoint(local_leaders.groupBy("node").agg(min_leader.alias("leader")))
        )
        edges = checkpoint(_contract_edges(edges, leader_mappings[-1]))

    labels = checkpoint(
        _find_local_leaders(
            edges.coalesce(1), len(leader_mappings), edges_per_block
        ).drop("leader_hash")
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = checkpoint(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels
