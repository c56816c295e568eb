"""Allocate items speculatively to parallel blocks of claimants, then validate the result.

A block's available items depend on the preceding blocks, so it runs under two predictions. The optimistic one assumes
they take what they took in the previous pass, initially nothing. It fails only near a block boundary, unless a
displaced claim cascades through a whole block, and the next pass corrects that. The pessimistic one assumes they take
everything they request, which is correct for exactly those cascades. Each prediction is then validated against the
resulting allocations. It matches sequential allocation up to its first misprediction, and the first block of a group
never mispredicts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
)

from tickerloom.operators.components import connected_components
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import broadcast_if_small, checkpoint

_OPTIMISTIC_GUESS = 0
_NO_MISPREDICTION = (1 << 63) - 1
_ROWS_PER_BATCH = 50_000


def _allocate_speculatively(
    queued: DataFrame, priority_col: str, preference: Sequence[str], quota: int
) -> DataFrame:
    """Return, per prediction (`_guess`), each allocated `_item` with its `_place`, or a null one if predicted taken."""

    def generate_decisions(requests: Iterator[tuple]) -> Iterator[tuple]:
        for (_, group), group_requests in groupby(requests, itemgetter(0, 1)):
            allocated, first_claimant = (set(), set()), None
            for claimant, claimant_requests in groupby(group_requests, itemgetter(2)):
                counts = [0, 0]
                first_claimant = claimant if first_claimant is None else first_claimant
                for _, _, _, item, *predicted_owners in claimant_requests:
                    for prediction, owner in enumerate(predicted_owners):
                        if counts[prediction] == quota or item in allocated[prediction]:
                            continue
                        if owner is not None and owner < first_claimant:
                            yield item, group, prediction, claimant, None
                        else:
                            allocated[prediction].add(item)
                            counts[prediction] += 1
                            yield item, group, prediction, claimant, counts[prediction]

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decisions = generate_decisions(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while rows := list(islice(decisions, _ROWS_PER_BATCH)):
            items, *int_columns = zip(*rows)
            yield pa.record_batch(
                [
                    pa.array(items),
                    *(pa.array(column, pa.int64()) for column in int_columns),
                ],
                output_cols,
            )

    output_cols = ["_item", "_group", "_guess", priority_col, "_place"]
    optimistic_owner = when(
        isnotnull("_last_taker"), greatest("_last_taker", "_earliest")
    ).alias("_hopeful")
    ordered = queued.repartition("_block").sortWithinPartitions(
        "_block", "_group", priority_col, *preference
    )
    requests = ordered.select(
        "_block", "_group", priority_col, "_item", optimistic_owner, "_earliest"
    )
    return requests.mapInArrow(
        allocate_partition,
        ", ".join(["_item string", *(f"{name} long" for name in output_cols[1:])]),
    )


def allocate_blocks(
    requests: DataFrame,
    priority_col: str,
    preference: Sequence[str],
    quota: int,
    num_claimants: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Run one pass and return the confirmed allocations with their `_place`, and the unresolved requests, if any.

    Claimants connected by shared items are ordered contiguously as a `_group`, so few groups span a block boundary
    and a misprediction in one does not delay the others. A task keeps state only for its current block.
    """
    requests = checkpoint(requests)
    first_claimants = checkpoint(
        requests.groupBy("_item").agg(F.min(priority_col).alias("_earliest"))
    )
    if "_group" in requests.columns:
        claimant_groups = requests.select(priority_col, "_group").distinct()
        requests = requests.drop("_group")
    else:
        if num_claimants > block_size:
            claimant_groups = connected_components(
                requests.join(first_claimants, "_item")
                .select(priority_col, "_earliest")
                .distinct()
            )
        else:
            claimant_groups = requests.select(priority_col, lit(0)).distinct()
        requests = requests.withColumn("_last_taker", lit(None).cast("long"))
    queue = number_rows(
        claimant_groups.toDF(priority_col, "_group"), ["_group", priority_col]
    )
    blocks = queue.rows.select(
        priority_col, "_group", expr(f"({ROW_NO} - 1) div {block_size}").alias("_block")
    )
    queued = requests.join(broadcast_if_small(blocks, queue.total), priority_col)
    decisions = checkpoint(
        _allocate_speculatively(
            queued.join(first_claimants, "_item"), priority_col, preference, quota
        )
    )

    is_allocated = isnotnull("_place")
    owners = checkpoint(
        decisions.filter(is_allocated)
        .groupBy("_guess", "_item")
        .agg(F.min(priority_col).alias("_last_taker"))
    )
    is_mispredicted = is_allocated == coalesce(
        col("_last_taker") < col(priority_col), lit(False)
    )
    best_predictions = checkpoint(
        decisions.join(owners, ["_guess", "_item"], "left")
        .groupBy("_group", "_guess")
        .agg(
            F.min(
                when(is_mispredicted, col(priority_col)).otherwise(_NO_MISPREDICTION)
            ).alias("_mistake")
        )
        .groupBy("_group")
        .agg(
            max_by("_guess", "_mistake").alias("_guess"),
            F.max("_mistake").alias("_mistake"),
        )
    )
    num_groups, num_unresolved = best_predictions.agg(
        count("*"), count_if(col("_mistake") < _NO_MISPREDICTION)
    ).first()
    best_predictions = broadcast_if_small(best_predictions, num_groups)
    is_confirmed = col(priority_col) < col("_mistake")
    confirmed = (
        decisions.join(best_predictions, ["_group", "_guess"])
        .filter(is_allocated & is_confirmed)
        .select(priority_col, "_item", "_place")
    )
    granted = requests.join(confirmed, [priority_col, "_item"])
    if not num_unresolved:
        return granted, None
    unresolved = (
        queued.join(best_predictions, "_group")
        .filter(~is_confirmed)
        .drop("_block", "_guess", "_mistake", "_last_taker")
    )
    optimistic_owners = owners.filter(col("_guess") == _OPTIMISTIC_GUESS).drop("_guess")
    return granted, checkpoint(
        unresolved.join(confirmed, "_item", "left_anti").join(
            optimistic_owners, "_item", "left"
        )
    )
