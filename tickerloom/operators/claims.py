"""Distributed greedy allocation of items to claimants in priority order (serial dictatorship)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    every,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from tickerloom.operators.claim_blocks import allocate_blocks
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import broadcast_if_small, checkpoint

MAX_QUEUE_CLAIMANTS = 10_000
# Up to this many claimants are handled by one SQL expression, which is quadratic but avoids starting a Python worker.
SHORT_QUEUE_THRESHOLD = 500


def _cut_lists(
    wishes: DataFrame, turn: str, preference: Sequence[str], quota: int
) -> DataFrame:
    """Truncate each preference list after its `quota`-th item that no earlier claimant requests.

    A list is marked `_settled` if it then contains only such items.
    """
    first_claimants = checkpoint(
        wishes.groupBy("_item").agg(F.min(turn).alias("_earliest"))
    )
    is_uncontested = col(turn) == col("_earliest")
    claimant_window = Window.partitionBy(turn)
    prior_uncontested = count_if(is_uncontested).over(
        claimant_window.orderBy(*preference).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        wishes.join(first_claimants, "_item")
        .withColumn("_place", (prior_uncontested + 1).cast("int"))
        .filter(col("_place") <= quota)
        .select(
            *wishes.columns,
            "_place",
            every(is_uncontested).over(claimant_window).alias("_settled"),
        )
    )


def _allocate_queue(
    wishes: DataFrame,
    turn: str,
    preference: Sequence[str],
    quota: int,
    max_claimants: int,
) -> DataFrame:
    """Allocate `_item`s sequentially to a small number of claimants.

    At most `max_claimants * quota` items are allocated in total, so preference lists are truncated to that length.
    """

    def allocate_items(acc: Column, claimant: Column) -> Column:
        selected = F.slice(array_except(claimant["items"], acc["_item"]), 1, quota)
        ranked = transform(
            selected, lambda item, index: struct(claimant[turn], item, index + 1)
        )
        return concat(acc, ranked.cast(result_type))

    items = sort_array(collect_list(struct(*preference, "_item")))["_item"]
    result_type = f"array<struct<{turn}: {wishes.schema[turn].dataType.simpleString()}, _item: string, _place: int>>"
    preference_lists = (
        top_n_per_key(wishes, [turn], preference, max_claimants * quota)
        .groupBy(turn)
        .agg(items.alias("items"))
    )
    queue = preference_lists.agg(
        sort_array(collect_list(struct(turn, "items"))).alias("queue")
    )
    return queue.select(
        inline(aggregate("queue", array().cast(result_type), allocate_items))
    )


def allocate_in_order(
    wishes: DataFrame,
    turn: str,
    item: str,
    preference: Sequence[str],
    quota: int,
    place: str | None = None,
    queue_claimants: int = MAX_QUEUE_CLAIMANTS,
) -> DataFrame:
    """Return the requests granted when each claimant, in `turn` order, takes its first `quota` available items.

    A claimant may request an item only once, and null items never conflict. `wishes` is scanned twice, so it
    should be materialized. `place` optionally names an output column that ranks each claimant's items from 1.

    Each pass first resolves, in parallel, all claimants whose choices no earlier claimant requests. The rest are
    processed in parallel blocks of `queue_claimants` (see `claim_blocks`). Confirmed claimants and their items are
    then removed. That covers at least the first block, and usually all claimants after one or two more passes to
    correct block boundaries.
    """
    fallback_key = concat_ws(":", turn, *preference)
    pending = wishes.withColumn(
        "_item", coalesce(concat(lit("="), col(item).cast("string")), fallback_key)
    )
    results = []
    while pending is not None:
        truncated = checkpoint(_cut_lists(pending, turn, preference, quota))
        resolved = truncated.filter("_settled")
        unresolved = truncated.filter("NOT _settled").drop("_settled", "_place")
        contested = unresolved.join(resolved, "_item", "left_anti")
        num_claimants = unresolved.select(turn).distinct().count()
        if num_claimants <= min(SHORT_QUEUE_THRESHOLD, queue_claimants):
            allocations = broadcast_if_small(
                _allocate_queue(
                    contested, turn, preference, quota, SHORT_QUEUE_THRESHOLD
                ),
                num_claimants * quota,
            )
            granted = unresolved.join(allocations, [turn, "_item"])
            pending = None
        else:
            granted, pending = allocate_blocks(
                contested, turn, preference, quota, num_claimants, queue_claimants
            )
        results += [resolved, granted]
    columns = [
        *wishes.columns,
        *([col("_place").cast("int").alias(place)] if place else []),
    ]
    return reduce(DataFrame.union, (df.select(columns) for df in results))
