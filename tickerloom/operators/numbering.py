"""Global row numbers and ranks, computed without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    floor,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
)

from tickerloom.session import checkpoint

ROW_NO = "row_no"

# `monotonically_increasing_id` stores the position within a partition in this many low bits and the partition ID above.
_POSITION_BITS = 33
_TIE_BLOCK_ROWS = 1_000_000


class NumberedRows(NamedTuple):
    """Rows with a unique `row_no` between 1 and `total`."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str] = ()) -> NumberedRows:
    """Assign consecutive row numbers from 1 in `order_by` order, skipping the sort if no order is given.

    The range-partitioned rows are checkpointed, so the numbers stay stable across reads even after executor
    loss. Only one count per partition is collected to the driver.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    with_ids = checkpoint(ordered.withColumn(ROW_NO, monotonically_increasing_id()))
    partition_id = shiftright(ROW_NO, _POSITION_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    position = col(ROW_NO).bitwiseAND((1 << _POSITION_BITS) - 1)
    return NumberedRows(
        with_ids.withColumn(ROW_NO, offset + position), sum(partition_sizes.values())
    )


def assign_ids(numbered: NumberedRows, key: str, last_id: int) -> DataFrame:
    """Add the surrogate key column `key`, computed as `last_id` plus the row number."""
    return numbered.rows.withColumn(key, col(ROW_NO) + last_id)


def descending_ranks(
    df: DataFrame, key: str, rank_cols: Mapping[str, str]
) -> DataFrame:
    """Return each `key`'s global descending ranks; `rank_cols` maps output names to numeric source columns.

    A rank is 1 plus the number of greater values, so ties share a rank. Nulls are not ranked, and keys with only nulls
    are omitted. All columns are ranked in one distributed sort, and long runs of ties are split into blocks.
    """
    rank_names = list(rank_cols)
    # Doubles lose integer precision above 2^53, so add the integer value as a secondary sort key.
    sort_keys = [
        struct(
            col(column).cast("double").alias("value"),
            col(column).try_cast("bigint").alias("whole"),
        )
        for column in rank_cols.values()
    ]
    unpivoted = df.select(
        key, posexplode(array(*sort_keys)).alias("metric", "cell")
    ).filter("cell.value IS NOT NULL")
    numbered = number_rows(unpivoted, ["metric", desc("cell"), key]).rows
    blocked = numbered.withColumn("block", floor(col(ROW_NO) / _TIE_BLOCK_ROWS))
    tie_starts = (
        blocked.groupBy("metric", "cell", "block")
        .agg(F.min(ROW_NO).alias("tie_start"))
        .withColumn(
            "tie_start", F.min("tie_start").over(Window.partitionBy("metric", "cell"))
        )
    )
    metric_starts = dict(numbered.groupBy("metric").agg(F.min(ROW_NO)).collect())
    rank_exprs = [
        F.max(
            when(
                col("metric") == metric,
                col("tie_start") - metric_starts.get(metric, 1) + 1,
            )
        ).alias(name)
        for metric, name in enumerate(rank_names)
    ]
    return (
        blocked.join(tie_starts, ["metric", "cell", "block"])
        .groupBy(key)
        .agg(*rank_exprs)
    )
