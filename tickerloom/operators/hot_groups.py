"""Hot key detection and skew-tolerant sliding windows for groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, row_number, sequence

from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import materialize

MAX_GROUP_ROWS = 100_000

_MAX_LISTED_KEYS = 1_000


def transform_by_group_size(
    rows: DataFrame,
    key: str,
    ordinary: Callable[[DataFrame], DataFrame],
    oversized: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `oversized` to groups of more than `max_rows` rows and `ordinary` to the rest, then union the results.

    Groups are counted eagerly, in a job that shuffles only partial counts. `oversized` must also handle small groups,
    since it receives all groups when there are too many hot keys to list. Rows with a null key are dropped.
    """
    rows = rows.filter(col(key).isNotNull())
    hot_groups = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > max_rows)
        .take(_MAX_LISTED_KEYS + 1)
    )
    if not hot_groups:
        return ordinary(rows)
    if len(hot_groups) > _MAX_LISTED_KEYS:
        return oversized(rows)
    is_hot = col(key).isin([group[key] for group in hot_groups])
    return ordinary(rows.filter(~is_hot)).unionByName(oversized(rows.filter(is_hot)))


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int | None = None,
    place: str | None = None,
) -> DataFrame:
    """Add window `columns` that use at most `reach` preceding or following rows within a group.

    `order_by` must be unique within a group; `place` optionally names a column for the row number within it. With
    `block_rows`, the rows are sorted globally and split into blocks of that size. Each block overlaps its
    neighbours by `reach` rows on either side, so the result is unchanged.
    """
    if block_rows is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {**columns(window), **({place: row_number().over(window)} if place else {})}
        )

    numbered = number_rows(rows, [*keys, *order_by]).rows
    row_no = col(ROW_NO)
    block_ids = sequence(
        floor((row_no - reach) / block_rows), floor((row_no + reach) / block_rows)
    )
    windowed = (
        numbered.withColumn("_block", explode(block_ids))
        .withColumns(dict(columns(Window.partitionBy("_block", *keys).orderBy(ROW_NO))))
        .filter(col("_block") == floor(row_no / block_rows))
    )
    if place:
        group_starts = materialize(
            numbered.groupBy(*keys).agg(F.min(ROW_NO).alias(place))
        )
        windowed = windowed.join(group_starts, list(keys)).withColumn(
            place, (row_no - col(place) + 1).cast("int")
        )
    return windowed.drop("_block", ROW_NO)
