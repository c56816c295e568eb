"""Partition chart points into blocks whose moving averages can be computed independently, and assign new points.

A stock with too many rows for one task is split into blocks. Each starts with overlap rows (flagged `borrowed`):
copies of the preceding rows that its first windows need. Points are ordered by date and key, and new points have
higher keys, so the date alone determines which blocks a new point belongs to. An insert can only push older rows out
of a window, never bring one in, so a block never needs an existing row that it doesn't already contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tickerloom.analytics.summaries import chart_points
from tickerloom.operators.hot_groups import transform_by_group_size
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import materialize

BLOCK = ["stock_id", "block"]
ORDER = ["date", "price_id"]
# A block receives new points dated in [`reach_from`, `own_until`); those before `own_from` are overlap rows.
# Null means unbounded.
DIRECTORY_SCHEMA = "stock_id BIGINT, block BIGINT, reach_from DATE, own_from DATE, own_until DATE, rows BIGINT"

_BOUNDS = ["reach_from", "own_from", "own_until"]


def split_into_blocks(
    prices: DataFrame, max_window_size: int, block_rows: int
) -> DataFrame:
    """Assign each chart point in `prices` to a `block`, adding overlap rows flagged as `borrowed`."""

    def assign_single_block(df: DataFrame) -> DataFrame:
        return chart_points(df).withColumns(
            {"block": lit(0).cast("bigint"), "borrowed": lit(False)}
        )

    def assign_overlapping_blocks(df: DataFrame) -> DataFrame:
        primary_block, last_block = (
            floor((col(ROW_NO) + offset) / block_rows)
            for offset in (0, max_window_size - 1)
        )
        numbered = number_rows(chart_points(df), ["stock_id", *ORDER]).rows
        blocks = numbered.withColumn(
            "block", explode(sequence(primary_block, last_block))
        )
        return blocks.withColumn("borrowed", col("block") != primary_block).drop(ROW_NO)

    return transform_by_group_size(
        prices, "stock_id", assign_single_block, assign_overlapping_blocks, block_rows
    )


def build_block_directory(points: DataFrame, max_window_size: int) -> DataFrame:
    """Return the date bounds and row count of each newly split block, excluding blocks with only overlap rows."""
    blocks = points.groupBy(*BLOCK).agg(
        F.min("date").alias("first"),
        F.min(when(~col("borrowed"), col("date"))).alias("first_own"),
        count_if("borrowed").alias("copies"),
        count("*").alias("rows"),
    )
    stock_window = Window.partitionBy("stock_id").orderBy("block")
    has_previous = row_number().over(stock_window) > 1
    return blocks.filter(isnotnull("first_own")).select(
        *BLOCK,
        when(has_previous & (col("copies") >= max_window_size - 1), col("first")).alias(
            "reach_from"
        ),
        when(has_previous, col("first_own")).alias("own_from"),
        lead("first_own").over(stock_window).alias("own_until"),
        "rows",
    )


def _true_or_null(condition: str) -> Column:
    return coalesce(expr(condition), lit(True))


def assign_to_blocks(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Like `split_into_blocks`, but assign new `prices` to the blocks in `directory`. A new stock gets one block.

    The range join uses distinct dates rather than rows and excludes blocks with an empty date range, so per stock
    both sides of the join are bounded by the number of calendar days.
    """
    points = chart_points(prices)
    eligible_blocks = directory.filter(_true_or_null("reach_from < own_until"))
    assignments = (
        points.select("stock_id", "date")
        .distinct()
        .join(eligible_blocks, "stock_id", "left")
        .filter(_true_or_null("date >= reach_from") & _true_or_null("date < own_until"))
        .select(
            "stock_id",
            "date",
            "block",
            (~_true_or_null("date >= own_from")).alias("borrowed"),
        )
        .fillna({"block": 0})
    )
    return points.join(materialize(assignments), ["stock_id", "date"])


def update_block_directory(
    directory: DataFrame, assigned_points: DataFrame
) -> DataFrame:
    """Return `directory` updated with the row counts and any new blocks from `assigned_points`."""
    added_counts = assigned_points.groupBy(*BLOCK).agg(count("*").alias("rows"))
    combined = directory.unionByName(added_counts, allowMissingColumns=True)
    return combined.groupBy(*BLOCK).agg(
        *(F.max(name).alias(name) for name in _BOUNDS), F.sum("rows").alias("rows")
    )
