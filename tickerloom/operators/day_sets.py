"""Bitmaps of the dates on which each stock has data.

A `word` covers 64 consecutive date keys and its `days` bitmap has one bit per key. This takes about 1/15 of the rows
of a distinct date list, which reduces shuffle volume and keeps the set broadcastable at larger data sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    sequence,
    shiftleft,
    shiftright,
    zeroifnull,
)


def day_word() -> Column:
    """Return the index of the bitmap word that contains a row's `date` key."""
    return shiftright("date", 6)


def day_bit() -> Column:
    """Return the bitmask for a row's `date` key within its word."""
    return expr("shiftleft(1L, date & 63)")


def build_day_bitmaps(facts: DataFrame, *other_aggregates: Column) -> DataFrame:
    """Build a `days` bitmap of the dates present per `stock_id` and `word`. Null dates give null `word` and `days`."""
    grouped = facts.groupBy("stock_id", day_word().alias("word"))
    return grouped.agg(bit_or(day_bit()).alias("days"), *other_aggregates)


def with_membership(
    df: DataFrame, bitmaps: DataFrame, output_col: str, stock: str = "stock_id"
) -> DataFrame:
    """Add a boolean `output_col` indicating whether a row's `stock` column and `date` are in `bitmaps`."""
    joined = df.withColumn("word", day_word()).join(bitmaps, [stock, "word"], "left")
    return joined.withColumn(
        output_col, zeroifnull(day_bit().bitwiseAND(col("days"))) != 0
    ).drop("word", "days")


def explode_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode each `days` bitmap into one row per `date` key whose bit is set."""
    first_key = shiftleft("word", 6)
    candidates = bitmaps.withColumn(
        "date", explode(sequence(first_key, first_key + 63))
    )
    return candidates.filter(day_bit().bitwiseAND(col("days")) != 0).drop(
        "word", "days"
    )
