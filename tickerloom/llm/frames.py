"""Join and running total helpers optimized for wide rows and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

SIEVE_WORDS = 1 << 20


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `rows.join(lookup, keys, how)`, but treat null join keys as equal."""
    join_condition = [
        col(f"_rows.{key}").eqNullSafe(col(f"_lookup.{key}")) for key in keys
    ]
    joined_df = rows.alias("_rows").join(lookup.alias("_lookup"), join_condition, how)
    lookup_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    return joined_df.select("_rows.*", *(f"_lookup.{name}" for name in lookup_cols))


def join_group_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join rows to their group aggregates so that adaptive query execution (AQE) can split skewed partitions.

    AQE only handles skew in joins that shuffle both sides themselves. A plain join would reuse the aggregate's
    partitioning, but a null-safe join key is a new expression and forces a shuffle.
    """
    return join_null_safe(rows, totals, [key])


def _bloom_filter_position(
    rows: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a key of `rows`, and the mask of its three bits in that word."""
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return pmod(key_hash, lit(num_words)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup` and definite non-matches, without shuffling `rows`.

    A Bloom filter of at most `SIEVE_WORDS` words is broadcast, regardless of the lookup size. A saturated filter
    only adds false positives to the first DataFrame.
    """
    word_idx, mask = _bloom_filter_position(rows, keys, SIEVE_WORDS)
    bloom_df = broadcast(
        lookup.groupBy(word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .alias("_sieve")
    )
    might_contain = (col("_sieve.word") == word_idx) & (
        col("_sieve.bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"],
) -> DataFrame:
    """Perform an exact, null-safe join optimized for wide `rows` where only a minority have a match in `lookup`.

    Only the possible matches from `split_by_bloom_filter` are shuffled. The lookup is read twice, so materialize it
    first if it is expensive to compute.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup, keys)
    joined_df = join_null_safe(candidates_df, lookup, keys, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def with_label(
    rows: DataFrame, labels: DataFrame, key: str, label: str, values: Sequence[int]
) -> DataFrame:
    """Return each wide row as a `row` struct with its `label`, which is one of a small set of `values`.

    `labels` must contain every key exactly once. One Bloom filter is built per value, using `SIEVE_WORDS` words in
    total. A key always matches the filter for its own label, so only rows that match multiple filters are shuffled.
    """
    word_idx, mask = _bloom_filter_position(
        rows, [key], max(SIEVE_WORDS // len(values), 1)
    )
    filters = (
        bit_or(when(col(label) == value, mask)).alias(f"_bits_{i}")
        for i, value in enumerate(values)
    )
    bloom_df = broadcast(labels.groupBy(word_idx.alias("_word")).agg(*filters))
    candidates = [
        when(col(f"_bits_{i}").bitwiseAND(mask) == mask, value)
        for i, value in enumerate(values)
    ]
    probed_df = rows.select(key, struct("*").alias("row")).join(
        bloom_df, col("_word") == word_idx
    )
    has_single_match = size(array_compact(array(*candidates))) == 1
    resolved_df = join_null_safe(
        probed_df.filter(~has_single_match), labels, [key]
    ).select("row", label)
    return resolved_df.union(
        probed_df.filter(has_single_match).select("row", coalesce(*candidates))
    )


def with_preceding_totals(
    rows: DataFrame,
    group: str,
    block: str,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = lambda left, right: left + right,
) -> DataFrame:
    """Add a column per entry in `values` with `agg_func` applied over the group's preceding rows (0 if none).

    Rows are ordered by `block`, then by `order_by`. Each block is scanned independently and the group-level window
    sees only one row per block, so a group of any size is distributed across all tasks. `group` and `block` must
    not contain nulls.
    """
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(group).orderBy(block).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(group, block).orderBy(*order_by).rowsBetween(*frame_bounds)
    )

    def aggregate_over(value: Column, window: Window) -> Column:
        return coalesce(agg_func(value).over(window), lit(0))

    block_offsets_df = (
        rows.groupBy(group, block)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: aggregate_over(col(name), preceding_blocks) for name in values}
        )
    )
    return rows.join(block_offsets_df, [group, block]).withColumns(
        {
            name: combine(col(name), aggregate_over(value, preceding_rows))
            for name, value in values.items()
        }
    )
