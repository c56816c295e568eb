"""A salted many-to-many equi-join that spreads skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence

TILE_ROWS = 2_000


def tile_count(group_size: Column, tile_rows: int = TILE_ROWS) -> Column:
    """Return the number of slices needed for a group of `group_size` rows."""
    return ceil(group_size / tile_rows).cast("int")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join `left` and `right` on `keys`, salting large groups.

    Both sides need a `tiles` column with the same value for equal keys. A group is hashed by row ID into that many
    slices, and each pair of left and right slices gets its own join key. Single-tile groups are joined as usual.
    """

    def add_salt(
        df: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(F.hash(row_id), "tiles"))
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col("tiles") - 1))
        ).drop("tiles")

    salt_cols = ["_left_slice", "_right_slice"]
    return (
        add_salt(left, left_id, *salt_cols)
        .join(add_salt(right, right_id, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
