"""Top-N row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

MAX_EARLY_LIMIT = 1_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per key, optionally with a 1-based row number in `rank_col`.

    Spark applies limits up to `MAX_EARLY_LIMIT` both before and after the shuffle, so each task shuffles at most
    `limit` rows for a hot key.
    """
    col_name = rank_col or "_place"
    ranked = df.withColumn(
        col_name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col(col_name) <= limit)
    return top_rows if rank_col else top_rows.drop(col_name)
