"""Represent each ticker's returns as a date-indexed unit vector for similarity search and factor analysis."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sqrt,
    struct,
    transform,
    unix_date,
)

from tickerloom.analytics.series import STOCK_KEYS, closes_with_returns
from tickerloom.session import checkpoint

# Tickers, the sorted union of their return dates, and a dense tickers x days matrix.
Block = tuple[pa.Array, np.ndarray, np.ndarray]

_BLOCK_TICKERS = 512


def return_vectors(closes: DataFrame, min_returns: int = 60) -> DataFrame:
    """Build each ticker's vector of epoch `days` and `values`, its mean-centred, L2-normalised returns.

    Tickers with too few returns or zero variance are excluded. A vector has at most one entry per calendar day.
    """
    daily_return = col("daily_return")
    centred = closes_with_returns(closes).withColumn(
        "value", daily_return - avg(daily_return).over(Window.partitionBy("stock_id"))
    )
    vectors = centred.groupBy(*STOCK_KEYS).agg(
        collect_list(struct(unix_date("date").alias("day"), "value")).alias("points"),
        sqrt(F.sum(col("value") * col("value"))).alias("length"),
        (
            (count("*") >= min_returns) & (F.min(daily_return) < F.max(daily_return))
        ).alias("usable"),
    )
    values = transform("points.value", lambda value: value / col("length"))
    return checkpoint(
        vectors.filter("usable").select(
            "ticker", col("points.day").alias("days"), values.alias("values")
        )
    )


def map_blocks(
    vectors: DataFrame,
    func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    schema: str,
    label: str = "ticker",
) -> DataFrame:
    """Apply `func` to each partition's vectors, passed as dense blocks of a few hundred rows.

    `label` names the column that identifies the rows of a block.
    """
    block_size = _BLOCK_TICKERS

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                chunk = batch.slice(start, block_size)
                days, col_idx = np.unique(
                    chunk["days"].flatten().to_numpy(), return_inverse=True
                )
                row_idx = np.repeat(
                    np.arange(chunk.num_rows), chunk["days"].value_lengths().to_numpy()
                )
                matrix = np.zeros((chunk.num_rows, len(days)))
                matrix[row_idx, col_idx] = chunk["values"].flatten().to_numpy()
                yield chunk[label], days, matrix

    return vectors.mapInArrow(lambda batches: func(iter_blocks(batches)), schema)
