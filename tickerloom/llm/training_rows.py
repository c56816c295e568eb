"""Convert packed sequences to fixed-length training rows whose position and segment ids mark piece boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.llm.text_arrays import to_raw_bytes
from tickerloom.llm.tokens import TOKEN_DTYPE

_COLUMNS = ("input_ids", "position_ids", "segment_ids")
# Approximate number of tokens that a task pads at a time.
_BLOCK_TOKENS = 1 << 20


def _pad_sequences(
    batch: pa.RecordBatch, max_length: int, pad_id: int
) -> pa.RecordBatch:
    data, byte_offsets = to_raw_bytes(batch["ids"])
    lengths = np.diff(byte_offsets) // TOKEN_DTYPE.itemsize
    token_indices = np.arange(max_length, dtype=np.int32)
    if lengths.max() > max_length:
        raise ValueError(
            f"A sequence of {lengths.max()} tokens doesn't fit a row of {max_length}."
        )
    is_token = token_indices < lengths[:, None]
    input_ids = np.full(is_token.shape, pad_id, np.int32)
    is_piece_start = np.zeros_like(is_token)
    input_ids[is_token] = data.view(TOKEN_DTYPE)
    row_indices = np.repeat(
        np.arange(len(batch)), batch["offset"].value_lengths().to_numpy()
    )
    is_piece_start[row_indices, batch["offset"].flatten().to_numpy()] = True
    position_ids = (
        token_indices - np.maximum.accumulate(is_piece_start * token_indices, axis=1)
    ) * is_token
    segment_ids = np.cumsum(is_piece_start, axis=1, dtype=np.int32) * is_token
    row_offsets = np.arange(len(batch) + 1, dtype=np.int32) * max_length
    arrays = (
        pa.ListArray.from_arrays(row_offsets, matrix.ravel())
        for matrix in (input_ids, position_ids, segment_ids)
    )
    return pa.record_batch([batch["sequence_id"], *arrays], ["sequence_id", *_COLUMNS])


def training_rows(sequences: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return sequence_id and three arrays of `max_length` integers for each row of `packing.assemble_sequences`.

    `input_ids` are right-padded with `pad_id`. `position_ids` restart at 0 for each piece, and `segment_ids` number the
    pieces from 1 so that attention can be restricted to each piece. Both are 0 on padding. No shuffle is needed, empty
    input produces no rows and other columns are ignored. Sequences over `max_length` raise instead of being truncated.
    """
    if max_length < 1:
        raise ValueError("A row must hold at least one token.")
    rows_per_block = _BLOCK_TOKENS // max_length + 1

    def pad_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                yield _pad_sequences(
                    batch[start : start + rows_per_block], max_length, pad_id
                )

    schema = ", ".join(
        ["sequence_id long", *(f"{name} array<int>" for name in _COLUMNS)]
    )
    return sequences.select("sequence_id", "ids", "pieces.offset").mapInArrow(
        pad_partition, schema
    )
