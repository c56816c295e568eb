"""Store inverted indexes as regular tables, with one row per term and corpus segment.

A segment is a batch of consecutive documents with a bounded text size, so posting lists don't grow with the corpus,
even for the most frequent term. Each segment also has one directory row that lists its document `ids`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickerloom.llm.text_arrays import counts_to_offsets, to_raw_bytes, iter_text_chunks


def pack_postings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty, ascending posting lists as varints with seven data bits per byte."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    deltas = deltas.astype(np.uint32)
    widths = np.ones(len(deltas), np.uint8)
    for bits in (7, 14, 21, 28):
        widths += deltas >= 1 << bits
    positions = counts_to_offsets(widths)
    packed = np.empty(positions[-1], np.uint8)
    byte_offsets = positions[offsets].astype(np.int32)
    positions = positions[:-1]
    while len(deltas):
        has_continuation = deltas > 0x7F
        packed[positions] = deltas.astype(np.uint8) | (
            has_continuation.view(np.uint8) << 7
        )
        deltas = deltas[has_continuation] >> 7
        positions = positions[has_continuation] + 1
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed)],
    )


def unpack_postings(postings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_postings` into the original values and offsets."""
    packed, byte_offsets = to_raw_bytes(postings.combine_chunks())
    varint_ends = np.flatnonzero(packed <= 0x7F)
    widths = np.diff(varint_ends, prepend=-1)
    deltas = packed[varint_ends].astype(np.int64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        deltas[pending] = (
            deltas[pending] << 7 | packed[varint_ends[pending] - offset_from_end] & 0x7F
        )
    offsets = np.searchsorted(varint_ends, byte_offsets)
    prefix_sums = counts_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def build_index_segments(
    texts: DataFrame,
    invert: Callable[[pa.Array], tuple[pa.Array, pa.Array]],
    term_type: str,
    segment_bytes: int,
) -> DataFrame:
    """Build index rows (segment, term, postings, ids) from a DataFrame of ids and texts, without a shuffle.

    `invert` maps one segment's texts to its terms and packed postings, with the directory row's entries first.
    Segment ids depend on partitioning, so the result must be materialized before it is reused.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, chunk in enumerate(
            iter_text_chunks(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            terms, postings = invert(chunk["text"])
            directory = pa.ListArray.from_arrays([0, len(chunk)], chunk["id"])
            ids = pa.concat_arrays(
                [directory, pa.nulls(len(terms) - 1, directory.type)]
            )
            columns = {
                "segment": np.full(len(terms), segment_id),
                "term": terms,
                "postings": postings,
                "ids": ids,
            }
            yield pa.RecordBatch.from_pydict(columns)

    id_type = texts.schema[0].dataType.simpleString()
    schema = f"segment long, term {term_type}, postings binary, ids array<{id_type}>"
    return (
        texts.toDF("id", "text")
        .selectExpr("id", "string(text) AS text")
        .mapInArrow(index_partition, schema)
    )


def split_directory(segment: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a segment into its directory row and its term rows."""
    return segment.filter(pc.is_valid(segment["ids"])), segment.filter(
        pc.is_null(segment["ids"])
    )
