"""Vectorized utilities for processing Arrow text batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the word bytes in lowercased UTF-8. All bytes of a non-ASCII character count as word bytes.
NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)

T = TypeVar("T")


class Words(NamedTuple):
    """The words in a batch of texts, as byte ranges of `data`. Text i contains words `firsts[i]:firsts[i + 1]`."""

    data: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    values: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Group values into size-limited batches. This is the streaming equivalent of `slice_by_size`."""
    batch, batch_size = [], 0
    for value in values:
        if batch and batch_size + size_fn(value) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(value)
        batch_size += size_fn(value)
    if batch:
        yield batch


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that memory use scales with `max_bytes` or the longest text, if larger."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of a string or binary array and the offsets of its values in that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply `to_raw_bytes` after lowercasing A-Z and appending a newline to each text. Nulls are treated as empty."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return to_raw_bytes(
        pc.ascii_lower(
            pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
        )
    )


def find_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    """Lowercase A-Z and find the maximal runs of bytes marked in the `is_word_byte` lookup table."""
    data, offsets = to_lowercase_bytes(texts)
    boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
