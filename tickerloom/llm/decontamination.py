"""Benchmark decontamination using a positional inverted index of the training corpus.

The corpus is indexed once. Any number of benchmarks can then be searched without rescanning the training text.
A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from tickerloom.llm.expressions import create_literal_table
from tickerloom.llm.frames import join_null_safe, sparse_join
from tickerloom.llm.postings import (
    build_index_segments,
    pack_postings,
    split_directory,
    unpack_postings,
)
from tickerloom.llm.text_arrays import (
    LETTERS_AND_DIGITS,
    find_words,
    batch_by_size,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tickerloom.session import broadcast_if_small, checkpoint, materialize

SEGMENT_BYTES = 4 << 20
TEST_BLOCK_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20

_CANDIDATES_PER_STEP = 1_000_000
_LOW_BITS = (1 << 32) - 1


def _invert_words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the terms and their postings, with positions numbered across all texts.

    The postings of the empty term store the text boundaries.
    """
    words = find_words(texts, LETTERS_AND_DIGITS)
    buffers = (
        counts_to_offsets(words.lengths).astype(np.int32),
        words.data[LETTERS_AND_DIGITS[words.data]],
    )
    encoded = pa.StringArray.from_buffers(
        len(words.begins), *map(pa.py_buffer, buffers)
    ).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _LOW_BITS
    counts = np.concatenate([[len(words.firsts)], np.bincount(term_ids)])
    postings = pack_postings(
        np.concatenate([words.firsts, positions]), counts_to_offsets(counts)
    )
    return pa.concat_arrays([pa.array([""]), encoded.dictionary]), postings


def build_positional_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index the word positions in the `text` of each `doc_id` and materialize the result in the shared folder.

    The index is a plain table and can be persisted anywhere. Null text is treated as having no words.
    """
    return materialize(
        build_index_segments(
            docs.select("doc_id", "text"), _invert_words, "string", segment_bytes
        )
    )


class _PostingLists:
    """The posting lists of one segment, with vectorized term lookups."""

    def __init__(self, packed_postings: pa.ChunkedArray):
        self.positions, self.offsets = unpack_postings(packed_postings)
        self.counts = np.diff(self.offsets)
        terms = np.repeat(np.arange(len(self.counts)), self.counts)
        self._keys = np.append(terms << 32 | self.positions, len(self.counts) << 32)

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a value past all positions if none."""
        return self._keys[np.searchsorted(self._keys, terms << 32 | min_positions)] - (
            terms << 32
        )

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of each window match, intersecting postings rarest term first."""
        rarity_order = np.argsort(self.counts[windows], axis=1)
        rarest = windows[np.arange(len(windows)), rarity_order[:, 0]]
        row = np.repeat(np.arange(len(windows)), self.counts[rarest])
        max_start = (
            self.positions[concat_ranges(self.offsets[rarest], self.counts[rarest])]
            - rarity_order[row, 0]
        )
        num_starts = np.clip(max_start + 1, 0, slop + 1)
        row = np.repeat(row, num_starts)
        start = concat_ranges(max_start - num_starts + 1, num_starts)
        for rank in range(1, windows.shape[1]):
            offset = rarity_order[row, rank]
            within_slop = (
                self.next_position(windows[row, offset], start + offset)
                <= start + offset + slop
            )
            row, start = row[within_slop], start[within_slop]
        if not slop:
            return row, start, start + windows.shape[1]

        end = start
        for offset in range(windows.shape[1]):
            position = self.next_position(windows[row, offset], end)
            in_order = position <= start + offset + (slop if offset else 0)
            row = row[in_order]
            start = start[in_order]
            end = position[in_order] + 1
        return row, start, end


def _iter_test_windows(
    postings: pa.ChunkedArray, item_offsets: np.ndarray, window_words: int
) -> Iterator[np.ndarray]:
    """For each window length, yield the distinct (item, term, term, ...) rows whose terms are all in the segment."""
    positions, offsets = unpack_postings(postings)
    terms = np.full(item_offsets[-1], -1)
    terms[positions] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    item_lengths = np.diff(item_offsets)
    window_lengths = np.minimum(item_lengths, window_words)
    for length in np.unique(window_lengths[window_lengths > 0]):
        items = np.flatnonzero(window_lengths == length)
        counts = item_lengths[items] - length + 1
        windows = terms[
            concat_ranges(item_offsets[items], counts)[:, None] + np.arange(length)
        ]
        yield np.unique(
            np.column_stack([np.repeat(items, counts), windows])[
                (windows >= 0).all(axis=1)
            ],
            axis=0,
        )


def _merge_overlaps(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans within each group and return the stacked group, start and end arrays."""
    order = np.argsort(group << 32 | start)
    starts = (group << 32 | start)[order]
    max_ends = np.maximum.accumulate((group << 32 | end)[order])
    is_first = starts >= np.concatenate([[0], max_ends])[:-1]
    return np.stack(
        [
            starts[is_first] >> 32,
            starts[is_first] & _LOW_BITS,
            max_ends[np.roll(is_first, -1)] & _LOW_BITS,
        ]
    )


def _match_segment(
    segment: pa.Table, block: pa.Table, window_words: int, slop: int
) -> pa.RecordBatch:
    """Match one index segment against one block of test items, using the postings of their shared terms."""
    (directory, terms), (test_directory, test_terms) = split_directory(
        segment
    ), split_directory(block)
    doc_offsets, item_offsets = (
        unpack_postings(table["postings"])[0] for table in (directory, test_directory)
    )
    term_idx = pc.index_in(test_terms["term"], terms["term"].combine_chunks())
    posting_lists = _PostingLists(terms["postings"].take(term_idx.drop_null()))
    spans = [np.empty((3, 0), np.int64)]
    for rows in _iter_test_windows(
        test_terms["postings"].filter(term_idx.is_valid()), item_offsets, window_words
    ):
        items, windows = rows[:, 0], rows[:, 1:]
        for chunk in slice_by_size(
            posting_lists.counts[windows].min(axis=1) * (slop + 1), _CANDIDATES_PER_STEP
        ):
            row, start, end = posting_lists.occurrences(windows[chunk], slop)
            within_doc = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            match_key = 2 * items[chunk][row] + (end - start == windows.shape[1])
            spans.append(
                _merge_overlaps(
                    match_key[within_doc], start[within_doc], end[within_doc]
                )
            )
    match_key, start, end = _merge_overlaps(*np.hstack(spans))
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": directory["ids"][0].values.take(doc_idx),
            "item_id": test_directory["ids"][0].values.take(match_key // 2),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
            "exact": match_key % 2 == 1,
        }
    )


def _bundled(index: DataFrame) -> DataFrame:
    """Serialize each segment's index rows into a single Arrow IPC row and checkpoint the result."""

    def serialize_segment(segment: pa.Table) -> pa.Table:
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), segment.schema
        ) as writer:
            writer.write_table(segment.combine_chunks())
        return pa.table({"bundle": [sink.getvalue().to_pybytes()]})

    return checkpoint(
        index.groupBy("segment").applyInArrow(serialize_segment, "bundle binary")
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = TEST_BLOCK_BYTES,
) -> DataFrame:
    """Find the test `items` (item_id, text). Return doc_id, item_id, word offsets `start` and `end`, and `exact`.

    Each item is split into sliding windows of `window_words` words. A shorter item is a single window, and an empty
    or null item has none. A window is an exact match if it occurs as a phrase, or a proximity match if its words
    occur in order with 1 to `slop` other words among them. Overlapping matches with the same item and match type are
    merged. Duplicate rows produce duplicate matches.

    Items are indexed like documents, in blocks of `block_bytes`. The corpus postings for their terms are grouped by
    segment in a single shuffle, regardless of benchmark size. The blocks are then broadcast, at most
    `MAX_BROADCAST_BYTES` at a time. If either input is empty, there are no matches.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    test_index = checkpoint(
        build_index_segments(
            items.select("item_id", "text"), _invert_words, "string", block_bytes
        )
    )
    terms = test_index.select("term").distinct()
    segments = _bundled(
        index.join(broadcast_if_small(terms, terms.count()), "term", "left_semi")
    )
    doc_id_type, item_id_type = (
        df.schema["ids"].dataType.elementType.simpleString()
        for df in (index, test_index)
    )
    schema = f"doc_id {doc_id_type}, item_id {item_id_type}, start long, end long, exact boolean"

    def broadcast_and_match(block_batch: list[bytes]) -> DataFrame:
        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle in (bundle for batch in batches for bundle in batch["bundle"]):
                segment = pa.ipc.open_stream(bundle.as_py()).read_all()
                for block in broadcast_blocks.value:
                    yield _match_segment(
                        segment,
                        pa.ipc.open_stream(block).read_all(),
                        window_words,
                        slop,
                    )

        broadcast_blocks = index.sparkSession.sparkContext.broadcast(block_batch)
        matches = checkpoint(segments.mapInArrow(match_partition, schema))
        broadcast_blocks.destroy()
        return matches

    blocks_df = _bundled(test_index)
    n_partitions = (blocks_df.agg(F.sum(F.length("bundle"))).first()[0] or 0) // max(
        MAX_BROADCAST_BYTES, block_bytes
    ) + 1
    blocks = (
        bytes(bundle)
        for (bundle,) in blocks_df.repartition(n_partitions).toLocalIterator()
    )
    empty_df = create_literal_table(index.sparkSession, [], schema)
    return reduce(
        DataFrame.union,
        map(broadcast_and_match, batch_by_size(blocks, len, MAX_BROADCAST_BYTES)),
        empty_df,
    )


def _get_word_counts(index: DataFrame) -> DataFrame:
    def unpack_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_offsets, segment_offsets = unpack_postings(
                pa.chunked_array([batch["postings"]])
            )
            counts = np.delete(np.diff(doc_offsets), segment_offsets[1:-1] - 1)
            yield pa.record_batch(
                [batch["ids"].flatten(), counts], ["doc_id", "n_words"]
            )

    schema = f"doc_id {index.schema['ids'].dataType.elementType.simpleString()}, n_words long"
    return (
        index.filter(col("term") == "")
        .select("postings", "ids")
        .mapInArrow(unpack_word_counts, schema)
    )


def build_contamination_report(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_hit (words covered by any match) and sorted, distinct item_ids per indexed document.

    Documents with the same id, including null, share their matches. An item with a null id counts toward n_hit but
    is omitted from item_ids.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hits = (
        matches.withColumn("n_hit", newly_covered_words)
        .groupBy("doc_id")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    report = join_null_safe(_get_word_counts(index), hits, ["doc_id"], "left")
    return report.withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` has a match for any test item window, preserving all columns.

    The index is used only once, so it is stored as a checkpoint, which Spark can clean up.
    """
    index = checkpoint(
        build_index_segments(
            docs.select("doc_id", "text"), _invert_words, "string", SEGMENT_BYTES
        )
    )
    matches = find_matches(index, items, window_words, slop)
    return sparse_join(
        docs, materialize(matches.select("doc_id").distinct()), ["doc_id"], "left_anti"
    )
