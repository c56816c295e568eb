"""Inverted index from byte trigrams to documents, used to prefilter candidates for regex searches."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tickerloom.llm.postings import (
    build_index_segments,
    pack_postings,
    split_directory,
    unpack_postings,
)
from tickerloom.llm.text_arrays import to_lowercase_bytes, run_start_mask
from tickerloom.llm.trigram_queries import TrigramQuery
from tickerloom.session import materialize

SEGMENT_BYTES = 2 << 20

_DIRECTORY_TERM = -1


def _invert_trigrams(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct trigrams and their packed posting lists of indices into `texts`."""
    data, offsets = to_lowercase_bytes(texts)
    keys = np.zeros(len(data), np.int64)
    for byte_index in range(3):
        keys <<= 8
        keys[: len(data[byte_index:])] |= data[byte_index:]
    keys <<= 32
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    # The last three trigrams of each text overlap its trailing newline, so remap them to the directory term.
    keys[np.maximum(offsets[1:, None] - [1, 2, 3], 0)] = _DIRECTORY_TERM << 32
    keys.sort()
    keys = keys[run_start_mask(keys)]
    starts = np.flatnonzero(run_start_mask(keys >> 32))
    return pa.array(keys[starts] >> 32, pa.int32()), pack_postings(
        keys & 0xFFFFFFFF, np.append(starts, len(keys))
    )


def build_trigram_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a trigram index over `docs` (doc_id, text) and materialize it in shared storage.

    The index is a regular DataFrame, independent of any pattern, so it can be saved and reused for later searches.
    """
    return materialize(
        build_index_segments(
            docs.select("doc_id", "text"), _invert_trigrams, "int", segment_bytes
        )
    )


def _search_segment(segment: pa.Table, queries: Mapping[int, TrigramQuery]) -> pa.Table:
    directory, terms = split_directory(segment)
    doc_ids = directory["ids"][0].values
    doc_indices, offsets = unpack_postings(terms["postings"])
    postings = dict(
        zip(terms["term"].to_pylist(), np.split(doc_indices, offsets[1:]), strict=False)
    )

    def evaluate(node: TrigramQuery | int) -> np.ndarray:
        if isinstance(node, int):
            return (
                np.bincount(postings.get(node, doc_indices[:0]), minlength=len(doc_ids))
                > 0
            )
        match_counts = sum(map(evaluate, node.parts), np.zeros(len(doc_ids), np.int32))
        return match_counts >= (len(node.parts) if node.needs_all else 1)

    query_idx, doc_idx = np.nonzero(
        np.reshape(
            [evaluate(query) for query in queries.values()],
            (len(queries), len(doc_ids)),
        )
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "query": np.array(list(queries), np.int32)[query_idx],
        }
    )


def search_trigram_index(
    index: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return each `doc_id` that matches at least one query, with the matching query IDs in `queries`.

    Reads only the posting lists of trigrams referenced by the queries and intersects them per segment.
    """
    query_terms = sorted(
        {_DIRECTORY_TERM}.union(*(query.trigrams() for query in queries.values()))
    )
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return (
        index.filter(col("term").isin(query_terms))
        .groupBy("segment")
        .applyInArrow(
            lambda segment: _search_segment(segment, queries),
            f"doc_id {id_type}, query int",
        )
        .groupBy("doc_id")
        .agg(collect_set("query").alias("queries"))
    )
