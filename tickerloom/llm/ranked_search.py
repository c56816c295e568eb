"""Exact top-k search with integer BM25 scoring, using k2-treaps over the term-document matrix.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N documents
with at least one term and L terms in total, a term with document frequency df has weight
floor(1000 ln((2N + 2) / (2df + 1))). With term frequency tf in a document of n terms, its impact is
10^9 tf div (1000 tf + k1 m), where m = 100 - b + (b n N div L). The score is the sum of weight times impact.

The index has one row per segment, a group of documents with bounded text size. No task has to hold the full posting
list of even the most frequent term, and searching broadcasts the queries instead of shuffling the segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    inline,
    ln,
    monotonically_increasing_id,
    size,
    struct,
)

from tickerloom.llm.k2_treap import LEVEL_FIELDS, K2Treap, compress
from tickerloom.llm.text_arrays import (
    LETTERS_AND_DIGITS,
    find_words,
    batch_by_size,
    counts_to_offsets,
    iter_text_chunks,
)
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import broadcast_if_small, checkpoint, materialize

SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

_CHUNK_BYTES = 1 << 20
# Estimated overhead per document or query term, so that tiny entries still count toward segment and block limits.
_ENTRY_BYTES = 32


class Bm25(NamedTuple):
    """BM25 parameters: term frequency saturation `k1` in tenths, and length normalization `b` in percent."""

    k1: int = 8
    b: int = 90


def _tokenize(texts: pa.Array) -> pa.LargeListArray:
    """Return the terms of each text as bytes, including duplicates."""
    words = find_words(texts, LETTERS_AND_DIGITS)
    buffers = (
        counts_to_offsets(words.lengths).astype(np.int32),
        words.data[LETTERS_AND_DIGITS[words.data]],
    )
    terms = pa.Array.from_buffers(
        pa.binary(), len(words.lengths), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.LargeListArray.from_arrays(words.firsts, terms)


def _compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term and the total term count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            lengths = np.diff(find_words(chunk["text"], LETTERS_AND_DIGITS).firsts)
            yield pa.RecordBatch.from_pydict(
                {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    counts = texts.select("text").mapInArrow(
        count_partition, "documents long, terms long"
    )
    return tuple(counts.groupBy().sum().fillna(0).first())


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def build_search_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build and materialize an index of all terms in `docs` (doc_id, text), in two scans and without shuffling text.

    Each row holds a segment's sorted `doc_ids`, its `terms` (most frequent first), their document `frequencies`, and
    the `levels` of its treap. The index is a regular table that can be saved anywhere and reused.

    Null and empty texts have no terms and never match; very long texts are indexed in full. Every row counts as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    texts = docs.select("doc_id", col("text").cast("string"))
    n_documents, n_terms = _compute_corpus_size(texts)

    def index_segment(segment: pa.Table) -> pa.RecordBatch:
        doc_terms = segment["terms"].combine_chunks()
        id_order = pc.sort_indices(segment["doc_id"]).to_numpy()
        lengths = doc_terms.value_lengths().to_numpy()
        encoded = doc_terms.flatten().dictionary_encode()
        postings = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
            np.argsort(id_order), lengths
        )
        postings, term_freqs = np.unique(postings, return_counts=True)
        term_ids = postings >> 32
        doc_indices = postings & 0xFFFF_FFFF
        norms = np.array(
            [
                100 - bm25.b + bm25.b * n * n_documents // n_terms
                for n in lengths[id_order].tolist()
            ]
        )
        impacts = (
            10**9 * term_freqs // (1000 * term_freqs + bm25.k1 * norms[doc_indices])
        )
        doc_freqs = np.bincount(term_ids)
        freq_order = np.argsort(-doc_freqs, kind="stable")
        levels = compress(
            np.argsort(freq_order)[term_ids],
            doc_indices,
            impacts,
            (len(doc_freqs), len(lengths)),
        )
        columns = {
            "doc_ids": segment["doc_id"].take(id_order).combine_chunks(),
            "terms": encoded.dictionary.take(freq_order),
            "frequencies": pa.array(doc_freqs[freq_order], pa.int32()),
            "levels": pa.array(
                levels, pa.struct([(name, pa.binary()) for name in LEVEL_FIELDS])
            ),
        }
        return pa.RecordBatch.from_pydict(
            {name: _to_single_list_array(values) for name, values in columns.items()}
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, min(_CHUNK_BYTES, segment_bytes))
        for group in batch_by_size(
            chunks,
            lambda chunk: chunk["text"].nbytes + _ENTRY_BYTES * len(chunk),
            segment_bytes,
        ):
            tables = (
                pa.table({"doc_id": chunk["doc_id"], "terms": _tokenize(chunk["text"])})
                for chunk in group
            )
            segment = pa.concat_tables(tables)
            segment = segment.filter(
                pc.greater(pc.list_value_length(segment["terms"]), 0)
            )
            if len(segment):
                yield index_segment(segment)

    id_type = texts.schema[0].dataType.simpleString()
    level_ddl = ", ".join(f"{name}: binary" for name in LEVEL_FIELDS)
    schema = f"doc_ids array<{id_type}>, terms array<binary>, frequencies array<int>, levels array<struct<{level_ddl}>>"
    return materialize(texts.mapInArrow(index_partition, schema))


def _build_weighted_queries(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return a `query` id and the distinct weighted `terms` per item_id, dropping terms that cannot affect a score."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            terms = _tokenize(chunk["text"])
            yield pa.record_batch(
                [chunk["item_id"].take(terms.value_parent_indices()), terms.flatten()],
                columns,
            )

    columns = ["item_id", "term"]
    texts = items.select("item_id", col("text").cast("string"))
    id_type = texts.schema[0].dataType.simpleString()
    query_terms = checkpoint(
        texts.mapInArrow(explode_terms, f"item_id {id_type}, term binary").distinct()
    )
    n_documents = index.agg(F.sum(size("doc_ids"))).scalar()
    weights = (
        index.select(
            inline(arrays_zip("terms", "frequencies")).alias("term", "frequency")
        )
        .join(
            broadcast_if_small(query_terms.select("term"), query_terms.count()),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            "term",
            floor(1000 * ln((2 * n_documents + 2) / (2 * col("frequency") + 1))).alias(
                "weight"
            ),
        )
    )
    terms_by_item = query_terms.join(
        checkpoint(weights.filter("weight > 0")), "term"
    ).groupBy("item_id")
    queries = terms_by_item.agg(collect_list(struct("term", "weight")).alias("terms"))
    return checkpoint(queries.withColumn("query", monotonically_increasing_id()))


def _search_block(index: DataFrame, queries: list[Row], limit: int) -> DataFrame:
    """Return the top documents for a block of queries. Each task prunes scores below its running top `limit`."""
    query_ids = np.array([query.query for query in queries])
    offsets = counts_to_offsets([len(query.term) for query in queries])
    terms = pa.array(
        [bytes(term) for query in queries for term in query.term], pa.binary()
    )
    block_bc = index.sparkSession.sparkContext.broadcast(
        (terms, np.concatenate([query.weight for query in queries]))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (terms, weights), top_scores = block_bc.value, [np.empty(0, np.int64)] * len(
            query_ids
        )
        for doc_ids, segment_terms, levels in (
            segment for batch in batches for segment in zip(*batch.columns)
        ):
            treap = K2Treap(levels.as_py(), (len(segment_terms), len(doc_ids)))
            term_ids = pc.index_in(terms, segment_terms.values).fill_null(-1).to_numpy()
            hits = []
            for i, query_id in enumerate(query_ids):
                matched = offsets[i] + np.flatnonzero(
                    term_ids[offsets[i] : offsets[i + 1]] >= 0
                )
                min_score = top_scores[i][0] if len(top_scores[i]) == limit else 1
                doc_indices, scores = treap.best_columns(
                    term_ids[matched], weights[matched], limit, min_score
                )
                top_scores[i] = np.sort(np.concatenate([top_scores[i], scores]))[
                    -limit:
                ]
                hits.append(
                    np.stack([np.full(len(scores), query_id), doc_indices, scores])
                )
            hit_query_ids, doc_indices, scores = np.concatenate(hits, axis=1)
            yield pa.RecordBatch.from_pydict(
                {
                    "query": hit_query_ids,
                    "doc_id": doc_ids.values.take(doc_indices),
                    "score": scores,
                }
            )

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    segments = index.select("doc_ids", "terms", "levels")
    candidates = segments.mapInArrow(
        search_partition, f"query long, doc_id {id_type}, score long"
    )
    top_hits = checkpoint(
        top_n_per_key(
            candidates,
            ["query"],
            [desc("score"), asc_nulls_last("doc_id")],
            limit,
            "rank",
        )
    )
    block_bc.destroy()
    return top_hits


def search(
    index: DataFrame, items: DataFrame, limit: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the top `limit` documents scoring above 0 for each item (item_id, text) as item_id, rank, doc_id, score.

    Ties are broken by doc_id, nulls last. Rows that share an item_id, including null, form one query with deduplicated
    terms. Items with no indexed terms produce no rows, so the result is empty if either input is. Other columns are
    ignored. Queries are broadcast in blocks of `block_bytes`, and the index is scanned once per block.
    """
    if limit < 1:
        raise ValueError("A search must return at least one document for an item.")

    def estimate_bytes(query: Row) -> int:
        return sum(len(term) + _ENTRY_BYTES for term in query.term)

    queries = _build_weighted_queries(index, items)
    blocks = batch_by_size(
        queries.select("query", "terms.term", "terms.weight").toLocalIterator(),
        estimate_bytes,
        block_bytes,
    )
    empty_hits = index.limit(0).selectExpr(
        "0L AS query", "doc_ids[0] AS doc_id", "0L AS score", "0 AS rank"
    )
    top_hits = reduce(
        DataFrame.unionByName,
        (_search_block(index, block, limit) for block in blocks),
        empty_hits,
    )
    return top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")
