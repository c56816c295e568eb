from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df
from tickerloom.llm import decontamination, queries
from tickerloom.llm.decontamination import (
    build_positional_index,
    build_contamination_report,
    find_matches,
)
from tickerloom.llm.postings import pack_postings, unpack_postings
from tickerloom.llm.text_arrays import counts_to_offsets

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_end(
    words: list[str], start: int, ngram: list[str], slop: int
) -> int | None:
    n_matched = 0
    for pos in range(start, min(start + len(ngram) + slop, len(words))):
        n_matched += words[pos] == ngram[n_matched]
        if n_matched == len(ngram):
            return pos + 1
        if pos + 1 - start - n_matched > slop:
            break
    return None


def build_report_brute_force(
    docs: list[tuple], items: list[tuple], width: int, slop: int = 0
) -> list[tuple]:
    ngrams_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = extract_terms(text)
        for pos in range(max(len(words) - width + 1, bool(words))):
            ngrams_by_first_word[words[pos]].add(
                (item_id, tuple(words[pos : pos + width]))
            )
    report = []
    for doc_id, text in docs:
        words = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word.get(word, ()):
                if end := find_match_end(words, start, ngram, slop):
                    matched_positions.update(range(start, end))
                    matched_item_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return report


@pytest.mark.parametrize(
    ("width", "slop", "broadcast_bytes"), [(10, 0, 1 << 20), (4, 2, 0)]
)
def test_contamination_report_matches_brute_force(
    spark, monkeypatch, width, slop, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [(i, generate_text(i, 25)) for i in range(2, 14)]
    items += [
        (20, "TWO, words!"),
        (21, ""),
        (22, None),
        (23, "again " * 40),
        (None, "É é"),
    ]
    items += [items[0], (24, items[1][1])]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(100 + i, 60, vocabulary=12) for i in range(20)),
    ]
    for i, (_, item_text) in enumerate(items[:12]):
        words = item_text.split()
        texts += [
            f"{generate_text(i + 50, 9)} {'-'.join(words[: 5 + 2 * i])}",
            " ".join(words[5 + 2 * i :]),
        ]
        texts.append(
            " ".join([*words[:7], "extra", *words[7:9], "more", "words", *words[9:12]])
        )
    docs = [*enumerate(texts), (None, items[3][1]), (4, texts[4])]

    index = build_positional_index(
        create_documents_df(spark, docs), segment_bytes=3_000
    )
    matches = find_matches(
        index, create_df(spark, ITEMS_SCHEMA, items), width, slop, block_bytes=800
    )
    assert_rows_equal(
        build_contamination_report(index, matches),
        build_report_brute_force(docs, items, width, slop),
    )


def test_postings_are_bundled_once_regardless_of_benchmark_block_count(spark):
    index = build_positional_index(
        create_documents_df(spark, [(i, generate_text(i, 200)) for i in range(40)]),
        10_000,
    )
    items_df = create_df(
        spark, ITEMS_SCHEMA, [(i, generate_text(i, 50)) for i in range(30, 110)]
    ).coalesce(1)
    with mock.patch.object(
        decontamination, "_bundled", wraps=decontamination._bundled
    ) as bundled_spy:
        matches = find_matches(index, items_df, block_bytes=2_000)
    postings_df, blocks_df = (call.args[0] for call in bundled_spy.call_args_list)
    assert (
        blocks_df.select("segment").distinct().count() > 8
        and postings_df.count() < index.count()
    )
    assert_rows_equal(matches, [(i, i, 0, 50, True) for i in range(30, 40)])


def test_find_matches_returns_word_spans_and_distinguishes_phrase_from_proximity_matches(
    spark,
):
    docs = [
        (1, "x a b c d x"),
        (2, "a x b c"),
        (3, "a x x b c"),
        (4, "c b a"),
        (5, "x a b"),
        (6, "c x"),
    ]
    index = build_positional_index(create_documents_df(spark, docs, partitions=1))
    items_df = create_df(spark, "item_id STRING, text STRING", [("quiz", "A b, c d")])
    assert_rows_equal(
        find_matches(index, items_df, window_words=3, slop=1),
        [(1, "quiz", 1, 5, True), (2, "quiz", 0, 4, False)],
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a b")], []), ([(1, None)], [(1, None)])],
)
def test_contamination_report_handles_empty_or_null_inputs(spark, docs, items):
    index = build_positional_index(create_documents_df(spark, docs))
    report = build_contamination_report(
        index, find_matches(index, create_df(spark, ITEMS_SCHEMA, items))
    )
    assert_rows_equal(report, build_report_brute_force(docs, items, 10))


def test_benchmark_contamination_query_matches_brute_force(spark, small_market):
    docs = read_table_rows(small_market, "documents", "doc_id", "text")
    report = build_report_brute_force(
        docs, read_table_rows(small_market, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(item_ids),
        )
        for *doc_stats, item_ids in report
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, small_market), expected)


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), min_size=1).map(sorted), min_size=1)
)
def test_postings_pack_unpack_round_trip(posting_lists):
    values = np.concatenate(posting_lists)
    offsets = counts_to_offsets(np.array(list(map(len, posting_lists))))
    unpacked = unpack_postings(pa.chunked_array([pack_postings(values, offsets)]))
    assert [array.tolist() for array in unpacked] == [values.tolist(), offsets.tolist()]
