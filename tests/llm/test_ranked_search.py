from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import k2_treap, queries
from tickerloom.llm.k2_treap import K2Treap, compress
from tickerloom.llm.ranked_search import Bm25, build_search_index, search


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def rank_bm25_brute_force(
    docs, items, limit: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    counted = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(counted)
    n_terms = sum(counts.total() for _, counts in counted)
    frequencies = Counter(term for _, counts in counted for term in counts)
    asked = defaultdict(set)
    for item_id, text in items:
        asked[item_id].update(extract_terms(text))

    def score(counts: Counter, terms: set[str]) -> int:
        norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequencies[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms & counts.keys()
        )

    rows = []
    for item_id, terms in asked.items():
        scored = [
            (doc_id, points)
            for doc_id, counts in counted
            if (points := score(counts, terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored[:limit], start=1)
        ]
    return rows


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id BIGINT, text STRING", rows)
    ).coalesce(2)


def build_treap(grid: np.ndarray) -> K2Treap:
    rows, columns = np.nonzero(grid)
    return K2Treap(compress(rows, columns, grid[rows, columns], grid.shape), grid.shape)


@st.composite
def grids(draw) -> np.ndarray:
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = (draw(st.integers(1, 70)), draw(st.integers(1, 70)))
    highest = draw(st.sampled_from([1, 3, 2**31 - 1]))
    grid = rng.integers(1, highest + 1, shape) * (
        rng.random(shape) < draw(st.sampled_from([0.02, 0.3, 1]))
    )
    grid[rng.integers(shape[0]), rng.integers(shape[1])] = highest
    return grid


@settings(deadline=None)
@given(grids())
def test_a_treap_gives_back_every_point_once(grid):
    treap = build_treap(grid)
    assert treap.impacts[1] == grid.max()
    points = sorted(zip(treap.rows[1:], treap.columns[1:], treap.impacts[1:]))
    assert points == [
        (row, column, grid[row, column]) for row, column in np.argwhere(grid)
    ]


@settings(deadline=None)
@given(
    grids(),
    st.data(),
    st.integers(1, 12),
    st.sampled_from([1, 6]),
    st.sampled_from([1, 20, 1 << 22]),
)
def test_the_descent_finds_what_summing_all_columns_finds(
    grid, data, limit, least, paths
):
    rows = np.array(
        data.draw(st.lists(st.integers(0, len(grid) - 1), unique=True)), np.int32
    )
    weights = rows.astype(np.int64) % 3 + 1
    sums = weights @ grid[rows]
    expected = [
        (column, sums[column])
        for column in np.argsort(-sums, kind="stable")[:limit]
        if sums[column] >= least
    ]
    with mock.patch.multiple(k2_treap, _STEP_PATHS=paths, _WAITING_PATHS=4 * paths):
        assert (
            list(zip(*build_treap(grid).best_columns(rows, weights, limit, least)))
            == expected
        )


@pytest.mark.parametrize("background", [0.002, 1], ids=["sparse", "all tied"])
def test_most_ranges_of_documents_are_never_entered(background):
    grid = (np.random.default_rng(1).random((200, 8_192)) < background).astype(np.int64)
    rows = np.arange(0, 200, 5)
    grid[rows, 5_000:5_003] = 9
    with mock.patch.object(k2_treap, "_Ranges", wraps=k2_treap._Ranges) as made:
        columns, _ = build_treap(grid).best_columns(
            rows, np.ones(len(rows), np.int64), 3
        )
    entered = {
        (first, bits)
        for call in made.call_args_list
        for first, bits in zip(*call.args[:2])
    }
    assert columns.tolist() == [5_000, 5_001, 5_002] and len(entered) < 0.2 * 2 * 8_192


def test_a_treap_is_smaller_than_its_points():
    rng = np.random.default_rng(2)
    grid = rng.integers(1, 10**6, (2_000, 2_000)) * (rng.random((2_000, 2_000)) < 0.02)
    rows, columns = np.nonzero(grid)
    levels = compress(rows, columns, grid[rows, columns], grid.shape)
    assert 8 * sum(
        len(field) for level in levels for field in level.values()
    ) < 32 * len(rows)


def test_scores_worked_by_hand(spark):
    index = build_search_index(
        create_documents_df(
            spark, [(1, "Ant ant, bee"), (2, "bee"), (3, "cat_dog"), (4, "?")]
        )
    )
    # With N = 3 and L = 6, "ant" weighs 980 and "bee" 470, and m is 145 for document 1 and 55 for document 2.
    expected = [(7, 1, 1, 980 * 632_911 + 470 * 462_962), (7, 2, 2, 470 * 694_444)]
    assert_rows_equal(
        search(index, create_benchmark_df(spark, [(7, "bee ANT bee eel")])), expected
    )


def test_small_segments_and_blocks_change_nothing_even_with_many_copies(
    spark, like_a_cluster
):
    docs = [
        (doc_id * 37 % 301, generate_text(0 if doc_id % 3 == 0 else doc_id, 30, 300))
        for doc_id in range(301)
    ]
    items = [(seed, generate_text(seed, 8, 300)) for seed in range(9)]
    index = build_search_index(
        create_documents_df(spark, docs), Bm25(k1=12, b=75), segment_bytes=4_000
    )
    assert index.count() > 8
    found = search(index, create_benchmark_df(spark, items), limit=4, block_bytes=1_000)
    assert_rows_equal(found, rank_bm25_brute_force(docs, items, 4, k1=12, b=75))


def test_awkward_documents_and_items(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (20, "two"),
        (20, "two"),
        (-5, "ONE"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, "again"),
        (30, "two"),
        (30, "two"),
        (31, "unknown"),
    ]
    index = build_search_index(create_documents_df(spark, docs))
    assert Counter(
        collect_rows(search(index, create_benchmark_df(spark, items)))
    ) == Counter(rank_bm25_brute_force(docs, items))
    assert_rows_equal(search(index, create_benchmark_df(spark, [])), [])


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")]])
def test_a_corpus_without_terms_gives_no_rows(spark, docs):
    found = search(
        build_search_index(create_documents_df(spark, docs)),
        create_benchmark_df(spark, [(1, "one")]),
    )
    assert found.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(found, [])


def test_a_term_that_every_document_holds_finds_nothing(spark):
    index = build_search_index(
        create_documents_df(spark, [(doc_id, "same") for doc_id in range(600)])
    )
    assert_rows_equal(search(index, create_benchmark_df(spark, [(1, "same")])), [])


def test_the_query_equals_scoring_every_document(spark, small_market):
    docs = read_table_rows(small_market, "documents", "doc_id", "text")
    items = read_table_rows(small_market, "benchmark", "item_id", "text")
    assert_rows_equal(
        queries.benchmark_neighbours(spark, small_market),
        rank_bm25_brute_force(docs, items),
    )
