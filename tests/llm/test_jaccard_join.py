from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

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
    split_words,
)
from tests.support import assert_rows_equal
from tickerloom.llm import jaccard_join, queries
from tickerloom.llm.jaccard_join import find_similar_pairs, find_similarity_components
from tickerloom.llm.shingles import build_shingle_sets


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    components = [{index} for index in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in components[a]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["ba"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def generate_edge_case_corpus() -> list[str | None]:
    """Generate borderline near-duplicates, a transitive chain, boilerplate-heavy texts, and pairs at exactly 0.8 and 0.9 similarity."""
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        apply_random_edits(EDGE_CASE_TEXTS[-1], 100, rng),
    ]
    for seed in range(25):
        original = generate_text(seed, rng.choice([8, 30, 120, 400]))
        texts += [
            apply_random_edits(original, rng.randint(1, 5), rng)
            for _ in range(rng.choice([2, 5, 20]))
        ]
    chain_words = generate_text(50, 700).split()
    boilerplate = generate_text(51, 100)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 9)]
    texts += [f"{boilerplate} {generate_text(100 + i, 2 + i % 25)}" for i in range(60)]
    texts += [generate_text(200 + i, 25, vocabulary=3) for i in range(40)]
    for prefix, lengths in {
        "a": (12, 11),
        "b": (11, 10),
        "c": (14, 12),
        "d": (13, 11),
    }.items():
        texts += [" ".join(f"{prefix}{i}" for i in range(length)) for length in lengths]
    return texts + [generate_text(300 + i, 80) for i in range(40)]


@pytest.mark.parametrize(("width", "percent", "fragments"), [(3, 90, 8), (5, 80, 3)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, fragments):
    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 16)
    texts = generate_edge_case_corpus()
    rows = list(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    rows += [
        rows[20],
        (rows[21][0], generate_text(999, 40)),
        (None, texts[30]),
        (None, generate_text(998, 40)),
        (None, None),
    ]
    components_df = find_similarity_components(
        create_documents_df(spark, rows), width, percent / 100, fragments
    )
    assert_rows_equal(components_df, cluster_brute_force(rows, width, percent))


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 16)
    texts = [text or "" for text in generate_edge_case_corpus()]
    shingle_sets = {texts.index(text): shingles(text, 5) for text in texts}
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
    }
    for (a, b), overlap in similarities.items():
        similarities[a, b] = overlap / (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
    result = find_similar_pairs(
        create_documents_df(spark, enumerate(generate_edge_case_corpus()))
    )
    assert_rows_equal(
        result.pairs,
        [
            (*pair, similarity)
            for pair, similarity in similarities.items()
            if similarity >= 0.8
        ],
    )
    assert_rows_equal(result.members, enumerate(map(texts.index, texts)))


def test_large_near_duplicate_cluster_verifies_few_pairs_per_document(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_text(0, 300)
    candidate_counts = []
    rows = [
        (doc_id, apply_random_edits(original, rng.randint(0, 4), rng))
        for doc_id in range(1_500)
    ]
    original_confirm = jaccard_join._confirm

    def confirm_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_confirm", confirm_spy)
    assert_rows_equal(
        find_similarity_components(create_documents_df(spark, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(candidate_counts) < 10 * len(rows)


def test_long_templated_texts_are_pruned_by_sketch_and_tiled_once(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{i}-{rng.randrange(3) * (i % 10 == 0)}" for i in range(6_000))
        for _ in range(400)
    ]
    texts += [apply_random_edits(texts[doc_id], 40, rng) for doc_id in (7, 300)]
    with (
        mock.patch.object(
            jaccard_join, "_confirm", wraps=jaccard_join._confirm
        ) as confirm_spy,
        mock.patch.object(
            jaccard_join, "_in_tiles", wraps=jaccard_join._in_tiles
        ) as in_tiles_spy,
    ):
        components_df = find_similarity_components(
            create_documents_df(spark, enumerate(texts), partitions=8), 3, 0.9
        )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), enumerate([*range(400), 7, 300])
    )
    assert (
        sum(call.args[0].count() for call in confirm_spy.call_args_list)
        < 0.02 * 400 * 399 / 2
    )
    assert jaccard_join._in_tiles(*in_tiles_spy.call_args.args).count() == len(texts)


def test_finds_pairs_with_different_sketch_lengths(spark):
    lengths = [530, 545, 1_100, 1_130, 1_380]
    rows = [
        (length, " ".join(f"w{i}" for i in range(length + 4))) for length in lengths
    ]
    expected = [(a, b, a / b) for a, b in combinations(lengths, 2) if a / b >= 0.8]
    assert_rows_equal(
        find_similar_pairs(create_documents_df(spark, rows)).pairs, expected
    )


def test_empty_input_returns_no_components(spark):
    assert_rows_equal(find_similarity_components(create_documents_df(spark, [])), [])


def test_near_duplicate_query_matches_brute_force(spark, small_market):
    expected = cluster_brute_force(
        read_table_rows(small_market, "documents", "doc_id", "text"), 3, 90
    )
    assert_rows_equal(queries.near_duplicate_classes(spark, small_market), expected)


@given(
    st.lists(st.none() | st.text("aAb \né\x00", max_size=40), min_size=1),
    st.integers(1, 5),
    st.booleans(),
)
def test_shingle_hashing_preserves_set_and_union_sizes(texts, width, longest_first):
    hashes, sizes = build_shingle_sets(
        pa.array(texts, pa.string()), width, longest_first
    )
    expected = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(set().union(*expected))
