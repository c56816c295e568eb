from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract_all, transform, when

from tests.llm.corpus import read_table_rows, with_conflicting_columns, split_words
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.mixing_flow import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)


def create_sized_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, size, sources) rows, with one letter per source and `?` for a null source."""
    docs_df = create_df(spark, "doc_id BIGINT, size BIGINT, sources STRING", rows)
    sources = transform(
        regexp_extract_all("sources", lit("."), 0),
        lambda source: when(source != "?", source),
    )
    return with_conflicting_columns(docs_df.withColumn("sources", sources))


def test_caps_targets_and_redistributes_excess():
    sizes = {"a": 10, "b": 95, "c": 895, None: 0, "d": 50}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 1_000, 3) == {
        "a": 30,
        "b": 285,
        "c": 685,
        None: 0,
        "d": 0,
    }
    assert compute_capped_targets({"a": 10}, {"a": 1}, 1_000, 3) == {"a": 30}


def test_assigns_shared_documents_to_minimise_repetition():
    flows = solve_min_cost_flow(
        {("a",): 1_600, ("a", "b"): 1_600, ("b",): 1_600}, {"a": 1_600, "b": 3_200}, 3
    )
    assert flows == {
        (("a",), "a"): 1_600,
        (("a", "b"), "b"): 1_600,
        (("b",), "b"): 1_600,
    }


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "ab", "bc", "abc"]).map(tuple),
        st.integers(1, 3),
        max_size=4,
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 7))),
)
def test_solver_finds_max_flow_at_min_cost(word_counts, quotas):
    def compute_objective(supply: dict) -> tuple[int, int]:
        passes = [
            Fraction(i + 1, word_counts[pattern])
            for pattern, amount in supply.items()
            for i in range(amount)
        ]
        return len(passes), -sum(
            math.ceil(fraction * COST_STEPS_PER_PASS) for fraction in passes
        )

    def is_feasible(supply: dict) -> bool:
        subsets = (
            subset
            for count in range(len(supply))
            for subset in combinations(supply, count + 1)
        )
        return all(
            sum(map(supply.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
            for subset in subsets
        )

    flow_by_pattern = Counter()
    flow_by_source = Counter()
    for (pattern, source), flow in solve_min_cost_flow(word_counts, quotas, 2).items():
        assert source in pattern
        flow_by_pattern[pattern] += flow
        flow_by_source[source] += flow
    assert all(flow_by_source[source] <= quota for source, quota in quotas.items())
    supplies = (
        dict(zip(word_counts, amounts))
        for amounts in product(*(range(2 * size + 1) for size in word_counts.values()))
    )
    assert compute_objective(flow_by_pattern) == max(
        map(compute_objective, filter(is_feasible, supplies))
    )


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randint(1, 100), rng.choice("a a ba abb bc ? z".split()))
        for doc_id in range(3_000)
    ]
    rows += [
        (-1, 10, "d"),
        (-2, 50_000, "?"),
        (-3, None, "a"),
        (-4, -5, "a"),
        (-5, 9, None),
        (-6, 9, ""),
    ]
    rows += [(None, 7, "a")] * 3
    quotas = {"a": 30_000, "b": 90_000, "c": 25_000, "d": 500, None: 15_000}
    docs_df = create_sized_documents_df(spark, rows)
    mix_rows = collect_rows(mix_sources(docs_df, quotas))
    assert len(mix_rows) == len(rows)

    sampled_sizes = Counter()
    copies_by_pattern = defaultdict(set)
    for _, size, sources, source, copies in mix_rows:
        assert copies == 0 or source in sources
        sampled_sizes[source] += size * copies
        copies_by_pattern[tuple(sources)].add(copies)
    assert sampled_sizes.pop("d") == 30
    assert all(
        abs(sampled_sizes[source] - quotas[source]) <= 20 for source in sampled_sizes
    )
    assert (copies_by_pattern["a",], copies_by_pattern["a", "b"]) == ({0, 1}, {1, 2})
    assert copies_by_pattern["z",] == copies_by_pattern[()] == {0}
    assert_rows_equal(mix_sources(docs_df.repartition(5), quotas), mix_rows)
    assert sorted(
        collect_rows(mix_sources(docs_df, quotas, seed=1)), key=str
    ) != sorted(mix_rows, key=str)


def test_exceeds_quota_when_it_reduces_error(spark):
    mix_df = mix_sources(
        create_sized_documents_df(spark, [(1, 100, "a"), (2, 100, "b"), (3, 100, "c")]),
        {"a": 190, "b": 140, "c": 390},
    )
    assert_rows_equal(mix_df.select("doc_id", "copies"), [(1, 2), (2, 1), (3, 3)])


def test_short_documents_fill_remaining_quota(spark):
    sizes = [*[2_000_000] * 20, *[60_000] * 20, *[400] * 1_000]
    rows = [
        (doc_id, size, source)
        for doc_id, (source, size) in enumerate(product("abc", sizes))
    ]
    quotas = {"a": 100_000, "b": 150_100, "c": 50_300}
    totals_df = (
        mix_sources(create_sized_documents_df(spark, rows), quotas)
        .groupBy("source")
        .agg(F.sum(col("size") * col("copies")))
    )
    assert_rows_equal(totals_df, [("a", 100_000), ("b", 150_000), ("c", 50_400)])


def test_empty_input_and_too_many_patterns(spark):
    assert_rows_equal(mix_sources(create_sized_documents_df(spark, []), {"a": 5}), [])
    with pytest.raises(ValueError, match="over 1 combinations"):
        mix_sources(
            create_sized_documents_df(spark, [(1, 1, "a"), (2, 1, "b")]),
            {"a": 5},
            max_patterns=1,
        )


def test_source_mix_query_meets_targets_within_tolerance(spark, small_market):
    docs = read_table_rows(small_market, "documents", "doc_id", "text", "source")
    mix_pdf = queries.source_mix(spark, small_market).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text, _ in docs
    }
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    totals_pdf = mix_pdf.groupby(["source", "source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert (totals_pdf["size"] == totals_pdf.source_size).all()
    assert totals_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (totals_pdf.taken - totals_pdf.target).abs() < 0.02 * totals_pdf.target
    ).all()
    target_per_weight = totals_pdf.target / [
        (5, 2, 1)[i % 3] for i in range(len(totals_pdf))
    ]
    assert (
        target_per_weight[totals_pdf.target < 3 * totals_pdf.source_size]
        .round(6)
        .nunique()
        == 1
    )


def test_sampling_matches_greedy_selection_in_seeded_order(spark):
    rng = random.Random(6)
    quotas = {"a": 3_000, "b": 25_000}
    docs_df = create_sized_documents_df(
        spark,
        [
            (doc_id, rng.choice([3, 40, 700]) + doc_id % 5, "ab"[doc_id % 2])
            for doc_id in range(90)
        ],
    )
    ordered_rows = sorted(
        collect_rows(
            docs_df.selectExpr(
                "xxhash64(9, doc_id, size)", "doc_id", "size", "sources[0]"
            )
        )
    )
    expected = {}
    for source, quota in quotas.items():
        doc_sizes = {
            doc_id: size
            for _, doc_id, size, doc_source in ordered_rows
            if doc_source == source
        }
        passes, remaining = divmod(quota, sum(doc_sizes.values()))
        for doc_id, size in doc_sizes.items():
            expected[doc_id], remaining = passes + (
                size <= remaining
            ), remaining - size * (size <= remaining)
        if overshoot_candidates := [
            doc_id
            for doc_id, size in doc_sizes.items()
            if expected[doc_id] == passes and size < 2 * remaining
        ]:
            expected[min(overshoot_candidates, key=doc_sizes.get)] += 1
    assert_rows_equal(
        mix_sources(docs_df, quotas, seed=9).select("doc_id", "copies"),
        expected.items(),
    )
