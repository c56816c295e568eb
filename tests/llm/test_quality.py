from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_udf,
    read_table_rows,
    split_words,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.decision_list import (
    Condition,
    Rule,
    _find_best_condition,
    learn_rules,
)
from tickerloom.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_quality_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_numbered_words("w", count) for count in (7, 8, 9, 19, 20)),
        *("a " * count for count in (8, 9)),
        "a #1\n\n \na #1\na #1\r\n \n<b>|$%&*\na #1",
        *(
            f"{generate_numbered_words('r', 15)} {generate_numbered_words('w', gap)}\n{generate_numbered_words('r', 15)}"
            for gap in (69, 70)
        ),
        *(generate_text(seed, 400, vocabulary=3) for seed in range(5)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    quality_df = evaluate_quality(create_documents_df(spark, rows), [])
    assert not uses_python_udf(quality_df)
    expected = [reference_quality_metrics(*row) for row in rows]
    assert_rows_equal(
        quality_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_first_matching_rule_rejects_document(spark):
    high_symbol_ratio = Condition("symbol_share", True, 0.1)
    high_digit_ratio = Condition("digit_share", True, 0.1)
    rules = [
        Rule((high_symbol_ratio, Condition("n_words", False, 30))),
        Rule((high_digit_ratio,)),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_numbered_words("#", 30)),
            (2, generate_numbered_words("#", 31)),
            (3, generate_text(0, 30)),
            (4, "#1"),
        ],
    )
    rejected_rows = [
        (1, False, "symbol_share > 0.1 and n_words <= 30"),
        (2, False, "digit_share > 0.1"),
    ]
    quality_df = evaluate_quality(docs_df, rules).select(
        "doc_id", "kept", "rejected_by"
    )
    assert_rows_equal(quality_df, [*rejected_rows, (3, True, None), (4, False, None)])
    assert collect_rows(drop_low_quality(docs_df, rules)) == collect_rows(
        docs_df.filter("doc_id = 3")
    )


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset(num_rows: int) -> tuple[dict, np.ndarray]:
        features = dict(zip("abcde", rng.random((5, num_rows))))
        return features, (features["a"] > 0.9) | (
            (features["b"] > 0.6) & (features["c"] <= 0.3)
        )

    features, labels = generate_dataset(4_000)
    rules = learn_rules(
        features,
        labels ^ (rng.random(len(labels)) < 0.03),
        min_precision=0.9,
        min_rows=8,
    )
    features, labels = generate_dataset(4_000)
    assert len(rules) <= 4
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == labels)
        > 0.985
    )
    assert (
        learn_rules(features, rng.random(4_000) < 0.2, min_precision=0.9, min_rows=20)
        == []
    )


def test_learns_one_rule_per_defect_type(spark):
    # Synthesise low-quality text by inserting symbols into clean text, or by repeating each word five times.
    clean_texts = [generate_text(seed, 40 + seed) for seed in range(60)]
    low_quality_texts = [text.replace(" ", " | ") for text in clean_texts[:15]]
    low_quality_texts += [
        " ".join(word for word in text.split()[:9] for _ in range(5))
        for text in clean_texts[:10]
    ]
    docs_df = create_documents_df(spark, enumerate(clean_texts + low_quality_texts))
    rules = learn_quality_rules(
        docs_df,
        create_df(
            spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 60)) for doc_id in range(85)]
        ),
    )
    assert [len(rule.conditions) for rule in rules] == [1, 1]
    assert_rows_equal(
        drop_low_quality(docs_df, rules).select("doc_id", "text"),
        enumerate(clean_texts),
    )


def test_unusable_labels_produce_no_rules(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(6)]
    )
    labels = [
        (None, 0),
        (99, 0),
        (5, None),
        *((doc_id, quality) for doc_id in range(5) for quality in (0, 1)),
    ]
    assert learn_quality_rules(docs_df, create_df(spark, LABELS_SCHEMA, labels)) == []
    assert (
        learn_quality_rules(
            create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
        )
        == []
    )
    assert_rows_equal(evaluate_quality(create_documents_df(spark, []), []), [])


def test_learned_rules_generalise_to_holdout_set(spark, small_market):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, small_market, name)
        for name in ("documents", "labels")
    )
    is_training = col("doc_id") % 3 > 0
    quality_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(is_training))
    )
    holdout_df = quality_df.filter("NOT base_failed").join(
        labels_df.filter(~is_training), "doc_id"
    )
    pass_rate_by_label = dict(
        collect_rows(holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.15


def test_quality_query_matches_reference(spark, small_market):
    expected = [
        reference_quality_metrics(*row)
        for row in read_table_rows(small_market, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, small_market).select(BASE_COLUMNS), expected
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(-3, 3), st.booleans()), max_size=30
    )
)
def test_learner_selects_split_with_highest_gain(extra_rows):
    rows = [(0, 0, True), *extra_rows]
    features = {
        name: np.array([row[i] for row in rows], float) for i, name in enumerate("ab")
    }
    labels = np.array([row[2] for row in rows])

    def compute_gain(condition: Condition | None) -> float:
        covered = labels[condition.holds(features)].tolist() if condition else []
        return (
            sum(covered) * math.log2(sum(covered) / len(covered) / labels.mean())
            if any(covered)
            else 0.0
        )

    splits = [
        Condition(name, above, value + 0.5)
        for name in features
        for above in (False, True)
        for value in range(-4, 7)
    ]
    assert compute_gain(
        _find_best_condition(features, labels, np.arange(len(rows)))
    ) == pytest.approx(max(map(compute_gain, splits)))
