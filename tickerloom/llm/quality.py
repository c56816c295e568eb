"""Filter documents by quality using two fixed base rules and a decision list learned from labelled documents.

Text statistics and rules are Spark expressions over whole texts, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    every,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.decision_list import Rule, first_matching_rule, learn_rules
from tickerloom.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    split_words,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_TRAINING_ROWS = 20_000

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_marks": "[.,;:!?]",
}


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate 64-bit hash. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind_once(
            bind_once(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _compute_text_stats(text: Column) -> Column:
    """Return a struct of the text statistics used by the quality rules."""

    def compute_counts(words: Column) -> Column:
        windows = transform(
            sequence(lit(0), size(words) - WINDOW_WORDS),
            lambda start: xxhash64(
                *(words[start + offset] for offset in range(WINDOW_WORDS))
            ),
        )
        nonblank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_dup_lines": bind_once(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, bind_once(windows, _count_words_in_repeats)
            ).otherwise(0),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": octet_length(text) - octet_length(replace(text, lit("\n"))) + 1,
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_CLASSES.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(split_words(text), compute_counts)


def _with_text_stats(docs: DataFrame) -> DataFrame:
    """Return each `row` with its text statistics, using a generator so downstream filters don't recompute them."""
    return docs.select(
        struct("*").alias("row"),
        inline_outer(array(_compute_text_stats(null_to_empty("text")))),
    )


def _build_feature_columns() -> dict[str, Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "upper_case_share": safe_divide("n_upper", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "marks_per_word": safe_divide("n_marks", "n_words"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "doubled_word_share": safe_divide("n_doubled_words", "n_words"),
        "repeated_line_share": safe_divide("n_dup_lines", "n_lines"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "n_words": col("n_words").cast("double"),
    }


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_precision: float = 0.9,
    min_share: float = 0.002,
    seed: int = 0,
) -> list[Rule]:
    """Learn document rejection rules from `labels` (doc_id, quality), where quality 0 means bad.

    Features are computed for a seeded sample of at most `max_training_rows` labelled documents; the text itself is
    never collected. Documents that fail the base rules are excluded because they never reach the decision list.
    Each rule must have a precision of at least `min_precision` and correctly reject at least `min_share` of the sample
    or three documents, whichever is greater. Labels with nulls or no matching document are ignored, and a document
    with conflicting labels is treated as good.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sample_df = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(every(col("quality").cast("double") == 0).alias("bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_training_rows)
    )
    features = _build_feature_columns()
    examples = (
        _with_text_stats(
            docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
        )
        .filter(~_fails_base_rules())
        .select("row.doc_id", "row.bad", array(*features.values()).alias("values"))
        .orderBy(sample_key, "values")
        .limit(max_training_rows)
        .collect()
    )
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(features)
    )
    is_bad = np.array([example["bad"] for example in examples], bool)
    min_rows = max(3, round(min_share * len(examples)))
    return learn_rules(
        dict(zip(features, feature_matrix.T, strict=True)),
        is_bad,
        min_precision,
        min_rows,
        seed,
    )


def _apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    matched_rule = when(
        ~_fails_base_rules(), first_matching_rule(rules, _build_feature_columns())
    )
    return _with_text_stats(docs).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & matched_rule.isNull(),
            "rejected_by": matched_rule,
        }
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return doc_id, text statistics, `base_failed`, `kept` and `rejected_by` (the matching learned rule) per row.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated eight-word window. The base rules reject texts with fewer than
    20 words, including null and empty ones, or with over 30% of their words in repeated windows. Rows are evaluated
    independently, regardless of id or length, and empty input returns no rows. Other columns are ignored.
    """
    return (
        _apply_quality_rules(docs.select("doc_id", "text"), rules)
        .select("row.doc_id", "*")
        .drop("row")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return _apply_quality_rules(docs, rules).filter("kept").select("row.*")
