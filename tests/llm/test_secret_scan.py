"""All credentials in this file are fake test data."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.secret_scan import BASE_RULES, FORMAT_RULES, redact, scan_secrets
from tickerloom.llm.trigram_index import build_trigram_index, search_trigram_index
from tickerloom.llm.trigram_queries import MATCH_ALL, TrigramQuery, trigram_query

SAMPLES = {
    "assign": "\U0001f600 API_KEY' = \"" + "Zz" * 6,
    "access": "AKIA" + "Z" * 14,
    "hex": "f" * 16,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZZZZ\n-----END TEST PRIVATE KEY-----",
    "web_token": ".".join(["eyJ" + "Z" * 10] * 3),
    "bearer": "Authorization: Bearer " + "Z" * 20,
    "url_password": "db://user:zzzzzz@example.org",
    "github": "ghp_" + "Z" * 36,
    "gitlab": "glpat-" + "Z" * 20,
    "slack": "xoxb-" + "Z" * 12,
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Z" * 16,
    "npm": "npm_" + "Z" * 36,
}
NEAR_MISSES = [
    "token=" + "Z" * 11,
    "AKIA" + "Z" * 13,
    "akia" + "Z" * 20,
    "f" * 15,
    "toKen=" + "Z" * 20,
]


def spans_by_full_scan(
    text: str | None, rules=BASE_RULES + FORMAT_RULES, whole=()
) -> list[dict]:
    capture_groups = {rule: 0 if rule in whole else rule.group for rule in rules}
    spans = [
        {"kind": rule.kind, "start": match.start(group), "end": match.end(group)}
        for rule, group in capture_groups.items()
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def matches_query(text: str, query: TrigramQuery | int) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3, "big") in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_indexed_scan_matches_full_scan(spark):
    embedded = [
        f"{generate_text(i, 30)} {sample} {generate_text(i, 5)}"
        for i, sample in enumerate(SAMPLES.values())
    ]
    texts = [*EDGE_CASE_TEXTS, *SAMPLES.values(), *embedded, *NEAR_MISSES]
    texts += ["secret:token: " + "Z" * 20, "token=" + "f" * 20]
    rows = [
        *enumerate(texts),
        (None, SAMPLES["slack"]),
        (None, "clean"),
        (11, texts[11]),
        (11, SAMPLES["npm"]),
    ]
    docs_df = create_documents_df(spark, rows)
    actual = collect_rows(
        scan_secrets(docs_df, index=build_trigram_index(docs_df, segment_bytes=500))
    )
    assert_rows_equal(
        actual, [(doc_id, spans_by_full_scan(text)) for doc_id, text in rows]
    )
    assert {span["kind"] for _, spans in actual for span in spans} == set(SAMPLES)


def test_spans_cover_secret_value_and_exclude_short_matches():
    assert spans_by_full_scan(SAMPLES["assign"]) == [
        {"kind": "assign", "start": 14, "end": 26}
    ]
    assert not any(map(spans_by_full_scan, NEAR_MISSES))


def test_index_returns_only_documents_with_required_trigrams(spark):
    rows = [
        (1, "GREY cat"),
        (2, "gray dog"),
        (3, "green cat"),
        (4, "gra"),
        (5, "y cat"),
        (6, "cat gre rey"),
    ]
    index = build_trigram_index(create_documents_df(spark, rows, partitions=1))
    candidates_df = search_trigram_index(
        index, {4: trigram_query("gr[ae]y.*cat"), 9: trigram_query("dog|bird")}
    )
    assert_rows_equal(candidates_df, [(1, [4]), (2, [9]), (6, [4])])


def test_only_rules_without_required_trigrams_fall_back_to_full_scan():
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert {
        trigram_query(pattern)
        for pattern in ("ab", "(abc)?", "abc|d", "a.c", "[^a]bc", "(?iu:kkk)")
    } == {MATCH_ALL}


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "é", "ab", "abB", ".", "[ab]", "[^a]", r"\b", "(?=a)", "(?i:Ab)"]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "{3,}"]),
    ),
    max_leaves=6,
)
TEXTS = st.lists(st.sampled_from(["a", "b", "B", "é", "ab", "abB"]), max_size=8).map(
    "".join
)


@settings(max_examples=150, deadline=None)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(
        matches_query(text, query)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = create_documents_df(
        spark,
        [(1, f"é token={'f' * 20}X, {SAMPLES['access']}!"), (2, "clean"), (3, None)],
    )
    scanned_df = scan_secrets(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    redacted_df = scanned_df.select("doc_id", redact(col("text"), col("spans")))
    assert_rows_equal(
        redacted_df, [(1, "é token=[SECRET], [SECRET]!"), (2, "clean"), (3, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scan_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        scan_secrets(create_documents_df(spark, rows)),
        [(doc_id, []) for doc_id, _ in rows],
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The first byte is invalid UTF-8 on purpose.
    docs_df = spark.sql(
        f"SELECT 1 AS doc_id, string(X'FF') || '{SAMPLES['access']}' AS text"
    )
    assert_rows_equal(
        scan_secrets(docs_df), [(1, [{"kind": "access", "start": 1, "end": 19}])]
    )


def test_document_secrets_reports_full_assignment_but_applies_min_length_to_value(
    spark, tmp_path
):
    texts = ["\U0001f600 Token = '" + "f" * 16 + "'", "password=" + "Z" * 11]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = ["assign:2:27,hex:11:27", ""]
    digests = [hashlib.sha256(serialized.encode()).hexdigest() for serialized in spans]
    expected = [(0, 1, 0, 1, digests[0], spans[0]), (1, 0, 0, 0, digests[1], spans[1])]
    assert_rows_equal(queries.document_secrets(spark, str(tmp_path)), expected)


def test_document_secrets_matches_full_scan(spark, small_market):
    def serialize_spans(spans: list[dict]) -> str:
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    expected = []
    for doc_id, text in read_table_rows(small_market, "documents", "doc_id", "text"):
        base_spans = spans_by_full_scan(text, BASE_RULES, whole=BASE_RULES)
        counts = [
            sum(span["kind"] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                serialize_spans(spans_by_full_scan(text, whole=BASE_RULES)),
            )
        )
    assert_rows_equal(queries.document_secrets(spark, small_market), expected)
