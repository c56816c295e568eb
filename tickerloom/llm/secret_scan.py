"""Secret scanning: a trigram index selects candidate documents for each rule, and the rule's regex verifies them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring,
    when,
)

from tickerloom.llm.frames import sparse_join
from tickerloom.llm.text_arrays import iter_text_chunks
from tickerloom.llm.trigram_index import build_trigram_index, search_trigram_index
from tickerloom.llm.trigram_queries import MATCH_ALL, trigram_query
from tickerloom.session import materialize

_CHUNK_BYTES = 4 << 20


class SecretRule(NamedTuple):
    """A rule that flags `group` of each leftmost, non-overlapping match if it has at least `min_length` characters.

    The reported span covers that group or, with `whole_match`, the entire match, such as a name and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]{4,})@", group=1),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id and `spans` (kind, start, end) per row of `docs` (doc_id, text), sorted by start, then rule order.

    Offsets are in code points and end-exclusive. Each rule runs on the documents that match its trigram query, or on
    all documents if it has no required trigram. Pass `index` to reuse the result of `build_trigram_index(docs)`.

    Null text is treated as empty. Spans always come from the row's own text, even if its id is null or duplicated.
    Other columns are ignored, and empty input produces no rows. Invalid UTF-8 is replaced with U+FFFD.
    """
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    full_scan_rule_ids = [
        rule_id for rule_id, query in queries.items() if query == MATCH_ALL
    ]
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    candidates = search_trigram_index(
        build_trigram_index(docs) if index is None else index, index_queries
    )
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    span_groups = [0 if rule.whole_match else rule.group for rule in rules]

    def find_spans(text: str, rule_ids: list[int]) -> list[tuple[str, int, int]]:
        matches = [
            (
                match.start(span_groups[rule_id]),
                rule_id,
                match.end(span_groups[rule_id]),
            )
            for rule_id in rule_ids
            for match in patterns[rule_id].finditer(text)
            if match.end(rules[rule_id].group) - match.start(rules[rule_id].group)
            >= rules[rule_id].min_length
        ]
        return [
            (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(matches)
        ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            rows = zip(
                chunk["text"].to_pylist(), chunk["queries"].to_pylist(), strict=True
            )
            spans = [
                find_spans(text or "", full_scan_rule_ids + (rule_ids or []))
                for text, rule_ids in rows
            ]
            yield pa.record_batch(
                [chunk["doc_id"], pa.array(spans, pa.list_(span_type))],
                ["doc_id", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    texts = sparse_join(texts, materialize(candidates), ["doc_id"], "left")
    return texts.mapInArrow(
        scan_partition,
        f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>",
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each of the `spans` in `text` with `mask`. Overlapping spans are merged into one mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        fragment = concat(
            substring(text, acc["at"] + 1, span["start"] - acc["at"]), lit(mask)
        )
        redacted = concat(
            acc["done"], when(span["start"] >= acc["at"], fragment).otherwise("")
        )
        return struct(
            redacted.alias("done"), greatest(acc["at"], span["end"]).alias("at")
        )

    initial = struct(lit("").alias("done"), lit(0).cast("long").alias("at"))
    return aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: concat(acc["done"], substr(text, acc["at"] + 1)),
    )
