"""Detect licence texts and notices using the Dice coefficient of document and template word bigrams.

A notice is a small part of a document, so documents are first split into passages wherever a run of non-template
bigrams is too long to fit in any match. The scan is a single Spark expression per document and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_remove,
    array_union,
    coalesce,
    concat,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.llm.expressions import (
    bind_once,
    nested_literal,
    create_literal_table,
    null_to_empty,
)
from tickerloom.llm.license_templates import build_standard_templates

_ARTICLES = ("a", "an", "the")
_MATCH_SCHEMA = "struct<start: int, end: int, license: string, dice: double>"
_RANKED_MATCHES_SCHEMA = f"array<struct<rank: double, match: {_MATCH_SCHEMA}>>"
_TEMPLATES_SCHEMA = "array<struct<license: string, family: string, grams: array<long>, version: array<long>>>"
_RUNS_PER_STEP = 16

_VERSION_SUFFIX = re.compile(r"-\d+\.\d+$")
# Matches the first version number in a template and the preceding word.
_VERSION_WORDS = re.compile(r"\w+\W+v?\d+(?:\.\d+)?\b")
_SPDX_OPERAND_PATTERN = r"[a-z0-9][a-z0-9.+-]*+"
_SPDX_TAG_PATTERN = rf"(?i)SPDX-Licen[sc]e-Identifier:[ \t(]*+({_SPDX_OPERAND_PATTERN}(?:[ \t)]++(?:OR|AND|WITH)[ \t(]++{_SPDX_OPERAND_PATTERN})*+)"


def word_bigrams(text: Column | str) -> Column:
    """Return the hash of each word bigram, in text order.

    Ignores case, punctuation, line breaks and articles, and treats "licence" and "license" as the same word.
    """
    normalized = replace(lower(null_to_empty(text)), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"[\p{L}0-9]+"), 0)
    for article in _ARTICLES:
        words = array_remove(words, article)

    def hash_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, greatest(F.size(tokens) - 1, lit(0)))
        return transform(next_tokens, lambda token, i: xxhash64(tokens[i], token))

    return bind_once(words, hash_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Normalise templates with the same expression as the documents, dropping those with no bigrams.

    Each result includes the licence `family` and the bigrams that identify its `version`, if any.
    """

    def build_template_row(identifier: str, text: str) -> dict:
        family = _VERSION_SUFFIX.sub("", identifier)
        version_match = _VERSION_WORDS.search(text)
        version = version_match[0] if version_match and family != identifier else ""
        return {
            "license": identifier,
            "family": family,
            "grams": text,
            "version": version,
        }

    rows = [build_template_row(*template) for template in templates]
    templates_df = create_literal_table(
        spark, rows, "license string, family string, grams string, version string"
    )
    prepared_df = templates_df.withColumns(
        {name: array_distinct(word_bigrams(name)) for name in ("grams", "version")}
    )
    return [
        template.asDict() for template in prepared_df.collect() if template["grams"]
    ]


def _slice_bigrams(bigrams: Column, start: Column, end: Column) -> Column:
    return F.slice(bigrams, start + 1, end - start)


def _find_known_spans(
    bigrams: Column, is_known: Callable[[Column], Column], max_gap: int
) -> Column:
    """Return the `start` and `end` of each span whose known bigrams are at most `max_gap` distinct bigrams apart."""

    def is_boundary(left: Column, right: Column) -> Column:
        exceeds_max_gap = (right - left - 1 > max_gap) & (
            F.size(array_distinct(_slice_bigrams(bigrams, left + 1, right))) > max_gap
        )
        return left.isNull() | right.isNull() | exceeds_max_gap

    def build_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda position, i: is_boundary(get(positions, i - 1), position)
        )
        inclusive_ends = F.filter(
            positions, lambda position, i: is_boundary(position, get(positions, i + 1))
        )
        return zip_with(
            starts,
            inclusive_ends,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )

    return bind_once(
        array_compact(transform(bigrams, lambda bigram, i: when(is_known(bigram), i))),
        build_spans,
    )


def _split_passages(
    bigrams: Column, templates: Sequence[dict], threshold: float
) -> Column:
    """Split bigrams into passages (`start`, `grams`, distinct `known` bigrams) at gaps that no match can span.

    Even with all `size` template bigrams, a matching window has at most 2 * size * (1 - threshold) / threshold others.
    """
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["grams"]}
    )

    def is_known(bigram: Column) -> Column:
        return bigram.isin(vocabulary)

    def build_passage(span: Column) -> Column:
        span_bigrams = _slice_bigrams(bigrams, span["start"], span["end"])
        known_bigrams = array_distinct(F.filter(span_bigrams, is_known))
        return struct(
            span["start"].alias("start"),
            span_bigrams.alias("grams"),
            known_bigrams.alias("known"),
        )

    size = max((len(template["grams"]) for template in templates), default=0)
    return transform(
        _find_known_spans(
            bigrams, is_known, math.ceil(2 * size * (1 - threshold) / threshold)
        ),
        build_passage,
    )


def _dice_coefficient(
    shared_count: Column, distinct_count: Column, template: Column
) -> Column:
    return 2 * shared_count / (distinct_count + F.size(template["grams"]))


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(array_intersect(bigrams, template["grams"]))


def _find_matching_windows(
    passage: Column, template: Column, threshold: float
) -> Column:
    """Return the `rank` and `match` of passage windows that score at least `threshold` against a template.

    Adding an adjacent template bigram never lowers the score, so windows start and end on complete runs of template
    bigrams. Each run opens a new window and extends the open ones. A window is pruned once it has too many
    non-template bigrams to match. If its first or last run adds no shared bigram, the shorter window is preferred,
    since it scores at least as high. The template's bigram count therefore bounds the number of open windows, no
    matter how repetitive the passage is.
    """
    bigrams = passage["grams"]
    template_size = F.size(template["grams"])

    def build_state(windows: Column, matches: Column) -> Column:
        return struct(windows.alias("open"), matches.alias("found"))

    def build_window(
        start: Column,
        end: Column,
        window_bigrams: Column,
        shared_count: Column,
        has_new_shared: Column,
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "grams": window_bigrams,
            "shared": shared_count,
            "gained": has_new_shared,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def extend_window(window: Column, end: Column) -> Column:
        def rebuild_window(window_bigrams: Column) -> Column:
            shared_count = _count_shared_bigrams(window_bigrams, template)
            return build_window(
                window["start"],
                end,
                window_bigrams,
                shared_count,
                shared_count > window["shared"],
            )

        return bind_once(
            array_union(window["grams"], _slice_bigrams(bigrams, window["end"], end)),
            rebuild_window,
        )

    def score_window(window: Column) -> Column:
        return _dice_coefficient(window["shared"], F.size(window["grams"]), template)

    def can_match(window: Column) -> Column:
        return (
            _dice_coefficient(
                template_size,
                template_size + F.size(window["grams"]) - window["shared"],
                template,
            )
            >= threshold
        )

    def build_ranked_match(window: Column) -> Column:
        dice = score_window(window)
        has_version = F.size(array_except(template["version"], window["grams"])) == 0
        match = struct(
            (passage["start"] + window["start"]).alias("start"),
            (passage["start"] + window["end"] + 1).alias("end"),
            when(has_version, template["license"])
            .otherwise(template["family"])
            .alias("license"),
            dice.alias("dice"),
        )
        return struct(
            (-window["shared"] * dice * dice).alias("rank"), match.alias("match")
        )

    def process_run(state: Column, run: Column) -> Column:
        def prune_windows(windows: Column) -> Column:
            def should_keep(window: Column, i: Column) -> Column:
                return can_match(window) & ~window["shared"].eqNullSafe(
                    get(windows, i + 1)["shared"]
                )

            return bind_once(F.filter(windows, should_keep), record_matches)

        def record_matches(windows: Column) -> Column:
            matching = F.filter(
                windows,
                lambda window: window["gained"] & (score_window(window) >= threshold),
            )
            return build_state(
                windows, concat(state["found"], transform(matching, build_ranked_match))
            )

        new_window = build_window(
            run["start"], run["start"], array().cast("array<long>"), lit(0), lit(False)
        )
        return bind_once(
            transform(
                concat(state["open"], array(new_window)),
                lambda window: extend_window(window, run["end"]),
            ),
            prune_windows,
        )

    def process_batch(state: Column, runs: Column) -> Column:
        # Accumulate matches per batch to avoid copying all earlier matches on every run.
        def merge_state(batch_state: Column) -> Column:
            return build_state(
                batch_state["open"], concat(state["found"], array(batch_state["found"]))
            )

        return aggregate(
            runs,
            build_state(state["open"], array().cast(_RANKED_MATCHES_SCHEMA)),
            process_run,
            merge_state,
        )

    def split_into_batches(runs: Column) -> Column:
        batch_starts = sequence(
            lit(1), greatest(F.size(runs), lit(1)), lit(_RUNS_PER_STEP)
        )
        return transform(
            batch_starts, lambda start: F.slice(runs, start, _RUNS_PER_STEP)
        )

    initial_state = build_state(
        array().cast(
            "array<struct<start: int, end: int, grams: array<long>, shared: int, gained: boolean>>"
        ),
        array().cast(f"array<{_RANKED_MATCHES_SCHEMA}>"),
    )
    batches = bind_once(
        _find_known_spans(
            bigrams, lambda bigram: array_contains(template["grams"], bigram), 0
        ),
        split_into_batches,
    )
    return flatten(aggregate(batches, initial_state, process_batch)["found"])


def _find_passage_matches(
    passage: Column, templates: Column, threshold: float
) -> Column:
    """Return the `rank` and `match` of each template match in a passage. The best match has the lowest rank."""

    def can_reach_threshold(size: Column, template: Column) -> Column:
        # Upper bound on the score: rule out templates too large to match even if all `size` bigrams were shared.
        return _dice_coefficient(size, size, template) >= threshold

    def select_candidates(known_bigrams: Column) -> Column:
        size_filtered = F.filter(
            templates,
            lambda template: can_reach_threshold(F.size(known_bigrams), template),
        )
        return F.filter(
            size_filtered,
            lambda template: can_reach_threshold(
                _count_shared_bigrams(known_bigrams, template), template
            ),
        )

    matches = transform(
        select_candidates(passage["known"]),
        lambda template: _find_matching_windows(passage, template, threshold),
    )
    return flatten(matches)


def _group_overlapping_matches(ranked: Column) -> Column:
    """Collect overlapping matches into disjoint groups, each sorted best first.

    With starts and ends sorted independently, a new group begins wherever a start is at or after the previous end.
    """

    def build_groups(by_start: Column, ends: Column) -> Column:
        boundaries = transform(
            by_start, lambda entry, i: when(entry["start"] >= get(ends, i - 1), i)
        )

        def extract_group(start: Column, end: Column) -> Column:
            return sort_array(
                _slice_bigrams(by_start, start, coalesce(end, F.size(by_start)))[
                    "ranked"
                ]
            )["match"]

        return bind_once(
            array_compact(boundaries),
            lambda indices: zip_with(array_prepend(indices, 0), indices, extract_group),
        )

    def key_by_start(entry: Column) -> Column:
        return struct(entry["match"]["start"].alias("start"), entry.alias("ranked"))

    def group_sorted_matches(by_start: Column) -> Column:
        return bind_once(
            sort_array(by_start["ranked"]["match"]["end"]),
            lambda ends: build_groups(by_start, ends),
        )

    return bind_once(sort_array(transform(ranked, key_by_start)), group_sorted_matches)


def _suppress_overlapping_matches(ranked: Column) -> Column:
    """Apply non-maximum suppression: drop a match if better retained matches together cover at least half of it."""

    def append_unless_suppressed(retained: Column, match: Column) -> Column:
        def add_overlap(total_overlap: Column, better_match: Column) -> Column:
            overlap = least(better_match["end"], match["end"]) - greatest(
                better_match["start"], match["start"]
            )
            return total_overlap + greatest(overlap, lit(0))

        is_suppressed = (
            2 * aggregate(retained, lit(0), add_overlap)
            >= match["end"] - match["start"]
        )
        return when(is_suppressed, retained).otherwise(array_append(retained, match))

    return sort_array(
        aggregate(
            ranked, array().cast(f"array<{_MATCH_SCHEMA}>"), append_unless_suppressed
        )
    )


def _extract_spdx_licenses(text: Column, identifiers: set[str]) -> Column:
    """Extract all licences from SPDX tag expressions, using the canonical spelling for known `identifiers`."""
    tags = array_join(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1), " OR ")
    operands = regexp_extract_all(
        tags, lit(rf"(?i)(?:^|[ \t)](?:OR|AND)[ \t(]++)({_SPDX_OPERAND_PATTERN})"), 1
    )
    trimmed = transform(operands, lambda name: rtrim(name, lit(".+-")))
    names = transform(
        trimmed, lambda name: regexp_replace(name, "(?i)-(only|or-later)$", "")
    )
    canonical_names = nested_literal(
        {name.upper(): name for name in identifiers}, "map<string, string>"
    )
    return transform(
        names, lambda name: coalesce(try_element_at(canonical_names, upper(name)), name)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return doc_id, sorted distinct `licenses` and the supporting `matches` for each row of `docs` (doc_id, text).

    `templates` holds (identifier, text) pairs and defaults to `build_standard_templates()`. Each match has `start`
    and `end` offsets into the normalised words, a `license` and a `dice` coefficient of at least `threshold`. When
    several templates match the same words, the one that covers them best is kept. Ties are broken by identifier.

    A match that lacks its template's version reports only the licence family, such as GPL. All licences declared in
    SPDX tags are listed, including unknown ones, but have no entry in `matches`.

    Null and empty texts have no matches, and runtime is linear in text length. Rows are scanned independently,
    regardless of id, and empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    prepared = _prepare_templates(
        docs.sparkSession,
        build_standard_templates() if templates is None else templates,
    )
    templates_col = nested_literal(prepared, _TEMPLATES_SCHEMA)
    passages = bind_once(
        word_bigrams("text"),
        lambda bigrams: _split_passages(bigrams, prepared, threshold),
    )
    overlap_groups = flatten(
        transform(
            passages,
            lambda passage: _group_overlapping_matches(
                _find_passage_matches(passage, templates_col, threshold)
            ),
        )
    )
    spdx_licenses = _extract_spdx_licenses(
        null_to_empty("text"), {template["license"] for template in prepared}
    ).alias("declared")
    matches = explode_outer(
        array(flatten(transform(overlap_groups, _suppress_overlapping_matches)))
    ).alias("matches")
    licenses = sort_array(array_union("matches.license", "declared")).alias("licenses")
    return docs.select("doc_id", spdx_licenses, matches).select(
        "doc_id", licenses, "matches"
    )
