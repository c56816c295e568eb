from __future__ import annotations

import random
import re
import textwrap
import time
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_udf,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.license_templates import build_standard_templates
from tickerloom.llm.licenses import scan_licenses

NOTICES = {
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT": "Released under the MIT License.",
}


def normalise_words(text: str) -> list[str]:
    return [
        word
        for word in re.findall(r"[^\W_]+", text.lower())
        if word not in ("a", "an", "the")
    ]


def dice_coefficient(left: list[str], right: list[str]) -> float:
    left_bigrams = set(zip(left, left[1:]))
    right_bigrams = set(zip(right, right[1:]))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def get_license_text(license_id: str) -> str:
    return max(
        (
            text
            for template_id, text in build_standard_templates()
            if template_id == license_id
        ),
        key=len,
    )


def max_dice_coefficient(text: str, template: str) -> float:
    words = normalise_words(text)
    template_words = normalise_words(template)
    return max(
        dice_coefficient(words[start:end], template_words)
        for start, end in combinations(range(len(words) + 1), 2)
    )


def test_identifies_each_template_regardless_of_formatting(spark):
    templates = build_standard_templates()
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {textwrap.fill(text.upper(), 50, subsequent_indent=' * ')} {generate_text(doc_id, 20)}",
        )
        for doc_id, (_, text) in enumerate(templates)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    assert not uses_python_udf(scanned_df)
    assert_rows_equal(
        scanned_df.drop("matches"),
        [(doc_id, [license_id]) for doc_id, (license_id, _) in enumerate(templates)],
    )


def test_score_equals_dice_coefficient_of_matched_span(spark):
    template = max(
        (
            text
            for license_id, text in build_standard_templates()
            if license_id == "MIT"
        ),
        key=len,
    )
    words = template.split()
    texts = {
        step: f"{generate_text(step, 15)} {' '.join('other' if i % step == 3 else word for i, word in enumerate(words))} end"
        for step in (4, 25, 60, 1_000)
    }
    matches_by_doc = dict(
        collect_rows(
            scan_licenses(
                create_documents_df(spark, texts.items()), [("X", template)]
            ).drop("licenses")
        )
    )
    assert matches_by_doc.pop(4) == []
    for step, (match,) in matches_by_doc.items():
        window = normalise_words(texts[step])[match["start"] : match["end"]]
        assert match["dice"] == pytest.approx(
            dice_coefficient(window, normalise_words(template))
        )


def test_detects_license_with_inserted_clause(spark):
    # The modified licenses are synthetic test data.
    copyright_holder = "University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy"
    clauses = [
        *(" ".join(f"word{i}" for i in range(length)) for length in (10, 45, 60)),
        "blah " * 100,
    ]
    cases = [
        (
            "BSD-3-Clause",
            get_license_text("BSD-3-Clause").replace(
                "copyright holder nor", f"{copyright_holder} nor"
            ),
        )
    ]
    cases += [
        (
            "MIT",
            get_license_text("MIT").replace(
                "The software is", f"{clause} The software is"
            ),
        )
        for clause in clauses
    ]
    scanned_df = scan_licenses(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        )
    )
    matches_by_doc = dict(collect_rows(scanned_df.drop("licenses")))
    assert [len(matches_by_doc[doc_id]) for doc_id in range(len(cases))] == [
        1,
        1,
        1,
        0,
        1,
    ]
    for doc_id, (license_id, text) in enumerate(cases):
        max_dice = max_dice_coefficient(text, get_license_text(license_id))
        expected = [(license_id, pytest.approx(max_dice))] if max_dice >= 0.85 else []
        assert [
            (match["license"], match["dice"]) for match in matches_by_doc[doc_id]
        ] == expected


def test_matches_each_occurrence_of_repeated_notice(spark):
    # The file lists and the modified license are synthetic test data.
    modified_license = get_license_text("MIT").replace(
        "shall be included", "must be included"
    )
    cases = [
        (license_id, f"jquery.js: {notice}\nlodash.js: {notice}", 2)
        for license_id, notice in NOTICES.items()
    ]
    cases += [
        (license_id, f"{notice}\n" * copies, copies)
        for license_id, notice in NOTICES.items()
        for copies in (2, 100)
    ]
    cases += [
        (
            "MIT",
            f"Copyright 2001 2002 2003 2004 Example Widgets Inc. {modified_license}\n"
            * 3,
            3,
        )
    ]
    scanned_df = scan_licenses(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, [license_id] * copies)
        for doc_id, (license_id, _, copies) in enumerate(cases)
    ]
    assert_rows_equal(scanned_df.select("doc_id", "matches.license"), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_reports_highest_scoring_window(spark, threshold):
    rng = random.Random(0)
    template = "b c d e f b c g h i j k".split()

    def generate_fragment() -> list[str]:
        return template[rng.randrange(9) :][: rng.randint(2, 12)] + rng.choices(
            "xy", k=rng.choice([0, 0, 1, 12])
        )

    def score_window(window: list[str]) -> float:
        shared_bigrams = set(zip(window, window[1:])) & set(zip(template, template[1:]))
        dice = dice_coefficient(window, template)
        return len(shared_bigrams) * dice * dice if dice >= threshold else 0

    texts = [
        [word for _ in range(4) for word in generate_fragment()] for _ in range(200)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    for doc_id, _, matches in collect_rows(
        scan_licenses(docs_df, [("X", " ".join(template))], threshold)
    ):
        words = texts[doc_id]
        windows = [words[match["start"] : match["end"]] for match in matches]
        best_score = max(
            score_window(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        assert max(map(score_window, windows), default=0) == pytest.approx(best_score)
        assert [match["dice"] for match in matches] == pytest.approx(
            [dice_coefficient(window, template) for window in windows]
        )


def test_handles_adjacent_notices_near_misses_and_edge_cases(spark):
    near_misses = [
        "Licensed under the Foo License.",
        "MIT released a study under license.",
        "rights reserved",
    ]
    negative_rows = [*enumerate([*EDGE_CASE_TEXTS, *near_misses])]
    positive_rows = [
        (None, "\n".join(NOTICES.values())),
        *[(99, "released under an MIT licence")] * 2,
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, negative_rows + positive_rows)).drop(
            "matches"
        ),
        [
            *((doc_id, []) for doc_id, _ in negative_rows),
            (None, sorted(NOTICES)),
            (99, ["MIT"]),
            (99, ["MIT"]),
        ],
    )
    assert_rows_equal(scan_licenses(create_documents_df(spark, []), [("X", "x y")]), [])
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, [(1, "x y")]), []), [(1, [], [])]
    )


def test_detects_licenses_from_spdx_tags(spark):
    licenses_by_tag = {
        **{
            license_id.upper(): [license_id]
            for license_id, _ in build_standard_templates()
            if "Ref" not in license_id
        },
        "GPL-2.0-only": ["GPL-2.0"],
        "LGPL-2.0-only": ["LGPL-2.0"],
        "EPL-2.0-->": ["EPL-2.0"],
        "MIT-0": ["MIT-0"],
        "MIT OR Apache-2.0 */": ["Apache-2.0", "MIT"],
        "((GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause) AND ISC": [
            "BSD-3-Clause",
            "GPL-2.0",
            "ISC",
        ],
        "": [],
    }
    rows = [
        (doc_id, f"// SPDX-License-Identifier: {tag}\nint main() {{}}")
        for doc_id, tag in enumerate(licenses_by_tag)
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, rows)).drop("matches"),
        list(enumerate(licenses_by_tag.values())),
    )


def test_unknown_version_falls_back_to_license_family(spark):
    notices = {
        "licensed under the GNU General Public License, version 1": ["GPL"],
        "under the terms of the GNU Lesser General Public License, version 2.": [
            "LGPL"
        ],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License": [
            "CC-BY-NC-SA"
        ],
        "Licensed under CC BY-NC 2.0": ["CC-BY-NC"],
        "Licensed under the Apache License, Version 1.1": ["Apache"],
        get_license_text("GPL-3.0").replace("version 3", "version 1"): ["GPL"],
    }
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, enumerate(notices))).drop("matches"),
        enumerate(notices.values()),
    )


def test_scan_time_scales_linearly_with_notice_count(spark):
    def time_scan(num_lines: int) -> float:
        text = "".join(
            f"package{i}: Released under the MIT License.\n" for i in range(num_lines)
        )
        scanned_df = scan_licenses(
            create_documents_df(spark, [(1, text)]), [("MIT", NOTICES["MIT"])]
        )
        start_time = time.perf_counter()
        assert_rows_equal(scanned_df.selectExpr("size(matches)"), [(num_lines,)])
        return time.perf_counter() - start_time

    assert 8 * time_scan(8_000) > time_scan(32_000)


def test_license_query_finds_exactly_the_injected_notices(spark, small_market):
    expected = [
        (
            doc_id,
            sorted(
                license_id
                for license_id, notice in NOTICES.items()
                if " ".join(normalise_words(notice)) in normalised_text
            ),
        )
        for doc_id, text in read_table_rows(small_market, "documents", "doc_id", "text")
        for normalised_text in [" ".join(normalise_words(text))]
    ]
    assert_rows_equal(
        queries.document_licenses(spark, small_market).drop("matches"), expected
    )
