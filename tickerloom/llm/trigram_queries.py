"""Compile a regular expression into a query over the trigrams that any match must contain (based on Cox, 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as codes
from re import _parser
from typing import NamedTuple

MAX_EXACT_STRINGS = 64


class TrigramQuery(NamedTuple):
    """An AND (if `needs_all`) or OR over `parts`. Each part is a subquery or a trigram packed into an integer."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[int]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, int) else part.trigrams())
        }


MATCH_ALL = TrigramQuery(True, frozenset())

# Analysis result for a subpattern: either the exact set of strings it can match, or a query the text must satisfy.
_MatchInfo = frozenset | TrigramQuery


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (
        part
        for query in queries
        for part in (query.parts if query.needs_all else [query])
    )
    return TrigramQuery(True, frozenset(parts))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True,
            frozenset(
                int.from_bytes(text[i : i + 3], "big") for i in range(len(text) - 2)
            ),
        )
        for text in known
    )


def _analyse_char_class(members: list) -> _MatchInfo:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is codes.LITERAL:
            code_points.append(value)
        elif opcode is codes.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    return frozenset(
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    )


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, frozenset) for branch in branches)
        and sum(map(len, branches)) <= MAX_EXACT_STRINGS
    ):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand the cross product of exact strings, flushing it to a query before it exceeds `MAX_EXACT_STRINGS`."""
    conditions, exact_strings = [], frozenset([b""])
    for part in parts:
        if isinstance(part, TrigramQuery):
            conditions, exact_strings = [
                *conditions,
                _as_query(exact_strings),
                part,
            ], frozenset([b""])
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conditions, exact_strings = [*conditions, _as_query(exact_strings)], part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _all_of([*conditions, _as_query(exact_strings)])
        if conditions
        else exact_strings
    )


def _analyse(pattern: Iterable[tuple]) -> _MatchInfo:
    return _analyse_concatenation(
        _analyse_item(opcode, value) for opcode, value in pattern
    )


def _analyse_item(opcode: int, value) -> _MatchInfo:
    if opcode in (codes.LITERAL, codes.IN):
        return _analyse_char_class(value if opcode is codes.IN else [(opcode, value)])
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return frozenset([b""])
    if opcode is codes.BRANCH:
        return _analyse_alternation([_analyse(branch) for branch in value[1]])
    if opcode is codes.SUBPATTERN:
        _, added_flags, _, subpattern = value
        return MATCH_ALL if added_flags & re.UNICODE else _analyse(subpattern)
    if opcode in (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT):
        min_count = value[0]
        max_count = value[1]
        info = _analyse(value[2])
        if (min_count, max_count) == (0, 1):
            return _analyse_alternation([frozenset([b""]), info])
        repeats = min(min_count, 3)
        return _analyse_concatenation(
            [info] * repeats
            if max_count == repeats
            else [*[info] * repeats, MATCH_ALL, *[info] * repeats]
        )
    return MATCH_ALL


def trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if the pattern has no required trigram.

    The pattern is parsed as by `re.compile(pattern, re.ASCII)`. Trigrams are UTF-8 bytes with A-Z lowercased, so one
    index supports both case-sensitive and case-insensitive patterns.
    """
    return _as_query(_analyse(_parser.parse(pattern, re.ASCII)))
