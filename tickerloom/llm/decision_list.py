"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)

_GROW_SET_FRACTION = 2 / 3
_MAX_FAILED_SPLITS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


def _find_best_condition(
    features: Mapping[str, np.ndarray], labels: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Find the split of the rows at `indices` with the highest FOIL gain; ties go to the widest relative value gap."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in features.items():
        sorted_indices = indices[np.argsort(column[indices], kind="stable")]
        values = column[sorted_indices]
        cum_positives = np.cumsum(labels[sorted_indices])
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        counts_by_side = {
            False: (cum_positives[splits], splits + 1),
            True: (
                cum_positives[-1] - cum_positives[splits],
                len(indices) - splits - 1,
            ),
        }
        for above, (true_positives, n_covered) in counts_by_side.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1)
                / n_covered
                / (cum_positives[-1] / len(indices))
            )
            low, high = values[splits[gains.argmax()] :][:2]
            score = (gains.max(), (high - low) / (abs(high) + abs(low)))
            if score > best_score:
                best_condition = Condition(name, above, float(low + high) / 2)
                best_score = score
    return best_condition


def _grow_rule_candidates(
    features: Mapping[str, np.ndarray], labels: np.ndarray, indices: np.ndarray
) -> list[Rule]:
    """Build successively longer conjunctions until only positive rows are covered or no split has positive gain."""
    rules, conditions = [], ()
    while 0 < labels[indices].sum() < len(indices) and (
        condition := _find_best_condition(features, labels, indices)
    ):
        conditions += (condition,)
        rules.append(Rule(conditions))
        indices = indices[condition.holds(features)[indices]]
    return rules


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float,
    min_rows: int,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that predict the positive rows in `labels`, and return them in evaluation order.

    Each rule is grown on two thirds of the rows that no earlier rule covers, then pruned to the length that scores
    best on the remaining third. It is accepted if false positives do not outnumber true positives on that pruning
    set, and it reaches `min_rows` true positives and `min_precision` on all remaining rows. Conditions made redundant
    by later ones are then dropped. No rules are returned unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    uncovered = np.arange(len(labels))

    def get_covered_labels(rule: Rule, indices: np.ndarray) -> np.ndarray:
        return labels[indices[rule.holds(features)[indices]]]

    def score_rule(rule: Rule, indices: np.ndarray) -> int:
        return int(np.where(get_covered_labels(rule, indices), 1, -1).sum())

    def meets_thresholds(rule: Rule) -> bool:
        covered_labels = get_covered_labels(rule, uncovered)
        return covered_labels.sum() >= max(
            min_rows, min_precision * len(covered_labels)
        )

    def simplify_rule(rule: Rule) -> Rule:
        for condition in rule.conditions:
            shorter = Rule(
                tuple(other for other in rule.conditions if other != condition)
            )
            if (
                shorter.conditions
                and score_rule(shorter, uncovered) >= score_rule(rule, uncovered)
                and meets_thresholds(shorter)
            ):
                rule = shorter
        return rule

    while failures < _MAX_FAILED_SPLITS and labels[uncovered].sum() >= min_rows:
        grow_set, prune_set = np.split(
            rng.permutation(uncovered), [round(len(uncovered) * _GROW_SET_FRACTION)]
        )
        candidates = [
            rule
            for rule in _grow_rule_candidates(features, labels, grow_set)
            if meets_thresholds(rule) and score_rule(rule, prune_set) >= 0
        ]
        if candidates:
            rules.append(
                simplify_rule(
                    max(candidates, key=lambda rule: score_rule(rule, prune_set))
                )
            )
            uncovered = uncovered[~rules[-1].holds(features)[uncovered]]
        else:
            failures += 1
    return rules
