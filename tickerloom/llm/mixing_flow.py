"""Plan a data mix on the driver: compute per-source targets and allocate words from membership patterns."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

COST_STEPS_PER_PASS = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate `total` words by weight, capping each source at `max_repeats` times its size and redistributing excess.

    Sources without a positive weight get zero. If every source is capped, the targets sum to less than `total`.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_words * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - positive_weights[source],
        )
    return targets


class _FlowNetwork:
    """Bipartite flow network that routes word counts from membership patterns to their sources."""

    def __init__(self, quotas: Mapping[Source, float]):
        self.unmet = defaultdict(
            int, {source: round(quota) for source, quota in quotas.items()}
        )
        self.inflows: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._dead_ends: set[Source] = set()

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota. Each later pattern diverts flow from the preceding source."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source not in visited and source not in self._dead_ends:
                    visited.add(source)
                    extended_path = [*path, (pattern, source)]
                    if self.unmet[source] > 0:
                        return extended_path
                    queue.extend(
                        (next_pattern, extended_path)
                        for next_pattern, flow in self.inflows[source].items()
                        if flow
                    )
        self._dead_ends |= visited
        return []

    def push(self, start: Pattern, supply: int) -> None:
        """Push up to `supply` more words from a pattern as quotas allow, rerouting existing flow where needed."""
        while supply and (path := self._path_from(start)):
            reverse_arcs = [
                (pattern, source)
                for (_, source), (pattern, _) in zip(path, path[1:], strict=False)
            ]
            end = path[-1][1]
            bottleneck = min(
                supply,
                self.unmet[end],
                *(self.inflows[source][pattern] for pattern, source in reverse_arcs),
            )
            for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                for pattern, source in arcs:
                    self.inflows[source][pattern] += delta
            self.unmet[end] -= bottleneck
            supply -= bottleneck


def solve_min_cost_flow(
    pattern_words: Mapping[Pattern, int],
    quotas: Mapping[Source, float],
    max_repeats: int,
) -> dict[tuple[Pattern, Source], int]:
    """Return the word count for each (pattern, source) pair in a min-cost max-flow solution.

    Each pattern has a convex cost that increases with every sixteenth of a pass over its documents, up to
    `max_repeats` passes. All other arcs have zero cost, so successive shortest paths reduces to processing these steps
    in cost order and augmenting from each until it is saturated or blocked. As a result, no pattern is repeated while
    a less used one could supply the words, either directly or through a chain of sources.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_repeats * COST_STEPS_PER_PASS):
        for pattern, word_count in pattern_words.items():
            network.push(
                pattern,
                word_count * (step + 1) // COST_STEPS_PER_PASS
                - word_count * step // COST_STEPS_PER_PASS,
            )
    return {
        (pattern, source): flow
        for source, inflow in network.inflows.items()
        for pattern, flow in inflow.items()
        if flow
    }
