"""The k2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014) with k = 2, and a top-k search over its rows.

A k2-treap is a quadtree over a sparse grid of impact scores. Each cell stores its highest-impact point not already
stored by an ancestor, so there is one node per point and a node's impact is an upper bound for its subtree. Nodes are
stored in level order without pointers: four bits mark the occupied quadrants, coordinates are relative to the cell,
and impacts are delta-encoded against the parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tickerloom.llm.text_arrays import run_start_mask

LEVEL_FIELDS = ("quadrants", "rows", "columns", "drops")

# Row paths expanded per search step, and the number of pending paths above which the narrowest ranges go first.
_STEP_PATHS = 1 << 13
_WAITING_PATHS = 1 << 22


def _pack_bit_planes(values: np.ndarray) -> bytes:
    """Pack non-negative integers into bit planes, using as many planes as the maximum value needs."""
    values = values.astype(np.uint32)
    return b"".join(
        np.packbits(values & (1 << bit) != 0).tobytes()
        for bit in range(int(values.max()).bit_length())
    )


def _unpack_bit_planes(planes: bytes, count: int) -> np.ndarray:
    values = np.zeros(count, np.int32)
    for plane in np.frombuffer(planes, np.uint8).reshape(-1, (count + 7) // 8)[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=count)
    return values


def _z_order(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Interleave row and column bits into Morton codes, so that all points in a cell share a prefix."""
    coords = np.arange(1 << height)
    spread_bits = sum(
        ((coords >> bit & 1) << 2 * bit for bit in range(height)), np.zeros_like(coords)
    )
    return spread_bits[rows] << 1 | spread_bits[columns]


def _height(n_rows: int, n_columns: int) -> int:
    return (max(n_rows, n_columns) - 1).bit_length()


def compress(
    rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, shape: tuple[int, int]
) -> list[dict]:
    """Encode the distinct points of a grid of the given `shape` as k2-treap levels. Impacts must fit in 31 bits."""
    height = _height(*shape)
    codes = _z_order(rows, columns, height)
    order = np.argsort(codes)
    codes = codes[order]
    entries = impacts[order].astype(np.int64) << 32 | order
    levels = []
    parent_cells = np.zeros(1, np.int64)
    parent_impacts = np.array([np.iinfo(np.int32).max])
    while len(codes):
        side_bits = height - len(levels)
        starts = np.flatnonzero(run_start_mask(codes >> 2 * side_bits))
        cells = codes[starts] >> 2 * side_bits
        cell_max = np.maximum.reduceat(entries, starts)
        points = cell_max & 0xFFFF_FFFF
        parents = np.searchsorted(parent_cells, cells >> 2)
        occupied = np.zeros(4 * len(parent_cells), bool)
        occupied[4 * parents + (cells & 3)] = True
        mask = (1 << side_bits) - 1
        fields = (
            occupied,
            rows[points] & mask,
            columns[points] & mask,
            parent_impacts[parents] - (cell_max >> 32),
        )
        levels.append(
            dict(zip(LEVEL_FIELDS, map(_pack_bit_planes, fields), strict=True))
        )
        remaining = entries != np.repeat(cell_max, np.diff(starts, append=len(codes)))
        codes = codes[remaining]
        entries = entries[remaining]
        parent_cells = cells
        parent_impacts = cell_max >> 32
    return levels


class _Ranges(NamedTuple):
    """Disjoint ranges of 2^`side_bits` columns, each with a score upper bound and a half-cell index per query row."""

    firsts: np.ndarray
    side_bits: np.ndarray
    bounds: np.ndarray
    halves: np.ndarray


class K2Treap:
    """A k2-treap decoded for searching. Nodes are numbered from 1 in level order, and 0 is the empty-cell sentinel."""

    def __init__(self, levels: Sequence[Mapping[str, bytes]], shape: tuple[int, int]):
        self._height = _height(*shape)
        self._n_columns = shape[1]
        cell_rows = cell_columns = np.zeros(1, np.int32)
        impacts = np.array([np.iinfo(np.int32).max], np.int32)
        quadrants = []
        points = [np.array([[-1], [-1], [0]], np.int32)]
        for side_bits, level in zip(range(self._height, -1, -1), levels):
            quadrants.append(_unpack_bit_planes(level["quadrants"], 4 * len(impacts)))
            slots = np.flatnonzero(quadrants[-1]).astype(np.int32)
            rows, columns, deltas = (
                _unpack_bit_planes(level[name], len(slots)) for name in LEVEL_FIELDS[1:]
            )
            parents = slots >> 2
            cell_rows = 2 * cell_rows[parents] + (slots >> 1 & 1)
            cell_columns = 2 * cell_columns[parents] + (slots & 1)
            impacts = impacts[parents] - deltas
            points.append(
                np.stack(
                    [
                        cell_rows << side_bits | rows,
                        cell_columns << side_bits | columns,
                        impacts,
                    ]
                )
            )
        self.rows, self.columns, self.impacts = np.concatenate(points, axis=1)
        occupied = np.concatenate([*quadrants, np.zeros(4 * len(impacts), np.int32)])
        # A child's node id is the rank of its bit. Entry 2n + h holds the two children in half h of node n's rows.
        self._children = (np.cumsum(occupied, dtype=np.int32) * occupied).reshape(-1, 2)
        self._children[0] = 0
        self._ceilings = np.maximum(*self.impacts[self._children].T)

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, limit: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `limit` columns by weighted sum over `rows`, with their scores. Ties go to the lower column.

        Uses best-first branch and bound: all row paths descend together over column ranges, and the ranges with the
        highest upper bounds are split first. A range is pruned once `limit` single columns rank ahead of it, or if
        its upper bound is below `min_score`.
        """
        scores = np.zeros(self._n_columns + 1, np.int64)

        def visit_ranges(
            starts: np.ndarray, side_bits: np.ndarray, nodes: np.ndarray
        ) -> _Ranges:
            """Accumulate scores for points on their path's query row, and compute an upper bound for each range."""
            row_hits = np.flatnonzero(self.rows[nodes] == rows)
            points = nodes.ravel()[row_hits]
            np.add.at(
                scores,
                self.columns[points],
                weights[row_hits % len(rows)] * self.impacts[points],
            )
            halves = 2 * nodes + (2 * rows >> side_bits[:, None] & 1)
            edges = np.minimum(
                np.stack([starts, starts + (1 << side_bits)], axis=1).ravel(),
                self._n_columns,
            )
            bounds = (
                np.maximum.reduceat(scores, edges)[::2]
                + self._ceilings[halves] @ weights
            )
            return _Ranges(starts, side_bits, bounds, halves)

        frontier = visit_ranges(
            np.array([0]), np.array([self._height]), np.ones((1, len(rows)), np.int32)
        )
        while True:
            ranked = np.lexsort((frontier.firsts, -frontier.bounds))
            is_leaf = frontier.side_bits[ranked] == 0
            is_candidate = (frontier.bounds[ranked] >= min_score) & (
                np.cumsum(is_leaf) - is_leaf < limit
            )
            leaves = ranked[is_candidate & is_leaf]
            splittable = ranked[is_candidate & ~is_leaf]
            if not len(splittable):
                return frontier.firsts[leaves], frontier.bounds[leaves]
            if frontier.halves.size > _WAITING_PATHS:
                splittable = splittable[
                    np.argsort(frontier.side_bits[splittable], kind="stable")
                ]
            to_split, deferred = np.split(splittable, [_STEP_PATHS // len(rows) + 1])
            to_split = to_split[np.argsort(frontier.firsts[to_split])]
            side_bits = np.repeat(frontier.side_bits[to_split] - 1, 2)
            starts = np.repeat(frontier.firsts[to_split], 2) + (
                (np.arange(len(side_bits)) & 1) << side_bits
            )
            nodes = (
                self._children.take(frontier.halves[to_split], axis=0)
                .swapaxes(1, 2)
                .reshape(-1, len(rows))
            )
            keep, children = np.concatenate([leaves, deferred]), visit_ranges(
                starts, side_bits, nodes
            )
            frontier = _Ranges(
                *(
                    np.concatenate([old[keep], new])
                    for old, new in zip(frontier, children, strict=True)
                )
            )
