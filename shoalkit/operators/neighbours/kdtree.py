"""Median-split k-d trees for partitioning rows across tasks and pruning distance computations within a task."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np

from shoalkit.functions.arrays import (
    DistanceTargets,
    chunk_slices,
    even_split_bounds,
    argsort_within_groups,
    find_run_starts,
)
from shoalkit.operators.neighbours.metrics import EUCLIDEAN, Metric

LEAF_ROWS = 128
SMALL_CELL_ROWS = 12
QUERY_ROWS = 8192
# Approximate number of (query, neighbour) pairs per batch, sized to fit in the CPU cache.
SHORTLIST_PAIRS = 32_768
# Prune a batch's candidates to each query's nearest whenever more than this many new pairs accumulate.
CANDIDATE_PAIRS = 1 << 19
# Maximum number of rows sampled from a node to choose its split axis.
PROBE_ROWS = 128
# Relative floating-point tolerance applied to pruning bounds.
ROUNDING_MARGIN = 1e-9

# Takes query indices and tree nodes, and returns whether each node's subtree may hold a match for its query.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_median_splits(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split axes and values of a balanced ``KdTree`` over ``points``, and row indices sorted by cell."""
    axis = np.zeros(2**depth, dtype=np.int64)
    cut = np.zeros(2**depth)
    order = np.arange(len(points))
    for num_nodes in 2 ** np.arange(depth):
        child_bounds = even_split_bounds(len(points), 2 * num_nodes)
        starts = child_bounds[:-1:2]
        midpoints = child_bounds[1::2]
        sizes = np.diff(child_bounds[::2])
        # Choose the axis by trimmed range for robustness to outliers, using the full range to break ties.
        sample_size = np.clip(sizes.min() // 4, 8, PROBE_ROWS)
        sample = np.sort(
            points[
                order[starts + np.arange(sample_size)[:, None] * sizes // sample_size]
            ],
            axis=0,
        )
        trim = sample_size // 8
        widest_axis = np.argmax(
            sample[-1 - trim] - sample[trim] + 1e-6 * (sample[-1] - sample[0]), axis=1
        )
        node = np.repeat(np.arange(num_nodes), sizes)
        order = order[argsort_within_groups(node, points[order, widest_axis[node]])]
        axis[num_nodes : 2 * num_nodes], cut[num_nodes : 2 * num_nodes] = (
            widest_axis,
            points[order[midpoints], widest_axis],
        )
    return axis, cut, order


class KdTree:
    """A k-d tree whose cells cover all of space, or a bounding ``box`` given by its lower and upper corners.

    Nodes are numbered from 1, as in a binary heap. Node i is split at ``cut[i]`` along ``axis[i]``.
    """

    def __init__(
        self, axis: np.ndarray, cut: np.ndarray, box: np.ndarray | None = None
    ):
        self.axis, self.cut = axis, cut
        self.cells = len(cut)
        self.depth = len(cut).bit_length() - 1
        self.box = np.array([[-np.inf], [np.inf]]) if box is None else box
        # A node's bounds along its split axis are those of the box, narrowed by its ancestors' splits.
        self.low, self.high = (
            self.box.repeat(self.cells, axis=1) if box is None else box[:, axis]
        )
        for levels_up in range(1, self.depth):
            ancestor, is_right = np.divmod(np.arange(self.cells) >> (levels_up - 1), 2)
            same_axis = (ancestor > 0) & (axis[ancestor] == axis)
            np.maximum(
                self.low, cut[ancestor], out=self.low, where=same_axis & (is_right == 1)
            )
            np.minimum(
                self.high,
                cut[ancestor],
                out=self.high,
                where=same_axis & (is_right == 0),
            )

    def locate(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each query."""
        rows = np.arange(len(queries))
        node = np.ones(len(queries), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (queries[rows, self.axis[node]] >= self.cut[node])
        return node - self.cells

    def corners(self, cell: int, dims: int) -> np.ndarray:
        """Return the lower and upper corners of a cell."""
        corners = np.broadcast_to(self.box, (2, dims)).copy()
        node = self.cells + cell
        while node > 1:
            node, is_right = divmod(node, 2)
            side = 1 - is_right, self.axis[node]
            corners[side] = (max if is_right else min)(corners[side], self.cut[node])
        return corners

    def touched(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        metric: Metric = EUCLIDEAN,
        predicate: PairPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, cell) pairs within each query's search radius ``reach`` that satisfy ``predicate``."""
        limit = metric.term(reach) * (1 + ROUNDING_MARGIN)
        lower_bound = metric.term(queries - np.clip(queries, *self.box)).sum(axis=1)
        rows = np.flatnonzero(lower_bound <= limit)
        lower_bound = lower_bound[rows]
        node = np.ones(len(rows), dtype=np.int64)
        for _ in range(self.depth):
            value = queries[rows, self.axis[node]]
            cut = self.cut[node]
            offset = value - np.clip(value, self.low[node], self.high[node])
            far_bound = lower_bound - metric.term(offset) + metric.term(value - cut)
            crosses_split = far_bound <= limit[rows]
            near_child = 2 * node + (value >= cut)
            rows = np.concatenate([rows, rows[crosses_split]])
            lower_bound = np.concatenate([lower_bound, far_bound[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            if predicate:
                mask = predicate(rows, node)
                rows = rows[mask]
                lower_bound = lower_bound[mask]
                node = node[mask]
        return rows, node - self.cells


def squared_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the squared distance between boxes. A point can be passed as a box with equal corners."""
    gap = np.maximum(np.maximum(other_low - high, low - other_high), 0)
    return np.einsum("...j,...j->...", gap, gap)


def _group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group (row, cell) pairs by cell, yielding each cell with its rows."""
    order = np.argsort(cells)
    starts = find_run_starts(cells[order])
    return zip(cells[order][starts], np.split(rows[order], starts[1:]))


def _argsort_by_query_and_distance(
    queries: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a stable argsort by (query, distance). Quicksort is much faster, so only ties use the stable sort."""
    order = argsort_within_groups(queries, distances)
    sorted_queries = queries.take(order)
    sorted_distances = distances.take(order)
    is_tie = (sorted_distances[1:] == sorted_distances[:-1]) & (
        sorted_queries[1:] == sorted_queries[:-1]
    )
    tied = (
        np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
        if is_tie.any()
        else order[:0]
    )
    order[tied] = order[tied][
        np.lexsort((order[tied], sorted_distances[tied], sorted_queries[tied]))
    ]
    return order


def _approx_squared_distances(
    queries: np.ndarray, targets: DistanceTargets
) -> tuple[np.ndarray, np.ndarray]:
    """Return fast approximate squared distances and a per-query absolute error bound (on top of relative error)."""
    left = targets.left_factors(queries)
    return left @ targets.factors.T, 1e-13 * left[:, -2]


def find_pairs_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    radius: float,
    mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, ...]:
    """Return (query index, point index, distance) for the pairs in ``mask`` that are at most ``radius`` apart."""
    approx, error = _approx_squared_distances(queries, DistanceTargets(points))
    is_candidate = approx <= (radius * radius * (1 + ROUNDING_MARGIN) + error)[:, None]
    i, j = np.divmod(np.flatnonzero(is_candidate & mask), len(points))
    exact = EUCLIDEAN.distances(queries[i], points[j])
    return i[exact <= radius], j[exact <= radius], exact[exact <= radius]


class BlockIndex:
    """In-memory neighbour search index over the points of a single task.

    Matrix products select candidates guaranteed to include the true neighbours; only those get exact distances.
    A *reduced distance* is the sum of a metric's terms before taking the root, e.g. squared Euclidean distance.
    """

    def __init__(self, points: np.ndarray, k: int = 1, metric: Metric = EUCLIDEAN):
        self.points = points
        self.k = k
        self.metric = metric
        leaf_size = max(LEAF_ROWS, k * min(2 * points.shape[1], 12))
        axis, cut, order = compute_median_splits(
            points, max(0, math.floor(math.log2(len(points) / leaf_size)))
        )
        self.tree = KdTree(
            axis, cut, box=np.array([points.min(axis=0), points.max(axis=0)])
        )
        self.leaves = np.split(
            order, even_split_bounds(len(points), self.tree.cells)[1:-1]
        )
        self._targets: dict[int, DistanceTargets] = {}

    def _rough(self, queries: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate reduced distances to a leaf's points, with error bounds. Euclidean targets are cached."""
        if self.metric != EUCLIDEAN:
            pairs = zip(queries.T, self.points[self.leaves[cell]].T)
            return sum(self.metric.term(q[:, None] - p) for q, p in pairs), np.zeros(
                len(queries)
            )
        if cell not in self._targets:
            self._targets[cell] = DistanceTargets(self.points[self.leaves[cell]])
        return _approx_squared_distances(queries, self._targets[cell])

    def leaves_within(
        self, queries: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query indices, each with the point indices of a leaf within ``radius``."""
        for chunk in chunk_slices(len(queries), QUERY_ROWS):
            batch = queries[chunk]
            for cell, rows in _group_by_cell(
                *self.tree.touched(batch, np.full(len(batch), radius))
            ):
                yield rows + chunk.start, self.leaves[cell]

    def within(
        self, queries: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query index, point index, distance) for all pairs at most ``radius`` apart."""
        for rows, leaf in self.leaves_within(queries, radius):
            i, j, distance = find_pairs_within_radius(
                queries[rows], self.points[leaf], radius
            )
            yield rows[i], leaf[j], distance

    def nearest(
        self, queries: np.ndarray, reach: np.ndarray | None = None, effort: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's ``k`` nearest points, breaking ties by lower index.

        Points beyond a query's search radius ``reach`` may be omitted; unfilled entries have infinite distance.
        An ``effort`` below 1 is approximate: it visits only cells within that fraction of the distance bound.
        """
        reach = np.full(len(queries), np.inf) if reach is None else reach
        index = np.zeros((len(queries), self.k), dtype=np.int64)
        distance = np.full((len(queries), self.k), np.inf)
        query_cells = self.tree.locate(queries)
        cell_order = np.argsort(query_cells)
        for chunk in chunk_slices(
            len(queries), min(QUERY_ROWS, 1 + SHORTLIST_PAIRS // self.k)
        ):
            rows = cell_order[chunk]
            i, j = self._shortlist(
                queries[rows], query_cells[rows], reach[rows], effort
            )
            exact = self.metric.distances(
                queries.take(rows[i], axis=0), self.points.take(j, axis=0)
            )
            order = _argsort_by_query_and_distance(i, exact)
            counts = np.bincount(i)
            rank = np.arange(len(i)) - (np.cumsum(counts) - counts)[i]
            in_top_k = rank < self.k
            positions = rows[i[in_top_k]], rank[in_top_k]
            index[positions], distance[positions] = (
                j[order[in_top_k]],
                exact[order[in_top_k]],
            )
        return index, distance

    def _home_limits(self, queries: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's ``k``-th reduced distance, using only its containing cell ``home``."""
        limit = np.empty(len(queries))
        for cell, rows in _group_by_cell(np.arange(len(queries)), home):
            approx, error = self._rough(queries.take(rows, axis=0), cell)
            kth_index = min(self.k, approx.shape[1]) - 1
            approx.partition(kth_index)
            limit[rows] = np.maximum(approx[:, kth_index], 0) + error
        return limit

    def _shortlist(
        self, queries: np.ndarray, home: np.ndarray, reach: np.ndarray, effort: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, point) candidates: each query's ``k`` nearest, plus ties within rounding error."""
        limit = np.minimum(
            self.metric.term(reach), self._home_limits(queries, home)
        ) * (1 + ROUNDING_MARGIN)
        errors, num_added = np.zeros(len(queries)), 0
        candidates = [
            (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        ]
        for cell, rows in _group_by_cell(
            *self.tree.touched(queries, effort * self.metric.root(limit), self.metric)
        ):
            approx, error = self._rough(queries.take(rows, axis=0), cell)
            errors[rows] = np.maximum(errors[rows], error)
            hits = np.flatnonzero(approx <= (limit[rows] + error)[:, None])
            i = hits // approx.shape[1]
            candidates.append(
                (
                    rows[i],
                    self.leaves[cell][hits - i * approx.shape[1]],
                    approx.ravel()[hits],
                )
            )
            # Prune periodically: if a query's cell spans a gap in the data, its initial bound admits most points.
            if (num_added := num_added + len(hits)) > CANDIDATE_PAIRS:
                nearest, limit = self._cut_down(candidates, limit, errors)
                candidates, num_added = [nearest], 0
        (i, j, _), _ = self._cut_down(candidates, limit, errors)
        return np.divmod(np.sort(i * len(self.points) + j), len(self.points))

    def _cut_down(
        self, candidates: list[tuple], limit: np.ndarray, errors: np.ndarray
    ) -> tuple[tuple, np.ndarray]:
        """Return the (query, point, reduced distance) candidates that may be in the top ``k``, and tightened bounds."""
        i, j, approx = map(np.concatenate, zip(*candidates))
        # Add each distance to its query index as a fraction, so one sort finds every query's k-th smallest.
        scale = 2 * (limit + errors) + np.finfo(float).tiny
        keys = i + np.maximum(approx, 0) / scale[i]
        counts = np.bincount(i, minlength=len(limit))
        kth_key = np.append(np.sort(keys), 0)[
            np.cumsum(counts) - counts + np.minimum(counts, self.k) - 1
        ]
        max_key = kth_key + 2 * errors / scale + ROUNDING_MARGIN
        selected = np.flatnonzero(keys <= max_key[i])
        new_limit = np.where(
            counts >= self.k, (max_key - np.arange(len(limit))) * scale, np.inf
        )
        return (i[selected], j[selected], approx[selected]), np.minimum(
            limit, new_limit
        )


class SmallCellIndex:
    """Index of a single task's points in small cells (about a dozen points each), for non-Euclidean searches."""

    def __init__(self, points: np.ndarray, rows: int = SMALL_CELL_ROWS):
        axis, cut, order = compute_median_splits(
            points, max(0, math.floor(math.log2(len(points) / rows)))
        )
        self.tree = KdTree(axis, cut)
        sizes = np.diff(even_split_bounds(len(points), self.tree.cells))
        is_used = np.arange(sizes.max()) < sizes[:, None]
        # One row per cell. Padding entries repeat the cell's first point index and have infinite coordinates.
        self.members = np.zeros(is_used.shape, np.int64)
        self._axes = np.full((points.shape[1], *is_used.shape), np.inf)
        self.members[is_used], self._axes[:, is_used] = order, points[order].T
        self.members = np.where(is_used, self.members, self.members[:, :1])

    def offsets(self, queries: np.ndarray, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-axis offsets from each query to the points in its paired cell."""
        return (
            coords.take(cells, axis=0) - values[:, None]
            for coords, values in zip(self._axes, queries.T)
        )

    @functools.cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box of each cell's points, as per-axis minima and maxima."""
        return self._axes.min(axis=2), self._axes.max(
            axis=2, where=self._axes < np.inf, initial=-np.inf
        )

    def within(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, point index, squared distance) for all pairs within radius ``reach``.

        Cells are pruned by the bounding box of their points, which is much smaller than the cell itself.
        """
        limit = np.minimum(reach**2 * (1 + ROUNDING_MARGIN), np.finfo(float).max)
        for chunk in chunk_slices(len(queries), QUERY_ROWS // 8):
            query_indices, cells = self.tree.touched(queries[chunk], reach[chunk])
            lower_bounds = np.zeros(len(cells))
            for values, low, high in zip(queries[chunk].T, *self._boxes):
                values = values.take(query_indices)
                lower_bounds += np.square(
                    values
                    - np.minimum(np.maximum(values, low.take(cells)), high.take(cells))
                )
            candidates = np.flatnonzero(
                lower_bounds <= limit[chunk].take(query_indices)
            )
            for pairs in (
                candidates[pair_chunk]
                for pair_chunk in chunk_slices(len(candidates), QUERY_ROWS // 8)
            ):
                rows = query_indices.take(pairs) + chunk.start
                pair_cells = cells.take(pairs)
                squared_distances = np.zeros((len(pair_cells), self.members.shape[1]))
                for offsets in self.offsets(queries.take(rows, axis=0), pair_cells):
                    squared_distances += np.square(offsets, out=offsets)
                hits = np.flatnonzero(squared_distances <= limit.take(rows)[:, None])
                pair, slot = np.divmod(hits, squared_distances.shape[1])
                yield rows.take(pair), self.members[
                    pair_cells.take(pair), slot
                ], squared_distances.take(hits)

    def cheapest(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        cost_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        metric: Metric = EUCLIDEAN,
        predicate: PairPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every (query index, point index, cost) with a query's minimum finite cost in cells within ``reach``.

        ``cost_fn`` takes query indices, point indices and their reduced distances, such as squared distances.
        """
        min_costs = np.full(len(queries), np.inf)
        candidates = [
            (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        ]
        for chunk in chunk_slices(len(queries), QUERY_ROWS // 8):
            chunk_predicate = predicate and (
                lambda rows, nodes, offset=chunk.start: predicate(rows + offset, nodes)
            )
            query_indices, cells = self.tree.touched(
                queries[chunk], reach[chunk], metric, chunk_predicate
            )
            for pairs in chunk_slices(len(query_indices), QUERY_ROWS // 2):
                rows, members = (
                    query_indices[pairs] + chunk.start,
                    self.members[cells[pairs]],
                )
                costs = cost_fn(
                    rows[:, None],
                    members,
                    sum(map(metric.term, self.offsets(queries[rows], cells[pairs]))),
                )
                np.minimum.at(min_costs, rows, costs.min(axis=1))
                pair, slot = np.nonzero(
                    (costs <= min_costs[rows, None]) & (costs < np.inf)
                )
                candidates.append((rows[pair], members[pair, slot], costs[pair, slot]))
        i, j, costs = map(np.concatenate, zip(*candidates))
        is_min = costs == min_costs[i]
        return i[is_min], j[is_min], costs[is_min]
