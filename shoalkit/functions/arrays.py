"""NumPy helpers that operate on a single block of rows."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared distance from every centre (rows) to every point (columns).

    Squared differences are summed per dimension, so identical points give exactly 0 and ties are exact.
    """
    total = np.zeros((len(centres), len(points)))
    for point_coords, centre_coords in zip(np.ascontiguousarray(points.T), centres.T):
        diff = point_coords - centre_coords[:, None]
        diff *= diff
        total += diff
    return total


class DistanceTargets:
    """Precomputed right side of ``distance_factors``, for reuse across many sets of query points."""

    _TIP = 1 - 4e-15

    def __init__(self, points: np.ndarray):
        self._origin = points[len(points) // 2].copy()
        offsets = points - self._origin
        squared_norms = self._TIP * np.einsum("ij,ij->i", offsets, offsets)
        self.factors = np.column_stack(
            [-2 * offsets, np.ones(len(points)), squared_norms]
        )

    def left_factors(self, points: np.ndarray) -> np.ndarray:
        offsets = points - self._origin
        factors = np.ones((len(points), self.factors.shape[1]))
        factors[:, :-2], factors[:, -2] = offsets, self._TIP * np.einsum(
            "ij,ij->i", offsets, offsets
        )
        return factors


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two factor matrices, one row per point, whose rows' inner products are the pairwise squared distances.

    Points are centred on one of the right points. Left rows end with (squared norm, 1), right rows with the reverse.
    Floating-point error is biased downward, so identical points give at most 0.
    """
    targets = DistanceTargets(right)
    return targets.left_factors(left), targets.factors


def fast_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between two large point sets as one matrix product of their ``distance_factors``."""
    left_factors, right_factors = distance_factors(left, right)
    return left_factors @ right_factors.T


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum each column of ``values`` by group id (0 to ``num_groups`` - 1)."""
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def find_run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal composite keys in sorted input."""
    changed = np.zeros(len(sorted_keys[0]), dtype=bool)
    changed[:1] = True
    for key in sorted_keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def argsort_within_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by group id, then by value."""
    value_order = np.argsort(values)
    # Downcast because NumPy sorts narrow integer types in linear time.
    downcast_ids = group_ids[value_order].astype(
        np.min_scalar_type(group_ids.max(initial=0))
    )
    return value_order[np.argsort(downcast_ids, kind="stable")]


def even_split_bounds(num_rows: int, num_splits: int) -> np.ndarray:
    """Return the ``num_splits`` + 1 boundaries that split ``num_rows`` rows evenly."""
    return np.arange(num_splits + 1) * num_rows // num_splits


def positions(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each lookup key in the sorted, non-empty ``keys``, and a mask of those that were found."""
    index = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return index, keys[index] == lookup_keys


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_slices(num_rows: int, chunk_size: int) -> list[slice]:
    """Return slices that cover ``num_rows`` rows in chunks of ``chunk_size``."""
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is uniform and bijective."""
    state = values.astype(np.uint64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))).view(np.int64)


def uniform_from_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Map each id to a uniform value in (0, 1) that is deterministic across partitionings and task retries."""
    state = splitmix64(
        ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    )
    return ((state.view(np.uint64) >> np.uint64(12)) + 0.5) / 2.0**52


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the disjoint sets linked by the given pairs. ``roots`` maps each element to its set's smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)


def minimum_spanning_forest(
    num_nodes: int, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the edge indices of a minimum spanning forest in ascending weight order (Boruvka's algorithm)."""
    order = np.argsort(weights, kind="stable")
    left, right = left[order], right[order]
    roots = np.arange(num_nodes)
    active = np.arange(len(order))
    in_forest = np.zeros(len(order), dtype=bool)
    while len(active := active[roots[left[active]] != roots[right[active]]]):
        min_edges = np.full(num_nodes, len(order))
        np.minimum.at(min_edges, roots[left[active]], active)
        np.minimum.at(min_edges, roots[right[active]], active)
        new_edges = min_edges[min_edges < len(order)]
        in_forest[new_edges] = True
        roots = union_sets(roots, left[new_edges], right[new_edges])
    return order[in_forest]
