"""K-means. All candidate models in a parameter sweep share one scan of the data per iteration."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from shoalkit.functions.arrays import squared_distances, sum_by
from shoalkit.operators.clustering.prototypes import (
    PrototypeModel,
    build_micro_clusters,
    make_nearest_centre_finder,
)
from shoalkit.operators.points import SEED, CachedPoints

MAX_ITERATIONS = 300
N_INIT = 10
# Number of micro-clusters used to select the best initialization.
MAX_MICRO_CLUSTERS = 1024


@dataclass
class KMeansFit:
    """A fitted model with the size and inertia of each cluster from the last assignment step."""

    model: PrototypeModel
    sizes: np.ndarray
    inertias: np.ndarray

    @property
    def inertia(self) -> float:
        """Sum of squared distances from all rows to their assigned centres."""
        return float(self.inertias.sum())


def init_kmeans_plus_plus(
    x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray | None:
    """Select centres from weighted points with greedy k-means++. Return None if fewer than ``k`` are distinct."""
    centre_idx = [rng.choice(len(x), p=weights / weights.sum())]
    min_sq_dists = squared_distances(x, x[centre_idx])[0]
    for _ in range(k - 1):
        cumulative_cost = np.cumsum(min_sq_dists * weights)
        if not cumulative_cost[-1] > 0:
            return None
        candidate_idx = np.searchsorted(
            cumulative_cost,
            rng.random(2 + int(math.log(k))) * cumulative_cost[-1],
            side="right",
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists, squared_distances(x, x[candidate_idx])
        )
        best = np.argmin(candidate_sq_dists @ weights)
        centre_idx.append(candidate_idx[best])
        min_sq_dists = candidate_sq_dists[best]
    return x[centre_idx]


def fit_local_kmeans(
    x: np.ndarray, weights: np.ndarray, k: int, starts: int = N_INIT, seed: int = SEED
) -> np.ndarray | None:
    """Run weighted k-means ``starts`` times on a small in-memory dataset and return the lowest-cost centres."""
    rng = np.random.default_rng([seed, k])
    best_centres, best_cost = None, np.inf
    weighted_points = np.column_stack([weights, x * weights[:, None]])
    for _ in range(starts):
        if (centres := init_kmeans_plus_plus(x, weights, k, rng)) is None:
            return None
        cost = np.inf
        for _ in range(MAX_ITERATIONS):
            sq_dists = squared_distances(x, centres)
            prev_cost = cost
            cost = sq_dists.min(axis=0) @ weights
            totals = sum_by(sq_dists.argmin(axis=0), weighted_points, k)
            centres = np.divide(
                totals[:, 1:], totals[:, :1], out=centres, where=totals[:, :1] > 0
            )
            if cost >= prev_cost * (1 - 1e-4):
                break
        if cost < best_cost:
            best_centres, best_cost = centres, cost
    return best_centres


def _assignment_totals(
    x: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> list:
    """Return the reassigned row count and, per centre, the row count and sums of squared distances and offsets."""
    x = x[:, : centres.shape[1]]
    assignments, sq_dists = make_nearest_centre_finder(centres)(x)
    n_reassigned = (
        len(x)
        if prev_centres is None
        else np.count_nonzero(
            assignments != make_nearest_centre_finder(prev_centres)(x)[0]
        )
    )
    row_stats = np.column_stack([np.ones(len(x)), sq_dists, x - centres[assignments]])
    return [n_reassigned, sum_by(assignments, row_stats, len(centres))]


def refine_kmeans(
    points: CachedPoints,
    models: Sequence[PrototypeModel],
    tolerance: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on the full dataset, starting from each model's centres.

    A model converges once the fraction of rows reassigned in an iteration is at most ``tolerance``.
    The centre of an empty cluster is left unchanged.
    """
    fits = {}
    active = {index: (model.centres, None) for index, model in enumerate(models)}
    for _ in range(max_iterations):
        if not active:
            break
        states = list(active.values())
        totals = points.fold(
            lambda x: [_assignment_totals(x, *state) for state in states]
        )
        totals = totals or [
            _assignment_totals(points.sample(0), *state) for state in states
        ]
        for index, (centres, _), (n_reassigned, sums) in zip(
            list(active), states, totals
        ):
            sizes = sums[:, 0]
            shift = sums[:, 2:] / np.maximum(sums[:, :1], 1)
            inertias = np.maximum(sums[:, 1] - sizes * (shift * shift).sum(axis=1), 0)
            model = PrototypeModel(
                models[index].columns, centres + shift, models[index].clusters
            )
            fits[index] = KMeansFit(model, sizes.astype(np.int64), inertias)
            active[index] = model.centres, centres
            if n_reassigned <= tolerance * points.count:
                del active[index]
    return list(fits.values())


def fit_kmeans(
    points: CachedPoints,
    ks: Iterable[int],
    starts: int = N_INIT,
    tolerance: float = 0.003,
    seed: int = SEED,
    leading_columns: bool = False,
) -> dict[int, KMeansFit]:
    """Fit k-means for each k in ``ks``, skipping any k that leaves a cluster empty.

    Restarts run on micro-clusters built from all rows, and only the best result for each k is refined on the
    full dataset. If ``leading_columns`` is set, the fit for k uses only the first k columns.
    """
    ks = list(ks)
    micro_clusters = build_micro_clusters(
        points, max(MAX_MICRO_CLUSTERS, 16 * max(ks, default=0)), seed
    )
    initial_models = {}
    for k in ks:
        columns = points.columns[:k] if leading_columns else points.columns
        centres = fit_local_kmeans(
            micro_clusters.means[:, : len(columns)],
            micro_clusters.sizes,
            k,
            starts,
            seed,
        )
        if centres is not None:
            initial_models[k] = PrototypeModel.one_each(columns, centres)
    fits = refine_kmeans(points, list(initial_models.values()), tolerance)
    return {k: fit for k, fit in zip(initial_models, fits) if fit.sizes.all()}


def inertias(points: CachedPoints, models: Sequence[PrototypeModel]) -> list[float]:
    """Return each model's inertia: the sum of squared distances from the rows to their nearest centre."""
    finders = [make_nearest_centre_finder(model.centres) for model in models]
    return points.fold(
        lambda x: [float(find_nearest(x)[1].sum()) for find_nearest in finders]
    )
