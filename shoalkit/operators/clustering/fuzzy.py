"""Fuzzy c-means. Memberships are recomputed from the centres in each scan and never stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col

from shoalkit.functions.arrays import squared_distances
from shoalkit.functions.expressions import (
    double,
    literal_at,
    squared_distance,
    unrolled_array,
    unrolled_sum,
)
from shoalkit.models import Model
from shoalkit.operators.clustering.kmeans import MAX_MICRO_CLUSTERS, fit_local_kmeans
from shoalkit.operators.clustering.prototypes import build_micro_clusters
from shoalkit.operators.points import SEED, CachedPoints

MAX_ITERATIONS = 1000
# Avoids log(0) in the partition entropy when a membership is 0.
ENTROPY_OFFSET = 1e-9


def _compute_memberships(sq_dists: np.ndarray, fuzziness: float) -> np.ndarray:
    """Compute memberships from the squared distances between centres (rows) and points (columns)."""
    min_sq_dists = sq_dists.min(axis=0)
    ratios = np.divide(
        min_sq_dists,
        sq_dists,
        out=np.ones_like(sq_dists),
        where=sq_dists > min_sq_dists,
    )
    ratios **= 1 / (fuzziness - 1)
    return ratios / ratios.sum(axis=0)


@dataclass
class FuzzyCMeansModel(Model):
    """Fuzzy c-means model. At fuzziness 2, membership is inversely proportional to squared distance from a centre.

    A row that coincides with several centres has equal membership in each.
    """

    columns: list[str]
    centres: np.ndarray
    clusters: np.ndarray
    fuzziness: float = 2.0

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the cluster with the highest membership for each row of ``x``."""
        return self.clusters[squared_distances(x, self.centres).argmin(axis=0)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``certainty`` (the highest membership) and ``memberships``. Runs entirely in the JVM."""
        indices = range(len(self.centres))
        exponent = double(1 / (self.fuzziness - 1))
        ratios = unrolled_array(
            f"IF(_squares[{{i}}] = _least, 1D, pow(_least / _squares[{{i}}], {exponent}))",
            indices,
        )
        nearest_idx = array_position("_squares", col("_least")).cast("int") - 1
        output_columns = {
            "cluster_no": literal_at(self.clusters, "int", nearest_idx),
            "certainty": 1 / col("_total"),
            "memberships": unrolled_array("_shares[{i}] / _total", indices),
        }
        return (
            df.withColumn(
                "_squares",
                array(
                    *(squared_distance(self.columns, centre) for centre in self.centres)
                ),
            )
            .withColumn("_least", array_min("_squares"))
            .withColumn("_shares", ratios)
            .withColumn("_total", unrolled_sum("_shares[{i}]", indices))
            .withColumns(output_columns)
            .drop("_squares", "_least", "_shares", "_total")
        )


@dataclass
class FuzzyFit:
    """A model with the membership statistics and convergence metrics from one scan."""

    model: FuzzyCMeansModel
    iterations: int
    sizes: np.ndarray
    total_memberships: np.ndarray
    partition_coefficient: float
    partition_entropy: float
    xie_beni: float | None
    change_norm: float
    largest_change: float
    next_centres: np.ndarray


def _compute_totals(
    x: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    prev_centres: np.ndarray,
    fuzziness: float,
) -> dict:
    """Compute the weighted aggregates needed to score and update the current centres."""
    sq_dists = squared_distances(x, centres)
    memberships = _compute_memberships(sq_dists, fuzziness)
    delta = memberships - _compute_memberships(
        squared_distances(x, prev_centres), fuzziness
    )
    fuzzy_weights = memberships**fuzziness * weights
    return {
        "sizes": np.bincount(sq_dists.argmin(axis=0), weights, len(centres)),
        "shares": memberships @ weights,
        "pull": fuzzy_weights.sum(axis=1),
        "pulled": fuzzy_weights @ x,
        "objective": np.vdot(fuzzy_weights, sq_dists),
        "coefficient": np.vdot(memberships * weights, memberships),
        "entropy": -np.vdot(
            memberships * weights, np.log2(memberships + ENTROPY_OFFSET)
        ),
        "change": np.vdot(delta * weights, delta),
        "largest": np.abs(delta).max(),
    }


def _merge_totals(left: list[dict], right: list[dict]) -> list[dict]:
    return [
        {key: max(a[key], b[key]) if key == "largest" else a[key] + b[key] for key in a}
        for a, b in zip(left, right)
    ]


def _build_fit(model: FuzzyCMeansModel, iterations: int, totals: dict) -> FuzzyFit:
    count = totals["sizes"].sum()
    weight_sums = totals["pull"][:, None]
    sq_dists = squared_distances(model.centres, model.centres)[
        np.triu_indices(len(model.centres), 1)
    ]
    return FuzzyFit(
        model=model,
        iterations=iterations,
        sizes=totals["sizes"].astype(np.int64),
        total_memberships=totals["shares"],
        partition_coefficient=totals["coefficient"] / count,
        partition_entropy=totals["entropy"] / count,
        xie_beni=(
            totals["objective"] / (count * sq_dists.min())
            if len(sq_dists) and sq_dists.min() > 0
            else None
        ),
        change_norm=np.sqrt(totals["change"]),
        largest_change=totals["largest"],
        next_centres=np.divide(
            totals["pulled"],
            weight_sums,
            out=model.centres.copy(),
            where=weight_sums > 0,
        ),
    )


def _iterate_until_converged(
    scan: Callable[[list[tuple]], list[dict]],
    models: Sequence[FuzzyCMeansModel],
    has_converged: Callable[[FuzzyFit], bool],
    max_iterations: int,
) -> list[FuzzyFit]:
    """Update each model until it converges or reaches ``max_iterations``, using one shared scan per iteration."""
    fits = {}
    active = {index: (model, model.centres) for index, model in enumerate(models)}
    for iteration in range(max_iterations + 1):
        if not active:
            break
        totals = scan(
            [
                (model.centres, prev_centres, model.fuzziness)
                for model, prev_centres in active.values()
            ]
        )
        for (index, (model, _)), model_totals in zip(list(active.items()), totals):
            fits[index] = fit = _build_fit(model, iteration, model_totals)
            active[index] = replace(model, centres=fit.next_centres), model.centres
            if iteration and has_converged(fit):
                del active[index]
    return list(fits.values())


def _make_scanner(points: CachedPoints) -> Callable[[list[tuple]], list[dict]]:
    if not points.count:
        raise ValueError("there are no rows to cluster")
    return lambda states: points.fold(
        lambda x: [_compute_totals(x, np.ones(len(x)), *state) for state in states],
        _merge_totals,
    )


def score_fuzzy(
    points: CachedPoints, models: Sequence[FuzzyCMeansModel]
) -> list[FuzzyFit]:
    """Evaluate the models in one scan without updating their centres."""
    return refit_fuzzy(points, models, max_iterations=0)


def refit_fuzzy(
    points: CachedPoints,
    models: Sequence[FuzzyCMeansModel],
    tolerance: float = 0.005,
    max_iterations: int = MAX_ITERATIONS,
) -> list[FuzzyFit]:
    """Refit each model from its current centres until the norm of all membership changes is below ``tolerance``."""
    return _iterate_until_converged(
        _make_scanner(points),
        models,
        lambda fit: fit.change_norm < tolerance,
        max_iterations,
    )


def fit_fuzzy(
    points: CachedPoints,
    ks: Iterable[int],
    fuzziness: float = 2.0,
    tolerance: float = 0.003,
    seed: int = SEED,
) -> dict[int, FuzzyFit]:
    """Fit fuzzy c-means for each k in ``ks``, skipping any k greater than the number of distinct rows.

    A fit converges when the largest membership change is below ``tolerance``. Unlike a norm over all rows, this
    criterion does not get stricter as the data grows. Most of the optimization runs on micro-clusters.
    """
    ks = list(ks)
    micro_clusters = build_micro_clusters(
        points, max(2 * MAX_MICRO_CLUSTERS, 16 * max(ks, default=0)), seed
    )
    initial_centres = {
        k: fit_local_kmeans(
            micro_clusters.means, micro_clusters.sizes, k, starts=3, seed=seed
        )
        for k in ks
    }
    models = [
        FuzzyCMeansModel(points.columns, centres, np.arange(k), fuzziness)
        for k, centres in initial_centres.items()
        if centres is not None
    ]

    def scan_micro_clusters(states: list[tuple]) -> list[dict]:
        return [
            _compute_totals(micro_clusters.means, micro_clusters.sizes, *state)
            for state in states
        ]

    for scan in (scan_micro_clusters, _make_scanner(points)):
        fits = _iterate_until_converged(
            scan, models, lambda fit: fit.largest_change < tolerance, MAX_ITERATIONS
        )
        models = [fit.model for fit in fits]
    return {len(fit.sizes): fit for fit in fits}
