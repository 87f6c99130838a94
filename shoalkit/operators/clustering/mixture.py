"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM).

A component's log density is linear in a row's values and their pairwise products, which are also the sufficient
statistics for the M-step. Both EM steps therefore reduce to two matrix products per candidate in a shared scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoalkit.functions.arrays import squared_distances
from shoalkit.functions.blocks import Block, apply_arrow_udf
from shoalkit.functions.expressions import to_double_array
from shoalkit.models import Model
from shoalkit.operators.clustering.kmeans import fit_local_kmeans
from shoalkit.operators.clustering.prototypes import MicroClusters, build_micro_clusters
from shoalkit.operators.points import SEED, CachedPoints
from shoalkit.runtime import log

# Added to the covariance diagonal so that a component fitted to identical rows is not singular.
COVARIANCE_REGULARIZATION = 1e-6
NEGLIGIBLE_PROBABILITY = 1e-12
MAX_ITERATIONS = 100
# Number of micro-clusters used to fit the candidate initializations.
MAX_MICRO_CLUSTERS = 2048


def count_free_parameters(k: int, dims: int) -> int:
    """Count the free parameters: a mean, symmetric covariance and weight per component, with weights summing to 1."""
    return k * (dims + dims * (dims + 1) // 2 + 1) - 1


@dataclass
class MixtureModel(Model):
    """Gaussian mixture model over the feature ``columns``."""

    columns: list[str]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    clusters: np.ndarray

    @property
    def parameters(self) -> int:
        """The number of free parameters."""
        return count_free_parameters(*self.means.shape)

    def whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and its weighted log density at the mean."""
        cholesky = np.linalg.cholesky(self.covariances)
        half_log_det = np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
        return (
            np.linalg.inv(cholesky),
            np.log(self.weights)
            - half_log_det
            - len(self.columns) * math.log(2 * math.pi) / 2,
        )

    def posterior(self, x: np.ndarray) -> Block:
        """Compute cluster labels, probabilities and log densities in log space, so outliers do not underflow."""
        log_joint = np.empty((len(self.weights), len(x)))
        for index, (mean, matrix, log_peak) in enumerate(
            zip(self.means, *self.whitening())
        ):
            whitened = (x - mean) @ matrix.T
            log_joint[index] = log_peak - np.einsum("ij,ij->i", whitened, whitened) / 2
        probabilities, log_density = _normalize_log_densities(log_joint)
        probabilities[probabilities < NEGLIGIBLE_PROBABILITY] = 0
        clusters = self.clusters[log_joint.argmax(axis=0)]
        return {
            "cluster_no": clusters,
            "probabilities": probabilities.T,
            "log_density": log_density,
        }

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the cluster label of the most likely component for each row of ``x``."""
        return self.posterior(x)["cluster_no"]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``probabilities`` and ``log_density``."""
        fields = {
            "cluster_no": "int",
            "probabilities": "array<double>",
            "log_density": "double",
        }
        schema = ", ".join(map(" ".join, fields.items()))
        scored = df.withColumn(
            "_posterior",
            apply_arrow_udf(self.posterior, schema, to_double_array(self.columns)),
        )
        return scored.withColumns(
            {name: col(f"_posterior.{name}") for name in fields}
        ).drop("_posterior")


@dataclass
class MixtureFit:
    """A mixture and its log likelihood over ``count`` rows."""

    model: MixtureModel
    count: int
    log_likelihood: float

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        return -2 * self.log_likelihood + self.model.parameters * math.log(self.count)

    @property
    def aic(self) -> float:
        """Akaike's information criterion; lower is better."""
        return -2 * self.log_likelihood + 2 * self.model.parameters


def _normalize_log_densities(log_joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert weighted log densities (one row per component) to responsibilities and the mixture log density."""
    log_max = log_joint.max(axis=0)
    # Clamp the exponent to avoid subnormal results, which are many times slower.
    unnormalized = np.exp(np.maximum(log_joint - log_max, -200))
    total = unnormalized.sum(axis=0)
    return unnormalized / total, log_max + np.log(total)


def _quadratic_terms(centred: np.ndarray) -> np.ndarray:
    """Expand each input row into a column of constant, linear and quadratic terms."""
    augmented = np.vstack([np.ones(len(centred)), centred.T])
    i, j = np.triu_indices(len(augmented))
    return augmented[i] * augmented[j]


def _log_density_coefficients(model: MixtureModel, origin: np.ndarray) -> np.ndarray:
    """Return the coefficients that map ``_quadratic_terms`` to each component's weighted log density."""
    matrices, log_peaks = model.whitening()
    augmented = np.concatenate(
        [-matrices @ (model.means - origin)[:, :, None], matrices], axis=2
    )
    quadratic_forms = -augmented.transpose(0, 2, 1) @ augmented / 2
    quadratic_forms[:, 0, 0] += log_peaks
    i, j = np.triu_indices(quadratic_forms.shape[1])
    return quadratic_forms[:, i, j] * np.where(i == j, 1, 2)


def _e_step(
    centred: np.ndarray,
    candidates: Sequence[np.ndarray],
    weights: np.ndarray | None = None,
) -> list:
    """Return each candidate's log likelihood and its responsibility-weighted sums of ``_quadratic_terms``."""
    terms, results = _quadratic_terms(centred), []
    weighted_terms = terms if weights is None else terms * weights
    for coefficients in candidates:
        responsibilities, log_density = _normalize_log_densities(coefficients @ terms)
        results.append(
            [log_density @ weighted_terms[0], responsibilities @ weighted_terms.T]
        )
    return results


def _m_step(columns: list[str], stats: np.ndarray, origin: np.ndarray) -> MixtureModel:
    """Estimate a mixture from each component's sufficient statistics (summed ``_quadratic_terms``)."""
    dims = len(columns)
    soft_counts = stats[:, 0] + 1e-14
    moments = np.zeros((len(stats), dims + 1, dims + 1))
    i, j = np.triu_indices(dims + 1)
    moments[:, i, j] = moments[:, j, i] = stats / soft_counts[:, None]
    means = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - means[:, :, None] * means[:, None, :]
        + COVARIANCE_REGULARIZATION * np.eye(dims)
    )
    return MixtureModel(
        columns,
        soft_counts / soft_counts.sum(),
        means + origin,
        covariances,
        np.arange(len(stats)),
    )


def _run_em(
    e_step: Callable[[list[np.ndarray]], list],
    n_rows: int,
    models: Sequence[MixtureModel],
    origin: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> list[MixtureFit]:
    """Run EM until each model's mean log likelihood changes by less than ``tolerance``, up to ``max_iterations``.

    Models with a singular covariance or a non-finite log likelihood are dropped.
    """
    fits, active = {}, dict(enumerate(models))
    for _ in range(max_iterations):
        candidates = {}
        for index, model in active.items():
            try:
                candidates[index] = _log_density_coefficients(model, origin)
            except np.linalg.LinAlgError:
                log.warning(
                    "a mixture of %d components has a singular covariance",
                    len(model.weights),
                )
                fits.pop(index, None)
        if not candidates:
            break
        current, active = active, {}
        for index, (log_likelihood, stats) in zip(
            candidates, e_step(list(candidates.values()))
        ):
            if (
                index not in fits
                or abs(log_likelihood - fits[index].log_likelihood)
                >= tolerance * n_rows
            ):
                active[index] = _m_step(current[index].columns, stats, origin)
            fits[index] = MixtureFit(current[index], n_rows, float(log_likelihood))
    return [fit for fit in fits.values() if math.isfinite(fit.log_likelihood)]


def _init_mixtures(
    columns: list[str],
    summary: MicroClusters,
    origin: np.ndarray,
    k: int,
    n_init: int,
    seed: int,
) -> Iterator[MixtureModel]:
    """Yield an initial mixture per k-means run on the micro-clusters, deduplicated by cluster sizes."""
    terms = _quadratic_terms(summary.anchors - origin) * summary.sizes
    seen = set()
    # Small mixtures are cheap to fit and their local optima vary the most, so they get more initializations.
    for run in range(max(n_init, 10 * n_init // k)):
        centres = fit_local_kmeans(summary.anchors, summary.sizes, k, 1, seed + run)
        if centres is None:
            return
        membership = (
            squared_distances(summary.anchors, centres).argmin(axis=0)
            == np.arange(k)[:, None]
        )
        sizes = tuple(sorted(membership.sum(axis=1)))
        if sizes not in seen:
            seen.add(sizes)
            yield _m_step(columns, membership @ terms.T, origin)


def fit_mixtures(
    points: CachedPoints,
    ks: Iterable[int],
    n_init: int = 5,
    tolerance: float = 1e-3,
    seed: int = SEED,
) -> dict[int, MixtureFit]:
    """Fit a mixture for each component count in ``ks``, omitting any that fail.

    Each candidate is initialized with k-means and warmed up with EM on micro-clusters of the data. All candidates
    then take one EM step on the full dataset, and the one with the highest likelihood for each k runs to convergence.
    """
    ks = list(ks)
    summary = build_micro_clusters(
        points,
        max(MAX_MICRO_CLUSTERS, 16 * len(points.columns) * max(ks, default=0)),
        seed,
    )
    origin = np.median(summary.anchors, axis=0)
    models = [
        model
        for k in ks
        for model in _init_mixtures(points.columns, summary, origin, k, n_init, seed)
    ]

    def summary_e_step(candidates: list[np.ndarray]) -> list:
        return _e_step(summary.anchors - origin, candidates, summary.sizes)

    def full_e_step(candidates: list[np.ndarray]) -> list:
        return points.fold(lambda x: _e_step(x - origin, candidates))

    warmup_fits = _run_em(
        summary_e_step, points.count, models, origin, tolerance, MAX_ITERATIONS
    )
    trial_fits = _run_em(
        full_e_step,
        points.count,
        [fit.model for fit in warmup_fits],
        origin,
        tolerance,
        2,
    )
    best = {
        len(fit.model.weights): fit.model
        for fit in sorted(trial_fits, key=lambda fit: fit.log_likelihood)
    }
    fits = _run_em(
        full_e_step,
        points.count,
        [best[k] for k in sorted(best)],
        origin,
        tolerance,
        MAX_ITERATIONS,
    )
    return {len(fit.model.weights): fit for fit in fits}


def score_mixtures(
    points: CachedPoints, models: Sequence[MixtureModel]
) -> list[MixtureFit]:
    """Compute each model's log likelihood over all rows in one scan, without refitting."""
    totals = points.fold(
        lambda x: [float(model.posterior(x)["log_density"].sum()) for model in models]
    )
    return [
        MixtureFit(model, points.count, total)
        for model, total in zip(models, totals or ())
    ]
