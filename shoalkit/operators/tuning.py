"""Hyperparameter sweeps. Each sweep fits all its candidates in shared scans.

Ties go to the first candidate. Candidates that could not be fitted or scored are never selected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from shoalkit.operators.clustering.fuzzy import FuzzyFit, fit_fuzzy
from shoalkit.operators.clustering.hdbscan import DensityHierarchy
from shoalkit.operators.clustering.kmeans import KMeansFit, fit_kmeans
from shoalkit.operators.clustering.mixture import MixtureFit, fit_mixtures
from shoalkit.operators.clustering.prototypes import PrototypeModel
from shoalkit.operators.clustering.spectral import spectral_clusters
from shoalkit.operators.clustering.ward import WardTree
from shoalkit.operators.points import CachedPoints
from shoalkit.operators.validity.scores import (
    ValidityScores,
    evaluate,
    select_best_key,
    lowest,
    model_silhouettes,
    majority_vote,
)
from shoalkit.operators.validity.silhouette import (
    SilhouetteEstimate,
    estimate_silhouettes,
)

T = TypeVar("T")

K_RANGE_TO_10 = range(2, 11)
K_RANGE_TO_15 = range(2, 16)
HDBSCAN_MIN_CLUSTER_SIZES = range(5, 30)
HDBSCAN_MIN_SAMPLES = range(1, 15)
DBSCAN_EPS_GRID = tuple(step / 10 for step in range(1, 21))


@dataclass(frozen=True)
class SweepResult(Generic[T]):
    """The fit and selection score for each k that could be fitted, and the best k, if any.

    Silhouette-based sweeps also populate ``reports`` with the score and its standard error for each k.
    """

    fits: dict[int, T]
    scores: dict[int, float | None]
    best: int | None
    reports: dict[int, dict] = field(default_factory=dict)


def _select_by_silhouette(
    fits: dict[int, T], estimates: dict[int, SilhouetteEstimate], **metrics: float
) -> SweepResult[T]:
    """Select the k with the highest mean silhouette among those smaller than the number of points."""
    scores = {k: estimate.value for k, estimate in estimates.items()}
    best_k = select_best_key(
        {
            k: estimate.value
            for k, estimate in estimates.items()
            if k < estimate.n_points
        }
    )
    return SweepResult(
        fits,
        scores,
        best_k,
        {k: estimate.report() | metrics for k, estimate in estimates.items()},
    )


def sweep_kmeans(
    points: CachedPoints, ks: Iterable[int] = K_RANGE_TO_15
) -> SweepResult[KMeansFit]:
    """Fit k-means for each k and select the fit with the highest mean silhouette."""
    fits = fit_kmeans(points, ks)
    return _select_by_silhouette(
        fits, model_silhouettes(points, {k: fit.model for k, fit in fits.items()})
    )


def sweep_ward(
    points: CachedPoints, tree: WardTree, ks: Iterable[int] = K_RANGE_TO_10
) -> SweepResult[PrototypeModel]:
    """Cut the Ward tree at each k and select the cut with the highest mean silhouette."""
    cuts = {k: model for k in ks if (model := tree.cut(k))}
    estimates = estimate_silhouettes(
        tree.labelled(points, list(cuts)), len(cuts), len(points.columns)
    )
    return _select_by_silhouette(cuts, dict(zip(cuts, estimates)))


def sweep_mixtures(
    points: CachedPoints, ks: Iterable[int] = K_RANGE_TO_15, n_init: int = 5
) -> SweepResult[MixtureFit]:
    """Fit a mixture model for each k and select the fit with the lowest BIC."""
    fits = fit_mixtures(points, ks, n_init)
    scores = {k: fit.bic for k, fit in fits.items()}
    return SweepResult(fits, scores, lowest(scores))


def sweep_fuzzy(
    points: CachedPoints, ks: Iterable[int] = K_RANGE_TO_10
) -> SweepResult[FuzzyFit]:
    """Fit a fuzzy clustering for each k and select the fit with the highest partition coefficient."""
    fits = fit_fuzzy(points, ks)
    scores = {k: fit.partition_coefficient for k, fit in fits.items()}
    return SweepResult(fits, scores, select_best_key(scores))


def sweep_spectral(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    ks: Iterable[int] = K_RANGE_TO_10,
) -> SweepResult[DataFrame]:
    """Run spectral clustering for each k and select the fit with the highest mean silhouette over ``columns``.

    Each fit is a DataFrame of the id column and ``cluster_no``.
    """
    ks, labelled, residual = spectral_clusters(df, id_column, columns, ks)
    estimates = dict(zip(ks, estimate_silhouettes(labelled, len(ks), len(columns))))
    fits = {
        k: labelled.select("id", get("labels", i)).toDF(id_column, "cluster_no")
        for i, k in enumerate(ks)
    }
    return _select_by_silhouette(fits, estimates, eigenvector_residual=residual)


def sweep_hdbscan(
    hierarchy: DensityHierarchy,
    target_clusters: int,
    min_cluster_sizes: Sequence[int] = HDBSCAN_MIN_CLUSTER_SIZES,
) -> tuple[dict[tuple[int, int], int], tuple[int, int] | None]:
    """Return the cluster count per (min_cluster_size, min_samples), and the first pair closest to ``target_clusters``.

    Combinations where min_samples exceeds min_cluster_size are skipped.
    """
    param_grid = {
        samples: [size for size in min_cluster_sizes if size >= samples]
        for samples in hierarchy.min_samples
    }
    counts = hierarchy.count_clusters(param_grid)
    return counts, lowest(
        {params: abs(count - target_clusters) for params, count in counts.items()}
    )


@dataclass(frozen=True)
class ConsensusResult:
    """K-means fits with their validity scores, the selected k, and the vote counts."""

    fits: dict[int, KMeansFit]
    scores: dict[int, ValidityScores]
    best: int | None
    votes: Counter


def vote_on_k(
    points: CachedPoints, ks: Iterable[int] = K_RANGE_TO_10
) -> ConsensusResult:
    """Select k for k-means by majority vote of the silhouette, Calinski-Harabasz and Davies-Bouldin scores."""
    fits = fit_kmeans(points, [k for k in ks if k < points.count])
    labelled = points.labelled([fit.model for fit in fits.values()])
    scores = dict(zip(fits, evaluate(labelled, len(fits), len(points.columns))))
    return ConsensusResult(fits, scores, *majority_vote(scores))
