"""Silhouette, Calinski-Harabasz and Davies-Bouldin scores, and model selection helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, get, lit

from shoalkit.operators.points import CachedPoints
from shoalkit.operators.validity.centroid import centroid_scores
from shoalkit.operators.validity.clusters import NOISE
from shoalkit.operators.validity.silhouette import (
    SilhouetteEstimate,
    estimate_silhouettes,
)
from shoalkit.runtime import ScratchSpace, run_concurrently

K = TypeVar("K")


@dataclass(frozen=True)
class ValidityScores:
    """Counts (including noise) and scores (excluding noise) for one labeling. Undefined values are None."""

    n_points: int = 0
    n_clusters: int = 0
    noise_ratio: float | None = None
    within_ss: float = 0.0
    silhouette: float | None = None
    calinski_harabasz: float | None = None
    davies_bouldin: float | None = None
    silhouette_std_error: float | None = None


def evaluate(
    labelled: DataFrame, n_labelings: int, dims: int, allow_noise: bool = True
) -> list[ValidityScores]:
    """Score each labeling of a labelled DataFrame. If ``allow_noise`` is False, labelings with noise get no scores."""
    if not n_labelings:
        return []
    with ScratchSpace() as scratch:
        df = scratch.cache(labelled)
        centroid_stats, silhouettes = run_concurrently(
            labelled.sparkSession,
            lambda: centroid_scores(df, n_labelings, dims, allow_noise),
            lambda: estimate_silhouettes(
                df if allow_noise else _mask_noisy_labelings(df, n_labelings),
                n_labelings,
                dims,
            ),
        )
    results = []
    for stats, estimate in zip(centroid_stats, silhouettes):
        scores = (
            estimate.value,
            stats.calinski_harabasz,
            stats.davies_bouldin,
            estimate.std_error,
        )
        counts = (
            stats.n_points + stats.n_noise,
            stats.n_clusters,
            stats.noise_ratio,
            stats.within_ss,
        )
        results.append(
            ValidityScores(
                *counts, *(scores if allow_noise or not stats.n_noise else ())
            )
        )
    return results


def _mask_noisy_labelings(labelled: DataFrame, n_labelings: int) -> DataFrame:
    """Set every label to ``NOISE`` in labelings that contain any noise."""
    labels = [get("labels", labeling) for labeling in range(n_labelings)]
    noise_flags = labelled.agg(*(bool_or(label == NOISE) for label in labels)).first()
    masked_labels = (
        lit(NOISE) if has_noise else label
        for label, has_noise in zip(labels, noise_flags)
    )
    return labelled.withColumn("labels", array(*masked_labels))


def model_silhouettes(
    points: CachedPoints, models: Mapping[K, object]
) -> dict[K, SilhouetteEstimate]:
    """Estimate the mean silhouette of the labels that each model predicts for ``points``."""
    estimates = estimate_silhouettes(
        points.labelled(list(models.values())), len(models), len(points.columns)
    )
    return dict(zip(models, estimates))


def select_best_key(
    scores: Mapping[K, float | None], default: K | None = None
) -> K | None:
    """Return the first key with the highest score, ignoring None scores."""
    return max(
        (key for key, score in scores.items() if score is not None),
        key=scores.get,
        default=default,
    )


def lowest(scores: Mapping[K, float | None], default: K | None = None) -> K | None:
    """Return the first key with the lowest score, ignoring None scores."""
    return min(
        (key for key, score in scores.items() if score is not None),
        key=scores.get,
        default=default,
    )


def majority_vote(scores: Mapping[K, ValidityScores]) -> tuple[K | None, Counter]:
    """Return the candidate ranked best by at least two of the three scores, and the vote counts.

    Falls back to the best silhouette if there is no majority.
    """
    choices = [
        select_best_key({key: metrics.silhouette for key, metrics in scores.items()}),
        select_best_key(
            {key: metrics.calinski_harabasz for key, metrics in scores.items()}
        ),
        lowest({key: metrics.davies_bouldin for key, metrics in scores.items()}),
    ]
    votes = Counter(choice for choice in choices if choice is not None)
    return next((key for key, count in votes.items() if count >= 2), choices[0]), votes


def rank_by_silhouette(scores: Mapping[K, ValidityScores]) -> list[K]:
    """Sort the keys by descending silhouette, with undefined scores last and ties broken by key."""
    return sorted(
        scores,
        key=lambda key: (
            scores[key].silhouette is None,
            -(scores[key].silhouette or 0),
            key,
        ),
    )


def find_elbow(inertias: Mapping[int, float]) -> int | None:
    """Return the k where the inertia curve is farthest below its chord (Kneedle), or None without a clear elbow."""
    min_k = min(inertias)
    max_k = max(inertias)
    low = min(inertias.values())
    high = max(inertias.values())
    if min_k == max_k or low == high:
        return None
    differences = {
        k: 1 - (k - min_k) / (max_k - min_k) - (value - low) / (high - low)
        for k, value in inertias.items()
    }
    return (
        select_best_key(differences)
        if max(differences.values()) > 1 / (max_k - min_k)
        else None
    )
