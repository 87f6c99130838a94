"""Hyperparameter tuning jobs on the component table. Each job returns the scores of all candidates.

A k that cannot be fitted has null scores. If no k has a score, a default is selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalkit.jobs import job
from shoalkit.operators import tuning
from shoalkit.operators.clustering.dbscan import (
    DbscanClustering,
    DbscanParams,
    find_closest_cluster_count,
)
from shoalkit.operators.clustering.hdbscan import DensityHierarchy, neighbours_needed
from shoalkit.operators.clustering.kmeans import inertias
from shoalkit.operators.clustering.mixture import count_free_parameters
from shoalkit.operators.clustering.ward import fit_ward
from shoalkit.operators.columns import component_columns
from shoalkit.operators.neighbours.search import Neighbourhoods
from shoalkit.operators.points import CachedPoints
from shoalkit.operators.validity.scores import (
    ValidityScores,
    find_elbow,
    select_best_key,
    lowest,
)
from shoalkit.plans.clusters import load_component_points
from shoalkit.plans.neighbours import COMPONENTS_2D, MIN_SAMPLES_2D
from shoalkit.runtime import create_small_df
from shoalkit.sources.tables import (
    COMPONENTS,
    read_first_existing,
    read_table,
    table_path,
    with_row_ids,
)
from shoalkit.sources.workspace import Workspace

# Water quality is reported in three grades, so three clusters is the default and the target for density-based sweeps.
DEFAULT_K = 3
# Fallback k for spectral clustering and self-organizing maps when no candidate has a score.
MIN_K = 2


@job
def tune_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means with 2 to 15 clusters by inertia and silhouette score."""
    with load_component_points(spark, data_dir) as points:
        sweep = tuning.sweep_kmeans(points)
    inertia_by_k = {k: fit.inertia for k, fit in sweep.fits.items()}
    rows = [
        (k, inertia_by_k.get(k), sweep.scores.get(k), k == (sweep.best or DEFAULT_K))
        for k in tuning.K_RANGE_TO_15
    ]
    return create_small_df(
        spark, rows, "k int, inertia double, silhouette double, selected boolean"
    )


def _silhouette_table(
    spark: SparkSession, sweep: tuning.SweepResult, fallback_k: int
) -> DataFrame:
    rows = [
        (k, sweep.scores.get(k), k == (sweep.best or fallback_k))
        for k in tuning.K_RANGE_TO_10
    ]
    return create_small_df(spark, rows, "k int, silhouette double, selected boolean")


@job
def tune_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cuts of a single Ward dendrogram at 2 to 10 clusters by silhouette score."""
    with load_component_points(spark, data_dir) as points:
        return _silhouette_table(
            spark, tuning.sweep_ward(points, fit_ward(points)), DEFAULT_K
        )


@job
def tune_spectral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spectral clusterings with 2 to 10 clusters by silhouette score."""
    points = read_table(spark, data_dir, "station_components")
    return _silhouette_table(
        spark, tuning.sweep_spectral(points, "point_id", COMPONENTS), MIN_K
    )


@job
def elbow_recommendation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferred_inputs: Sequence[str] = (),
) -> DataFrame:
    """Recommend a cluster count using the elbow method and silhouette scores on the first two components.

    Reads the first of ``preferred_inputs`` that exists, falling back to the component table. The elbow k is
    recommended if it is within 1 of the k with the best silhouette score. Both candidates and their adjacent
    k values are written to ``candidates``.
    """
    df = read_first_existing(
        spark, [*preferred_inputs, table_path(data_dir, "station_components")]
    )
    df = with_row_ids(df, "point_id")
    k_range = range(1, 11)
    with CachedPoints(
        df, "point_id", component_columns(df, exclude=["point_id"])[:2]
    ) as points:
        # Fit one extra k so that a candidate at the end of the range has an upper neighbour.
        sweep = tuning.sweep_kmeans(points, [*k_range, k_range.stop])
        inertia_by_k = dict(
            zip(
                sweep.fits, inertias(points, [fit.model for fit in sweep.fits.values()])
            )
        )
    elbow_k = find_elbow({k: inertia_by_k[k] for k in k_range if k in inertia_by_k})
    best_k = select_best_key({k: sweep.scores.get(k) for k in k_range})
    recommended_k = (
        elbow_k if elbow_k and best_k and abs(elbow_k - best_k) <= 1 else best_k or 1
    )
    results = {
        k: (fit.model.centres.tolist(), inertia_by_k[k], sweep.scores[k])
        for k, fit in sweep.fits.items()
    }

    candidates = {k + offset for k in (elbow_k, best_k) if k for offset in (-1, 0, 1)}
    report = {
        k: dict(zip(("centres", "inertia", "silhouette"), results[k]))
        for k in results
        if k in candidates and k > 1
    }
    Workspace(spark, out_dir).write_json("candidates", report)
    rows = [
        (k, *results.get(k, [None] * 3), k == elbow_k, k == best_k, k == recommended_k)
        for k in k_range
    ]
    schema = (
        "k int, centres array<array<double>>, inertia double, silhouette double, "
        "is_elbow boolean, is_best_silhouette boolean, recommended boolean"
    )
    return create_small_df(spark, rows, schema)


@job
def consensus_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for k-means by voting across the silhouette, Calinski-Harabasz and Davies-Bouldin scores."""
    with load_component_points(spark, data_dir) as points:
        consensus = tuning.vote_on_k(points)
    rows = []
    for k in (k for k in tuning.K_RANGE_TO_10 if k < points.count):
        scores = consensus.scores.get(k, ValidityScores())
        fit_stats = (
            (consensus.fits[k].model.centres.tolist(), scores.within_ss)
            if k in consensus.fits
            else (None, None)
        )
        validity_scores = (
            scores.silhouette,
            scores.calinski_harabasz,
            scores.davies_bouldin,
        )
        rows.append(
            (k, *fit_stats, *validity_scores, consensus.votes[k], k == consensus.best)
        )
    schema = (
        "k int, centres array<array<double>>, inertia double, silhouette double, "
        "calinski_harabasz double, davies_bouldin double, votes int, selected boolean"
    )
    return create_small_df(spark, rows, schema)


@job
def tune_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Gaussian mixtures of 2 to 15 components by BIC and AIC."""
    with load_component_points(spark, data_dir) as points:
        sweep = tuning.sweep_mixtures(points)
    rows = []
    for k in tuning.K_RANGE_TO_15:
        params = scores = [None] * 3
        if fit := sweep.fits.get(k):
            params = (
                fit.model.weights.tolist(),
                fit.model.means.tolist(),
                fit.model.covariances.reshape(k, -1).tolist(),
            )
            scores = fit.log_likelihood, fit.bic, fit.aic
        rows.append(
            (
                k,
                *params,
                count_free_parameters(k, len(COMPONENTS)),
                *scores,
                k == (sweep.best or DEFAULT_K),
            )
        )
    schema = (
        "k int, weights array<double>, means array<array<double>>, covariances array<array<double>>, "
        "n_parameters int, log_likelihood double, bic double, aic double, selected boolean"
    )
    return create_small_df(spark, rows, schema)


@job
def tune_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fuzzy c-means with 2 to 10 clusters by partition coefficient and partition entropy."""
    with load_component_points(spark, data_dir) as points:
        sweep = tuning.sweep_fuzzy(points)
    entropies = {k: fit.partition_entropy for k, fit in sweep.fits.items()}
    centres = {k: fit.model.centres.tolist() for k, fit in sweep.fits.items()}
    rows = [
        (
            k,
            centres.get(k),
            sweep.scores.get(k),
            entropies.get(k),
            k == (sweep.best or DEFAULT_K),
            k == lowest(entropies),
        )
        for k in tuning.K_RANGE_TO_10
    ]
    schema = (
        "k int, centres array<array<double>>, partition_coefficient double, partition_entropy double, "
        "selected boolean, lowest_entropy boolean"
    )
    return create_small_df(spark, rows, schema)


@job
def dbscan_eps_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DBSCAN clusters and noise points for 20 ``eps`` values and select the run closest to three clusters."""
    points = read_table(spark, data_dir, "station_components")
    with Neighbourhoods(
        points, "point_id", COMPONENTS_2D, MIN_SAMPLES_2D
    ) as neighbourhoods:
        results = DbscanClustering(
            neighbourhoods,
            [DbscanParams(eps, MIN_SAMPLES_2D) for eps in tuning.DBSCAN_EPS_GRID],
        ).outcomes()
    best_index = find_closest_cluster_count(results, DEFAULT_K)
    rows = [
        (
            index + 1,
            eps,
            result.n_core,
            result.n_clusters,
            result.n_noise,
            index == best_index,
        )
        for index, (eps, result) in enumerate(zip(tuning.DBSCAN_EPS_GRID, results))
    ]
    schema = "eps_step int, eps double, n_core bigint, n_clusters bigint, n_noise bigint, selected boolean"
    return create_small_df(spark, rows, schema)


@job
def hdbscan_for_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HDBSCAN clusters for 305 parameter combinations and select the first that is closest to three clusters."""
    points = read_table(spark, data_dir, "station_components")
    with Neighbourhoods(
        points,
        "point_id",
        COMPONENTS,
        neighbours_needed(max(tuning.HDBSCAN_MIN_SAMPLES)),
    ) as neighbourhoods:
        hierarchy = DensityHierarchy(
            neighbourhoods,
            tuning.HDBSCAN_MIN_SAMPLES,
            min(tuning.HDBSCAN_MIN_CLUSTER_SIZES),
        )
        cluster_counts, best_params = tuning.sweep_hdbscan(hierarchy, DEFAULT_K)
    rows = [
        (*params, count, params == best_params)
        for params, count in cluster_counts.items()
    ]
    return create_small_df(
        spark,
        rows,
        "min_cluster_size int, min_samples int, n_clusters bigint, selected boolean",
    )
