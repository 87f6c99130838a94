"""Jobs that run a single clustering algorithm on the component table or refit saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoalkit.functions.expressions import literal_at
from shoalkit.jobs import job
from shoalkit.operators.clustering.dbscan import dbscan
from shoalkit.operators.clustering.fuzzy import refit_fuzzy
from shoalkit.operators.clustering.hdbscan import (
    MIN_CLUSTER_SIZE,
    DensityHierarchy,
    hdbscan,
    neighbours_needed,
)
from shoalkit.operators.clustering.kmeans import refine_kmeans
from shoalkit.operators.clustering.som import fit_map
from shoalkit.operators.clustering.ward import fit_ward
from shoalkit.operators.neighbours.metrics import MANHATTAN
from shoalkit.operators.neighbours.search import Neighbourhoods
from shoalkit.operators.points import CachedPoints
from shoalkit.runtime import materialize, create_small_df
from shoalkit.sources.saved_models import SavedModelStore
from shoalkit.sources.tables import COMPONENTS, read_table
from shoalkit.sources.workspace import Workspace

KMEANS_MODELS = ("kmeans_k3", "kmeans_k8")
FUZZY_MODELS = ("fuzzy_k2", "fuzzy_k3")
MERGE_DISTANCES = [step / 2 for step in range(7)]
SWEEP_MIN_SAMPLES = 5
_CENTRE_SCHEMA = ", ".join(f"{name} double" for name in COMPONENTS)


def load_component_points(spark: SparkSession, data_dir: str) -> CachedPoints:
    """Load the five components of each point, cached for the duration of a ``with`` block."""
    return CachedPoints(
        read_table(spark, data_dir, "station_components"), "point_id", COMPONENTS
    )


@job
def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on all five components and label each point with its cluster or as noise."""
    return dbscan(
        read_table(spark, data_dir, "station_components"),
        "point_id",
        COMPONENTS,
        eps=0.5,
        min_samples=5,
    )


@job
def hdbscan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HDBSCAN and return each point's cluster, membership strength and outlier score."""
    return hdbscan(
        read_table(spark, data_dir, "station_components"),
        "point_id",
        COMPONENTS,
        min_cluster_size=15,
    )


@job
def hdbscan_merge_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run HDBSCAN with Manhattan distance at seven merge thresholds, below which clusters are not split.

    All steps share one hierarchy, so clusters can only merge as the threshold increases. Writes each step's cluster
    count and noise ratio to the ``steps`` report.
    """
    points = read_table(spark, data_dir, "station_components")
    n_neighbours = neighbours_needed(SWEEP_MIN_SAMPLES)
    merge_distance = literal_at(MERGE_DISTANCES, "double", "step").alias(
        "merge_distance"
    )
    with Neighbourhoods(
        points, "point_id", COMPONENTS, n_neighbours, metric=MANHATTAN
    ) as neighbourhoods:
        hierarchy = DensityHierarchy(
            neighbourhoods, [SWEEP_MIN_SAMPLES], MIN_CLUSTER_SIZE
        )
        labels = hierarchy.label_by_steps(
            MIN_CLUSTER_SIZE, SWEEP_MIN_SAMPLES, MERGE_DISTANCES
        )
        labels = materialize(
            labels.select(
                col("step").alias("merge_step"),
                "point_id",
                merge_distance,
                "cluster_no",
            )
        )
    agg_exprs = expr("max(cluster_no) + 1 AS n_clusters"), expr(
        "avg(int(cluster_no < 0)) AS noise_share"
    )
    step_stats = (
        labels.groupBy("merge_step", "merge_distance").agg(*agg_exprs).collect()
    )
    Workspace(spark, out_dir).write_json("steps", sorted(step_stats))
    return labels


@job
def ward_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Ward dendrogram truncated to 30 clusters, with merge heights and cluster sizes."""
    with load_component_points(spark, data_dir) as points:
        return fit_ward(points).dendrogram(spark)


@job
def som_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a self-organising map and return each node's weights, hit count and distance to its neighbours."""
    with load_component_points(spark, data_dir) as points:
        return fit_map(points).nodes()


@job
def kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved k-means models on the current points, warm-starting from their saved centres."""
    store = SavedModelStore(spark, data_dir)
    model_names = store.with_centres(KMEANS_MODELS)
    with load_component_points(spark, data_dir) as points:
        fits = refine_kmeans(points, list(map(store.prototypes, model_names)))
    rows = [
        (name, cluster, size, *centre, inertia)
        for name, fit in zip(model_names, fits)
        for cluster, size, centre, inertia in zip(
            fit.model.clusters, fit.sizes, fit.model.centres, fit.inertias
        )
    ]
    return create_small_df(
        spark,
        rows,
        f"model_name string, cluster_no int, n_points bigint, {_CENTRE_SCHEMA}, inertia double",
    )


@job
def fuzzy_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved fuzzy c-means models on the current points, warm-starting from their saved centres."""
    store = SavedModelStore(spark, data_dir)
    model_names = store.with_centres(FUZZY_MODELS)
    with load_component_points(spark, data_dir) as points:
        fits = refit_fuzzy(points, list(map(store.fuzzy, model_names)))
    rows = [
        (name, cluster, *centre, total, size, fit.iterations)
        for name, fit in zip(model_names, fits)
        for cluster, centre, total, size in zip(
            fit.model.clusters, fit.model.centres, fit.total_memberships, fit.sizes
        )
    ]
    schema = f"model_name string, cluster_no int, {_CENTRE_SCHEMA}, total_membership double, n_points bigint, n_rounds int"
    return create_small_df(spark, rows, schema)
