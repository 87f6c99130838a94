"""Jobs that build neighbour graphs and estimate DBSCAN parameters from neighbour distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalkit.jobs import job
from shoalkit.operators.neighbours import k_distance, search
from shoalkit.operators.reduction.linear import fit_pca_rotation
from shoalkit.plans.preparation import get_complete_measures, load_raw_readings
from shoalkit.runtime import create_small_df
from shoalkit.sources.tables import COMPONENTS, MEASURES, read_table

# DBSCAN is tuned on the first two components, with MIN_SAMPLES_2D as the core point threshold.
COMPONENTS_2D = COMPONENTS[:2]
MIN_SAMPLES_2D = 5
DECILE_NEIGHBOURS = 10


@job
def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's exact ten nearest neighbours, with the point itself ranked first."""
    return search.knn_join(
        read_table(spark, data_dir, "station_components"), "point_id", COMPONENTS, k=10
    )


@job
def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate k-NN graph (k=15) of the complete readings using all standardised measures."""
    readings = get_complete_measures(load_raw_readings(spark, data_dir))
    rotation = fit_pca_rotation(readings, MEASURES)
    return search.knn_join(
        readings, "row_id", MEASURES, k=15, effort=0.5, view=rotation.scores
    )


@job
def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table of all pairs of points that are at most 0.2 apart."""
    return search.radius_join(
        read_table(spark, data_dir, "station_components"),
        "point_id",
        COMPONENTS,
        radius=0.2,
    )


@job
def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all points by the distance to their fifth nearest neighbour in the first two components."""
    points = read_table(spark, data_dir, "station_components")
    with search.Neighbourhoods(
        points, "point_id", COMPONENTS_2D, MIN_SAMPLES_2D
    ) as neighbourhoods:
        return k_distance.k_distance_curve(neighbourhoods, MIN_SAMPLES_2D)


@job
def eps_by_curvature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DBSCAN ``eps`` from the knee of the k-distance curve."""
    eps = k_distance.eps_at_knee(k_distance_curve(spark, data_dir))
    return create_small_df(
        spark, [(eps, MIN_SAMPLES_2D)], "eps double, min_samples int"
    )


@job
def eps_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DBSCAN parameters from the first decile of the tenth-nearest-neighbour distances."""
    points = read_table(spark, data_dir, "station_components")
    rows = []
    with search.Neighbourhoods(
        points, "point_id", COMPONENTS, DECILE_NEIGHBOURS
    ) as neighbourhoods:
        if (k := min(DECILE_NEIGHBOURS, neighbourhoods.row_count - 1)) > 0:
            eps = k_distance.eps_at_first_decile(neighbourhoods, k)
            rows.append(
                (
                    neighbourhoods.row_count,
                    k,
                    eps,
                    k_distance.min_samples_for(neighbourhoods.dims),
                )
            )
    return create_small_df(
        spark, rows, "n_points bigint, k int, eps double, min_samples int"
    )
