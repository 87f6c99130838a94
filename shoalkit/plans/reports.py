"""Cluster reporting jobs for the saved labelings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalkit.jobs import job
from shoalkit.operators import descriptions
from shoalkit.operators.charts import aggregate_scatter_grid
from shoalkit.operators.descriptions import CLUSTER_KEYS
from shoalkit.operators.ranking import top_n_per_group
from shoalkit.sources.saved_models import SavedModelStore
from shoalkit.sources.tables import COMPONENTS, ORIGINAL_FEATURES, read_table


def _load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the saved labels to their points, dropping labels whose point no longer exists."""
    return (
        SavedModelStore(spark, data_dir)
        .labels()
        .join(read_table(spark, data_dir, "station_components"), "point_id")
    )


@job
def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved labeling's cluster sizes and percentages, with its cluster count and noise ratio."""
    return descriptions.sizes(SavedModelStore(spark, data_dir).labels())


@job
def cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate water body type by cluster for each saved labeling."""
    return descriptions.crosstab(
        _load_labelled_points(spark, data_dir), "water_body_type"
    )


@job
def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range per saved cluster, in original units."""
    return descriptions.compute_cluster_stats(
        _load_labelled_points(spark, data_dir), ORIGINAL_FEATURES
    )


@job
def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means per saved cluster, min-max scale them for a heat map and flag distinctive features."""
    profiles = descriptions.compute_cluster_profiles(
        _load_labelled_points(spark, data_dir), ORIGINAL_FEATURES
    )
    return profiles.select(
        *CLUSTER_KEYS, "feature", "mean_value", "scaled_mean", "z_score", "trait"
    )


@job
def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three points of each saved cluster by ``point_id``."""
    # Rank only the IDs, then join the remaining columns onto the few selected rows.
    members = _load_labelled_points(spark, data_dir).select(*CLUSTER_KEYS, "point_id")
    sample_ids = top_n_per_group(members, CLUSTER_KEYS, ["point_id"], 3, "place")
    samples = sample_ids.join(
        read_table(spark, data_dir, "station_components"), "point_id"
    )
    return samples.select(
        *CLUSTER_KEYS, "place", "point_id", "stn_code", "water_body_type", *COMPONENTS
    )


@job
def scatter_grid(
    spark: SparkSession, data_dir: str, model: str = "fuzzy_k3"
) -> DataFrame:
    """Bin points on the first two components and return the count and mean certainty per cell and fuzzy cluster."""
    labelled = (
        SavedModelStore(spark, data_dir)
        .fuzzy(model)
        .transform(read_table(spark, data_dir, "station_components"))
    )
    return aggregate_scatter_grid(
        labelled, "pc1", "pc2", by=["cluster_no"], shade="certainty"
    ).drop("mean_pc1", "mean_pc2")
