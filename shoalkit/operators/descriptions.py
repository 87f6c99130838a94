"""Profile clusters in terms of the original features.

These operators take rows with a ``model_name`` and a ``cluster_no``, so one call handles multiple clusterings.
They aggregate first and work on the per-cluster result, regardless of the number of clusters.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from shoalkit.functions.blocks import Block, fold
from shoalkit.functions.expressions import (
    array_literal,
    exact_mean,
    exact_dispersion,
    quoted,
)
from shoalkit.functions.text import cluster_caption
from shoalkit.operators.validity.clusters import NOISE, UNLABELLED
from shoalkit.runtime import materialize, create_small_df

# Thresholds below which a feature is treated as constant and two means are treated as equal, respectively.
MIN_STDDEV = 1e-6
MEAN_TOLERANCE = 1e-9

CLUSTER_KEYS = ["model_name", "cluster_no"]
_FEATURE_KEYS = ["model_name", "feature"]


def sizes(labels: DataFrame) -> DataFrame:
    """Return each cluster's size and percentage, including noise, with the model's cluster count and noise ratio."""
    size = col("n_points")
    is_noise = col("cluster_no") == NOISE
    cluster_sizes = labels.groupBy(*CLUSTER_KEYS).agg(count("*").alias("n_points"))
    model_stats = cluster_sizes.groupBy("model_name").agg(
        F.sum(size).alias("total"),
        count_if(~is_noise).alias("n_clusters"),
        (F.sum(when(is_noise, size).otherwise(0)) / F.sum(size)).alias("noise_ratio"),
    )
    return cluster_sizes.join(model_stats, "model_name").select(
        *CLUSTER_KEYS,
        cluster_caption(col("cluster_no")).alias("caption"),
        "n_points",
        (100.0 * size / col("total")).alias("size_percent"),
        "n_clusters",
        "noise_ratio",
    )


def crosstab(df: DataFrame, category: str) -> DataFrame:
    """Count rows as ``n_points`` per model, category and cluster, including zero counts and skipping nulls."""
    category = quoted(category)
    keys = ["model_name", category, "cluster_no"]
    counts = materialize(
        df.dropna(subset=[category]).groupBy(*keys).agg(count("*").alias("n_points"))
    )
    categories = counts.select("model_name", category).distinct()
    zeros = (
        counts.select(*CLUSTER_KEYS)
        .distinct()
        .join(categories, "model_name")
        .withColumn("n_points", lit(0))
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*keys)
        .agg(F.sum("n_points").alias("n_points"))
    )


def compute_cluster_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics per cluster (including noise) and ``feature``.

    Each row has the cluster's ``n_points`` and the feature's ``mean_value``, sample ``std_dev``, ``min_value``
    and ``max_value``. The features must have no missing values.
    """
    feature_stats = arrays_zip(
        array_literal(features, "string"),
        array(*map(exact_mean, features)),
        array(*(exact_dispersion("stddev_samp", name) for name in features)),
        array(*(F.min(quoted(name)) for name in features)).cast("array<double>"),
        array(*(F.max(quoted(name)) for name in features)).cast("array<double>"),
    )
    cluster_stats = df.groupBy(*CLUSTER_KEYS).agg(
        count("*").alias("n_points"), feature_stats.alias("features")
    )
    stat_columns = "mean_value", "std_dev", "min_value", "max_value"
    exploded = cluster_stats.select(
        "*", inline("features").alias("feature", *stat_columns)
    )
    return exploded.select(*CLUSTER_KEYS, "feature", "n_points", *stat_columns)


def compute_cluster_profiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Extend ``compute_cluster_stats`` with metrics that compare the clusters within each model.

    ``size_percent`` is the cluster's share of rows, and ``scaled_mean`` min-max scales the means for a heat map.
    ``z_score`` compares the mean with all non-noise rows. ``trait`` is ``higher`` or ``lower`` beyond one
    standard deviation, or ``different`` if the mean differs on a near-constant feature.
    """
    cluster_stats = materialize(compute_cluster_stats(df, features))
    size, mean, delta, mean_range, stddev = map(
        col, ("n_points", "mean_value", "gap", "span", "deviation")
    )
    is_clustered = col("cluster_no") != NOISE
    clustered_size = when(is_clustered, size)

    overall = cluster_stats.groupBy(*_FEATURE_KEYS).agg(
        F.sum(size).alias("total"),
        F.min(mean).alias("lowest"),
        (F.max(mean) - F.min(mean)).alias("span"),
        (F.sum(clustered_size * mean) / F.sum(clustered_size)).alias("centre"),
    )
    centred = cluster_stats.join(overall, _FEATURE_KEYS).withColumn(
        "gap", when(is_clustered, mean - col("centre"))
    )
    # Total sum of squares = within-cluster + between-cluster sums of squares.
    sum_squares = zeroifnull(F.pow("std_dev", 2)) * (size - 1) + size * delta * delta
    feature_stddevs = centred.groupBy(*_FEATURE_KEYS).agg(
        sqrt(try_divide(F.sum(sum_squares), F.sum(clustered_size) - 1)).alias(
            "deviation"
        )
    )

    z_score = when(stddev > MIN_STDDEV, delta / stddev)
    trait = (
        when(z_score > 1, "higher")
        .when(z_score < -1, "lower")
        .when(z_score.isNull() & (F.abs(delta) > MEAN_TOLERANCE), "different")
    )
    return centred.join(feature_stddevs, _FEATURE_KEYS).select(
        *cluster_stats.columns,
        (100.0 * size / col("total")).alias("size_percent"),
        when(mean_range > MEAN_TOLERANCE, (mean - col("lowest")) / mean_range).alias(
            "scaled_mean"
        ),
        z_score.alias("z_score"),
        trait.alias("trait"),
    )


def _count_agreement(block: Block) -> np.ndarray:
    """For each pair of clusterings, count the rows labelled by both and the rows whose labels match."""
    labels = np.ascontiguousarray(block["labels"].T)
    is_labelled = labels != UNLABELLED
    overlap = [(is_labelled & mask).sum(axis=1) for mask in is_labelled]
    matches = [
        ((labels == model_labels) & is_labelled).sum(axis=1) for model_labels in labels
    ]
    return np.array([overlap, matches])


def compute_label_agreement(
    labelled: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Compare each pair of clusterings in the ``labels`` array column by exact label value, in one scan."""
    rows = []
    if len(model_names) > 1:
        overlap, matches = fold(labelled.select("labels"), _count_agreement).tolist()
        for a, b in itertools.combinations(range(len(model_names)), 2):
            differences = (
                overlap[a][b] - matches[a][b],
                overlap[a][a] - overlap[a][b],
                overlap[b][b] - overlap[a][b],
            )
            rows.append(
                (
                    model_names[a],
                    model_names[b],
                    matches[a][b],
                    *differences,
                    not any(differences),
                )
            )
    schema = (
        "model_a string, model_b string, n_same bigint, n_different bigint, "
        "n_only_a bigint, n_only_b bigint, identical boolean"
    )
    return create_small_df(labelled.sparkSession, rows, schema)
