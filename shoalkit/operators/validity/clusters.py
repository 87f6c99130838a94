"""Shared helpers for the cluster validity scores.

All scores take a *labelled* DataFrame: a unique ``id``, a feature vector ``x`` and ``labels``, an array of
the row's cluster under each labeling. This lets several labelings be scored in the same scans. A negative
label excludes the row: either ``NOISE``, or ``UNLABELLED`` if the labeling does not cover the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, posexplode

from shoalkit.functions.expressions import (
    array_to_columns,
    exact_mean,
    exact_dispersion,
    unrolled_array,
)

NOISE = -1
UNLABELLED = -2


def gather_labels(labels_df: DataFrame, n_labelings: int) -> DataFrame:
    """Pivot rows of ``id``, ``labeling`` (zero-based) and ``cluster_no`` into one ``labels`` array per ``id``."""
    labels_expr = unrolled_array(
        f"max(IF(labeling = {{i}}, cluster_no, {UNLABELLED}))", range(n_labelings)
    )
    return labels_df.groupBy("id").agg(labels_expr.cast("array<int>").alias("labels"))


def memberships(labelled: DataFrame) -> DataFrame:
    """Explode ``labels`` into one row per point and labeling: ``id``, ``x``, ``labeling`` and ``cluster``."""
    return labelled.select("id", "x", posexplode("labels").alias("labeling", "cluster"))


def cluster_moments(labelled: DataFrame, dims: int) -> DataFrame:
    """Compute ``size``, ``mean`` and ``variance`` per ``labeling`` and ``cluster``, including noise.

    ``variance`` is the mean squared distance to the cluster mean.
    """
    feature_cols = [f"x{i}" for i in range(dims)]
    return (
        memberships(labelled)
        .filter(col("cluster") != UNLABELLED)
        .withColumns(array_to_columns("x", feature_cols))
        .groupBy("labeling", "cluster")
        .agg(
            count("*").alias("size"),
            array(*map(exact_mean, feature_cols)).alias("mean"),
            sum(exact_dispersion("var_pop", name) for name in feature_cols).alias(
                "variance"
            ),
        )
    )
