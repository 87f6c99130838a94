"""Tests for HDBSCAN: banded tree construction, contraction on Spark, alternative metrics and merge distance."""

import numpy as np
import pytest

from shoalkit import ml
from shoalkit.operators.neighbours import tiling
from shoalkit.operators.neighbours.metrics import MANHATTAN
from shoalkit.operators.neighbours.search import Neighbourhoods, knn_join
from shoalkit.plans import clusters
from tests import brute_force as brute
from tests.helpers import to_sorted_pandas, make_point_table


def _random_tree(seed: int, growth: float, root: int = 999) -> list[tuple]:
    """Generate a cluster tree with long chains and high fan-out.

    Each row ends with the node's expected selected cluster and the minimum end distance in its subtree.
    """
    rng = np.random.default_rng(seed)
    parents = np.minimum(np.arange(root) + rng.choice([1, 1, 1, 2, 3, 40], root), root)
    size = np.ones(root + 1)
    child_stability = np.zeros(root + 1)
    selected = np.full(root + 1, -1)
    for node, parent in enumerate(parents):
        size[parent] += size[node]
    stability = rng.uniform(0, 1 + growth * size)
    end_distance = rng.uniform(1, 200, root + 1)
    min_distance = end_distance.copy()
    merge_distance = 9.0 * (size < 60)
    for node, parent in enumerate(parents):
        child_stability[parent] += max(stability[node], child_stability[node])
        min_distance[parent] = min(min_distance[parent], min_distance[node])
    for node in reversed(range(root)):
        is_candidate = (
            stability[node] >= child_stability[node]
            or end_distance[node] < merge_distance[node]
        )
        selected[node] = (
            node
            if is_candidate and selected[parents[node]] < 0
            else selected[parents[node]]
        )
    return list(
        zip(
            range(root + 1),
            [*parents, -1],
            stability,
            end_distance,
            merge_distance,
            selected,
            min_distance,
        )
    )


def test_manhattan_neighbours_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 300)
    x = np.round(np.random.default_rng(0).standard_t(3, (1500, 4)) * 4) / 4
    distances = brute.manhattan_distances(x)
    indices = np.argsort(distances - np.eye(len(x)), axis=1, kind="stable")[:, :6]
    result = to_sorted_pandas(
        knn_join(*make_point_table(spark, x), k=6, metric=MANHATTAN), "key", "place"
    )
    assert result.neighbour_id.tolist() == indices.ravel().tolist()
    assert (
        result.distance.tolist()
        == np.take_along_axis(distances, indices, 1).ravel().tolist()
    )


@pytest.mark.parametrize(
    ("metric", "distance", "expected"),
    [
        ("manhattan", 2.0, [0, 1, 2]),
        ("euclidean", 2.0, [0, 0, 1]),
        ("manhattan", 99.0, [0, 0, 1]),
    ],
)
def test_splits_below_merge_distance_are_merged_except_at_root(
    spark, metric, distance, expected
):
    df, id_col, columns = make_point_table(
        spark, np.tile([[0, 0], [1, 1], [9, 9]], (15, 1))
    )
    stage = ml.Hdbscan(
        idCol=id_col,
        inputCols=columns,
        minSamples=2,
        metric=metric,
        mergeDistance=distance,
    )
    # Zero distances are replaced by the smallest positive distance, so add a near-duplicate point to keep it small.
    df = df.union(spark.createDataFrame([(45, 9.0, 9.001)], df.schema))
    assert (
        to_sorted_pandas(stage.transform(df), id_col).cluster_no.tolist()
        == expected * 15 + expected[-1:]
    )
