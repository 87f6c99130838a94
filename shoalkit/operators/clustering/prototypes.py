"""Models that label a row by its nearest prototype, and micro-clusters that summarize a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col

from shoalkit.functions.arrays import squared_distances, sum_by
from shoalkit.functions.blocks import Block, apply_arrow_udf
from shoalkit.functions.expressions import (
    literal_at,
    quoted,
    squared_distance,
    to_double_array,
)
from shoalkit.models import Model
from shoalkit.operators.neighbours.kdtree import BlockIndex
from shoalkit.operators.points import SEED, CachedPoints

# Above this many prototypes, a k-d tree is faster than brute-force search.
BRUTE_FORCE_THRESHOLD = 64
# Above this many terms in total, distance expressions are too large for the JVM to compile and run faster in NumPy.
MAX_UNROLLED_TERMS = 80


def make_nearest_centre_finder(
    centres: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns each row's nearest centre index (the first on ties) and squared distance."""
    tree = BlockIndex(centres) if len(centres) > BRUTE_FORCE_THRESHOLD else None

    def find_nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if tree:
            indices, distances = tree.nearest(x)
            return indices[:, 0], distances[:, 0] ** 2
        sq_distances = squared_distances(x, centres)
        return sq_distances.argmin(axis=0), sq_distances.min(axis=0)

    return find_nearest


@dataclass
class PrototypeModel(Model):
    """Nearest-centre model over the feature ``columns``; ``clusters`` holds each centre's cluster label."""

    columns: list[str]
    centres: np.ndarray
    clusters: np.ndarray

    @classmethod
    def one_each(cls, columns: list[str], centres: np.ndarray) -> PrototypeModel:
        """Create a model with one cluster per centre."""
        return cls(columns, centres, np.arange(len(centres)))

    @cached_property
    def _find(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        return make_nearest_centre_finder(self.centres)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the cluster label for each row of ``x``, whose leading columns must be the model's features."""
        return self.clusters[self._find(x[:, : len(self.columns)])[0]]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``prototype`` (nearest centre index), ``cluster_no`` and ``squared_distance``, without a shuffle."""
        if self.centres.size <= MAX_UNROLLED_TERMS:
            search_expr = array(
                *(squared_distance(self.columns, centre) for centre in self.centres)
            )
            sq_distance = array_min("_found")
            prototype = array_position("_found", sq_distance).cast("int") - 1
        else:
            find_nearest = self._find

            def search_batch(x: np.ndarray) -> Block:
                return dict(zip(("prototype", "square"), find_nearest(x)))

            search_expr = apply_arrow_udf(
                search_batch,
                "prototype int, square double",
                to_double_array(self.columns),
            )
            prototype = col("_found.prototype")
            sq_distance = col("_found.square")
        return (
            df.withColumn("_found", search_expr)
            .withColumns({"prototype": prototype, "squared_distance": sq_distance})
            .withColumn(
                "cluster_no", literal_at(self.clusters.tolist(), "int", "prototype")
            )
            .drop("_found")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``."""
        return self.locate(df).select(
            *map(quoted, dict.fromkeys([*df.columns, "cluster_no"]))
        )


@dataclass
class MicroClusters:
    """Bounded-size summary of a dataset: the count and mean of the rows nearest to each anchor."""

    anchors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def sample_anchors(
    points: CachedPoints, max_anchors: int, seed: int = SEED
) -> np.ndarray:
    """Sample up to ``max_anchors`` distinct rows that cover the dataset.

    Half are sampled uniformly. The rest are weighted by squared distance from those, as in k-means||, which
    captures small, distant clusters and avoids sampling more duplicates of existing anchors.
    """
    if not points.count:
        raise ValueError("there are no rows to cluster")
    anchors = np.unique(
        points.sample(
            max_anchors if points.count <= max_anchors else max_anchors // 2, seed
        ),
        axis=0,
    )
    if points.count <= max_anchors:
        return anchors
    find_nearest = make_nearest_centre_finder(anchors)
    weighted_sample = points.sample(
        max_anchors - len(anchors), seed + 1, weight=lambda x: find_nearest(x)[1]
    )
    return np.unique(np.vstack([anchors, weighted_sample]), axis=0)


def build_micro_clusters(
    points: CachedPoints, max_clusters: int, seed: int = SEED
) -> MicroClusters:
    """Summarize all rows in at most ``max_clusters`` micro-clusters, with three scans and no shuffle."""
    anchors = sample_anchors(points, max_clusters, seed)
    find_nearest = make_nearest_centre_finder(anchors)

    def aggregate_by_anchor(x: np.ndarray) -> list[np.ndarray]:
        nearest = find_nearest(x)[0]
        return [
            np.bincount(nearest, minlength=len(anchors)),
            sum_by(nearest, x - anchors[nearest], len(anchors)),
        ]

    sizes, offset_sums = points.fold(aggregate_by_anchor)
    return MicroClusters(
        anchors, sizes, anchors + offset_sums / np.maximum(sizes, 1)[:, None]
    )
