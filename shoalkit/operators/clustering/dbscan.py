"""Exact DBSCAN for multiple parameter settings at once, without materializing all pairs within the radius.

The nearest neighbours of a site (a distinct point) determine whether it is a core point and, if it is not,
include every point within its radius. Core points are first connected within each tile (spatial partition).
A core point is then replicated to another tile only if that tile is in range and contains a smaller label.
This avoids producing a row per pair, however large the radius.

Each parameter setting is a *run*, and a site's ``labels`` array holds its cluster label for each run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    count_if,
    element_at,
    get,
    inline,
    least,
    lit,
    posexplode,
    when,
)

from shoalkit.functions.arrays import (
    chunk_slices,
    union_sets,
    argsort_within_groups,
    positions,
    concat_ranges,
    find_run_starts,
)
from shoalkit.functions.blocks import Block, map_blocks, map_groups, sort_by, take
from shoalkit.functions.expressions import array_literal, unrolled_array
from shoalkit.operators.neighbours.components import connected_components, relabel
from shoalkit.operators.neighbours.kdtree import (
    ROUNDING_MARGIN,
    BlockIndex,
    squared_box_distance,
    find_pairs_within_radius,
)
from shoalkit.operators.neighbours.metrics import EUCLIDEAN
from shoalkit.operators.neighbours.search import Neighbourhoods, kth_neighbour_distance
from shoalkit.operators.ranking import add_row_number
from shoalkit.operators.validity.clusters import NOISE
from shoalkit.runtime import ScratchSpace, materialize

# Sentinel for "no cluster", used while clusters are labelled by their smallest core point id.
_NO_LABEL = np.iinfo(np.int64).max
# Above this many sites, merge along adjacent tile boundaries first so that few core points go to distant tiles.
SEAM_PASS_SITES = 50_000
# Within a task, components with at least LARGE_SET core points get their own bounding boxes, searched in batches.
LARGE_SET = 16
GROUPS_PER_BATCH = 32


class DbscanParams(NamedTuple):
    """DBSCAN parameters. A core point has at least ``min_samples`` rows, including itself, at distance <= ``eps``."""

    eps: float
    min_samples: int


@dataclass(frozen=True)
class DbscanSummary:
    """Cluster, core point and noise statistics for one parameter setting."""

    n_clusters: int = 0
    n_core: int = 0
    n_noise: int = 0
    noise_ratio: float = 0.0


class _LinkFinder:
    """Finds the remaining links between connected components among the points of one task."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.leaf = np.empty(len(x), dtype=np.int64)
        for leaf_id, members in enumerate(BlockIndex(x).leaves):
            self.leaf[members] = leaf_id

    def complete(
        self, roots: np.ndarray, is_core: np.ndarray, eps: float
    ) -> np.ndarray:
        """Merge components with core points within ``eps`` of each other. No search from the largest is needed."""
        component_sizes = np.bincount(roots[is_core], minlength=len(roots))
        if np.count_nonzero(component_sizes) < 2:
            return roots
        largest_root = component_sizes.argmax()
        sq_radius = eps * eps * (1 + ROUNDING_MARGIN)
        # Group each leaf's core points: one group per large component, and one shared by all small components.
        group_roots = np.where(component_sizes[roots] >= LARGE_SET, roots, -1)
        core_idx = np.flatnonzero(is_core)
        core_idx = core_idx[
            argsort_within_groups(self.leaf[core_idx], group_roots[core_idx])
        ]
        starts = find_run_starts(self.leaf[core_idx], group_roots[core_idx])
        sizes = np.diff(starts, append=len(core_idx))
        group_roots = group_roots[core_idx[starts]]
        low = np.minimum.reduceat(self.x[core_idx], starts)
        high = np.maximum.reduceat(self.x[core_idx], starts)

        for group in np.flatnonzero(group_roots != largest_root):
            query_idx = core_idx[starts[group] :][: sizes[group]]
            sq_dists = squared_box_distance(low, high, low[group], high[group])
            # Search the nearest groups first, since linking to them may let us skip the rest.
            pending = np.argsort(sq_dists)[: np.count_nonzero(sq_dists <= sq_radius)]
            while len(pending) and len(
                query_idx := query_idx[roots[query_idx] != roots[largest_root]]
            ):
                if np.ptp(roots[query_idx]) == 0:
                    pending = pending[
                        (group_roots[pending] < 0)
                        | (roots[group_roots[pending]] != roots[query_idx[0]])
                    ]
                batch = pending[:GROUPS_PER_BATCH]
                pending = pending[GROUPS_PER_BATCH:]
                roots = self._link(
                    roots,
                    query_idx,
                    core_idx[concat_ranges(starts[batch], sizes[batch])],
                    eps,
                )
        return roots

    def _link(
        self,
        roots: np.ndarray,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        eps: float,
    ) -> np.ndarray:
        """Merge the components of all query-candidate pairs within ``eps``."""
        queries = self.x[query_idx]
        candidates = self.x[candidate_idx]
        in_range = squared_box_distance(
            candidates, candidates, queries.min(axis=0), queries.max(axis=0)
        ) <= eps * eps * (1 + ROUNDING_MARGIN)
        if not in_range.any():
            return roots
        candidate_idx = candidate_idx[in_range]
        i, j, _ = find_pairs_within_radius(
            queries,
            candidates[in_range],
            eps,
            roots[query_idx, None] != roots[candidate_idx],
        )
        return union_sets(roots, query_idx[i], candidate_idx[j])


def _label_cores_within_tiles(
    neighbourhoods: Neighbourhoods, settings: Sequence[DbscanParams]
) -> DataFrame:
    """Label each core point with the smallest id in its tile-local connected component."""

    def label_tile(_: int, sites: Block) -> Iterator[Block]:
        sites = sort_by(sites, "id")
        neighbour_idx, is_local = positions(sites["id"], sites["neighbours"])
        link_finder = _LinkFinder(sites["x"])
        labels = np.empty((len(neighbour_idx), len(settings)), dtype=np.int64)
        for min_samples in {setting.min_samples for setting in settings}:
            core_distance = kth_neighbour_distance(sites, min_samples)
            roots = np.arange(len(neighbour_idx))
            reachability = np.maximum(
                np.maximum(core_distance[:, None], core_distance[neighbour_idx]),
                sites["distances"],
            )
            # Clusters never split as the radius grows, so each radius reuses the components of the previous one.
            for eps, run in sorted(
                (eps, run)
                for run, (eps, size) in enumerate(settings)
                if size == min_samples
            ):
                is_core = core_distance <= eps
                is_new_link = (
                    is_local
                    & (reachability <= eps)
                    & (roots[:, None] != roots[neighbour_idx])
                )
                roots = link_finder.complete(
                    union_sets(
                        roots, np.nonzero(is_new_link)[0], neighbour_idx[is_new_link]
                    ),
                    is_core,
                    eps,
                )
                labels[:, run] = np.where(is_core, sites["id"][roots], _NO_LABEL)
        yield sites | {"labels": labels}

    schema = (
        "tile int, id bigint, x array<double>, weight bigint, "
        "neighbours array<bigint>, distances array<double>, labels array<bigint>"
    )
    return map_groups(
        neighbourhoods.lists.drop("tiles"),
        "tile",
        neighbourhoods.tiling.size,
        label_tile,
        schema,
    )


def _search_radii_by_pass(neighbourhoods: Neighbourhoods) -> list[Column]:
    """Return the cross-tile search radius for each pass. The last pass is bounded only by ``eps``."""
    if neighbourhoods.tiling.size == 1:
        return []
    boundary_radii = (
        [element_at("distances", -1)]
        if neighbourhoods.site_count > SEAM_PASS_SITES
        else []
    )
    return [*boundary_radii, lit(math.inf)]


def _route_cores_to_tiles(
    cores: Block, tiles: Block, radii: np.ndarray
) -> Iterator[Block]:
    """Replicate a tile's core points to each of ``tiles`` that is in range and contains a smaller label."""
    x, labels = cores["x"], cores["labels"]
    is_core = labels < _NO_LABEL
    sq_radii = np.where(
        is_core,
        np.minimum(radii, cores["reach"][:, None]) ** 2 * (1 + ROUNDING_MARGIN),
        -1,
    )
    max_labels = labels.max(axis=0, where=is_core, initial=-_NO_LABEL)
    tile_sq_dists = squared_box_distance(
        tiles["low"], tiles["high"], x.min(axis=0), x.max(axis=0)
    )
    is_candidate = (tile_sq_dists[:, None] <= sq_radii.max(axis=0)) & (
        tiles["smallest"] < max_labels
    )
    for index in np.flatnonzero(is_candidate.any(axis=1)):
        point_sq_dists = squared_box_distance(
            x, x, tiles["low"][index], tiles["high"][index]
        )
        should_replicate = (point_sq_dists[:, None] <= sq_radii) & (
            labels > tiles["smallest"][index]
        )
        replicas = take(
            {"x": x, "labels": np.where(should_replicate, labels, _NO_LABEL)},
            should_replicate.any(axis=1),
        )
        yield replicas | {"tile": tiles["other"][index]}


def _find_cross_tile_links(
    neighbourhoods: Neighbourhoods,
    sites_df: DataFrame,
    radii: np.ndarray,
    reach: Column,
) -> DataFrame:
    """Find label pairs to merge by searching the tiles within both a core point's radius and its ``reach``."""
    tiling = neighbourhoods.tiling
    cores_df = sites_df.filter(array_min("labels") < _NO_LABEL).select(
        "tile", "x", "labels", reach.alias("reach")
    )
    tile_bounds_df = cores_df.groupBy(col("tile").alias("other")).agg(
        unrolled_array("min(x[{i}])", range(neighbourhoods.dims)).alias("low"),
        unrolled_array("max(x[{i}])", range(neighbourhoods.dims)).alias("high"),
        unrolled_array("min(labels[{i}])", range(len(radii))).alias("smallest"),
        least(F.max("reach"), lit(radii.max())).alias("reach"),
    )

    def find_nearby_tiles(boxes: Block) -> Iterator[Block]:
        for batch in (
            take(boxes, rows)
            for rows in chunk_slices(len(boxes["other"]), GROUPS_PER_BATCH)
        ):
            centres = (batch["low"] + batch["high"]) / 2
            half_diagonals = EUCLIDEAN.distances(batch["low"], batch["high"]) / 2
            rows, tiles = tiling.touched(centres, half_diagonals + batch["reach"])
            yield take(
                {"tile": batch["other"][rows], "other": tiles},
                tiles != batch["other"][rows],
            )

    def replicate_cores(
        _: int, local_cores: Block, nearby_tiles: Iterator[Block]
    ) -> Iterator[Block]:
        for tiles in nearby_tiles:
            yield from _route_cores_to_tiles(local_cores, tiles, radii)

    def find_links(
        _: int, local_cores: Block, replicas: Iterator[Block]
    ) -> Iterator[Block]:
        for block in replicas:
            link_finder = _LinkFinder(np.vstack([local_cores["x"], block["x"]]))
            for run in np.flatnonzero((block["labels"] < _NO_LABEL).any(axis=0)):
                labels = np.concatenate(
                    [local_cores["labels"][:, run], block["labels"][:, run]]
                )
                _, first_idx, inverse_idx = np.unique(
                    labels, return_index=True, return_inverse=True
                )
                roots = link_finder.complete(
                    first_idx[inverse_idx], labels < _NO_LABEL, radii[run]
                )
                merged_idx = first_idx[roots[first_idx] != first_idx]
                yield {
                    "run": run,
                    "a": labels[merged_idx],
                    "b": labels[roots[merged_idx]],
                }

    nearby_tiles_df = map_blocks(
        tile_bounds_df, find_nearby_tiles, "tile int, other int"
    ).join(tile_bounds_df.drop("reach"), "other")
    replica_schema = "tile int, x array<double>, labels array<bigint>"
    replicas_df = map_groups(
        cores_df, "tile", tiling.size, replicate_cores, replica_schema, nearby_tiles_df
    )
    return map_groups(
        cores_df.drop("reach"),
        "tile",
        tiling.size,
        find_links,
        "run int, a bigint, b bigint",
        replicas_df,
    )


def _label_border_points(sites_df: DataFrame, radii: np.ndarray) -> DataFrame:
    """Assign each non-core site the smallest label among its neighbours within the radius."""
    runs = range(len(radii))
    max_border_radius = array_max(
        unrolled_array(f"IF(labels[{{i}}] = {_NO_LABEL}, radii[{{i}}], NULL)", runs)
    )
    neighbour_pairs_df = (
        sites_df.withColumn("radii", array_literal(radii, "double"))
        .filter(array_max("labels") == _NO_LABEL)
        .select(
            col("id").alias("asker"),
            "radii",
            "neighbours",
            "distances",
            max_border_radius.alias("widest"),
        )
        .select(
            "asker",
            "radii",
            "widest",
            inline(arrays_zip("neighbours", "distances")).alias("id", "distance"),
        )
        .filter("distance <= widest AND id != asker")
    )
    neighbour_labels_df = (
        neighbour_pairs_df.join(sites_df.select("id", "labels"), "id")
        .groupBy(col("asker").alias("id"))
        .agg(
            unrolled_array(
                "min(IF(distance <= radii[{i}], labels[{i}], NULL))", runs
            ).alias("offers")
        )
    )
    return sites_df.join(neighbour_labels_df, "id", "left").select(
        "id",
        "x",
        "weight",
        unrolled_array(f"labels[{{i}}] < {_NO_LABEL}", runs).alias("is_core"),
        unrolled_array("least(labels[{i}], offers[{i}])", runs).alias("labels"),
    )


class DbscanClustering:
    """Runs DBSCAN for each parameter setting. Results are only valid while ``neighbourhoods`` is open."""

    def __init__(
        self, neighbourhoods: Neighbourhoods, settings: Sequence[DbscanParams]
    ):
        self.hoods = neighbourhoods
        self.settings = [DbscanParams(*setting) for setting in settings]
        for eps, min_samples in self.settings:
            if not (0 <= eps < math.inf and 1 <= min_samples <= neighbourhoods.k):
                raise ValueError(
                    f"need a finite eps >= 0 and min_samples from 1 to {neighbourhoods.k}"
                )
        radii = np.array([setting.eps for setting in self.settings], dtype=float)
        with ScratchSpace() as scratch:
            sites_df = scratch.table(
                _label_cores_within_tiles(neighbourhoods, self.settings)
            )
            for search_radius in _search_radii_by_pass(neighbourhoods):
                links_df = _find_cross_tile_links(
                    neighbourhoods, sites_df, radii, search_radius
                )
                sites_df = scratch.cache(
                    relabel(sites_df, connected_components(links_df, scratch))
                )
            self._sites = neighbourhoods.table(_label_border_points(sites_df, radii))

    def outcomes(self) -> list[DbscanSummary]:
        """Return summary statistics for each parameter setting."""
        label, weight = col("label"), col("weight")
        counts_df = (
            self._sites.select(
                "id", "weight", "is_core", posexplode("labels").alias("run", "label")
            )
            .groupBy("run")
            .agg(
                count_if(label == col("id")),
                F.sum(when(get("is_core", "run"), weight).otherwise(0)),
                F.sum(when(label == _NO_LABEL, weight).otherwise(0)),
            )
        )
        summaries = {
            run: DbscanSummary(
                n_clusters, n_core, n_noise, n_noise / self.hoods.row_count
            )
            for run, n_clusters, n_core, n_noise in counts_df.collect()
        }
        return [
            summaries.get(run, DbscanSummary()) for run in range(len(self.settings))
        ]

    def labelled(self, runs: Sequence[int] | None = None) -> DataFrame:
        """Return each row's ``id`` and ``x``, with ``labels`` and ``is_core`` for the settings indexed by ``runs``.

        Clusters are numbered from 0 in order of their smallest core point id. A non-core row is assigned to
        the lowest-numbered cluster with a core point within ``eps``, or labelled as noise if there is none.
        """
        runs = range(len(self.settings)) if runs is None else runs
        selected_df = self._sites.select(
            "id",
            "x",
            unrolled_array("labels[{i}]", runs).alias("labels"),
            unrolled_array("is_core[{i}]", runs).alias("is_core"),
        )
        roots_df = (
            selected_df.select("id", posexplode("labels").alias("run", "node"))
            .filter("node = id")
            .drop("id")
        )
        ranked_df = add_row_number(
            roots_df, ["node"], "place", within=["run"], at_most=self.hoods.site_count
        )
        relabelled_df = relabel(
            selected_df,
            ranked_df.select("run", "node", (col("place") - 1).alias("label")),
        )
        final_labels = unrolled_array(
            f"int(IF(labels[{{i}}] = {_NO_LABEL}, {NOISE}, labels[{{i}}]))",
            range(len(runs)),
        )
        return self.hoods.to_rows(relabelled_df.withColumn("labels", final_labels))


def find_closest_cluster_count(
    summaries: Sequence[DbscanSummary], n_clusters: int
) -> int:
    """Return the index of the first summary whose cluster count is closest to ``n_clusters``."""
    return min(
        range(len(summaries)),
        key=lambda run: abs(summaries[run].n_clusters - n_clusters),
    )


def select_run(labelled: DataFrame, id_column: str, run_index: int = 0) -> DataFrame:
    """Select the id column, ``cluster_no`` and ``is_core`` for one run of a labelled DataFrame."""
    return labelled.select(
        col("id").alias(id_column),
        get("labels", run_index).alias("cluster_no"),
        get("is_core", run_index).alias("is_core"),
    )


def dbscan(
    df: DataFrame, id_column: str, columns: Sequence[str], eps: float, min_samples: int
) -> DataFrame:
    """Run DBSCAN and return the id column, ``cluster_no`` and ``is_core`` for each row."""
    with Neighbourhoods(df, id_column, columns, min_samples) as neighbourhoods:
        return materialize(
            select_run(
                DbscanClustering(
                    neighbourhoods, [DbscanParams(eps, min_samples)]
                ).labelled(),
                id_column,
            )
        )
