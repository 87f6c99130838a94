"""Exact and estimated silhouette scores using (non-squared) Euclidean distance.

The exact score needs all pairwise distances, so its cost is quadratic. The estimate is linear: every row
gets a proxy score from the cluster means and variances, and a sample of rows (the probes) is scored exactly
against all rows to correct the proxy's bias. The tuning and comparison jobs use the estimate.

A row's mean distance to a cluster is bounded below by its distance to the centroid and above by its root
mean squared distance. These bounds leave only a few candidates for the nearest cluster, and distances are
summed for those candidates only.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from shoalkit.functions.arrays import (
    chunk_slices,
    fast_squared_distances,
    positions,
    concat_ranges,
    uniform_from_ids,
)
from shoalkit.functions.blocks import (
    Block,
    concat_blocks,
    fetch,
    fold,
    map_groups,
    sort_by,
    take,
    to_block,
)
from shoalkit.operators.joins import union_all
from shoalkit.operators.points import SEED, first_by_priority
from shoalkit.operators.validity.clusters import cluster_moments
from shoalkit.runtime import (
    MIN_TASK_ROWS,
    ScratchSpace,
    cores,
    materialize,
    partition_sizes,
    repartition_if_skewed,
    run_concurrently,
)

# Initial sample size for an estimate. Labelings with at most twice this many rows are scored exactly.
PROBES = 1024
TARGET_STANDARD_ERROR = 0.002
# Maximum number of clusters sent to the tasks. Above this, the estimate scans the cluster table instead, and
# the exact score processes the clusters in several passes.
MAX_KNOWN_CLUSTERS = 100_000
# Labelings with more clusters than this skip proxy scores and compensate with a larger sample.
MAX_PROXY_CLUSTERS = 4096
EXACT_BLOCK_ROWS = 32_768
_PACKED_DTYPES = {
    "id": np.int64,
    "weight": np.int64,
    "x": np.float64,
    "labels": np.int32,
}


@dataclass(frozen=True)
class SilhouetteEstimate:
    """A labeling's mean silhouette (None with fewer than two clusters). A standard error of 0 means it is exact."""

    n_points: int = 0
    n_clusters: int = 0
    value: float | None = None
    std_error: float | None = None

    def report(self, name: str = "silhouette") -> dict[str, float | None]:
        """Return the value and its standard error as report fields."""
        return {name: self.value, f"{name}_std_error": self.std_error}


# Applies a summary function to the blocks of a cluster table and merges the results, as ``fold`` does.
ClusterScan = Callable[[Callable, Callable], object]


def _cluster_key(labeling: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Pack (labeling, cluster) into a sortable int64 key, which is negative for excluded rows."""
    return labeling.astype(np.int64) << 32 | cluster


def _squared_distances_to_centroids(
    probes: Block, clusters: Block
) -> Iterator[tuple[int, np.ndarray, Block, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (labeling, probe indices, clusters, squared distances, own-cluster mask)."""
    for labeling in np.unique(clusters["labeling"]):
        moments = take(clusters, clusters["labeling"] == labeling)
        valid_idx = np.flatnonzero(probes["labels"][:, labeling] >= 0)
        for probe_idx in (
            valid_idx[chunk]
            for chunk in chunk_slices(len(valid_idx), 1 + 2**18 // len(moments["size"]))
        ):
            sq_dists = np.maximum(
                fast_squared_distances(probes["x"][probe_idx], moments["mean"]), 0
            )
            yield labeling, probe_idx, moments, sq_dists, probes["labels"][
                probe_idx, labeling, None
            ] == moments["cluster"]


def _find_candidate_pairs(probes: Block, scan_clusters: ClusterScan) -> Block:
    """Pair each ``probe`` with its own cluster and its nearest-cluster candidates, sorted by ``key``."""

    def compute_upper_bounds(clusters: Block) -> np.ndarray:
        upper_bounds = np.full(probes["labels"].shape, np.inf)
        for (
            labeling,
            probe_idx,
            moments,
            sq_dists,
            is_own,
        ) in _squared_distances_to_centroids(probes, clusters):
            upper_bounds[probe_idx, labeling] = np.where(
                is_own, np.inf, sq_dists + moments["variance"]
            ).min(axis=1)
        return upper_bounds

    upper_bounds = scan_clusters(compute_upper_bounds, np.minimum) * (1 + 1e-6)

    def filter_candidates(clusters: Block) -> list[Block]:
        candidates = []
        for (
            labeling,
            probe_idx,
            moments,
            sq_dists,
            is_own,
        ) in _squared_distances_to_centroids(probes, clusters):
            i, j = np.nonzero(
                is_own | (sq_dists <= upper_bounds[probe_idx, labeling, None])
            )
            cluster_fields = take(
                {name: moments[name] for name in ("labeling", "cluster", "size")}, j
            )
            candidates.append(
                cluster_fields | {"probe": probe_idx[i], "is_own": is_own[i, j]}
            )
        return candidates

    pairs = concat_blocks(scan_clusters(filter_candidates, operator.add))
    return pairs and sort_by(
        pairs | {"key": _cluster_key(pairs["labeling"], pairs["cluster"])}, "key"
    )


def _weighted_distances(
    weights: np.ndarray, x: np.ndarray, probe_x: np.ndarray
) -> np.ndarray:
    """Multiply ``weights`` by the distance matrix from ``x`` to the probes, in chunks that fit in the CPU cache."""
    totals = np.empty((len(weights), len(probe_x)))
    for chunk in chunk_slices(len(probe_x), 256):
        sq_dists = fast_squared_distances(x, probe_x[chunk])
        totals[:, chunk] = weights @ np.sqrt(
            np.maximum(sq_dists, 0, out=sq_dists), out=sq_dists
        )
    return totals


def _distance_sums(probe_x: np.ndarray, pairs: Block, rows: Block) -> np.ndarray:
    """For each (probe, cluster) pair, sum the distances from the probe to the cluster's members in ``rows``."""
    rows = take(rows, np.lexsort(rows["labels"].T))
    keys, pair_offsets, pair_counts = np.unique(
        pairs["key"], return_index=True, return_counts=True
    )
    # Per row and labeling: the index of its cluster in the keys, and whether any pair references that cluster.
    cluster_idx, is_candidate = positions(
        keys, _cluster_key(np.arange(rows["labels"].shape[1]), rows["labels"])
    )
    sums = np.zeros(len(pairs["key"]))
    for chunk in chunk_slices(len(cluster_idx), 256):
        # A chunk of sorted rows spans few clusters, so one small membership matrix covers all labelings.
        x = rows["x"][chunk]
        row_idx = np.nonzero(is_candidate[chunk])[0]
        chunk_clusters, local_idx = np.unique(
            cluster_idx[chunk][is_candidate[chunk]], return_inverse=True
        )
        membership = np.zeros((len(chunk_clusters), len(x)))
        membership[local_idx, row_idx] = rows["weight"][chunk][row_idx]

        pair_idx = concat_ranges(
            pair_offsets[chunk_clusters], pair_counts[chunk_clusters]
        )
        probe_mask = np.bincount(pairs["probe"][pair_idx], minlength=len(probe_x)) > 0
        totals = _weighted_distances(membership, x, probe_x[probe_mask])
        col_idx = (np.cumsum(probe_mask) - 1)[pairs["probe"][pair_idx]]
        sums[pair_idx] += totals[
            np.repeat(np.arange(len(chunk_clusters)), pair_counts[chunk_clusters]),
            col_idx,
        ]
    return sums


def _pack_block(block: int, rows: Block) -> Iterator[Block]:
    """Serialize each chunk of up to ``MIN_TASK_ROWS`` rows into a single row of binary columns."""
    for chunk in chunk_slices(len(rows["id"]), MIN_TASK_ROWS):
        buffers = {
            name: rows[name][chunk].astype(dtype).tobytes()
            for name, dtype in _PACKED_DTYPES.items()
        }
        yield {
            name: np.array([buffer], dtype=object) for name, buffer in buffers.items()
        } | {"own": block}


def _unpack_block(packed: Block) -> Block:
    rows = {
        name: np.frombuffer(b"".join(packed[name]), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    return rows | {
        name: rows[name].reshape(len(rows["id"]), -1) for name in ("x", "labels")
    }


def _mean_distances(packed: DataFrame, n_blocks: int, clusters: Block) -> DataFrame:
    """Compute each distinct row's mean ``distance`` to the other rows of its own and candidate nearest ``clusters``.

    The rows are ``packed`` into ``n_blocks`` blocks, and each task sums the distances between two blocks. Only
    whole blocks are shuffled, and row pairs are never materialized as DataFrame rows.
    """

    def sum_block_distances(
        _: int, probe_block: Block, row_blocks: Iterator[Block]
    ) -> Iterator[Block]:
        probes = _unpack_block(probe_block)
        if pairs := _find_candidate_pairs(
            probes, lambda summarize, _: summarize(clusters)
        ):
            probe_fields = take(
                {"id": probes["id"], "weight": probes["weight"]}, pairs["probe"]
            )
            for rows in map(_unpack_block, row_blocks):
                yield pairs | probe_fields | {
                    "total": _distance_sums(probes["x"], pairs, rows)
                }

    own_block = col("own")
    other_block = col("other")
    replicated_df = packed.withColumn(
        "other", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    probes_df = replicated_df.select(
        *_PACKED_DTYPES, (own_block * n_blocks + other_block).alias("task")
    )
    rows_df = replicated_df.select(
        *_PACKED_DTYPES, (other_block * n_blocks + own_block).alias("task")
    )
    schema = "labeling int, id bigint, weight bigint, cluster int, size bigint, is_own boolean, total double"
    n_other_rows = col("size") - col("is_own").cast("int")
    return (
        map_groups(
            probes_df, "task", n_blocks * n_blocks, sum_block_distances, schema, rows_df
        )
        .groupBy("labeling", "id", "weight", "cluster", "size", "is_own")
        .agg(try_divide(F.sum("total"), n_other_rows).alias("distance"))
    )


def exact_silhouettes(labelled: DataFrame, dims: int) -> DataFrame:
    """Compute ``n_points`` and the exact mean ``silhouette`` per ``labeling`` and ``cluster``.

    The silhouette is null if the labeling has only one cluster.
    """
    is_own, distance, inside, outside = map(
        col, ("is_own", "distance", "inside", "outside")
    )
    score = when(
        outside.isNotNull(),
        zeroifnull(try_divide(outside - inside, greatest(inside, outside))),
    )
    with ScratchSpace() as scratch:
        valid_df = scratch.cache(labelled.filter(array_max("labels") >= 0))
        moments_df = scratch.cache(
            cluster_moments(valid_df, dims).filter("cluster >= 0")
        )
        distinct_df = scratch.table(
            valid_df.groupBy("x", "labels").agg(
                F.min("id").alias("id"), F.count("*").alias("weight")
            )
        )
        count = distinct_df.count()
        min_blocks = min(
            math.ceil(math.sqrt(2 * cores(labelled.sparkSession))),
            math.ceil(count / 2048),
        )
        n_blocks = max(1, min_blocks, math.ceil(count / EXACT_BLOCK_ROWS))
        schema = ", ".join(["own int", *(f"{name} binary" for name in _PACKED_DTYPES)])
        bucketed_df = distinct_df.withColumn("own", pmod(F.hash("id"), n_blocks))
        packed = scratch.cache(
            map_groups(bucketed_df, "own", n_blocks, _pack_block, schema)
        )

        n_passes = max(1, math.ceil(moments_df.count() / MAX_KNOWN_CLUSTERS))
        batches = (
            moments_df.filter(pmod(F.hash("labeling", "cluster"), n_passes) == i)
            for i in range(n_passes)
        )
        distances_df = union_all(
            _mean_distances(packed, n_blocks, to_block(batch.toArrow()))
            for batch in batches
        )
        per_row_df = distances_df.groupBy("labeling", "id", "weight").agg(
            F.max(when(is_own, col("cluster"))).alias("cluster"),
            F.max(when(is_own, distance)).alias("inside"),
            F.min(when(~is_own, distance)).alias("outside"),
        )
        per_cluster_df = per_row_df.groupBy("labeling", "cluster").agg(
            F.sum("weight").alias("n_points"),
            (F.sum(col("weight") * score) / F.sum("weight")).alias("silhouette"),
        )
        return materialize(per_cluster_df)


def _silhouette_score(
    inside: np.ndarray, outside: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from the mean intra-cluster and nearest-cluster distances. Singleton clusters score 0."""
    return (
        (outside - inside)
        / np.maximum(np.maximum(inside, outside), 1e-300)
        * (size > 1)
    )


def _proxy_silhouettes(
    x: np.ndarray, labels: np.ndarray, clusters: Block | None
) -> np.ndarray:
    """Approximate silhouettes using root mean squared distances, which need only each cluster's mean and variance."""
    scores = np.zeros(len(x))
    for chunk in (
        chunk_slices(len(x), 1 + 2**16 // len(clusters["size"])) if clusters else ()
    ):
        sq_dists = (
            np.maximum(fast_squared_distances(clusters["mean"], x[chunk]), 0)
            + clusters["variance"][:, None]
        )
        own_idx = np.searchsorted(clusters["cluster"], labels[chunk]), np.arange(
            sq_dists.shape[1]
        )
        inside = np.sqrt(sq_dists[own_idx])
        sq_dists[own_idx] = np.inf
        scores[chunk] = _silhouette_score(
            inside, np.sqrt(sq_dists.min(axis=0)), clusters["size"][own_idx[0]]
        )
    return scores


def _sample_probes(
    labelled: DataFrame,
    sample_sizes: Mapping[int, int],
    clusters: Mapping[int, Block],
    seed: int,
) -> list:
    """Return the sum of all proxy scores and the sampled probes per labeling. Labelings share probes where possible."""

    def sample_block(block: Block) -> list:
        block = block | {"priority": uniform_from_ids(block["id"], seed)}
        samples = []
        for labeling, size in sample_sizes.items():
            labels = block["labels"][:, labeling]
            rows = take(block | {"labels": labels}, labels >= 0)
            rows["stand_in"] = _proxy_silhouettes(
                rows["x"], rows["labels"], clusters.get(labeling)
            )
            samples.append((rows["stand_in"].sum(), first_by_priority(rows, size)))
        return samples

    def merge_samples(left: list, right: list) -> list:
        pairs = zip(left, right, sample_sizes.values())
        return [
            (a[0] + b[0], first_by_priority(concat_blocks([a[1], b[1]]), size))
            for a, b, size in pairs
        ]

    return fold(labelled, sample_block, merge_samples)


def _score_probes(
    labelled: DataFrame,
    n_labelings: int,
    samples: Mapping[int, Block],
    scan_clusters: ClusterScan,
) -> list:
    """Compute the exact silhouettes of each labeling's probes, preserving their order."""
    all_probes = concat_blocks(samples.values())
    ids, first_idx = np.unique(all_probes["id"], return_index=True)
    x = all_probes["x"][first_idx]
    labels = np.full((len(ids), n_labelings), -1)
    indices = [
        (np.searchsorted(ids, rows["id"]), labeling)
        for labeling, rows in samples.items()
    ]
    for idx, rows in zip(indices, samples.values()):
        labels[idx] = rows["labels"]
    pairs = _find_candidate_pairs({"x": x, "labels": labels}, scan_clusters)
    pair_keys = {name: pairs[name] for name in ("key", "probe")}
    sums = fold(
        labelled.selectExpr("x", "labels", "1 AS weight"),
        lambda rows: _distance_sums(x, pair_keys, rows),
    )

    intra, inter = (
        take(pairs | {"sum": sums}, pairs["is_own"] == is_own)
        for is_own in (True, False)
    )
    inside, outside, size = np.full((3, *labels.shape), np.inf)
    size[intra["probe"], intra["labeling"]] = intra["size"]
    inside[intra["probe"], intra["labeling"]] = intra["sum"] / np.maximum(
        intra["size"] - 1, 1
    )
    np.minimum.at(
        outside, (inter["probe"], inter["labeling"]), inter["sum"] / inter["size"]
    )
    return [_silhouette_score(inside[idx], outside[idx], size[idx]) for idx in indices]


def _regression_estimate(
    exact: np.ndarray, proxy: np.ndarray, population_proxy_mean: float, count: int
) -> tuple[float, float]:
    """Return the regression estimate of the mean over ``count`` rows, and its standard error."""
    if len(exact) == count:
        return float(exact.mean()), 0.0
    centred = proxy - proxy.mean()
    slope = np.clip(centred @ exact / max(centred @ centred, 1e-12), 0, 2)
    variance = (
        np.var(exact - slope * centred, ddof=2) / len(exact) * (1 - len(exact) / count)
    )
    return float(exact.mean() + slope * (population_proxy_mean - proxy.mean())), max(
        math.sqrt(variance), 1e-12
    )


def _group_by_labeling(
    clusters: Block,
) -> tuple[dict[int, tuple[int, int]], dict[int, Block]]:
    """Return (row count, cluster count) per labeling, and the clusters of labelings eligible for proxy scores."""
    sizes, proxy_clusters = {}, {}
    for labeling in np.unique(clusters["labeling"]).tolist():
        moments = sort_by(take(clusters, clusters["labeling"] == labeling), "cluster")
        sizes[labeling] = int(moments["size"].sum()), len(moments["size"])
        if len(moments["size"]) <= MAX_PROXY_CLUSTERS:
            proxy_clusters[labeling] = moments
    return sizes, proxy_clusters


def estimate_silhouettes(
    labelled: DataFrame,
    n_labelings: int,
    dims: int,
    target_error: float = TARGET_STANDARD_ERROR,
    seed: int = SEED,
) -> list[SilhouetteEstimate]:
    """Estimate the mean silhouette of each labeling, with a standard error of at most ``target_error``."""
    with ScratchSpace() as scratch:
        labelled = scratch.cache(labelled)
        moments_df = cluster_moments(labelled, dims).filter("cluster >= 0")
        local_moments, labelled = run_concurrently(
            labelled.sparkSession,
            lambda: fetch(moments_df, MAX_KNOWN_CLUSTERS),
            lambda: repartition_if_skewed(labelled, partition_sizes(labelled), "id"),
        )
        if local_moments is None:
            moments_df = scratch.cache(moments_df)
            counts = (
                moments_df.groupBy("labeling")
                .agg(F.sum("size"), F.count("*"))
                .collect()
            )
            sizes, proxy_clusters = {
                labeling: (count, k) for labeling, count, k in counts
            }, {}
        else:
            sizes, proxy_clusters = _group_by_labeling(local_moments)

        def scan_clusters(summarize: Callable, merge: Callable):
            return (
                fold(moments_df, summarize, merge)
                if local_moments is None
                else summarize(local_moments)
            )

        estimates = [
            SilhouetteEstimate(*sizes.get(labeling, ()))
            for labeling in range(n_labelings)
        ]
        sample_sizes = {
            labeling: PROBES if count > 2 * PROBES else count
            for labeling, (count, k) in sizes.items()
            if k >= 2
        }
        while sample_sizes:
            # Offset the seed so that the probes are independent of the rows used to initialize the models.
            totals, probes = zip(
                *_sample_probes(labelled, sample_sizes, proxy_clusters, seed + 1000)
            )
            samples, sample_sizes = dict(zip(sample_sizes, probes)), {}
            for labeling, total, scores in zip(
                samples,
                totals,
                _score_probes(labelled, n_labelings, samples, scan_clusters),
            ):
                count, k = sizes[labeling]
                value, std_error = _regression_estimate(
                    scores, samples[labeling]["stand_in"], total / count, count
                )
                estimates[labeling] = SilhouetteEstimate(count, k, value, std_error)
                if std_error > target_error:
                    sample_sizes[labeling] = math.ceil(
                        1.3 * len(scores) * (std_error / target_error) ** 2
                    )
    return estimates
