"""Brute-force reference implementations based on each algorithm's definition. They share no code with the library."""

from __future__ import annotations

import csv
import io
import json
import math
import re

import numpy as np

MISSING_TOKENS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}


def number(text) -> float | None:
    if isinstance(text, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def numbers(cells) -> np.ndarray:
    return np.array([[number(cell) for cell in row] for row in cells], dtype=float)


def filled(x: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(x), np.nanmedian(x, axis=0), x)


def cap_outliers(x: np.ndarray, clip_zero_iqr: bool = False) -> np.ndarray:
    q1, q3 = np.quantile(x, [0.25, 0.75], axis=0)
    return np.where(
        (q3 > q1) | clip_zero_iqr,
        np.clip(x, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
        x,
    )


def standardized(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = x if reference is None else reference
    has_variance = np.ptp(reference, axis=0) > 0
    return (
        x - np.where(has_variance, reference.mean(axis=0), reference[0])
    ) / np.where(has_variance, reference.std(axis=0), 1)


def robust_scale(x: np.ndarray) -> np.ndarray:
    q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    return (x - median) / np.where(q3 > q1, q3 - q1, 1)


def principal_axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors as rows (largest-magnitude entry positive) and explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(x, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return axes * signs[:, None], singular_values**2 / (singular_values**2).sum()


def pca_scores(
    x: np.ndarray, target_variance: float, min_k: int = 1, max_k: int = 99
) -> np.ndarray:
    axes, variance_ratios = principal_axes(standardized(x))
    return (
        standardized(x)
        @ axes[
            : min(
                max(
                    np.argmax(np.cumsum(variance_ratios) >= target_variance) + 1, min_k
                ),
                max_k,
            )
        ].T
    )


def parse_sheet(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Parse a CSV file into a header and records. Lone carriage returns are data, so they are masked while parsing."""
    text = re.sub("\r(?!\n)", "␀", content.decode("latin-1"))
    rows = [
        [field.replace("␀", "\r") for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_sheet_records(content: bytes, columns) -> list[tuple[int, str, dict]]:
    """Return each record's number, status and values for the ``columns`` present in the file."""

    def normalize_name(name: str) -> str:
        return re.sub("[^A-Za-z0-9]", "", name).lower()

    header, rows = parse_sheet(content)
    keys = list(map(normalize_name, header))
    records = []
    for record_no, row in enumerate(rows, 1):
        fields = [None if field in MISSING_TOKENS else field for field in row] + [
            None
        ] * len(header)
        non_null_count = sum(field is not None for field in fields)
        status = (
            "too_long"
            if len(row) > len(header)
            else "sparse" if non_null_count < 5 else "kept"
        )
        cells = {
            name: fields[keys.index(normalize_name(name))]
            for name in columns
            if normalize_name(name) in keys
        }
        records.append((record_no, status, cells))
    return records


def validate_request(
    body: str | None, keys
) -> tuple[str | None, list[str], list[float]]:
    """Validate a JSON request body and return the error message, missing keys and parsed values."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        record = json.loads(
            body, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return "Malformed body", [], []
    if missing_keys := [key for key in keys if key not in record]:
        return "Missing parameters", missing_keys, []
    invalid_keys = [key for key in keys if number(record[key]) is None]
    if {"Min Temperature", "Max Temperature"} & set(invalid_keys):
        return "Invalid temperature values", [], []
    return (
        (f"Problem with feature {invalid_keys[0]}", [], [])
        if invalid_keys
        else (None, [], [number(record[key]) for key in keys])
    )


def gaps(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    right = left if right is None else right
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T)))


def manhattan_distances(x: np.ndarray) -> np.ndarray:
    return sum(np.abs(column[:, None] - column) for column in x.T)


def neighbours(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's k nearest neighbours and their distances, with the row itself first and ties broken by index."""
    distances = gaps(x)
    indices = np.argsort(distances - np.eye(len(x)), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, 1)


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label the connected components of an adjacency matrix in order of their lowest node index."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start])
        label = labels.max() + 1
        while len(frontier := frontier[labels[frontier] < 0]):
            labels[frontier] = label
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0))
    return labels


def dbscan(
    distances: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = distances <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.where(
        adjacency[:, is_core],
        components(adjacency[is_core][:, is_core]),
        len(adjacency),
    ).min(axis=1, initial=len(adjacency))
    return np.where(labels < len(adjacency), labels, -1), is_core


def hdbscan(
    x: np.ndarray,
    min_cluster_size: int,
    min_samples: int,
    selection_epsilon=0.0,
    metric=gaps,
) -> tuple[np.ndarray, ...]:
    """Return labels, membership strengths and outlier scores by cutting minimum spanning tree edges, longest first."""
    reachability = metric(x)
    core_distances = np.sort(reachability, axis=1)[:, min(min_samples, len(x) - 1)]
    reachability = np.maximum(
        reachability, np.maximum.outer(core_distances, core_distances)
    )
    order, min_distances, edge_weights = [0], reachability[0].copy(), [0.0]
    for _ in range(len(x) - 1):
        min_distances[order] = np.inf
        order.append(int(min_distances.argmin()))
        edge_weights.append(min_distances.min())
        min_distances = np.minimum(min_distances, reachability[order[-1]])
    # In the visit order of Prim's algorithm, every single-linkage cluster is a contiguous range of rows.
    order, edge_weights = np.array(order), np.array(edge_weights)
    edge_weights = np.maximum(edge_weights, edge_weights[edge_weights > 0].min())
    lambdas = np.zeros(len(x))
    last_cluster = np.zeros(len(x), dtype=int)
    clusters = [{"rows": np.arange(len(x)), "born": 0.0, "children": []}]
    for cluster_id, cluster in enumerate(clusters):
        large_parts, cluster["stability"] = [cluster["rows"]], 0.0
        while len(large_parts) == 1:
            rows = large_parts[0]
            max_weight = edge_weights[rows[1:]].max()
            parts = np.split(
                rows, np.flatnonzero(edge_weights[rows[1:]] == max_weight) + 1
            )
            large_parts, cluster["end"] = [
                part for part in parts if len(part) >= min_cluster_size
            ], 1 / max_weight
            lambdas[order[rows]], last_cluster[order[rows]] = cluster["end"], cluster_id
            n_removed = len(rows) - (
                len(large_parts[0]) if len(large_parts) == 1 else 0
            )
            cluster["stability"] += n_removed * (cluster["end"] - cluster["born"])
        cluster["children"] = [
            {
                "rows": part,
                "born": 1 / max_weight,
                "gap": max_weight,
                "parent": cluster_id,
            }
            for part in large_parts
        ]
        clusters += cluster["children"]
    for cluster in reversed(clusters):
        child_stability = sum(child["best"] for child in cluster["children"])
        is_selected = (
            cluster["stability"] >= child_stability and cluster is not clusters[0]
        )
        cluster["best"] = max(child_stability, cluster["stability"])
        cluster["chosen"] = (
            [cluster]
            if is_selected
            else [node for child in cluster["children"] for node in child["chosen"]]
        )
        cluster["peak"] = max(
            [cluster["end"], *(child["peak"] for child in cluster["children"])]
        )
    merged = {}
    for cluster in clusters[0]["chosen"]:
        while cluster["gap"] < selection_epsilon and cluster["parent"] > 0:
            cluster = clusters[cluster["parent"]]
        merged[frozenset(cluster["rows"])] = cluster
    outermost = [
        cluster
        for rows, cluster in merged.items()
        if not any(rows < other for other in merged)
    ]
    labels = np.full(len(x), -1)
    strengths = np.zeros(len(x))
    for label, cluster in enumerate(
        sorted(outermost, key=lambda node: order[node["rows"]].min())
    ):
        rows = order[cluster["rows"]]
        labels[rows], strengths[rows] = label, np.minimum(
            lambdas[rows] / cluster["end"], 1
        )
    return (
        labels,
        strengths,
        1 - lambdas / np.array([cluster["peak"] for cluster in clusters])[last_cluster],
    )


def adjusted_rand(left, right) -> float:
    def count_pairs(*labelings) -> float:
        counts = np.unique(np.column_stack(labelings), axis=0, return_counts=True)[1]
        return float((counts * (counts - 1)).sum() / 2)

    expected = count_pairs(left) * count_pairs(right) / math.comb(len(left), 2)
    maximum = (count_pairs(left) + count_pairs(right)) / 2
    return (
        1.0
        if maximum == expected
        else (count_pairs(left, right) - expected) / (maximum - expected)
    )


def cluster_means(x: np.ndarray, labels) -> np.ndarray:
    return np.array(
        [x[np.asarray(labels) == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_cluster_sum_of_squares(x: np.ndarray, labels) -> float:
    return float(
        (
            (x - cluster_means(x, labels)[np.unique(labels, return_inverse=True)[1]])
            ** 2
        ).sum()
    )


def lloyd(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centres, labels = centres.copy(), None
    while not np.array_equal(labels, labels := gaps(x, centres).argmin(axis=1)):
        centres[np.unique(labels)] = cluster_means(x, labels)
    return centres, labels


def kmeans(x: np.ndarray, k: int, n_init: int = 10, seed: int = 0) -> np.ndarray:
    """Return the labels with the lowest inertia across ``n_init`` k-means++ runs."""
    rng, runs = np.random.default_rng(seed), []
    for _ in range(n_init):
        centre_indices = [rng.integers(len(x))]
        while len(centre_indices) < k:
            weights = gaps(x, x[centre_indices]).min(axis=1) ** 2
            centre_indices.append(rng.choice(len(x), p=weights / weights.sum()))
        runs.append(lloyd(x, x[centre_indices])[1])
    return min(runs, key=lambda labels: within_cluster_sum_of_squares(x, labels))


def ward_heights(x: np.ndarray) -> np.ndarray:
    """Return all Ward merge heights in reverse merge order, using the Lance-Williams update."""
    cost = gaps(x) ** 2 + np.diag(np.full(len(x), np.inf))
    sizes = np.ones(len(x))
    heights = []
    for _ in range(len(x) - 1):
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        heights.append(math.sqrt(cost[a, b]))
        merged = (
            (sizes[a] + sizes) * cost[a]
            + (sizes[b] + sizes) * cost[b]
            - sizes * cost[a, b]
        )
        cost[a] = cost[:, a] = merged / (sizes[a] + sizes[b] + sizes)
        cost[b] = cost[:, b] = np.inf
        sizes[a] += sizes[b]
    return np.array(heights[::-1])


def ward_heights_nn_chain(x: np.ndarray) -> np.ndarray:
    """Compute ``ward_heights`` for larger inputs using the nearest-neighbour chain algorithm."""
    centroids = x.T.copy()
    sizes = np.ones(len(x))
    inactive_penalty = np.zeros(len(x))
    chain = []
    heights = []
    while len(heights) < len(x) - 1:
        chain = chain or [int(inactive_penalty.argmin())]
        current = chain[-1]
        costs = ((centroids - centroids[:, current, None]) ** 2).sum(axis=0) / (
            1 / sizes + 1 / sizes[current]
        ) + inactive_penalty
        costs[current] = np.inf
        if len(chain) < 2 or costs[chain[-2]] > costs.min():
            chain.append(int(costs.argmin()))
            continue
        *chain, neighbour, _ = chain
        heights.append(math.sqrt(2 * costs[neighbour]))
        sizes[neighbour], inactive_penalty[current] = (
            sizes[neighbour] + sizes[current],
            np.inf,
        )
        centroids[:, neighbour] += (
            (centroids[:, current] - centroids[:, neighbour])
            * sizes[current]
            / sizes[neighbour]
        )
    return np.sort(heights)[::-1]


def memberships(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_distances = gaps(x, centres) ** 2
    on_centre = (sq_distances == 0).any(axis=1, keepdims=True)
    weights = np.where(
        on_centre, sq_distances == 0, 1 / np.where(sq_distances == 0, 1, sq_distances)
    )
    return weights / weights.sum(axis=1, keepdims=True)


def fuzzy_centres(x: np.ndarray, membership: np.ndarray) -> np.ndarray:
    return (membership**2).T @ x / (membership**2).sum(axis=0)[:, None]


def fuzzy_cmeans(
    x: np.ndarray, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, int]:
    membership = memberships(x, centres)
    change = np.inf
    iterations = 0
    while change >= tolerance:
        centres = fuzzy_centres(x, membership)
        previous = membership
        membership = memberships(x, centres)
        iterations = iterations + 1
        change = np.linalg.norm(membership - previous)
    return centres, membership, iterations


def posterior(
    x: np.ndarray, weights, means, covariances
) -> tuple[np.ndarray, np.ndarray]:
    """Return posterior probabilities and log densities under a Gaussian mixture."""
    log_joint = []
    for weight, mean, covariance in zip(weights, means, covariances):
        covariance = np.reshape(covariance, (len(mean), len(mean)))
        sq_mahalanobis = ((x - mean) * np.linalg.solve(covariance, (x - mean).T).T).sum(
            axis=1
        )
        log_joint.append(
            math.log(weight)
            - (sq_mahalanobis + np.linalg.slogdet(2 * math.pi * covariance)[1]) / 2
        )
    log_density = np.logaddexp.reduce(log_joint)
    return np.exp(log_joint - log_density).T, log_density


def estimate_mixture_params(x: np.ndarray, probabilities: np.ndarray) -> tuple:
    means = [np.average(x, axis=0, weights=column) for column in probabilities.T]
    covariances = [
        np.cov(x.T, aweights=column, bias=True) + 1e-6 * np.eye(x.shape[1])
        for column in probabilities.T
    ]
    return probabilities.mean(axis=0), means, covariances


def best_mean_log_density(x: np.ndarray, k: int, n_init: int = 5) -> float:
    results = []
    for seed in range(n_init):
        probabilities = np.eye(k)[kmeans(x, k, 1, seed)]
        previous = -np.inf
        mean = -1e300
        while mean - previous > 1e-3:
            probabilities, log_density = posterior(
                x, *estimate_mixture_params(x, probabilities)
            )
            previous, mean = mean, log_density.mean()
        results.append(mean)
    return max(results)


def silhouette_samples(x: np.ndarray, labels) -> np.ndarray:
    """Return the silhouette coefficient of each row, excluding noise."""
    x = x[np.asarray(labels) >= 0]
    labels = np.asarray(labels)[np.asarray(labels) >= 0]
    is_member = labels[:, None] == np.unique(labels)
    sums = gaps(x) @ is_member
    sizes = is_member.sum(axis=0)
    intra_dist = sums[is_member] / np.maximum(is_member @ sizes - 1, 1)
    inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        is_member @ sizes > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def cluster_validity_scores(x: np.ndarray, labels) -> tuple[float, float, float]:
    """Return the silhouette, Calinski-Harabasz and Davies-Bouldin scores, excluding noise; NaN where undefined."""
    x, labels = x[np.asarray(labels) >= 0], np.asarray(labels)[np.asarray(labels) >= 0]
    k = len(np.unique(labels))
    if k < 2:
        return np.nan, np.nan, np.nan
    means = cluster_means(x, labels)
    wcss = within_cluster_sum_of_squares(x, labels)
    radii = np.array(
        [
            gaps(x[labels == label], mean[None]).mean()
            for label, mean in zip(np.unique(labels), means)
        ]
    )
    centroid_distances = gaps(means) + np.diag(np.full(k, np.inf))
    calinski = (
        (within_cluster_sum_of_squares(x, labels * 0) - wcss)
        / (k - 1)
        / (wcss / (len(x) - k))
        if wcss
        else np.nan
    )
    davies = (
        (np.add.outer(radii, radii) / centroid_distances).max(axis=1).mean()
        if centroid_distances.all()
        else np.nan
    )
    return silhouette_samples(x, labels).mean(), calinski, davies


def affinity_matrix(x: np.ndarray) -> np.ndarray:
    knn_graph = np.zeros((len(x), len(x)))
    np.put_along_axis(knn_graph, neighbours(x, 10)[0][:, 1:], 0.5, axis=1)
    return knn_graph + knn_graph.T


def laplacian_eigenvectors(affinity: np.ndarray) -> np.ndarray:
    scale = 1 / np.sqrt(affinity.sum(axis=1))
    return (
        np.linalg.eigh(np.eye(len(scale)) - affinity * scale * scale[:, None])[1]
        * scale[:, None]
    )


def normalised_cut(affinity: np.ndarray, labels) -> float:
    cluster_masks = (np.asarray(labels) == label for label in np.unique(labels))
    return sum(
        affinity[mask][:, ~mask].sum() / affinity[mask].sum() for mask in cluster_masks
    )


def trustworthiness(x: np.ndarray, embedding: np.ndarray, k: int = 10) -> float:
    ranks = np.argsort(neighbours(x, len(x))[0], axis=1)
    neighbour_ranks = np.take_along_axis(
        ranks, neighbours(embedding, k + 1)[0][:, 1:], 1
    )
    return 1 - 2 * np.maximum(neighbour_ranks - k, 0).sum() / (
        len(x) * k * (2 * len(x) - 3 * k - 1)
    )


def train_online_som(x: np.ndarray, grid_size: int, steps: int = 10_000) -> np.ndarray:
    """Train a self-organizing map one row at a time and return its node weights."""
    grid_coords = np.indices((grid_size, grid_size)).reshape(2, -1).T
    weights = (
        x.mean(axis=0)
        + (grid_coords / (grid_size - 1) * 2 - 1)
        @ principal_axes(x - x.mean(axis=0))[0][:2]
    )
    sq_grid_distances = gaps(grid_coords) ** 2
    for step, row in enumerate(
        x[np.random.default_rng(0).integers(len(x), size=steps)]
    ):
        decay = 1 + 2 * step / steps
        neighbourhood = np.exp(
            -sq_grid_distances[((weights - row) ** 2).sum(axis=1).argmin()]
            / (2 * (1.5 / decay) ** 2)
        )
        weights += 0.5 / decay * neighbourhood[:, None] * (row - weights)
    return weights


def isolation_scores(x: np.ndarray, n_trees: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(x))

    def average_path_length(count: int) -> float:
        return (
            2 * (math.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count
            if count > 2
            else count - 1
        )

    def add_path_lengths(sample: np.ndarray, rows: np.ndarray, depth: int) -> None:
        candidate_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(candidate_features):
            path_lengths[rows] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(candidate_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for is_left in (True, False):
            add_path_lengths(
                sample[(sample[:, feature] <= threshold) == is_left],
                rows[(x[rows, feature] <= threshold) == is_left],
                depth + 1,
            )

    path_lengths = np.zeros(len(x))
    for _ in range(n_trees):
        add_path_lengths(
            x[rng.choice(len(x), sample_size, replace=False)], np.arange(len(x)), 0
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def kraskov(x: np.ndarray, y: np.ndarray, seed: int, k: int = 3) -> float:
    rng = np.random.default_rng(seed)
    jittered = (
        values / values.std() + 1e-10 * rng.normal(size=len(values))
        for values in (x, y)
    )
    return kraskov_without_ties(*jittered, k)


def kraskov_without_ties(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    distances = [gaps(values[:, None]) for values in (x, y)]
    radius = np.sort(np.maximum(*distances), axis=1)[:, k, None]
    digamma = np.append(
        np.nan, np.cumsum([-np.euler_gamma, *(1 / np.arange(1, len(x)))])
    )
    return max(
        0,
        digamma[k]
        + digamma[len(x)]
        - sum(
            digamma[(marginal < radius).sum(axis=1)].mean() for marginal in distances
        ),
    )


def regression_tree(
    x: np.ndarray, y: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, int]:
    """Return each feature's squared error reduction and the leaf count of a fully grown tree. Ties break at random."""
    gains = np.zeros(x.shape[1])
    n_leaves = 0
    nodes = [np.arange(len(y))]
    for rows in nodes:
        order = np.argsort(x[rows], axis=0)
        values = np.take_along_axis(x[rows], order, 0)
        n_left = np.arange(1, len(rows))[:, None]
        if np.ptp(y[rows]) == 0 or (values[0] == values[-1]).all():
            n_leaves += 1
            continue
        sums = np.cumsum((y[rows] - y[rows].mean())[order], axis=0)[:-1]
        split_gains = np.where(
            values[:-1] < values[1:],
            sums**2 / n_left + sums**2 / (len(rows) - n_left),
            -1,
        )
        split_index, feature = rng.choice(
            np.argwhere(split_gains >= split_gains.max() * (1 - 1e-9))
        )
        gains[feature] += split_gains[split_index, feature]
        nodes += np.split(rows[order[:, feature]], [split_index + 1])
    return gains, n_leaves
