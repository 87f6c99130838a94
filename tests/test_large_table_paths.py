"""Tests that large-table code paths give the same results, using small inputs and lowered size thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from shoalkit.functions import blocks
from shoalkit.operators import encoding, joins, ranking
from shoalkit.operators.clustering import dbscan
from shoalkit.operators.clustering.kmeans import fit_kmeans
from shoalkit.operators.clustering.mixture import fit_mixtures
from shoalkit.operators.moments import Moments, pairwise_correlation
from shoalkit.operators.neighbours import components, graph, search, tiling
from shoalkit.operators.points import CachedPoints, to_points, collect_sample
from shoalkit.operators.ranking import add_row_number, with_lag_and_lead
from shoalkit.operators.validity import silhouette
from shoalkit.runtime import ScratchSpace, create_small_df
from tests import brute_force as brute
from tests.helpers import to_sorted_pandas, make_point_table


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    for module, name, value in [
        (tiling, "TILE_ROWS", 50),
        (tiling, "MAX_TILE_ROWS", 50),
        (tiling, "MAX_DEPTH", 3),
        (tiling, "LEVELS_AT_ONCE", 1),
        (joins, "BROADCAST_ROWS", 0),
        (dbscan, "SEAM_PASS_SITES", 0),
        (blocks, "MERGE_FAN_IN", 2),
        (blocks, "ARRAY_VALUES", 100),
        (graph, "ARRAY_VALUES", 100),
        (ranking, "WINDOW_ROWS", 0),
    ]:
        monkeypatch.setattr(module, name, value)


@pytest.fixture
def few_tiles(monkeypatch):
    """Use fewer, larger tiles for inputs of a few thousand rows and algorithms with many passes."""
    monkeypatch.setattr(tiling, "TILE_ROWS", 400)
    monkeypatch.setattr(tiling, "MAX_TILE_ROWS", 400)
    monkeypatch.setattr(tiling, "LEVELS_AT_ONCE", 10)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 32)


@pytest.fixture(scope="module")
def x() -> np.ndarray:
    """Generate blobs of varying density, a grid with tied distances, a long chain and outliers.

    A third of the rows are duplicates of a single point.
    """
    rng = np.random.default_rng(3)
    parts = [
        rng.normal(size=(150, 3)) * 0.2,
        rng.normal(size=(150, 3)) * 0.7 + [5, 0, 0],
        np.indices((5, 5, 3)).reshape(3, -1).T * 0.25 + [0, 6, 0],
        np.column_stack([np.arange(80) * 0.25, np.full(80, -5), np.zeros(80)]),
        rng.uniform(-20, 20, size=(15, 3)),
        np.tile([5.0, 0.5, 0.0], (235, 1)),
    ]
    return rng.permutation(np.vstack(parts))


def _make_labelled_df(spark, x, *labelings):
    rows = zip(range(len(x)), x, np.column_stack(labelings).astype(np.int32))
    return create_small_df(
        spark, rows, "id bigint, x array<double>, labels array<int>"
    ).coalesce(3)


def test_duplicate_points_are_spread_across_tiles(spark, x):
    points = to_points(*make_point_table(spark, x))
    sizes = (
        tiling.Tiling(points, len(x)).place(points).groupBy("tile").count().collect()
    )
    assert sum(size for _, size in sizes) == len(x)
    assert max(size for _, size in sizes) <= 2 * tiling.TILE_ROWS


def test_two_level_splitting_produces_balanced_cells(spark, monkeypatch):
    monkeypatch.setattr(tiling, "MAX_DEPTH", 20)
    monkeypatch.setattr(tiling, "LEVELS_AT_ONCE", 4)
    x = np.random.default_rng(0).lognormal(size=(25_000, 3))
    tiles = tiling.Tiling(to_points(*make_point_table(spark, x)), len(x))
    assert tiles.size == tiles.tree.cells == 512
    assert np.bincount(tiles.tree.locate(x)).max() <= 1.5 * tiling.TILE_ROWS


def test_sample_is_independent_of_partitioning(spark, x):
    first, second = (
        collect_sample(to_points(*make_point_table(spark, x, partitions)), len(x), 40)[
            "id"
        ]
        for partitions in (1, 5)
    )
    assert first.tolist() == second.tolist()
    assert len(set(first)) == 40
    assert len(
        collect_sample(to_points(*make_point_table(spark, x)), len(x), 10_000)["id"]
    ) == len(x)


def test_knn_join(spark, x):
    indices, distances = brute.neighbours(x, 7)
    result = to_sorted_pandas(
        search.knn_join(*make_point_table(spark, x), k=7), "key", "place"
    )
    assert result.neighbour_id.tolist() == indices.ravel().tolist()
    assert result.distance.tolist() == distances.ravel().tolist()


def test_knn_join_with_multiple_tiles_per_partition(spark, x, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITIONS", 3)
    result = to_sorted_pandas(
        search.knn_join(*make_point_table(spark, x), k=4), "key", "place"
    )
    assert result.neighbour_id.tolist() == brute.neighbours(x, 4)[0].ravel().tolist()


def test_lost_cache_blocks_are_recomputed(spark, x):
    def unpersist_all_rdds():
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    with search.Neighbourhoods(
        *make_point_table(spark, x), k=5
    ) as neighbourhoods, CachedPoints(*make_point_table(spark, x)) as points:
        unpersist_all_rdds()
        clusters = dbscan.DbscanClustering(neighbourhoods, [(0.6, 5)])
        unpersist_all_rdds()
        labels = to_sorted_pandas(clusters.labelled(), "id").labels.str[0]
        np.testing.assert_allclose(points.moments().mean, x.mean(axis=0))
    assert labels.tolist() == brute.dbscan(brute.gaps(x), 0.6, 5)[0].tolist()


def test_radius_join(spark, x):
    result = to_sorted_pandas(
        search.radius_join(*make_point_table(spark, x), radius=0.25),
        "key",
        "neighbour_id",
    )
    assert (
        result[["key", "neighbour_id"]].values.tolist()
        == np.argwhere(brute.gaps(x) <= 0.25).tolist()
    )


def test_dbscan_matches_brute_force_across_param_grid(spark, x, monkeypatch):
    monkeypatch.setattr(components, "SMALL_GRAPH", 60)
    param_grid = [
        (eps, min_samples)
        for eps in (0, 0.25, 0.6, 3.0, 4.5, 100)
        for min_samples in (1, 3, 8)
    ]
    with search.Neighbourhoods(*make_point_table(spark, x), k=8) as neighbourhoods:
        result = to_sorted_pandas(
            dbscan.DbscanClustering(neighbourhoods, param_grid).labelled(), "id"
        )
    for run, params in enumerate(param_grid):
        labels, is_core = brute.dbscan(brute.gaps(x), *params)
        assert result.labels.str[run].tolist() == labels.tolist()
        assert result.is_core.str[run].tolist() == is_core.tolist()


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "SMALL_GRAPH", 40)
    path = np.random.default_rng(0).permutation(150)
    edges = (
        [(0, a, b) for a, b in zip(path, path[1:])]
        + [(1, 999, leaf) for leaf in range(5, 300)]
        + [(1, 1, 2)]
    )
    with ScratchSpace() as scratch:
        edges_df = create_small_df(spark, edges, "run int, a bigint, b bigint")
        result = components.connected_components(edges_df, scratch).collect()
    expected = (
        [(0, node, 0) for node in range(1, 150)]
        + [(1, 2, 1)]
        + [(1, node, 5) for node in (*range(6, 300), 999)]
    )
    assert sorted(result) == expected


def test_mixtures_find_small_clusters_when_most_rows_are_duplicates(spark):
    x = np.zeros((40_000, 2))
    x[:40] = np.random.default_rng(0).normal(size=(40, 2)) + np.repeat(
        [[9, 0], [0, 9], [9, 9], [-9, 0]], 10, axis=0
    )
    with CachedPoints(*make_point_table(spark, x)) as points:
        fits = fit_mixtures(points, [2, 5, 9])
    assert list(fits) == [2, 5, 9]
    np.testing.assert_allclose(
        sorted(fits[5].model.weights * len(x)), [10, 10, 10, 10, 39_960], atol=0.01
    )


def test_dbscan_finds_cross_tile_links_without_collecting_to_driver(
    spark, x, monkeypatch
):
    collected, df_class = [], type(spark.range(0))
    with search.Neighbourhoods(*make_point_table(spark, x), k=5) as neighbourhoods:
        sites_df = neighbourhoods.table(
            dbscan._label_cores_within_tiles(
                neighbourhoods, [dbscan.DbscanParams(0.6, 5)]
            )
        )
        with monkeypatch.context() as patch:
            for action in ("collect", "toArrow"):
                patch.setattr(df_class, action, lambda df: collected.append(df))
            links_df = dbscan._find_cross_tile_links(
                neighbourhoods, sites_df, np.array([0.6]), lit(np.inf)
            )
        assert links_df.count() and not collected


def test_kmeans_finds_distant_cluster_missed_by_uniform_sampling(spark):
    x = np.random.default_rng(0).normal(size=(50_000, 2))
    x[:2] += 10_000
    fits = []
    for partitions in (1, 5):
        with CachedPoints(*make_point_table(spark, x, partitions)) as points:
            fits.append(fit_kmeans(points, [2])[2])
    assert sorted(fits[0].sizes) == [2, 49_998]
    np.testing.assert_allclose(fits[0].model.centres, fits[1].model.centres)


@pytest.mark.parametrize("known_clusters", [8192, 0])
def test_silhouette_estimates_are_within_error_bounds(
    spark, monkeypatch, known_clusters
):
    monkeypatch.setattr(silhouette, "PROBES", 100)
    monkeypatch.setattr(silhouette, "MAX_KNOWN_CLUSTERS", known_clusters)
    x = np.random.default_rng(0).standard_t(3, size=(3000, 2))
    labelings = (
        x[:, 0] > 0,
        np.floor(np.abs(x[:, 1]) * 2),
        np.where(x[:, 0] > 1, x[:, 1] > 0, -1),
    )
    for labels, estimate in zip(
        labelings,
        silhouette.estimate_silhouettes(
            _make_labelled_df(spark, x, *labelings), 3, 2, 0.008
        ),
    ):
        assert estimate.std_error <= 0.008
        assert estimate.value == pytest.approx(
            brute.silhouette_samples(x, labels).mean(),
            abs=4 * estimate.std_error + 1e-9,
        )


def test_moments_are_numerically_stable_with_large_offset(spark, x):
    df, _, columns = make_point_table(
        spark, np.column_stack([x + 1e9, np.full(len(x), 0.1)]), partitions=8
    )
    moments = Moments.of(df, columns)
    np.testing.assert_allclose(
        moments.scatter[:3, :3] / len(x), np.cov(x.T, bias=True), rtol=1e-6
    )
    np.testing.assert_allclose(
        pairwise_correlation(df, columns)[1], moments.correlation(), atol=1e-7
    )
    assert moments.mean[3] == 0.1
    assert not moments.scatter[3].any()


def test_skewed_join_key_is_spread_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, IF(id % 50 = 1, NULL, id)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.lookup_join(
        facts_df, lookup_df.hint("merge"), ["key"], "id", "left"
    )
    expected_df = facts_df.join(lookup_df, "key", "left")
    assert sorted(joined_df.select("id", "twice").collect()) == sorted(
        expected_df.select("id", "twice").collect()
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 7000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_high_cardinality_column_is_encoded_without_broadcast(spark):
    df = spark.range(3000).selectExpr(
        "id", "format_string('%05d', IF(id < 1000, 0, id - 999)) AS text"
    )
    encoded_df = encoding.CategoryLevels.of(df, ["text"]).encode(df, "text", "code")
    assert encoded_df.where("code = int(text)").count() == 3000


def test_row_number_lag_and_lead_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        df = spark.range(1000).selectExpr("id", "id < 900 AS early")
        numbered_df = add_row_number(df, [desc("id")], "place", ["early"])
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert numbered_df.where("place = IF(early, 900, 1000) - id").count() == 1000
    result = to_sorted_pandas(
        with_lag_and_lead(numbered_df.where("early"), "place", "id", span=7), "place"
    )
    assert result.previous.equals(result.id.shift(1))
    assert result.following.equals(result.id.shift(-1))
    assert len(result) == 900
