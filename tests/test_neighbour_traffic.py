"""Tests for the data transfer and storage costs of neighbour search and its graph algorithms."""

import numpy as np
import pytest

from shoalkit.functions import blocks
from shoalkit.operators.neighbours import components, graph, search, tiling
from shoalkit.operators.reduction.linear import fit_pca_rotation
from shoalkit.runtime import ScratchSpace
from tests import brute_force as brute
from tests.helpers import to_sorted_pandas, to_matrix, make_point_table, task_totals


def test_pack_unpack_round_trip_is_lossless():
    arrays = {
        "ids": np.array([-(2**63), 0, 2**63 - 1]),
        "counts": np.arange(70_000, dtype=np.int32)[::7],
        "x": np.array([[np.inf, -0.0], [np.nan, 1e-310]]).T,
        "none": np.zeros((0, 3)),
    }
    for name, actual in blocks.unpack(blocks.pack(arrays)[0]).items():
        expected = arrays.pop(name)
        assert (actual.dtype, actual.shape, actual.tobytes()) == (
            expected.dtype,
            expected.shape,
            expected.tobytes(),
        )
    assert not arrays


def test_large_k_search_does_not_shuffle_neighbour_lists(spark, monkeypatch):
    monkeypatch.setattr(tiling, "cores", lambda _: 4)
    x = np.random.default_rng(0).normal(size=(6000, 4))
    with (
        task_totals(spark) as metrics,
        search.Neighbourhoods(*make_point_table(spark, x), k=91),
    ):
        pass
    # The limit is the size in bytes of the neighbour distances alone.
    assert metrics["shuffled"] + metrics["written"] < 8 * 91 * len(x)


@pytest.mark.parametrize("cached_entries", [0, 10**9])
def test_colocated_tiles_return_exact_neighbours(spark, monkeypatch, cached_entries):
    monkeypatch.setattr(tiling, "cores", lambda _: 2)
    monkeypatch.setattr(tiling, "TILE_ROWS", 30)
    monkeypatch.setattr(search, "CACHED_ENTRIES", cached_entries)
    rng = np.random.default_rng(0)
    x = rng.permutation(np.unique(rng.integers(9, size=(900, 4)), axis=0)).astype(float)
    with search.Neighbourhoods(*make_point_table(spark, x), k=27) as neighbourhoods:
        assert 1 < neighbourhoods.tiling.hosts < neighbourhoods.tiling.size / 2
        result = to_sorted_pandas(neighbourhoods.lists, "id")
    for actual, expected in zip(
        (result.neighbours, result.distances), brute.neighbours(x, 27)
    ):
        np.testing.assert_array_equal(to_matrix(actual), expected)


def test_graph_above_size_threshold_is_not_collected(spark, monkeypatch):
    monkeypatch.setattr(components, "SMALL_GRAPH", 40)
    edges_df = spark.range(50, numPartitions=1).selectExpr(
        "0 AS run", "2 * id AS a", "2 * id + 1 AS b"
    )
    collected, to_arrow = [], type(edges_df).toArrow

    def to_arrow_spy(df):
        collected.append(table := to_arrow(df))
        return table

    monkeypatch.setattr(type(edges_df), "toArrow", to_arrow_spy)
    with ScratchSpace() as scratch:
        result = components.connected_components(edges_df, scratch).collect()
    assert sorted(result) == [(0, node + 1, node) for node in range(0, 100, 2)]
    assert not any(table.num_rows for table in collected)


def test_persisted_state_is_scanned_without_shuffle(spark):
    x = np.random.default_rng(0).normal(size=(1100, 2))
    with (
        search.Neighbourhoods(*make_point_table(spark, x), k=4) as neighbourhoods,
        graph.TiledGraph(
            neighbourhoods, lambda lists: lists["distances"], np.minimum
        ) as tiled_graph,
    ):
        state = tiled_graph.hold(tiled_graph.share(neighbourhoods.sites), tiled_graph)
        with task_totals(spark) as metrics:
            rows = tiled_graph.scan(
                state,
                lambda subgraph, values: [{"id": values["id"][: subgraph.own]}],
                "id bigint",
            ).collect()
    assert sorted(row.id for row in rows) == list(range(len(x)))
    assert metrics["shuffled"] == 0 < metrics["returned"]


def test_in_task_pca_rotation_returns_same_neighbours_with_less_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(tiling, "cores", lambda _: 8)
    df, id_col, columns = make_point_table(
        spark, np.random.default_rng(0).normal(size=(5000, 16)).round(1)
    )
    rotation = fit_pca_rotation(df, columns)
    with task_totals(spark) as pre_rotated_metrics:
        expected_df = search.knn_join(
            rotation.transform(df), id_col, rotation.outputs, k=5, effort=0.5
        )
    with task_totals(spark) as in_task_metrics:
        result_df = search.knn_join(
            df, id_col, columns, k=5, effort=0.5, view=rotation.scores
        )
    assert to_sorted_pandas(result_df, id_col, "place").equals(
        to_sorted_pandas(expected_df, id_col, "place")
    )
    assert in_task_metrics["shuffled"] < 0.6 * pre_rotated_metrics["shuffled"]


def test_radius_join_has_bounded_shuffle_and_write_sizes(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tiling, "cores", lambda _: 4)
    x = np.random.default_rng(0).normal(size=(2100, 5))
    with task_totals(spark) as metrics:
        search.radius_join(*make_point_table(spark, x), radius=3.0).write.parquet(
            str(tmp_path / "pairs")
        )
    num_pairs = spark.read.parquet(str(tmp_path / "pairs")).count()
    assert num_pairs == np.count_nonzero(np.linalg.norm(x[:, None] - x, axis=2) <= 3.0)
    # The distances alone take 8 bytes per pair, and querying every tile would shuffle each point five times.
    assert metrics["written"] < 8 * num_pairs
    assert metrics["shuffled"] < 3.5 * 64 * len(x)
