import numpy as np
import pytest

from shoalkit.plans import clusters, laboratory, neighbours, tuning
from shoalkit.sources.model_store import ModelStore
from shoalkit.sources.tables import SAMPLE_MEASURES
from tests import brute_force as brute
from tests.helpers import load_coordinates, to_sorted_pandas, load


def test_eps_is_estimated_from_k_distance_curves(spark, small):
    _, x = load_coordinates(small)
    k_distances = np.sort(brute.neighbours(x[:, :2], 5)[1][:, -1])
    assert neighbours.eps_by_curvature(spark, small).first() == (
        k_distances[np.diff(k_distances, 2).argmax() + 1],
        5,
    )
    decile = np.sort(brute.neighbours(x, 10)[1][:, -1])[len(x) // 10]
    assert neighbours.eps_by_decile(spark, small).collect() == [
        (len(x), 10, decile, 10)
    ]


def test_dbscan_eps_sweep(spark, small):
    distances = brute.gaps(load_coordinates(small)[1][:, :2])
    result = to_sorted_pandas(tuning.dbscan_eps_sweep(spark, small), "eps_step")
    for row in result.itertuples():
        labels, is_core = brute.dbscan(distances, row.eps_step / 10, 5)
        assert (row.n_core, row.n_clusters, row.n_noise) == (
            is_core.sum(),
            labels.max() + 1,
            (labels < 0).sum(),
        )
    assert len(result) == 20
    assert result.index[result.selected].tolist() == [
        (result.n_clusters - 3).abs().idxmin()
    ]


def test_hdbscan_for_k(spark, tiny):
    _, x = load_coordinates(tiny)
    result = to_sorted_pandas(
        tuning.hdbscan_for_k(spark, tiny), "min_cluster_size", "min_samples"
    )
    expected = [
        brute.hdbscan(x, row.min_cluster_size, row.min_samples)[0].max() + 1
        for row in result.itertuples()
    ]
    assert len(result) == 305
    assert result.n_clusters.tolist() == expected
    assert result.index[result.selected].tolist() == [
        (result.n_clusters - 3).abs().idxmin()
    ]


def _load_complete_samples(data_dir, features) -> np.ndarray:
    x = load(data_dir, "water_samples")[list(features)].to_numpy(dtype=float)
    return x[np.isfinite(x).all(axis=1)]


def test_tune_dbscan(spark, small, out):
    x = brute.standardized(_load_complete_samples(small, SAMPLE_MEASURES))
    distances = brute.gaps(x)
    result = to_sorted_pandas(
        laboratory.tune_dbscan(spark, small, out.root), "eps_step", "min_samples"
    )
    for row in result.itertuples():
        labels, _ = brute.dbscan(
            distances, 0.5 + row.eps_step * 2.5 / 9, row.min_samples
        )
        assert (row.n_clusters, row.noise_ratio) == (
            labels.max() + 1,
            (labels < 0).mean(),
        )
        assert (
            row.eligible
            == (row.n_clusters >= 2 and row.noise_ratio <= 0.5)
            != np.isnan(row.score)
        )
        if row.eligible:
            assert row.silhouette == pytest.approx(
                brute.silhouette_samples(x, labels).mean(), abs=0.01
            )
        if row.selected:
            saved_model = ModelStore(out).load("dbscan", "tuned")
            assert (
                to_sorted_pandas(saved_model.labelled, "sample_id").cluster_no.tolist()
                == labels.tolist()
            )
    assert len(result) == 40
    assert result.index[result.selected].tolist() == [result.score.idxmax()]
