"""Check that tuning and training jobs match the quality of exhaustive single-machine fits."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shoalkit.plans import clusters, tuning
from shoalkit.sources.tables import COMPONENTS, read_table
from tests import brute_force as brute
from tests.helpers import load_coordinates, to_sorted_pandas, to_matrix


def _group_by_variant(df) -> dict:
    return {
        name: rows.reset_index(drop=True)
        for name, rows in to_sorted_pandas(df, "point_id").groupby("variant")
    }


def _assert_tuned_is_best(variants, report: dict, metric: str, select_best=max) -> None:
    k = int(select_best(report, key=lambda key: report[key][metric]))
    assert set(variants["k3"].k) == {3}
    assert "tuned" not in variants if k == 3 else set(variants["tuned"].k) == {k}


def _assert_good_kmeans(x, labels, k) -> None:
    assert sorted(set(labels)) == list(range(k))
    assert brute.within_cluster_sum_of_squares(
        x, labels
    ) <= 1.1 * brute.within_cluster_sum_of_squares(x, brute.kmeans(x, k))
    assert (
        brute.gaps(x, brute.cluster_means(x, labels)).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_consensus_k(spark, small):
    _, x = load_coordinates(small)
    result = to_sorted_pandas(tuning.consensus_k(spark, small), "k").set_index("k")
    for k, row in result.iterrows():
        labels = brute.gaps(x, to_matrix(row.centres)).argmin(axis=1)
        _assert_good_kmeans(x, labels, k)
        expected = brute.within_cluster_sum_of_squares(
            x, labels
        ), *brute.cluster_validity_scores(x, labels)
        np.testing.assert_allclose(
            [row.inertia, row.silhouette, row.calinski_harabasz, row.davies_bouldin],
            expected,
        )
    k_votes = [
        result.silhouette.idxmax(),
        result.calinski_harabasz.idxmax(),
        result.davies_bouldin.idxmin(),
    ]
    assert result.votes.tolist() == [k_votes.count(k) for k in range(2, 11)]
    assert result.index[result.selected].tolist() == [max(k_votes, key=k_votes.count)]


SWEEPS = {
    tuning.tune_kmeans: (15, 3),
    tuning.tune_ward: (10, 3),
    tuning.tune_spectral: (10, 2),
}


def _write_component_table(x: np.ndarray, data_dir) -> str:
    columns = {"point_id": np.arange(len(x))} | dict(zip(COMPONENTS, x.T))
    pq.write_table(pa.table(columns), data_dir / "station_components.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", SWEEPS)
def test_sweeps_select_k_with_highest_silhouette(spark, tmp_path, job):
    true_labels = np.repeat(np.arange(4), [30, 40, 50, 60])
    x = 12 * np.eye(5)[true_labels] + np.random.default_rng(0).normal(
        size=(len(true_labels), 5)
    )
    result = to_sorted_pandas(
        job(spark, _write_component_table(x, tmp_path)), "k"
    ).set_index("k")
    assert result.index.tolist() == list(range(2, SWEEPS[job][0] + 1))
    assert result.index[result.selected].tolist() == [result.silhouette.idxmax()] == [4]
    assert result.silhouette[4] == pytest.approx(
        brute.silhouette_samples(x, true_labels).mean()
    )


@pytest.mark.parametrize("job", SWEEPS)
def test_sweeps_on_identical_points_report_every_k_and_select_fallback(
    spark, tmp_path, job
):
    result, (max_k, fallback_k) = (
        to_sorted_pandas(
            job(spark, _write_component_table(np.ones((20, 5)), tmp_path)), "k"
        ),
        SWEEPS[job],
    )
    assert result.k.tolist() == list(range(2, max_k + 1))
    assert result.silhouette.isna().all()
    assert result.k[result.selected].tolist() == [fallback_k]
