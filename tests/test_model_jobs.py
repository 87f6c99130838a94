"""Tests for the jobs that refit, apply and score saved models."""

import numpy as np
import pytest

from shoalkit.plans import clusters, labelling
from shoalkit.sources.tables import COMPONENTS
from tests import brute_force as brute
from tests.helpers import load_coordinates, to_sorted_pandas, load

COMPONENT_COLUMNS = list(COMPONENTS)


def _centres(data_dir, name):
    return (
        load(data_dir, "saved_centres")
        .query("model_name == @name")
        .sort_values("node_no")
    )


def _posterior(data_dir, name):
    mixture = (
        load(data_dir, "saved_mixtures")
        .query("model_name == @name")
        .sort_values("cluster_no")
    )
    return brute.posterior(
        load_coordinates(data_dir)[1],
        mixture.weight,
        mixture[COMPONENT_COLUMNS].to_numpy(),
        mixture.covariance,
    )


def _load_saved_labels(data_dir) -> dict[str, np.ndarray]:
    """Return each model's saved labels in point order, using -2 for points with no label."""
    ids, _ = load_coordinates(data_dir)
    groups = load(data_dir, "saved_labels").set_index("point_id").groupby("model_name")
    return {
        name: rows.cluster_no.reindex(ids, fill_value=-2).to_numpy()
        for name, rows in groups
    }


def test_rerunning_one_fuzzy_model_leaves_other_output_unchanged(spark, tiny, out):
    initial_result = to_sorted_pandas(
        labelling.fuzzy_predict(spark, tiny, out.root), "model_name", "point_id"
    )
    original_location = out.location("fuzzy_k2")
    labelling.fuzzy_predict(spark, tiny, out.root, models=["fuzzy_k3"])
    output_df = out.read_table("fuzzy_k3")
    assert out.location("fuzzy_k2") == original_location
    assert output_df.count() == len(initial_result) / 2
    added_columns = [
        "cluster_no",
        "certainty",
        "membership_0",
        "membership_1",
        "membership_2",
    ]
    assert output_df.columns == [
        *load(tiny, "station_components").columns,
        *added_columns,
    ]
