"""Check reports and charts on small datasets against hand-calculated values."""

import math

import pytest

from shoalkit.operators import charts, descriptions
from shoalkit.operators.cleaning import flag_quantile_band
from shoalkit.operators.encoding import CategoryLevels
from shoalkit.operators.quantiles import OrderStatistics
from shoalkit.operators.validity.clusters import UNLABELLED
from shoalkit.runtime import create_small_df


@pytest.fixture(scope="module")
def values(spark):
    """Return a nine-row DataFrame and its quartiles (2, 4, 6), which give IQR fences at -4 and 12."""
    df = create_small_df(
        spark, [(value,) for value in (0, 1, 2, 3, 4, 5, 6, 12, 20)], "v double"
    )
    return df, OrderStatistics(df, ["v"]).quartiles()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (1, "m", 0, "lake"),
        (2, "m", 0, "lake"),
        (3, "m", 2, "pond"),
        (4, "m", -1, None),
        (5, "m", 0, "Tank"),
    ]
    return create_small_df(
        spark, rows, "id bigint, model_name string, cluster_no int, kind string"
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(values):
    # The Freedman-Diaconis bin width is 8 / 9 ** (1 / 3) = 3.85, which gives six bins.
    bins = sorted(charts.compute_histograms(*values, rows=9).collect())
    assert [row.n for row in bins] == [4, 3, 0, 1, 0, 1]
    assert [row.high_edge for row in bins] == pytest.approx(
        [10 / 3, 20 / 3, 10, 40 / 3, 50 / 3, 20]
    )


def test_quantile_band_uses_interpolated_bounds(values):
    # The interpolated quantile bounds are 0.4 and 16.8.
    assert sorted(
        row.v
        for row in flag_quantile_band(values[0], ["v"]).filter("NOT in_band").collect()
    ) == [0, 20]


def test_kernel_density_of_two_values(spark):
    curve = sorted(
        charts.compute_density_curves(
            create_small_df(spark, [(0,), (2,), (None,)], "v double"), ["v"], 3
        ).collect()
    )
    # The bandwidth is sqrt(2) * 2 ** -0.2 = 1.23114.
    assert [row.grid_value for row in curve] == [0, 1, 2]
    assert [row.density for row in curve] == pytest.approx(
        [0.20532, 0.23299, 0.20532], abs=1e-5
    )


def test_scatter_grid_aggregates_points_by_cell(spark):
    df = create_small_df(spark, [(0, 0), (1, 2), (2, 0), (4, 10)], "x double, y double")
    assert sorted(charts.aggregate_scatter_grid(df, "x", "y", bins=2).collect()) == [
        (0, 0, 2, 0.5, 1),
        (1, 0, 1, 2, 0),
        (1, 1, 1, 4, 10),
    ]


def test_one_hot_drops_first_level_in_code_point_order(labelled):
    rows = (
        CategoryLevels.of(labelled, ["kind"])
        .one_hot(labelled, "kind", "dummies")
        .collect()
    )
    assert {row.kind: row.dummies for row in rows} == {
        "Tank": [0, 0],
        "lake": [1, 0],
        "pond": [0, 1],
        None: [0, 0],
    }


def test_crosstab_zero_fills_missing_pairs_and_excludes_nulls(labelled):
    counts = sorted(
        descriptions.crosstab(labelled, "kind").drop("model_name").collect()
    )
    assert counts == [
        ("Tank", 0, 1),
        ("Tank", 2, 0),
        ("lake", 0, 2),
        ("lake", 2, 0),
        ("pond", 0, 0),
        ("pond", 2, 1),
    ]


def test_cluster_sizes_report_noise_but_exclude_it_from_cluster_count(labelled):
    sizes = sorted(descriptions.sizes(labelled).drop("model_name", "caption").collect())
    assert sizes == [(-1, 1, 20, 2, 0.2), (0, 3, 60, 2, 0.2), (2, 1, 20, 2, 0.2)]


def test_cluster_statistics(labelled):
    (row,) = (
        descriptions.compute_cluster_stats(labelled, ["id"])
        .filter("cluster_no = 0")
        .collect()
    )
    actual = row.mean_value, row.std_dev, row.min_value, row.max_value
    assert actual == pytest.approx((8 / 3, math.sqrt(13 / 3), 1, 5))


def test_renumbered_or_incomplete_labelings_are_not_equal(spark):
    rows = [([0, 0, 1],), ([1, 1, 0],), ([-1, -1, -1],), ([1, 1, UNLABELLED],)]
    labels_df = create_small_df(spark, rows, "labels array<int>")
    assert descriptions.compute_label_agreement(labels_df, "abc").collect() == [
        ("a", "b", 4, 0, 0, 0, True),
        ("a", "c", 1, 2, 1, 0, False),
        ("b", "c", 1, 2, 1, 0, False),
    ]
