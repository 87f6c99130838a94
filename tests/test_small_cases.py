"""Tests for individual operators using worked examples and degenerate inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shoalkit.operators import cleaning, columns
from shoalkit.operators.clustering.dbscan import dbscan
from shoalkit.operators.clustering.fuzzy import FuzzyCMeansModel, score_fuzzy
from shoalkit.operators.neighbours.kdtree import BlockIndex
from shoalkit.operators.neighbours.search import knn_join, radius_join
from shoalkit.operators.points import CachedPoints
from shoalkit.operators.quantiles import OrderStatistics
from shoalkit.operators.validity.scores import evaluate
from shoalkit.plans.profiling import quantiles_approx
from shoalkit.runtime import create_small_df
from tests import brute_force as brute
from tests.helpers import to_sorted_pandas, make_point_table


def _make_1d_points(spark, *values):
    return make_point_table(spark, np.array(values, dtype=float)[:, None])


def _cells(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "`a b.c` double")


def _collect_values(df) -> list:
    return [row[0] for row in df.collect()]


def test_iqr_capping(spark):
    df = _cells(spark, 1, 2, 3, 4, 100, None)
    capper = cleaning.build_iqr_capper(OrderStatistics(df, df.columns).quartiles())
    assert capper.bounds == {"a b.c": (-1, 7)}
    assert _collect_values(capper.transform(df)) == [1, 2, 3, 4, 7, None]
    flags_df = _cells(spark, 0, 0, 0, None, 1)
    assert _collect_values(cleaning.impute_and_cap(flags_df, flags_df.columns)[0]) == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert (
        _collect_values(
            cleaning.impute_and_cap(flags_df, flags_df.columns, collapse_flat=True)[0]
        )
        == [0] * 5
    )


def test_nan_is_imputed_like_null(spark):
    df = _cells(spark, 1, 2, 3, None, float("nan"))
    imputer = cleaning.build_median_imputer(OrderStatistics(df, df.columns).quartiles())
    assert _collect_values(imputer.transform(df)) == [1, 2, 3, 2, 2]


def test_column_selection_and_renaming(spark):
    df = create_small_df(
        spark,
        [],
        "key bigint, ` Min Nitrate N + Nitrite N` double, Cluster_No int, kind string",
    )
    assert columns.sanitize_column_names(df).columns == [
        "key",
        "min_nitrate_n__nitrite_n",
        "cluster_no",
        "kind",
    ]
    assert columns.component_columns(df, exclude=["key"]) == [
        " Min Nitrate N + Nitrite N"
    ]
    assert columns.component_columns(df.toDF("PC2", "pcx", "pc10", "kind")) == [
        "PC2",
        "pc10",
    ]
    assert (
        columns.categorical_columns(df)
        == columns.existing_columns(df, ["absent", "kind"])
        == ["kind"]
    )
    with pytest.raises(ValueError, match="several columns"):
        columns.sanitize_column_names(df.toDF("a?", "A", "b", "c"))


def test_quantiles_are_exact_across_distributions(spark):
    rng, num_rows = np.random.default_rng(0), 20_001
    values = rng.normal(size=num_rows)
    x = np.column_stack(
        [
            values,
            1e9 + values * 1e-4,
            values * 1e-200,
            np.exp(values * 150),
            np.round(values),
        ]
    )
    x[rng.random(x.shape) < [0.0, 0.1, 0.45, 0.6, 0.9]] = np.nan
    df, _, column_names = make_point_table(spark, x)
    statistics = OrderStatistics(df, column_names)
    probabilities = [0, 0.05, 0.333, 0.5, 0.95, 1]
    quantiles = list(statistics.quantiles(probabilities).values())
    np.testing.assert_allclose(
        quantiles, np.nanquantile(x, probabilities, axis=0).T, rtol=1e-12
    )
    imputed_quartiles = [
        (summary.q1, summary.median, summary.q3)
        for summary in statistics.filled_quartiles().values()
    ]
    np.testing.assert_allclose(
        imputed_quartiles,
        np.quantile(brute.filled(x), [0.25, 0.5, 0.75], axis=0).T,
        rtol=1e-15,
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 600), st.integers(1, 4)),
        elements=st.sampled_from([0, 1e-9, 0.1, 0.3, 1, 1e8]),
    ),
    st.sampled_from([0, 1e-12, 0.1]),
    st.integers(1, 9),
)
def test_block_search_is_exact_with_ties_and_extreme_scales(x, noise, k):
    x = x + noise * np.random.default_rng(0).normal(size=x.shape)
    indices, distances = BlockIndex(x, k).nearest(x)
    expected = np.argsort(brute.gaps(x), axis=1, kind="stable")[:, :k]
    assert indices[:, : len(x)].tolist() == expected.tolist()
    assert np.isinf(distances[:, len(x) :]).all()


def test_fuzzy_scores(spark):
    with CachedPoints(*_make_1d_points(spark, 1, 3)) as points:
        (fit,) = score_fuzzy(
            points, [FuzzyCMeansModel(["c0"], np.array([[0.0], [4.0]]), np.arange(2))]
        )
    assert (
        fit.partition_coefficient,
        fit.partition_entropy,
        fit.xie_beni,
    ) == pytest.approx((0.82, 0.4689956, 0.05625))


def test_dbscan_on_1d_points(spark):
    result = to_sorted_pandas(
        dbscan(*_make_1d_points(spark, 0, 1, 2, 10, 11, 12, 50), eps=1, min_samples=3),
        "key",
    )
    assert result.cluster_no.tolist() == [0, 0, 0, 1, 1, 1, -1]
    assert result.key[result.is_core].tolist() == [1, 4]


def test_missing_feature_values_are_rejected(spark):
    with pytest.raises(Exception, match="features must be finite"):
        CachedPoints(*_make_1d_points(spark, 1, np.nan))
