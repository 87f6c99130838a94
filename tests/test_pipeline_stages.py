"""Tests for the operators as ``pyspark.ml`` pipeline stages on a standalone DataFrame."""

import math

import numpy as np
import pytest
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import col, lit, when

from shoalkit import ml
from tests import brute_force as brute
from tests.helpers import to_sorted_pandas, make_point_table

COLUMNS = ["c0", "c1", "c2"]
STAGE_PARAMS = {"inputCols": COLUMNS, "idCol": "key"}
TRUE_LABELS = np.arange(300) % 3
X = np.random.default_rng(0).normal(size=(300, 3)) * 0.15 + np.eye(3)[TRUE_LABELS] * 4


@pytest.fixture
def blobs(spark):
    return make_point_table(spark, X)[0]


@pytest.mark.parametrize(
    "kind",
    [
        ml.KMeans,
        ml.GaussianMixture,
        ml.FuzzyCMeans,
        ml.Ward,
        ml.SelfOrganisingMap,
        ml.Dbscan,
        ml.Hdbscan,
        ml.Spectral,
    ],
)
def test_every_algorithm_finds_three_blobs(blobs, kind):
    stage = kind(**STAGE_PARAMS)
    model = stage.fit(blobs) if isinstance(stage, Estimator) else stage
    result = to_sorted_pandas(model.transform(blobs), "key")
    assert list(result.columns[:4]) == blobs.columns
    assert brute.adjusted_rand(result.cluster_no, TRUE_LABELS) == 1


def test_pipeline_saves_and_loads_before_and_after_fitting(blobs, tmp_path):
    is_missing = col("key") % 50 == 0
    df = blobs.withColumns(
        {"c1": when(~is_missing, col("c1")), "kind": when(~is_missing, "lake")}
    )
    stages = [
        ml.ModeImputer(inputCols=["kind"]),
        ml.MedianImputer(inputCols=COLUMNS),
        ml.FenceCapper(inputCols=COLUMNS),
        ml.RobustScaler(inputCols=COLUMNS),
        ml.Standardizer(inputCols=COLUMNS),
        ml.PrincipalComponents(inputCols=COLUMNS, k=1, varianceShare=0.9),
        ml.KernelComponents(**STAGE_PARAMS, gamma=0.5),
        ml.IsolationForest(**STAGE_PARAMS),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(df)
    model.save(str(tmp_path / "model"))

    result = to_sorted_pandas(
        PipelineModel.load(str(tmp_path / "model")).transform(df), "key"
    )
    assert result.equals(to_sorted_pandas(model.transform(df), "key"))
    assert set(result.kind) == {"lake"}
    assert list(result.columns[5:]) == ["pc1", "pc2", "kpca1", "kpca2", "anomaly_score"]
    cleaned = brute.cap_outliers(
        brute.filled(to_sorted_pandas(df, "key")[COLUMNS].to_numpy())
    )
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], brute.pca_scores(cleaned, 0.9), atol=1e-9
    )


def test_train_validation_split_selects_k_with_validity_evaluator(blobs):
    kmeans = ml.KMeans(**STAGE_PARAMS)
    grid_search = TrainValidationSplit(
        estimator=kmeans,
        estimatorParamMaps=ParamGridBuilder().addGrid(kmeans.k, [2, 3, 5]).build(),
        evaluator=ml.ValidityEvaluator(**STAGE_PARAMS, metricName="davies_bouldin"),
        seed=0,
    )
    assert len(grid_search.fit(blobs).bestModel.getModel().centres) == 3


def test_undefined_and_unknown_metrics(blobs):
    single_cluster_df = blobs.withColumn("cluster_no", lit(0))
    assert math.isnan(ml.ValidityEvaluator(**STAGE_PARAMS).evaluate(single_cluster_df))
    with pytest.raises(ValueError, match="metricName"):
        ml.ValidityEvaluator(**STAGE_PARAMS, metricName="accuracy").evaluate(
            single_cluster_df
        )


def test_too_few_rows_for_k(blobs):
    with pytest.raises(ValueError, match="do not fill 3 clusters"):
        ml.KMeans(**STAGE_PARAMS).fit(blobs.where("key < 2"))
