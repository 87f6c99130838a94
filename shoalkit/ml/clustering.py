"""Clustering pipeline stages and an evaluator for their labels.

Algorithms that can predict labels for new rows are estimators. The others are transformers that cluster
each input DataFrame from scratch.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import replace

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasPredictionCol, HasTol
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get

from shoalkit.ml.stages import HasK, HasPoints, ModelEstimator, Stage, param
from shoalkit.models import Model
from shoalkit.operators.clustering.dbscan import dbscan
from shoalkit.operators.clustering.fuzzy import fit_fuzzy
from shoalkit.operators.clustering.hdbscan import hdbscan
from shoalkit.operators.clustering.kmeans import fit_kmeans
from shoalkit.operators.clustering.mixture import fit_mixtures
from shoalkit.operators.clustering.som import fit_map
from shoalkit.operators.clustering.spectral import spectral_clusters
from shoalkit.operators.clustering.ward import fit_ward
from shoalkit.operators.joins import join_results
from shoalkit.operators.neighbours.metrics import get_metric
from shoalkit.operators.points import CachedPoints, to_points
from shoalkit.operators.validity.scores import evaluate

METRICS = ("silhouette", "calinski_harabasz", "davies_bouldin")


class _Clusterer(ModelEstimator, HasPoints, HasK):
    defaults = {"k": 3}

    @abstractmethod
    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        """Fit a model with ``k`` clusters, or return None if the data cannot form that many."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        with CachedPoints(*self._points(dataset)) as points:
            model = self._fit_points(points, self.getK())
        if model is None:
            raise ValueError(f"the rows do not fill {self.getK()} clusters")
        return model


class KMeans(_Clusterer):
    """K-means clustering, keeping the best of ten k-means++ initialisations."""

    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        fit = fit_kmeans(points, [k]).get(k)
        return fit and fit.model


class GaussianMixture(_Clusterer):
    """Gaussian mixture with full covariance matrices. Also adds ``probabilities`` and ``log_density``."""

    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        fit = fit_mixtures(points, [k]).get(k)
        return fit and fit.model


class FuzzyCMeans(_Clusterer, HasTol):
    """Fuzzy c-means, with centres sorted by descending first coordinate. Also adds ``certainty`` and ``memberships``."""

    defaults = {"k": 3, "tol": 0.003}

    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        fit = fit_fuzzy(points, [k], tolerance=self.getTol()).get(k)
        return fit and replace(
            fit.model, centres=fit.model.centres[np.argsort(-fit.model.centres[:, 0])]
        )


class Ward(_Clusterer):
    """Hierarchical clustering with Ward linkage, cut at ``k`` clusters."""

    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        return fit_ward(points).cut(k)


class SelfOrganisingMap(_Clusterer):
    """Self-organising map (SOM) whose nodes are grouped into ``k`` clusters."""

    def _fit_points(self, points: CachedPoints, k: int) -> Model | None:
        return fit_map(points).group([k]).model(k)


class Dbscan(Stage, Transformer, HasPoints):
    """Exact DBSCAN, with noise labelled -1. Also adds ``is_core``."""

    eps = param("eps", "radius of a neighbourhood", TypeConverters.toFloat)
    minSamples = param(
        "minSamples",
        "rows within the radius of a core, itself included",
        TypeConverters.toInt,
    )
    defaults = {"eps": 0.5, "minSamples": 5}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = dbscan(
            *self._points(dataset),
            self.getOrDefault(self.eps),
            self.getOrDefault(self.minSamples),
        )
        return join_results(dataset, self.getOrDefault(self.idCol), labels)


class Hdbscan(Stage, Transformer, HasPoints):
    """HDBSCAN, with noise labelled -1. Also adds ``strength`` and ``outlier_score``."""

    minClusterSize = param(
        "minClusterSize", "fewest rows in a cluster", TypeConverters.toInt
    )
    minSamples = param(
        "minSamples",
        "other rows within a core distance; 0 for minClusterSize",
        TypeConverters.toInt,
    )
    mergeDistance = param(
        "mergeDistance",
        "distance below which clusters are not split",
        TypeConverters.toFloat,
    )
    metric = param("metric", "euclidean or manhattan", TypeConverters.toString)
    defaults = {
        "minClusterSize": 15,
        "minSamples": 0,
        "mergeDistance": 0.0,
        "metric": "euclidean",
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        hyperparams = map(
            self.getOrDefault,
            (self.minClusterSize, self.minSamples, self.mergeDistance),
        )
        labels = hdbscan(
            *self._points(dataset),
            *hyperparams,
            get_metric(self.getOrDefault(self.metric)),
        )
        return join_results(dataset, self.getOrDefault(self.idCol), labels)


class Spectral(Stage, Transformer, HasPoints, HasK):
    """Spectral clustering on the 10-nearest-neighbour graph."""

    defaults = {"k": 3}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted_ks, labelled, _ = spectral_clusters(
            *self._points(dataset), [self.getK()]
        )
        if not fitted_ks:
            raise ValueError(f"the rows do not fill {self.getK()} clusters")
        id_column = self.getOrDefault(self.idCol)
        labels = labelled.select("id", get("labels", 0)).toDF(id_column, "cluster_no")
        return join_results(dataset, id_column, labels)


class ValidityEvaluator(Stage, Evaluator, HasPoints, HasPredictionCol):
    """Computes one of ``METRICS``, excluding noise rows. Returns NaN if the metric is undefined.

    Unlike Spark's ``ClusteringEvaluator``, the silhouette does not use squared distances.
    """

    metricName = param(
        "metricName", f"one of {', '.join(METRICS)}", TypeConverters.toString
    )
    defaults = {"metricName": "silhouette", "predictionCol": "cluster_no"}

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.metricName) != "davies_bouldin"

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault(self.metricName)
        if metric not in METRICS:
            raise ValueError(f"metricName must be one of {METRICS}")
        labels = array(self.getPredictionCol()).cast("array<int>").alias("labels")
        (scores,) = evaluate(
            to_points(*self._points(dataset), labels), 1, len(self.getInputCols())
        )
        value = getattr(scores, metric)
        return math.nan if value is None else value
