"""Pipeline stages for cleaning, scaling and dimensionality reduction. Cleaning and scaling overwrite input columns."""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from shoalkit.ml.stages import HasK, HasPoints, ModelEstimator, param
from shoalkit.models import Model
from shoalkit.operators.cleaning import (
    build_iqr_capper,
    fit_mode_imputer,
    build_median_imputer,
)
from shoalkit.operators.encoding import CategoryLevels
from shoalkit.operators.isolation import fit_isolation_forest
from shoalkit.operators.moments import Moments
from shoalkit.operators.points import CachedPoints
from shoalkit.operators.quantiles import OrderStatistics
from shoalkit.operators.reduction.kernel import fit_kernel_pca
from shoalkit.operators.reduction.linear import PrincipalAxes, truncated_svd
from shoalkit.operators.reduction.sparse import sparse_loadings, sparse_projection
from shoalkit.operators.scaling import fit_robust_scaler, fit_standard_scaler
from shoalkit.operators.selection.filters import MIN_VARIANCE, fit_variance_filter


class MedianImputer(ModelEstimator):
    """Imputes nulls and NaNs in numeric columns with the exact median."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        return build_median_imputer(
            OrderStatistics(dataset, self.getInputCols()).quartiles()
        )


class ModeImputer(ModelEstimator):
    """Imputes nulls in string columns with the most frequent value."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        return fit_mode_imputer(dataset, self.getInputCols())


class FenceCapper(ModelEstimator):
    """Clips outliers to the Tukey fences, 1.5 interquartile ranges (IQR) beyond the first and third quartiles."""

    collapseFlat = param(
        "collapseFlat",
        "whether a column with an IQR of 0 is capped too",
        TypeConverters.toBoolean,
    )
    defaults = {"collapseFlat": False}

    def _fit_model(self, dataset: DataFrame) -> Model:
        quartiles = OrderStatistics(dataset, self.getInputCols()).quartiles()
        return build_iqr_capper(quartiles, self.getOrDefault(self.collapseFlat))


class LabelEncoder(ModelEstimator):
    """Label-encodes string columns of any cardinality in sorted order. Missing values are imputed with the mode."""

    fillUnseen = param(
        "fillUnseen",
        "whether an unknown value is filled, or is null",
        TypeConverters.toBoolean,
    )
    defaults = {"fillUnseen": True}

    def _fit_model(self, dataset: DataFrame) -> Model:
        return CategoryLevels.of(
            dataset, self.getInputCols(), self.getOrDefault(self.fillUnseen)
        )


class VarianceFilter(ModelEstimator):
    """Drops the columns whose population variance does not exceed ``threshold``."""

    threshold = param(
        "threshold", "variance that a column must exceed", TypeConverters.toFloat
    )
    defaults = {"threshold": MIN_VARIANCE}

    def _fit_model(self, dataset: DataFrame) -> Model:
        return fit_variance_filter(
            dataset, self.getInputCols(), self.getOrDefault(self.threshold)
        )


class Standardizer(ModelEstimator):
    """Scales columns to zero mean and unit population variance."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        return fit_standard_scaler(dataset, self.getInputCols())


class RobustScaler(ModelEstimator):
    """Scales columns by their exact median and interquartile range."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        return fit_robust_scaler(dataset, self.getInputCols())


class PrincipalComponents(ModelEstimator, HasK):
    """Adds the centred PCA scores ``pc1`` to ``pc<k>``, plus any further components needed for ``varianceShare``."""

    varianceShare = param(
        "varianceShare",
        "share of the variance that must be explained",
        TypeConverters.toFloat,
    )
    defaults = {"k": 2, "varianceShare": 0.0}

    def _fit_model(self, dataset: DataFrame) -> Model:
        pca = PrincipalAxes(Moments.of(dataset, self.getInputCols()))
        return pca.projection(
            pca.needed_for(self.getOrDefault(self.varianceShare), least=self.getK())
        )


class TruncatedSvd(ModelEstimator, HasK):
    """Adds ``svd1`` to ``svd<k>``, the projections onto the leading singular vectors of the uncentred columns."""

    defaults = {"k": 2}

    def _fit_model(self, dataset: DataFrame) -> Model:
        return truncated_svd(Moments.of(dataset, self.getInputCols()), self.getK())


class SparseComponents(ModelEstimator, HasK):
    """Adds the sparse PCA scores ``spc1`` to ``spc<k>``, using L1-penalised loadings."""

    alpha = param(
        "alpha", "weight of the penalty on the loadings", TypeConverters.toFloat
    )
    defaults = {"k": 2, "alpha": 1.0}

    def _fit_model(self, dataset: DataFrame) -> Model:
        moments = Moments.of(dataset, self.getInputCols())
        return sparse_projection(
            moments,
            sparse_loadings(moments, self.getK(), self.getOrDefault(self.alpha)),
        )


class KernelComponents(ModelEstimator, HasPoints, HasK):
    """Adds the kernel PCA scores ``kpca1`` to ``kpca<k>``, using a Gaussian (RBF) kernel."""

    gamma = param(
        "gamma", "the kernel is exp(-gamma * squared distance)", TypeConverters.toFloat
    )
    defaults = {"k": 2, "gamma": 10.0}

    def _fit_model(self, dataset: DataFrame) -> Model:
        with CachedPoints(*self._points(dataset)) as points:
            return fit_kernel_pca(points, self.getOrDefault(self.gamma), self.getK())


class IsolationForest(ModelEstimator, HasPoints):
    """Adds an ``anomaly_score`` between 0 and 1."""

    def _fit_model(self, dataset: DataFrame) -> Model:
        return fit_isolation_forest(*self._points(dataset))
