"""Linear projections. Each is computed from the table's moments, so fitting takes a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shoalkit.functions.blocks import apply_arrow_udf
from shoalkit.functions.expressions import (
    array_to_columns,
    offset,
    to_double_array,
    weighted_sum,
)
from shoalkit.models import Model
from shoalkit.operators.moments import Moments

# A projection with more terms than this is slow to plan and compile, and runs as a matrix product instead.
MAX_UNROLLED_TERMS = 160


def _project_onto_axes(offsets: np.ndarray, axes: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum gives identical rows identical scores regardless of their position in a batch.
    return np.einsum("ij,kj->ik", offsets, axes)


@dataclass
class Projection(Model):
    """Subtracts ``centre`` and projects onto each row of ``axes``, adding ``<prefix>1``, ``<prefix>2``, etc.

    Rows with a missing value get NaN scores.
    """

    columns: list[str]
    centre: np.ndarray
    axes: np.ndarray
    prefix: str

    @property
    def outputs(self) -> list[str]:
        return [f"{self.prefix}{i}" for i in range(1, len(self.axes) + 1)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Project a NumPy matrix of the input columns."""
        return _project_onto_axes(np.ascontiguousarray(x) - self.centre, self.axes)

    def transform(self, df: DataFrame) -> DataFrame:
        offset_cols = [f"_offset_{i}" for i in range(len(self.columns))]
        df = df.withColumns(
            dict(zip(offset_cols, map(offset, self.columns, self.centre)))
        )
        axes = self.axes
        if axes.size <= MAX_UNROLLED_TERMS:
            score_exprs = {
                name: weighted_sum(offset_cols, axis)
                for name, axis in zip(self.outputs, axes)
            }
            return df.withColumns(score_exprs).drop(*offset_cols)
        product = apply_arrow_udf(
            lambda x: _project_onto_axes(x, axes),
            "array<double>",
            to_double_array(offset_cols),
        )
        scored_df = df.withColumn("_scores", product).withColumns(
            array_to_columns("_scores", self.outputs)
        )
        return scored_df.drop("_scores", *offset_cols)


def normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each row's sign so that its largest-magnitude entry is positive. Ties go to the first entry."""
    magnitudes = np.abs(axes)
    max_idx = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-10)
    ).argmax(axis=1)
    return (
        axes * np.where(axes[np.arange(len(axes)), max_idx] < 0, -1, 1)[:, None] + 0.0
    )


def _eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return np.maximum(eigenvalues[::-1], 0), normalize_signs(eigenvectors.T[::-1])


class PrincipalAxes:
    """All principal components of the summarized columns, in descending order of variance."""

    def __init__(self, moments: Moments):
        self.moments = moments
        eigenvalues, self.axes = _eigendecompose(moments.scatter)
        self.variances = eigenvalues / max(moments.count - 1, 1)
        cumulative = np.cumsum(eigenvalues)
        self.shares, self.running_shares = (
            values / (cumulative[-1] or 1) for values in (eigenvalues, cumulative)
        )

    def needed_for(
        self, variance_ratio: float, least: int = 1, most: int | None = None
    ) -> int:
        """Return the number of components needed to explain ``variance_ratio``, clamped to [``least``, ``most``]."""
        n_components = int(np.argmax(self.running_shares >= variance_ratio)) + 1
        return min(max(n_components, least), most or len(self.axes), len(self.axes))

    def projection(self, n_components: int, prefix: str = "pc") -> Projection:
        """Return the projection onto the first ``n_components`` components, without whitening."""
        return Projection(
            self.moments.columns, self.moments.mean, self.axes[:n_components], prefix
        )


def standardized_pca(
    moments: Moments,
    variance_ratio: float = 0.0,
    least: int = 1,
    most: int | None = None,
    prefix: str = "pc",
) -> Projection:
    """Fit PCA on the standardized columns. Scaling is built into the axes, so the input columns are unchanged.

    Keeps the fewest components that explain ``variance_ratio`` of the variance, clamped to [``least``, ``most``].
    """
    pca = PrincipalAxes(moments.standardized())
    axes = pca.axes[: pca.needed_for(variance_ratio, least, most)]
    return Projection(moments.columns, moments.mean, axes / moments.divisor, prefix)


def fit_pca_rotation(df: DataFrame, columns: Sequence[str]) -> Projection:
    """Fit a projection of the standardized columns onto all their principal axes.

    The rotation preserves distances and aligns the axis-parallel splits of a neighbour search with the data.
    """
    return standardized_pca(Moments.of(df, columns), least=len(columns), prefix="axis")


def rotate_to_principal_axes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with the score columns from ``fit_pca_rotation`` added, and the names of those columns."""
    rotation = fit_pca_rotation(df, columns)
    return rotation.transform(df), rotation.outputs


def truncated_svd(
    moments: Moments, n_components: int = 2, prefix: str = "svd"
) -> Projection:
    """Fit a projection onto the leading right singular vectors of the uncentred data."""
    if n_components >= len(moments.columns):
        raise ValueError("a truncated SVD needs fewer components than columns")
    gram = moments.scatter + moments.count * np.outer(moments.mean, moments.mean)
    return Projection(
        moments.columns,
        np.zeros_like(moments.mean),
        _eigendecompose(gram)[1][:n_components],
        prefix,
    )
