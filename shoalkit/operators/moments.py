"""Single-pass means, covariances and correlations, computed from mergeable summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shoalkit.functions.blocks import Block, fold
from shoalkit.functions.expressions import to_double_array


def summarize_rows(values: np.ndarray) -> tuple:
    """Return the row count, column means and scatter matrix (centred cross products) of ``values``."""
    mean = values[0] + (values - values[0]).mean(axis=0)
    centred = values - mean
    return len(values), mean, centred.T @ centred


def merge_summaries(left: tuple, right: tuple) -> tuple:
    """Merge two summaries with Chan's algorithm, which is numerically stable when the means are far from 0."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    count = n_left + n_right
    delta = mean_right - mean_left
    weight = n_right / max(count, 1)
    return (
        count,
        mean_left + delta * weight,
        scatter_left + scatter_right + np.outer(delta, delta) * n_left * weight,
    )


@dataclass
class Moments:
    """Row count, column means and scatter matrix. The scatter of a constant column is exactly zero."""

    columns: list[str]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        return cls(
            list(columns),
            0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of imputed columns. Nulls are treated as 0, so an all-null column is constant."""
        vectors = df.select(to_double_array(columns).alias("x"))
        summary = fold(
            vectors,
            lambda block: summarize_rows(np.nan_to_num(block["x"])),
            merge_summaries,
        )
        return cls(list(columns), *summary) if summary else cls.empty(columns)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both datasets."""
        summaries = [
            (moments.count, moments.mean, moments.scatter) for moments in (self, other)
        ]
        return Moments(self.columns, *merge_summaries(*summaries))

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments of a subset of the columns."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            list(columns),
            self.count,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def variance(self) -> np.ndarray:
        """Population variances."""
        return np.diag(self.scatter) / max(self.count, 1)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.variance)

    @property
    def divisor(self) -> np.ndarray:
        """Divisors for standardization: the standard deviation, or 1 for a constant column."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    def standardized(self) -> Moments:
        """Return the moments of the standardized columns without rescanning the data."""
        scatter = self.scatter / np.outer(self.divisor, self.divisor)
        return Moments(self.columns, self.count, np.zeros_like(self.mean), scatter)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        norms = np.sqrt(np.diag(self.scatter))
        return _safe_ratio(self.scatter, np.outer(norms, norms))


def _safe_ratio(cross_products: np.ndarray, scale: np.ndarray) -> np.ndarray:
    ratio = np.clip(
        np.divide(
            cross_products,
            scale,
            out=np.full(cross_products.shape, np.nan),
            where=scale > 0,
        ),
        -1,
        1,
    )
    np.fill_diagonal(ratio, np.sign(np.diag(ratio)))
    return ratio


def _summarize_pairs(block: Block) -> np.ndarray:
    """Compute pairwise counts, means, sums of squares and cross products.

    Entry (i, j) describes column i over the rows where both i and j are finite.
    """
    values = np.ascontiguousarray(block["x"].T)
    is_finite = np.isfinite(values)
    summary = np.zeros((4, len(values), len(values)))
    for i, j in zip(*np.triu_indices(len(values))):
        both_finite = is_finite[i] & is_finite[j]
        pair = np.stack([values[i][both_finite], values[j][both_finite]]).T
        if len(pair):
            count, mean, scatter = summarize_rows(pair)
            summary[:, i, j] = count, mean[0], scatter[0, 0], scatter[0, 1]
            summary[:, j, i] = count, mean[1], scatter[1, 1], scatter[0, 1]
    return summary


def _merge_pair_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the summaries of all column pairs; a vectorized ``merge_summaries``."""
    (n_left, mean_left, *_), (n_right, mean_right, *_) = left, right
    count, _, sxx, sxy = left + right
    delta = mean_right - mean_left
    weight = n_right / np.maximum(count, 1)
    factor = n_left * weight
    return np.stack(
        [
            count,
            mean_left + delta * weight,
            sxx + delta * delta * factor,
            sxy + delta * delta.T * factor,
        ]
    )


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and correlation of each column pair, using pairwise-complete observations."""
    summary = fold(
        df.select(to_double_array(columns).alias("x")),
        _summarize_pairs,
        _merge_pair_summaries,
    )
    count, _, sxx, sxy = (
        np.zeros((4, len(columns), len(columns))) if summary is None else summary
    )
    return count.astype(np.int64), _safe_ratio(sxy, np.sqrt(sxx) * np.sqrt(sxx.T))
