"""Standard and robust feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from shoalkit.functions.expressions import exact_mean, exact_dispersion, rescale
from shoalkit.models import Model
from shoalkit.operators.moments import Moments
from shoalkit.operators.quantiles import OrderStatistics


@dataclass
class Scaler(Model):
    """Replaces each column with (value - centre) / divisor."""

    columns: list[str]
    centres: np.ndarray
    divisors: np.ndarray

    @classmethod
    def standardizing(cls, moments: Moments) -> Scaler:
        """Build a standard scaler from precomputed moments."""
        return cls(moments.columns, moments.mean, moments.divisor)

    def transform(self, df: DataFrame) -> DataFrame:
        params = zip(self.columns, self.centres, self.divisors)
        return df.withColumns(
            {name: rescale(name, centre, divisor) for name, centre, divisor in params}
        )


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the mean and population stddev of non-missing values. Constant columns scale to exactly 0."""
    means, stddevs = df.agg(
        array(*map(exact_mean, columns)),
        array(*(exact_dispersion("stddev_pop", name) for name in columns)),
    ).first()
    centres = np.array([mean or 0.0 for mean in means])
    return Scaler(
        list(columns), centres, np.array([stddev or 1.0 for stddev in stddevs])
    )


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the median and IQR, which are robust to outliers. An IQR of 0 is replaced with 1."""
    quartiles = OrderStatistics(df, columns).quartiles()
    medians = np.array([summary.median for summary in quartiles.values()])
    return Scaler(
        list(quartiles),
        medians,
        np.array([summary.iqr or 1.0 for summary in quartiles.values()]),
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to zero mean and unit population variance."""
    return fit_standard_scaler(df, columns).transform(df)
