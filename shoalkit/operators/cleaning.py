"""Numeric type coercion, missing value imputation and outlier capping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, ifnull, lit, min_by, struct
from pyspark.sql.types import StringType

from shoalkit.functions.expressions import (
    clamp,
    array_to_columns,
    fill,
    finite_or_null,
    evaluate_once,
    parse_number,
    quoted,
    unpivot_text,
)
from shoalkit.models import Model
from shoalkit.operators.quantiles import OrderStatistics, Quartiles

# Values this close to a bound are treated as equal to it, to allow for floating-point error in the bound.
TOLERANCE = 1e-9


def to_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double, with null for anything that is not a finite number."""
    return (
        parse_number(name)
        if isinstance(df.schema[name].dataType, StringType)
        else finite_or_null(name)
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. Non-numeric strings, NaN and infinities become null."""
    return df.withColumns({name: to_finite_double(df, name) for name in columns})


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and drop rows where any of them is not a finite number."""
    return (
        df.withColumn(
            "_numbers",
            evaluate_once(array(*(to_finite_double(df, name) for name in columns))),
        )
        .withColumns(array_to_columns("_numbers", columns))
        .drop("_numbers")
        .dropna(subset=list(map(quoted, columns)))
    )


@dataclass
class ValueImputer(Model):
    """Imputes missing values with a constant per column."""

    values: dict[str, float | str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: fill(name, value) for name, value in self.values.items()}
        )


def build_median_imputer(quartiles: Mapping[str, Quartiles]) -> ValueImputer:
    """Build an imputer that fills each column in ``quartiles`` with its median."""
    return ValueImputer({name: summary.median for name, summary in quartiles.items()})


def fit_mode_imputer(df: DataFrame, columns: Sequence[str]) -> ValueImputer:
    """Fit a mode imputer for string columns. Ties resolve to the smallest value; all-null columns stay null."""
    counts_df = (
        df.select(unpivot_text(columns)).dropna().groupBy("position", "value").count()
    )
    modes_df = counts_df.groupBy("position").agg(
        min_by("value", struct(-col("count"), "value"))
    )
    return ValueImputer(
        {columns[position]: value for position, value in sorted(modes_df.collect())}
    )


@dataclass
class OutlierCapper(Model):
    """Clips each column in ``bounds`` to its lower and upper bound."""

    bounds: dict[str, tuple[float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: clamp(name, *bounds) for name, bounds in self.bounds.items()}
        )


def build_iqr_capper(
    quartiles: Mapping[str, Quartiles], collapse_flat: bool = False
) -> OutlierCapper:
    """Build a capper that clips values to Tukey's fences.

    Columns with an IQR of 0, such as rare flags, would become constant, so they are skipped unless
    ``collapse_flat`` is set.
    """
    return OutlierCapper(
        {
            name: summary.fences
            for name, summary in quartiles.items()
            if collapse_flat or summary.iqr
        }
    )


def impute_and_cap(
    df: DataFrame, columns: Sequence[str], collapse_flat: bool = False
) -> tuple[DataFrame, dict[str, Quartiles]]:
    """Impute medians in numeric columns, then cap outliers. Also returns the post-imputation quartiles."""
    quartiles = OrderStatistics(df, columns).filled_quartiles()
    imputed_df = build_median_imputer(quartiles).transform(df)
    return build_iqr_capper(quartiles, collapse_flat).transform(imputed_df), quartiles


def flag_quantile_band(
    df: DataFrame, columns: Sequence[str], low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Add an ``in_band`` flag, true when every column is between its own ``low`` and ``high`` quantiles.

    All quantiles are computed on the unfiltered input. Null and non-finite values are out of band.
    """
    bands = OrderStatistics(df, columns).quantiles([low, high])
    in_band = lit(len(bands) == len(columns))
    for name, (lower, upper) in bands.items():
        in_band &= col(quoted(name)).between(lower - TOLERANCE, upper + TOLERANCE)
    return df.withColumn("in_band", ifnull(in_band, lit(False)))
