"""Chart data, aggregated in Spark so that it is small enough to plot."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from shoalkit.functions.arrays import chunk_slices
from shoalkit.functions.blocks import Block, fold
from shoalkit.functions.expressions import (
    unpivot_numeric,
    literal_at,
    quoted,
    to_double_array,
)
from shoalkit.operators.profiling import fenced_cells
from shoalkit.operators.quantiles import Quartiles
from shoalkit.runtime import create_small_df

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
EDGE_EPSILON = 1e-9


def bin_count(summary: Quartiles, rows: int) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, or 1 for a constant column."""
    span = summary.high - summary.low
    if not span:
        return 1
    width = min(
        span / (math.log2(rows) + 1), 2 * summary.iqr / rows ** (1 / 3) or math.inf
    )
    return math.ceil(span / width - EDGE_EPSILON)


def _chart_range(summary: Quartiles) -> tuple[float, float]:
    margin = 0.5 if summary.low == summary.high else 0.0
    return summary.low - margin, summary.high + margin


def compute_histograms(
    df: DataFrame, quartiles: Mapping[str, Quartiles], rows: int
) -> DataFrame:
    """Compute an equal-width histogram over the range of each column in ``quartiles``, including empty bins."""
    ranges = [_chart_range(summary) for summary in quartiles.values()]
    low = literal_at([start for start, _ in ranges], "double", "position")
    span = literal_at([end - start for start, end in ranges], "double", "position")
    bins = literal_at(
        [bin_count(summary, rows) for summary in quartiles.values()], "int", "position"
    )

    bin_index = least(
        floor(try_divide((col("value") - low) * bins, span) + EDGE_EPSILON), bins - 1
    )
    values_df = df.select(unpivot_numeric(list(quartiles))).dropna()
    binned_df = values_df.select(
        "position", bin_index.cast("int").alias("bin_no"), lit(1).alias("n")
    )
    measures_df = df.sparkSession.range(len(quartiles), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    all_bins_df = measures_df.select(
        "position",
        explode(sequence(lit(0), bins - 1)).alias("bin_no"),
        lit(0).alias("n"),
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("position", "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    return counts_df.select(
        literal_at(quartiles, "string", "position").alias("measure"),
        "bin_no",
        (low + span * col("bin_no") / bins).alias("low_edge"),
        (low + span * (col("bin_no") + 1) / bins).alias("high_edge"),
        "n",
    )


def compute_density_curves(
    df: DataFrame, columns: Sequence[str], grid_size: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per column on an evenly spaced grid over its range, using Scott's bandwidth.

    Constant and empty columns are skipped.
    """
    schema = "measure string, grid_no int, grid_value double, density double"
    stats_df = (
        df.select(unpivot_numeric(columns))
        .groupBy("position")
        .agg(
            count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            stddev_samp("value").alias("deviation"),
        )
    )
    column_stats = sorted(stats_df.filter("low < high").collect())
    if not column_stats:
        return create_small_df(df.sparkSession, [], schema)
    grids = np.array(
        [np.linspace(row.low, row.high, grid_size) for row in column_stats]
    )
    bandwidths = np.array([row.deviation * row.n**-0.2 for row in column_stats])

    def compute_kernel_sums(block: Block) -> np.ndarray:
        sums = np.zeros_like(grids)
        for index, column in enumerate(block["x"].T):
            values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
            for chunk in chunk_slices(len(values), 1024):
                offsets = (grids[index][:, None] - values[chunk]) / bandwidths[index]
                sums[index] += np.exp(-0.5 * offsets * offsets) @ counts[chunk]
        return sums

    names = [columns[row.position] for row in column_stats]
    sums = fold(df.select(to_double_array(names).alias("x")), compute_kernel_sums)
    densities = (
        sums
        / (bandwidths * [row.n for row in column_stats] * math.sqrt(2 * math.pi))[
            :, None
        ]
    )
    rows = [
        (name, step, grid[step], density[step])
        for name, grid, density in zip(names, grids, densities)
        for step in range(grid_size)
    ]
    return create_small_df(df.sparkSession, rows, schema)


def compute_box_plots(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return each column's quartiles, whiskers (min and max within Tukey's fences) and outlier count."""
    inlier_value = when(isnull("side"), col("value"))
    whiskers_df = (
        fenced_cells(df, quartiles)
        .groupBy("measure")
        .agg(F.min(inlier_value), F.max(inlier_value), count("side"))
    )
    rows = [
        (
            name,
            low,
            quartiles[name].q1,
            quartiles[name].median,
            quartiles[name].q3,
            high,
            n_outliers,
        )
        for name, low, high, n_outliers in whiskers_df.collect()
    ]
    schema = (
        "measure string, low_whisker double, q1 double, median_value double, q3 double, "
        "high_whisker double, n_outliers bigint"
    )
    return create_small_df(df.sparkSession, rows, schema)


def _equal_width_bin(
    name: str, low: float | None, high: float | None, bins: int
) -> Column:
    """Return the zero-based bin index. ``high`` falls in the last bin, and a constant column maps to bin 0."""
    if low == high:
        return lit(0)
    return least(
        floor(bins * (col(quoted(name)) - float(low)) / (high - low)), lit(bins - 1)
    ).cast("int")


def aggregate_scatter_grid(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    shade: str | None = None,
    bins: int = 50,
) -> DataFrame:
    """Aggregate points into a 2D grid so that a scatter plot scales to any row count.

    Returns one row per non-empty cell and ``by`` group, with ``n_points``, the mean coordinates and, if given,
    the mean of the ``shade`` column.
    """
    x_min, x_max, y_min, y_max = df.agg(
        *(agg_fn(quoted(name)) for name in (x, y) for agg_fn in (F.min, F.max))
    ).first()
    means = [avg(quoted(name)).alias(f"mean_{name}") for name in (x, y, shade) if name]
    return (
        df.dropna(subset=[quoted(x), quoted(y)])
        .withColumns(
            {
                "x_bin": _equal_width_bin(x, x_min, x_max, bins),
                "y_bin": _equal_width_bin(y, y_min, y_max, bins),
            }
        )
        .groupBy("x_bin", "y_bin", *by)
        .agg(count("*").alias("n_points"), *means)
    )
