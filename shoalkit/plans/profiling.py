"""Profiling and exploratory analysis jobs for the raw readings and the component table."""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, rint

from shoalkit.functions.expressions import array_literal
from shoalkit.jobs import job
from shoalkit.operators import charts, profiling
from shoalkit.operators.cleaning import (
    coerce_numeric,
    build_iqr_capper,
    impute_and_cap,
    build_median_imputer,
)
from shoalkit.operators.columns import (
    categorical_columns,
    component_columns,
    names_containing,
    numeric_columns,
)
from shoalkit.operators.quantiles import OrderStatistics, approximate_quantiles
from shoalkit.plans.preparation import parse_measures, load_raw_readings
from shoalkit.runtime import create_small_df, run_concurrently
from shoalkit.sources.tables import MEASURES, SHEET_COLUMNS, TEXT_COLUMNS, read_table
from shoalkit.sources.workspace import Workspace

# Keywords that match the x and y feature names for each scatter chart in the EDA report.
SUMMARY_CHARTS = (("temperature", "oxygen"), ("ph", "conductivity"))


@job
def null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the inferred type and null count of each raw column.

    Writes ``totals`` and a ``preview`` of the first five readings.
    """
    readings = load_raw_readings(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    profile_df = profiling.overview(readings, SHEET_COLUMNS)
    preview_df = profiling.preview(
        read_table(spark, data_dir, "station_readings"), "row_id"
    )
    stats, preview_rows = run_concurrently(
        spark, profile_df.collect, preview_df.collect
    )
    workspace.write_json(
        "totals",
        {
            "n_rows": stats[0].n_rows,
            "n_missing_cells": sum(row.n_null for row in stats),
        },
    )
    workspace.write_json("preview", preview_rows)
    return create_small_df(spark, stats, profile_df.schema.toNullable().toDDL())


@job
def non_numeric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cannot be cast to a number, and list the first examples."""
    return profiling.non_numeric_cells(
        load_raw_readings(spark, data_dir), "row_id", TEXT_COLUMNS + MEASURES
    )


@job
def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw measure's count, mean, standard error, standard deviation, range and exact quartiles."""
    return profiling.describe(
        parse_measures(load_raw_readings(spark, data_dir)), MEASURES
    )


@job
def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's 5th, 25th, 50th, 75th and 95th percentiles in a single scan."""
    measures = coerce_numeric(load_raw_readings(spark, data_dir), MEASURES)
    estimates = approximate_quantiles(measures, MEASURES, [0.05, 0.25, 0.5, 0.75, 0.95])
    percentile = rint(col("level") * 100).cast("int")
    return estimates.select(
        "measure", percentile.alias("percent_level"), "n_values", "estimate"
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of raw measures over rows where both are non-null."""
    return profiling.correlations(
        coerce_numeric(load_raw_readings(spark, data_dir), MEASURES), MEASURES
    )


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of every text column and rank them by frequency."""
    readings = read_table(spark, data_dir, "station_readings")
    return profiling.ranked_values(readings, TEXT_COLUMNS).withColumnRenamed(
        "n", "n_readings"
    )


@job
def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of each imputed and capped measure, with an automatic bin count."""
    parsed = parse_measures(load_raw_readings(spark, data_dir))
    capped, quartiles = impute_and_cap(parsed, MEASURES, collapse_flat=True)
    ranges = {
        name: replace(
            summary,
            low=max(summary.low, summary.fences[0]),
            high=min(summary.high, summary.fences[1]),
        )
        for name, summary in quartiles.items()
    }
    return charts.compute_histograms(capped, ranges, parsed.count()).withColumnRenamed(
        "n", "n_readings"
    )


@job
def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each imputed and capped measure."""
    capped, _ = impute_and_cap(
        parse_measures(load_raw_readings(spark, data_dir)), MEASURES, collapse_flat=True
    )
    return charts.compute_density_curves(capped, MEASURES)


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each imputed measure before and after outlier capping."""
    parsed = parse_measures(load_raw_readings(spark, data_dir))
    statistics = OrderStatistics(parsed, MEASURES)
    quartiles = statistics.filled_quartiles()
    imputed = build_median_imputer(quartiles).transform(parsed)
    capper = build_iqr_capper(quartiles)
    before, after = run_concurrently(
        spark,
        lambda: charts.compute_box_plots(imputed, quartiles),
        lambda: charts.compute_box_plots(
            capper.transform(imputed), statistics.filled_quartiles(capper.bounds)
        ),
    )
    stages = before.withColumn("stage", lit("before")).unionByName(
        after.withColumn("stage", lit("after"))
    )
    return stages.select("measure", "stage", *before.columns[1:])


@job
def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the component table's original features, ranked by descending mean.

    Writes ``column_kinds``, feature ``correlations``, ``category_counts`` and the binned data
    for two scatter charts.
    """
    points = read_table(spark, data_dir, "station_components")
    workspace = Workspace(spark, out_dir)
    features = numeric_columns(
        points, exclude=["point_id", "stn_code", *component_columns(points)]
    )
    categorical_cols = categorical_columns(points)
    workspace.write_json(
        "column_kinds", {"numeric": features, "categorical": categorical_cols}
    )

    def write_counts() -> None:
        workspace.write_csv(
            "category_counts",
            profiling.ranked_values(points, categorical_cols).orderBy(
                "column_name", "place"
            ),
        )

    def write_chart(keywords: tuple[str, str]) -> None:
        axes = (names_containing(features, keyword)[0] for keyword in keywords)
        workspace.write_csv(
            f"chart_{'_'.join(keywords)}", charts.aggregate_scatter_grid(points, *axes)
        )

    summary, *_ = run_concurrently(
        spark,
        lambda: profiling.describe(points, features),
        lambda: workspace.write_json(
            "correlations", profiling.correlations(points, features).collect()
        ),
        write_counts,
        *(functools.partial(write_chart, keywords) for keywords in SUMMARY_CHARTS),
    )
    ranked_features = [
        row.measure
        for row in sorted(summary.collect(), key=lambda row: -(row.mean_value or 0))
    ]
    return summary.select(
        col("measure").alias("feature"),
        array_position(array_literal(ranked_features, "string"), col("measure"))
        .cast("int")
        .alias("place"),
        col("n_values").alias("n_points"),
        *summary.drop("measure", "n_values").columns,
    )
