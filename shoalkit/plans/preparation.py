"""Preprocessing shared by most other jobs: convert raw station readings to numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalkit.jobs import job
from shoalkit.operators.cleaning import (
    coerce_numeric,
    drop_incomplete_rows,
    build_iqr_capper,
    impute_and_cap,
    build_median_imputer,
)
from shoalkit.operators.encoding import CategoryLevels
from shoalkit.operators.features import (
    add_indicators,
    add_ranges,
    scale_declared_ranges,
)
from shoalkit.operators.quantiles import OrderStatistics, Quartiles
from shoalkit.runtime import materialize
from shoalkit.sources.sheets import MIN_PRESENT_FIELDS
from shoalkit.sources.tables import MEASURES, SAMPLE_MEASURES, SHEET_COLUMNS, read_table
from shoalkit.sources.workspace import Workspace

RANGE_FEATURES = {
    "temperature_range": ("min_temperature", "max_temperature"),
    "do_range": ("min_dissolved_oxygen", "max_dissolved_oxygen"),
    "ph_range": ("min_ph", "max_ph"),
    "conductivity_range": ("min_conductivity", "max_conductivity"),
}
TYPE_FLAGS = {"type_lake": "LAKE", "type_tank": "TANK", "type_wetland": "WETLAND"}
CANDIDATE_FEATURES = (*MEASURES, *RANGE_FEATURES, *TYPE_FLAGS)
# Maps each categorical column to the prefix of its derived columns.
CATEGORIES = {"type_water_body": "type", "state_name": "state"}

# Expected (min, max) range of each scoring measure.
DECLARED_RANGES = {
    "max_fecal_coliform": (0, 2000),
    "min_fecal_coliform": (0, 1000),
    "max_bod": (0, 10),
    "min_bod": (0, 8),
    "max_temperature": (15, 40),
    "min_temperature": (5, 25),
    "max_nitrate_n_nitrite_n": (0, 12),
    "min_nitrate_n_nitrite_n": (0, 6),
    "max_conductivity": (100, 1500),
    "max_total_coliform": (50, 3000),
    "min_dissolved_oxygen": (1, 10),
    "min_ph": (4, 9),
}


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw station readings, partitioned for parallel parsing."""
    return read_table(spark, data_dir, "station_readings", spread=True)


def parse_measures(readings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and the numeric measures, materialized so the strings are parsed only once."""
    return materialize(
        coerce_numeric(readings.select(*passthrough_columns, *MEASURES), MEASURES)
    )


def impute_and_cap_measures(readings: DataFrame) -> DataFrame:
    """Return ``row_id`` and the median-imputed, outlier-capped measures; a measure with no numeric values becomes 0."""
    return impute_and_cap(parse_measures(readings, "row_id"), MEASURES)[0].fillna(0.0)


def get_complete_measures(readings: DataFrame) -> DataFrame:
    """Return ``row_id`` and the measures for readings where every measure is numeric."""
    return materialize(
        drop_incomplete_rows(readings.select("row_id", *MEASURES), MEASURES)
    )


def load_complete_samples(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SAMPLE_MEASURES
) -> DataFrame:
    """Load the laboratory samples whose ``features`` are all finite."""
    return drop_incomplete_rows(read_table(spark, data_dir, "water_samples"), features)


def derive_features(
    parsed_df: DataFrame,
    quartiles: dict[str, Quartiles],
    flag_columns: Sequence[str] = (),
) -> DataFrame:
    """Impute the measures, add range features, then cap outliers in the measures, ranges and ``flag_columns``.

    ``quartiles`` must describe the imputed measures. A measure with no numeric values is filled with 0.
    """
    derived_df = add_ranges(
        build_median_imputer(quartiles).transform(parsed_df).fillna(0.0, MEASURES),
        RANGE_FEATURES,
    )
    return build_iqr_capper(
        quartiles
        | OrderStatistics(derived_df, [*RANGE_FEATURES, *flag_columns]).quartiles()
    ).transform(derived_df)


def build_candidate_features(readings: DataFrame) -> DataFrame:
    """Build the 23 ``CANDIDATE_FEATURES`` for readings with a station code, keeping the ID, code and water body type.

    Returns no rows if any measure has no numeric values, since that measure cannot be imputed.
    """
    passthrough_columns = "row_id", "stn_code", "type_water_body"
    parsed_df = parse_measures(readings.dropna(subset="stn_code"), *passthrough_columns)
    quartiles = OrderStatistics(parsed_df, MEASURES).filled_quartiles()
    if len(quartiles) < len(MEASURES):
        parsed_df = parsed_df.limit(0)
    flagged_df = add_indicators(parsed_df, "type_water_body", TYPE_FLAGS)
    return derive_features(flagged_df, quartiles, list(TYPE_FLAGS)).select(
        *passthrough_columns, *CANDIDATE_FEATURES
    )


@job
def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw readings with fewer than five non-null fields and cast the measures to numeric."""
    readings = load_raw_readings(spark, data_dir).dropna(
        thresh=MIN_PRESENT_FIELDS, subset=SHEET_COLUMNS
    )
    return coerce_numeric(readings, MEASURES)


@job
def clean_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate clustering features: imputed measures, ranges and water body flags, with outliers capped."""
    return build_candidate_features(load_raw_readings(spark, data_dir)).drop(
        "type_water_body"
    )


@job
def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal encoding of each water body type and state."""
    levels = CategoryLevels.of(
        read_table(spark, data_dir, "station_readings"), list(CATEGORIES)
    ).table
    return levels.withColumn("code", levels.code.cast("int"))


@job
def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode water body type and state as arrays, dropping the first level of each.

    Writes the ``levels`` table; the level with code n corresponds to array index n - 1.
    """
    readings = read_table(spark, data_dir, "station_readings").select(
        "row_id", *CATEGORIES
    )
    levels = CategoryLevels.of(readings, list(CATEGORIES))
    Workspace(spark, out_dir).write_table("levels", levels.table)
    for column, prefix in CATEGORIES.items():
        readings = levels.one_hot(readings, column, f"{prefix}_dummies")
    return readings.drop(*CATEGORIES)


@job
def fixed_range_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the twelve scoring measures from their declared ranges to [-3, 3] without fitting a scaler."""
    measures = load_raw_readings(spark, data_dir).select("row_id", *DECLARED_RANGES)
    return scale_declared_ranges(
        coerce_numeric(measures, list(DECLARED_RANGES)), DECLARED_RANGES
    )
