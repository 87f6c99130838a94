"""Schemas, column groups and readers for the water monitoring tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    every,
    isnotnull,
    monotonically_increasing_id,
    when,
)

from shoalkit.functions.expressions import parse_number, quoted, unpivot_text
from shoalkit.operators.columns import sanitize_column_names
from shoalkit.runtime import cores, materialize
from shoalkit.sources.files import HadoopPath
from shoalkit.sources.sheets import null_if_missing

# Quantities reported by a station, each with a minimum and a maximum per period.
QUANTITIES = (
    "temperature",
    "dissolved_oxygen",
    "ph",
    "conductivity",
    "bod",
    "nitrate_n_nitrite_n",
    "fecal_coliform",
    "total_coliform",
)
MEASURES = tuple(
    f"{bound}_{quantity}" for quantity in QUANTITIES for bound in ("min", "max")
)
TEXT_COLUMNS = ("name_of_monitoring_location", "type_water_body", "state_name")
SHEET_COLUMNS = ("stn_code", *TEXT_COLUMNS, *MEASURES)

# Input features for the principal component table, in the order the model expects.
MODEL_FEATURES = (
    "max_fecal_coliform",
    "min_temperature",
    "max_bod",
    "max_temperature",
    "max_conductivity",
    "temperature_range",
    "min_fecal_coliform",
    "max_total_coliform",
    "min_bod",
    "min_dissolved_oxygen",
    "min_nitrate_n_nitrite_n",
    "min_ph",
    "max_nitrate_n_nitrite_n",
)
ORIGINAL_FEATURES = tuple(f"orig_{name}" for name in MODEL_FEATURES)
COMPONENTS = ("pc1", "pc2", "pc3", "pc4", "pc5")
SAMPLE_MEASURES = (
    "ph",
    "hardness",
    "dissolved_solids",
    "chloride",
    "sulphate",
    "turbidity",
)


def _columns_ddl(columns: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in columns)


SCHEMAS = {
    "station_readings": f"row_id bigint, stn_code bigint, {_columns_ddl(TEXT_COLUMNS + MEASURES, 'string')}",
    "station_files": "file_id bigint, file_name string, exported_at timestamp, content binary",
    "station_components": (
        f"point_id bigint, {_columns_ddl(COMPONENTS + ORIGINAL_FEATURES, 'double')}, stn_code bigint, water_body_type string"
    ),
    "water_samples": f"sample_id bigint, {_columns_ddl(SAMPLE_MEASURES, 'double')}, potability int",
    "prediction_requests": "request_id bigint, sent_at timestamp, body string",
    "saved_models": "model_name string, algorithm string, eps double, min_samples int",
    "saved_centres": f"model_name string, node_no int, cluster_no int, {_columns_ddl(COMPONENTS, 'double')}",
    "saved_mixtures": (
        f"model_name string, cluster_no int, weight double, {_columns_ddl(COMPONENTS, 'double')}, "
        "covariance array<double>"
    ),
    "saved_labels": "point_id bigint, model_name string, cluster_no int",
}

# The unique ID column of each table that has one.
PRIMARY_KEYS = {
    "station_readings": "row_id",
    "station_files": "file_id",
    "station_components": "point_id",
    "water_samples": "sample_id",
}

WHOLE_NUMBERS = "whole numbers"
NUMBERS = "numbers"
TEXT = "text"

MIN_TASK_BYTES = 256 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def estimate_scan_tasks(spark: SparkSession, path: str) -> int:
    """Estimate the task count for expensive per-row work from the data size at ``path``, capped at one per core."""
    return max(
        1,
        min(
            cores(spark), math.ceil(HadoopPath(spark, path).usage()[1] / MIN_TASK_BYTES)
        ),
    )


def repartition_scan_if_needed(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition ``df`` if its source table has too few input splits to use the available cores.

    A table with at least one file or row group per core is never shuffled.
    """
    path = table_path(data_dir, name)
    num_files, size_bytes = HadoopPath(df.sparkSession, path).usage()
    num_tasks = estimate_scan_tasks(df.sparkSession, path)
    if max(num_files, size_bytes / ROW_GROUP_BYTES, 1) >= num_tasks:
        return df
    # Hash partitioning avoids the sort that round-robin needs, but only a unique key ensures an even distribution.
    return (
        df.repartition(num_tasks, PRIMARY_KEYS[name])
        if name in PRIMARY_KEYS
        else df.repartition(num_tasks)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table defined in ``SCHEMAS``. Set ``spread`` to repartition it if needed for expensive per-row work."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_scan_if_needed(df, data_dir, name) if spread else df


def read_csv_text(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = True
) -> DataFrame:
    """Read CSV files that share a header as string columns, converting missing tokens such as ``NA`` to null.

    ``multi_line`` allows line breaks in quoted fields but limits each file to one task. Without it, files are splittable.
    """
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"there is no CSV dataset at {path}")
    raw_df = spark.read.csv(
        path, header=True, multiLine=multi_line, escape='"', encoding=encoding
    )
    return raw_df.withColumns(
        {name: null_if_missing(quoted(name)) for name in raw_df.columns}
    )


def profile_string_columns(df: DataFrame) -> tuple[int, dict[str, str]]:
    """Return the row count and each string column's inferred type: ``WHOLE_NUMBERS``, ``NUMBERS`` or ``TEXT``."""

    def all_non_null_parsed(parsed: Column) -> Column:
        return every(when(isnotnull("value"), isnotnull(parsed)))

    is_integer = all_non_null_parsed(col("value").try_cast("bigint"))
    numeric_type = when(
        all_non_null_parsed(parse_number("value")),
        when(is_integer, WHOLE_NUMBERS).otherwise(NUMBERS),
    )
    profiles = (
        df.select(unpivot_text(df.columns))
        .groupBy("position")
        .agg(count("*"), numeric_type.otherwise(TEXT))
        .collect()
    )
    column_types = dict.fromkeys(df.columns, TEXT) | {
        df.columns[position]: column_type for position, _, column_type in profiles
    }
    return (profiles[0][1] if profiles else 0), column_types


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    multi_line: bool = True,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with ``read_csv_text`` and cast all-numeric columns, except those listed in ``as_text``."""
    text_df = read_csv_text(spark, path, encoding, multi_line)
    numeric_casts = {
        name: (
            col(quoted(name)).try_cast("bigint")
            if column_type == WHOLE_NUMBERS
            else parse_number(name)
        )
        for name, column_type in profile_string_columns(text_df.drop(*as_text))[
            1
        ].items()
        if column_type != TEXT
    }
    return text_df.withColumns(numeric_casts)


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the first of ``paths`` that exists, as CSV if it ends in ``.csv`` and as Parquet otherwise."""
    for path in map(str, paths):
        if HadoopPath(spark, path).exists():
            return (
                read_csv(spark, path)
                if path.endswith(".csv")
                else spark.read.parquet(path)
            )
    raise FileNotFoundError(
        f"none of these inputs exists: {', '.join(map(str, paths))}"
    )


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique, increasing ``id_column`` if it is missing, materializing the result to keep the IDs stable."""
    if id_column in df.columns:
        return df
    return materialize(df.select(monotonically_increasing_id().alias(id_column), "*"))


def read_custom_table(
    spark: SparkSession, data_dir: str, file_name: str, id_column: str
) -> DataFrame:
    """Read any CSV or Parquet table in ``data_dir``, sanitize its column names and add ``id_column`` if missing."""
    return with_row_ids(
        sanitize_column_names(read_first_existing(spark, [f"{data_dir}/{file_name}"])),
        id_column,
    )
