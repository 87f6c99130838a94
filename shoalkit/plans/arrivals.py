"""Fit a preprocessing pipeline once, save it, and apply the reloaded model to new records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalkit import ml
from shoalkit.functions.expressions import array_literal, to_double_array
from shoalkit.jobs import job
from shoalkit.operators.cleaning import coerce_numeric
from shoalkit.operators.columns import existing_columns
from shoalkit.operators.features import add_ranges
from shoalkit.plans.deliveries import delivered_files
from shoalkit.plans.preparation import (
    CATEGORIES,
    RANGE_FEATURES,
    parse_measures,
    load_raw_readings,
)
from shoalkit.plans.scoring import fit_and_reload, logged_requests, training_features
from shoalkit.runtime import materialize
from shoalkit.sources import sheets
from shoalkit.sources.requests import check_requests
from shoalkit.sources.tables import MEASURES, MODEL_FEATURES, read_table
from shoalkit.sources.workspace import Workspace

_CANDIDATE_FEATURES = [*CATEGORIES, *MEASURES]
# Maps each text column to the prefix of its encoded output column.
_ENCODED_COLUMNS = {"name_of_monitoring_location": "location"} | CATEGORIES


def preparation_pipeline() -> Pipeline:
    """Build a pipeline of label encoding, median imputation, outlier capping, standardization and variance filtering."""
    return Pipeline(
        stages=[
            ml.LabelEncoder(inputCols=list(CATEGORIES)),
            ml.MedianImputer(inputCols=MEASURES),
            ml.FenceCapper(inputCols=MEASURES, collapseFlat=True),
            ml.Standardizer(inputCols=_CANDIDATE_FEATURES),
            ml.VarianceFilter(inputCols=_CANDIDATE_FEATURES),
        ]
    )


def prepare_deliveries(files_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute features for each record in the delivered files, skipping records with too many fields."""
    records_df = sheets.read_sheets(files_df, ["file_id"], _CANDIDATE_FEATURES).filter(
        col("status") != sheets.TOO_LONG
    )
    prepared_df = model.transform(coerce_numeric(records_df, MEASURES))
    features = existing_columns(prepared_df, _CANDIDATE_FEATURES)
    output_cols = array_literal(features, "string").alias("features"), to_double_array(
        features
    ).alias("scaled_values")
    return prepared_df.select("file_id", "record_no", *output_cols, "unseen_category")


@job
def prepare_new_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessing pipeline on the readings, save it as ``model``, and apply it to the delivered records.

    Unseen categories are treated as missing and flagged.
    """
    readings_df = parse_measures(load_raw_readings(spark, data_dir), *CATEGORIES)
    model = fit_and_reload(
        preparation_pipeline(), readings_df, Workspace(spark, out_dir)
    )
    return prepare_deliveries(delivered_files(spark, data_dir), model)


@job
def saved_category_encoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a label encoder on the readings, save it as ``model``, and apply it to the delivered records.

    Encodes location names, types and states. Missing values get the code of the column's most frequent value,
    and unseen values get null. Records with too many fields are skipped.
    """
    encoder = Pipeline(
        stages=[ml.LabelEncoder(inputCols=list(_ENCODED_COLUMNS), fillUnseen=False)]
    )
    model = fit_and_reload(
        encoder,
        read_table(spark, data_dir, "station_readings"),
        Workspace(spark, out_dir),
    )
    records_df = sheets.read_sheets(
        delivered_files(spark, data_dir), ["file_id"], list(_ENCODED_COLUMNS)
    )
    # A high-cardinality join first scans the records for hot keys, so materialize them to parse only once.
    records_df = materialize(
        records_df.filter(col("status") != sheets.TOO_LONG).select(
            "file_id", "record_no", *_ENCODED_COLUMNS
        )
    )
    code_cols = (
        col(name).alias(f"{prefix}_code") for name, prefix in _ENCODED_COLUMNS.items()
    )
    return model.transform(records_df).select("file_id", "record_no", *code_cols)


def projection_pipeline() -> Pipeline:
    """Build a pipeline of robust scaling, followed by truncated SVD and sparse components of the scaled features."""
    stages = ml.RobustScaler, ml.TruncatedSvd, ml.SparseComponents
    return Pipeline(stages=[stage(inputCols=MODEL_FEATURES) for stage in stages])


def project_requests(requests_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Deduplicate the valid requests and return their SVD and sparse component scores, with the sparse loadings."""
    _, svd, sparse = (stage.getModel() for stage in model.stages)
    valid_df = add_ranges(
        check_requests(requests_df).filter("accepted"), RANGE_FEATURES
    ).select("request_id", *MODEL_FEATURES)
    return model.transform(valid_df.distinct()).select(
        "request_id",
        to_double_array(svd.outputs).alias("svd_scores"),
        to_double_array(sparse.outputs).alias("sparse_scores"),
        array_literal(sparse.loadings, "array<double>").alias("sparse_loadings"),
    )


@job
def project_new_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit two 2-D projections on the component table, save them as ``model``, and apply both to the logged requests."""
    model = fit_and_reload(
        projection_pipeline(),
        training_features(spark, data_dir),
        Workspace(spark, out_dir),
    )
    return project_requests(logged_requests(spark, data_dir), model)
