"""CSV import and export jobs for exchanging tables with other tools."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoalkit.functions.expressions import quoted, to_double_array
from shoalkit.jobs import job
from shoalkit.operators.columns import component_columns
from shoalkit.operators.joins import union_all
from shoalkit.runtime import try_run_steps, create_small_df
from shoalkit.sources.model_store import SOFT_SCORE_COLUMNS, expand_soft_scores
from shoalkit.sources.saved_models import SavedModelStore
from shoalkit.sources.tables import (
    SCHEMAS,
    profile_string_columns,
    read_csv,
    read_csv_text,
    read_table,
)
from shoalkit.sources.workspace import Workspace


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(
            col(quoted(field.name)).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


@job
def csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw readings to the ``readings`` CSV dataset and read them back, preserving their values.

    Only missing-value tokens such as ``NA`` change: they become null. Writes the row count and column profiles to
    the ``scan`` report.
    """
    workspace = Workspace(spark, out_dir)
    workspace.write_csv(
        "readings", read_table(spark, data_dir, "station_readings", spread=True)
    )
    raw_df = read_csv_text(spark, workspace.location("readings"))
    n_rows, column_profiles = profile_string_columns(raw_df)
    workspace.write_json("scan", {"n_rows": n_rows, "columns": column_profiles})
    return _cast_to_schema(raw_df, SCHEMAS["station_readings"])


@job
def label_csv_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export ``components`` as CSV and label it with saved k-means, fuzzy c-means and Gaussian mixture models.

    Writes one CSV table per model, named after it, with all input columns, the cluster and one column per soft score.
    Returns the rows read back from those tables. A failed model is listed in ``failures`` and does not stop the others.
    """
    workspace = Workspace(spark, out_dir)
    store = SavedModelStore(spark, data_dir)
    workspace.write_csv(
        "components", read_table(spark, data_dir, "station_components", spread=True)
    )
    points = read_csv(
        spark, workspace.location("components"), as_text=["water_body_type"]
    )
    loaders = {
        "kmeans_k3": store.prototypes,
        "fuzzy_k3": store.fuzzy,
        "gmm_k3": store.mixture,
    }
    schema = f"model_name string, {SCHEMAS['station_components']}, cluster_no int, scores array<double>"

    def predict_and_write(name: str) -> DataFrame:
        model = loaders[name](name)
        model.columns = component_columns(points)
        labelled_df = model.transform(points)
        prediction_columns = [
            "cluster_no",
            *(column for column in SOFT_SCORE_COLUMNS if column in labelled_df.columns),
        ]
        workspace.write_csv(
            name,
            expand_soft_scores(
                labelled_df.select(*points.columns, *prediction_columns), model
            ),
        )
        written_df = read_csv_text(spark, workspace.location(name))
        scores = to_double_array(written_df.columns[len(points.columns) + 1 :])
        return _cast_to_schema(
            written_df.withColumns({"model_name": lit(name), "scores": scores}), schema
        )

    tables, errors = try_run_steps(
        spark, {name: functools.partial(predict_and_write, name) for name in loaders}
    )
    workspace.write_json("failures", errors)
    return union_all([create_small_df(spark, [], schema), *tables.values()])
