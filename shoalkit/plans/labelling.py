"""Jobs that apply saved models to the component table without refitting."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct
from pyspark.sql.types import StructType

from shoalkit.functions.expressions import literal_at
from shoalkit.jobs import job
from shoalkit.operators.joins import join_results, lookup_join, union_all
from shoalkit.operators.validity.clusters import NOISE
from shoalkit.plans.clusters import FUZZY_MODELS, KMEANS_MODELS
from shoalkit.runtime import ScratchSpace, create_small_df, run_concurrently
from shoalkit.sources.model_store import write_labelled
from shoalkit.sources.saved_models import SavedModelStore
from shoalkit.sources.tables import COMPONENTS, TEXT_COLUMNS, read_table
from shoalkit.sources.workspace import Workspace


def _apply_models(
    points: DataFrame,
    model_names: Sequence[str],
    predict: Callable[[str, DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Return one row per point and model with the ``schema`` columns added by ``predict``, in a single scan."""
    fields = StructType.fromDDL(schema).names
    result_columns = [f"_result_{index}" for index in range(len(model_names))]
    for name, result_column in zip(model_names, result_columns):
        points = predict(name, points).select(
            *points.columns, struct(lit(name), *fields).alias(result_column)
        )
    predictions = array(*result_columns).cast(
        f"array<struct<model_name string, {schema}>>"
    )
    return points.select("point_id", inline(predictions)).select(
        "model_name", "point_id", *fields
    )


@job
def nearest_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest saved k-means centre or SOM node."""
    store = SavedModelStore(spark, data_dir)

    def assign_prototypes(name: str, points: DataFrame) -> DataFrame:
        assigned_df = store.prototypes(name).locate(points)
        return assigned_df.withColumn(
            "node_no", literal_at(store.node_numbers(name), "int", "prototype")
        )

    model_names = store.with_centres([*KMEANS_MODELS, "som_k3"])
    schema = "node_no int, cluster_no int, squared_distance double"
    return _apply_models(
        read_table(spark, data_dir, "station_components", spread=True),
        model_names,
        assign_prototypes,
        schema,
    )


@job
def gmm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point's component probabilities under each saved Gaussian mixture model."""
    store = SavedModelStore(spark, data_dir)
    return _apply_models(
        read_table(spark, data_dir, "station_components", spread=True),
        store.with_mixtures(),
        lambda name, points: store.mixture(name).transform(points),
        "cluster_no int, probabilities array<double>, log_density double",
    )


@job
def fuzzy_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = FUZZY_MODELS,
) -> DataFrame:
    """Predict each point's cluster memberships under the saved fuzzy c-means models.

    Writes one labelled table per model, named after it, overwriting only that model's previous output.
    """
    points = read_table(spark, data_dir, "station_components")
    store = SavedModelStore(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    schema = "model_name string, point_id bigint, cluster_no int, certainty double, memberships array<double>"
    empty_df = create_small_df(spark, [], schema)

    def predict_and_write(name: str) -> DataFrame:
        model = store.fuzzy(name)
        written_df = write_labelled(workspace, name, model.transform(points), model)
        return written_df.withColumn("model_name", lit(name)).select(empty_df.columns)

    tables = run_concurrently(
        spark,
        *(
            functools.partial(predict_and_write, name)
            for name in store.with_centres(models)
        ),
    )
    return union_all([empty_df, *tables])


@job
def attach_station_attributes(
    spark: SparkSession, data_dir: str, model: str = "ward_k3"
) -> DataFrame:
    """Join each point to its saved label and to the name, type and state from its station's first reading."""
    points = read_table(spark, data_dir, "station_components").select(
        "point_id", "stn_code", "pc1", "pc2"
    )
    readings = read_table(spark, data_dir, "station_readings").dropna(subset="stn_code")
    first_row_ids = (
        readings.groupBy("stn_code")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id")
    )
    stations = readings.join(first_row_ids, "row_id", "left_semi").select(
        "stn_code", "row_id", *TEXT_COLUMNS
    )
    enriched_df = lookup_join(points, stations, ["stn_code"], "point_id", "left")
    return join_results(
        enriched_df, "point_id", SavedModelStore(spark, data_dir).labels(model)
    ).select(
        *points.columns,
        "cluster_no",
        isnotnull("row_id").alias("station_found"),
        *TEXT_COLUMNS,
    )


@job
def split_noise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "dbscan_fine",
) -> DataFrame:
    """Write a density-based model's points to separate ``clustered`` and ``noise`` tables and return their union."""
    points = read_table(spark, data_dir, "station_components")
    workspace = Workspace(spark, out_dir)
    with ScratchSpace() as scratch:
        labelled_df = scratch.cache(
            points.join(SavedModelStore(spark, data_dir).labels(model), "point_id")
        )
        is_noise = col("cluster_no") == NOISE

        def write_split(destination: str, df: DataFrame) -> DataFrame:
            return workspace.write_table(destination, df).withColumn(
                "destination", lit(destination)
            )

        tables = run_concurrently(
            spark,
            lambda: write_split("clustered", labelled_df.filter(~is_noise)),
            lambda: write_split("noise", labelled_df.filter(is_noise)),
        )
    return union_all(tables).select(
        "point_id",
        "destination",
        "cluster_no",
        "stn_code",
        "water_body_type",
        *COMPONENTS,
    )
