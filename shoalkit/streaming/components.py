"""Incrementally update a PCA model from a stream of readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoalkit.jobs import job
from shoalkit.operators.cleaning import drop_incomplete_rows
from shoalkit.operators.moments import Moments
from shoalkit.operators.reduction.linear import PrincipalAxes, standardized_pca
from shoalkit.runtime import create_small_df
from shoalkit.sources.files import HadoopPath
from shoalkit.sources.tables import (
    MEASURES,
    SCHEMAS,
    estimate_scan_tasks,
    read_table,
    table_path,
)
from shoalkit.sources.workspace import Workspace
from shoalkit.streaming.batches import FILES_PER_BATCH, catch_up, stream_files

COMPONENT_COUNT = 2
# Process a backlog in at least this many micro-batches, so an interruption loses only part of the work.
MIN_BATCHES = 3


def _stored(workspace: Workspace) -> tuple[int, Moments]:
    """Load the last processed batch ID and the cumulative moments from the saved model."""
    if not workspace.has("model"):
        return -1, Moments.empty(MEASURES)
    state = workspace.read_json("model")
    saved = state["moments"]
    moments = Moments(
        saved["columns"],
        saved["count"],
        np.array(saved["mean"]),
        np.array(saved["scatter"]),
    )
    return state["batch_id"], moments


def update_model(workspace: Workspace, readings_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch's complete readings into the saved model, skipping batches already processed."""
    last_batch_id, moments = _stored(workspace)
    if batch_id > last_batch_id:
        moments = moments.merge(
            Moments.of(
                drop_incomplete_rows(readings_df.select(*MEASURES), MEASURES), MEASURES
            )
        )
        projection = standardized_pca(moments, least=COMPONENT_COUNT).to_record()
        workspace.write_json(
            "model",
            {"batch_id": batch_id, "moments": moments, "projection": projection},
        )


def _stream_readings(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Stream the station readings. Micro-batches consume whole files, so a single-file table is split first."""
    path = table_path(data_dir, "station_readings")
    if not HadoopPath(spark, path).is_folder():
        if not workspace.has("backlog"):
            readings_df = read_table(spark, data_dir, "station_readings").select(
                "row_id", *MEASURES
            )
            workspace.write_table(
                "backlog",
                readings_df.repartition(
                    MIN_BATCHES * estimate_scan_tasks(spark, path), "row_id"
                ),
            )
        path = workspace.location("backlog")
    num_files, _ = HadoopPath(spark, path).usage()
    files_per_batch = min(max(num_files // MIN_BATCHES, 1), FILES_PER_BATCH)
    return stream_files(spark, path, SCHEMAS["station_readings"], files_per_batch)


@job
def incremental_pca(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the saved two-component ``model`` with new complete readings and return its loadings.

    The state holds only counts, means and cross products, so earlier readings are never reprocessed and the
    result matches a single fit on the full dataset.
    """
    workspace = Workspace(spark, out_dir)
    catch_up(
        _stream_readings(spark, data_dir, workspace),
        workspace,
        lambda batch_df, batch_id: update_model(workspace, batch_df, batch_id),
    )
    _, moments = _stored(workspace)
    pca = PrincipalAxes(moments.standardized())
    rows = [
        (axis + 1, name, moments.count, mean, std_dev, loading, pca.shares[axis])
        for axis in range(COMPONENT_COUNT if moments.count >= 2 else 0)
        for name, mean, std_dev, loading in zip(
            MEASURES, moments.mean, moments.deviation, pca.axes[axis]
        )
    ]
    schema = (
        "component_no int, measure string, n_readings bigint, mean_value double, std_dev double, "
        "loading double, variance_share double"
    )
    return create_small_df(spark, rows, schema)
