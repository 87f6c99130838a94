"""Load station files into a typed table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalkit.jobs import job
from shoalkit.operators.joins import lookup_join
from shoalkit.plans.deliveries import (
    ORIGIN,
    newest_versions,
    parse_files,
    typed_records,
)
from shoalkit.runtime import ScratchSpace
from shoalkit.sources import sheets
from shoalkit.sources.workspace import Workspace
from shoalkit.streaming.batches import AppendTable, KeyedTable, catch_up, stream_table


def _select_rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("status") != sheets.KEPT).select(
        *ORIGIN, col("status").alias("reason"), "fields"
    )


@job
def ingest_files_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new files and return the records from the latest version of each file name.

    A file is parsed only if it is newer than the stored version. Valid records are appended to ``records``
    and rejected records to ``quarantine``. The file's row is then upserted into ``versions``, which
    atomically supersedes all records of the previous version without rewriting them.
    """
    files_df = stream_table(spark, data_dir, "station_files")
    workspace = Workspace(spark, out_dir)
    parsed_df = parse_files(files_df)
    records_table = AppendTable(
        workspace.child("records"), typed_records(parsed_df).schema
    )
    quarantine_table = AppendTable(
        workspace.child("quarantine"), _select_rejected_records(parsed_df).schema
    )
    versions_table = KeyedTable(
        workspace.child("versions"), newest_versions(files_df).schema, ["file_name"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_versions_df = versions_table.read(before=batch_id).withColumnRenamed(
            "version", "stored"
        )
        joined_df = newest_versions(batch_df).join(
            stored_versions_df, "file_name", "left"
        )
        with ScratchSpace() as scratch:
            new_versions_df = scratch.table(
                joined_df.filter("stored IS NULL OR version > stored").drop("stored")
            )
            new_records_df = scratch.cache(
                parse_files(
                    batch_df.join(
                        new_versions_df.select("version.file_id"),
                        "file_id",
                        "left_semi",
                    )
                )
            )
            records_table.append(batch_id, typed_records(new_records_df))
            quarantine_table.append(batch_id, _select_rejected_records(new_records_df))
            versions_table.upsert(batch_id, new_versions_df)

    catch_up(files_df, workspace, process_batch)
    latest_ids_df = versions_table.read().select("version.file_id")
    records_df = records_table.read()
    return lookup_join(
        records_df,
        latest_ids_df,
        ["file_id"],
        "record_no",
        lookup_rows=latest_ids_df.count(),
    ).select(records_df.columns)
