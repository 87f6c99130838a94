"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import csv
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoalkit.sources.tables import COMPONENTS, MEASURES
from tests.brute_force import numbers


def records(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load(data_dir, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pandas()


def load_coordinates(data_dir, columns=COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Return the point ids and coordinate matrix from ``station_components``."""
    points = load(data_dir, "station_components")
    return points.point_id.to_numpy(), points[list(columns)].to_numpy()


def measures(data_dir) -> np.ndarray:
    """Return the measure columns of ``station_readings`` in row order, with NaN for non-numeric values."""
    return numbers(load(data_dir, "station_readings")[list(MEASURES)].to_numpy())


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def to_matrix(column: pd.Series) -> np.ndarray:
    """Stack an array column into a matrix."""
    return np.stack(list(column))


def make_point_table(
    spark, x: np.ndarray, partitions: int = 3
) -> tuple[DataFrame, str, list[str]]:
    """Convert a matrix to the (DataFrame, id column, feature columns) that operators expect; ids are row indices."""
    columns = [f"c{axis}" for axis in range(x.shape[1])]
    table = pa.table(
        {"key": np.arange(len(x)), **dict(zip(columns, x.astype(float).T))}
    )
    return spark.createDataFrame(table).coalesce(partitions), "key", columns


def read_output_csv(workspace, name: str) -> list[dict]:
    rows = []
    for part_path in sorted(Path(workspace.location(name)).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def task_totals(spark) -> Iterator[dict[str, int]]:
    """Yield the block's task metrics, populated on exit: bytes ``shuffled``, ``written`` and ``returned`` to the driver."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = {}
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long-running sessions evict skipped stages from the status store first; those contribute no bytes.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    totals["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    totals["written"] = sum(stage.outputBytes() for stage in stages)
    totals["returned"] = sum(stage.resultSize() for stage in stages)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that rows and columns match, ignoring row order and comparing doubles with a 1e-9 tolerance."""

    def sort_key(row: dict) -> list[str]:
        return [
            repr(value)
            for value in row.values()
            if not isinstance(value, (float, list))
        ]

    rows = actual.toArrow().to_pylist()
    assert len(rows) == len(expected)
    for left, right in zip(sorted(rows, key=sort_key), sorted(expected, key=sort_key)):
        assert list(left) == list(right)
        assert _values_equal(list(left.values()), list(right.values())), (left, right)
