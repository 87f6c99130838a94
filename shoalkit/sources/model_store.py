"""Save and load trained models with their settings and labelled tables.

An output directory holds ``<algorithm>/<variant>/model`` and ``<algorithm>/<variant>/labelled``. The manifest
``<algorithm>/variants`` is written last, so an algorithm either has all its variants or is treated as untrained.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shoalkit.functions.expressions import array_to_columns, to_double_array
from shoalkit.models import Model
from shoalkit.runtime import run_concurrently
from shoalkit.sources.files import HadoopPath
from shoalkit.sources.workspace import Workspace, write_report

# Arrays of soft scores are stored as one column per cluster, under these prefixes.
SOFT_SCORE_COLUMNS = {"memberships": "membership", "probabilities": "probability"}


@dataclass(frozen=True)
class ModelVariant:
    """A training result: all input columns with their cluster labels, and a model if it can label new rows."""

    name: str
    settings: dict
    labelled: DataFrame
    model: Model | None = None
    scores: dict = field(default_factory=dict)


def _soft_scores_to_arrays(df: DataFrame) -> DataFrame:
    for name, prefix in SOFT_SCORE_COLUMNS.items():
        if columns := [
            column for column in df.columns if re.fullmatch(rf"{prefix}_\d+", column)
        ]:
            df = df.withColumn(name, to_double_array(columns)).drop(*columns)
    return df


def expand_soft_scores(labelled: DataFrame, model: Model | None) -> DataFrame:
    """Replace each array of soft scores with one column per cluster."""
    for column, prefix in SOFT_SCORE_COLUMNS.items():
        if column in labelled.columns:
            score_columns = [f"{prefix}_{cluster}" for cluster in model.clusters]
            labelled = labelled.withColumns(
                array_to_columns(column, score_columns)
            ).drop(column)
    return labelled


def write_labelled(
    out: Workspace, name: str, labelled: DataFrame, model: Model | None
) -> DataFrame:
    """Write a labelled table with one column per soft score, and return it with the scores restored to arrays."""
    return _soft_scores_to_arrays(
        out.write_table(name, expand_soft_scores(labelled, model))
    )


def write_model_tables(tables: Sequence[DataFrame], model_dir: str) -> None:
    """Write a model's tables as Parquet under ``model_dir``."""
    for index, table in enumerate(tables):
        table.write.parquet(f"{model_dir}/tables/{index}")


def read_model_tables(spark: SparkSession, model_dir: str) -> list[DataFrame]:
    """Read a model's tables from ``model_dir``; most models have none."""
    n_tables = sum(
        map(str.isdigit, HadoopPath(spark, f"{model_dir}/tables").children())
    )
    return [
        spark.read.parquet(f"{model_dir}/tables/{index}") for index in range(n_tables)
    ]


def write_model(out: Workspace, name: str, model: Model | None, **metadata) -> None:
    """Save a model with its tables and any ``metadata`` as a new version of ``name``."""
    tables = []
    record = model and model.to_record(tables)
    with out.new_version(name) as version_dir:
        write_model_tables(tables, version_dir)
        write_report(out.spark, version_dir, metadata | {"model": record})


def read_model(out: Workspace, name: str) -> Model | None:
    """Load a model saved by ``write_model``."""
    record = out.read_json(name)["model"]
    return record and Model.from_record(
        record, read_model_tables(out.spark, out.location(name))
    )


class ModelStore:
    """Saves, lists and loads trained models in an output directory."""

    def __init__(self, out: Workspace):
        self._out = out

    def save(
        self, algorithm: str, variants: Sequence[ModelVariant]
    ) -> list[ModelVariant]:
        """Replace the algorithm's saved variants and return copies backed by the written tables."""

        def save_variant(variant: ModelVariant) -> ModelVariant:
            workspace = self._out.child(f"{algorithm}/{variant.name}")
            labelled = write_labelled(
                workspace, "labelled", variant.labelled, variant.model
            )
            metadata = {
                "variant": variant.name,
                "settings": variant.settings,
                "scores": variant.scores,
            }
            write_model(
                workspace, "model", variant.model, algorithm=algorithm, **metadata
            )
            return replace(variant, labelled=labelled)

        saved = run_concurrently(
            self._out.spark,
            *(functools.partial(save_variant, variant) for variant in variants),
        )
        self._out.write_json(
            f"{algorithm}/variants", [variant.name for variant in variants]
        )
        return saved

    def algorithms(self) -> list[str]:
        """List the algorithms that completed training."""
        return [name for name in self._out.names() if self._out.has(f"{name}/variants")]

    def find(self) -> list[tuple[str, str]]:
        """List all saved (algorithm, variant) pairs."""
        return [
            (name, variant)
            for name in self.algorithms()
            for variant in self._out.read_json(f"{name}/variants")
        ]

    def load(self, algorithm: str, variant: str) -> ModelVariant:
        """Load a saved variant with its model and labelled table."""
        workspace = self._out.child(f"{algorithm}/{variant}")
        record = workspace.read_json("model")
        labelled = _soft_scores_to_arrays(workspace.read_table("labelled"))
        return ModelVariant(
            variant,
            record["settings"],
            labelled,
            read_model(workspace, "model"),
            record["scores"],
        )
