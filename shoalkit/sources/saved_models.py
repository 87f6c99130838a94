"""Load externally trained models from the ``saved_*`` tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col

from shoalkit.functions.expressions import array_literal
from shoalkit.operators.clustering.fuzzy import FuzzyCMeansModel
from shoalkit.operators.clustering.mixture import MixtureModel
from shoalkit.operators.clustering.prototypes import PrototypeModel
from shoalkit.operators.validity.clusters import gather_labels
from shoalkit.runtime import collect_at_most
from shoalkit.sources.tables import COMPONENTS, read_table

MAX_MODELS = 1000
MAX_PARAMETER_ROWS = 1_000_000


def _to_coordinate_matrix(rows: Sequence[Row]) -> np.ndarray:
    return np.array([[row[name] for name in COMPONENTS] for row in rows])


def _cluster_labels(rows: Sequence[Row]) -> np.ndarray:
    return np.array([row.cluster_no for row in rows])


class SavedModelStore:
    """Read-only access to saved models.

    Parameters are collected to the driver once, subject to a row limit. Labels scale with the number of points,
    so they stay distributed.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def catalog(self) -> dict[str, Row]:
        """Each model's algorithm and density parameters, keyed by model name."""
        rows = collect_at_most(self._table("saved_models"), MAX_MODELS, "saved models")
        return {row.model_name: row for row in sorted(rows)}

    def with_centres(self, names: Iterable[str]) -> list[str]:
        """Filter ``names`` to the models that have saved centres."""
        return [name for name in names if name in self._centres]

    def with_mixtures(self) -> list[str]:
        """Return the names of the models that have saved mixture components."""
        return sorted(self._mixtures)

    def with_labels(self) -> list[str]:
        """Return the names of the models that have saved labels."""
        names = self.labels().select("model_name").distinct()
        return sorted(
            row.model_name
            for row in collect_at_most(names, MAX_MODELS, "saved labelings")
        )

    def prototypes(self, name: str) -> PrototypeModel:
        """Build a nearest-prototype model from the saved centres or self-organizing map nodes."""
        rows = self._stored(self._centres, name, "centres")
        return PrototypeModel(
            list(COMPONENTS), _to_coordinate_matrix(rows), _cluster_labels(rows)
        )

    def node_numbers(self, name: str) -> list[int]:
        """Return the ``node_no`` of each of the model's prototypes."""
        return [row.node_no for row in self._stored(self._centres, name, "centres")]

    def fuzzy(self, name: str) -> FuzzyCMeansModel:
        """Build a fuzzy c-means model from the saved centres."""
        rows = sorted(
            self._stored(self._centres, name, "centres"), key=lambda row: row.cluster_no
        )
        return FuzzyCMeansModel(
            list(COMPONENTS), _to_coordinate_matrix(rows), _cluster_labels(rows)
        )

    def mixture(self, name: str) -> MixtureModel:
        """Build a Gaussian mixture model from the saved components."""
        rows = self._stored(self._mixtures, name, "mixture components")
        covariances = np.array([row.covariance for row in rows], dtype=float).reshape(
            len(rows), len(COMPONENTS), -1
        )
        weights = np.array([row.weight for row in rows])
        model = MixtureModel(
            list(COMPONENTS),
            weights,
            _to_coordinate_matrix(rows),
            covariances,
            _cluster_labels(rows),
        )
        # Fail fast on an invalid covariance matrix rather than partway through a job.
        model.whitening()
        return model

    def labels(self, name: str | None = None) -> DataFrame:
        """Return all saved labels, or only ``point_id`` and ``cluster_no`` for the named model."""
        labels = self._table("saved_labels")
        return (
            labels
            if name is None
            else labels.filter(labels.model_name == name).drop("model_name")
        )

    def label_arrays(self, names: Sequence[str]) -> DataFrame:
        """Return one row per labelled point, with its ``id`` and an array of ``labels`` from the named models."""
        model_index = (
            array_position(array_literal(names, "string"), col("model_name")) - 1
        )
        labels = (
            self.labels()
            .withColumnRenamed("point_id", "id")
            .withColumn("labeling", model_index)
        )
        return gather_labels(labels, len(names))

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def _by_model(self, table_name: str, sort_column: str) -> dict[str, list[Row]]:
        rows_by_model = {}
        rows = collect_at_most(
            self._table(table_name), MAX_PARAMETER_ROWS, f"rows in {table_name}"
        )
        for row in sorted(rows, key=lambda row: row[sort_column]):
            rows_by_model.setdefault(row.model_name, []).append(row)
        return rows_by_model

    @cached_property
    def _centres(self) -> dict[str, list[Row]]:
        return self._by_model("saved_centres", "node_no")

    @cached_property
    def _mixtures(self) -> dict[str, list[Row]]:
        return self._by_model("saved_mixtures", "cluster_no")

    def _stored(
        self, rows_by_model: dict[str, list[Row]], name: str, description: str
    ) -> list[Row]:
        if name not in rows_by_model:
            raise LookupError(
                f"model {name!r} has no saved {description} in {self._data_dir}"
            )
        return rows_by_model[name]
