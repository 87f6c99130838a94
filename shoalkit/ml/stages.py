"""Base classes and shared parameters for pipeline stages, including the wrapper for fitted models."""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from shoalkit.models import Model
from shoalkit.sources.files import HadoopPath
from shoalkit.sources.model_store import read_model_tables, write_model_tables


def param(name: str, doc: str, type_converter: Callable) -> Param:
    """Declare a class-level ``Param`` for a stage."""
    return Param(Params._dummy(), name, doc, type_converter)


class _DirectWriter(DefaultParamsWriter):
    """Writes the standard single-line metadata file directly to avoid launching a Spark job."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        HadoopPath(self.sparkSession, f"{path}/metadata/part-00000").create_text(
            metadata
        )


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept parameters as keyword arguments and persist them on save."""

    defaults: ClassVar[dict] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _DirectWriter(self)


class HasPoints(HasInputCols):
    """Mixin for stages that treat each row as a point with a unique id."""

    idCol = param(
        "idCol",
        "column with a unique whole number for each row",
        TypeConverters.toString,
    )

    def _points(self, dataset: DataFrame) -> tuple[DataFrame, str, list[str]]:
        return dataset, self.getOrDefault(self.idCol), self.getInputCols()


class HasK(Params):
    """Mixin for the ``k`` parameter: the number of clusters or components."""

    k = param("k", "number of clusters or components", TypeConverters.toInt)

    def getK(self) -> int:
        return self.getOrDefault(self.k)


class _TableWriter(_DirectWriter):
    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that an interrupted save cannot be loaded.
        write_model_tables(self.instance.tables, path)
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.tables = read_model_tables(self.sparkSession, path)
        return stage


class FittedStage(Stage, ml.Model):
    """Wraps a fitted model as a stage. It is saved as JSON plus ``tables``, and loads without the training data."""

    record = param("record", "the fitted model as JSON", TypeConverters.toString)

    def __init__(self, tables: Sequence[DataFrame] = (), **params):
        super().__init__(**params)
        self.tables = tables

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)

    def getModel(self) -> Model:
        """Return the underlying fitted model, with its centres, axes or bounds."""
        return Model.from_record(
            json.loads(self.getOrDefault(self.record)), self.tables
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.getModel().transform(dataset)


class ModelEstimator(Stage, ml.Estimator, HasInputCols):
    """Base class for estimators that fit a shoalkit ``Model``."""

    @abstractmethod
    def _fit_model(self, dataset: DataFrame) -> Model:
        """Fit the model to ``inputCols``."""

    def _fit(self, dataset: DataFrame) -> FittedStage:
        tables = []
        record = self._fit_model(dataset).to_record(tables)
        return FittedStage(tables, record=json.dumps(record))
