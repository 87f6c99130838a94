"""Serializable fitted models.

A model is a dataclass of numbers, strings, arrays and nested models. It is serialized as JSON, so loading one
executes no stored code and needs no training data. State that grows with the data is held in a DataFrame instead,
and is saved as Parquet alongside the JSON.
"""

from __future__ import annotations

import dataclasses
import importlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


class Model:
    """Base class for fitted models that add or modify DataFrame columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def to_record(self, tables: list[DataFrame] | None = None) -> dict:
        """Serialize to a JSON-compatible dict. DataFrames are appended to ``tables`` and referenced by index."""
        fields = {
            field.name: _encode(getattr(self, field.name), tables)
            for field in dataclasses.fields(self)
        }
        return {"$model": f"{type(self).__module__}.{type(self).__name__}", **fields}

    @staticmethod
    def from_record(record: dict, tables: Sequence[DataFrame] = ()) -> Model:
        """Deserialize a model from the output of ``to_record``."""
        module, _, name = record["$model"].rpartition(".")
        model_cls = (
            getattr(importlib.import_module(module), name, None)
            if module.startswith("shoalkit.")
            else None
        )
        if not (isinstance(model_cls, type) and issubclass(model_cls, Model)):
            raise ValueError(f"{record['$model']!r} is not a model class")
        return model_cls(
            **{
                key: _decode(value, tables)
                for key, value in record.items()
                if key != "$model"
            }
        )


def _encode(value, tables: list[DataFrame] | None):
    if isinstance(value, Model):
        return value.to_record(tables)
    if isinstance(value, DataFrame):
        if tables is None:
            raise TypeError("this model has tables, which JSON alone cannot hold")
        tables.append(value)
        return {"$table": len(tables) - 1}
    if isinstance(value, np.ndarray):
        return {"$array": value.tolist()}
    if isinstance(value, (list, tuple)):
        return [_encode(item, tables) for item in value]
    if isinstance(value, dict):
        return {key: _encode(item, tables) for key, item in value.items()}
    return value.item() if isinstance(value, np.generic) else value


def _decode(value, tables: Sequence[DataFrame]):
    match value:
        case list():
            return [_decode(item, tables) for item in value]
        case {"$model": _}:
            return Model.from_record(value, tables)
        case {"$table": index}:
            return tables[index]
        case {"$array": values}:
            return np.array(values)
    return value


@dataclass
class ModelChain(Model):
    """A pipeline of models that are applied in order, and saved and loaded as a single model."""

    stages: list[Model]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df
