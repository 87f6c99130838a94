"""Tests for models whose state grows with the data and is therefore stored in tables."""

import itertools

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from shoalkit import ml
from shoalkit.operators import joins
from shoalkit.operators.encoding import CategoryLevels
from shoalkit.operators.neighbours import tiling
from shoalkit.runtime import temporary_results
from tests.helpers import to_sorted_pandas, load, records


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_high_cardinality_label_encoder_save_load_round_trip(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    train_df = spark.range(75_000).selectExpr(
        "format_string('%05d', IF(id < 50000, id, 123)) AS `the.text`"
    )
    with temporary_results():
        Pipeline(stages=[ml.LabelEncoder(inputCols=["the.text"])]).fit(train_df).save(
            str(tmp_path / "model")
        )
    test_df = spark.range(50_010).selectExpr(
        "id", "IF(id = 7, NULL, format_string('%05d', id)) AS `the.text`"
    )
    encoded = to_sorted_pandas(
        PipelineModel.load(str(tmp_path / "model")).transform(test_df), "id"
    )
    assert encoded["the.text"].tolist() == [
        *range(7),
        123,
        *range(8, 50_000),
        *[123] * 10,
    ]
    assert encoded.unseen_category.tolist() == [False] * 50_000 + [True] * 10


def test_levels_sort_by_code_point_and_mode_ties_use_smallest_value(spark):
    values = ["b", "b", "", "B", "\U0001f30a", "Ａ", "a ", "a ", None, None, None]
    train_df = spark.createDataFrame(
        [(value, None) for value in values], "kind string, empty string"
    )
    test_df = spark.createDataFrame(
        enumerate(["", "B", "Ａ", "\U0001f30a", None, "a"]), "id int, kind string"
    )
    levels = CategoryLevels.of(train_df, train_df.columns, fills_unseen=False)
    encoded = sorted(
        levels.transform(test_df.withColumn("empty", test_df.kind)).collect()
    )
    assert [row.kind for row in encoded] == [0, 1, 4, 5, 2, None]
    assert {row.empty for row in encoded} == {None}
    with pytest.raises(TypeError, match="has tables"):
        levels.to_record()
