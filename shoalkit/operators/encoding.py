"""Ordinal and one-hot encoding of categorical columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from shoalkit.functions.expressions import literal_at, quoted, unpivot_text
from shoalkit.models import Model
from shoalkit.operators.joins import add_lookup_column
from shoalkit.operators.ranking import add_row_number
from shoalkit.runtime import materialize

# A column's levels are never broadcast if their total size exceeds this.
BROADCAST_THRESHOLD_BYTES = 8 * 1024 * 1024


@dataclass
class CategoryLevels(Model):
    """The distinct values of string columns, indexed from 0 in code point order.

    Levels are stored in ``table`` (``column_name``, ``value``, ``code``), which is saved with the model, so there is
    no cardinality limit. Per column, ``sizes`` holds the level count and total bytes, and ``mode_codes`` holds the
    code of the most frequent level (the smallest on ties), or None if the column has no levels.
    """

    table: DataFrame
    sizes: dict[str, list[int]]
    mode_codes: dict[str, int | None]
    fills_unseen: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], fills_unseen: bool = True
    ) -> CategoryLevels:
        """Fit the levels on the non-null values of ``columns``."""
        counts = (
            df.select(unpivot_text(columns))
            .dropna()
            .groupBy("position", "value")
            .count()
        )
        table = materialize(
            add_row_number(counts, ["value"], "place", within=["position"]).select(
                literal_at(columns, "string", "position").alias("column_name"),
                "value",
                (col("place") - 1).alias("code"),
                "count",
            )
        )
        agg_exprs = (
            count("*"),
            F.sum(octet_length("value")),
            max_by("code", struct("count", -col("code"))),
        )
        sizes = dict.fromkeys(columns, [0, 0])
        mode_codes = dict.fromkeys(columns)
        for name, *size, mode_code in (
            table.groupBy("column_name").agg(*agg_exprs).collect()
        ):
            sizes[name], mode_codes[name] = size, mode_code
        return cls(table.drop("count"), sizes, mode_codes, fills_unseen)

    def encode(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Ordinal-encode ``column`` into ``output_column``; null and unseen values map to null."""
        n_levels, n_bytes = self.sizes[column]
        codes = self.table.filter(col("column_name") == column).select("value", "code")
        value = col(quoted(column)).cast("string")
        return add_lookup_column(
            df,
            value,
            codes,
            output_column,
            n_levels if n_bytes <= BROADCAST_THRESHOLD_BYTES else math.inf,
        )

    def one_hot(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add ``output_column`` as a one-hot array without the first level; null and unseen values give all zeros."""
        n_levels, _ = self.sizes[column]
        width = max(n_levels - 1, 0)
        code = col(quoted(output_column)).cast("int")
        zero = lit(0)
        indicators = concat(
            array_repeat(zero, code - 1),
            array(lit(1)),
            array_repeat(zero, width - code),
        )
        dummies = when(code > 0, indicators).otherwise(array_repeat(zero, width))
        return self.encode(df, column, output_column).withColumn(output_column, dummies)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its codes and add an ``unseen_category`` flag.

        Nulls are imputed with the mode's code. Unseen values are too if ``fills_unseen`` is set, or else become null.
        """
        df = df.withColumn("unseen_category", lit(False))
        for name, mode_code in self.mode_codes.items():
            is_unseen = isnotnull(quoted(name)) & isnull("_code")
            code = when(
                ~is_unseen | lit(self.fills_unseen), ifnull("_code", lit(mode_code))
            )
            updates = {
                name: code,
                "unseen_category": col("unseen_category") | is_unseen,
            }
            df = self.encode(df, name, "_code").withColumns(updates).drop("_code")
        return df
