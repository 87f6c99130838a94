"""Exact quantiles of many columns, without sorting the table or holding a column in memory.

One aggregation builds a fine-grained histogram with each bucket's count, min and max. That resolves most ranks
in typical measurement data. If a requested rank falls inside a bucket with several distinct values, another scan
splits only that bucket. Every scan is partially aggregated before the shuffle, so skewed values cost nothing extra.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    expr,
    floor,
    get,
    posexplode,
    when,
)

from shoalkit.functions.blocks import to_block
from shoalkit.functions.expressions import array_literal, unpivot_numeric, literal_at

# The first scan uses this many buckets per power of two, for magnitudes from 2**-64 to 2**64 of either sign.
# This bounds the histogram size per column, regardless of the row count.
BUCKETS_PER_OCTAVE = 1024
OCTAVES = 64
# Each refinement scan splits a bucket into this many sub-buckets.
BUCKET_SPLIT_FACTOR = 4096
SUMMARY_LEVELS = (0, 0.25, 0.5, 0.75, 1)


@dataclass(frozen=True)
class Quartiles:
    """The five-number summary of a column."""

    low: float
    q1: float
    median: float
    q3: float
    high: float

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def fences(self) -> tuple[float, float]:
        """Tukey's lower and upper outlier fences."""
        return self.q1 - 1.5 * self.iqr, self.q3 + 1.5 * self.iqr


def _interpolation_ranks(count: int, levels: Iterable[float]) -> list[int]:
    """Return the zero-based ranks needed to interpolate the quantiles at ``levels``."""
    return [
        round_fn(level * (count - 1))
        for level in levels
        for round_fn in (math.floor, math.ceil)
    ]


def _interpolate(values: Mapping[int, float], count: int, level: float) -> float:
    """Linearly interpolate the quantile at ``level`` from the ``values`` at the two adjacent ranks."""
    position = level * (count - 1)
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    fraction = position - math.floor(position)
    return (
        lower + (upper - lower) * fraction
        if fraction < 0.5
        else upper - (upper - lower) * (1 - fraction)
    )


def _rank_before_imputation(
    rank: int, observed_count: int, row_count: int
) -> int | None:
    """Map a rank in the median-imputed column to its rank among the observed values, or None if it is imputed."""
    if rank < observed_count // 2:
        return rank
    shifted = rank - (row_count - observed_count)
    return shifted if shifted >= observed_count // 2 else None


def _bucket_by_magnitude() -> Column:
    """Return a log-scale bucket index that is monotonic in ``value``, or null if the value is not finite."""
    magnitude = (
        f"least(greatest(log2(abs(value)), -{OCTAVES}), {OCTAVES}) + {OCTAVES + 1}"
    )
    return expr(
        f"IF(abs(value) < double('inf'), int(sign(value) * ({magnitude}) * {BUCKETS_PER_OCTAVE}), NULL)"
    )


class OrderStatistics:
    """Exact order statistics of the finite values in ``columns``. Nulls, NaN and infinities count as missing.

    Columns with no finite values are omitted from the results.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        self._cells = df.select(unpivot_numeric(columns))
        self._buckets, cell_count = self._count(
            self._cells.withColumn("bucket", _bucket_by_magnitude())
        )
        self.rows = cell_count // max(len(self.columns), 1)
        self.counts = {
            name: int(buckets[:, 2].sum())
            for name, buckets in self._buckets.items()
            if len(buckets)
        }

    def value_at(self, column: str, rank: int) -> float:
        """Return the value at the zero-based ``rank`` in ``column``."""
        return self._values_at({column: [rank]})[column][rank]

    def quantiles(self, levels: Sequence[float]) -> dict[str, list[float]]:
        """Return each column's linearly interpolated quantiles."""
        values = self._values_at(
            {
                name: _interpolation_ranks(count, levels)
                for name, count in self.counts.items()
            }
        )
        return {
            name: [_interpolate(values[name], count, level) for level in levels]
            for name, count in self.counts.items()
        }

    def quartiles(self) -> dict[str, Quartiles]:
        """Return each column's five-number summary."""
        return {
            name: Quartiles(*values)
            for name, values in self.quantiles(SUMMARY_LEVELS).items()
        }

    def filled_quartiles(
        self, bounds: Mapping[str, tuple[float, float]] | None = None
    ) -> dict[str, Quartiles]:
        """Return each column's quartiles after median imputation and optional clipping to ``bounds``.

        Imputed values are contiguous in the middle of the sorted column and clipping preserves order, so the
        imputed data needs no separate scan.
        """
        source_ranks, required_ranks = {}, {}
        for name, count in self.counts.items():
            ranks = _interpolation_ranks(self.rows, SUMMARY_LEVELS)
            source_ranks[name] = {
                rank: _rank_before_imputation(rank, count, self.rows) for rank in ranks
            }
            required_ranks[name] = {
                *source_ranks[name].values(),
                *_interpolation_ranks(count, [0.5]),
            } - {None}
        result = {}
        for name, values in self._values_at(required_ranks).items():
            median = _interpolate(values, self.counts[name], 0.5)
            imputed = {
                rank: values.get(source_rank, median)
                for rank, source_rank in source_ranks[name].items()
            }
            if bounds and name in bounds:
                imputed = {
                    rank: float(np.clip(value, *bounds[name]))
                    for rank, value in imputed.items()
                }
            result[name] = Quartiles(
                *(_interpolate(imputed, self.rows, level) for level in SUMMARY_LEVELS)
            )
        return result

    def _count(self, bucketed_df: DataFrame) -> tuple[dict[str, np.ndarray], int]:
        """Return each column's histogram as sorted (low, high, count) rows, and the total number of cells."""
        histogram_df = bucketed_df.groupBy("position", "bucket").agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        stats = to_block(histogram_df.toArrow().sort_by("low"))
        table = np.column_stack([stats["low"], stats["high"], stats["n"]])
        has_values = ~np.isnan(stats["bucket"])
        buckets = {
            name: table[has_values & (stats["position"] == index)]
            for index, name in enumerate(self.columns)
        }
        return buckets, int(stats["n"].sum())

    def _find(self, name: str, rank: int) -> tuple[int, float | None]:
        """Return (bucket index, value) for ``rank``. The value is None unless the bucket's bounds determine it."""
        cumulative_counts = np.cumsum(self._buckets[name][:, 2])
        bucket = int(np.searchsorted(cumulative_counts, rank, side="right"))
        low, high, count = self._buckets[name][bucket].tolist()
        if low == high or rank == cumulative_counts[bucket] - count:
            return bucket, low
        return bucket, high if rank == cumulative_counts[bucket] - 1 else None

    def _values_at(
        self, required_ranks: Mapping[str, Collection[int]]
    ) -> dict[str, dict[int, float]]:
        """Return the values at each column's required ranks, splitting buckets until all are resolved."""
        while True:
            values = {name: {} for name in required_ranks}
            unresolved = {name: [] for name in self.columns}
            for name, ranks in required_ranks.items():
                for rank in ranks:
                    bucket, values[name][rank] = self._find(name, rank)
                    if values[name][rank] is None and bucket not in unresolved[name]:
                        unresolved[name].append(bucket)
            if not any(unresolved.values()):
                return values
            self._split(unresolved)

    def _split(self, buckets_to_split: Mapping[str, list[int]]) -> None:
        """Replace the given buckets of every column with narrower ones in a single scan."""
        value, bucket_exprs = col("value"), []
        ranges = [
            self._buckets[name][buckets, :2]
            for name, buckets in buckets_to_split.items()
        ]
        for slot, bounds in enumerate(
            itertools.zip_longest(*ranges, fillvalue=(None, None))
        ):
            low, high = (
                literal_at(side, "double", "position") for side in zip(*bounds)
            )
            sub_bucket = floor(
                (value - low) / (high - low) * BUCKET_SPLIT_FACTOR
            ) + slot * (BUCKET_SPLIT_FACTOR + 1)
            bucket_exprs.append(when(value.between(low, high), sub_bucket))
        refined, _ = self._count(
            self._cells.withColumn("bucket", coalesce(*bucket_exprs)).filter(
                "bucket IS NOT NULL"
            )
        )
        for name, buckets in buckets_to_split.items():
            merged = np.vstack(
                [np.delete(self._buckets[name], buckets, axis=0), refined[name]]
            )
            self._buckets[name] = merged[np.argsort(merged[:, 0])]


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles from mergeable sketches in a single scan, each within ``rank_error`` of its true rank.

    Returns ``measure``, ``level``, ``n_values`` and ``estimate``; the estimate is null for a column with no values.
    """
    # Merging sketches can double their error, so build them with four times the requested accuracy.
    accuracy = math.ceil(4 / rank_error)
    levels = array_literal(levels, "double")
    # Add a null placeholder per column so that every column appears in the output even if the table is empty.
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    return (
        df.select(unpivot_numeric(columns))
        .union(placeholders_df)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_values"),
            approx_percentile("value", levels, accuracy).alias("estimates"),
        )
        .select("*", posexplode(levels).alias("step", "level"))
        .withColumns(
            {
                "measure": literal_at(columns, "string", "position"),
                "estimate": get("estimates", "step"),
            }
        )
        .select("measure", "level", "n_values", "estimate")
    )
