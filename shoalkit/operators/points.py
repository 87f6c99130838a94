"""A feature table cached for algorithms that scan it many times."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from shoalkit.functions.arrays import chunk_slices, uniform_from_ids
from shoalkit.functions.blocks import (
    Block,
    add,
    concat_blocks,
    fold,
    map_blocks,
    take,
    to_block,
)
from shoalkit.functions.expressions import quoted, to_double_array
from shoalkit.operators.moments import Moments, merge_summaries, summarize_rows
from shoalkit.runtime import (
    MIN_TASK_ROWS,
    ScratchSpace,
    partition_sizes,
    repartition_if_skewed,
)

T = TypeVar("T")

SEED = 42
PACKS_PER_BLOCK = 4


def to_points(
    df: DataFrame, id_column: str, columns: Sequence[str], *extra: Column | str
) -> DataFrame:
    """Select the input for distance-based operators: a unique ``id``, a vector ``x`` and any ``extra`` columns."""
    return df.select(
        col(quoted(id_column)).cast("bigint").alias("id"),
        to_double_array(columns).alias("x"),
        *extra,
    )


def distinct_points(
    df: DataFrame, columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct vectors ``x`` with a generated ``id``, materialized so that the ids stay stable."""
    distinct_df = df.select(to_double_array(columns).alias("x")).distinct()
    return scratch.table(distinct_df.withColumn("id", monotonically_increasing_id()))


def sample_by_hash(
    points: DataFrame, row_count: int, size: float, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` of the ``row_count`` rows by hashing their ``id``."""
    return points.filter(pmod(xxhash64("id", lit(seed)), max(row_count, 1)) < size)


def collect_sample(
    points: DataFrame, row_count: int, size: int, seed: int = SEED
) -> Block:
    """Collect up to ``size`` rows in random order, prefiltering so that only a slight oversample leaves the tasks."""
    candidates_df = sample_by_hash(
        points, row_count, size + 6 * math.sqrt(size) + 20, seed
    )
    return to_block(
        candidates_df.orderBy(xxhash64(lit(seed), "id")).limit(size).toArrow()
    )


def predict_all(models: Sequence, x: np.ndarray) -> np.ndarray:
    """Predict each row's cluster with every model, returning a matrix with one column per model."""
    return (
        np.array([model.predict(x) for model in models], dtype=np.int32)
        .reshape(len(models), len(x))
        .T
    )


def require_finite(x: np.ndarray) -> None:
    """Raise ``ValueError`` if ``x`` has missing or infinite values, for which distances are undefined."""
    if not np.isfinite(x).all():
        raise ValueError(
            "features must be finite numbers; fill or drop the missing cells first"
        )


def first_by_priority(block: Block, size: int) -> Block:
    """Return the ``size`` rows with the lowest ``priority``, in ascending order."""
    priority = block["priority"]
    indices = (
        np.argpartition(priority, size)[:size]
        if size < len(priority)
        else np.arange(len(priority))
    )
    return take(block, indices[np.argsort(priority[indices])])


def _pack_block(block: Block) -> Iterator[Block]:
    """Serialize each chunk of a few thousand rows into one row of raw bytes that scans read without conversion."""
    require_finite(block["x"])
    chunks = [
        take(block, rows) for rows in chunk_slices(len(block["id"]), MIN_TASK_ROWS)
    ]
    packed = {
        name: np.array([chunk[name].tobytes() for chunk in chunks], dtype=object)
        for name in block
    }
    yield packed | {"size": np.array([len(chunk["id"]) for chunk in chunks])}


def _unpack_blocks(packed: Block) -> Iterator[Block]:
    for ids, x in zip(packed["id"], packed["x"]):
        ids = np.frombuffer(ids, dtype=np.int64)
        yield {"id": ids, "x": np.frombuffer(x).reshape(len(ids), -1)}


class CachedPoints(ScratchSpace):
    """Context manager that caches the rows of ``df`` as packed matrices on the executors.

    A scan then costs one matrix operation per few thousand rows and transfers only model-sized aggregates.
    """

    def __init__(self, df: DataFrame, id_column: str, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)
        self.spark = df.sparkSession
        packed = self.cache(
            map_blocks(
                to_points(df, id_column, columns),
                _pack_block,
                "id binary, x binary, size int",
            )
        )
        sizes = partition_sizes(packed, weight="size")
        self.count, self._packed = sum(sizes), self.cache(
            repartition_if_skewed(packed, sizes)
        )

    def fold(
        self, summarize: Callable[[np.ndarray], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Apply ``summarize`` to each feature matrix and reduce with ``merge``. Return None if there are no rows."""
        return self.fold_blocks(lambda block: summarize(block["x"]), merge)

    def moments(self) -> Moments:
        """Compute the row count, means and cross products."""
        summary = self.fold(summarize_rows, merge_summaries)
        return (
            Moments(self.columns, *summary) if summary else Moments.empty(self.columns)
        )

    def sample(
        self,
        size: int,
        seed: int = SEED,
        weight: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Sample up to ``size`` rows in random order, without replacement and in proportion to ``weight``.

        The randomness depends only on the ids and the seed.
        """

        def sample_block(block: Block) -> Block:
            weights = np.ones(len(block["x"])) if weight is None else weight(block["x"])
            block = take(block, weights > 0)
            priority = (
                -np.log(uniform_from_ids(block["id"], seed)) / weights[weights > 0]
            )
            return first_by_priority({"priority": priority, "x": block["x"]}, size)

        sampled = self.fold_blocks(
            sample_block,
            lambda left, right: first_by_priority(concat_blocks([left, right]), size),
        )
        return np.empty((0, len(self.columns))) if sampled is None else sampled["x"]

    def rows(self) -> DataFrame:
        """Unpack the cached points into a DataFrame of ``id`` and ``x``."""
        return map_blocks(
            self._packed, _unpack_blocks, "id bigint, x array<double>", rows=1
        )

    def map(self, kernel: Callable[[Block], Iterable[Block]], schema: str) -> DataFrame:
        """Apply ``kernel`` to each block of ``id`` and ``x`` and return its output as a DataFrame."""

        def apply_kernel(packed: Block) -> Iterator[Block]:
            for chunk in chunk_slices(len(packed["id"]), PACKS_PER_BLOCK):
                yield from kernel(concat_blocks(_unpack_blocks(take(packed, chunk))))

        return map_blocks(self._packed, apply_kernel, schema, rows=1)

    def map_large(
        self, kernel: Callable[[Block], Iterable[Block]], schema: str, block_rows: int
    ) -> DataFrame:
        """Like ``map``, with blocks of up to about ``block_rows`` rows."""
        packs_per_block = math.ceil(block_rows / MIN_TASK_ROWS)

        def apply_kernel(packed: Block) -> Iterator[Block]:
            for chunk in np.array_split(
                np.arange(len(packed["id"])),
                math.ceil(len(packed["id"]) / packs_per_block),
            ):
                yield from kernel(concat_blocks(_unpack_blocks(take(packed, chunk))))

        return map_blocks(self._packed, apply_kernel, schema, rows=packs_per_block)

    def labelled(self, models: Sequence) -> DataFrame:
        """Return ``id``, ``x`` and ``labels`` (each model's predicted cluster) for cluster validity scoring."""

        def add_labels(packed: Block) -> Iterator[Block]:
            for block in _unpack_blocks(packed):
                yield block | {"labels": predict_all(models, block["x"])}

        return map_blocks(
            self._packed,
            add_labels,
            "id bigint, x array<double>, labels array<int>",
            rows=1,
        )

    def fold_blocks(
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Like ``fold``, but ``summarize`` receives a block with both ``id`` and ``x``."""

        def summarize_packed(packed: Block) -> T:
            return functools.reduce(merge, map(summarize, _unpack_blocks(packed)))

        return fold(self._packed, summarize_packed, merge, rows=1)
