"""Wrappers around Spark's Arrow APIs that take and return NumPy arrays.

A *block* is a bounded batch of rows, stored as a mapping from column names to arrays. An array column becomes a
matrix; a ragged one remains an Arrow array until it is flattened.
"""

from __future__ import annotations

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from shoalkit.functions.arrays import chunk_slices, find_run_starts

T = TypeVar("T")
Block = dict[str, np.ndarray]

BLOCK_ROWS = 65_536
# Bound JVM memory usage by limiting the rows per output batch and the values per nested array.
BATCH_ROWS = 8192
ARRAY_VALUES = 16_384
PACKED_BLOCK_ROWS = 32_768
# Partial results are merged on the executors until at most this many remain.
MERGE_FAN_IN = 32
MAX_PARTITIONS = 32_768


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray | pa.ListArray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = column.value_lengths().to_numpy().max(initial=0)
    return (
        values.reshape(len(column), width)
        if len(values) == len(column) * width
        else column
    )


def _to_arrow(values: np.ndarray | pa.Array | Block, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(kind)
    if pa.types.is_struct(kind):
        children = [_to_arrow(values[field.name], field.type) for field in kind]
        return pa.StructArray.from_arrays(children, fields=list(kind))
    if pa.types.is_list(kind):
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), kind.value_type), kind
        )
    return pa.array(values, kind)


def to_block(table: pa.Table) -> Block:
    """Convert an Arrow table to a block."""
    return {name: _to_numpy(table[name]) for name in table.column_names}


def fetch(df: DataFrame, limit: int) -> Block | None:
    """Collect ``df`` to the driver as one block, or return None if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return to_block(table) if table.num_rows <= limit else None


def take(block: Block, rows: np.ndarray | slice) -> Block:
    """Select rows by index array, boolean mask or slice."""
    return {name: values[rows] for name, values in block.items()}


def sort_by(block: Block, name: str) -> Block:
    """Stable-sort a block by one column in ascending order."""
    return take(block, np.argsort(block[name], kind="stable"))


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate blocks with the same columns. Empty input returns a block with no columns."""
    blocks = list(blocks)
    names = blocks[0] if blocks else ()
    return {name: np.concatenate([block[name] for block in blocks]) for name in names}


def split_by(block: Block, name: str) -> Iterator[tuple[int, Block]]:
    """Group by an int column and yield ``(key, rows)`` in ascending key order, preserving row order in each group."""
    block = sort_by(block, name)
    for start, end in itertools.pairwise(
        [*find_run_starts(block[name]), len(block[name])]
    ):
        yield int(block[name][start]), take(block, slice(start, end))


def coalesce_blocks(blocks: Iterable[Block], rows: int) -> Iterator[Block]:
    """Coalesce small blocks into non-empty blocks of about ``rows`` rows."""
    pending, count = [], 0
    for block in blocks:
        pending.append(block)
        count += len(next(iter(block.values())))
        if count >= rows:
            coalesced = concat_blocks(pending)
            pending = []
            count = 0
            yield coalesced
    if count:
        yield concat_blocks(pending)


def pack(arrays: Block) -> np.ndarray:
    """Serialize numeric arrays of any shape to a *parcel*: a one-row binary column that ``unpack`` restores exactly.

    Values are split into byte planes before compression, because the high-order bytes rarely vary.
    """
    encoded = {}
    for name, values in arrays.items():
        can_downcast = values.dtype.kind == "i" and values.min(initial=0) >= 0
        stored = np.ascontiguousarray(
            values, np.min_scalar_type(values.max(initial=0)) if can_downcast else None
        )
        planes = stored.reshape(-1, 1).view(np.uint8).T.copy()
        encoded[name] = (
            values.dtype.str,
            stored.dtype.str,
            values.shape,
            pa.compress(planes.ravel(), "zstd", True),
        )
    return np.array([pickle.dumps(encoded)], dtype=object)


def unpack(parcel: bytes) -> Block:
    """Deserialize the arrays from a binary value produced by ``pack``."""
    arrays = {}
    for name, (dtype, stored_dtype, shape, compressed) in pickle.loads(parcel).items():
        size = math.prod(shape)
        width = np.dtype(stored_dtype).itemsize
        planes = np.frombuffer(
            pa.decompress(compressed, size * width, "zstd", True), np.uint8
        ).reshape(width, size)
        arrays[name] = (
            np.stack(planes, axis=1)
            .view(stored_dtype)
            .reshape(shape)
            .astype(dtype, copy=False)
        )
    return arrays


def pack_by_key(block: Block, key: str) -> Iterator[Block]:
    """Group by ``key`` and yield rows containing the key and a bounded-size ``parcel`` of the other columns."""
    for value, rows in split_by(block, key):
        for chunk in chunk_slices(len(rows.pop(key)), PACKED_BLOCK_ROWS):
            yield {key: value, "parcel": pack(take(rows, chunk))}


def unpack_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Lazily deserialize each value in the blocks' ``parcel`` column."""
    return (unpack(parcel) for block in blocks for parcel in block["parcel"])


def flatten(arrays: np.ndarray | pa.ListArray) -> np.ndarray:
    """Flatten an array column in row-major order."""
    return (
        arrays.ravel()
        if isinstance(arrays, np.ndarray)
        else arrays.flatten().to_numpy()
    )


def _batches_to_blocks(
    batches: Iterable[pa.RecordBatch], rows: float
) -> Iterator[Block]:
    """Combine Arrow batches into non-empty blocks of about ``rows`` rows."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield to_block(pa.Table.from_batches(pending))
            pending, count = [], 0
    if count:
        yield to_block(pa.Table.from_batches(pending))


def _blocks_to_batches(
    blocks: Iterable[Block], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert blocks to Arrow batches. Scalars become constant columns; keys not in ``schema`` are ignored."""
    for block in blocks:
        columns = [block[name] for name in schema.names]
        num_rows = max(len(values) for values in columns if not np.isscalar(values))
        columns = [
            np.full(num_rows, values) if np.isscalar(values) else values
            for values in columns
        ]
        for rows in chunk_slices(num_rows, BATCH_ROWS):
            arrays = [
                _to_arrow(values[rows], arrow_type)
                for values, arrow_type in zip(columns, schema.types)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_arrow_udf(
    kernel: Callable[[np.ndarray], np.ndarray | Block], kind: str, column: Column | str
) -> Column:
    """Apply ``kernel`` to ``column`` as an Arrow UDF with the SQL return type ``kind``."""
    spark_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return _to_arrow(kernel(_to_numpy(values)), arrow_type)

    return arrow_udf(apply, spark_type)(column)


def map_blocks(
    df: DataFrame,
    kernel: Callable[[Block], Iterable[Block]],
    schema: str,
    rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Flat-map ``kernel`` over blocks of about ``rows`` rows, without a shuffle."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for block in _batches_to_blocks(batches, rows):
            yield from _blocks_to_batches(kernel(block), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def place(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition with the int column ``key`` (0 to ``num_groups`` - 1) as partition id, avoiding hash collisions."""
    return df.repartitionById(min(num_groups, MAX_PARTITIONS), key)


def _split_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches wherever the group key or the side (buffered or streamed) changes."""
    for batch in batches:
        keys = _to_numpy(batch[key])
        sides = _to_numpy(batch["_streamed"])
        for start, end in itertools.pairwise(
            [*find_run_starts(keys, sides), len(keys)]
        ):
            yield int(keys[start]), sides[start], batch.slice(start, end - start)


def _align_for_union(df: DataFrame, other: DataFrame, is_streamed: bool) -> DataFrame:
    """Tag one side of a union with ``_streamed`` and add placeholders for the columns that only ``other`` has."""
    # Use empty arrays, because Arrow takes quadratic time to write null ones.
    placeholders = {
        field.name: array() if isinstance(field.dataType, ArrayType) else lit(None)
        for field in other.schema
        if field.name not in df.columns
    }
    return df.withColumns(placeholders | {"_streamed": lit(is_streamed)})


def map_groups(
    buffered: DataFrame,
    key: str,
    num_groups: int,
    kernel: Callable[..., Iterable[Block]],
    schema: str,
    streamed: DataFrame | None = None,
    order: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Shuffle rows by ``key`` (0 to ``num_groups`` - 1) and apply ``kernel`` to each group.

    The kernel receives the group id and the group's ``buffered`` rows, whose size the caller must bound. If
    ``streamed`` is given, it also receives an iterator over that table's rows for the group, sorted by the
    ``order`` columns, in blocks of about ``block_rows``. Unlike a cogroup, neither the streamed rows nor the
    output have to fit in memory. Groups with no buffered rows are skipped.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    buffered_columns = buffered.columns
    if streamed is None:
        df, streamed_columns = buffered.withColumn("_streamed", lit(False)), None
    else:
        df = _align_for_union(buffered, streamed, False).unionByName(
            _align_for_union(streamed, buffered, True)
        )
        streamed_columns = streamed.columns

    def process_partition(batches):
        for group_id, parts in itertools.groupby(
            _split_groups(batches, key), itemgetter(0)
        ):
            sides = itertools.groupby(parts, itemgetter(1))
            is_streamed, buffered_parts = next(sides)
            if is_streamed:
                continue
            args = list(
                _batches_to_blocks(
                    (batch.select(buffered_columns) for *_, batch in buffered_parts),
                    math.inf,
                )
            )
            if streamed_columns:
                _, streamed_parts = next(sides, (True, ()))
                args.append(
                    _batches_to_blocks(
                        (
                            batch.select(streamed_columns)
                            for *_, batch in streamed_parts
                        ),
                        block_rows,
                    )
                )
            yield from _blocks_to_batches(kernel(group_id, *args), arrow_schema)

    return (
        place(df, key, num_groups)
        .sortWithinPartitions(key, "_streamed", *order)
        .mapInArrow(process_partition, spark_schema)
    )


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable[[Block, Block], Iterable[Block]],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``kernel`` for each key present in both tables. Group sizes must be bounded.

    A side already partitioned by ``place`` is not shuffled again.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(left_rows, right_rows):
        blocks = (
            kernel(to_block(left_rows), to_block(right_rows))
            if left_rows.num_rows and right_rows.num_rows
            else ()
        )
        return pa.Table.from_batches(
            _blocks_to_batches(blocks, arrow_schema), arrow_schema
        )

    # Fresh attribute ids avoid ambiguous column references when one side is derived from the other.
    return (
        left.toDF(*left.columns)
        .groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def add(left: T, right: T) -> T:
    """Add two identically nested lists or tuples of arrays element-wise."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def _merge_optional(
    merge: Callable[[T, T], T], left: T | None, right: T | None
) -> T | None:
    if left is None or right is None:
        return right if left is None else left
    return merge(left, right)


def merge_results(partials: RDD, merge: Callable[[T, T], T]) -> T | None:
    """Merge the tasks' model-sized partial results, or return None if there are none.

    Tree aggregation keeps the data sent to any one process from growing with the number of partitions.
    """
    combine = functools.partial(_merge_optional, merge)
    depth = math.ceil(math.log(max(partials.getNumPartitions(), 1), MERGE_FAN_IN))
    if depth > 1:
        return partials.treeAggregate(None, combine, combine, depth)
    return functools.reduce(combine, partials.collect(), None)


def fold(
    df: DataFrame,
    summarize: Callable[[Block], T],
    merge: Callable[[T, T], T] = add,
    rows: int = BLOCK_ROWS,
) -> T | None:
    """Aggregate ``df`` into one model-sized value, or return None if it is empty.

    Each task merges its block summaries into a partial result, and ``merge_results`` combines the partials.
    """

    def aggregate_partition(batches):
        partial = functools.reduce(
            functools.partial(_merge_optional, merge),
            map(summarize, _batches_to_blocks(batches, rows)),
            None,
        )
        yield pa.record_batch({"partial": [pickle.dumps(partial)]})

    def deserialize_partial(row):
        return pickle.loads(row.partial)

    return merge_results(
        df.mapInArrow(aggregate_partition, "partial binary").rdd.map(
            deserialize_partial
        ),
        merge,
    )
