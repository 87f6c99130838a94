"""Utilities for shuffling large numbers of small records.

A corpus has hundreds of n-grams per document, and a Spark row per n-gram would be several times the size of its
payload. Instead, a batch's records for each shard are packed into a single row, with one binary value per column.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoalkit.functions.arrays import find_run_starts
from shoalkit.functions.blocks import Block, concat_blocks, pack, place, take, unpack
from shoalkit.llm.texts import Texts, lengths_to_offsets, slices
from shoalkit.runtime import session_setting, task_count

Batches = Iterator[pa.RecordBatch]
# Maximum number of shards a batch is sent to directly, and the number of records a relay task repacks at a time.
FAN_OUT = 4096
RELAY_RECORDS = 1 << 19
# Number of records to buffer before compressing, so that each shard has enough data to compress well.
COMPRESSED_BATCH_RECORDS = 1 << 19
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _argsort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort records by shard, and the shard boundaries including the final end offset."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return order, np.append(find_run_starts(shards[order]), len(shards))


class RecordLayout:
    """Column names and NumPy dtypes of a record type. ``batch_records`` is the recommended minimum batch size."""

    batch_records = 1

    def __init__(self, **dtypes: type):
        self.dtypes = dtypes
        self.schema = ", ".join(["shard int", *(f"{name} binary" for name in dtypes)])

    def pack(self, records: Block, shards: np.ndarray) -> Block:
        """Serialize records into one row per non-empty shard, preserving their order within each shard."""
        order, offsets = _argsort_by_shard(shards)
        rows = {"shard": shards[order[offsets[:-1]]]}
        for name, dtype in self.dtypes.items():
            values = records[name][order].astype(dtype, copy=False)
            rows[name] = Texts(
                values.view(np.uint8), offsets * values.itemsize
            ).to_arrow()
        return rows

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Block:
        """Deserialize packed rows into a single block of records."""
        return concat_blocks(
            {
                name: Texts.of(batch[name]).data.view(dtype)
                for name, dtype in self.dtypes.items()
            }
            for batch in batches
        )

    def split(self, batch: pa.RecordBatch, records: int) -> Iterator[slice]:
        """Split a batch into row slices, targeting ``records`` records per slice."""
        name, dtype = next(iter(self.dtypes.items()))
        return slices(batch[name], records * np.dtype(dtype).itemsize)


class CompressedRecordLayout(RecordLayout):
    """A layout for integer columns that roughly halves the shuffle size at the cost of extra CPU time.

    Records should be sorted by ``doc_id``, which is delta-encoded.
    """

    batch_records = COMPRESSED_BATCH_RECORDS

    def __init__(self, **dtypes: type):
        super().__init__(**dtypes)
        self.schema = "shard int, records int, parcel binary"

    def pack(self, records: Block, shards: np.ndarray) -> Block:
        order, offsets = _argsort_by_shard(shards)
        records = {
            name: records[name].astype(dtype, copy=False)[order]
            for name, dtype in self.dtypes.items()
        }
        blocks = (
            take(records, slice(*bounds)) for bounds in itertools.pairwise(offsets)
        )
        payloads = [
            pack(block | {"doc_id": np.diff(block["doc_id"], prepend=0)})[0]
            for block in blocks
        ]
        return {
            "shard": shards[order[offsets[:-1]]],
            "records": np.diff(offsets),
            "parcel": pa.array(payloads),
        }

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Block:
        blocks = (
            unpack(payload)
            for batch in batches
            for payload in batch["parcel"].to_pylist()
        )
        return concat_blocks(
            block | {"doc_id": block["doc_id"].cumsum()} for block in blocks
        )

    def split(self, batch: pa.RecordBatch, records: int) -> Iterator[slice]:
        starts = find_run_starts(
            lengths_to_offsets(batch["records"].to_numpy())[:-1] // records
        )
        return itertools.starmap(slice, itertools.pairwise([*starts, len(batch)]))


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Block]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches and cast the column blocks it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in kernel(batches):
            if len(columns[arrow_schema.names[0]]):
                yield pa.record_batch(
                    {name: columns[name] for name in arrow_schema.names}
                ).cast(arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Yield each value of ``key`` with an iterator over its batches. The input must be sorted by ``key``."""

    def split_by_key():
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in itertools.pairwise([*find_run_starts(keys), len(keys)]):
                yield int(keys[start]), batch[start:end]

    for value, group in itertools.groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def map_shards(
    df: DataFrame,
    shards: int,
    kernel: Callable[[int, Batches], Iterable[Block]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``shard`` (0 to ``shards`` - 1) and stream each shard's rows through ``kernel``."""

    def process_partition(batches: Batches) -> Iterator[Block]:
        for shard, shard_batches in group_batches(batches, "shard"):
            yield from kernel(shard, shard_batches)

    return map_batches(
        place(df, "shard", shards).sortWithinPartitions("shard", *order),
        process_partition,
        schema,
    )


class ShardRouter:
    """Routes records to any number of shards.

    Packing has no benefit when there are more shards than records in a batch. Above ``FAN_OUT`` shards, a two-stage
    shuffle is used: relay tasks combine the records for a range of shards from many batches and repack them.
    """

    def __init__(self, layout: RecordLayout, shards: int):
        self.layout, self.shards = layout, shards
        self._lanes = 1 if shards <= FAN_OUT else math.isqrt(shards - 1) + 1
        self._first_leg = (
            layout
            if self._lanes == 1
            else type(layout)(**layout.dtypes, lane=np.uint16)
        )
        self.schema = self._first_leg.schema

    def pack(self, records: Block, shards: np.ndarray) -> Block:
        """Serialize records into rows matching ``schema``, preserving their order within each shard."""
        if self._lanes == 1:
            return self.layout.pack(records, shards)
        return self._first_leg.pack(
            records | {"lane": shards % self._lanes}, shards // self._lanes
        )

    def deliver(
        self, df: DataFrame, kernel: Callable[[Block], Iterable[Block]], schema: str
    ) -> DataFrame:
        """Shuffle the rows produced by ``pack`` and apply ``kernel`` to all records of each shard."""
        range_size = self._lanes

        def repack(task_id: int, batches: Batches) -> Iterator[Block]:
            for batch in (
                batch[rows]
                for batch in batches
                for rows in self._first_leg.split(batch, RELAY_RECORDS)
            ):
                records = self._first_leg.unpack([batch])
                yield self.layout.pack(
                    records,
                    task_id - task_id % range_size + records["lane"].astype(np.int64),
                )

        if range_size > 1:
            # Salt each range across as many relay tasks as it has shards, to limit each to a shard's worth of records.
            salted = df.withColumn(
                "shard",
                col("shard") * range_size + pmod(F.hash(*df.columns), range_size),
            )
            df = map_shards(
                salted,
                math.ceil(self.shards / range_size) * range_size,
                repack,
                self.layout.schema,
            )
        return map_shards(
            df,
            self.shards,
            lambda _, batches: kernel(self.layout.unpack(batches)),
            schema,
        )


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    size: int,
    dtype: type = np.int64,
) -> np.ndarray:
    """Run ``accumulate`` in each task on a zero-initialized vector of length ``size``, then sum the vectors.

    Partial sums are reduced by shard, so the data collected to the driver does not grow with the number of tasks.
    """
    layout = RecordLayout(cell=np.uint32, value=dtype)
    shards = task_count(df.sparkSession, size)

    def pack_sparse(total: np.ndarray) -> Block:
        indices = np.flatnonzero(total)
        return layout.pack({"cell": indices, "value": total[indices]}, indices % shards)

    def sum_to_dense(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, dtype)
        for entries in (layout.unpack([batch]) for batch in batches):
            np.add.at(total, entries["cell"], entries["value"])
        return total

    def aggregate_partition(batches: Batches) -> Iterator[Block]:
        total = np.zeros(size, dtype)
        accumulate(batches, total)
        yield pack_sparse(total)

    partial_sums = map_batches(df, aggregate_partition, layout.schema)
    sums = map_shards(
        partial_sums,
        shards,
        lambda _, batches: [pack_sparse(sum_to_dense(batches))],
        layout.schema,
    )
    return sum_to_dense(sums.toArrow().to_batches())


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files when the action completes.

    Steps that materialize a table never reread their shuffle output, but the files would otherwise remain until
    the next garbage collection.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, True)
