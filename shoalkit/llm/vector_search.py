"""Exact top-k search by integer inner product on a bit-sliced index.

The index is a table of *blocks*, each holding the bit slices of every quantised component of a few thousand vectors.
A query's scores against a block are computed with bitmap arithmetic, and its top rows come from the sum's slices.

Every query must be scored against every block. Queries and blocks are split into partitions of bounded size, with
one task per pair of query and index partitions. Nothing is broadcast, and each task emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from shoalkit.functions.arrays import chunk_slices, positions, concat_ranges
from shoalkit.functions.blocks import Block, concat_blocks, flatten, map_groups, take
from shoalkit.functions.expressions import double
from shoalkit.llm import bit_slices
from shoalkit.llm.exchange import Batches, map_batches
from shoalkit.operators.joins import union_all
from shoalkit.operators.ranking import top_n_per_group
from shoalkit.runtime import cores, materialize

BLOCK_ROWS = 4096
LANE_QUERIES = 16_384
PART_ROWS = 1 << 18
# Query components are split into digits of this many bits, which index a lookup table of column multiples.
DIGIT_BITS = 7
# Approximate size limit for the lookup tables, in words. Blocks of high-dimensional vectors are searched in chunks.
TABLE_WORDS = 1 << 23
# Queries are batched to keep their sums within this many words, so they fit in the CPU cache.
SUM_WORDS = 1 << 14

_BLOCK_SCHEMA = "number bigint, size int, dims int, width int, norm double, ids binary, slices binary"


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return the ``id`` and integer components ``x`` of each valid vector, deduplicated by id."""
    scaled = expr(f"transform(embedding, value -> double(value) * {double(scale)})")
    scaled_df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), scaled.alias("x")
    )
    # NaN sorts above every number, and a null component makes the whole condition null.
    valid_df = scaled_df.filter(
        f"id IS NOT NULL AND forall(x, value -> abs(value) < {double(2**63)})"
    )
    quantised_df = valid_df.withColumn("x", transform("x", lambda value: floor(value)))
    if scaled_df.groupBy("id").count().filter("id IS NOT NULL AND count > 1").isEmpty():
        return quantised_df
    return quantised_df.groupBy("id").agg(F.max("x").alias("x"))


def _to_padded_matrix(vectors: np.ndarray | pa.ListArray) -> np.ndarray:
    """Return the vectors as rows of a zero-padded matrix."""
    if isinstance(vectors, np.ndarray):
        return vectors
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten(vectors)
    return matrix


def _largest_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float), axis=1).max())


def _build_blocks(batches: Batches) -> Iterator[Block]:
    """Yield index blocks with rows sorted by id. Numbering starts at the partition id to distribute blocks evenly."""
    chunks = (
        batch[rows].sort_by("id")
        for batch in batches
        for rows in chunk_slices(len(batch), BLOCK_ROWS)
    )
    for number, rows in enumerate(chunks, TaskContext.get().partitionId()):
        x = _to_padded_matrix(rows["x"])
        slices = bit_slices.to_slices(x.T)
        metadata = {
            "size": len(x),
            "dims": slices.shape[0],
            "width": slices.shape[1],
            "norm": _largest_norm(x),
        }
        block = {
            "number": number,
            **metadata,
            "ids": rows["id"].to_numpy().tobytes(),
            "slices": slices.tobytes(),
        }
        yield {name: [value] for name, value in block.items()}


class _TopKAccumulator:
    """Tracks the running top ``k`` rows for each query in a partition."""

    def __init__(self, queries: Block, k: int, exclude_self: bool):
        self._ids = queries["id"]
        self._k = k
        self._skip_own = exclude_self
        weights = _to_padded_matrix(queries["x"])
        self._norm = _largest_norm(weights)
        self._dims = weights.shape[1]
        self._bits = min(DIGIT_BITS, max(bit_slices.signed_width(weights), 2))
        # Decompose the weights into signed digits, least significant first.
        self._digits, half_radix = [], 1 << self._bits - 1
        while weights.any():
            self._digits.append((weights + half_radix) % (2 * half_radix) - half_radix)
            weights = (weights >> self._bits) + (self._digits[-1] < 0)
        self._best = dict.fromkeys(("query", "vec_id", "score"), self._ids[:0])

    def search(self, block: Block) -> None:
        """Score one block and merge its rows into the running top k."""
        ids = np.frombuffer(block["ids"], np.int64)
        num_words = math.ceil(len(ids) / bit_slices.WORD_BITS)
        slices = np.frombuffer(block["slices"], np.uint64).reshape(
            block["dims"], block["width"], num_words
        )[: self._dims]
        # By Cauchy-Schwarz, the inner product is bounded by the product of the two norms.
        width = min(
            math.ceil(self._norm * block["norm"] * (1 + 1e-9)).bit_length() + 1, 64
        )
        hits = [self._best]
        for chunk in chunk_slices(
            num_words,
            max(TABLE_WORDS // (max(len(slices), 1) * width << self._bits), 1),
        ):
            rows = slice(
                chunk.start * bit_slices.WORD_BITS, chunk.stop * bit_slices.WORD_BITS
            )
            hits += self._top_of(
                ids[rows], bit_slices.resize_slices(slices[..., chunk], width)
            )
        hits = concat_blocks(hits)
        order = np.lexsort((hits["vec_id"], ~hits["score"], hits["query"]))
        counts = np.bincount(hits["query"])
        self._best = take(
            hits,
            order[concat_ranges(counts.cumsum() - counts, np.minimum(counts, self._k))],
        )

    def _top_of(self, ids: np.ndarray, slices: np.ndarray) -> Iterator[Block]:
        """Yield each query's top k among the given rows, dropping those below its current k-th score."""
        tables = [
            bit_slices.build_multiples_table(column, self._bits) for column in slices
        ]
        all_rows_mask = bit_slices.to_bitmap(np.ones(len(ids), dtype=bool))
        thresholds = self._kth_scores()
        for batch in chunk_slices(
            len(self._ids), max(SUM_WORDS // math.prod(slices.shape[1:]), 1)
        ):
            self_rows, has_self_match = positions(ids, self._ids[batch])
            terms = (
                bit_slices.shift_left(
                    table.take(factors, axis=0), digit_idx * self._bits
                )
                for digit_idx, digits in enumerate(self._digits)
                for table, factors in zip(tables, digits[batch].T)
            )
            sums = bit_slices.carry_save_sum(terms, (len(self_rows), *slices.shape[1:]))
            eligible = np.tile(all_rows_mask, (len(self_rows), 1))
            if self._skip_own:
                word, bit = np.divmod(self_rows[has_self_match], bit_slices.WORD_BITS)
                eligible[has_self_match, word] ^= (1 << bit).view(np.uint64)
            query, row = bit_slices.top_k_rows(sums, eligible, self._k)
            hits = {
                "query": query + batch.start,
                "vec_id": ids[row],
                "score": bit_slices.values_at(sums, query, row),
            }
            yield take(hits, hits["score"] >= thresholds[hits["query"]])

    def _kth_scores(self) -> np.ndarray:
        counts = np.bincount(self._best["query"], minlength=len(self._ids))
        scores = np.full(len(counts), np.iinfo(np.int64).min)
        scores[counts == self._k] = self._best["score"][
            counts.cumsum()[counts == self._k] - 1
        ]
        return scores

    def results(self) -> Block:
        return self._best | {"query_id": self._ids[self._best["query"]]}


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialised table of index ``blocks``, with each component x quantised to floor(``scale`` * x)."""

    blocks: DataFrame
    scale: float

    def save(self, path: str) -> None:
        """Write the index as Parquet for later use with ``load_index``. The directory must not already exist."""
        self.blocks.withMetadata("slices", {"scale": float(self.scale)}).write.parquet(
            path
        )

    def search(
        self, queries: DataFrame, k: int = 20, exclude_self: bool = True
    ) -> DataFrame:
        """Return up to ``k`` rows with the highest inner product for each query.

        The columns are ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. With
        ``exclude_self``, the row with the query's id is skipped. ``queries`` follow the input rules of ``build_index``.
        Scores are 64-bit integers and wrap on overflow. The result is empty if the queries or the index are empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_vectors = materialize(_quantise_vectors(queries, self.scale))
        block_count, row_count = self.blocks.agg(
            count("*"), zeroifnull(F.sum("size"))
        ).first()
        query_partitions = max(math.ceil(query_vectors.count() / LANE_QUERIES), 1)
        index_partitions = max(
            math.ceil(row_count / PART_ROWS),
            min(block_count, cores(query_vectors.sparkSession) // query_partitions),
            1,
        )

        def search_partition(
            _: int, query_batch: Block, blocks: Iterator[Block]
        ) -> Iterator[Block]:
            accumulator = _TopKAccumulator(query_batch, k, exclude_self)
            for batch in blocks:
                for row in range(len(batch["ids"])):
                    accumulator.search(take(batch, row))
            yield accumulator.results()

        first_task = (
            pmod(xxhash64("id"), query_partitions).cast("int") * index_partitions
        )
        query_tasks = sequence(first_task, first_task + index_partitions - 1)
        block_tasks = sequence(
            pmod("number", index_partitions).cast("int"),
            lit(query_partitions * index_partitions - 1),
            lit(index_partitions),
        )
        hits = map_groups(
            query_vectors.withColumn("task", explode(query_tasks)),
            "task",
            query_partitions * index_partitions,
            search_partition,
            "query_id bigint, vec_id bigint, score bigint",
            self.blocks.withColumn("task", explode(block_tasks)),
        )
        top_k = top_n_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def build_index(vectors: DataFrame, scale: float = 64) -> BitSlicedIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are not read.

    A row is dropped if its id, its vector or any component is null, or if a scaled component is non-finite or overflows
    64 bits. Vectors may differ in length and are zero-padded. Duplicate ids keep the lexicographically largest
    vector. An empty input produces an empty index.
    """
    return BitSlicedIndex(
        materialize(
            map_batches(_quantise_vectors(vectors, scale), _build_blocks, _BLOCK_SCHEMA)
        ),
        scale,
    )


def load_index(spark: SparkSession, path: str, *more_paths: str) -> BitSlicedIndex:
    """Load and union one or more saved indexes, which must have the same scale and disjoint ids.

    Blocks are independent, so a growing table can be indexed incrementally.
    """
    tables = [spark.read.parquet(index_path) for index_path in (path, *more_paths)]
    scales = {blocks.schema["slices"].metadata["scale"] for blocks in tables}
    if len(scales) > 1:
        raise ValueError(
            f"indexes with the scales {sorted(scales)} cannot be searched as one"
        )
    return BitSlicedIndex(union_all(tables), scales.pop())
