"""Find the hashed keys that each document shares with other documents.

Most of a corpus is unique, so this is the first stage of deduplication. Records are shuffled by key, and only those
with a shared key are shuffled back by document id. No document pairs are generated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, min_by, octet_length, xxhash64

from shoalkit.functions.arrays import positions, find_run_starts
from shoalkit.functions.blocks import (
    Block,
    concat_blocks,
    coalesce_blocks,
    sort_by,
    take,
    to_block,
)
from shoalkit.llm.exchange import Batches, RecordLayout, ShardRouter, map_batches
from shoalkit.llm.texts import Texts, hash_bucket, document_chunks
from shoalkit.runtime import task_count

RecordExtractor = Callable[[np.ndarray, Texts], Block]

# Reserved key for per-document metadata records, which are always returned.
METADATA_KEY = 0
SHARD_RECORDS = 1 << 20
# Minimum record count for a key to be considered hot.
HOT_RECORDS = 1 << 18
# Sample one in this many documents to choose which keys to salt. The choice does not affect the result.
SCOUTING_RATE = 256
MAX_HOT_KEYS = 1 << 20


def _summarize_keys(records: Block) -> tuple[Block, np.ndarray]:
    """Return a per-key summary (``count``, ``last_doc_id``, earliest record) and each record's index into it."""
    keys, key_idx, counts = np.unique(
        records["key"], return_inverse=True, return_counts=True
    )
    doc_order = np.argsort(records["doc_id"], kind="stable")
    first = np.full(len(keys), len(key_idx))
    last = np.zeros(len(keys), np.int64)
    np.minimum.at(first, key_idx[doc_order], np.arange(len(key_idx)))
    np.maximum.at(last, key_idx[doc_order], np.arange(len(key_idx)))
    first_records = {
        f"first_{name}": values[doc_order[first]]
        for name, values in records.items()
        if name != "key"
    }
    return {
        "key": keys,
        "count": counts,
        "last_doc_id": records["doc_id"][doc_order[last]],
    } | first_records, key_idx


def _is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), dtype=bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx + 1]] = True
    return is_duplicate


def _is_in_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return (
        positions(sorted_keys, keys)[1]
        if len(sorted_keys)
        else np.zeros(len(keys), dtype=bool)
    )


def _aggregate_key_summaries(
    docs: DataFrame,
    extract: RecordExtractor,
    layout: RecordLayout,
    only: np.ndarray | None = None,
) -> DataFrame:
    """Aggregate ``_summarize_keys`` summaries across ``docs``, optionally restricted to the keys in ``only``."""
    first_cols = [f"first_{name}" for name in layout.dtypes if name != "key"]

    def summarize_batches(batches: Batches) -> Iterator[Block]:
        for chunk in document_chunks(batches):
            records = extract(*chunk)
            mask = (
                records["key"] != METADATA_KEY
                if only is None
                else _is_in_sorted(records["key"], only)
            )
            yield _summarize_keys(take(records, mask))[0]

    schema = ", ".join(
        f"{name} bigint" for name in ["key", "count", "last_doc_id", *first_cols]
    )
    partial_summaries = map_batches(docs, summarize_batches, schema)
    return partial_summaries.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.max("last_doc_id").alias("last_doc_id"),
        *(min_by(name, "first_doc_id").alias(name) for name in first_cols),
    )


def _find_hot_keys(
    docs: DataFrame, extract: RecordExtractor, layout: RecordLayout, records: float
) -> Block:
    """Sample ``docs`` for keys that would cause shard skew, and return their exact summaries sorted by key."""
    keys = np.empty(0, np.int64)
    if records > SHARD_RECORDS:
        sampled_keys = _aggregate_key_summaries(
            docs.filter(xxhash64("doc_id") % SCOUTING_RATE == 0), extract, layout
        )
        hot_keys = sampled_keys.filter(
            F.col("count") * SCOUTING_RATE >= HOT_RECORDS
        ).orderBy(desc("count"))
        keys = np.sort(
            hot_keys.limit(MAX_HOT_KEYS).select("key").toArrow()["key"].to_numpy()
        )
    if not len(keys):
        return {"key": keys}
    return sort_by(
        to_block(_aggregate_key_summaries(docs, extract, layout, only=keys).toArrow()),
        "key",
    )


def map_shared_keys(
    docs: DataFrame,
    extract: RecordExtractor,
    records_per_byte: float,
    layout: RecordLayout,
    kernel_layout: RecordLayout,
    kernel: Callable[[Block], Iterable[Block]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the records whose key occurs in more than one document.

    The kernel receives all of a document's matching records together, in no particular order.

    ``extract`` converts ids and texts to records in ``layout``, which include a 64-bit ``key`` and a ``doc_id``.
    ``kernel_layout`` selects the kernel's input: any of those columns, the key's ``count`` in the corpus, and
    ``first_<column>`` from the key's first record in the document with the smallest id.

    Hot keys are salted to spread their records across all shards. Their summaries are pre-aggregated and broadcast.
    """
    spark = docs.sparkSession
    estimated_records = (
        docs.agg(F.sum(octet_length("text") * records_per_byte + 1)).first()[0] or 0
    )
    n_shards = max(
        task_count(spark, estimated_records),
        math.ceil(estimated_records / SHARD_RECORDS),
    )
    hot_keys = spark.sparkContext.broadcast(
        _find_hot_keys(docs, extract, layout, estimated_records)
    )
    key_router = ShardRouter(layout, n_shards)
    doc_router = ShardRouter(kernel_layout, n_shards)

    def partition_by_key(batches: Batches) -> Iterator[Block]:
        blocks = (extract(*chunk) for chunk in document_chunks(batches))
        typed = (
            {
                col: block[col].astype(dtype, copy=False)
                for col, dtype in layout.dtypes.items()
            }
            for block in blocks
        )
        for records in coalesce_blocks(typed, layout.batch_records):
            is_salted = (records["key"] == METADATA_KEY) | _is_in_sorted(
                records["key"], hot_keys.value["key"]
            )
            yield key_router.pack(
                records,
                hash_bucket(records["key"] + is_salted * records["doc_id"], n_shards),
            )

    def find_shared_records(records: Block) -> Iterator[Block]:
        is_hot = _is_in_sorted(records["key"], hot_keys.value["key"])
        local_records = take(
            records,
            (_is_duplicate_key(records["key"]) | (records["key"] == METADATA_KEY))
            & ~is_hot,
        )
        parts = [local_records | take(*_summarize_keys(local_records))]
        if is_hot.any():
            hot_records = take(records, is_hot)
            parts.append(
                hot_records
                | take(
                    hot_keys.value,
                    np.searchsorted(hot_keys.value["key"], hot_records["key"]),
                )
            )
        matches = concat_blocks(parts)
        matches = take(
            matches,
            (matches["first_doc_id"] != matches["last_doc_id"])
            | (matches["key"] == METADATA_KEY),
        )
        yield doc_router.pack(matches, hash_bucket(matches["doc_id"], n_shards))

    shared = key_router.deliver(
        map_batches(docs, partition_by_key, key_router.schema),
        find_shared_records,
        doc_router.schema,
    )
    return doc_router.deliver(shared, kernel, schema)


def sort_by_text_position(records: Block, pos_col: str) -> tuple[Block, np.ndarray]:
    """Return the records sorted by document and ``pos_col``, and global offsets with large gaps between documents."""
    records = sort_by(records, "doc_id")
    starts = find_run_starts(records["doc_id"])
    offsets = (
        np.repeat(
            np.arange(len(starts)) << 33, np.diff(starts, append=len(records[pos_col]))
        )
        + records[pos_col]
    )
    order = np.argsort(offsets)
    return take(records, order), offsets[order]
