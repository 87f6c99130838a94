"""Assign node ids in a trie that is too large for one machine.

Words are range-partitioned, and the first word of each range is a *boundary*. A prefix that occurs in two ranges is
also a prefix of every boundary between them. A small trie of the boundaries therefore provides ids for all nodes
shared across ranges, and each range assigns the rest independently. Prefixes are never materialised or hashed, so
ids are collision-free and the cost scales with the total character count, regardless of word length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, zeroifnull

from shoalkit.functions.arrays import find_roots
from shoalkit.functions.blocks import Block
from shoalkit.llm.exchange import Batches, map_shards
from shoalkit.llm.texts import lengths_to_offsets
from shoalkit.runtime import ScratchSpace, task_count

RANGE_LETTERS = 1 << 21
# Sentinel id for a node that belongs to a single word and therefore matches nothing.
UNSHARED_NODE = -1
# Number of low bits in a node id that hold its index within the range.
_RANGE_BITS = 36


def trie_paths(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated node paths, from the root, of the sorted ``words``, and each word's offset.

    A node's id is the index of its first occurrence in the result.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    offsets = lengths_to_offsets(sizes)
    # The space before each word represents the root.
    chars = np.frombuffer((" " + " ".join(words)).encode("utf-32-le"), np.uint32)
    char_idx = np.arange(len(chars))
    starts = np.repeat(offsets[:-1], sizes)
    prev_word_idx = char_idx - np.repeat(np.append(0, sizes[:-1]), sizes)
    mismatch_counts = lengths_to_offsets(
        (chars != chars[prev_word_idx]) | (prev_word_idx >= starts)
    )
    return (
        find_roots(
            np.where(
                mismatch_counts[1:] == mismatch_counts[starts], prev_word_idx, char_idx
            )
        ),
        offsets,
    )


def _to_list_array(nodes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, nodes)


def _number_boundaries(_: int, batches: Batches) -> Iterator[Block]:
    """Yield each boundary word with its path, once for its own range and once for the preceding range."""
    boundaries = pa.concat_batches(batches)
    words = boundaries["word"]
    ranges = boundaries["range"]
    paths = _to_list_array(*trie_paths(words.to_pylist()))
    yield {"shard": ranges, "word": words, "path": paths}
    yield {"shard": ranges[:-1], "word": words[1:], "path": paths[1:]}


def _number_range(shard: int, batches: Batches) -> Iterator[Block]:
    """Yield the paths of a range's words. The sorted input includes its boundaries with their precomputed paths."""
    rows = pa.concat_batches(batches)
    nodes, offsets = trie_paths(rows["word"].to_pylist())
    is_boundary = rows["path"].value_lengths().to_numpy() > 0
    visit_counts = np.bincount(nodes)
    node_ids = np.where(
        visit_counts > 1,
        (shard + 1 << _RANGE_BITS) + np.arange(len(visit_counts)),
        UNSHARED_NODE,
    )
    node_ids[nodes[np.repeat(is_boundary, np.diff(offsets))]] = rows["path"].flatten()
    yield {
        "word_id": rows["word_id"].filter(~is_boundary),
        "path": _to_list_array(node_ids[nodes], offsets).filter(~is_boundary),
    }


def range_partition_words(words: DataFrame, letters: int) -> DataFrame:
    """Range-partition and sort by ``word``, adding the partition id as ``shard``; ``letters`` is the character count.

    Range boundaries are chosen by sampling, so the result must be materialised before use.
    """
    num_partitions = max(
        task_count(words.sparkSession, letters // 16),
        math.ceil(letters / RANGE_LETTERS),
    )
    sorted_words = words.repartitionByRange(
        num_partitions, "word"
    ).sortWithinPartitions("word")
    return sorted_words.withColumn("shard", spark_partition_id())


def number_nodes(partitioned_words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``word_id`` with its ``path`` of node ids from the root.

    The input is the materialised result of ``range_partition_words`` on distinct words. Two words share a node if and
    only if their prefixes match up to its depth. A node that belongs to a single word may be ``UNSHARED_NODE``.
    """
    first_words = scratch.table(
        partitioned_words.groupBy(col("shard").alias("range")).agg(
            F.min("word").alias("word")
        )
    )
    num_shards = first_words.agg(zeroifnull(F.max("range"))).first()[0] + 1
    schema = "shard int, word string, path array<bigint>"
    boundaries = map_shards(
        first_words.withColumn("shard", lit(0)), 1, _number_boundaries, schema, ["word"]
    )
    words = partitioned_words.select("shard", "word", "word_id", array().alias("path"))
    words_with_boundaries = words.unionByName(boundaries, allowMissingColumns=True)
    return map_shards(
        words_with_boundaries,
        num_shards,
        _number_range,
        "word_id bigint, path array<bigint>",
        ["word"],
    )
