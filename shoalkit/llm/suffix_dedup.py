"""Remove long byte strings that also occur in an earlier document, using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum match length. Sharding guarantees that identical windows are co-located:

1. A window's *anchor* is its minimizer: the substring with the smallest hash. If no other document contains that
   anchor, the window is unique. Otherwise its *owner* is the first document with that anchor.
2. Consecutive windows with the same owner form a *piece*, which is routed to the owner's shard. Identical pieces are
   deduplicated first: only the copy in the earliest document is sent, since the others are duplicates in full.
3. Each shard builds a suffix array, which makes identical windows adjacent. All occurrences outside the earliest
   document are marked as duplicates.

Anchors are only used for partitioning. Windows are compared by their bytes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
    zeroifnull,
)

from shoalkit.functions.arrays import concat_ranges, find_run_starts
from shoalkit.functions.blocks import Block
from shoalkit.llm.exchange import (
    Batches,
    RecordLayout,
    map_batches,
    map_shards,
    shuffle_cleanup,
)
from shoalkit.llm.induced_sorting import UNKNOWN, SpillAllocator, build_suffix_array
from shoalkit.llm.shared_keys import (
    METADATA_KEY,
    sort_by_text_position,
    map_shared_keys,
)
from shoalkit.llm.spans import as_bytes, bytes_between, remove_spans
from shoalkit.llm.tables import prepare_documents, broadcast_or_salted_join
from shoalkit.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    hash_bucket,
    uint64_windows,
    splitmix64,
    lengths_to_offsets,
    slices,
    sliding_reduce,
)
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, get_checkpoint_dir, task_count
from shoalkit.sources.files import HadoopPath

SHARD_BYTES = 4 << 20
# Skew threshold: an owner with more bytes than this is repartitioned by anchor, and an anchor with more by window.
CROWDED_BYTES = SHARD_BYTES
# Pieces are also split at one in this many anchors, so that near-duplicate texts still share most of their pieces.
ANCHORS_PER_PIECE = 32
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF

_MAX_RUN = 255
_SENT_LAYOUT = RecordLayout(
    key=np.int64, doc_id=np.int64, start=np.int32, windows=np.uint8
)
_RETURNED_LAYOUT = RecordLayout(
    key=np.uint8,
    doc_id=np.int64,
    start=np.int32,
    windows=np.uint8,
    first_doc_id=np.int64,
)


def _extract_anchor_runs(length: int, doc_ids: np.ndarray, texts: Texts) -> Block:
    """Return the anchor hash, ``start`` and window count of each run of consecutive windows that share an anchor."""
    num_bytes, anchor_width = len(texts.data), 8
    hashes = splitmix64(uint64_windows(texts.data, length) + HASH_MULTIPLIER)
    while 3 * anchor_width <= length:
        hashes = (
            hashes[:-anchor_width] * (HASH_MULTIPLIER + 2 * anchor_width)
            + hashes[anchor_width:]
        )
        anchor_width *= 2
    min_hashes = sliding_reduce(np.minimum, hashes, length - anchor_width + 1)[
        :num_bytes
    ]
    window_start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_boundary = np.ones(num_bytes + 1, dtype=bool)
    np.not_equal(min_hashes[1:], min_hashes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = is_boundary[window_start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(bounds) > _MAX_RUN)
    if len(long_runs):
        split_counts = (np.diff(bounds)[long_runs] - 1) // _MAX_RUN
        is_boundary[
            np.repeat(bounds[long_runs], split_counts)
            + _MAX_RUN * concat_ranges(np.ones_like(split_counts), split_counts)
        ] = True
        bounds = np.flatnonzero(is_boundary)
    first = np.searchsorted(bounds, texts.offsets[:-1])
    last = np.searchsorted(bounds, window_start_limits)
    runs = concat_ranges(first, last - first)
    rows = np.repeat(np.arange(len(texts)), last - first)
    keys = min_hashes[bounds[runs]].view(np.int64)
    return {
        "key": keys + (keys == METADATA_KEY),
        "doc_id": doc_ids[rows],
        "start": bounds[runs] - texts.offsets[rows],
        "windows": bounds[runs + 1] - bounds[runs],
    }


def _pieces(length: int, runs: Block) -> Iterator[Block]:
    """Merge adjacent runs of windows with the same owner into pieces."""
    runs, positions = sort_by_text_position(runs, "start")
    is_piece_start = hash_bucket(runs["key"].astype(np.int64), ANCHORS_PER_PIECE) == 0
    is_piece_start[find_run_starts(runs["first_doc_id"])] = True
    is_piece_start[1:] |= (np.diff(positions) != runs["windows"][:-1]) | (
        runs["windows"][:-1] == _MAX_RUN
    )
    first_runs = np.flatnonzero(is_piece_start)
    starts = runs["start"][first_runs]
    window_counts = np.add.reduceat(runs["windows"], first_runs, dtype=np.int64)
    ends = starts + window_counts + length - 1
    yield {
        "doc_id": runs["doc_id"][first_runs],
        "start": starts,
        "end": ends,
        "owner": runs["first_doc_id"][first_runs],
    }


class _Shard:
    """A shard's pieces, concatenated in document order with separators.

    ``holders`` stores the 1-based document rank at each position where a window starts, and 0 elsewhere.
    """

    _PIECE = np.dtype(
        [("position", np.int64), ("piece_no", np.int64), ("skipped", np.int64)]
    )

    def __init__(self, batches: Batches, length: int, allocator: SpillAllocator):
        self.length = length
        self.disk = allocator
        self.size = 0
        self.data, self.holders, pieces = (
            np.zeros(0, np.uint8),
            np.zeros(0, np.uint32),
            np.zeros(0, self._PIECE),
        )
        num_pieces, last_rank, last_doc_id = 0, 1, 0
        for batch in (
            batch[rows] for batch in batches for rows in slices(batch["bytes"])
        ):
            texts = Texts.of(batch["bytes"])
            doc_ids = batch["doc_id"].to_numpy()
            ranks = last_rank + np.cumsum(np.diff(doc_ids, prepend=last_doc_id) != 0)
            bounds = self.size + texts.offsets + np.arange(len(batch) + 1)
            self.data = allocator.with_room(self.data, bounds[-1] + length + 1)
            self.data[self.size : bounds[-1]] = np.insert(
                texts.data, texts.offsets[1:], SEPARATOR
            )
            self.holders = allocator.with_room(self.holders, bounds[-1])
            self.holders[concat_ranges(bounds[:-1], texts.lengths - length + 1)] = (
                np.repeat(ranks, texts.lengths - length + 1)
            )
            pieces = allocator.with_room(pieces, num_pieces + len(batch))
            pieces[num_pieces : num_pieces + len(batch)] = np.rec.fromarrays(
                [bounds[:-1], batch["piece_no"], batch["skipped"]], dtype=self._PIECE
            )
            self.size = int(bounds[-1])
            num_pieces = num_pieces + len(batch)
            last_rank = ranks[-1]
            last_doc_id = doc_ids[-1]
        self.pieces = pieces[:num_pieces]

    def _repeated_windows(self) -> np.ndarray:
        """Return a mask of the positions whose window also occurs in an earlier document."""
        suffix_array, lcp = build_suffix_array(
            self.data, self.size, self.length, self.disk
        )

        def iter_window_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            group_ids = [-1]
            for block in self.disk.blocks(self.size):
                group_ids = group_ids[-1] + np.cumsum(lcp[block] < self.length)
                yield group_ids, suffix_array[block].astype(np.int64)

        min_ranks = self.disk.full(self.size, 2**32 - 1, np.uint32)
        is_duplicate = self.disk.zeros(self.size, bool)
        for group_ids, positions in iter_window_groups():
            np.minimum.at(min_ranks, group_ids, self.holders[positions])
        for group_ids, positions in iter_window_groups():
            is_duplicate[positions[self.holders[positions] > min_ranks[group_ids]]] = (
                True
            )
        return is_duplicate

    def repeats(self) -> Iterator[Block]:
        """Yield the byte ranges within each piece that are covered by duplicate windows."""
        is_duplicate = self._repeated_windows()
        positions = self.disk.zeros(len(self.pieces), np.int64)
        positions[:] = self.pieces["position"]
        for block in self.disk.blocks(self.size):
            edges = (
                np.flatnonzero(
                    np.diff(is_duplicate[block], prepend=False, append=False)
                )
                + block.start
            )
            pieces = self.pieces[np.searchsorted(positions, edges[::2], "right") - 1]
            shift = pieces["skipped"] - pieces["position"]
            low = edges[::2] + shift
            high = edges[1::2] + shift + self.length - 1
            yield {"piece_no": pieces["piece_no"].copy(), "low": low, "high": high}


def _split_by_anchor(pieces: DataFrame, length: int) -> DataFrame:
    """Split pieces into runs of windows that share an anchor, using its hash as the partition key ``route``."""

    def split_batches(batches: Batches) -> Iterator[Block]:
        for batch in (
            batch[rows] for batch in batches for rows in slices(batch["bytes"])
        ):
            texts = Texts.of(batch["bytes"])
            anchor_hashes, row_indices, starts, window_counts = _extract_anchor_runs(
                length, np.arange(len(texts)), texts
            ).values()
            sizes = window_counts + length - 1
            runs = Texts(
                texts.data[concat_ranges(texts.offsets[row_indices] + starts, sizes)],
                lengths_to_offsets(sizes),
            )
            source_ids = {
                name: batch[name].take(row_indices) for name in ("doc_id", "piece_no")
            }
            yield source_ids | {
                "skipped": starts,
                "bytes": runs.to_arrow(),
                "route": anchor_hashes,
            }

    return map_batches(
        pieces,
        split_batches,
        "doc_id bigint, piece_no bigint, skipped int, bytes binary, route bigint",
    )


def _split_into_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Explode pieces into one row per window, using the window's hash as the partition key ``route``."""
    offset = col("at")
    windows = pieces.withColumn(
        "at", explode(sequence(lit(0), F.length("bytes") - length))
    )
    windows = windows.withColumns(
        {
            "skipped": col("skipped") + offset,
            "bytes": bytes_between(offset, offset + length),
        }
    )
    return windows.withColumn("route", xxhash64("bytes")).drop("at")


def _deal_out(
    distinct: DataFrame, length: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign distinct pieces to shards, splitting those with skewed keys. Return the pieces and the shard count."""
    pieces = distinct.selectExpr(
        "doc_id", "piece_no", "0 AS skipped", "bytes", "xxhash64(owner) AS route"
    )
    is_skewed = col("load") > CROWDED_BYTES
    sum_bytes = F.sum(F.length("bytes")).alias("load")
    for split_fn in (_split_by_anchor, _split_into_windows):
        key_sizes = scratch.table(pieces.groupBy("route").agg(sum_bytes))
        total_bytes, num_skewed_keys = key_sizes.agg(
            zeroifnull(F.sum("load")), count_if(is_skewed)
        ).first()
        if not num_skewed_keys:
            break
        joined = broadcast_or_salted_join(
            pieces, key_sizes.filter(is_skewed), ["route"], "left", rows=num_skewed_keys
        )
        split_pieces = scratch.table(
            split_fn(joined.filter(is_skewed).drop("load"), length)
        )
        pieces = joined.filter(isnull("load")).drop("load").unionByName(split_pieces)
    else:
        total_bytes = pieces.agg(sum_bytes).first()[0]
    num_shards = max(
        task_count(distinct.sparkSession, total_bytes // length),
        math.ceil(total_bytes / SHARD_BYTES),
    )
    shard = pmod("route", lit(num_shards)).cast("int")
    return (
        pieces.select(shard.alias("shard"), "doc_id", "piece_no", "skipped", "bytes"),
        num_shards,
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    checkpoint_uri = urlparse(HadoopPath(spark, get_checkpoint_dir(spark)).uri())
    return unquote(checkpoint_uri.path) if checkpoint_uri.scheme == "file" else None


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, allocator: SpillAllocator | None = None
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are UTF-8. Matches never cross document boundaries, may overlap, and are all computed on the original
    input. Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and
    the remaining bytes in ``kept``. A span may begin or end inside a multi-byte character.

    Large suffix-sorting arrays spill to the directory of ``allocator``, which must be mounted on the executors. It
    defaults to the checkpoint directory; if that is not a mounted path, shards are sorted in memory. Either way,
    shards stay close to ``SHARD_BYTES``, unless that many bytes of distinct pieces all contain the same substring.

    Texts are never truncated; null texts, empty texts and texts shorter than ``length`` have nothing removed. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are not read, and empty input returns no
    rows.
    """
    if not 8 <= length < UNKNOWN:
        raise ValueError(f"the length must be from 8 to {UNKNOWN - 1} bytes")
    docs, spark = prepare_documents(docs), docs.sparkSession
    allocator = allocator or SpillAllocator(_mounted_shared_folder(spark))
    with ScratchSpace() as scratch, shuffle_cleanup(spark):
        extract_anchors = functools.partial(_extract_anchor_runs, length)
        merge_runs = functools.partial(_pieces, length)
        schema = "doc_id bigint, start bigint, end bigint, owner bigint"
        candidate_spans = scratch.table(
            map_shared_keys(
                docs,
                extract_anchors,
                5 / length,
                _SENT_LAYOUT,
                _RETURNED_LAYOUT,
                merge_runs,
                schema,
            )
        )
        # Force a sort-merge join: the candidate spans grow with the corpus, so they should never be broadcast.
        pieces = as_bytes(docs).join(candidate_spans.hint("merge"), "doc_id")
        pieces = pieces.withColumn("bytes", bytes_between(col("start"), col("end")))
        pieces = scratch.table(pieces.withColumn("digest", unhex(sha2("bytes", 256))))
        distinct = pieces.groupBy("digest", "bytes").agg(
            F.min("owner").alias("owner"), F.min("doc_id").alias("doc_id")
        )
        distinct = scratch.table(
            distinct.withColumn("piece_no", monotonically_increasing_id())
        )

        duplicate_ranges = map_shards(
            *_deal_out(distinct, length, scratch),
            lambda _, batches: _Shard(batches, length, allocator).repeats(),
            "piece_no bigint, low bigint, high bigint",
            order=["doc_id"],
        )
        duplicate_ranges = scratch.table(duplicate_ranges)
        first_occurrences = distinct.select(
            "digest", "piece_no", col("doc_id").alias("earliest")
        )
        occurrences = scratch.table(
            lookup_join(pieces, first_occurrences, ["digest"], "doc_id").drop(
                "bytes", "digest"
            )
        )
        partial_matches = occurrences.filter("doc_id = earliest").join(
            duplicate_ranges, "piece_no"
        )
        partial_matches = partial_matches.select(
            "doc_id", col("start") + col("low"), col("start") + col("high")
        )
        return remove_spans(
            docs,
            occurrences.filter("doc_id > earliest")
            .select("doc_id", "start", "end")
            .union(partial_matches),
        )
