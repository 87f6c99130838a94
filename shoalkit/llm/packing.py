"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The *fill level* of a window is the number of tokens in it. Each document is assigned to the level that minimises the
sum of the squared counts of partly filled windows per level. This keeps a few windows open at every level, so most
documents fill one exactly.
"""

from __future__ import annotations

import itertools
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shoalkit.functions.blocks import Block
from shoalkit.llm.exchange import Batches, map_batches
from shoalkit.llm.tables import prepare_documents
from shoalkit.llm.tokens import BroadcastTokenizer

ID_BYTES = 4
# A task flushes its open windows once their total capacity reaches this many tokens, which bounds its memory use.
MAX_OPEN_TOKENS = 1 << 24
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_NO_WINDOW = 1 << 40


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[ID_BYTES * start : ID_BYTES * stop],
        )


Window = list[Piece]


def _fill_level(window: Window) -> int:
    return sum(piece.length for piece in window)


class SumOfSquaresPacker:
    """Online bin packer for one stream of documents. ``add`` and ``close`` yield the completed windows."""

    def __init__(self, capacity: int, max_padding: float):
        self.capacity = capacity
        self.max_padding = max_padding
        self._reset()

    def _reset(self) -> None:
        self._open: dict[int, list[Window]] = defaultdict(list)
        self._open_count = self._tokens = 0
        # Change in the sum of squares when a window enters or leaves each level. Empty and full windows cost nothing.
        self._arrival = np.append(np.ones(self.capacity, np.int64), 0)
        self._departure = np.append(0, np.full(self.capacity, _NO_WINDOW))

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` more tokens, or 0 for a new window. Ties go to the higher level."""
        cost_deltas = self._departure[: self.capacity - size + 1] + self._arrival[size:]
        return self.capacity - size - int(cost_deltas[::-1].argmin())

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document. A long document is split into full windows first, and only the remainder is packed."""
        self._tokens += document.length
        remainder_start = document.length - document.length % self.capacity
        for start in range(0, remainder_start, self.capacity):
            yield [document.part(start, start + self.capacity)]
        if remainder_start < document.length:
            yield from self._place(document.part(remainder_start, document.length))
        if self._open_count * self.capacity >= MAX_OPEN_TOKENS:
            yield from self.close()

    def _place(self, piece: Piece) -> Iterator[Window]:
        level = self.best_level(piece.length)
        window = []
        if level:
            window = self._open[level].pop()
            self._recount(level, -1)
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            yield window
        else:
            self._open[level].append(window)
            self._recount(level, +1)

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._open[level])
        self._open_count += delta
        self._arrival[level] = 2 * count + 1
        self._departure[level] = 1 - 2 * count if count else _NO_WINDOW

    def close(self) -> Iterator[Window]:
        """Flush all open windows. While padding is over the limit, split the emptiest to fill the largest gaps."""
        windows = deque(
            window for level in sorted(self._open) for window in self._open[level]
        )
        padding = sum(self.capacity - _fill_level(window) for window in windows)
        while padding >= self.capacity and padding > self.max_padding * (
            self._tokens + padding
        ):
            padding -= self.capacity
            for piece in windows.popleft():
                while piece.length:
                    gap = self.capacity - _fill_level(windows[0])
                    windows[0].append(piece.part(0, gap))
                    if piece.length >= gap:
                        yield windows.popleft()
                    piece = piece.part(gap, piece.length)
        yield from windows
        self._reset()


def _windows_to_block(windows: list[Window], first_sequence_id: int) -> Block:
    columns = defaultdict(list)
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            row = piece._asdict() | {
                "length": piece.length,
                "sequence_id": sequence_id,
                "offset": offset,
            }
            for name, value in row.items():
                columns[name].append(value)
            offset += piece.length
    return columns


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_file: str | None = None,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit).

    Each partition is packed as one stream sorted by id, so there is no shuffle and task retries are deterministic.
    Sequence ids are unique but not consecutive. A document that fits in a window is split only if the stream's padding
    ratio would otherwise exceed ``max_padding``; set it to 1 to never split such documents.

    A null or empty text produces only the end id. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are not read, and empty input returns no rows.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, end_id, tokenizer_file)

    def pack_partition(batches: Batches) -> Iterator[Block]:
        if (first_batch := next(batches, None)) is None:
            return
        packer = SumOfSquaresPacker(capacity, max_padding)
        next_sequence_id = first_batch["stream"][0].as_py() << 33
        for doc_ids, ids, offsets in tokenizer.encode(
            itertools.chain([first_batch], batches)
        ):
            closed_windows = []
            for doc_id, token_ids in zip(
                doc_ids.tolist(), np.split(ids.astype("<u4", copy=False), offsets[1:-1])
            ):
                closed_windows.extend(
                    packer.add(Piece(doc_id, len(token_ids), 0, token_ids.tobytes()))
                )
            yield _windows_to_block(closed_windows, next_sequence_id)
            next_sequence_id += len(closed_windows)
        yield _windows_to_block(list(packer.close()), next_sequence_id)

    streams = (
        prepare_documents(docs)
        .sortWithinPartitions("doc_id")
        .withColumn("stream", spark_partition_id())
    )
    return map_batches(streams, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already batches efficiently.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids,
        (ID_BYTES * padded_length).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))
