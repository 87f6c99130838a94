"""Text batches as NumPy byte arrays, with 64-bit hashing of words and word shingles."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import DataType

from shoalkit.functions.arrays import concat_ranges, find_run_starts

# Approximate bytes of text that a task processes at a time, to keep its arrays small. A text is never split.
CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_bucket(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly into ``[0, num_buckets)``. Requires fewer than 2**31 buckets."""
    return (splitmix64(values) >> 32).view(np.int64) * num_buckets >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of ``width`` values, by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


def translate(data: np.ndarray, table: bytes, dtype: type = np.uint8) -> np.ndarray:
    """Map each byte through a 256-byte lookup table. The result is read-only."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including ``padding`` offsets past the end."""
    return np.ndarray(
        len(data) + padding, "<u8", data.tobytes() + bytes(padding + 8), strides=(1,)
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower_ascii(self) -> Texts:
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, dtype=bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, is_word_byte: bytes = NOT_SPACE) -> Words:
        starts, ends = self.runs(translate(self.data, is_word_byte, bool))
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def beginnings(self) -> np.ndarray:
        """Return each word's 8-byte prefix as a little-endian integer, zero-padding shorter words."""
        return (
            uint64_windows(self.data)[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = splitmix64(splitmix64(self.beginnings()) + lengths.view(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_blocks)
        block_offsets = 8 * concat_ranges(
            np.ones_like(num_tail_blocks), num_tail_blocks
        )
        tail_blocks = (
            uint64_windows(self.data)[self.starts[word_indices] + block_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(
                splitmix64(tail_blocks)
                + block_offsets.view(np.uint64) * HASH_MULTIPLIER
            ),
            lengths_to_offsets(num_tail_blocks)[:-1],
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and each text's offset into them.

        A text with fewer than ``width`` words produces a single shingle; a text with no words produces none.
        """
        counts, padding = self.counts, width - 1
        padded_offsets = self.offsets + padding * np.arange(len(self.offsets))
        padded_hashes = np.zeros(padded_offsets[-1] + padding, dtype=np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        rolling_hashes = padded_hashes[: padded_offsets[-1]].copy()
        for step in range(1, width):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - padding, np.minimum(counts, 1))
        return splitmix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that divide a text array into chunks of about ``chunk_bytes`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return itertools.starmap(
        slice,
        itertools.pairwise([*find_run_starts(starts // chunk_bytes), len(column)]),
    )


def document_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, Texts]]:
    """Yield the ids and texts of a task's documents in chunks of about ``chunk_bytes`` bytes."""
    for batch in batches:
        for rows in slices(batch["text"], chunk_bytes):
            yield batch["doc_id"][rows].to_numpy(), Texts.of(batch["text"][rows])


def apply_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, in chunks of about ``CHUNK_BYTES`` with nulls treated as empty."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(column[rows]) for rows in slices(column)])

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(apply, DataType.fromDDL(return_type))(
        coalesce(text.cast("string"), lit(""))
    )
