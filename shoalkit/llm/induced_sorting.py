"""External-memory suffix and LCP array construction by induced sorting (Nong et al., 2009; Bingmann et al., 2013).

A suffix is L-type if it is larger than the next one, else S-type. An S-type suffix that follows an L-type suffix is
a leftmost S-type (LMS) suffix, or *seed*. Starting from the sorted LMS suffixes in a priority queue, repeatedly
popping the smallest suffix and pushing its predecessor, if L-type, yields all L-type suffixes in order. A descending
pass does the same for S-type suffixes. The LMS suffixes are sorted by naming the LMS substrings between them and
recursively sorting the suffixes of the reduced string.

A queue entry holds a suffix's position and its longest common prefix (LCP) length with the previous entry. For an
induced entry, this is the length of its first symbol plus the minimum LCP among the entries popped since its
neighbour was induced (Fischer, 2011). LCPs are measured in bytes at every recursion level, so those of the LMS
suffixes carry over, and the text is compared directly only for the first entry of each priority.

Queues and all other text-sized arrays are memory-mapped files processed in blocks. Queues are read sequentially
and appended to per priority. The symbol preceding a suffix is read through the page cache.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shoalkit.functions.arrays import chunk_slices, concat_ranges
from shoalkit.llm.texts import lengths_to_offsets

L_TYPE, S_TYPE = 0, 1
UNKNOWN = 255


@dataclass(frozen=True)
class SpillAllocator:
    """Allocates arrays, spilling those larger than ``memory_bytes`` to memory-mapped temporary files in ``folder``.

    Each file is deleted once its array is no longer referenced.
    """

    folder: str | None
    memory_bytes: int = 4 << 20
    block: int = 1 << 16

    def zeros(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        if self.folder is None or size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def full(self, size: int, value: int, dtype: np.dtype | type) -> np.ndarray:
        array = self.zeros(size, dtype)
        array.fill(value)
        return array

    def with_room(self, array: np.ndarray, size: int) -> np.ndarray:
        """Return ``array``, or an enlarged copy if it has fewer than ``size`` entries."""
        if size <= len(array):
            return array
        resized = self.zeros(max(size, 2 * len(array)), array.dtype)
        resized[: len(array)] = array
        return resized

    def blocks(self, size: int) -> list[slice]:
        return chunk_slices(size, self.block)


def index_type(size: int) -> type:
    return np.int32 if size < 2**31 else np.int64


class _BucketQueue:
    """A priority queue of suffixes with one FIFO bucket per priority.

    Bucket sizes are known in advance, so each bucket occupies a fixed range of a single file. Entries are therefore
    written at their final rank, and all entries before the first empty slot can be popped together.
    """

    def __init__(
        self,
        capacities: np.ndarray,
        descending: bool,
        text_size: int,
        alloc: SpillAllocator,
    ):
        self._heads = alloc.zeros(len(capacities), np.int64)
        self._tails = alloc.zeros(len(capacities), np.int64)
        bucket_order = slice(None, None, -1 if descending else 1)
        np.cumsum(capacities[bucket_order][:-1], out=self._heads[bucket_order][1:])
        self._tails[:] = self._heads
        self._block = alloc.block
        self.positions = alloc.full(int(capacities.sum()), -1, index_type(text_size))
        self.common = alloc.zeros(len(self.positions) + 1, np.uint8)

    def push(
        self,
        priorities: np.ndarray,
        group_starts: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray | None,
    ) -> None:
        """Append entries that are grouped by priority, with groups beginning at ``group_starts``."""
        buckets = priorities[group_starts]
        tails = self._tails[buckets]
        sizes = np.append(group_starts[1:], len(priorities)) - group_starts
        slots = (tails - group_starts).repeat(sizes) + np.arange(len(priorities))
        self._tails[buckets] = tails + sizes
        self.positions[slots] = positions
        if lcp is not None:
            self.common[slots] = lcp
            self.common[tails[tails == self._heads[buckets]]] = UNKNOWN

    def drain(self) -> Iterator[slice]:
        """Yield successive rank slices of ready entries. The caller may push later entries between iterations."""
        start, lookahead = 0, self._block
        while start < len(self.positions):
            is_empty = self.positions[start : start + lookahead] < 0
            num_ready = int(is_empty.argmax()) or len(is_empty)
            yield slice(start, start + num_ready)
            start = start + num_ready
            lookahead = min(8 * num_ready + 1024, self._block)

    def backwards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the drained positions in reverse order, and each one's LCP with the previous entry in that order."""
        return self.positions[::-1], self.common[:0:-1]


def _group_by_priority(
    priorities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices, the sorted priorities, and the start index of each group."""
    order = priorities.argsort(kind="stable")
    priorities = priorities[order]
    is_group_start = np.ones(len(order), dtype=bool)
    np.not_equal(priorities[1:], priorities[:-1], out=is_group_start[1:])
    return order, priorities, is_group_start.nonzero()[0]


class _ByteComparator:
    """Computes LCP lengths by directly comparing up to ``limit`` bytes of the text."""

    def __init__(self, padded: np.ndarray, size: int, limit: int):
        self._windows = sliding_window_view(padded, limit + 1)
        self._size = size
        self.limit = limit

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self._windows[left] != self._windows[right]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), self._size - np.maximum(left, right)
        )


class _RecursionLevel:
    """One recursion level: a string in which each symbol spans the bytes from its offset in ``origins`` to the next."""

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        origins: np.ndarray | None,
        text: _ByteComparator,
        alloc: SpillAllocator,
    ):
        self.size = len(symbols)
        self.origins = origins
        self.text = text
        self.disk = alloc
        # A suffix's priority is twice its first symbol plus its type.
        self.priorities = alloc.zeros(
            self.size,
            np.uint16 if alphabet_size <= 2**15 else index_type(2 * alphabet_size),
        )
        self.counts = alloc.zeros(2 * alphabet_size, np.int64)
        self._classify(symbols)
        self.seeds = self._find_seeds()
        self.rising_counts = alloc.zeros(2 * alphabet_size, np.int64)
        self.rising_counts[L_TYPE::2] = self.counts[L_TYPE::2]
        for block in alloc.blocks(len(self.seeds)):
            np.add.at(self.rising_counts, self.priorities[self.seeds[block]], 1)

    def _classify(self, symbols: np.ndarray) -> None:
        """Assign priorities from right to left. The first symbol change at or after a suffix determines its type."""
        next_priority = -2
        for block in reversed(self.disk.blocks(self.size)):
            block_symbols = symbols[block].astype(np.int64)
            deltas = np.diff(block_symbols, append=next_priority >> 1)
            deltas[-1] = deltas[-1] or (1 if next_priority & S_TYPE else -1)
            changes = np.flatnonzero(deltas)
            priorities = 2 * block_symbols + np.repeat(
                deltas[changes] > 0, np.diff(changes, prepend=-1)
            )
            self.priorities[block], next_priority = priorities, int(priorities[0])
            np.add.at(self.counts, priorities, 1)

    def _is_seed(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.priorities.take(positions) & 1
            > self.priorities.take(positions - 1) & 1
        ) & (positions > 0)

    def _find_seeds(self) -> np.ndarray:
        lms = self.disk.zeros(self.size // 2, index_type(self.size))
        count = 0
        for block in self.disk.blocks(self.size):
            types = self.priorities[block.start : block.stop + 1] & 1
            block_lms = np.flatnonzero(types[1:] > types[:-1]) + block.start + 1
            lms[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms[:count]

    def _origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins.take(positions)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array, with LCPs measured in bytes."""
        if len(self.seeds) < 2:
            return self._induce_from(self.seeds, np.zeros(len(self.seeds), np.uint8))
        lms, lcp = self._reduced().sort()
        for block in self.disk.blocks(len(lms)):
            lms[block] = self.seeds[lms[block]]
        return self._induce_from(lms, lcp)

    def _reduced(self) -> _RecursionLevel:
        """Build the next recursion level by naming each LMS substring with its dense rank."""
        lms, alloc = self.seeds, self.disk
        names = alloc.zeros(len(lms), lms.dtype)
        origins = alloc.zeros(
            len(lms), lms.dtype if self.origins is None else self.origins.dtype
        )
        lms_index_by_half_pos = alloc.zeros(self.size // 2 + 1, lms.dtype)
        for block in alloc.blocks(len(lms)):
            origins[block] = self._origin(lms[block])
            lms_index_by_half_pos[lms[block] >> 1] = (
                np.arange(len(lms[block])) + block.start
            )
        # Inducing from unsorted LMS suffixes sorts all suffixes by their prefix up to the next LMS position.
        partially_sorted, _ = self._induce_from(lms, None)
        num_names, prev_start = 0, lms[-1:]
        for block in alloc.blocks(self.size):
            positions = partially_sorted[block].astype(np.int64)
            starts = np.concatenate([prev_start, positions[self._is_seed(positions)]])
            indices = lms_index_by_half_pos[starts >> 1]
            ranks = num_names + lengths_to_offsets(
                self._differs(starts, lms.take(indices + 1, mode="clip") - starts)
            )
            names[indices[1:]], num_names, prev_start = (
                ranks[1:] - 1,
                int(ranks[-1]),
                starts[-1:],
            )
        return _RecursionLevel(names, num_names, origins, self.text, alloc)

    def _differs(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return whether each LMS substring after the first differs from the previous one.

        The last LMS substring in the text has length 0.
        """
        differs = (lengths[1:] != lengths[:-1]) | (lengths[1:] == 0)
        same_length = np.flatnonzero(~differs)
        sizes = lengths[same_length] + 1
        left = concat_ranges(starts[same_length], sizes)
        unequal = self.priorities.take(left) != self.priorities.take(
            left + np.diff(starts)[same_length].repeat(sizes)
        )
        differs[same_length.repeat(sizes)[unequal]] = True
        return differs

    def _induce_from(
        self, lms: np.ndarray, lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the L-type and S-type induction passes from the LMS suffixes, propagating ``lcp`` if given."""
        with_lcp = lcp is not None
        ascending_queue = _BucketQueue(self.rising_counts, False, self.size, self.disk)
        # The empty suffix sorts first and induces the suffix at the last symbol.
        self._fill(
            ascending_queue, np.array([self.size - 1]), np.zeros(1, np.uint8), L_TYPE
        )
        self._fill(ascending_queue, lms, lcp, S_TYPE)
        self._induce(ascending_queue, L_TYPE, with_lcp)
        descending_queue = _BucketQueue(self.counts, True, self.size, self.disk)
        positions, lcp = ascending_queue.backwards()
        self._fill(descending_queue, positions, lcp if with_lcp else None, L_TYPE)
        self._induce(descending_queue, S_TYPE, with_lcp)
        return descending_queue.backwards()

    def _fill(
        self,
        queue: _BucketQueue,
        positions: np.ndarray,
        lcp: np.ndarray | None,
        suffix_type: int,
    ) -> None:
        """Push the suffixes in ``positions`` that match ``suffix_type``."""
        for block in self.disk.blocks(len(positions)):
            priorities = self.priorities.take(positions[block])
            selected = np.flatnonzero(priorities & 1 == suffix_type)
            order, priorities, group_starts = _group_by_priority(priorities[selected])
            selected = selected[order]
            if len(selected):
                selected_lcp = None if lcp is None else lcp[block][selected]
                queue.push(
                    priorities, group_starts, positions[block][selected], selected_lcp
                )

    def _induce(self, queue: _BucketQueue, suffix_type: int, with_lcp: bool) -> None:
        """Drain the queue, pushing every predecessor of the given type."""
        limit = self.text.limit
        # Track the rank of the last entry to induce into each bucket, and the last rank at which each LCP occurred.
        last_inducer = self.disk.full(len(self.counts) * with_lcp, -1, np.int64)
        last_seen = np.full(limit + 1, -1)
        for ranks in queue.drain():
            predecessors = np.subtract(queue.positions[ranks], 1, dtype=np.int64)
            priorities = self.priorities.take(predecessors)
            inducers = (
                (priorities & 1 == suffix_type) & (predecessors >= 0)
            ).nonzero()[0]
            order, priorities, starts = _group_by_priority(priorities[inducers])
            inducers = inducers[order]
            induced = predecessors[inducers]
            induced_lcp = None
            if with_lcp:
                lcp = self._settle_prefixes(queue, ranks)
                if len(inducers):
                    induced_lcp = np.empty(len(inducers), np.int64)
                    induced_lcp[1:] = np.minimum.reduceat(
                        queue.common[ranks.start + 1 : ranks.stop + 1], inducers
                    )[:-1]
                    prev_min = np.maximum.accumulate(last_seen).searchsorted(
                        last_inducer[priorities[starts]], "right"
                    )
                    induced_lcp[starts] = np.minimum(
                        prev_min, np.minimum.accumulate(lcp)[inducers[starts]]
                    )
                    induced_lcp = np.minimum(
                        induced_lcp
                        + (self._origin(induced + 1) - self._origin(induced)),
                        limit,
                    )
                    last_inducer[priorities[starts - 1]] = (
                        inducers[starts - 1] + ranks.start
                    )
                np.maximum.at(last_seen, lcp, np.arange(ranks.start, ranks.stop))
            if len(inducers):
                queue.push(priorities, starts, induced, induced_lcp)

    def _settle_prefixes(self, queue: _BucketQueue, ranks: slice) -> np.ndarray:
        """Return the LCPs at ``ranks``, resolving the first entry of each bucket by direct comparison."""
        queue.common[0] = 0
        unknown = (queue.common[ranks] == UNKNOWN).nonzero()[0] + ranks.start
        if len(unknown):
            left = self._origin(queue.positions[unknown - 1])
            right = self._origin(queue.positions[unknown])
            queue.common[unknown] = self.text.common_prefix(left, right)
        return queue.common[ranks]


def build_suffix_array(
    padded: np.ndarray, size: int, limit: int, alloc: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for the first ``size`` bytes of ``padded``.

    LCPs are measured in bytes and capped at ``limit``. ``padded`` must have more than ``limit`` bytes of padding.
    """
    if not 0 < limit < UNKNOWN:
        raise ValueError(f"common prefixes are counted up to a limit below {UNKNOWN}")
    if not size:
        return np.empty(0, np.int32), np.empty(0, np.uint8)
    return _RecursionLevel(
        padded[:size], 256, None, _ByteComparator(padded, size, limit), alloc
    ).sort()
