"""Detect and collapse periodic runs (exact tandem repeats of words) of any period.

A run of period q has at least q consecutive words that recur q positions later. If the words are split into blocks of
about q / 2, at least one full block recurs at that distance. The search doubles the block size at each scale:

1. Use a convolution to find all occurrences of each block in the following window, within the scale's period range.
   Skip a block if one of its words does not recur in range, or if a known run with a shorter period covers the window.
2. Merge consecutive blocks that recur at the same distance into a seed, and extend it word by word in both directions.
3. Keep extensions that are long enough to be runs. Drop the duplicates produced by multiples of a run's period.

The worst-case time complexity is O(n log^2 n) for a text of n words. The search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoalkit.functions.arrays import chunk_slices, concat_ranges, find_run_starts
from shoalkit.functions.blocks import Block, concat_blocks, take
from shoalkit.llm.convolution import find_occurrences
from shoalkit.llm.exchange import Batches, map_batches
from shoalkit.llm.tables import prepare_documents
from shoalkit.llm.texts import (
    NOT_SPACE,
    Texts,
    Words,
    document_chunks,
    lengths_to_offsets,
    translate,
)

MIN_WORDS = 12
# Approximate number of words per convolution or comparison batch.
BATCH_WORDS = 1 << 15

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)


def _scales(min_words: int, max_text_length: int) -> Iterator[tuple[int, int, int]]:
    """Yield the block size, minimum period and maximum period of each search scale."""
    # At least half the words of the shortest run recur; any 2 * block_size - 1 consecutive words contain a full block.
    block_size = 1 << max(((min_words + 3) // 4).bit_length() - 1, 0)
    min_period = 1
    while 2 * min_period <= max_text_length:
        yield block_size, min_period, min(4 * block_size - 2, max_text_length // 2)
        block_size, min_period = 2 * block_size, 4 * block_size - 1


class _RunFinder:
    """Find periodic runs in ``symbols``, whose first and last elements must be unique sentinels."""

    def __init__(self, symbols: np.ndarray, min_words: int):
        self._symbols = symbols
        self._min_words = min_words
        self.runs = dict.fromkeys(("start", "end", "period"), symbols[:0])
        # Distance to each symbol's next occurrence. For its last occurrence, the value exceeds any text length.
        by_symbol = np.sort(symbols << 32 | np.arange(len(symbols)))
        self._recurrence = np.full(len(symbols), len(symbols))
        self._recurrence[by_symbol[:-1] & 0xFFFFFFFF] = np.diff(by_symbol)

    def _at(self, positions: np.ndarray) -> np.ndarray:
        return self._symbols.take(positions, mode="clip")

    def _periodic_around(
        self, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far a known enclosing run extends before and after each block, or 0 if there is none.

        Only runs with a period of at most half the block size count. Two such runs overlap by less than a block, so
        only the last one to start can contain the block.
        """
        runs = take(
            self.runs,
            (2 * self.runs["period"] <= size)
            & (self.runs["end"] - self.runs["start"] >= size),
        )
        last = np.searchsorted(runs["start"], starts, "right")
        before = starts - np.append(0, runs["start"])[last]
        after = np.append(0, runs["end"])[last] - starts - size
        return before * (after >= 0), np.maximum(after, 0)

    def _recurring_blocks(
        self, block_size: int, min_period: int, max_period: int
    ) -> Iterator[Block]:
        """Yield each block's ``start`` with every ``period`` in the given range at which the block recurs."""
        n_blocks = len(self._symbols) // block_size
        may_recur = (
            (self._recurrence[: n_blocks * block_size] <= max_period)
            .reshape(n_blocks, block_size)
            .all(axis=1)
        )
        starts = block_size * np.flatnonzero(may_recur)
        starts = starts[self._periodic_around(starts, block_size)[1] < max_period]
        block_idx = np.arange(block_size)[:, None]
        window_idx = np.arange(min_period, max_period + block_size)[:, None]
        for batch in (
            starts[chunk]
            for chunk in chunk_slices(
                len(starts), max(BATCH_WORDS // len(window_idx), 1)
            )
        ):
            shift, column = find_occurrences(
                self._at(batch + block_idx), self._at(batch + window_idx)
            )
            yield {"start": batch[column], "period": min_period + shift}

    def _first_mismatch(
        self, positions: np.ndarray, periods: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the first mismatch with the symbol one period later, scanning from each position in doubling strides."""
        positions, active, stride = positions.copy(), np.arange(len(positions)), 1
        while len(active):
            window = positions[active, None] + direction * np.arange(stride)
            matches = self._at(window) == self._at(window + periods[active, None])
            all_match = matches.all(axis=1)
            positions[active] += direction * np.where(
                all_match, stride, matches.argmin(axis=1)
            )
            active = active[all_match]
            stride = min(2 * stride, 1 + BATCH_WORDS // max(len(active), 1))
        return positions

    def search(self, block_size: int, min_period: int, max_period: int) -> None:
        """Add the runs with periods from ``min_period`` to ``max_period``. Shorter periods must be searched first."""
        matches = concat_blocks(
            self._recurring_blocks(block_size, min_period, max_period)
        )
        if not matches or not len(matches["start"]):
            return
        starts, periods = take(
            matches, np.lexsort((matches["start"], matches["period"]))
        ).values()
        seeds = find_run_starts(periods, starts - block_size * np.arange(len(starts)))
        first = starts[seeds]
        last = np.maximum.reduceat(starts, seeds)
        period = periods[seeds]
        # If a block and its match both lie in short-period runs, they keep matching as far as both runs extend.
        before = np.minimum(
            *(
                self._periodic_around(pos, block_size)[0]
                for pos in (first, first + period)
            )
        )
        after = np.minimum(
            *(
                self._periodic_around(pos, block_size)[1]
                for pos in (last, last + period)
            )
        )
        start = self._first_mismatch(first - before - 1, period, -1) + 1
        end = self._first_mismatch(last + block_size + after, period, +1) + period
        is_run = end - start >= np.maximum(2 * period, self._min_words)
        runs = concat_blocks(
            [self.runs, take({"start": start, "end": end, "period": period}, is_run)]
        )
        runs = take(runs, np.lexsort((runs["period"], runs["end"], runs["start"])))
        self.runs = take(runs, find_run_starts(runs["start"], runs["end"]))


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS
) -> Block:
    """Return the ``start``, ``end`` and ``period`` of all runs, sorted by start and then period.

    ``symbols`` are non-negative integers, and text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
    """
    # Unique sentinels on both sides of each text stop extensions from crossing text boundaries.
    sentinels = np.arange(len(offsets))
    finder = _RunFinder(
        np.insert(symbols.astype(np.int64) + len(offsets), offsets, sentinels),
        min_words,
    )
    for scale in _scales(min_words, int(np.diff(offsets).max(initial=0))):
        finder.search(*scale)
    runs = take(finder.runs, np.lexsort((finder.runs["period"], finder.runs["start"])))
    sentinels_before = np.searchsorted(offsets + sentinels, runs["start"])
    return runs | {
        "start": runs["start"] - sentinels_before,
        "end": runs["end"] - sentinels_before,
    }


def _remove_words(texts: Texts, words: Words, indices: np.ndarray) -> pa.Array:
    """Remove the words at ``indices`` and their leading whitespace. None may be the first word of a text."""
    removed = concat_ranges(
        words.ends[indices - 1], words.ends[indices] - words.ends[indices - 1]
    )
    return Texts(
        np.delete(texts.data, removed),
        texts.offsets - np.searchsorted(removed, texts.offsets),
    ).to_arrow()


def _collapse_runs(texts: Texts, min_words: int, keep_spacing: bool) -> Block:
    words = texts.words()
    tokens = Texts(
        texts.data[translate(texts.data, NOT_SPACE, bool)],
        lengths_to_offsets(words.ends - words.starts),
    )
    tokens = tokens.to_arrow()
    start, end, period = find_runs(
        tokens.dictionary_encode().indices.to_numpy(), words.offsets, min_words
    ).values()
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(tokens) + 1)
        for positions in (start + period, end)
    )
    is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_offsets = lengths_to_offsets(is_kept)[words.offsets]
    run_offsets = np.searchsorted(start, words.offsets)
    if keep_spacing:
        collapsed = _remove_words(texts, words, np.flatnonzero(~is_kept))
    else:
        kept_tokens = pa.LargeListArray.from_arrays(
            kept_offsets, tokens.filter(is_kept)
        )
        collapsed = pc.binary_join(kept_tokens, pa.scalar(b" ", pa.large_binary()))
    relative_start = start - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, end - start, period], ["start", "length", "period"]
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "runs": pa.LargeListArray.from_arrays(run_offsets, runs),
        "text": collapsed.view(pa.large_string()),
    }


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, keep_spacing: bool = False
) -> DataFrame:
    """Find each document's periodic runs and remove the words after the first period of each run.

    Words are split on ASCII whitespace and compared exactly. A run has a smallest period q, at least ``min_words``
    and at least 2 * q words, and cannot be extended at that period. Runs may overlap or be nested.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``runs`` (zero-based word index ``start``,
    ``length`` and ``period``, sorted by start and then period), and the remaining words joined by spaces as ``text``.
    With ``keep_spacing``, only the repeated words and their leading whitespace are removed, so line breaks and
    indentation are preserved, and a text without runs, even a blank one, is returned unchanged.

    Texts of any length are searched in full, for all periods. Null or blank texts have no runs and become empty. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are not read. Empty input returns no
    rows.
    """

    def collapse_batches(batches: Batches) -> Iterator[Block]:
        for doc_ids, texts in document_chunks(batches):
            yield {"doc_id": doc_ids} | _collapse_runs(texts, min_words, keep_spacing)

    return map_batches(prepare_documents(docs), collapse_batches, _SCHEMA)
