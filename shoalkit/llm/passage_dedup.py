"""Find and remove passages that are near-duplicates of a passage in an earlier document.

1. Texts are tokenised into word shingles. For each of several hash functions, compact windows group the subsequences
   of the minimum passage length by their min-hash. A window represents an interval of start positions.
2. Windows with the same min-hash collide. The window in the earliest document is their representative, so the number
   of collisions is linear, not quadratic, in the number of copies of a passage.
3. An interval join of a document's colliding windows finds the start positions at which enough hash functions
   collide. The windows at those positions are merged per representative into candidate passage pairs.
4. Candidates are extracted from both texts and verified by the Jaccard similarity of their shingles.
5. A representative may contain only a fragment, or a dissimilar variant, of a passage that two later documents share.
   To catch these, *stretches* (regions where enough min-hashes collide) are split into excerpts, grouped by the
   earliest stretch containing their shingles. A shingle is *pending* if the nearby shingles from this and earlier
   groups are enough to form a passage. Only excerpts with pending shingles become *queries*, which are compared with
   the rest of the group until a source is found. After the first part of a large group, only shingles that have not
   been removed yet are queried.

Exact duplicates are therefore found regardless of which document represents their min-hashes. Recall for edited
duplicates is probabilistic, as usual with MinHash: longer and more similar passages are less likely to be missed. The
number of comparisons is not capped, so copies that are all just below the threshold still have quadratic cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoalkit.functions.arrays import concat_ranges, find_run_starts
from shoalkit.functions.blocks import Block, concat_blocks, take, to_block
from shoalkit.llm.compact_windows import find_compact_windows
from shoalkit.llm.exchange import (
    Batches,
    CompressedRecordLayout,
    group_batches,
    map_batches,
    shuffle_cleanup,
)
from shoalkit.llm.shared_keys import sort_by_text_position, map_shared_keys
from shoalkit.llm.spans import as_bytes, bytes_between, remove_spans
from shoalkit.llm.tables import (
    prepare_documents,
    broadcast_or_salted_join,
    split_by_candidate_ids,
)
from shoalkit.llm.texts import Texts, splitmix64, lengths_to_offsets, slices
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, materialize, shuffle_partitions

BYTES_PER_WORD = 6
# A large group's excerpts are hashed into source buckets (parts), and its pending excerpts into query buckets (lanes),
# of about PART_BYTES each. Lanes are cross-joined with parts. EXCERPT_BYTES is the fixed overhead of comparing an
# excerpt, expressed in bytes.
PART_BYTES, EXCERPT_BYTES = 1 << 20, 400
# Number of sources to compare an excerpt with first. That usually resolves it; otherwise the rest are tried at once.
FIRST_SOURCES = 48
# Small parts are coalesced into batches of this size before shingling.
MATCHED_BYTES = 1 << 17
# Runs are checked for density in batches with about this many surrounding shingles.
JUDGED_SHINGLES = 1 << 16

# Subsequences whose min-hash is at token ``centre`` have ``starts`` start positions, the first of them ``back`` tokens
# before it. The ``size`` bytes from offset ``left`` cover every subsequence that includes the centre.
_WINDOW_FIELDS = {
    "centre": np.int32,
    "back": np.uint8,
    "starts": np.uint8,
    "left": np.int32,
    "size": np.int32,
}
_SENT_LAYOUT = CompressedRecordLayout(key=np.int64, doc_id=np.int64, **_WINDOW_FIELDS)
_RETURNED_LAYOUT = CompressedRecordLayout(
    doc_id=np.int64,
    **_WINDOW_FIELDS,
    first_doc_id=np.int64,
    first_centre=np.int32,
    first_left=np.int32,
    first_size=np.int32,
)
_OWN = ["doc_id", "start", "end"]
_SOURCE = ["source_id", "source_start", "source_end"]
_PAIR_SCHEMA = ", ".join(f"{name} bigint" for name in _OWN + _SOURCE)

_SHINGLE_LAYOUT = CompressedRecordLayout(key=np.int64, doc_id=np.int64, at=np.int32)
_SHARED_SHINGLE_LAYOUT = CompressedRecordLayout(
    doc_id=np.int64, at=np.int32, first_doc_id=np.int64
)
# A run covers one group's shingles in a stretch, from ``first`` to ``last``. ``dense`` is a byte mask over the nearby
# positions, starting at ``dense_from``, set where a shingle could be in the same passage as one of the run's shingles.
_RUN_SCHEMA = (
    "stretch bigint, group bigint, first int, last int, dense_from int, dense binary"
)
# ``pending`` is a byte mask over the shingles, set where one still needs a source. It is null if none does.
_EXCERPT_SCHEMA = "stretch bigint, group bigint, doc_id bigint, start bigint, end bigint, pending binary"


@dataclass(frozen=True)
class PassageSearch:
    """Match criteria and MinHash settings for near-duplicate passage search.

    A passage has at least ``min_words`` words, and its ``width``-word shingles have a Jaccard similarity of at least
    ``threshold`` with its source. It becomes a candidate if ``collisions`` out of ``hashes`` min-hashes collide.
    """

    min_words: int = 50
    threshold: float = 0.75
    width: int = 5
    hashes: int = 8
    collisions: int = 4

    def __post_init__(self):
        if not 1 <= self.span <= 255:
            raise ValueError("the shortest passage must have from 1 to 255 shingles")

    @property
    def span(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.width + 1

    @property
    def margin(self) -> int:
        """The number of context shingles that an excerpt includes on each side of its group's shingles."""
        return 2 * self.span

    def windows(self, doc_ids: np.ndarray, texts: Texts) -> Block:
        """Compute the compact windows of the texts for every hash function."""
        words = texts.lower_ascii().words()
        shingles, offsets = words.shingles(self.width)
        token_rows = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)
        tokens = np.insert(shingles, offsets, 0)
        doc_starts = offsets + np.arange(1, len(offsets) + 1)
        window_blocks = []
        for multiplier in splitmix64(np.arange(1, self.hashes + 1)) | 1:
            hashes = tokens * multiplier
            ranks = (hashes >> 32).astype(np.uint32) | 1
            ranks[doc_starts - 1] = 0
            first, centre, last = find_compact_windows(ranks, self.span)
            min_start = np.maximum(first, centre - self.span + 1)
            n_starts = np.minimum(centre, last - self.span + 1) - min_start + 1
            keys = hashes[centre].view(np.int64)
            window_blocks.append(
                {
                    "key": keys,
                    "at": centre,
                    "back": centre - min_start,
                    "starts": n_starts,
                }
            )
        windows = concat_blocks(window_blocks)
        windows = take(windows, np.argsort(windows["at"], kind="stable"))
        row = token_rows[windows["at"]]
        centre = windows.pop("at") - doc_starts[row]
        first_word = words.offsets[row] + np.maximum(centre - self.span + 1, 0)
        last_word = (
            np.minimum(
                words.offsets[row] + centre + self.min_words, words.offsets[row + 1]
            )
            - 1
        )
        left = words.starts[first_word] - texts.offsets[row]
        right = words.ends[last_word] - texts.offsets[row]
        return windows | {
            "doc_id": doc_ids[row],
            "centre": centre,
            "left": left,
            "size": right - left,
        }

    def _overlap_enough(self, windows: Block, centres: np.ndarray) -> np.ndarray:
        """Interval join: flag windows containing a start position covered by at least ``collisions`` windows."""
        starts = centres - windows["back"]
        ends = starts + windows["starts"]
        points = np.sort(starts)
        overlap_counts = np.searchsorted(points, points, "right") - np.searchsorted(
            np.sort(ends), points, "right"
        )
        candidate_points = points[overlap_counts >= self.collisions]
        return np.searchsorted(candidate_points, starts) < np.searchsorted(
            candidate_points, ends
        )

    def candidates(self, windows: Block) -> Iterator[Block]:
        """Merge colliding windows with enough overlap into candidate passage pairs."""
        windows, centres = sort_by_text_position(
            take(windows, windows["first_doc_id"] < windows["doc_id"]), "centre"
        )
        selected = np.flatnonzero(self._overlap_enough(windows, centres))
        if not len(selected):
            return
        selected = selected[
            np.argsort(windows["first_doc_id"][selected], kind="stable")
        ]
        windows = take(windows, selected)
        gaps = np.diff(centres[selected])
        drifts = np.abs(gaps - np.diff(windows["first_centre"]))
        is_boundary = (
            (np.diff(windows["first_doc_id"]) != 0)
            | (gaps >= 2 * self.span)
            | (drifts >= self.span)
        )
        pair_starts = np.flatnonzero(np.append(True, is_boundary))
        yield {
            "doc_id": windows["doc_id"][pair_starts],
            "start": np.minimum.reduceat(windows["left"], pair_starts),
            "end": np.maximum.reduceat(windows["left"] + windows["size"], pair_starts),
            "source_id": windows["first_doc_id"][pair_starts],
            "source_start": np.minimum.reduceat(windows["first_left"], pair_starts),
            "source_end": np.maximum.reduceat(
                windows["first_left"] + windows["first_size"], pair_starts
            ),
        }

    def stretches(self, windows: Block) -> Iterator[Block]:
        """Yield the regions where enough min-hashes collide with any other documents, each paired with itself."""
        windows, centres = sort_by_text_position(windows, "centre")
        windows = take(windows, self._overlap_enough(windows, centres))
        ids = windows["doc_id"]
        left = windows["left"]
        right = windows["left"] + windows["size"]
        if len(ids):
            starts = np.flatnonzero(
                np.append(True, (ids[1:] != ids[:-1]) | (left[1:] > right[:-1]))
            )
            yield dict(
                zip(
                    _OWN + _SOURCE,
                    2 * [ids[starts], left[starts], np.maximum.reduceat(right, starts)],
                )
            )

    def align(
        self, own: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield each matching passage's first and last shingle index in ``own`` and in ``source``, and its similarity.

        A passage begins and ends with a shared shingle. A range below the similarity threshold is split at its
        largest gap and retried.
        """
        stack = [np.flatnonzero(_is_in(own, source))]
        while stack:
            shared = stack.pop()
            if (
                len(shared) < self.threshold * self.span
                or shared[-1] - shared[0] + 1 < self.span
            ):
                continue
            passage = own[shared[0] : shared[-1] + 1]
            source_positions = np.flatnonzero(_is_in(source, passage))
            first, last = _find_densest_span(
                source_positions, int(len(passage) / self.threshold)
            )
            similarity = _jaccard(passage, source[first : last + 1])
            if similarity >= self.threshold:
                yield shared[0], shared[-1], first, last, similarity
            elif len(shared) < len(passage):
                gaps = np.diff(shared)
                max_gap_indices = np.flatnonzero(gaps == gaps.max())
                stack += np.split(
                    shared, [max_gap_indices[len(max_gap_indices) // 2] + 1]
                )

    def verify(self, batches: Batches) -> Iterator[Block]:
        """Yield the verified passages of candidate pairs, reading their bytes from ``passage`` and ``source``."""
        for batch in (
            batch[rows] for batch in batches for rows in slices(batch["passage"])
        ):
            pairs = to_block(pa.table(batch.drop_columns(["passage", "source"])))
            own = _CandidateSide(Texts.of(batch["passage"]), pairs["start"], self)
            source = _CandidateSide(
                Texts.of(batch["source"]), pairs["source_start"], self
            )
            if matches := [
                (row, *match)
                for row in range(len(batch))
                for match in self.align(own[row], source[row])
            ]:
                rows, first, last, source_first, source_last, similarity = map(
                    np.array, zip(*matches)
                )
                spans = own.byte_range(rows, first, last)
                spans |= source.byte_range(rows, source_first, source_last, "source_")
                yield take(pairs, rows) | spans | {"jaccard": similarity}

    def shingles(self, ids: np.ndarray, texts: Texts) -> Block:
        """Return every shingle of the texts with its position."""
        shingles, offsets = texts.lower_ascii().words().shingles(self.width)
        counts = np.diff(offsets)
        return {
            "key": shingles.view(np.int64),
            "doc_id": np.repeat(ids, counts),
            "at": concat_ranges(0 * counts, counts),
        }

    def _is_dense(self, positions: np.ndarray, is_required: np.ndarray) -> np.ndarray:
        """Flag the sorted ``positions`` that could share a passage with a required one, if a source matched them all.

        A gap between two positions counts as an edit. The source's shingles spanning the edit are unmatched too,
        which costs at least ``width - 1`` shingles.
        """
        ranks = np.arange(len(positions))
        edits = lengths_to_offsets(np.diff(positions) > 1)[: len(positions)]
        # Cap gaps that no passage could span, to preserve floating-point precision.
        positions = lengths_to_offsets(
            np.minimum(np.diff(positions), int(len(positions) / self.threshold) + 1)
        )[: len(positions)]
        deficit = self.threshold * (positions + edits * (self.width - 1)) - ranks
        suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
        n_required = lengths_to_offsets(is_required)
        last = (
            np.searchsorted(suffix_min, deficit + 1 - self.threshold + 1e-3, "right")
            - 1
        )
        is_passage_start = (positions[last] - positions + 1 >= self.span) & (
            n_required[last + 1] > n_required[:-1]
        )
        return np.maximum.accumulate(np.where(is_passage_start, last, -1)) >= ranks

    def runs(self, shared: Block) -> Iterator[Block]:
        """Merge a stretch's nearby shared shingles into runs, using their earliest stretch as the group key.

        Two texts both appear in the group of every shingle they share, so only the latest such group is searched.
        """
        if not len(shared["at"]):
            return
        shared, positions = sort_by_text_position(shared, "at")
        groups = shared["first_doc_id"]
        local_pos = shared["at"]
        order = np.argsort(groups, kind="stable")
        run_ends = np.flatnonzero(
            (np.diff(groups[order]) != 0)
            | (np.diff(positions[order]) > 2 * self.margin)
        )
        first = order[np.append(0, run_ends + 1)]
        last = order[np.append(run_ends, -1)]
        runs = {
            "stretch": shared["doc_id"][first],
            "group": groups[first],
            "first": local_pos[first],
            "last": local_pos[last],
        }
        start, stop = positions.searchsorted(
            [positions[first] - self.margin, positions[last] + self.margin + 1]
        )
        runs |= {
            "low": start,
            "count": stop - start,
            "dense_from": local_pos[start],
            "size": local_pos[stop - 1] - local_pos[start] + 1,
        }
        for indices in np.split(
            np.arange(len(start)),
            find_run_starts(lengths_to_offsets(stop - start)[:-1] // JUDGED_SHINGLES)[
                1:
            ],
        ):
            batch = take(runs, indices)
            offsets = lengths_to_offsets(runs["size"][indices])
            run = np.repeat(np.arange(len(indices)), batch["count"])
            neighbours = concat_ranges(batch["low"], batch["count"])
            is_eligible = (groups[neighbours] <= batch["group"][run]) & (
                batch["group"] < batch["stretch"]
            )[run]
            run = run[is_eligible]
            neighbours = neighbours[is_eligible]
            flags = np.zeros(offsets[-1], np.uint8)
            dense = self._is_dense(
                (run << 33) + local_pos[neighbours],
                groups[neighbours] == batch["group"][run],
            )
            flags[(offsets[:-1] - batch["dense_from"])[run] + local_pos[neighbours]] = (
                dense
            )
            yield batch | {"dense": Texts(flags, offsets).to_arrow()}

    def excerpts(self, batches: Batches) -> Iterator[Block]:
        """Yield an excerpt around each of a stretch's ``runs``, given its ``text`` and ``removed`` byte ranges."""
        for batch in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            stretches = to_block(pa.table(batch.select(["stretch", "doc_id", "start"])))
            side, (rows, runs) = _CandidateSide(
                Texts.of(batch["text"]), stretches["start"], self
            ), _flatten_struct_lists(batch["runs"])
            is_retained = side.outside(*_flatten_struct_lists(batch["removed"]))
            row_offsets = side.offsets[rows]
            sizes = np.diff(side.offsets)[rows]
            first = np.maximum(runs["first"] - self.margin, 0)
            last = np.minimum(runs["last"] + self.margin, sizes - 1)
            dense = Texts.of(batch["runs"].flatten().field("dense"))
            pending = [None] * len(rows)
            is_pending = (
                dense.data
                & is_retained[
                    concat_ranges(row_offsets + runs["dense_from"], dense.lengths)
                ]
            )
            right_padding = last + 1 - runs["dense_from"] - dense.lengths
            for run in np.flatnonzero(
                np.maximum.reduceat(is_pending, dense.offsets[:-1])
            ):
                flags = is_pending[
                    dense.offsets[run] : dense.offsets[run + 1]
                ].tobytes()
                pending[run] = (
                    bytes(runs["dense_from"][run] - first[run])
                    + flags
                    + bytes(right_padding[run])
                )
            spans = side.byte_range(rows, first, last)
            yield take(stretches, rows) | spans | {
                "group": runs["group"],
                "pending": pa.array(pending, pa.binary()),
            }

    def match(self, batches: Batches) -> Iterator[Block]:
        """Find passages for excerpts with ``pending`` shingles. Each ``part`` must list its sources first, by id."""
        for batch in _rebatch_by_part(batches):
            yield from _ExcerptBatch(batch, self).passages(
                batch["part"].to_numpy(), batch["pending"].to_pylist()
            )


class _CandidateSide:
    """The shingled texts on one side of a candidate batch. ``starts`` holds their byte offsets in their documents."""

    def __init__(self, texts: Texts, starts: np.ndarray, search: PassageSearch):
        self._words = texts.lower_ascii().words()
        self._shifts = starts - texts.offsets[:-1]
        self._search = search
        self.shingles, self.offsets = self._words.shingles(search.width)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]

    def byte_range(
        self, rows: np.ndarray, first: np.ndarray, last: np.ndarray, prefix: str = ""
    ) -> Block:
        """Convert each row's shingle range ``first`` to ``last`` into document byte offsets ``start`` and ``end``."""
        words, shifts = self._words, self._shifts[rows]
        last_word = (
            np.minimum(
                words.offsets[rows] + last + self._search.width, words.offsets[rows + 1]
            )
            - 1
        )
        start = words.starts[words.offsets[rows] + first]
        end = words.ends[last_word]
        return {f"{prefix}start": start + shifts, f"{prefix}end": end + shifts}

    def outside(self, rows: np.ndarray, spans: Block) -> np.ndarray:
        """Flag the shingles with at least one word outside ``spans``. ``rows`` gives the row containing each span."""
        words = self._words
        size = len(self._words.starts) + 1
        starts, ends = (
            np.searchsorted(words.starts, spans[name] - self._shifts[rows])
            for name in ("start", "end")
        )
        n_outside = lengths_to_offsets(
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
            == 0
        )
        first_words = concat_ranges(words.offsets[:-1], np.diff(self.offsets))
        return n_outside[first_words + self._search.width] > n_outside[first_words]


class _ExcerptBatch:
    """The excerpts of one or more complete parts. Each part lists its sources, sorted by id, and then its queries."""

    def __init__(self, rows: pa.RecordBatch, search: PassageSearch):
        self._side = _CandidateSide(
            Texts.of(rows["text"]), rows["start"].to_numpy(), search
        )
        self._search = search
        self._ids = rows["doc_id"].to_numpy()
        unique_shingles, self._codes = np.unique(
            self._side.shingles, return_inverse=True
        )
        self._places = np.full(len(unique_shingles), -1, np.int32)

    def _chains(
        self, positions: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal source ranges that may be similar enough to a query excerpt.

        ``offsets`` delimits the sources. ``positions`` maps each source shingle to its last position in the query, or
        -1, and ``frequencies`` counts the query's occurrences of the shingle at a position. A shared shingle scores
        1 - threshold, and one missing from either side scores -threshold. A range must have a non-negative score.
        """
        search = self._search
        empty_data = np.zeros(0, np.uint8)
        starts, ends = Texts(empty_data, offsets).runs(positions >= 0)
        if not len(starts):
            return starts, ends
        lengths = ends - starts
        source = offsets.searchsorted(starts, "right")
        is_same_source = source[1:] == source[:-1]
        query_gaps = positions[starts[1:]] - positions[ends[:-1] - 1] - 1
        # If a source reorders the runs, a long gap may skip over shared runs, so apply only the minimum penalty.
        is_reordered = np.zeros(len(offsets), dtype=bool)
        source_gaps = starts[1:] - ends[:-1]
        is_reordered[source[1:][is_same_source & (query_gaps < 0)]] = True
        query_gaps[
            is_reordered[source[1:]]
            & ((query_gaps < 0) | (query_gaps >= source_gaps + search.width))
        ] = (search.width - 1)
        gains = (1 - search.threshold) * lengths
        query_lengths = (
            np.add.reduceat(np.append(frequencies, 0)[positions], starts)
            if frequencies.max() > 1
            else lengths
        )
        losses, extents = -gains, query_lengths.cumsum()
        extents[1:] += query_gaps.cumsum()
        losses[1:] += np.where(
            is_same_source,
            search.threshold * (query_gaps + source_gaps),
            len(positions),
        )
        losses = losses.cumsum()
        last = (
            np.minimum.accumulate(losses[::-1])[::-1].searchsorted(
                losses + gains + 1e-4, "right"
            )
            - 1
        )
        min_lengths = np.where(
            is_reordered[source], search.threshold * search.span, search.span
        )
        last[extents[last] - extents + query_lengths < min_lengths] = -1
        is_maximal = last > np.maximum.accumulate(np.append(-1, last[:-1]))
        return starts[is_maximal], ends[last[is_maximal]]

    def _matches(
        self, row: int, source: np.ndarray, positions: np.ndarray, has_repeats: bool
    ) -> Iterator[tuple]:
        """Like ``PassageSearch.align``, but first try all of ``source``, which ``positions`` maps into the query.

        If that matches, another match is possible only when the query has repeated shingles (``has_repeats``).
        """
        query = self._side[row]
        first = positions[positions >= 0].min()
        last = positions.max()
        similarity = (
            _jaccard(query[first : last + 1], source)
            if last - first + 1 >= self._search.span
            else 0
        )
        if similarity >= self._search.threshold:
            yield first, last, 0, len(source) - 1, similarity
        if has_repeats or similarity < self._search.threshold:
            yield from self._search.align(query, source)

    def _passages_among(
        self, row: int, pending: np.ndarray, sources: range
    ) -> Iterator[tuple]:
        """Yield matches covering ``pending`` shingles: each side's row, first and last shingle, then the similarity."""
        side = self._side
        offsets = self._side.offsets[sources.start : sources.stop + 1]
        codes = self._codes[side.offsets[row] : side.offsets[row + 1]]
        source_slice = slice(offsets[0], offsets[-1])
        self._places[codes] = np.arange(len(codes))
        positions = self._places.take(self._codes[source_slice])
        query_positions = self._places.take(codes)
        self._places[codes] = -1
        frequencies = np.bincount(query_positions)
        starts, ends = self._chains(positions, offsets - offsets[0], frequencies)
        shingles = side.shingles[source_slice]
        has_repeats = frequencies.max() > 1

        def covers_pending(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            """Flag the chains that span a pending shingle, or contain a reordered or repeated occurrence of one."""
            pending_indices = pending.nonzero()[0]
            is_pending = np.zeros(len(codes) + 1, dtype=bool)
            is_pending[query_positions[pending_indices]] = True
            shared = (
                is_pending[positions[starts[0] : ends[-1]]].nonzero()[0] + starts[0]
            )
            spans_pending = pending_indices.searchsorted(
                positions[starts]
            ) < pending_indices.searchsorted(positions[ends - 1])
            return spans_pending | (
                shared.searchsorted(starts) < shared.searchsorted(ends)
            )

        chains = np.flatnonzero(covers_pending(starts, ends)) if len(starts) else starts
        while len(chains):
            start = starts[chains[0]]
            end = ends[chains[0]]
            chains = chains[1:]
            n_pending = np.count_nonzero(pending)
            source_row = (
                side.offsets.searchsorted(source_slice.start + start, "right") - 1
            )
            shift = source_slice.start + start - side.offsets[source_row]
            chain_positions = positions[start:end]
            for first, last, source_first, source_last, similarity in self._matches(
                row, shingles[start:end], chain_positions, has_repeats
            ):
                if pending[first : last + 1].any():
                    pending[first : last + 1] = False
                    yield row, first, last, source_row, shift + source_first, shift + source_last, similarity
            if len(chains) and np.count_nonzero(pending) < n_pending:
                chains = (
                    chains[covers_pending(starts[chains], ends[chains])]
                    if pending.any()
                    else ()
                )

    def passages(
        self, parts: np.ndarray, pending: list[bytes | None]
    ) -> Iterator[Block]:
        """Match each query excerpt against its part's sources from earlier documents, until nothing is ``pending``."""
        matches = []
        for part in map(
            slice, starts := find_run_starts(parts), [*starts[1:], len(parts)]
        ):
            first_query = part.start + pending[part].count(None)
            source_counts = self._ids[part.start : first_query].searchsorted(
                self._ids[first_query : part.stop]
            )
            for row, count in enumerate(source_counts.tolist(), first_query):
                is_pending = np.frombuffer(pending[row], bool).copy()
                sources = range(part.start, part.start + count)
                for batch in (sources[:FIRST_SOURCES], sources[FIRST_SOURCES:]):
                    matches += (
                        self._passages_among(row, is_pending, batch)
                        if batch and is_pending.any()
                        else ()
                    )
        if matches:
            rows, first, last, sources, source_first, source_last, similarity = map(
                np.array, zip(*matches)
            )
            spans = self._side.byte_range(rows, first, last) | self._side.byte_range(
                sources, source_first, source_last, "source_"
            )
            yield spans | {
                "doc_id": self._ids[rows],
                "source_id": self._ids[sources],
                "jaccard": similarity,
            }


def _rebatch_by_part(batches: Batches) -> Batches:
    """Rebatch rows without splitting any ``part``, keeping batches small enough for the CPU cache where possible."""
    buffer, buffered_bytes = [], 0
    for _, chunks in group_batches(batches, "part"):
        for chunk in chunks:
            buffer.append(chunk)
            buffered_bytes += chunk["text"].nbytes
        if buffered_bytes >= MATCHED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, Block]:
    """Explode a list-of-structs column, returning each element's parent row index and the struct fields."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, to_block(pa.Table.from_struct_array(lists.flatten()))


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    sorted_arrays = map(np.sort, (left, right, np.concatenate([left, right])))
    distinct_counts = [
        np.count_nonzero(values[1:] != values[:-1]) + 1 for values in sorted_arrays
    ]
    return (
        distinct_counts[0] + distinct_counts[1] - distinct_counts[2]
    ) / distinct_counts[2]


def _is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return lookup_values.take(lookup_values.searchsorted(values), mode="clip") == values


def _find_densest_span(positions: np.ndarray, length: int) -> tuple[int, int]:
    """Return the first and last position in the range of size ``length`` that contains the most ``positions``."""
    stops = positions.searchsorted(positions + length)
    best_start = (stops - np.arange(len(positions))).argmax()
    return positions[best_start], positions[stops[best_start] - 1]


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch | None = None
) -> DataFrame:
    """Find passages that are near-duplicates of a passage in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` (UTF-8 byte offsets), the same three columns for the source, and their
    ``jaccard`` similarity. Passages may overlap. Words are split on ASCII whitespace, and A-Z is lowercased.
    Duplicates within a single document are not reported.

    Texts are never truncated; null, empty and short texts produce no passages. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are not read, and empty input returns no rows.
    """
    return _find_repeated_passages(prepare_documents(docs), search or PassageSearch())


def _find_candidate_pairs(docs: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the candidate pairs, plus each stretch paired with itself."""

    def merge_collisions(windows: Block) -> Iterator[Block]:
        yield from search.candidates(windows)
        yield from search.stretches(windows)

    windows_per_byte = search.hashes * 2 / (search.span + 1) / BYTES_PER_WORD
    return map_shared_keys(
        docs,
        search.windows,
        windows_per_byte,
        _SENT_LAYOUT,
        _RETURNED_LAYOUT,
        merge_collisions,
        _PAIR_SCHEMA,
    )


def _persist_candidate_texts(
    docs: DataFrame, pairs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Persist the documents in ``pairs`` to executor disk, partitioned by id, so joins shuffle only the other side."""
    candidate_docs, _ = split_by_candidate_ids(
        as_bytes(docs),
        pairs.select(explode(array("doc_id", "source_id")).alias("doc_id")),
    )
    partitioned = candidate_docs.repartition(
        shuffle_partitions(docs.sparkSession), "doc_id"
    ).sortWithinPartitions("doc_id")
    return scratch.cache(partitioned, StorageLevel.DISK_ONLY)


def _with_span_text(
    texts: DataFrame, spans: DataFrame, name: str = "text"
) -> DataFrame:
    """Add a column ``name`` to ``spans`` with the document's bytes from ``start`` to ``end``."""
    span_text = bytes_between(col("start"), col("end")).alias(name)
    return texts.join(spans.hint("merge"), "doc_id").select(*spans.columns, span_text)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, search: PassageSearch
) -> DataFrame:
    """Join the candidate pairs to their texts and run ``PassageSearch.verify`` on them."""
    sources = _with_span_text(
        texts, candidates.select(_SOURCE).distinct().toDF(*_OWN)
    ).toDF(*_SOURCE, "source")
    with_source = lookup_join(candidates, sources.hint("merge"), _SOURCE, "doc_id")
    return map_batches(
        _with_span_text(texts, with_source, "passage"),
        search.verify,
        f"{_PAIR_SCHEMA}, jaccard double",
    )


def _build_excerpts(
    texts: DataFrame,
    stretches: DataFrame,
    runs: DataFrame,
    passages: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Build the excerpts for ``runs``. Shingles already covered by ``passages`` are not marked as pending."""
    removed = passages.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    clipped_spans = expr(
        "transform(filter(removed, span -> span.start < end AND start < span.end),"
        " span -> struct(greatest(span.start, start) AS start, least(span.end, end) AS end))"
    )
    runs = runs.groupBy("stretch").agg(
        collect_list(struct(*runs.columns[1:])).alias("runs")
    )
    joined = stretches.join(runs.hint("merge"), "stretch").join(
        removed.hint("merge"), "doc_id", "left"
    )
    return map_batches(
        _with_span_text(texts, joined.withColumn("removed", clipped_spans)),
        search.excerpts,
        _EXCERPT_SCHEMA,
    )


def _match_excerpts(
    texts: DataFrame, excerpts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Replicate each excerpt to the listed ``parts`` of its group and run ``PassageSearch.match`` on them."""
    with_text = _with_span_text(
        texts, excerpts.select("group", "parts", *_OWN, "pending")
    ).drop("end")
    replicated = with_text.withColumn("part", explode("parts")).withColumn(
        "part", xxhash64("group", "part")
    )
    replicated = replicated.drop("group", "parts").repartition(
        shuffle_partitions(texts.sparkSession), "part"
    )
    sorted_excerpts = replicated.sortWithinPartitions(
        "part", col("pending").isNotNull(), "doc_id", "start"
    )
    return map_batches(sorted_excerpts, search.match, f"{_PAIR_SCHEMA}, jaccard double")


def _add_missed_passages(
    texts: DataFrame,
    stretches: DataFrame,
    passages: DataFrame,
    search: PassageSearch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Extend ``passages`` with those whose source is not the representative of any of their min-hashes."""
    stretch_texts = _with_span_text(texts, stretches).select(
        col("stretch").alias("doc_id"), "text"
    )
    runs = map_shared_keys(
        stretch_texts,
        search.shingles,
        1 / BYTES_PER_WORD,
        _SHINGLE_LAYOUT,
        _SHARED_SHINGLE_LAYOUT,
        search.runs,
        _RUN_SCHEMA,
    )
    runs = scratch.table(runs)
    size = col("end") - col("start") + EXCERPT_BYTES
    n_lanes = col("n_lanes")
    part_count = ceil(F.sum(size) / PART_BYTES).alias("n_parts")
    lane_count = ceil(F.sum(when(col("pending").isNotNull(), size)) / PART_BYTES).alias(
        "n_lanes"
    )
    source_part, lane = (
        pmod(xxhash64("doc_id", "start"), count) for count in (col("n_parts"), n_lanes)
    )
    # Removed shingles are also queried against the first part, where a longer passage may span them. Shingles resolved
    # by then skip the remaining parts of a large near-duplicate group.
    for first_part, last_part in [(0, lit(0)), (1, col("n_parts") - 1)]:
        excerpts = scratch.table(
            _build_excerpts(
                texts,
                stretches,
                runs,
                passages if first_part else passages.limit(0),
                search,
            )
        )
        groups = scratch.table(
            excerpts.groupBy("group").agg(part_count, lane_count).filter(n_lanes > 0)
        )
        active_excerpts = scratch.table(
            broadcast_or_salted_join(excerpts, groups, ["group"])
        )
        query_salts = sequence(
            first_part * n_lanes + lane, last_part * n_lanes + lane, n_lanes
        )
        source_salts = sequence(source_part * n_lanes, (source_part + 1) * n_lanes - 1)
        queries = active_excerpts.filter("pending IS NOT NULL").withColumn(
            "parts", query_salts
        )
        sources = (
            active_excerpts.filter(source_part.between(first_part, last_part))
            .drop("pending")
            .withColumn("parts", source_salts)
        )
        salted_excerpts = queries.unionByName(sources, allowMissingColumns=True)
        passages = passages.union(
            scratch.table(_match_excerpts(texts, salted_excerpts, search))
        )
        large_groups = groups.filter(col("n_parts") > last_part + 1).select("group")
        if not (n_large_groups := large_groups.count()):
            break
        runs = lookup_join(
            runs, large_groups, ["group"], "stretch", lookup_rows=n_large_groups
        ).select(runs.columns)
    return passages


def _find_repeated_passages(docs: DataFrame, search: PassageSearch) -> DataFrame:
    with ScratchSpace() as scratch, shuffle_cleanup(docs.sparkSession):
        pairs = scratch.table(_find_candidate_pairs(docs, search))
        texts = _persist_candidate_texts(docs, pairs, scratch)
        passages = scratch.table(
            _verify_candidates(texts, pairs.filter("source_id < doc_id"), search)
        )
        stretches = pairs.filter("source_id = doc_id").select(_OWN).orderBy(_OWN)
        stretches = scratch.table(
            stretches.withColumn("stretch", monotonically_increasing_id())
        )
        return materialize(
            _add_missed_passages(texts, stretches, passages, search, scratch).distinct()
        )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch | None = None
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping only the earliest occurrence of each.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, the ``source_ids``
    of its passages and the remaining ``text``, which is empty if the input text was null.
    """
    docs = prepare_documents(docs)
    passages = _find_repeated_passages(docs, search or PassageSearch())
    sources = passages.groupBy("doc_id").agg(
        sort_array(collect_set("source_id")).alias("source_ids")
    )
    candidate_docs, unchanged_docs = split_by_candidate_ids(docs, passages)
    cleaned = broadcast_or_salted_join(
        remove_spans(candidate_docs, passages),
        sources,
        ["doc_id"],
        "left",
        rows=passages.count(),
    )
    cleaned = cleaned.withColumns(
        {
            "source_ids": coalesce("source_ids", array()),
            "text": col("kept").cast("string"),
        }
    ).drop("kept")
    default_columns = {"n_removed": lit(0), "spans": array(), "source_ids": array()}
    return cleaned.unionByName(
        unchanged_docs.withColumns(default_columns | {"n_bytes": octet_length("text")})
    )
