"""Normalize leetspeak, letter spacing and repeated characters using noisy-channel decoding.

Each ambiguous character is a lattice column: it can be kept, dropped, or replaced by a letter, each at a *channel*
cost. The Viterbi algorithm finds the path that minimizes channel cost plus character language model cost.
Costs are negative natural log probabilities. Words without ambiguous characters are not decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoalkit.functions.arrays import chunk_slices, concat_ranges, find_run_starts
from shoalkit.llm.exchange import Batches, sum_over_tasks
from shoalkit.llm.texts import Texts, lengths_to_offsets, slices, translate

# Maps each digit or special character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "*": "aeiou",
}
# Lookalikes that are treated as punctuation unless followed by a letter or digit.
PUNCTUATION = "!|+(<*"
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*/~"

READ_AS_LETTER = 1.5
LEAVE_INSIDE_WORD = 5.0
LEAVE_AFTER_WORD = 2.0
DROP_LONE = 6.0
DROP_FROM_TRIPLE = 3.0
DROP_FROM_LONGER_RUN = 0.3
DROP_FROM_SPELLED_OUT = 0.1
# In a spelled-out run, a space may still be a word boundary, but other separators rarely are.
KEEP_SPELLING_SPACE = 3.0
KEEP_SPELLING_SIGN = 20.0
# A single space or doubled letter is ambiguous only if it and the next character together cost more than SURPRISE,
# and the next character would cost less than PLAUSIBLE without it.
SURPRISE, PLAUSIBLE = 14.0, 6.0
# Longer spans are decoded in parallel chunks. The overlap is large enough for the best paths to converge
# well before the chunk boundaries.
PIECE_COLUMNS, OVERLAP = 128, 32
BATCH_LATTICES = 4096

# The model's alphabet has 32 symbols: a word break, a to z, and five classes of non-ASCII bytes.
SYMBOL_BITS, ORDER, BREAK = 5, 4, 0
_NUM_CONTEXTS = 1 << SYMBOL_BITS * (ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    (
        byte - 96
        if 97 <= byte <= 122
        else 27 if byte >= 0xC0 else 28 + byte % 4 if byte >= 0x80 else BREAK
    )
    for byte in range(256)
)
_STAY, _DROP = 0, 1
_CANDIDATE_BYTES = np.array(
    [
        list(bytes([byte, 0]) + LOOKALIKES.get(chr(byte), "").encode().ljust(5, b"\0"))
        for byte in range(256)
    ],
    np.uint8,
)
# UTF-8 sequence length, indexed by leading byte.
_CHARACTER_BYTES = bytes(
    1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)
)
IS_LETTER = bytes(symbol != BREAK for symbol in _BYTE_TO_SYMBOL)


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return translate(data, bytes(chr(byte) in characters for byte in range(256)), bool)


def _lead(values: np.ndarray, offset: int) -> np.ndarray:
    """Return the value ``offset`` positions ahead of each element (behind if negative), padding with zeros."""
    shifted = np.zeros_like(values)
    if offset > 0:
        shifted[:-offset] = values[offset:]
    else:
        shifted[-offset:] = values[:offset]
    return shifted


def _to_lowercase_lines(column: pa.Array) -> Texts:
    """Lowercase each text and append a newline, so that no rule matches across texts."""
    texts = Texts.of(pc.utf8_lower(column))
    return Texts(
        np.insert(texts.data, texts.offsets[1:], ord("\n")),
        texts.offsets + np.arange(len(texts) + 1),
    )


def _mark_letter_separators(
    data: np.ndarray, is_content: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag separators at ``positions`` that lie between single characters and match the next or previous separator."""
    next_pos = positions + 1 + translate(data[positions + 1], _CHARACTER_BYTES)
    positions = positions[~is_content[next_pos]]
    next_pos = next_pos[~is_content[next_pos]]
    prev_char_start = positions - 1
    for _ in range(3):
        prev_char_start -= data[prev_char_start] >> 6 == 0b10
    positions = positions[~is_content[prev_char_start - 1]]
    next_pos = next_pos[~is_content[prev_char_start - 1]]
    paired = np.isin(next_pos, positions) & (data[next_pos] == data[positions])
    mask = np.zeros(len(data), dtype=bool)
    mask[positions[paired]] = mask[next_pos[paired]] = True
    return mask


def _ngram_codes(data: np.ndarray) -> np.ndarray:
    """Encode the symbol n-gram ending at each byte as a single integer."""
    symbols = translate(data, _BYTE_TO_SYMBOL).astype(np.uint32)
    bigrams = _lead(symbols, -1) << SYMBOL_BITS | symbols
    return _lead(bigrams, -2) << 2 * SYMBOL_BITS | bigrams


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model holding the cost of each symbol given the preceding symbols in the same word."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts with Witten-Bell smoothing. The context resets at each word break."""
        vocab_size = 1 << SYMBOL_BITS
        contexts = np.arange(_NUM_CONTEXTS)
        last = contexts % vocab_size
        second_last = contexts // vocab_size % vocab_size
        word_contexts = np.where(
            (last == BREAK) | (second_last == BREAK), last, contexts
        )
        merged_counts = np.zeros((_NUM_CONTEXTS, vocab_size))
        np.add.at(merged_counts, word_contexts, counts.reshape(-1, vocab_size))
        merged_counts[BREAK, BREAK] = 0
        probs = np.full(vocab_size, 1 / vocab_size)
        for order in range(1, ORDER + 1):
            ngram_counts = merged_counts.reshape(-1, *[vocab_size] * order).sum(axis=0)
            num_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probs = (ngram_counts + num_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        costs = -np.log(probs.reshape(-1, vocab_size))
        costs[BREAK, BREAK] = 0
        return cls(costs[word_contexts].astype(np.float32).ravel())

    def restore(self, column: pa.Array) -> Texts:
        """Return the most likely deobfuscated texts, lowercased."""
        lines = _to_lowercase_lines(column)
        drop_costs, replaceable, spelled_out = self._doubts(lines)
        ambiguous = replaceable | (drop_costs > 0)
        starts, ends = lines.runs(ambiguous | translate(lines.data, IS_LETTER, bool))
        ambiguous_runs = np.unique(
            np.searchsorted(starts, np.flatnonzero(ambiguous), "right") - 1
        )
        # Each lattice includes the trailing word break.
        starts = starts[ambiguous_runs]
        ends = ends[ambiguous_runs] + 1
        n_chunks = -((starts - ends) // PIECE_COLUMNS)
        chunk_starts = np.repeat(starts, n_chunks) + PIECE_COLUMNS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        starts = np.maximum(np.repeat(starts, n_chunks), chunk_starts - OVERLAP)
        lengths = (
            np.minimum(
                np.repeat(ends, n_chunks), chunk_starts + PIECE_COLUMNS + OVERLAP
            )
            - starts
        )

        decoded = lines.data.copy()
        dropped = [lines.offsets[1:] - 1]
        for batch in chunk_slices(len(starts), BATCH_LATTICES):
            columns = concat_ranges(starts[batch], lengths[batch])
            candidates = _CANDIDATE_BYTES[lines.data[columns]]
            channel_costs = np.where(
                (candidates > 0) & replaceable[columns, None], READ_AS_LETTER, np.inf
            )
            next_pos = np.minimum(columns + 1, len(replaceable) - 1)
            mid_word = replaceable[next_pos] | translate(
                lines.data[next_pos], IS_LETTER, bool
            )
            channel_costs[:, _STAY] = replaceable[columns] * np.where(
                mid_word, LEAVE_INSIDE_WORD, LEAVE_AFTER_WORD
            )
            separator_costs = np.where(
                lines.data[columns] == ord(" "), KEEP_SPELLING_SPACE, KEEP_SPELLING_SIGN
            )
            channel_costs[:, _STAY] += spelled_out[columns] * separator_costs
            channel_costs[:, _DROP] = np.where(
                drop_costs[columns] > 0, drop_costs[columns], np.inf
            )
            best_arcs = self.best_paths(candidates, channel_costs, lengths[batch])
            in_chunk = (
                columns - np.repeat(chunk_starts[batch], lengths[batch])
            ) // PIECE_COLUMNS == 0
            decoded[columns[in_chunk]] = candidates[in_chunk, best_arcs[in_chunk]]
            dropped.append(columns[in_chunk & (best_arcs == _DROP)])
        dropped = np.sort(np.concatenate(dropped))
        return Texts(
            np.delete(decoded, dropped),
            lines.offsets - np.searchsorted(dropped, lines.offsets),
        )

    def _doubts(self, lines: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the ambiguous bytes.

        Returns three per-byte arrays: the deletion cost (0 if the byte must be kept), whether it can be replaced by
        a letter, and whether it is a separator in a spelled-out word.
        """
        data = lines.data
        is_letter = translate(data, IS_LETTER, bool)
        is_lookalike = _is_one_of(data, "".join(LOOKALIKES))
        is_punctuation = _is_one_of(data, PUNCTUATION)
        is_word_char = is_letter | is_lookalike & ~is_punctuation
        is_word_char |= is_punctuation & _lead(is_word_char, 1)

        is_separator = _is_one_of(data, SEPARATORS)
        is_content = is_word_char & ~is_separator
        is_infix = is_separator & _lead(is_content, -1) & _lead(is_content, 1)
        spelled_out = _mark_letter_separators(
            data, is_content, np.flatnonzero(is_infix)
        )
        starts, ends = lines.runs(is_word_char & ~is_letter | spelled_out)
        near_letter = is_letter[starts - 1] | is_letter[ends]
        in_word = is_letter.copy()
        in_word[concat_ranges(starts[near_letter], (ends - starts)[near_letter])] = True

        is_repeat = (data == _lead(data, -1)) & is_word_char & in_word & (data < 0x80)
        drops = np.flatnonzero(
            is_repeat | is_infix & _lead(in_word, -1) & _lead(in_word, 1)
        )
        codes = _ngram_codes(data)
        is_nonspace_separator = is_separator[drops] & (data[drops] != ord(" "))
        drops = drops[
            is_nonspace_separator
            | (self.costs[codes[drops]] + self.costs[codes[drops + 1]] > SURPRISE)
        ]
        codes_after_drop = codes[drops - 1] % _NUM_CONTEXTS << SYMBOL_BITS | codes[
            drops + 1
        ] % (1 << SYMBOL_BITS)
        drops = drops[self.costs[codes_after_drop] < PLAUSIBLE]
        ends_triple = is_repeat & _lead(is_repeat, -1)
        ends_quadruple = ends_triple & _lead(ends_triple, -1)
        drop_costs = np.zeros(len(data), np.float32)
        drop_costs[drops] = DROP_LONE
        drop_costs[ends_triple | _lead(ends_triple, 1)] = DROP_FROM_TRIPLE
        drop_costs[
            ends_quadruple | _lead(ends_quadruple, 1) | _lead(ends_quadruple, 2)
        ] = DROP_FROM_LONGER_RUN
        drop_costs[spelled_out & in_word] = DROP_FROM_SPELLED_OUT
        return drop_costs, is_lookalike & in_word, spelled_out & in_word

    def best_paths(
        self, candidates: np.ndarray, channel_costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding on a batch of lattices and return the best arc for each column.

        The input concatenates lattices of the given ``lengths``. Each arc in a column has a byte in ``candidates``
        and a cost in ``channel_costs``; the second arc emits nothing. States are language model contexts.
        """
        symbols = translate(candidates, _BYTE_TO_SYMBOL).reshape(candidates.shape)
        offsets = lengths_to_offsets(lengths)
        lattice = np.arange(len(lengths))
        state = np.zeros(len(lengths), np.int64)
        cost = np.zeros(len(lengths))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[lattice] > step)
            parent, arc = np.nonzero(
                channel_costs[offsets[lattice[active]] + step] < np.inf
            )
            parent = active[parent]
            lattice, state = lattice[parent], state[parent]
            column = offsets[lattice] + step
            emits = arc != _DROP
            symbol = symbols[column, arc]
            ngram = state << SYMBOL_BITS | symbol
            cost = cost[parent] + channel_costs[column, arc] + self.costs[ngram] * emits
            state = np.where(
                emits, ngram % _NUM_CONTEXTS * (symbol != BREAK), state
            ) * (lengths[lattice] > step + 1)
            node = lattice * _NUM_CONTEXTS + state
            order = np.lexsort((cost, node))
            best = order[find_run_starts(node[order])]
            lattice = lattice[best]
            state = state[best]
            cost = cost[best]
            backpointers.append((lattice, parent[best], arc[best]))

        best_arcs = np.empty(len(channel_costs), np.int64)
        path_nodes = np.empty(0, np.int64)
        for step, (lattice, parent, arc) in reversed(list(enumerate(backpointers))):
            path_nodes = np.concatenate(
                [path_nodes, np.flatnonzero(lengths[lattice] == step + 1)]
            )
            best_arcs[offsets[lattice[path_nodes]] + step], path_nodes = (
                arc[path_nodes],
                parent[path_nodes],
            )
        return best_arcs


def count_ngrams(column: pa.Array, counts: np.ndarray) -> None:
    """Count the symbol n-grams in a text column, updating ``counts`` in place."""
    for rows in slices(column):
        np.add.at(counts, _ngram_codes(_to_lowercase_lines(column[rows]).data), 1)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on the ``text`` column. Empty input yields a uniform distribution."""

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            count_ngrams(batch["text"], counts)

    texts = docs.select(col("text").cast("string"))
    return CharacterModel.from_counts(
        sum_over_tasks(texts, accumulate_counts, _NUM_CONTEXTS << SYMBOL_BITS)
    )
