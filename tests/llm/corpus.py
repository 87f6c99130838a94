"""Small test corpora and reference implementations of the text operators. All texts are synthetic."""

from __future__ import annotations

import functools
import itertools
import random
import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "size rank shard score count row label bytes keep_id component_id start a.b".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "One two",
    "one two",
    "\0",
    "ÄÖÜ ǅ İ 😀 漢字 é",
    "<|endoftext|>",
    "a" * 700,
]


class RandomTextGenerator:
    """Generates random text from a vocabulary large enough to avoid accidentally repeated 5-grams."""

    def __init__(
        self,
        seed: int = 0,
        letters: str = string.ascii_lowercase,
        vocabulary: int = 3000,
    ):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` words replaced at random."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.words(1)
        return " ".join(words)


def table(spark, texts, ids=None, partitions: int = 3, **columns) -> DataFrame:
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS``. Ids start at 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    docs = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    )
    return docs.coalesce(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def make_corpus_with_edge_cases(spark, texts: list) -> tuple[DataFrame, dict[int, str]]:
    """Build a randomly ordered DataFrame of ``texts`` and ``EDGE_CASE_TEXTS``, with boundary, null and duplicate ids.

    Also returns the expected text for each id, sorted by id. The input texts keep their relative order.
    """
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [-(2**63), *range(-3, len(texts) - 5), 2**63 - 1]
    rows = [*zip(ids, texts), (None, texts[1]), (ids[1], texts[1]), (ids[2], "")]
    random.Random(0).shuffle(rows)
    docs = table(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    return docs, {doc_id: text or "" for doc_id, text in zip(ids, texts)}


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def shingles(text: str | bytes, width: int = 5) -> frozenset:
    words = (text.encode() if isinstance(text, str) else text).lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / max(len(left | right), 1)


def links(
    texts: dict[int, str], threshold: float = 0.75
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair at or above ``threshold``, keyed by (larger id, smaller id)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = {
        (b, a): jaccard(shingle_sets[a], shingle_sets[b])
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
    }
    return {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


def connected_components(ids, edges) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@functools.cache
def _normalize_text(text: str) -> str:
    spaced = "".join(
        f" {char} " if unicodedata.east_asian_width(char) == "W" else char
        for char in text.lower()
    )
    return " ".join(re.findall(r"[^\W_]+", spaced))


def containment(item: str, text: str) -> float:
    """Return the fraction of the item's shingles found in ``text`` by substring search."""
    item_shingles = shingles(_normalize_text(item))
    padded_text = f" {_normalize_text(text)} ".encode()
    return sum(
        b" %s " % b" ".join(shingle) in padded_text for shingle in item_shingles
    ) / max(len(item_shingles), 1)


def duplicate_byte_masks(texts: dict[int, str], length: int) -> dict[int, np.ndarray]:
    """Mask the bytes of each text covered by a ``length``-byte substring that also occurs in a text with a smaller id."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        masks[doc_id] = np.zeros(len(data), dtype=bool)
        for start, window in enumerate(windows):
            masks[doc_id][start : start + length] |= window in seen
        seen.update(windows)
    return masks


def duplicate_word_mask(text: str, earlier_texts: list[str]) -> np.ndarray:
    """Mask spans of 50 or more words that are at least 75% similar to a span of an earlier text, by exhaustive search.

    Both spans begin and end with shared shingles. The texts must neither repeat nor reorder shingles.
    """
    words = text.split()
    text_shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    mask = np.zeros(len(words), dtype=bool)
    for other_words in map(str.split, earlier_texts):
        shingle_index = {
            tuple(other_words[pos : pos + 5]): pos
            for pos in range(len(other_words) - 4)
        }
        if matches := [
            (pos, shingle_index[shingle])
            for pos, shingle in enumerate(text_shingles)
            if shingle in shingle_index
        ]:
            pos, other_pos = np.array(matches).T
            length, other_length, overlap = (
                values - values[:, None] + 1
                for values in (pos, other_pos, np.arange(len(pos)))
            )
            for first, last in np.argwhere(
                (length >= 46) & (overlap >= 0.75 * (length + other_length - overlap))
            ):
                mask[pos[first] : pos[last] + 5] = True
    return mask


def spelling_groups(counts: dict[str, int], dominance: int = 10) -> list[dict]:
    """Return each word with its correction (``form``) and canonical spelling (``root``) by trying all single edits."""
    alphabet = set("".join(counts))
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        splits = (
            (word[:pos], word[pos + skip :])
            for pos in range(len(word) + 1)
            for skip in (0, 1)
        )
        edits = (
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ("", *alphabet)
        )
        neighbours[word] = {edit for edit in edits if edit in counts} - {word}
        candidates = [
            other for other in neighbours[word] if counts[other] >= dominance * n
        ]
        forms[word] = min(
            candidates, key=lambda other: (-counts[other], other), default=None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    columns = "word", "form", "root", "n", "n_near", "form_n"
    rows = (
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in forms.items()
    )
    return [dict(zip(columns, row)) for row in rows]


def periodic_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, sorted by start and period. Checks every possible period."""
    word_to_id, smallest_period = {}, {}
    word_ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in words]
    )
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for index in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            smallest_period.setdefault(
                (int(starts[index]), int(lengths[index])), period
            )
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]
