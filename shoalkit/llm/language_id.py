"""Language identification by kernel ridge regression on a string kernel.

The *blended spectrum presence kernel* of two texts is the number of n-grams they share, up to a maximum length,
divided by the geometric mean of their distinct n-gram counts. Nystrom's method restricts the solution to the span of
a few *landmark* texts, so training needs only sums over the rows. A one-vs-rest regression is fitted per language.

A long text contains nearly every short n-gram regardless of language, so texts are split into equal-length segments
and a text's decision values are averaged over its segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, lit

from shoalkit.functions.arrays import chunk_slices, concat_ranges
from shoalkit.llm.exchange import Batches, sum_over_tasks
from shoalkit.llm.tables import balanced_sample
from shoalkit.llm.texts import Texts, slices, apply_text_udf
from shoalkit.runtime import ScratchSpace, cores

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
# N-grams of UTF-8 bytes are hashed to this many bits.
NGRAM_BITS = 15
SEGMENT_BYTES = 4096
BATCH_SEGMENTS = 64
_LETTER = r"\p{L}"


def presence_batches(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the lowercased texts into segments and yield batches of (source row indices, n-gram presence vectors).

    The presence vectors are L2-normalized, so their dot products are the kernel values.
    """
    texts = Texts.of(pc.utf8_lower(column))
    counts = -(-texts.lengths // SEGMENT_BYTES)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = (
        texts.offsets[rows]
        + concat_ranges(np.zeros_like(counts), counts)
        * texts.lengths[rows]
        // counts[rows]
    )
    offsets = np.append(starts, len(texts.data))
    for batch in chunk_slices(len(rows), BATCH_SEGMENTS):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        data = texts.data[batch_offsets[0] : batch_offsets[-1]]
        row_start = np.repeat(
            np.arange(len(batch_offsets) - 1) << NGRAM_BITS, np.diff(batch_offsets)
        )
        presence = np.zeros((len(batch_offsets), 1 << NGRAM_BITS), dtype=bool)
        hashes = np.ones(len(data), np.uint32)
        for shift in range(min(MAX_NGRAM_LENGTH, len(data))):
            hashes = (hashes[: len(data) - shift] ^ data[shift:]) * np.uint32(
                0x9E3779B1
            )
            flat_idx = row_start[: len(hashes)] + (hashes >> 32 - NGRAM_BITS)
            hashes ^= hashes >> 15
            # N-grams that cross a segment boundary are written to the extra last row, which is discarded.
            boundary_idx = (
                batch_offsets[1:] - batch_offsets[0] - np.arange(1, shift + 1)[:, None]
            ).ravel()
            flat_idx[
                boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(flat_idx))]
            ] = -1
            presence.ravel()[flat_idx] = True
        inverse_norms = (
            np.array([np.count_nonzero(row) for row in presence[:-1]], np.float32)
            ** -0.5
        )
        vectors = presence[:-1].view(np.uint8).astype(np.float32)
        vectors *= inverse_norms[:, None]
        yield rows[batch], vectors


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Each language's ``weights`` are the landmark presence vectors times their coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def decision_values(self, column: pa.Array) -> np.ndarray:
        """Return a (texts, languages) score matrix, near 1 for the correct language and near 0 for the others."""
        totals = np.zeros((len(column), len(self.languages)))
        segment_counts = np.zeros(len(column))
        for rows, vectors in presence_batches(column):
            np.add.at(totals, rows, vectors @ self.weights)
            np.add.at(segment_counts, rows, 1)
        return totals / np.maximum(segment_counts, 1)[:, None]

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``lang`` and its ``score`` in [0, 1]. Ties go to the first language.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])

        def predict_batch(column: pa.Array) -> pa.Array:
            values = np.column_stack(
                [self.decision_values(column), np.full(len(column), -np.inf)]
            )
            has_letter = pc.match_substring_regex(column, _LETTER).to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, values.argmax(axis=1), len(self.languages))
            score = np.clip(values[np.arange(len(best_idx)), best_idx], 0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(best_idx), pa.array(score)], ["lang", "score"]
            )

        return apply_text_udf(predict_batch, "lang string, score double", text)


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    landmarks_per_language: int = 48,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of about ``max_documents`` rows, sampled by id and balanced across languages.

    The first rows in sampling order are the landmarks. Rows with no language or no letters are excluded, duplicate
    rows are not removed, and other columns are not read.
    """
    labelled = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).dropna(subset="label")
    with ScratchSpace() as scratch:
        sample = balanced_sample(labelled, max_documents).filter(
            col("text").rlike(_LETTER)
        )
        sample = scratch.table(sample.repartition(cores(docs.sparkSession)))
        languages = tuple(
            sorted(label for (label,) in sample.select("label").distinct().collect())
        )
        if not languages:
            return LanguageModel((), np.zeros((1 << NGRAM_BITS, 0), np.float32))
        landmark_docs = sample.orderBy("ticket", "text").limit(
            landmarks_per_language * len(languages)
        )
        # Landmarks are points in the segment feature space, so one segment per landmark document is enough.
        texts = (
            landmark_docs.select(left("text", lit(SEGMENT_BYTES)))
            .toArrow()[0]
            .combine_chunks()
        )
        num_landmarks = len(texts)

        def vectorize_landmarks() -> np.ndarray:
            return np.array(
                [
                    next(presence_batches(texts[row : row + 1]))[1][0]
                    for row in range(num_landmarks)
                ]
            )

        def accumulate_products(batches: Batches, acc: np.ndarray) -> None:
            basis = vectorize_landmarks()
            for batch in (
                batch[rows] for batch in batches for rows in slices(batch["text"])
            ):
                targets = np.eye(len(languages))[
                    pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                ]
                for rows, vectors in presence_batches(batch["text"]):
                    kernel = (vectors @ basis.T).astype(np.float64)
                    acc += (kernel.T @ np.column_stack([kernel, targets[rows]])).ravel()

        sums = sum_over_tasks(
            sample,
            accumulate_products,
            num_landmarks * (num_landmarks + len(languages)),
            np.float64,
        ).reshape(num_landmarks, -1)
    basis = vectorize_landmarks()
    coefficients = np.linalg.lstsq(
        sums[:, :num_landmarks] + ridge * (basis @ basis.T),
        sums[:, num_landmarks:],
        rcond=1e-9,
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))
