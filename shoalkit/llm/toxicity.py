"""Toxicity scoring for deobfuscated text.

Texts are first normalised by ``deobfuscation``. The features of a text are its words and word prefixes, so unseen
variants of a known insult also match. The classifier is a noisy-OR model: each feature independently makes a text
toxic at its own rate, and the score is the probability that at least one does. Rates are fitted by expectation
maximisation (EM), which drives features that only co-occur with the real toxic signals to zero.
A text's score is the maximum over its spans, so padding with non-toxic text cannot hide a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from shoalkit.functions.arrays import positions, find_run_starts
from shoalkit.functions.blocks import Block, concat_blocks, flatten, sort_by, take
from shoalkit.llm.deobfuscation import IS_LETTER, CharacterModel, fit_character_model
from shoalkit.llm.exchange import (
    Batches,
    RecordLayout,
    map_batches,
    map_shards,
    sum_over_tasks,
)
from shoalkit.llm.tables import balanced_sample, broadcast_or_salted_join
from shoalkit.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    Words,
    hash_bucket,
    lengths_to_offsets,
    slices,
    apply_text_udf,
)
from shoalkit.runtime import ScratchSpace, cores

# Lengths, in bytes, of the word prefixes used as features.
STEM_BYTES = (4, 5, 6, 7, 8)
# Features are down-weighted above this word count, as a long non-toxic text is more likely to contain one by chance.
SHORT_TEXT_WORDS = 50
# An example gives a feature one vote per distinct word containing it, capped at this value.
MAX_VOTES = 3
# A feature's evidence is the log-likelihood ratio of its association with toxic examples. It becomes a candidate at
# the first threshold, and its regularisation fades out around the second.
MIN_EVIDENCE, CONVINCING_EVIDENCE = 2.0, 8.0
# Fitting moves to the driver once features with non-zero rates have at most this many occurrences in toxic examples.
HELD_OCCURRENCES = 500_000
# Pseudo-counts for low-evidence features: toxic examples attributed to chance, and extra non-toxic occurrences.
LUCK, DOUBT = 0.2, 0.5
ITERATIONS = 60
# Each feature selection task processes roughly this many examples' worth of features.
SHARD_EXAMPLES = 500
MIN_RATE = 1e-9

_PREFILTER_BITS = 20
# A feature's votes and exposure in one toxic ``example``, or aggregated over several non-toxic ones.
_FEATURE_COUNTS_LAYOUT = RecordLayout(
    cue=np.int64, example=np.int32, votes=np.int32, exposure=np.float32
)
_NON_TOXIC = -1
# Each feature (``cue``) also lists the toxic ``examples`` that contain it and their ``exposures`` to it.
_CANDIDATE_SCHEMA = "cue bigint, rate double, evidence double, exposure double, examples array<int>, exposures array<float>"


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and word index of every occurrence, for each feature type."""
    prefixes = words.beginnings()
    lengths = words.ends - words.starts
    yield words.hashes().view(np.int64), np.arange(len(lengths))
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(lengths > size)
        yield ((prefixes[word_idx] & 256**size - 1) * HASH_MULTIPLIER).view(
            np.int64
        ), word_idx


def _find_feature_occurrences(words: Words, vocabulary: np.ndarray | None) -> Block:
    """Return the ``cue`` and ``word`` of each feature occurrence, limited to the sorted ``vocabulary`` if given."""
    prefilter = np.full(1 << _PREFILTER_BITS, vocabulary is None)
    occurrences = []
    if vocabulary is not None:
        prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    for features, word_idx in _extract_features(words):
        matches = np.flatnonzero(prefilter[features >> 64 - _PREFILTER_BITS])
        if vocabulary is not None and len(matches):
            matches = matches[positions(vocabulary, features[matches])[1]]
        occurrences.append({"cue": features[matches], "word": word_idx[matches]})
    return concat_blocks(occurrences)


def _length_weight(word_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(SHORT_TEXT_WORDS / np.maximum(word_counts, SHORT_TEXT_WORDS))


def _max_span_scores(words: Words, at: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return each text's maximum weighted sum of ``rates`` over all spans; ``at`` holds their sorted word indices."""
    rows = words.rows[at]
    sums = np.cumulative_sum(rates, include_initial=True)
    max_scores = np.bincount(rows, rates, len(words.counts)) * _length_weight(
        words.counts
    )
    stops = np.searchsorted(rows, rows, "right")
    first = last = np.arange(len(at))
    while len(first):
        weights = _length_weight(at[last] - at[first] + 1)
        np.maximum.at(max_scores, rows[first], (sums[last + 1] - sums[first]) * weights)
        # Weights never increase with length, so skip to the first span that would beat the maximum at this weight.
        last = np.maximum(
            np.searchsorted(
                sums, sums[first] + max_scores[rows[first]] / weights, "right"
            )
            - 1,
            last + 1,
        )
        in_bounds = last < stops[first]
        first, last = first[in_bounds], last[in_bounds]
    return max_scores


def _exposures(texts: Texts, vocabulary: np.ndarray | None = None) -> Block:
    """Return the total ``exposure`` of each text (``row``) to each feature (``cue``) in the sorted ``vocabulary``.

    Without a vocabulary, return all features, with the number of distinct words (``forms``) containing each per text.
    """
    words = texts.words(IS_LETTER)
    (features, word_idx), rows = (
        sort_by(_find_feature_occurrences(words, vocabulary), "cue").values(),
        words.rows,
    )
    weights = {"exposure": _length_weight(words.counts)[rows]}
    if vocabulary is None:
        first_occurrences = np.unique(
            words.hashes().view(np.int64) + rows, return_index=True
        )[1]
        weights["forms"] = np.bincount(first_occurrences, minlength=len(rows))
    starts = find_run_starts(features, rows[word_idx])
    sums = {
        name: np.add.reduceat(values[word_idx], starts)
        for name, values in weights.items()
    }
    return sums | {"cue": features[starts], "row": rows[word_idx[starts]]}


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: sorted feature hashes (``cues``), their ``rates``, and the ``base_rate`` when none match."""

    characters: CharacterModel
    cues: np.ndarray
    rates: np.ndarray
    base_rate: float

    def score_texts(self, column: pa.Array) -> np.ndarray:
        words = self.characters.restore(column).words(IS_LETTER)
        occurrences = sort_by(_find_feature_occurrences(words, self.cues), "word")
        rates = self.rates[np.searchsorted(self.cues, occurrences["cue"])]
        return -np.expm1(
            -self.base_rate - _max_span_scores(words, occurrences["word"], rates)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text's highest-scoring span is toxic. Null or empty text scores lowest."""
        return apply_text_udf(
            lambda column: pa.array(self.score_texts(column)), "double", text
        )

    def restored(self, text: Column | str = "text") -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
        restore = self.characters.restore
        return apply_text_udf(
            lambda column: restore(column).to_arrow().cast(pa.string()), "string", text
        )


def _count_features(occurrences: Block, examples: np.ndarray) -> Block:
    """Aggregate sorted ``occurrences`` into ``_FEATURE_COUNTS_LAYOUT``; ``examples`` maps texts to example ids."""
    example_ids = examples[occurrences["row"]]
    starts = find_run_starts(occurrences["cue"], example_ids)
    votes = np.minimum(occurrences["forms"], MAX_VOTES)
    votes = np.add.reduceat(votes, starts)
    exposure = np.add.reduceat(occurrences["exposure"], starts)
    return {
        "cue": occurrences["cue"][starts],
        "example": example_ids[starts],
        "votes": votes,
        "exposure": exposure,
    }


def _select_candidate_features(counts: Block, toxic_prior: float) -> pa.RecordBatch:
    """Return the features that are significantly over-represented in toxic examples, with their ``evidence``."""
    counts = take(counts, np.lexsort((counts["example"], counts["cue"])))
    starts = find_run_starts(counts["cue"])
    is_toxic = counts["example"] != _NON_TOXIC
    toxic, non_toxic = (
        np.add.reduceat(counts["votes"] * mask, starts)
        for mask in (is_toxic, ~is_toxic)
    )
    ratio = np.maximum(toxic / (toxic + non_toxic), toxic_prior)
    evidence = toxic * np.log(ratio / toxic_prior) + non_toxic * np.log(
        np.maximum(1 - ratio, 1e-9) / (1 - toxic_prior)
    )
    offsets = lengths_to_offsets(is_toxic)[np.append(starts, len(is_toxic))]
    features = {
        "cue": counts["cue"][starts],
        # Scale initial rates by evidence so that a stem explains the examples before its rare variants do.
        "rate": (toxic / (toxic + non_toxic + 1)) ** 2 * evidence,
        "evidence": evidence,
        "exposure": np.add.reduceat(counts["exposure"], starts, dtype=float),
        "examples": pa.LargeListArray.from_arrays(offsets, counts["example"][is_toxic]),
        "exposures": pa.LargeListArray.from_arrays(
            offsets, counts["exposure"][is_toxic]
        ),
    }
    return pa.record_batch(features).filter(evidence >= MIN_EVIDENCE)


class _CandidateRates:
    """EM state for a batch of ``_CANDIDATE_SCHEMA`` rows. Updates need only each toxic example's total probability."""

    def __init__(self, rows: pa.RecordBatch):
        self.cues, self.rates, self._exposure = (
            rows[name].to_numpy() for name in ("cue", "rate", "exposure")
        )
        self._distrust = (
            1 - np.tanh((rows["evidence"].to_numpy() - CONVINCING_EVIDENCE) / 2)
        ) / 2
        self._cue = np.repeat(
            np.arange(len(rows)), rows["examples"].value_lengths().to_numpy()
        )
        self._examples = flatten(rows["examples"])
        self._exposures = flatten(rows["exposures"])

    def hazards(self, num_toxic: int) -> np.ndarray:
        """Return these features' contribution to the hazard of each toxic example."""
        return np.bincount(
            self._examples, self.rates[self._cue] * self._exposures, num_toxic
        )

    def update(self, probs: np.ndarray, step: int) -> np.ndarray:
        """Set each feature's rate to the expected number of toxic examples it explains per unit of exposure."""
        explained = self.rates * np.bincount(
            self._cue, self._exposures / probs[self._examples], len(self.rates)
        )
        explained = np.maximum(
            explained - self._distrust * LUCK * min(1, 2 * step / ITERATIONS), 0
        )
        self.rates = explained / (self._exposure + self._distrust * DOUBT)
        return self.rates


def _run_distributed_step(
    candidates: DataFrame, base_rate: float, num_toxic: int, step: int
) -> tuple[DataFrame, np.ndarray]:
    """Run one EM step. Return the candidates with non-zero rates and the toxic examples' pre-update probabilities."""

    def add_hazards(batches: Batches, total: np.ndarray) -> None:
        for batch in batches:
            total += _CandidateRates(batch).hazards(num_toxic)

    def update_rates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = _CandidateRates(batch).update(probs, step)
            yield batch.drop_columns(["rate"]).append_column(
                "rate", pa.array(rates)
            ).filter(rates > 0)

    probs = -np.expm1(
        -base_rate - sum_over_tasks(candidates, add_hazards, num_toxic, np.float64)
    )
    return map_batches(candidates, update_rates, _CANDIDATE_SCHEMA), probs


def _fit_rates(
    candidates: DataFrame, num_toxic: int, examples: int, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run EM and return the sorted features, their rates and the base rate. Zero rates stay zero, so are pruned."""
    candidates = candidates.withColumn(
        "rate", col("rate") / (candidates.agg(F.max("evidence")).first()[0] or 1)
    )
    base_rate, local = 0.01, None
    for step in range(ITERATIONS):
        if (
            local is None
            and (candidates.agg(F.sum(F.size("examples"))).first()[0] or 0)
            <= HELD_OCCURRENCES
        ):
            rows = candidates.toArrow().sort_by("cue")
            local = _CandidateRates(
                pa.record_batch(
                    [column.combine_chunks() for column in rows.columns],
                    rows.column_names,
                )
            )
        if local is None:
            candidates, probs = _run_distributed_step(
                candidates, base_rate, num_toxic, step
            )
            candidates = scratch.table(candidates)
        else:
            probs = -np.expm1(-base_rate - local.hazards(num_toxic))
            local.update(probs, step)
        base_rate = float(np.sum(base_rate / probs) + 0.01) / (examples + 1)
    if local is None:
        features, rates = (
            candidates.filter(col("rate") > MIN_RATE)
            .select("cue", "rate")
            .toArrow()
            .sort_by("cue")
            .columns
        )
        return features.to_numpy(), rates.to_numpy(), base_rate
    return (
        local.cues[local.rates > MIN_RATE],
        local.rates[local.rates > MIN_RATE],
        base_rate,
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on about ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Examples are sampled by id, with classes balanced where possible,
    and deduplicated by text. Null labels and ids are ignored, conflicting labels resolve to toxic, and other columns
    are not read. Without toxic examples, every score is near 0.
    """
    character_model = fit_character_model(docs)
    num_tasks = cores(docs.sparkSession)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("label"))
    )
    with ScratchSpace() as scratch:
        sample = scratch.table(
            balanced_sample(doc_labels, max_examples).select("doc_id", "label")
        )
        texts = docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        examples = (
            broadcast_or_salted_join(texts, sample, ["doc_id"])
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        examples = scratch.table(
            examples.withColumn("example", xxhash64("text")).repartition(num_tasks)
        )
        keys, is_toxic = (
            column.to_numpy()
            for column in examples.select("example", "label").toArrow().columns
        )
        toxic_keys = np.sort(keys[is_toxic])
        num_examples = len(keys)

        def count_features(batches: Batches) -> Iterator[Block]:
            for batch in (
                batch[rows] for batch in batches for rows in slices(batch["text"])
            ):
                example_ids = np.where(
                    batch["label"],
                    toxic_keys.searchsorted(batch["example"]),
                    _NON_TOXIC,
                )
                # Sort non-toxic examples together so their counts are pre-aggregated before the shuffle.
                order = np.argsort(example_ids)
                counts = _count_features(
                    _exposures(character_model.restore(batch["text"].take(order))),
                    example_ids[order],
                )
                yield _FEATURE_COUNTS_LAYOUT.pack(
                    counts, hash_bucket(counts["cue"], num_shards)
                )

        def select_candidates(_: int, batches: Batches) -> Iterator[pa.RecordBatch]:
            yield _select_candidate_features(
                _FEATURE_COUNTS_LAYOUT.unpack(batches),
                (len(toxic_keys) + 0.5) / (num_examples + 1),
            )

        num_shards = max(num_tasks, num_examples // SHARD_EXAMPLES)
        candidates = scratch.table(
            map_shards(
                map_batches(examples, count_features, _FEATURE_COUNTS_LAYOUT.schema),
                num_shards,
                select_candidates,
                _CANDIDATE_SCHEMA,
            )
        )
        return ToxicityModel(
            character_model,
            *_fit_rates(candidates, len(toxic_keys), num_examples, scratch),
        )
