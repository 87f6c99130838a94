import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoalkit.llm.kneser_ney import (
    BEGIN,
    CLASSES,
    END,
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    word_classes,
)
from shoalkit.llm.quality import score_quality, threshold_by_language
from shoalkit.llm.texts import Texts
from shoalkit.runtime import ScratchSpace, create_small_df
from tests.helpers import task_totals
from tests.llm.corpus import collect_by_id, table, make_corpus_with_edge_cases

SCORED_SCHEMA = "doc_id bigint, lang string, perplexity double, n_words bigint"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = {3: Counter(ngram for text in texts for ngram in self.trigrams(text))}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.after, self.discounts = defaultdict(dict), {}
        for order, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            self.discounts[order] = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]

    @staticmethod
    def trigrams(text):
        words = [
            BEGIN,
            BEGIN,
            *word_classes(Texts.of(pa.array([text])))[0].tolist(),
            END,
        ]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (CLASSES - 1)
        )
        next_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count, backoff_mass = next_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.chance(ngram)) for ngram in self.trigrams(text)])
        )


def test_perplexities_match_reference_model(spark, any_limits):
    rng = np.random.default_rng(0)
    sizes = (*rng.integers(0, 90, 130), 4000)
    synthetic_texts = [
        " ".join(f"w{word % 400}" for word in rng.zipf(1.4, size)) for size in sizes
    ]
    training_texts = synthetic_texts[:100]
    reference = ReferenceKneserNeyModel(training_texts)
    assert all(
        min(discounts[1:]) > 0 and tuple(discounts) != FALLBACK_DISCOUNTS
        for discounts in reference.discounts.values()
    )
    docs, texts = make_corpus_with_edge_cases(spark, synthetic_texts[90:])
    result = collect_by_id(
        score_quality(
            docs.selectExpr("*", "'xx' AS lang"), table(spark, training_texts)
        )
    )
    assert {doc_id: row.n_words for doc_id, row in result.items()} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for doc_id, text in texts.items():
        assert result[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-7
        )


def test_scoring_shuffles_under_eight_bytes_per_word(spark):
    rng = np.random.default_rng(0)
    synthetic_texts = [
        " ".join(f"w{word % 20_000}" for word in rng.zipf(1.1, 2000))
        for _ in range(100)
    ]
    with ScratchSpace() as scratch:
        model = fit_kneser_ney(table(spark, synthetic_texts[:10]), scratch)
        docs = scratch.table(table(spark, synthetic_texts))
        with task_totals(spark) as metrics:
            rows = model.perplexities(docs).collect()
    assert [row.n_words for row in rows] == [2000] * 100
    # The limit is the size of the trigrams alone as uncompressed 64-bit integers.
    assert metrics["shuffled"] < 8 * 2000 * 100


def test_thresholds_are_per_language_and_keep_ties(spark):
    perplexities = {
        "en": [10, 20, 30, 40],
        "de": [100, 200, 300, 400],
        None: [5, 7, 7, 7],
    }
    rows = [
        (0, lang, value, 9) for lang, values in perplexities.items() for value in values
    ]
    result = threshold_by_language(
        create_small_df(spark, rows, SCORED_SCHEMA), 0.5
    ).collect()
    assert sorted(row.perplexity for row in result if not row.keep) == [
        30,
        40,
        300,
        400,
    ]
    assert {row.lang: row.threshold for row in result} == pytest.approx(
        {"en": 20, "de": 200, None: 7}, rel=1e-3
    )


def test_empty_texts_are_rejected_and_do_not_affect_threshold(spark):
    non_empty_rows = [(i, "en", 100.0 * (i + 1), 9) for i in range(10)]
    empty_rows = [(i, lang, 50.0, 0) for i, lang in enumerate(["en"] * 30 + ["de"], 10)]
    result = collect_by_id(
        threshold_by_language(
            create_small_df(spark, non_empty_rows + empty_rows, SCORED_SCHEMA), 0.9
        )
    )
    assert sorted(doc_id for doc_id, row in result.items() if row.keep) == list(
        range(9)
    )
    assert result[40].threshold is None


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_empty_training_corpus_keeps_all_non_empty_texts(spark, texts):
    rows = score_quality(
        table(spark, texts, lang=pa.nulls(len(texts), pa.string())), table(spark, [])
    ).collect()
    assert [(row.keep, round(row.perplexity)) for row in rows] == [
        (bool(text), CLASSES - 1) for text in texts
    ]
