"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscations are synthetic test data."""

import itertools
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalkit.llm import deobfuscation, toxicity
from shoalkit.llm.toxicity import fit_toxicity_model
from shoalkit.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, RandomTextGenerator, table

INSULTS = ["idiot", "moron", "loser", "stupid", "pathetic", "pathetically"]
NON_TOXIC_WORDS = "the lake has a cool and clear water with little salt i see we all need good data on its level".split()
OBFUSCATIONS = {
    "1d10t": "idiot",
    "m o r o n": "moron",
    "L0000SER!": "loser!",
    "s.t.u.p.i.d": "stupid",
    "p@thet1c": "pathetic",
    "stuuuuupid": "stupid",
    "mo-ron": "moron",
    "$ t u p 1 d": "stupid",
    "id*ot": "idiot",
    "m.o.r.o.n.l.a.k.e": "moronlake",
    "i.d.i.o.t m.o.r.o.n": "idiot moron",
    "l-o-s-e-r-é": "loseré",
}


def _make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def prose():
    text_gen = RandomTextGenerator()
    text_gen.vocabulary = NON_TOXIC_WORDS
    return text_gen


@pytest.fixture(scope="module")
def model(spark, prose):
    texts = [
        f"{prose.words(20)} {INSULTS[i % 6] if i < 90 else ''} {prose.words(20)}"
        for i in range(400)
    ]
    labels = [
        *((i, int(i < 90)) for i in range(400)),
        (0, 0),
        (1, 1),
        (399, None),
        (None, 1),
        (400, 0),
        (9999, 1),
    ]
    docs = table(spark, [*texts, None, texts[0], "no id"], [*range(401), 0, None])
    return fit_toxicity_model(docs, _make_labels_df(spark, labels))


def _deobfuscate(model, texts):
    return [
        text.decode()
        for text in model.characters.restore(pa.array(texts, pa.string()))
        .to_arrow()
        .to_pylist()
    ]


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_texts = [
        "we need 100 good data (and 2 + 2)",
        "all cool! i see a lake",
        "a well-known x",
        "",
    ]
    rows = (
        table(
            spark, [*(f"the {text} has" for text in OBFUSCATIONS), *plain_texts, None]
        )
        .select(model.restored())
        .collect()
    )
    assert [text for (text,) in rows] == [
        *(f"the {text} has" for text in OBFUSCATIONS.values()),
        *plain_texts,
        "",
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("idot10$!* .\né", max_size=25), max_size=5))
def test_deobfuscation_is_independent_of_batching(model, texts):
    assert _deobfuscate(model, texts) == [
        _deobfuscate(model, [text])[0] for text in texts
    ]


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 3, 6, 5])
    candidates = rng.choice(list(b"idot "), size=(lengths.sum(), 3)).astype(np.uint8)
    channel_costs = rng.uniform(0, 9, candidates.shape)

    def compute_path_cost(columns, arcs):
        decoded = np.array(
            [candidates[column, arc] for column, arc in zip(columns, arcs) if arc != 1],
            np.uint8,
        )
        return (
            channel_costs[columns, arcs].sum()
            + model.characters.costs[deobfuscation._ngram_codes(decoded)].sum()
        )

    best_arcs = model.characters.best_paths(candidates, channel_costs, lengths)
    for columns in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        min_cost = min(
            compute_path_cost(columns, arcs)
            for arcs in itertools.product(range(3), repeat=len(columns))
        )
        assert compute_path_cost(columns, best_arcs[columns]) == pytest.approx(min_cost)


def test_obfuscated_insults_score_high_at_any_position(spark, model, prose):
    toxic = [f"{prose.words(30)} the {text} has" for text in (*INSULTS, *OBFUSCATIONS)]
    toxic.append(f"{prose.words(200_000)} {'you 1d10t and moron ' * 20}")
    non_toxic = [prose.words(30), prose.words(200_000), "a1" * 5000, *EDGE_CASE_TEXTS]
    scores = [
        score
        for (score,) in table(spark, toxic + non_toxic, partitions=1)
        .select(model.score())
        .collect()
    ]
    assert [score >= 0.3 for score in scores] == [True] * len(toxic) + [False] * len(
        non_toxic
    )
    assert 0 <= min(scores) and max(scores) <= 1


def test_non_toxic_padding_does_not_mask_toxic_passage(model, prose):
    passage = f"{prose.words(20)} the 1d10t has"
    padding = prose.words(100_000)
    texts = [
        passage,
        f"{passage} {padding}",
        f"{padding} {passage} {padding}",
        f"{padding} {passage}",
        padding,
    ]
    assert (model.score_texts(pa.array(texts)) >= 0.3).tolist() == [True] * 4 + [False]


def test_text_score_is_maximum_over_all_spans(model):
    model = replace(model, rates=model.rates / 100, base_rate=0.0)
    rate = -np.log1p(-model.score_texts(pa.array(["idiot"]))[0])
    toxic_mask = np.random.default_rng(0).random((30, 900)) < np.linspace(0, 0.06, 30)[
        :, None
    ] * np.hanning(900)
    scores = model.score_texts(
        pa.array([" ".join(np.where(row, "idiot", "lake")) for row in toxic_mask])
    )
    for positions, score in zip(map(np.flatnonzero, toxic_mask), scores):
        pairs = itertools.combinations_with_replacement(range(len(positions)), 2)
        max_weight = max(
            (
                (j - i + 1) * np.sqrt(50 / max(positions[j] - positions[i] + 1, 50))
                for i, j in pairs
            ),
            default=0,
        )
        assert score == pytest.approx(-np.expm1(-rate * max_weight))


def test_chunked_lattice_decoding_matches_unchunked(model, prose, monkeypatch):
    texts = [
        " ".join(prose.words(count).replace(" ", "")).replace("l", "1")
        for count in range(40, 400, 9)
    ]
    chunked_result = _deobfuscate(model, texts)
    monkeypatch.setattr(deobfuscation, "PIECE_COLUMNS", 10**6)
    assert chunked_result == _deobfuscate(model, texts)


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ITERATIONS", 3)
    text_gen = RandomTextGenerator(vocabulary=500)
    docs = table(
        spark, [f"{text_gen.words(30)} {INSULTS[i % 6] * (i < 40)}" for i in range(200)]
    )
    labels = _make_labels_df(spark, [(i, int(i < 40)) for i in range(200)])
    local_model = fit_toxicity_model(docs, labels)
    monkeypatch.setattr(toxicity, "HELD_OCCURRENCES", 0)
    spark_model = fit_toxicity_model(docs, labels)
    assert (
        len(spark_model.cues) >= 6
        and spark_model.cues.tolist() == local_model.cues.tolist()
    )
    np.testing.assert_allclose(
        [spark_model.base_rate, *spark_model.rates],
        [local_model.base_rate, *local_model.rates],
    )


@pytest.mark.parametrize("texts", [[], ["idiot", None]])
def test_model_fitted_without_labels_scores_all_texts_non_toxic(spark, texts):
    docs = table(spark, texts)
    scores = docs.select(
        fit_toxicity_model(docs, _make_labels_df(spark, [])).score()
    ).collect()
    assert [score < 0.05 for (score,) in scores] == [True] * len(texts)
