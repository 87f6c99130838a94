import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalkit.llm import convolution
from shoalkit.llm.periodic_runs import collapse_periodic_runs, find_runs
from shoalkit.llm.texts import lengths_to_offsets
from tests.helpers import physical_plan
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    collapse_runs,
    periodic_runs,
    table,
    make_corpus_with_edge_cases,
)

_UNIT_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=5)
# Repeat sequences recursively to generate overlapping and nested runs.
_NESTED_REPEATS_STRATEGY = st.recursive(
    _UNIT_STRATEGY,
    lambda unit: st.builds(
        lambda parts, repeats: sum(parts, []) * repeats,
        st.lists(unit, max_size=3),
        st.integers(1, 5),
    ),
)


def _find_runs(symbols, min_words: int = 12) -> list[tuple[int, int, int]]:
    runs = find_runs(
        np.array(symbols, dtype=int), np.array([0, len(symbols)]), min_words
    )
    return list(
        zip(
            runs["start"].tolist(),
            (runs["end"] - runs["start"]).tolist(),
            runs["period"].tolist(),
        )
    )


@pytest.mark.parametrize("prime", convolution.PRIMES)
@pytest.mark.parametrize(("length", "window"), [(1, 1), (2, 7), (5, 16), (64, 191)])
def test_squared_differences_are_exact(prime, length, window):
    rng = np.random.default_rng(0)
    patterns, windows = (
        rng.integers(2**31, size=(size, 3), dtype=np.uint64)
        for size in (length, window)
    )
    shifted_windows = [
        windows[shift : shift + length].astype(object)
        for shift in range(window - length + 1)
    ]
    expected = [
        (((shifted - patterns.astype(object)) ** 2).sum(axis=0) % prime).tolist()
        for shifted in shifted_windows
    ]
    assert (
        convolution.squared_differences(patterns, windows, prime).tolist() == expected
    )


def test_collision_modulo_one_prime_is_not_a_match():
    prime = convolution.PRIMES[0]
    a = next(
        a for a in range(prime) if round((prime - a * a) ** 0.5) ** 2 == prime - a * a
    )
    window = np.array([[a], [round((prime - a * a) ** 0.5)], [0], [0]], dtype=np.uint64)
    assert convolution.squared_differences(window[2:], window, prime)[0, 0] == 0
    assert convolution.find_occurrences(window[2:], window)[0].tolist() == [2]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        _NESTED_REPEATS_STRATEGY.map(lambda text: text[:400]), min_size=1, max_size=3
    ),
    st.sampled_from([1, 2, 5, 12, 13, 40]),
)
def test_runs_match_brute_force(texts, min_words):
    texts = [*texts, texts[-1]]
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    expected = [
        (offset + start, offset + start + length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in periodic_runs(text, min_words)
    ]
    assert (
        list(
            zip(
                *find_runs(
                    np.array(sum(texts, []), dtype=int), offsets, min_words
                ).values()
            )
        )
        == expected
    )


def test_finds_minimum_length_run_for_each_period_and_offset():
    for period in range(1, 70):
        length = max(12, 2 * period)
        for offset in range(0, 33, 1 if period < 17 else 5):
            symbols = [*range(100, 100 + offset), *(i % period for i in range(length))]
            assert _find_runs(symbols) == [(offset, length, period)]
            assert _find_runs(symbols[:-1]) == []


def test_finds_runs_at_all_scales_in_fibonacci_word():
    prev_word, word = [0], [0, 1]
    while len(word) < 4000:
        prev_word, word = word, word + prev_word
    assert _find_runs(word) == periodic_runs(word)


def test_long_runs_do_not_take_quadratic_time():
    assert _find_runs([0] * 200_000 + [1] + [0] * 200_000) == [
        (0, 200_000, 1),
        (200_001, 200_000, 1),
    ]


def test_collapse_handles_edge_case_rows_and_long_text(spark):
    text_gen = RandomTextGenerator()
    short_unit = text_gen.words(5)
    long_unit = text_gen.words(7000)
    texts = [
        f"{text_gen.words(30)} {short_unit}\n{short_unit}\t {short_unit} {text_gen.words(9)}",
        "ha " * 11,
        " Ha " + "ha " * 12,
        f"{'漢 字 ' * 7} stop " * 3,
        f"{long_unit} {long_unit} {long_unit[:999]}",
    ]
    docs, texts_by_id = make_corpus_with_edge_cases(spark, texts)
    result = collect_by_id(collapse_periodic_runs(docs))
    assert result.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        words = text.encode().split()
        runs = periodic_runs(words)
        collapsed = collapse_runs(words, runs)
        assert result[doc_id] == (
            doc_id,
            len(words),
            len(words) - len(collapsed),
            runs,
            b" ".join(collapsed).decode(),
        )
    assert [len(result[doc_id].runs) for doc_id in texts_by_id][:5] == [1, 0, 1, 4, 1]


def test_empty_table_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = collapse_periodic_runs(table(spark, []))
    assert result_df.collect() == [] and "Exchange" not in physical_plan(result_df)


def test_keep_spacing_preserves_text_outside_runs(spark):
    periodic_texts = ["Title\n\n  " + "la  lä\n" * 8 + "\n\tend ", "ha " * 12 + "ha"]
    docs, texts_by_id = make_corpus_with_edge_cases(
        spark, [*periodic_texts, " no\tloop\r\nhere ", " \n"]
    )
    preserved, normalized = (
        collect_by_id(collapse_periodic_runs(docs, keep_spacing=keep))
        for keep in (True, False)
    )
    assert [preserved[doc_id].text for doc_id in texts_by_id][:2] == [
        "Title\n\n  la  lä\n\n\tend ",
        "ha",
    ]
    for doc_id, text in texts_by_id.items():
        assert (
            preserved[doc_id].text.encode().split()
            == normalized[doc_id].text.encode().split()
        )
        assert preserved[doc_id].runs or preserved[doc_id].text == text
